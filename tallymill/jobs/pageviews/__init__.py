"""Jobs for hourly encyclopedia page views, ingested as space-delimited text."""
