"""Jobs for daily weather station readings."""
