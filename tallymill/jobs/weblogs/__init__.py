"""Jobs for web server logs in the Common Log Format."""
