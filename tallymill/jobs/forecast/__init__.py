"""Jobs that forecast a station's daily high from its location, the day of year and the previous day's high."""
