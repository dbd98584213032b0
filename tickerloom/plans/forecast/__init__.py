"""Jobs that score price data and publish next week's forecasts."""
