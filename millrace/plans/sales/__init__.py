"""Monthly sales series and their scenario forecasts."""
