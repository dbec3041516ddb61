"""Daily revenue time series, forecasts and backtests at marketplace and seller level."""
