"""Models fitted to historical data: baselines, costs, failure risk, forecasts and log templates."""
