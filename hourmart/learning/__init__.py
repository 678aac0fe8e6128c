"""Models trained on timesheet data: forecasts, recommendations and risk scores."""
