"""Models trained on ledger data: suggestions, forecasts and risk scores."""
