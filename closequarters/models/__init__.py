"""Models trained on vessel tracks: roles, risk, forecasts, flows and lanes."""
