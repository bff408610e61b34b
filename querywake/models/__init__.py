"""Models trained on the search log: position bias, click and abandonment propensity, categories and forecasts."""
