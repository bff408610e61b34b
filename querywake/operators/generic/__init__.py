"""Skew-tolerant join, ranking, time series and graph operators."""
