"""Analytics beyond the marts: transfer graph analysis, approximate aggregates and ML models."""
