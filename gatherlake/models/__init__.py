"""Models that train on historical data and score later records."""
