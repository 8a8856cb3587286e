"""Approximate metrics from bounded-size sketches, for dashboards that trade accuracy for cost."""
