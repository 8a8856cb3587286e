"""Reusable ``DataFrame -> DataFrame`` transforms that stay exact and parallel under key skew."""
