"""Spark jobs that turn a community platform's CSV files into marts, reports and models."""

__version__ = "0.1.0"
