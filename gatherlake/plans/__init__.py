"""Batch jobs: load files, refresh the marts, export them and report on them."""
