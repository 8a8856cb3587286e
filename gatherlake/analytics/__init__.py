"""Exact reports on members, groups, topics, events and venues."""
