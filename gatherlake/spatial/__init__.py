"""Exact distance queries on an adaptive 3D grid that is subdivided only in dense regions."""
