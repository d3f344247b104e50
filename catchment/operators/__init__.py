"""Algorithms that take and return DataFrames."""
