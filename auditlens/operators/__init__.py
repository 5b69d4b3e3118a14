"""Transformations from DataFrames to a DataFrame, built from native expressions."""
