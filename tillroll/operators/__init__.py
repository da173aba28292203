"""Operators that turn DataFrames into DataFrames or fitted models, independent of storage paths."""
