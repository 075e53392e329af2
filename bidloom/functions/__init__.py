"""Column expressions for both batch and streaming DataFrames."""
