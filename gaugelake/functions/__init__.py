"""Column expressions that implement the business rules for both batch and streaming DataFrames."""
