"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Spark handles partitioning and shuffling, and each task
processes numpy and Arrow arrays in batches of a few megabytes of text. Nothing else in the library
depends on this package.
"""
