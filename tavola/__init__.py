"""tavola: Spark jobs for restaurant loyalty and pizza delivery analytics.

The library cleans raw order and courier tables (placeholder nulls, numbers
with unit suffixes, comma-packed lists) and answers questions about spend,
membership, reward points, order volume, courier performance, ingredients,
ratings and profit.  Every job is a function from DataFrames to a DataFrame,
built from Spark's own expressions so Catalyst can prune, push down and
plan the shuffles.
"""

__all__ = ["session"]
