"""tapline: beer-review analytics on Apache Spark.

Loads pipe-delimited review exports and partner uploads into typed, validated
DataFrames, computes per-key score sums, counts and means, renders records as
text, and writes results durably — batch and streaming — using Spark's
DataFrame API so that Catalyst and Tungsten plan the work.
"""

from tapline.schema import LINES_SCHEMA, POSITIONAL_SCHEMA, REVIEW_COLUMNS, REVIEW_SCHEMA

__all__ = ["LINES_SCHEMA", "POSITIONAL_SCHEMA", "REVIEW_COLUMNS", "REVIEW_SCHEMA"]
