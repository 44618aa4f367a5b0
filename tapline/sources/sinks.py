"""Result sinks: write a DataFrame to a new location, all at once or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline.sources.delimited import write_delimited
from tapline.sources.publish import publish


def write_table(spark: SparkSession, df: DataFrame, location: str) -> str:
    """Write ``df`` as a Parquet table to the new folder ``location``, all or nothing."""
    return publish(spark, location, lambda path: df.write.mode("errorifexists").parquet(path))


def write_result(
    spark: SparkSession, df: DataFrame, location: str, format: str = "parquet", separator: str = "|"
) -> str:
    """Write a result to the new folder ``location`` as ``"parquet"`` or ``"delimited"`` text.

    Either way the output appears whole or not at all, and an existing location
    is never overwritten.
    """
    if format == "parquet":
        return write_table(spark, df, location)
    if format == "delimited":
        return write_delimited(spark, df, location, separator)
    raise ValueError(f"unknown result format {format!r}; use 'parquet' or 'delimited'")
