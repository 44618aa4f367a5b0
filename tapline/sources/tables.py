"""Read the named tables of a table folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline.schema import REVIEW_COLUMNS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside the table folder ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; columns are pruned and filters pushed by Spark."""
    return spark.read.parquet(table_path(base_dir, name))


def read_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed review table, one row per submitted review, in record column order."""
    return read_table(spark, base_dir, "beer_reviews").select(*REVIEW_COLUMNS)


def read_review_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nightly export files, one row per physical line."""
    return read_table(spark, base_dir, "review_lines")


def read_upload_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partner upload files, one row per physical line."""
    return read_table(spark, base_dir, "upload_lines")
