"""Load partner uploads into a typed review table with a quarantine for malformed lines.

Each load takes the files of a line table that are not yet loaded, parses their
data lines once, and writes one batch holding both outcomes, partitioned by
``kind``: ``valid`` rows carry the typed record, ``quarantine`` rows the line
exactly as stored and the reason it failed.  A malformed line never stops the
load.  The batch is committed together with the names of the files it covers,
so loading the same files again changes nothing, and a load that stops before
its commit leaves nothing visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.operators.validation import with_fault
from tapline.schema import REVIEW_COLUMNS, REVIEW_FIELDS
from tapline.sources.batches import (
    committed_files,
    file_ranges,
    new_batch_id,
    read_batches,
    unloaded_files,
    write_batch,
)
from tapline.sources.lines import data_lines

LOADED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(n, t) for n, t in REVIEW_FIELDS]
    + [
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)


def load_upload_files(
    spark: SparkSession, lines: DataFrame, root: str, *, strip_cr: bool = False
) -> str | None:
    """Load the files of ``lines`` not yet in the table at ``root``; returns the batch id.

    ``strip_cr`` accepts ``\\r\\n`` line endings by removing one trailing carriage
    return from every line first.  Returns None when every file is already loaded.
    """
    new, new_files = unloaded_files(lines, committed_files(spark, root))
    if new_files == 0:
        return None
    files = file_ranges(new)
    checked = with_fault(data_lines(new, strip_cr=strip_cr))
    bad = F.col("_fault").isNotNull()
    rows = checked.select(
        "file_name",
        "line_no",
        *[F.col(f"_v_{name}").alias(name) for name in REVIEW_COLUMNS],
        F.when(bad, F.col("stored_line")).alias("line"),
        F.col("_fault").alias("reason"),
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("valid")).alias("kind"),
    )
    batch_id = new_batch_id(spark, root)
    write_batch(spark, root, batch_id, rows, files, partition_by=["kind"], file_count=new_files)
    return batch_id


def _loaded(spark: SparkSession, root: str) -> DataFrame:
    rows = read_batches(spark, root, LOADED_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], LOADED_SCHEMA)
    return rows


def loaded_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The typed review table: file_name, line_no and the record of every valid line."""
    return (
        _loaded(spark, root)
        .where(F.col("kind") == "valid")
        .select("file_name", "line_no", *[F.col(c).cast(t) for c, t in REVIEW_FIELDS])
        .toDF("file_name", "line_no", *REVIEW_COLUMNS)
    )


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine: file_name, line_no, the malformed line unchanged, and why."""
    return (
        _loaded(spark, root)
        .where(F.col("kind") == "quarantine")
        .select("file_name", "line_no", "line", "reason")
    )
