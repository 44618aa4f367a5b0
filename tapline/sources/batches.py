"""Tables that grow by committed batches, for loads and merges that run again safely.

A batch table lives in a root folder::

    <root>/data/batch=<id>/...   one published folder per batch
    <root>/log/batch=<id>/...    the batch's commit entry: the source files it covers

A batch is written first and committed second, each by ``publish`` (staging then
rename).  Readers only see batches that have a commit entry, so a run that stops
between the two leaves nothing visible, and the next run simply writes a new
batch.  Batch ids sort in the order they were made.

The commit entries also record which source files are already in the table, so a
rerun over the same files finds nothing new and changes nothing.

One job writes to a table root at a time (one scheduled load, or one streaming
query whose checkpoint Spark already guards); readers may run at any time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.sources.publish import list_names, publish

# Largest key list broadcast to every task for an anti-join; beyond it the join
# shuffles.  Keys are file names (~100 bytes each).
BROADCAST_MAX_KEYS = 200_000
# Largest number of a batch's file names sent to the log scan as a filter.
FILTER_MAX_FILES = 10_000


def new_batch_id(spark: SparkSession, root: str) -> str:
    """A fresh batch id that sorts after every committed one, whatever the clock says."""
    ids = committed_ids(spark, root)
    number = int(ids[-1].partition("-")[0]) + 1 if ids else 1
    return f"{number:020d}-{uuid.uuid4().hex[:12]}"


def data_root(root: str) -> str:
    return f"{root.rstrip('/')}/data"


def log_root(root: str) -> str:
    return f"{root.rstrip('/')}/log"


def committed_ids(spark: SparkSession, root: str) -> list[str]:
    """Ids of committed batches, oldest first (one folder listing, no data read)."""
    prefix = "batch="
    return sorted(n[len(prefix):] for n in list_names(spark, log_root(root)) if n.startswith(prefix))


FILE_RANGE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("first_line", T.LongType()),
        T.StructField("last_line", T.LongType()),
    ]
)


def file_ranges(lines: DataFrame) -> DataFrame:
    """(file_name, first_line, last_line) of every source file in a line table."""
    return lines.groupBy("file_name").agg(
        F.min("line_no").cast(T.LongType()).alias("first_line"), F.max("line_no").cast(T.LongType()).alias("last_line")
    )


def committed_files(spark: SparkSession, root: str) -> DataFrame | None:
    """The ranges of every source file covered by a committed batch, or None if none is."""
    ids = committed_ids(spark, root)
    if not ids:
        return None
    return spark.read.schema(FILE_RANGE).parquet(*(f"{log_root(root)}/batch={i}" for i in ids))


def unloaded_files(df: DataFrame, loaded: DataFrame | None) -> tuple[DataFrame, int]:
    """(rows of ``df`` from files not in ``loaded``, number of such files).

    A file that was loaded before is skipped if it brings no line beyond those
    loaded.  If it does, part of it came too early or too late to be told from a
    changed file, and the job stops with its name rather than lose lines.

    The check runs on one row per file, never on the lines.  A batch of at most
    ``FILTER_MAX_FILES`` files has its names fetched (a bounded list) and looked
    up in the log with a filter that Parquet applies to row-group statistics
    (the log is written sorted by name), so the check reads a sliver of the log
    instead of every name ever loaded.  A larger batch is joined with the log on
    the executors.  The lines themselves are touched only when some of their
    files were loaded before, as on a replay or a re-delivery: they are joined
    with whichever list, names already loaded or names new, is under the
    broadcast bound.  Only when both are huge do the lines shuffle by file name,
    where adaptive execution splits a hot file's share.
    """
    spark = df.sparkSession
    files = file_ranges(df)
    sample = files.limit(FILTER_MAX_FILES + 1).collect()
    few = len(sample) <= FILTER_MAX_FILES
    if loaded is None or not sample:
        return df, len(sample) if few else files.count()
    if few:
        # Parquet would reduce a list of names to its range anyway; the join below compares the names.
        names = [row.file_name for row in sample if row.file_name is not None] or [""]
        loaded = loaded.where(F.col("file_name").between(min(names), max(names)))
        files = spark.createDataFrame(sample, FILE_RANGE)
    before = loaded.groupBy("file_name").agg(
        F.min("first_line").alias("loaded_first"), F.max("last_line").alias("loaded_last")
    )
    old_files = files.join(before, "file_name")
    further = (F.col("first_line") < F.col("loaded_first")) | (F.col("last_line") > F.col("loaded_last"))
    old, more = old_files.agg(F.count(F.lit(1)), F.min(F.when(further, F.col("file_name")))).first()
    if more is not None:
        raise ValueError(f"{more} has lines beyond those loaded before; a source file must arrive whole")
    new = (len(sample) if few else files.count()) - old
    if old == 0:
        return df, new
    # Broadcast whichever name list is small, so the lines never shuffle by
    # file name (one file may hold a large share of them).
    old_files = old_files.select("file_name")
    if old <= BROADCAST_MAX_KEYS:
        return df.join(F.broadcast(old_files), "file_name", "left_anti"), new
    new_files = files.join(old_files, "file_name", "left_anti").select("file_name")
    if new <= BROADCAST_MAX_KEYS:
        return df.join(F.broadcast(new_files), "file_name", "left_semi"), new
    return df.join(new_files, "file_name", "left_semi"), new


def write_batch(
    spark: SparkSession,
    root: str,
    batch_id: str,
    data: DataFrame,
    files: DataFrame,
    partition_by: list[str] | None = None,
    file_count: int | None = None,
) -> None:
    """Publish ``data`` as batch ``batch_id``, then commit it with the ``file_ranges`` it covers.

    The commit entry lists the file names sorted, so later checks can skip the
    parts of the log outside a batch's names.  A batch of at most
    ``FILTER_MAX_FILES`` files (``file_count``, when known) is one small sorted
    file; a larger one is range-partitioned by name.
    """

    def write_data(path: str) -> None:
        writer = data.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def write_log(path: str) -> None:
        names = files.select(*FILE_RANGE.fieldNames())
        if file_count is not None and file_count <= FILTER_MAX_FILES:
            names = names.coalesce(1)
        else:
            names = names.repartitionByRange("file_name")
        names.sortWithinPartitions("file_name").write.mode("errorifexists").parquet(path)

    publish(spark, f"{data_root(root)}/batch={batch_id}", write_data)
    publish(spark, f"{log_root(root)}/batch={batch_id}", write_log)


def read_batches(
    spark: SparkSession, root: str, schema: T.StructType, ids: list[str] | None = None
) -> DataFrame | None:
    """The data of the committed batches (or of ``ids``) with a ``batch`` column, or None.

    ``schema`` lists the data columns, partition columns included, so that a
    batch without rows reads as empty rather than failing schema inference.
    """
    ids = committed_ids(spark, root) if ids is None else ids
    if not ids:
        return None
    # A committed batch whose data is gone makes the read fail: it must not pass for an empty one.
    paths = [f"{data_root(root)}/batch={i}" for i in ids]
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.StringType())])
    return spark.read.schema(full).option("basePath", data_root(root)).parquet(*paths)
