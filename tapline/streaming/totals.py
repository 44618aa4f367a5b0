"""Running per-name totals, merged batch by batch from arriving review files.

The totals table is keyed by name and holds the summed overall score and the
number of reviews; means are read from it.  Each merge:

1. keeps only files not merged before (file names anti-joined with the merge log),
2. computes per-name partial sums and counts for their data lines (a partial
   aggregate, so a hot name costs one row per input partition),
3. upserts them into the latest totals: union and re-aggregate by name, which
   shuffles only the totals (bounded by the number of names) and the partials,
4. writes the new totals as a batch and commits it with the merged file names.

A file merged once is never merged again, even when a merge reruns after a
stop, because the commit entry that publishes new totals also records its files.
Each snapshot is read back from storage, so lineage never grows across merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.operators.validation import parse_strict, split_valid
from tapline.session import fresh_dir
from tapline.sources.batches import (
    committed_files,
    committed_ids,
    file_ranges,
    new_batch_id,
    read_batches,
    unloaded_files,
    write_batch,
)
from tapline.sources.lines import data_lines
from tapline.sources.tables import read_review_lines

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("sum_overall", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
    ]
)


def latest_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals table as of the last committed merge: name, sum_overall, review_count."""
    ids = committed_ids(spark, root)
    rows = read_batches(spark, root, TOTALS_SCHEMA, ids[-1:]) if ids else None
    if rows is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return rows.select(*TOTALS_SCHEMA.fieldNames())


def totals_with_mean(totals: DataFrame) -> DataFrame:
    """Totals plus avg_overall = sum_overall / review_count."""
    return totals.select(
        "name",
        "sum_overall",
        "review_count",
        (F.col("sum_overall") / F.col("review_count").cast(T.DoubleType())).alias("avg_overall"),
    )


def partial_totals(data: DataFrame, *, valid_only: bool) -> DataFrame:
    """Per-name sum of overall and count of data lines.

    ``valid_only`` leaves malformed lines out; otherwise every data line must be
    a well-formed review and a malformed one fails the merge.
    """
    if valid_only:
        reviews, _ = split_valid(data)
    else:
        reviews = parse_strict(data)
    return reviews.groupBy("name").agg(
        F.sum(F.col("overall").cast(T.DoubleType())).alias("sum_overall"),
        F.count(F.lit(1)).alias("review_count"),
    )


def merge_new_files(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    *,
    valid_only: bool = False,
    strip_cr: bool = False,
) -> str | None:
    """Merge the files of ``lines`` not merged before into the totals at ``root``.

    Returns the id of the committed merge, or None when there was nothing new.
    """
    new, new_files = unloaded_files(lines, committed_files(spark, root))
    if new_files == 0:
        return None
    files = file_ranges(new)
    partial = partial_totals(data_lines(new, strip_cr=strip_cr), valid_only=valid_only)
    merged = (
        latest_totals(spark, root)
        .unionByName(partial)
        .groupBy("name")
        .agg(
            F.sum("sum_overall").alias("sum_overall"),
            F.sum("review_count").cast(T.LongType()).alias("review_count"),
        )
    )
    batch_id = new_batch_id(spark, root)
    write_batch(spark, root, batch_id, merged, files, file_count=new_files)
    return batch_id


def merge_in_arrival_order(
    spark: SparkSession, lines: DataFrame, root: str, windows: int = 3, **options
) -> list[str]:
    """Merge the files of ``lines`` in up to ``windows`` batches of increasing ``arrived_at``.

    Window bounds are approximate quantiles of the arrival time (one small job);
    the windows are disjoint ranges and every line of a file shares its arrival
    time, so each file lands whole in exactly one batch.  Returns the ids of the
    merges made.
    """
    t = F.col("arrived_at").cast(T.DoubleType())
    probs = [i / windows for i in range(1, windows)]
    bounds = sorted(set(lines.select(t.alias("t")).approxQuantile("t", probs, 0.01)))
    edges = [None, *bounds, None]
    made = []
    for low, high in zip(edges, edges[1:]):
        window = lines
        if low is not None:
            window = window.where((t > F.lit(low)) | (t.isNull() if high is None else F.lit(False)))
        if high is not None:
            window = window.where(t <= F.lit(high))
        batch = merge_new_files(spark, window, root, **options)
        if batch:
            made.append(batch)
    return made


def running_totals_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the export files into a new totals table in arrival order, then once more.

    The repeated merge finds every file already merged and changes nothing.
    Returns name, sum_overall, review_count and avg_overall.
    """
    root = fresh_dir(spark, "totals")
    lines = read_review_lines(spark, base_dir)
    merge_in_arrival_order(spark, lines, root, windows=2)
    merge_new_files(spark, lines, root)
    return totals_with_mean(latest_totals(spark, root))
