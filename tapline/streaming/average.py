"""Keep per-name means current as review files arrive, with Structured Streaming.

The source is a folder where whole review files land as Parquet line tables
(file_name, line_no, line, arrived_at).  Spark's file source turns newly landed
files into micro-batches and records its progress in the checkpoint folder; each
micro-batch is merged into the running totals by ``merge_new_files``.  Merges
are keyed by source file name, so a micro-batch that runs again after a stop
finds its files already merged and changes nothing: each file counts exactly
once.  Late files are merged whenever they arrive; nothing is dropped for
lateness.

Why ``foreachBatch`` rather than a streaming aggregation: skipping each file's
first line needs a per-file aggregate joined back to the lines, which a
streaming plan cannot do before its own aggregate, whereas a micro-batch is an
ordinary DataFrame whose files arrived whole.  The totals then live in a table
that any batch job can read, and keeping them keyed by source file makes the
sink exactly-once without relying on the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapline.schema import LINES_SCHEMA
from tapline.streaming.totals import latest_totals, merge_new_files, totals_with_mean


def line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed line-table files under ``source_dir`` as a stream."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_running_totals(
    spark: SparkSession,
    source_dir: str,
    totals_root: str,
    checkpoint_dir: str,
    *,
    valid_only: bool = False,
    strip_cr: bool = False,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging files that land in ``source_dir`` into the totals at ``totals_root``.

    ``valid_only`` skips malformed lines (partner uploads); otherwise every data
    line must be a well-formed review.  With ``available_now`` the query stops
    once everything landed so far is merged; otherwise it keeps watching.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_new_files(batch.sparkSession, batch, totals_root, valid_only=valid_only, strip_cr=strip_cr)

    writer = (
        line_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_means(spark: SparkSession, totals_root: str) -> DataFrame:
    """name, avg_overall, review_count as of the last merged micro-batch."""
    return totals_with_mean(latest_totals(spark, totals_root)).select(
        "name", "avg_overall", "review_count"
    )
