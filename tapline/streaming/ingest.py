"""Load partner uploads continuously into a typed table with a quarantine.

Spark's file source watches a landing folder of line-table files and records its
progress in the checkpoint folder.  Each micro-batch is loaded by
``load_upload_files``, which skips files already loaded and commits each batch
together with its file names, so a micro-batch that runs again after a stop
writes nothing twice: every line is written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapline.plans.uploads import load_upload_files
from tapline.streaming.average import line_stream


def start_upload_ingest(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint_dir: str,
    *,
    strip_cr: bool = False,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading upload files that land in ``source_dir`` into the table at ``table_root``."""

    def load(batch: DataFrame, epoch_id: int) -> None:
        load_upload_files(batch.sparkSession, batch, table_root, strip_cr=strip_cr)

    writer = (
        line_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
