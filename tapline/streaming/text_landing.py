"""Take in plain-text partner files as they land: load their lines and keep totals current.

Each micro-batch holds whole files and numbers their lines exactly, however Spark splits them.  A
batch is first loaded into the typed table with its quarantine and then merged into the totals.
Both remember which files they hold, so a batch that runs again after a stop adds nothing twice and
skips nothing.

Partners send many small files, so what a file costs counts more than its lines: each is opened
once, and files are listed by a few tasks instead of one task for each.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapline.plans.uploads import load_upload_files
from tapline.session import list_with_few_tasks
from tapline.sources.text_files import block_offsets, number_lines, placed_rows
from tapline.streaming.totals import merge_new_files

#: Files taken in by one micro-batch at most; the Spark driver holds their names.
FILES_PER_BATCH = 10_000


def landed_rows(spark: SparkSession, source_dir: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The ``placed_rows`` of each text file that lands under ``source_dir`` or its subfolders, as a stream."""
    reader = spark.readStream.option("recursiveFileLookup", True).option("lineSep", "\n")
    return placed_rows(reader.option("maxFilesPerTrigger", max_files_per_trigger).text(source_dir))


def table_roots(root: str) -> tuple[str, str]:
    """The roots of the loaded lines and of the totals below ``root``."""
    return f"{root.rstrip('/')}/reviews", f"{root.rstrip('/')}/totals"


def start_text_landing(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint_dir: str,
    *,
    strip_cr: bool = False,
    max_files_per_trigger: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Start taking in the text files that land in ``source_dir``.

    Read the results with ``loaded_reviews`` and ``quarantined_lines`` on the first of
    ``table_roots(root)``, and with ``latest_totals`` on the second.
    """
    reviews, totals = table_roots(root)

    def take_in(batch: DataFrame, epoch_id: int) -> None:
        # Loading and merging go over the lines many times; the files are read only once.
        rows = batch.persist(StorageLevel.DISK_ONLY)
        blocks = block_offsets(rows).persist(StorageLevel.DISK_ONLY)
        try:
            lines = number_lines(rows, blocks)
            load_upload_files(batch.sparkSession, lines, reviews, strip_cr=strip_cr)
            merge_new_files(batch.sparkSession, lines, totals, valid_only=True, strip_cr=strip_cr)
        finally:
            blocks.unpersist()
            rows.unpersist()

    list_with_few_tasks(spark)  # lasting, as the stream lists files for as long as it runs
    writer = landed_rows(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(take_in)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
