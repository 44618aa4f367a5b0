"""Read raw text files into a line table: (file_name, line_no, line, arrived_at).

Spark's text reader splits large files into blocks read by different tasks and
gives neither line numbers nor whole files.  Line numbers come from three facts
it does give: each row's file and block start (``_metadata``), that a task reads
its blocks' lines in order, and that ``monotonically_increasing_id`` increases
along a task's rows.  So a line's number is the count of lines in the earlier
blocks of its file plus its position in its own block.  The per-block table
(first row id and line count of each block) has one row per block, not per
line: it is counted, broadcast under a bound, and joined back map-side; with
more blocks than the bound it is joined by (file, block) — a key that holds at
most one block of lines, so it cannot skew.  No file passes through one task or
one row, however large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of file blocks whose offsets are broadcast (about 100 bytes each).
BROADCAST_MAX_BLOCKS = 1_000_000


def placed_rows(text: DataFrame) -> DataFrame:
    """The rows of a text source, read at once or as a stream, with the file and block that each comes from."""
    return text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").cast(T.TimestampType()).alias("arrived_at"),
        F.col("value").alias("line"),
    )


def block_offsets(rows: DataFrame) -> DataFrame:
    """Per block of ``placed_rows``, its first row id and the number of lines in its file's earlier blocks."""
    blocks = rows.withColumn("row_id", F.monotonically_increasing_id()).groupBy("file_name", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return blocks.select(
        "file_name",
        "block_start",
        "first_row_id",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
    )


def number_lines(rows: DataFrame, blocks: DataFrame, *, broadcast_max_blocks: int = BROADCAST_MAX_BLOCKS) -> DataFrame:
    """The line table of ``placed_rows``, given their ``block_offsets``."""
    if blocks.count() <= broadcast_max_blocks:
        blocks = F.broadcast(blocks)
    numbered = rows.withColumn("row_id", F.monotonically_increasing_id()).join(blocks, ["file_name", "block_start"])
    return numbered.select(
        "file_name",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "line",
        "arrived_at",
    )


def read_text_lines(
    spark: SparkSession,
    location: str | list[str],
    *,
    line_separator: str = "\n",
    broadcast_max_blocks: int = BROADCAST_MAX_BLOCKS,
) -> DataFrame:
    """The UTF-8 text files under ``location`` (one or several) as a line table, one row per physical line.

    Lines end at ``line_separator`` only (so a carriage return before ``\\n``
    stays in the line, as a CRLF-aware reader expects); empty lines are kept.
    ``file_name`` is the file's path and ``arrived_at`` its modification time.
    """
    rows = placed_rows(spark.read.option("lineSep", line_separator).text(location))
    return number_lines(rows, block_offsets(rows), broadcast_max_blocks=broadcast_max_blocks)
