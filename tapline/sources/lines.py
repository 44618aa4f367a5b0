"""Line tables: text files held line by line as (file_name, line_no, line, arrived_at).

A file is the rows of one ``file_name`` in ``line_no`` order.  Readers of review
files skip each file's first line (the header, whatever it holds) and empty lines;
every other line is a data line.

The first line of a file is the row with its smallest ``line_no``, found by one
aggregate per file (combined map-side, so one huge file costs no more than a
small one).  Files normally all number their lines from the same number n; the
rest is then a plain filter ``line_no > n`` that reaches the Parquet scan.  If
they do not, only lines up to the largest first ``line_no`` of any file can be
first lines, and only those go through an anti-join on ``(file_name, line_no)``.
That key is unique per line, so one file holding a third of all lines still
spreads evenly over the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strip_carriage_return(line: Column) -> Column:
    """``line`` without one trailing carriage return (CRLF files)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def first_line_keys(lines: DataFrame) -> DataFrame:
    """(file_name, line_no) of each file's first line."""
    return lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))


def drop_first_lines(lines: DataFrame) -> DataFrame:
    """All rows of ``lines`` except each file's first line."""
    firsts = first_line_keys(lines)
    lowest, highest = firsts.agg(F.min("line_no"), F.max("line_no")).first()
    if lowest is None:
        return lines
    later = lines.where(F.col("line_no") > F.lit(highest))
    if lowest == highest:
        return later
    early = lines.where(F.col("line_no") <= F.lit(highest))
    return later.unionByName(early.join(firsts, ["file_name", "line_no"], "left_anti"))


def data_lines(
    lines: DataFrame,
    *,
    skip_first_line: bool = True,
    strip_cr: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """The data lines of a line table: (file_name, line_no, line, arrived_at, stored_line).

    ``strip_cr`` first removes one trailing carriage return from every line, so
    files with ``\\r\\n`` line endings read like ``\\n`` files; ``stored_line``
    keeps the line exactly as stored.  Then each file's first line (if
    ``skip_first_line``) and all empty lines are dropped.  ``partitions`` deals the
    lines over so many tasks, which pays only for input that Spark cannot split.
    """
    rows = lines.select("file_name", "line_no", "line", "arrived_at", F.col("line").alias("stored_line"))
    if skip_first_line:
        rows = drop_first_lines(rows)
    if strip_cr:
        rows = rows.withColumn("line", strip_carriage_return(F.col("line")))
    rows = rows.where(F.col("line") != "")
    return rows.repartition(partitions) if partitions else rows
