"""Delimited text output: per-key results as '|'-separated files with a header line.

Each output file starts with the header (the column names joined by the
separator), then one line per row, ended by ``\\n``.  Nothing is quoted or
escaped and text is written exactly: no trimming and no marker for the empty
string.  A null number is an empty field and NaN is ``NaN``.  Because nothing is
quoted, text holding the separator or a line break cannot be written faithfully
and fails the job before any output appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.functions.fields import split_fields
from tapline.sources.publish import publish
from tapline.sources.text_files import read_text_lines


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def guard_text(df: DataFrame, separator: str) -> DataFrame:
    """``df``; the job fails on values that delimited text cannot hold.

    These are texts with the separator or a line break, and an empty value in the only column.
    """
    checks = []
    for name in _text_columns(df):
        col = F.col(name)
        bad = col.contains(separator) | col.contains("\r") | col.contains("\n")
        checks.append(
            F.when(
                bad,
                F.raise_error(
                    F.concat(
                        F.lit(f"{name} holds the separator or a line break and cannot be written: "),
                        col,
                    )
                ),
            )
        )
    if len(df.columns) == 1:
        # Spark's writer leaves out a line without any character.
        empty = F.coalesce(F.col(df.columns[0]).cast(T.StringType()), F.lit("")) == ""
        checks.append(F.when(empty, F.raise_error(F.lit("a single column cannot hold empty values: no line would show them"))))
    if not checks:
        return df
    return df.where(F.coalesce(*checks, F.lit(True)))


def write_delimited(
    spark: SparkSession, df: DataFrame, location: str, separator: str = "|"
) -> str:
    """Write ``df`` as delimited text files into the new folder ``location``.

    Fails if ``location`` exists.  Numbers are written as Spark renders them
    (doubles in Java's shortest round-trip form), so they read back exactly.
    """
    as_text = guard_text(df, separator).select(
        *[F.col(f.name).cast(T.StringType()).alias(f.name) for f in df.schema.fields]
    )

    def write(path: str) -> None:
        (
            as_text.write.option("sep", separator)
            .option("header", True)
            # Text never holds a carriage return, so no value is quoted or taken for a comment.
            .option("quote", "\r")
            .option("comment", "\r")
            .option("escapeQuotes", False)
            .option("quoteAll", False)
            .option("emptyValue", "")
            .option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("lineSep", "\n")
            .option("encoding", "UTF-8")
            .csv(path)
        )

    return publish(spark, location, write)


def read_delimited(
    spark: SparkSession, location: str, schema: T.StructType, separator: str = "|"
) -> DataFrame:
    """Read files written by ``write_delimited`` back into typed columns.

    Each file's first line is its header and is skipped.  Empty numeric fields
    read as null; text fields keep the empty string.
    """
    lines = read_text_lines(spark, location).where(F.col("line_no") > 1)
    fields = split_fields(F.col("line"), separator)
    typed = []
    for i, f in enumerate(schema.fields):
        text = F.get(fields, i)
        if isinstance(f.dataType, T.StringType):
            typed.append(text.alias(f.name))
        else:
            typed.append(F.when(text != "", text.try_cast(f.dataType)).alias(f.name))
    return lines.select(*typed)
