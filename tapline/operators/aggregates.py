"""Per-key sums, counts and means over review rows.

Every aggregate here is a built-in Spark aggregate, so it runs as a partial
aggregate on each input partition followed by one shuffle of the partial
results by key.  A hot key (one name can hold a large share of all reviews)
collapses to one partial row per input partition before the shuffle, so it
needs no salting.

Sums and means are computed in double precision over 32-bit float scores.  A
mean ignores null measures and is NaN when any measure is NaN; it is null when
all measures of a group are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.schema import SCORE_COLUMNS


def resolve_column(df: DataFrame, column: str | int) -> str:
    """A column given by name, or by 0-based position over ``df``'s columns."""
    if isinstance(column, bool) or not isinstance(column, (str, int)):
        raise TypeError(f"column must be a name or a 0-based position, got {column!r}")
    if isinstance(column, int):
        if not 0 <= column < len(df.columns):
            raise IndexError(
                f"column position {column} is outside the {len(df.columns)} columns"
            )
        return df.columns[column]
    if column not in df.columns:
        raise ValueError(f"no column {column!r} among {df.columns}")
    return column


def project_measure(df: DataFrame, key: str | int = "name", value: str | int = "overall") -> DataFrame:
    """Each row's key, its measure and a constant 1: the input of a sum-and-count."""
    key, value = resolve_column(df, key), resolve_column(df, value)
    return df.select(key, value, F.lit(1).cast(T.LongType()).alias("one"))


def grouped_sums(df: DataFrame, key: str | int, *values: str | int) -> DataFrame:
    """Per key, the sum of each measure, named ``sum_<measure>`` (double)."""
    key = resolve_column(df, key)
    cols = [resolve_column(df, v) for v in values]
    return df.groupBy(key).agg(
        *[F.sum(F.col(c).cast(T.DoubleType())).alias(f"sum_{c}") for c in cols]
    )


def grouped_sum_and_count(df: DataFrame, key: str | int = "name", value: str | int = "overall") -> DataFrame:
    """Per key, the sum of the measure and, as a further sum of 1, the number of rows."""
    key, value = resolve_column(df, key), resolve_column(df, value)
    projected = project_measure(df, key, value)
    return projected.groupBy(key).agg(
        F.sum(F.col(value).cast(T.DoubleType())).alias(f"sum_{value}"),
        F.sum("one").cast(T.LongType()).alias("review_count"),
    )


def mean_from_sums(sums: DataFrame, key: str, total: str, count: str = "review_count", mean: str | None = None) -> DataFrame:
    """Divide a summed measure by a row count after aggregating; keeps key and count."""
    mean = mean or ("avg_" + total.removeprefix("sum_"))
    return sums.select(
        key,
        (F.col(total) / F.col(count).cast(T.DoubleType())).alias(mean),
        F.col(count),
    )


def average_with_count(df: DataFrame, key: str | int = "name", value: str | int = "overall") -> DataFrame:
    """Per key, the mean of the non-null measure values and their number.

    The count is the mean's divisor.  Columns: key, ``avg_<measure>``,
    ``review_count``.
    """
    key, value = resolve_column(df, key), resolve_column(df, value)
    return df.groupBy(key).agg(
        F.avg(F.col(value).cast(T.DoubleType())).alias(f"avg_{value}"),
        F.count(value).alias("review_count"),
    )


def score_averages(df: DataFrame, key: str = "name", scores: list[str] = SCORE_COLUMNS) -> DataFrame:
    """Per key, the mean of each score in one pass, plus the number of rows."""
    return df.groupBy(key).agg(
        *[F.avg(F.col(s).cast(T.DoubleType())).alias(f"avg_{s}") for s in scores],
        F.count(F.lit(1)).alias("review_count"),
    )


def name_collisions(df: DataFrame, key: str = "name", ident: str = "beer_id") -> DataFrame:
    """Keys shared by two or more distinct ids, with their id count and row count.

    Two partial aggregates: rows per (key, id), then ids and rows per key.  A hot
    key with few ids stays a handful of rows after the first.
    """
    per_id = df.groupBy(key, ident).agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_id.groupBy(key)
        .agg(
            F.count(F.col(ident)).alias("beer_count"),
            F.sum("rows").cast(T.LongType()).alias("review_count"),
        )
        .where(F.col("beer_count") >= 2)
    )
