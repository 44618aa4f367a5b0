"""The strength of a beer at the time of each partner review.

Partners leave strengths out or garble them.  ``upload_strength_at_review`` fills such gaps from the typed reviews, with
what was last known of the beer at that time.

The latest earlier value is carried forward in two steps: from day to day for each beer, and within each
day from review to review.  A beer with very many reviews is so spread over its days, and nothing is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.functions.fields import field, parse_float, parse_integer, split_fields
from tapline.plans.insights import MILLISECOND_TIMES_FROM
from tapline.plans.ratings import DAY, milliseconds_within, unix_seconds
from tapline.schema import REVIEW_FIELDS
from tapline.sources.lines import data_lines
from tapline.sources.tables import read_reviews, read_upload_lines

BEER_ID, ABV, TIME = 1, 3, 10


def known_strength(abv: Column) -> Column:
    """``abv`` if it is a finite number above zero, else null."""
    return F.when((abv > 0) & (abv < float("inf")), abv)


def sent_strengths(lines: DataFrame) -> DataFrame:
    """``file_name``, ``line_no``, ``beer_id``, ``time`` and known ``abv`` of the lines that name a beer and a time."""
    fields = data_lines(lines, strip_cr=True).select("file_name", "line_no", split_fields(F.col("line")).alias("fields"))
    part = lambda index: field(F.col("fields"), index)
    return (
        fields.where(F.size("fields") == len(REVIEW_FIELDS))
        .select(
            "file_name",
            "line_no",
            parse_integer(part(BEER_ID), T.IntegerType()).alias("beer_id"),
            parse_integer(part(TIME), T.LongType()).alias("time"),
            known_strength(parse_float(part(ABV))).alias("abv"),
        )
        .where("beer_id is not null and time is not null")
    )


def fill_strengths(sent: DataFrame, reviews: DataFrame) -> DataFrame:
    """``sent`` with a missing ``abv`` taken from the beer's latest review that is not later; ``filled`` marks these.

    Of several reviews at that time the smallest strength counts.  It stays null if no review had one by then.
    """
    seen = reviews.select("beer_id", F.col("review_time").alias("time"), known_strength(F.col("abv")).alias("abv"))
    key = {
        "second": unix_seconds(F.col("time")),
        "millis": milliseconds_within(F.col("time")),
        "day": F.floor(unix_seconds(F.col("time")) / DAY),
    }
    seen = seen.where("abv is not null").withColumns(key)
    missing = sent.where("abv is null").withColumns(key)

    last = F.max_by("abv", F.struct("second", "millis", -F.col("abv")))
    days = seen.groupBy("beer_id", "day").agg(last.alias("abv"))
    days = days.unionByName(missing.select("beer_id", "day", F.lit(None).cast("float").alias("abv")).distinct())
    days = days.groupBy("beer_id", "day").agg(F.max("abv").alias("abv"))
    earlier = Window.partitionBy("beer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("beer_id", "day", F.last("abv", ignorenulls=True).over(earlier).alias("abv"))

    # Within a day: first what was carried over, then the reviews, each before the lines of the same moment.
    events = (
        carried.withColumn("step", F.lit(0))
        .unionByName(seen.drop("time").withColumn("step", F.lit(1)), allowMissingColumns=True)
        .unionByName(missing.drop("time").withColumn("step", F.lit(2)), allowMissingColumns=True)
    )
    moment = [F.asc_nulls_first("second"), F.asc_nulls_first("millis"), F.asc("step"), F.desc("abv")]
    so_far = Window.partitionBy("beer_id", "day").orderBy(*moment).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("abv", F.last("abv", ignorenulls=True).over(so_far)).where("step = 2")
    columns = ["file_name", "line_no", "beer_id", "abv"]
    return (
        sent.where("abv is not null").select(*columns, F.lit(False).alias("filled"))
        .unionByName(found.select(*columns, F.col("abv").isNotNull().alias("filled")))
    )


def upload_strength_at_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every partner review with the beer's strength at that time."""
    return fill_strengths(sent_strengths(read_upload_lines(spark, base_dir)), read_reviews(spark, base_dir))


_MS = f"CASE WHEN {{0}} < {MILLISECOND_TIMES_FROM} THEN {{0}}::HUGEINT * 1000 ELSE {{0}} END"

UPLOAD_STRENGTH_AT_REVIEW_SQL = rf"""
WITH fields AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r\z', ''), '|') AS f
  FROM (SELECT *, MIN(line_no) OVER (PARTITION BY file_name) AS first_no FROM upload_lines) WHERE line_no > first_no
),
sent AS (
  SELECT file_name, line_no, TRY_CAST(f[2] AS INTEGER) AS beer_id, TRY_CAST(f[11] AS BIGINT) AS time,
    CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[4] AS FLOAT) END AS abv
  FROM fields WHERE len(f) = 11 AND regexp_full_match(f[2], '-?[0-9]+') AND regexp_full_match(f[11], '-?[0-9]+')
),
seen AS (
  SELECT beer_id, {_MS.format("review_time")} AS ms, MIN(abv) AS abv FROM beer_reviews WHERE abv > 0 AND isfinite(abv) GROUP BY ALL
),
timed AS (
  SELECT file_name, line_no, beer_id, {_MS.format("time")} AS ms, CASE WHEN abv > 0 AND isfinite(abv) THEN abv END AS abv
  FROM sent WHERE beer_id IS NOT NULL AND time IS NOT NULL
)
SELECT file_name, line_no, t.beer_id, COALESCE(t.abv, s.abv) AS abv, t.abv IS NULL AND s.abv IS NOT NULL AS filled
FROM timed t ASOF LEFT JOIN seen s ON t.beer_id = s.beer_id AND t.ms >= s.ms
"""
