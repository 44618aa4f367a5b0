"""How ratings split up by style, brewer and month, and when they changed.

* ``rating_subtotals`` — mean scores by style, brewer and month with all subtotals.
* ``rating_shifts`` — when each beer's rating shifted most, to spot changed recipes and bad batches.

A beer may hold a large share of all reviews.  Its running sums over time are therefore built in two steps,
over days and then within each day, so that no task holds all reviews of one beer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.plans.insights import MILLISECOND_TIMES_FROM
from tapline.sources.tables import read_reviews

DAY = 86_400
#: First second of the year 1 and of the year 10000, in Unix time.
FIRST_SECOND, END_SECOND = -62_135_596_800, 253_402_300_800
#: Strengths that differ by no more count as equal.
SAME_STRENGTH = 1e-9
#: Middle of the scores from 1 to 5.
MIDDLE = 3

LEVELS = ("style", "brewer_id", "month")


def unix_seconds(time: Column) -> Column:
    """A review time in whole seconds, rounded down if it is in milliseconds."""
    return F.when(time < MILLISECOND_TIMES_FROM, time).otherwise(F.floor(time / 1000))


def milliseconds_within(time: Column) -> Column:
    """What a review time in milliseconds has beyond its whole seconds."""
    return F.when(time < MILLISECOND_TIMES_FROM, F.lit(0)).otherwise(time % 1000)


def _dated(reviews: DataFrame) -> DataFrame:
    """``reviews`` of the years 1 to 9999, with ``second`` and ``day`` (since 1970)."""
    second = reviews.withColumn("second", unix_seconds(F.col("review_time")))
    return second.where((F.col("second") >= FIRST_SECOND) & (F.col("second") < END_SECOND)).withColumn(
        "day", F.floor(F.col("second") / DAY).cast("int")
    )


def subtotals(reviews: DataFrame) -> DataFrame:
    """Mean overall score and number of scores for every combination of ``LEVELS``, summed-up columns null.

    The finest level is aggregated first, so the eight-fold expansion is of its rows and not of the reviews.
    """
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")), "month")
    score = F.when(F.abs("overall") < float("inf"), F.col("overall").cast("double"))
    finest = _dated(reviews).groupBy("style", "brewer_id", month.alias("month")).agg(
        F.sum(score).alias("total"), F.count(score).alias("scores")
    )
    counted = finest.cube(*LEVELS).agg(F.sum("total").alias("total"), F.sum("scores").alias("review_count"))
    return counted.select(*LEVELS, F.try_divide("total", "review_count").alias("avg_overall"), "review_count")


def strongest_shifts(reviews: DataFrame) -> DataFrame:
    """Per ``beer_id``, the cut in time that best parts its scores into two levels.

    ``strength`` is the share of the scores' squared deviations that vanishes if each side has its own mean.  Of cuts
    equally strong but for rounding, the earliest is taken.  Scores outside 1 to 5 are left out, and beers
    without two different times and scores have no row.
    """
    score = F.col("overall").cast("double") - MIDDLE
    used = _dated(reviews.where("overall between 1 and 5")).select(
        "beer_id", "day", "second", milliseconds_within(F.col("review_time")).alias("millis"), score.alias("score")
    )
    moments = used.groupBy("beer_id", "day", "second", "millis").agg(F.sum("score").alias("total"), F.count("*").alias("n"))
    whole, one_day = Window.partitionBy("beer_id"), Window.partitionBy("beer_id", "day")
    by_day, within = (w.rowsBetween(Window.unboundedPreceding, -1) for w in (whole.orderBy("day"), one_day.orderBy("second", "millis")))
    # Only days and their strongest cuts are ever gathered by beer.
    daily = used.groupBy("beer_id", "day").agg(
        F.sum("score").alias("day_total"),
        F.count("*").alias("day_n"),
        F.sum(F.col("score") * F.col("score")).alias("day_squares"),
        F.min("score").alias("lowest"),
        F.max("score").alias("highest"),
    )
    days = daily.select(
        "beer_id", "day",
        F.coalesce(F.sum("day_total").over(by_day), F.lit(0.0)).alias("total_before"),
        F.coalesce(F.sum("day_n").over(by_day), F.lit(0)).alias("n_before"),
        F.sum("day_total").over(whole).alias("all_total"),
        F.sum("day_n").over(whole).alias("all_n"),
        F.sum("day_squares").over(whole).alias("squares"),
        (F.min("lowest").over(whole) != F.max("highest").over(whole)).alias("varied"),
    ).where("varied")
    cuts = (
        moments.withColumns({"total": F.coalesce(F.sum("total").over(within), F.lit(0.0)), "n": F.coalesce(F.sum("n").over(within), F.lit(0))})
        .join(days, ["beer_id", "day"])
        .withColumns({"total": F.col("total") + F.col("total_before"), "n": F.col("n") + F.col("n_before")})
        .where("n > 0")
        .withColumns({"total_after": F.col("all_total") - F.col("total"), "n_after": F.col("all_n") - F.col("n")})
    )
    common = F.col("all_total") * F.col("all_total") / F.col("all_n")
    sides = F.col("total") * F.col("total") / F.col("n") + F.col("total_after") * F.col("total_after") / F.col("n_after")
    chosen = cuts.withColumn("strength", (sides - common) / (F.col("squares") - common))
    result = F.struct("second", "millis", "strength", "total", "n", "total_after", "n_after")
    for group in (one_day, whole):  # a cut that is too weak for its day is too weak for its beer
        chosen = chosen.withColumn("greatest", F.max("strength").over(group)).where(F.col("strength") >= F.col("greatest") - SAME_STRENGTH)
    first = chosen.groupBy("beer_id").agg(F.min(result).alias("cut")).select("beer_id", "cut.*")
    return first.select(
        "beer_id",
        F.timestamp_millis(F.col("second") * 1000 + F.col("millis")).alias("shift_at"),
        "strength",
        (F.col("total") / F.col("n") + MIDDLE).alias("avg_before"),
        (F.col("total_after") / F.col("n_after") + MIDDLE).alias("avg_after"),
        F.col("n").alias("count_before"),
        F.col("n_after").alias("count_after"),
    )


def rating_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean scores of the typed reviews by style, brewer and month, with all subtotals."""
    return subtotals(read_reviews(spark, base_dir))


def rating_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """When the rating of each beer in the typed reviews shifted most."""
    return strongest_shifts(read_reviews(spark, base_dir))


_DATED = f"""
SELECT *, CASE WHEN review_time < {MILLISECOND_TIMES_FROM} THEN review_time * 1000 ELSE review_time END AS ms
FROM beer_reviews WHERE CASE WHEN review_time < {MILLISECOND_TIMES_FROM} THEN review_time ELSE review_time // 1000 END
  BETWEEN {FIRST_SECOND} AND {END_SECOND - 1}
"""

RATING_SUBTOTALS_SQL = f"""
SELECT style, brewer_id, month, AVG(overall::DOUBLE) FILTER (isfinite(overall)) AS avg_overall,
       COUNT(*) FILTER (isfinite(overall)) AS review_count
FROM (SELECT *, date_trunc('month', make_timestamp(ms * 1000))::DATE AS month FROM ({_DATED}))
GROUP BY CUBE (style, brewer_id, month)
"""

RATING_SHIFTS_SQL = f"""
WITH moments AS (
  SELECT beer_id, ms, SUM(overall::DOUBLE) AS s, COUNT(*) AS n, SUM(overall::DOUBLE * overall) AS q
  FROM ({_DATED}) WHERE overall BETWEEN 1 AND 5 GROUP BY ALL
),
cuts AS (
  SELECT beer_id, ms, SUM(s) OVER before AS s1, SUM(n) OVER before AS n1, SUM(s) OVER beer AS s, SUM(n) OVER beer AS n,
         SUM(q) OVER beer AS q
  FROM moments WINDOW beer AS (PARTITION BY beer_id),
    before AS (PARTITION BY beer_id ORDER BY ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
strengths AS (
  SELECT *, (s1 * s1 / n1 + (s - s1) * (s - s1) / (n - n1) - s * s / n) / (q - s * s / n) AS strength
  FROM cuts WHERE n1 > 0 AND q - s * s / n > 1e-9
),
best AS (SELECT *, MAX(strength) OVER (PARTITION BY beer_id) AS greatest FROM strengths)
SELECT beer_id, make_timestamp(ms * 1000) AS shift_at, strength, s1 / n1 AS avg_before, (s - s1) / (n - n1) AS avg_after,
       n1::BIGINT AS count_before, (n - n1)::BIGINT AS count_after
FROM best WHERE strength >= greatest - {SAME_STRENGTH}
QUALIFY ROW_NUMBER() OVER (PARTITION BY beer_id ORDER BY ms) = 1
"""
