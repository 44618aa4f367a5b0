"""Further reports for the people who run the review pipeline.

* ``partner_upload_quality`` — which partners send files that cannot be accepted.
* ``normalized_name_average`` — the name-keyed report with spelling variants
  (case, surrounding spaces) folded together, to show how much the exact-name
  report splits one beer.
* ``monthly_average_by_name`` — rating trends per name and calendar month.
* ``duplicate_submissions`` — reviews submitted twice, and what they do to the mean.
* ``reexported_files``, ``reuploaded_files`` — export or upload files that repeat an
  earlier file's data lines.
* ``top_rated_by_style`` — the best-rated names of each style.
* ``review_time_units`` — reviews whose time was stored in milliseconds.

Each is built from built-in aggregates (combined map-side before their shuffle)
over one table; the top-k report ranks with a window after aggregating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.operators.validation import file_verdicts
from tapline.sources.lines import data_lines
from tapline.sources.tables import read_review_lines, read_reviews, read_upload_lines

# review_time values above this are taken as milliseconds: in seconds they
# would lie after the year 5000.
MILLISECOND_TIMES_FROM = 100_000_000_000


def partner_of(file_name: Column) -> Column:
    """The partner id: the second '/'-separated segment of an upload's file name."""
    return F.get(F.split(file_name, "/", -1), 1)


def upload_quality_by_partner(lines: DataFrame) -> DataFrame:
    """Per partner: files, data lines, malformed lines and files acceptable whole."""
    verdicts = file_verdicts(lines, data_lines(lines))
    return verdicts.groupBy(partner_of(F.col("file_name")).alias("partner")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("data_lines").cast(T.LongType()).alias("data_lines"),
        F.sum("bad_lines").cast(T.LongType()).alias("bad_lines"),
        F.count_if(F.col("accepted")).alias("accepted_files"),
    )


def name_key(name: Column) -> Column:
    """A name with surrounding spaces removed and case folded."""
    return F.lower(F.trim(name))


def average_by_folded_name(reviews: DataFrame) -> DataFrame:
    """Mean overall score and count per folded name, and how many spellings it merges.

    Two partial aggregates: per (folded name, spelling), then per folded name.
    """
    per_spelling = reviews.groupBy(name_key(F.col("name")).alias("name_key"), "name").agg(
        F.sum(F.col("overall").cast(T.DoubleType())).alias("total"),
        F.count("overall").alias("n"),
    )
    return per_spelling.groupBy("name_key").agg(
        F.try_divide(F.sum("total"), F.sum("n").cast(T.DoubleType())).alias("avg_overall"),
        F.sum("n").cast(T.LongType()).alias("review_count"),
        F.count(F.lit(1)).alias("spellings"),
    )


def review_seconds(review_time: Column) -> Column:
    """Review time in seconds, reading implausibly large values as milliseconds."""
    return F.when(review_time >= F.lit(MILLISECOND_TIMES_FROM), F.floor(review_time / 1000)).otherwise(
        review_time
    ).cast(T.LongType())


# Seconds from 1970 of the first and last instants of years 1 to 9999.
FIRST_SECOND = -62135596800
LAST_SECOND = 253402300799


def review_date(review_time: Column) -> Column:
    """UTC date of a review (independent of the session time zone); null outside years 1-9999."""
    seconds = review_seconds(review_time)
    days = F.floor(seconds / 86400).cast(T.IntegerType())
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), F.date_from_unix_date(days))


def review_month(review_time: Column) -> Column:
    """First day of the UTC calendar month of a review; null outside years 1-9999."""
    return F.trunc(review_date(review_time), "month")


def monthly_averages(reviews: DataFrame) -> DataFrame:
    """Mean overall score and count of scored reviews per name and month."""
    return reviews.groupBy("name", review_month(F.col("review_time")).alias("month")).agg(
        F.avg(F.col("overall").cast(T.DoubleType())).alias("avg_overall"),
        F.count("overall").alias("review_count"),
    )


def partner_upload_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload partner: files, data lines, malformed lines and files accepted whole."""
    return upload_quality_by_partner(read_upload_lines(spark, base_dir))


def normalized_name_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean overall score and count per name with case and surrounding spaces folded."""
    return average_by_folded_name(read_reviews(spark, base_dir))


def monthly_average_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean overall score and count per name and calendar month of the review."""
    return monthly_averages(read_reviews(spark, base_dir))


def repeated_submissions(reviews: DataFrame) -> DataFrame:
    """Per name: rows, rows that repeat an identical earlier row, and the mean with and without them.

    Identical rows are grouped on all columns (one shuffle; distinct rows spread
    evenly whatever the name), then folded per name.
    """
    copies = reviews.groupBy(*reviews.columns).agg(F.count(F.lit(1)).alias("copies"))
    overall = F.col("overall").cast(T.DoubleType())
    scored = F.col("overall").isNotNull()
    return copies.groupBy("name").agg(
        F.sum("copies").cast(T.LongType()).alias("review_count"),
        F.sum(F.col("copies") - 1).cast(T.LongType()).alias("repeat_count"),
        (F.sum(overall * F.col("copies")) / F.sum(F.when(scored, F.col("copies")))).alias("avg_overall"),
        F.avg(overall).alias("avg_overall_without_repeats"),
    )


def file_fingerprints(data: DataFrame) -> DataFrame:
    """Per file: its number of data lines and an order-independent fingerprint of them.

    Two 64-bit hashes of each line are combined by exclusive-or and by exact sum,
    so files holding the same data lines in any order share a fingerprint; files
    with different lines share one only by a coincidence of both hashes.
    """
    h1 = F.xxhash64(F.col("line"))
    h2 = F.xxhash64(F.lit("tapline"), F.col("line"))
    return data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.bit_xor(h1).alias("fp_xor"),
        F.sum(h2.cast(T.DecimalType(38, 0))).alias("fp_sum"),
        F.min("arrived_at").alias("arrived_at"),
    )


def repeated_files(lines: DataFrame) -> DataFrame:
    """Files whose data lines repeat those of an earlier file under another name.

    Each such file is listed with the earliest file (by arrival, then name) that
    holds the same data lines.  Files are grouped by fingerprint with an
    aggregate, so a fingerprint shared by many files costs one row per file and
    no pairs are formed.
    """
    prints = file_fingerprints(data_lines(lines)).where(F.col("data_lines") > 0)
    key = ["data_lines", "fp_xor", "fp_sum"]
    first = prints.groupBy(*key).agg(
        F.min(F.struct("arrived_at", "file_name")).alias("first"), F.count(F.lit(1)).alias("files")
    ).where(F.col("files") > 1)
    return (
        prints.join(first, key)
        .where(F.col("file_name") != F.col("first.file_name"))
        .select(
            "file_name",
            F.col("first.file_name").alias("earlier_file_name"),
            "data_lines",
            "arrived_at",
            F.col("first.arrived_at").alias("earlier_arrived_at"),
        )
    )


def duplicate_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per name: reviews, exact repeats, and the mean overall score with and without them."""
    return repeated_submissions(read_reviews(spark, base_dir))


def reexported_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export files that repeat an earlier export's data lines, with that earlier file."""
    return repeated_files(read_review_lines(spark, base_dir))


def top_rated(
    reviews: DataFrame, group: str = "style", key: str = "name", top: int = 10, min_reviews: int = 10
) -> DataFrame:
    """Per ``group``, the ``top`` keys by mean overall score among keys with enough scored reviews.

    Ranking happens after aggregating per (group, key), so each window partition
    holds one row per key of a group however many reviews the group has.  Ties
    are broken by more reviews, then by key, so the ranking is deterministic.  NaN
    scores are left out: they say nothing, and one would rank its key first.
    """
    scored = reviews.where(~F.isnan("overall"))
    means = average_by(scored, [group, key]).where(F.col("review_count") >= min_reviews)
    order = Window.partitionBy(group).orderBy(
        F.col("avg_overall").desc(), F.col("review_count").desc(), F.col(key).asc()
    )
    return (
        means.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select(group, "rank", key, "avg_overall", "review_count")
    )


def average_by(reviews: DataFrame, keys: list[str]) -> DataFrame:
    """Mean overall score and count of scored reviews per combination of ``keys``."""
    return reviews.groupBy(*keys).agg(
        F.avg(F.col("overall").cast(T.DoubleType())).alias("avg_overall"),
        F.count("overall").alias("review_count"),
    )


def top_rated_by_style(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per style, the ten best-rated names among those with at least ten scored reviews."""
    return top_rated(read_reviews(spark, base_dir))


def millisecond_times(reviews: DataFrame) -> DataFrame:
    """Reviews whose review_time is in milliseconds, with the time read both ways.

    The filter on review_time reaches the Parquet scan, so row groups whose
    times are all plausible seconds are skipped.
    """
    seconds = review_seconds(F.col("review_time"))
    return reviews.where(F.col("review_time") >= F.lit(MILLISECOND_TIMES_FROM)).select(
        "name",
        "beer_id",
        "brewer_id",
        "review_time",
        seconds.alias("review_seconds"),
        review_date(F.col("review_time")).alias("review_date"),
    )


def review_time_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews stored with a millisecond review_time, with seconds and UTC date."""
    return millisecond_times(read_reviews(spark, base_dir))


def reuploaded_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partner upload files that repeat an earlier upload's data lines, with that earlier file."""
    return repeated_files(read_upload_lines(spark, base_dir))
