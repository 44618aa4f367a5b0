r"""Reports that compare partner files with the review exports, or read all of them together.

* ``partner_name_mapping`` — names a partner sends that the exports do not know.
* ``partner_score_level`` — whether a partner scores the same beers higher or lower than the exports.
* ``review_average_all_sources`` — one rating per name over every file received.

Lines are counted per name first (combined map-side), so joins and later steps see one row per name
and partner however many reviews a popular beer has.  The SQL constants state for DuckDB what each
query returns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.functions.fields import field, parse_float, split_fields
from tapline.operators.validation import split_valid
from tapline.plans.insights import file_fingerprints, partner_of
from tapline.schema import REVIEW_FIELDS
from tapline.session import fresh_dir
from tapline.sources.batches import BROADCAST_MAX_KEYS
from tapline.sources.lines import data_lines
from tapline.sources.publish import publish
from tapline.sources.tables import read_review_lines, read_table

PARTNER_TABLES = ("upload_lines", "backfill_lines")
ALL_TABLES = ("review_lines", *PARTNER_TABLES)

NAME, OVERALL = 0, 9


def folded_name(name: Column) -> Column:
    """``name`` without outer spaces and case-folded; equal for names that differ in nothing else.

    Upper and then lower case folds every character as Unicode does but two: the dotless i would
    meet the plain one, and the capital sharp s would miss ``ss``.
    """
    upper = F.upper(F.translate(F.trim(name), "ı", "\ufdd0"))
    return F.lower(F.replace(upper, F.lit("ẞ"), F.lit("SS")))


def named_scores(lines: DataFrame) -> DataFrame:
    """``partner``, ``name`` and ``overall`` of every data line with eleven fields.

    ``overall`` is null where it is no finite decimal number; other fields may be malformed.
    """
    fields = data_lines(lines).select("file_name", split_fields(F.col("line")).alias("fields"))
    score = parse_float(field(F.col("fields"), OVERALL)).cast(T.DoubleType())
    return (
        fields.where(F.size("fields") == len(REVIEW_FIELDS))
        .select(
            F.coalesce(partner_of(F.col("file_name")), F.lit("")).alias("partner"),
            field(F.col("fields"), NAME).alias("name"),
            score.alias("overall"),
        )
        .withColumn("overall", F.when(F.abs("overall") < float("inf"), F.col("overall")))
    )


def unknown_names(exports: DataFrame, partner_lines: DataFrame) -> DataFrame:
    """Per partner, the names that match no export name but for case and outer spaces."""
    known = exports.select("name").distinct().select(folded_name(F.col("name")).alias("folded")).distinct()
    sent = partner_lines.groupBy("partner", "name").agg(F.count(F.lit(1)).alias("review_count"))
    return sent.join(known, folded_name(F.col("name")) == F.col("folded"), "left_anti")


def score_levels(exports: DataFrame, partner_lines: DataFrame) -> DataFrame:
    """Per partner, the mean score of the names that the exports score too, and the exports' mean for them."""
    means = exports.groupBy("name").agg(F.avg("overall").alias("export_mean")).where("export_mean is not null")
    sent = partner_lines.groupBy("partner", "name").agg(F.sum("overall").alias("total"), F.count("overall").alias("n"))
    return (
        sent.where("n > 0")
        .join(means, "name")
        .groupBy("partner")
        .agg(
            (F.sum("total") / F.sum("n")).alias("avg_overall"),
            (F.sum(F.col("export_mean") * F.col("n")) / F.sum("n")).alias("expected_overall"),
            F.sum("n").alias("review_count"),
        )
    )


def distinct_files(data: DataFrame) -> DataFrame:
    """The data lines of ``data`` without files that hold the same lines as another one, in any order.

    Of such files the one that arrived first stays.  Only the names of repeated files are joined with the lines, as a
    broadcast unless there are more than ``BROADCAST_MAX_KEYS``, so that lines do not shuffle by file.
    """
    key = ["data_lines", "fp_xor", "fp_sum"]
    prints = file_fingerprints(data)
    first = prints.groupBy(*key).agg(F.min(F.struct("arrived_at", "file_name")).alias("first"), F.count("*").alias("files"))
    again = prints.join(first.where("files > 1"), key).where(F.col("file_name") != F.col("first.file_name"))
    names = again.select("file_name")
    few = names.limit(BROADCAST_MAX_KEYS + 1).collect()
    if len(few) <= BROADCAST_MAX_KEYS:
        names = F.broadcast(data.sparkSession.createDataFrame(few, names.schema))
    return data.join(names, "file_name", "left_anti")


def rate_all_files(spark: SparkSession, sources: dict[str, DataFrame], output_location: str) -> str:
    """Write each name's mean score and count over the files of several line tables, and a quarantine.

    ``output_location`` gets two tables at once or none: ``averages`` (``name``, ``avg_overall``,
    ``review_count``) and ``quarantine`` (``file_name``, ``line_no``, ``line``, ``reason``; file names
    start with their source's name and a colon).  Files sent again, under whatever name or source,
    count once.  Scores that are no finite number are left out of mean and count.
    """
    data = reduce(
        DataFrame.unionByName,
        (
            data_lines(lines).withColumn("file_name", F.concat_ws(":", F.lit(source), "file_name"))
            for source, lines in sources.items()
        ),
    )
    valid, quarantine = split_valid(distinct_files(data))
    score = F.when(F.abs("overall") < float("inf"), F.col("overall").cast(T.DoubleType()))
    averages = valid.groupBy("name").agg(F.avg(score).alias("avg_overall"), F.count(score).alias("review_count"))

    def write(folder: str) -> None:
        quarantine.write.parquet(f"{folder}/quarantine")
        averages.write.parquet(f"{folder}/averages")

    return publish(spark, output_location, write)


# Named queries over a table folder.


def _partner_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, (named_scores(read_table(spark, base_dir, name)) for name in PARTNER_TABLES))


def partner_name_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partner, the names it sends that match no export name, with their number of lines."""
    return unknown_names(named_scores(read_review_lines(spark, base_dir)), _partner_scores(spark, base_dir))


def partner_score_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partner, its mean overall score beside what the exports give the same beers."""
    return score_levels(named_scores(read_review_lines(spark, base_dir)), _partner_scores(spark, base_dir))


def review_average_all_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate all names over exports, uploads and backfills; read the written averages back."""
    sources = {name: read_table(spark, base_dir, name) for name in ALL_TABLES}
    out = rate_all_files(spark, sources, fresh_dir(spark, "all-sources"))
    return spark.read.parquet(f"{out}/averages")


_FIELDS_OF = """
SELECT '{0}:' || file_name AS file, file_name, line, string_split(line, '|') AS f FROM (
  SELECT *, MIN(line_no) OVER (PARTITION BY file_name) AS first_no FROM {0}
) WHERE line_no > first_no AND line <> ''
"""
_SCORE = r"""CASE WHEN regexp_full_match(f[10], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(f[10] AS FLOAT)) THEN CAST(TRY_CAST(f[10] AS FLOAT) AS DOUBLE) END"""
_SCORES = f"""
WITH exports AS (
  SELECT f[1] AS name, {_SCORE} AS overall FROM ({_FIELDS_OF.format("review_lines")}) WHERE len(f) = 11
),
sent AS (
  SELECT coalesce(string_split(file_name, '/')[2], '') AS partner, f[1] AS name, {_SCORE} AS overall
  FROM ({" UNION ALL ".join(map(_FIELDS_OF.format, PARTNER_TABLES))}) WHERE len(f) = 11
)
"""

PARTNER_NAME_MAPPING_SQL = f"""{_SCORES}
SELECT partner, name, COUNT(*) AS review_count FROM sent
WHERE lower(trim(name, ' ')) NOT IN (SELECT lower(trim(name, ' ')) FROM exports) GROUP BY ALL
"""

PARTNER_SCORE_LEVEL_SQL = f"""{_SCORES},
means AS (SELECT name, AVG(overall) AS export_mean FROM exports GROUP BY name)
SELECT partner, AVG(overall) AS avg_overall, AVG(export_mean) AS expected_overall, COUNT(*) AS review_count
FROM sent JOIN means USING (name) WHERE overall IS NOT NULL AND export_mean IS NOT NULL GROUP BY partner
"""

REVIEW_AVERAGE_ALL_SOURCES_SQL = rf"""
WITH data AS ({" UNION ALL ".join(map(_FIELDS_OF.format, ALL_TABLES))}),
files AS (SELECT MIN(file) AS file FROM (SELECT file, list(line ORDER BY line) AS lines FROM data GROUP BY file) GROUP BY lines),
valid AS (
  SELECT f[1] AS name, CAST(f[10] AS FLOAT) AS overall FROM data SEMI JOIN files USING (file)
  WHERE len(f) = 11
    AND len(list_filter([f[2], f[3], f[11]], lambda x: regexp_full_match(x, '-?[0-9]+'))) = 3
    AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AND TRY_CAST(f[11] AS BIGINT) IS NOT NULL
    AND len(list_filter([f[4], f[6], f[7], f[8], f[9], f[10]], lambda x: regexp_full_match(
      x, '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)'))) = 6
)
SELECT name, AVG(CAST(overall AS DOUBLE)) FILTER (isfinite(overall)) AS avg_overall,
       COUNT(*) FILTER (isfinite(overall)) AS review_count
FROM valid GROUP BY name
"""
