"""One rating per name, with each partner's habit of scoring high or low taken out.

Every score is taken as the sum of the name's rating, the partner's level and chance; the exports have level 0.  The
ratings and levels that minimise the squared rest are one least-squares problem.  Given the levels, each rating is a
plain mean, so the only unknowns are the levels, one for each partner.  They are found by conjugate gradients: each
round is one aggregate over the names, and only the levels pass through the Spark driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.functions.fields import DECIMAL_TEXT, field, split_fields
from tapline.plans.insights import partner_of
from tapline.plans.partners import NAME, OVERALL, PARTNER_TABLES
from tapline.schema import REVIEW_FIELDS
from tapline.session import fresh_dir
from tapline.sources.lines import data_lines
from tapline.sources.tables import read_review_lines, read_table

#: Partners at most; each round sends one number for each.
MAX_PARTNERS = 100_000
#: Rounds end when the rest is so small a part of what it was at first.
PRECISION = 1e-13


def scored_names(lines: DataFrame, source: Column) -> DataFrame:
    """``source``, ``name`` and ``score`` of every data line with eleven fields and a score from 1 to 5."""
    fields = data_lines(lines).select("file_name", split_fields(F.col("line")).alias("fields"))
    text = field(F.col("fields"), OVERALL)
    score = F.when(text.rlike(DECIMAL_TEXT), text.try_cast(T.DoubleType()))
    named = fields.where(F.size("fields") == len(REVIEW_FIELDS))
    return named.select(source.alias("source"), field(F.col("fields"), NAME).alias("name"), score.alias("score")).where("score between 1 and 5")


def adjusted_ratings(scores: DataFrame) -> DataFrame:
    """``name``, ``rating``, ``avg_overall`` and ``review_count`` from ``source``, ``name`` and ``score``.

    Source null has level 0.  ``rating`` is null for names that no chain of shared names and partners ties to it, as
    their ratings could all be higher by any constant.
    """
    spark = scores.sparkSession
    cells = scores.groupBy("name", "source").agg(F.count("*").alias("n"), F.sum("score").alias("total"))
    rows = cells.groupBy("name").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.collect_list(F.struct("source", "n", "total")).alias("cells")
    )
    location = fresh_dir(spark, "scored-names")
    rows.write.parquet(location)
    names = spark.read.schema(rows.schema).parquet(location)

    sources = [row.source for row in names.select(F.explode("cells.source").alias("source")).where("source is not null").distinct().limit(MAX_PARTNERS + 1).collect()]
    if len(sources) > MAX_PARTNERS:
        raise ValueError(f"more than {MAX_PARTNERS} partners")
    sources.sort()
    # The exports are number 0.  Names of one source alone say nothing about levels.
    number = F.create_map(*(F.lit(x) for i, source in enumerate(sources, 1) for x in (source, i))) if sources else None
    at = lambda cell: F.when(cell["source"].isNull(), 0).otherwise(number[cell["source"]]) if sources else F.lit(0)
    names = names.withColumn("cells", F.transform("cells", lambda cell: F.struct(at(cell).alias("at"), cell["n"].alias("n"), cell["total"].alias("total"))))
    shared = names.where("size(cells) > 1")

    tied = _tied_to_first(shared, len(sources) + 1)
    levels = _levels(shared, len(sources) + 1)
    level_sum = _weighted(F.col("cells"), levels)
    return names.select(
        "name",
        F.when(F.get(F.lit(tied.tolist()), F.col("cells")[0]["at"]), (F.col("total") - level_sum) / F.col("n")).alias("rating"),
        (F.col("total") / F.col("n")).alias("avg_overall"),
        F.col("n").alias("review_count"),
    )


def _weighted(cells: Column, levels: np.ndarray) -> Column:
    """Sum of the levels of a name's scores."""
    known = F.lit(levels.tolist())
    return F.aggregate(cells, F.lit(0.0), lambda total, cell: total + cell["n"] * F.get(known, cell["at"]))


def _tied_to_first(shared: DataFrame, count: int) -> np.ndarray:
    """Which sources are tied to number 0 by names that they share."""
    first = F.array_min("cells.at")
    links = shared.select(first.alias("one"), F.explode("cells.at").alias("other")).distinct().collect()
    tied = np.arange(count) == 0
    while True:
        more = {i for link in links if tied[link.one] != tied[link.other] for i in link}
        if not more:
            return tied
        tied[list(more)] = True


def _levels(shared: DataFrame, count: int) -> np.ndarray:
    """The level of every source by conjugate gradients, number 0 at level 0."""

    def by_source(value) -> np.ndarray:
        """Sum of ``value`` of each cell, given its name's row, for every source but number 0."""
        cells = shared.select(F.explode(F.transform("cells", lambda cell: F.struct(cell["at"].alias("at"), value(cell).alias("value")))).alias("cell"))
        sums = np.zeros(count)
        for row in cells.groupBy("cell.at").agg(F.sum("cell.value").alias("value")).collect():
            sums[row["at"]] = row.value
        return sums[1:]

    rest = by_source(lambda cell: cell["total"] - cell["n"] * F.col("total") / F.col("n"))
    size = by_source(lambda cell: cell["n"] - cell["n"] * cell["n"] / F.col("n"))
    size[size == 0] = 1
    levels, start = np.zeros(count - 1), np.abs(rest).max(initial=0)
    direction = step = rest / size
    for _ in range(2 * count):
        if np.abs(rest).max(initial=0) <= PRECISION * start:
            break
        tried = np.concatenate([[0.0], direction])
        applied = by_source(lambda cell: cell["n"] * F.get(F.lit(tried.tolist()), cell["at"]) - cell["n"] * _weighted(F.col("cells"), tried) / F.col("n"))
        length = (rest @ step) / (direction @ applied)
        levels = levels + length * direction
        before, rest = rest @ step, rest - length * applied
        step = rest / size
        direction = step + (rest @ step) / before * direction
    return np.concatenate([[0.0], levels])


def partner_adjusted_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One rating per name over exports and partner files, without the partners' levels."""
    exports = scored_names(read_review_lines(spark, base_dir), F.lit(None).cast("string"))
    partner = F.coalesce(partner_of(F.col("file_name")), F.lit(""))
    sent = (scored_names(read_table(spark, base_dir, name), partner) for name in PARTNER_TABLES)
    return adjusted_ratings(reduce(DataFrame.unionByName, sent, exports))
