"""Partner comparisons, the rating over all sources, the beer list and aspect weights."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import duckdb_rows, normalized, spark_rows
from tapline.plans import beers, partners
from tapline.schema import LINES_SCHEMA, REVIEW_SCHEMA

SQL = {
    partners.partner_name_mapping: partners.PARTNER_NAME_MAPPING_SQL,
    partners.partner_score_level: partners.PARTNER_SCORE_LEVEL_SQL,
    partners.review_average_all_sources: partners.REVIEW_AVERAGE_ALL_SOURCES_SQL,
    beers.beer_catalog: beers.BEER_CATALOG_SQL,
}


@pytest.mark.parametrize("query", SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_matches_duckdb_sql(spark, request, which, query):
    base = request.getfixturevalue(which)
    tables = {name: f"{base}/{name}.parquet" for name in ("beer_reviews", *partners.ALL_TABLES)}
    want = duckdb_rows(SQL[query], tables)
    assert want
    assert normalized(spark_rows(query(spark, base))) == normalized(want)


def _lines(spark, files):
    """A line table of made-up files: name to data lines, in arrival order, each with a header."""
    rows = []
    for day, (name, lines) in enumerate(files.items(), 1):
        rows += [(name, i, line, None) for i, line in enumerate(["header", *lines], 1)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def _line(name, overall="4.0", beer="1"):
    return f"{name}|{beer}|2|5.0|IPA|3|3|3|3|{overall}|100"


def test_folded_names_follow_unicode(spark):
    chars = [chr(c) for c in range(1, 0x1F000) if not 0xD800 <= c < 0xE000 and chr(c) != " "]
    pairs = [(c, c.casefold()) for c in chars if c != c.casefold()] + [("Straße", "STRASSE"), ("ΟΔΟΣ", "οδος")]
    rows = spark.createDataFrame(pairs, "a string, b string")
    assert rows.where(partners.folded_name(F.col("a")) != partners.folded_name(F.col("b"))).collect() == []
    kept = spark.createDataFrame([("ı", "i"), ("é", "e"), ("a b", "ab"), ("\ta", "a")], "a string, b string")
    assert kept.where(partners.folded_name(F.col("a")) == partners.folded_name(F.col("b"))).collect() == []


def test_partner_reports_on_made_up_files(spark):
    exports = partners.named_scores(_lines(spark, {"exports/d/a": [_line("Ale", 2), _line("Ale", 4), _line("Odd", "NaN")]}))
    sent = partners.named_scores(
        _lines(
            spark,
            {
                "uploads/p1/x": [_line(" ALE "), _line("Ale", 5, beer="bad"), _line("New"), _line("New", "n/a"), "New|1"],
                "loose": [_line("Odd", "1e99"), _line("Ale", 1)],
            },
        )
    )
    assert spark_rows(partners.unknown_names(exports, sent)) == [("p1", "New", 2)]
    assert sorted(spark_rows(partners.score_levels(exports, sent))) == [("", 1.0, 3.0, 1), ("p1", 5.0, 3.0, 1)]


def test_files_sent_again_count_once_and_bad_lines_are_set_aside(spark, workdir):
    first = [_line("Ale", 2), _line("Ale", 2), _line("Ale", "Infinity"), _line("Bad", beer="x")]
    exports = _lines(spark, {"a": first, "b": [_line("Ale", 5)]})
    uploads = _lines(spark, {"a": first[::-1], "c": first[1:], "d": [_line("Odd", "NaN")], "e": []})
    out = partners.rate_all_files(spark, {"exports": exports, "uploads": uploads}, f"{workdir}/out")
    assert sorted(spark_rows(spark.read.parquet(f"{out}/averages"))) == [("Ale", 2.75, 4), ("Odd", None, 0)]
    bad = spark.read.parquet(f"{out}/quarantine").select("file_name", "line_no").collect()
    assert sorted(map(tuple, bad)) == [("exports:a", 5), ("uploads:c", 4)]


def _review(name="A", beer_id=1, brewer_id=1, abv=5.0, style="S", scores=(3.0,) * 5):
    return (name, beer_id, brewer_id, abv, style, *scores, 1)


def test_usual_values_break_ties_by_the_smallest(spark):
    rows = [
        _review("b", abv=float("nan")), _review("B", abv=None, brewer_id=3), _review("b", abv=6.0), _review("B", abv=4.5, brewer_id=3),
        _review("", beer_id=2, abv=None),
    ]
    got = spark_rows(beers.usual_values(spark.createDataFrame(rows, REVIEW_SCHEMA)).orderBy("beer_id"))
    assert got == [(1, "B", 1, "S", 4.5, 4), (2, "", 1, "S", None, 1)]


def test_aspect_weights_equal_least_squares(spark):
    draw = random.Random(5)
    rows = [_review(style="many", scores=[draw.choice([1.0, 2.5, 3.7, 4.5, 5.0]) for _ in range(5)]) for _ in range(300)]
    # Aroma always equals taste, so their weights are not determined.
    rows += [_review(style="tied", scores=(s[0], s[3], s[2], s[3], s[4])) for s in (row[5:10] for row in rows[:50])]
    rows += [_review(style="none", scores=(3.0, None, 3.0, 3.0, 3.0)), _review(style="none", scores=(0.5, 3.0, 3.0, 3.0, 3.0))]
    rows += [_review(style="many", scores=(3.0, 3.0, 3.0, 3.0, bad)) for bad in (float("nan"), 5.5, None)]
    got = {row[0]: row[1:] for row in spark_rows(beers.aspect_weights(spark.createDataFrame(rows, REVIEW_SCHEMA)))}
    scores = np.array([row[5:10] for row in rows[:300]], np.float32).astype(float)
    want = np.linalg.lstsq(np.c_[np.ones(300), scores[:, :4]], scores[:, 4], rcond=None)[0]
    assert got["many"][5] == 300 and np.allclose(got["many"][:5], want, atol=1e-9)
    assert got["tied"] == (None,) * 5 + (50,)
    assert got["none"] == (None,) * 5 + (0,)


def test_weighted_mean_aspects_give_the_mean_overall(spark, sf01):
    reviews = beers.read_reviews(spark, sf01)
    used = " and ".join(f"{c} between 1 and 5" for c in (*beers.ASPECTS, "overall"))
    means = {r[0]: r[1:] for r in reviews.where(used).groupBy("style").agg(*(F.avg(c) for c in (*beers.ASPECTS, "overall"))).collect()}
    rows = beers.aspect_weights(reviews).collect()
    assert len(rows) == reviews.select("style").distinct().count()
    for row in rows:
        if row.intercept is not None:
            total = row.intercept + sum(row[f"w_{a}"] * m for a, m in zip(beers.ASPECTS, means[row.style]))
            assert math.isclose(total, means[row.style][4], rel_tol=1e-9)
