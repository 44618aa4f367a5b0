"""Per-key reports over the typed review table, against hand-made rows and DuckDB."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import duckdb_rows, normalized, spark_rows
from tapline.operators import aggregates as agg
from tapline.plans import reports, reports_sql
from tapline.schema import REVIEW_SCHEMA

# Made-up reviews: two beer ids under one name, a repeated row, case-differing
# names, a comma and non-ASCII text in a name, and a time beyond 32 bits.
GOLDEN = [
    ("Harbor Pale", 1, 10, 5.1, "Pale Ale", 2.5, 3.5, 3.0, 4.5, 4.0, 1234567890),
    ("Harbor Pale", 1, 10, 5.1, "Pale Ale", 3.5, 3.5, 3.0, 4.0, 3.5, 1234567900),
    ("Harbor Pale", 7, 22, 6.0, "IPA", 4.5, 4.5, 4.5, 5.0, 4.5, 1234567910),
    ("Deep Cellar", 2, 10, 9.5, "Stout", 4.0, 4.5, 4.5, 3.5, 5.0, 1234567920),
    ("Deep Cellar", 2, 10, 9.5, "Stout", 4.0, 4.5, 4.5, 3.5, 5.0, 1234567920),
    ("Deep Cellar", 2, 10, 9.5, "Stout", 3.0, 3.0, 3.0, 3.0, 3.0, 1234567930),
    ("harbor pale", 3, 11, 4.2, "Lager", 2.0, 2.0, 2.5, 2.0, 2.0, 1234567940),
    ("Kölsch, Alt", 4, 12, 4.8, "Kölsch", 3.0, 3.0, 3.0, 3.5, 3.5, 3000000000),
]

# Made-up odd rows: null and NaN scores, an empty and a padded name.
ODD = [
    ("", 5, 13, None, "Odd", None, 1.0, 1.0, 1.0, None, 1),
    ("", 5, 13, 5.0, "Odd", 2.0, 2.0, 2.0, 2.0, 2.0, 2),
    (" A ", 6, 13, 5.0, "Odd", 2.0, 2.0, 2.0, 2.0, float("nan"), 3),
    ("Nulls", 8, 14, None, "Odd", None, None, None, None, None, 4),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, REVIEW_SCHEMA)


def test_average_with_count_golden(golden):
    got = {r.name: (r.avg_overall, r.review_count) for r in agg.average_with_count(golden).collect()}
    assert got == {
        "Harbor Pale": (4.0, 3),
        "Deep Cellar": (4.333333333333333, 3),
        "harbor pale": (2.0, 1),
        "Kölsch, Alt": (3.5, 1),
    }
    assert agg.average_with_count(golden).columns == ["name", "avg_overall", "review_count"]


def test_odd_rows_nulls_and_nan(spark):
    df = spark.createDataFrame(GOLDEN + ODD, REVIEW_SCHEMA)
    got = {r.name: (r.avg_overall, r.review_count) for r in agg.average_with_count(df).collect()}
    assert got[""] == (2.0, 1)
    assert math.isnan(got[" A "][0]) and got[" A "][1] == 1
    assert got["Nulls"] == (None, 0)
    sums = {r.name: (r.sum_overall, r.review_count) for r in agg.grouped_sum_and_count(df).collect()}
    assert sums["Nulls"] == (None, 1) and sums[""] == (2.0, 2)
    means = {r.name: (r.avg_overall, r.review_count) for r in reports_mean(df)}
    assert means[""] == (1.0, 2) and means["Nulls"] == (None, 1)


def reports_mean(df):
    sums = agg.grouped_sum_and_count(df, "name", "overall")
    return agg.mean_from_sums(sums, "name", "sum_overall", "review_count").collect()


def test_positions_resolve_like_names(golden):
    by_pos = normalized(spark_rows(agg.grouped_sums(golden, 0, 9)))
    by_name = normalized(spark_rows(agg.grouped_sums(golden, "name", "overall")))
    assert by_pos == by_name
    with pytest.raises(IndexError):
        agg.grouped_sums(golden, 11, 9)


def test_project_measure_then_sums_equals_flagship(golden):
    sums = agg.grouped_sum_and_count(golden)
    chain = agg.mean_from_sums(sums, "name", "sum_overall")
    assert normalized(spark_rows(chain)) == normalized(spark_rows(agg.average_with_count(golden)))
    assert agg.project_measure(golden).agg(F.sum("one")).first()[0] == len(GOLDEN)


def test_name_collisions_golden(golden):
    rows = spark_rows(agg.name_collisions(golden))
    assert rows == [("Harbor Pale", 2, 3)]


ORACLES = [
    ("average_with_count", reports_sql.AVERAGE_WITH_COUNT_SQL),
    ("average_with_count_by_beer_id", reports_sql.AVERAGE_WITH_COUNT_BY_BEER_ID_SQL),
    ("average_with_count_by_brewer", reports_sql.AVERAGE_WITH_COUNT_BY_BREWER_SQL),
    ("average_with_count_by_style", reports_sql.AVERAGE_WITH_COUNT_BY_STYLE_SQL),
    ("average_abv_by_style", reports_sql.AVERAGE_ABV_BY_STYLE_SQL),
    ("aspect_averages_by_name", reports_sql.ASPECT_AVERAGES_BY_NAME_SQL),
    ("project_measure", reports_sql.PROJECT_MEASURE_SQL),
    ("group_by_position", reports_sql.GROUP_BY_POSITION_SQL),
    ("grouped_sum", reports_sql.GROUPED_SUM_SQL),
    ("grouped_sum_and_count", reports_sql.GROUPED_SUM_AND_COUNT_SQL),
    ("mean_from_sums", reports_sql.MEAN_FROM_SUMS_SQL),
    ("name_collisions", reports_sql.NAME_COLLISIONS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_duckdb_sql(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    got = spark_rows(getattr(reports, name)(spark, base))
    want = duckdb_rows(sql, {"beer_reviews": f"{base}/beer_reviews.parquet"})
    assert normalized(got) == normalized(want)


def test_time_reports_survive_absurd_times(spark):
    from tapline.plans.insights import millisecond_times, monthly_averages

    # Made-up reviews: seconds, milliseconds and a time no calendar can hold.
    rows = [
        ("T", 1, 1, 5.0, "S", 1.0, 1.0, 1.0, 1.0, 4.0, 1_600_000_000),
        ("T", 1, 1, 5.0, "S", 1.0, 1.0, 1.0, 1.0, 2.0, 1_600_000_000_000),
        ("T", 1, 1, 5.0, "S", 1.0, 1.0, 1.0, 1.0, 3.0, 9_000_000_000_000_000_000),
    ]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    months = {(r.month and r.month.isoformat(), r.review_count, r.avg_overall) for r in monthly_averages(df).collect()}
    assert months == {("2020-09-01", 2, 3.0), (None, 1, 3.0)}
    ms = {(r.review_seconds, r.review_date and r.review_date.isoformat()) for r in millisecond_times(df).collect()}
    assert ms == {(1_600_000_000, "2020-09-13"), (9_000_000_000_000_000, None)}


def test_a_nan_score_does_not_rank_a_name_first(spark):
    from tapline.plans.insights import top_rated

    # Made-up reviews: one NaN among ten good scores, and a better name without any.
    rows = [("IPA", "Odd", 3.0)] * 10 + [("IPA", "Odd", float("nan"))] + [("IPA", "Best", 4.0)] * 10 + [("IPA", "New", float("nan"))] * 12
    ranked = top_rated(spark.createDataFrame(rows, "style string, name string, overall float")).collect()
    assert [(r.rank, r.name, r.avg_overall, r.review_count) for r in ranked] == [(1, "Best", 4.0, 10), (2, "Odd", 3.0, 10)]
