"""Subtotals, shifts, strengths, name corrections and adjusted ratings against SQL and brute force."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from helpers import duckdb_rows, normalized, spark_rows
from tapline.plans import adjusted_ratings, name_corrections, ratings, strengths
from tapline.schema import REVIEW_SCHEMA

SQL = {
    ratings.rating_subtotals: ratings.RATING_SUBTOTALS_SQL,
    ratings.rating_shifts: ratings.RATING_SHIFTS_SQL,
    strengths.upload_strength_at_review: strengths.UPLOAD_STRENGTH_AT_REVIEW_SQL,
}


@pytest.mark.parametrize("query", SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, query):
    base = request.getfixturevalue(which)
    want = duckdb_rows(SQL[query], {name: f"{base}/{name}.parquet" for name in ("beer_reviews", "upload_lines")})
    assert want
    assert normalized(spark_rows(query(spark, base)), 7) == normalized(want, 7)


def test_reviews_of_one_beer_are_never_joined_by_beer_alone(spark, sf001):
    plan = ratings.rating_shifts(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert joins and all("day#" in line for line in joins)


def test_latest_earlier_strength_wins_and_the_smallest_of_one_moment(spark):
    day = 86_400
    seen = [(1, 5 * day, 5.0), (1, 5 * day + 10, 7.0), (1, 5 * day + 10, 6.0), (1, 5 * day + 20, None), (1, 10**11, 9.0), (2, 0, 0.0)]
    reviews = spark.createDataFrame([("x", b, 1, abv, "s", 3.0, 3.0, 3.0, 3.0, 3.0, t) for b, t, abv in seen], REVIEW_SCHEMA)
    asked = {0: (1, 4 * day), 1: (1, 5 * day), 2: (1, 5 * day + 9), 3: (1, 5 * day + 10), 4: (1, 8 * day), 5: (2, day), 6: (3, day)}
    millis = 10**11 + 7  # in 1973, so after all but the last
    rows = [("f", i, beer, time, None) for i, (beer, time) in asked.items()] + [("f", 7, 1, 0, 4.5), ("f", 8, 1, millis, None)]
    sent = spark.createDataFrame(rows, "file_name string, line_no bigint, beer_id int, time bigint, abv float")
    found = {row.line_no: (row.abv, row.filled) for row in strengths.fill_strengths(sent, reviews).collect()}
    assert found == {0: (None, False), 1: (5, True), 2: (5, True), 3: (6, True), 4: (6, True), 5: (None, False), 6: (None, False), 7: (4.5, False), 8: (9, True)}


def edits(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_corrections_match_comparing_all_names(spark):
    draw = random.Random(3)
    base = ["", "I", "ip", "Old Oak", "Märzen", "Lantern Hollow IPA", "MÄRZEN ", "月影", "old oak", "Straße 7"]
    typed = lambda name: "".join(draw.choice([c, c, c, c, c, c, "", c + "x", "q", c.upper()]) for c in name)
    known = [typed(name) for name in base * 6] + base
    sent = [typed(typed(name)) for name in base * 20] + ["Märzen", "STRASSE 7", "IPA" * 200]
    got = name_corrections.correct_names(
        spark.createDataFrame([(name,) for name in sent], "name string"), spark.createDataFrame([(name,) for name in known], "name string")
    )
    counts, plain = Counter(known), name_corrections.plain_name
    want = []
    for name in set(sent) - set(known):
        near = min((edits(plain(name), plain(other)), -n, other) for other, n in counts.items())
        want.append((name, near[2], near[0]) if near[0] <= 2 else (name, None, None))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert {distance for *_, distance in want} == {0, 1, 2, None}


def test_ratings_solve_the_least_squares_problem(spark):
    draw = random.Random(8)
    scores = []
    for source, level in ((None, 0), ("a", 0.5), ("b", -0.4), ("", 0.2)):
        scores += [(source, f"n{i}", 3 + i / 10 + level + draw.random()) for i in draw.choices(range(12), k=40)]
    scores += [("b", "only b", 2.0), ("lone", "apart", 3.0), ("lone", "apart too", 4.0), ("far", "apart", 5.0)]
    got = {row.name: row for row in adjusted_ratings.adjusted_ratings(spark.createDataFrame(scores, "source string, name string, score double")).collect()}
    names = sorted({name for _, name, _ in scores})
    sources = ["a", "b", "", "lone", "far"]
    system = np.zeros((len(scores), len(names) + len(sources)))
    for row, (source, name, _) in zip(system, scores):
        row[names.index(name)] = 1
        if source is not None:
            row[len(names) + sources.index(source)] = 1
    solved = np.linalg.lstsq(system, np.array([score for *_, score in scores]), rcond=None)[0]
    by_name = defaultdict(list)
    for _, name, score in scores:
        by_name[name].append(score)
    assert set(got) == set(names)
    for name, rating in zip(names, solved):
        assert got[name].rating == (None if name.startswith("apart") else pytest.approx(rating, abs=1e-9))
        assert got[name].avg_overall == pytest.approx(np.mean(by_name[name])) and got[name].review_count == len(by_name[name])


def test_ratings_without_exports_stay_open(spark):
    rows = spark.createDataFrame([("a", "x", 3.0), ("b", "x", 4.0)], "source string, name string, score double")
    assert [tuple(row) for row in adjusted_ratings.adjusted_ratings(rows).collect()] == [("x", None, 3.5, 2)]
    assert adjusted_ratings.adjusted_ratings(rows.limit(0)).count() == 0
