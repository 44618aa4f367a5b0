"""Rendering records as text, and writing results that read back unchanged."""

import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tapline.functions.text import shortest_float_texts, with_float_text
from tapline.operators.aggregates import average_with_count
from tapline.operators.projections import format_reviews
from tapline.plans import reports
from tapline.plans.jobs import write_table
from tapline.schema import RESULT_SCHEMA, REVIEW_SCHEMA
from tapline.sources.delimited import read_delimited, write_delimited


def java_float_text(x: np.float32) -> str:
    """Brute force: the shortest round-tripping digits, laid out as Java does."""
    if np.isnan(x):
        return "NaN"
    if np.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if np.signbit(x) else "0.0"
    if 1e-3 <= abs(float(x)) < 1e7:
        s = np.format_float_positional(x, unique=True, trim="0")
        return s + "0" if s.endswith(".") else s
    m, e = np.format_float_scientific(x, unique=True, trim="0", exp_digits=1).split("e")
    return (m + "0" if m.endswith(".") else m) + "E" + str(int(e))


def _sample_floats():
    rng = np.random.default_rng(7)
    scaled = rng.standard_normal(2000) * 10.0 ** rng.integers(-40, 38, 2000)
    special = [0.001, 0.00099999, 1e7, 9999999, 123456789, 1e-4, 0.05, 6.8, 4.0, 1828430.25,
               3.4028235e38, 1.17549435e-38, -2.5, -0.0, 0.0, float("nan"), float("inf"), float("-inf")]
    values = np.concatenate([scaled.astype(np.float32), np.array(special, dtype=np.float32)])
    return [float(v) for v in values]


@pytest.mark.parametrize("render", ["search", "cast where shortest"])
def test_float_text_matches_brute_force(spark, render):
    values = _sample_floats()
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v float")
    out = df.select("*", shortest_float_texts(F.array("v"))[0].alias("v_t")) if render == "search" else with_float_text(df, ["v"], "_t")
    got = [(r.v, r.v_t) for r in out.collect()]
    for v, text in got:
        if v is None:
            assert text is None
        else:
            assert text == java_float_text(np.float32(v)), v


# Made-up reviews, one with nulls and a NaN score.
REVIEWS = [
    ("Harbor Pale", 1, 10, 5.1, "Pale Ale", 2.5, 3.5, 3.0, 4.5, 4.0, 1234567890),
    ("Kölsch, Alt", 4, 12, None, "Kölsch", 3.0, None, 3.0, 3.5, float("nan"), 3000000000),
]


def test_format_reviews(spark):
    df = spark.createDataFrame(REVIEWS, REVIEW_SCHEMA)
    lines = sorted(r.line for r in format_reviews(df).collect())
    assert lines == [
        "Beer(Harbor Pale,1,10,5.1,Pale Ale,2.5,3.5,3.0,4.5,4.0)",
        "Beer(Kölsch, Alt,4,12,null,Kölsch,3.0,null,3.0,3.5,NaN)",
    ]
    timed = sorted(r.line for r in format_reviews(df, include_time=True).collect())
    assert timed[0].endswith(",4.0,1234567890)") and timed[1].endswith(",NaN,3000000000)")


# Made-up names that a delimited writer tends to change: spaces, empties,
# quotes, backslashes, commas, tabs and non-ASCII text.
NAMES = [" pad ", "", '"quoted"', "back\\slash", "a,b", "tab\there", "月影", "it's"]


def _result(spark, names):
    rows = [(n, float(i) / 3 if i % 3 else (float("nan") if i == 3 else None), i) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def _same(a, b):
    def key(r):
        return (r[0], "NaN" if isinstance(r[1], float) and math.isnan(r[1]) else r[1], r[2])

    return sorted(map(key, a)) == sorted(map(key, b))


def test_delimited_round_trip(spark, workdir):
    result = _result(spark, NAMES).repartition(3)
    out = write_delimited(spark, result, f"{workdir}/out")
    back = read_delimited(spark, out, RESULT_SCHEMA).collect()
    assert _same(back, result.collect())
    for part in Path(out).glob("part-*"):
        assert part.read_text(encoding="utf-8").startswith("name|avg_overall|review_count\n")
    with pytest.raises(FileExistsError):
        write_delimited(spark, result, out)


@pytest.mark.parametrize("bad", ["a|b", "line\nbreak", "carriage\rreturn"])
def test_delimited_rejects_unwritable_names(spark, workdir, bad):
    target = f"{workdir}/rejected"
    with pytest.raises(PySparkException, match="cannot be written"):
        write_delimited(spark, _result(spark, ["fine", bad]), target)
    assert not os.path.exists(target)
    assert not [p for p in os.listdir(workdir) if p.startswith("_staging")]


def test_table_round_trip(spark, workdir):
    result = _result(spark, NAMES)
    out = write_table(spark, result, f"{workdir}/table")
    assert _same(spark.read.parquet(out).collect(), result.collect())
    assert spark.read.parquet(out).schema == result.schema


def test_average_written_and_read_back_equals_result(spark, workdir):
    df = spark.createDataFrame(REVIEWS * 3, REVIEW_SCHEMA)
    result = average_with_count(df)
    back = read_delimited(spark, write_delimited(spark, result, f"{workdir}/avg"), RESULT_SCHEMA)
    assert _same(back.collect(), result.collect())
    assert back.where(F.col("name") == "Kölsch, Alt").first().review_count == 3


def _brute_force_line(row, include_time):
    parts = []
    for name, dtype in REVIEW_SCHEMA_FIELDS[: 11 if include_time else 10]:
        value = row[name]
        if value is None:
            parts.append("null")
        elif dtype == "float":
            parts.append(java_float_text(np.float32(value)))
        else:
            parts.append(str(value))
    return "Beer(" + ",".join(parts) + ")"


REVIEW_SCHEMA_FIELDS = [(f.name, f.dataType.simpleString()) for f in REVIEW_SCHEMA.fields]


@pytest.mark.parametrize("which", ["sf001", "odd", "sf01"])
@pytest.mark.parametrize("include_time", [False, True])
def test_format_reviews_matches_brute_force_on_tables(spark, request, which, include_time):
    base = request.getfixturevalue(which)
    table = pq.read_table(f"{base}/beer_reviews.parquet").to_pylist()
    want = Counter(_brute_force_line(row, include_time) for row in table)
    query = reports.format_reviews_with_time if include_time else reports.format_reviews
    got = Counter(r.line for r in query(spark, base).collect())
    assert got == want


@pytest.mark.parametrize("fmt", ["parquet", "delimited"])
def test_write_result_formats(spark, workdir, fmt):
    from tapline.sources.sinks import write_result

    result = _result(spark, NAMES)
    out = write_result(spark, result, f"{workdir}/{fmt}", fmt)
    back = spark.read.parquet(out) if fmt == "parquet" else read_delimited(spark, out, RESULT_SCHEMA)
    assert _same(back.collect(), result.collect())
    with pytest.raises(ValueError):
        write_result(spark, result, f"{workdir}/other", "json")


def test_names_that_look_like_comments_or_headers_read_back_unchanged(spark, workdir):
    names = ["#1 Stout", "\x00odd", '"quoted', " padded ", "", "name", "plain"]
    df = spark.createDataFrame([(n, n) for n in names], "name string, other string")
    write_delimited(spark, df, f"{workdir}/marks")
    back = read_delimited(spark, f"{workdir}/marks", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted((n, n) for n in names)
    single = df.select("name")
    with pytest.raises(PySparkException, match="single column"):
        write_delimited(spark, single, f"{workdir}/empty")
    single, names = single.where("name != ''"), [n for n in names if n]
    write_delimited(spark, single, f"{workdir}/single")
    assert sorted(r.name for r in read_delimited(spark, f"{workdir}/single", single.schema).collect()) == sorted(names)
