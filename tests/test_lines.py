"""Reading line tables: first-line and empty-line skipping, strict and lenient parsing."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lines_util import line_table, with_header
from tapline.operators.validation import (
    bad_lines,
    file_verdicts,
    parse_lenient,
    parse_strict,
    positional_to_reviews,
    split_valid,
)
from tapline.schema import POSITIONAL_COLUMNS
from tapline.sources.lines import data_lines

# Made-up review lines for the tests.
VALID = "A|1|2|5.0|IPA|1|2|3|4|4.5|100"

# Each case: the text of one data line after the header, and the expected
# (name, overall, count) from the mean-and-count report, or None for a failure.
CASES = [
    ("valid", VALID, ("A", 4.5, 1)),
    ("empty name", "|1|2|5.0|IPA|1|2|3|4|4.5|100", ("", 4.5, 1)),
    ("padded name", " A |1|2|5.0|IPA|1|2|3|4|4.5|100", (" A ", 4.5, 1)),
    ("unclosed quote", '"A|1|2|5.0|IPA|1|2|3|4|4.5|100', ('"A', 4.5, 1)),
    ("NaN score", "A|1|2|5.0|IPA|1|2|3|4|NaN|100", ("A", float("nan"), 1)),
    ("exponent", "A|-1|2|5e-1|IPA|+1|.5|3.|4|1E0|-100", ("A", 1.0, 1)),
    ("empty abv", "A|1|2||IPA|1|2|3|4|4.5|100", None),
    ("bad abv", "A|1|2|n/a|IPA|1|2|3|4|4.5|100", None),
    ("empty score", "A|1|2|5.0|IPA|1|2|3|4||100", None),
    ("bad score", "A|1|2|5.0|IPA|1|2|3|4|9/20|100", None),
    ("comma decimal", "A|1|2|5,5%|IPA|1|2|3|4|4.5|100", None),
    ("padded int", "A| 1|2|5.0|IPA|1|2|3|4|4.5|100", None),
    ("plus int", "A|+1|2|5.0|IPA|1|2|3|4|4.5|100", None),
    ("int overflow", "A|2147483648|2|5.0|IPA|1|2|3|4|4.5|100", None),
    ("date time", "A|1|2|5.0|IPA|1|2|3|4|4.5|2023-11-26", None),
    ("short row", "A|1|2|5.0|IPA|1|2|3|4|4.5", None),
    ("long row", "A|1|2|5.0|IPA|1|2|3|4|4.5|100|x", None),
    ("trailing pipe", "A|1|2|5.0|IPA|1|2|3|4|4.5|100|", None),
    ("quoted pipe", '"A|B"|1|2|5.0|IPA|1|2|3|4|4.5|100', None),
    ("CRLF", "A|1|2|5.0|IPA|1|2|3|4|4.5|100\r", None),
    ("hex float", "A|1|2|0x1p3|IPA|1|2|3|4|4.5|100", None),
    ("float suffix", "A|1|2|5.0f|IPA|1|2|3|4|4.5|100", None),
]


def _mean(rows):
    from tapline.operators.aggregates import average_with_count

    return [tuple(r) for r in average_with_count(rows).collect()]


@pytest.mark.parametrize("label,text,expected", CASES, ids=[c[0] for c in CASES])
def test_strict_edge_cases(spark, label, text, expected):
    lines = line_table(spark, {"f.psv": with_header(text)})
    reviews = parse_strict(data_lines(lines))
    if expected is None:
        with pytest.raises(PySparkException, match="malformed review line"):
            _mean(reviews)
        valid, quarantine = split_valid(data_lines(lines))
        assert valid.count() == 0 and quarantine.count() == 1
    else:
        (name, avg, count), = _mean(reviews)
        assert name == expected[0] and count == expected[2]
        assert (math.isnan(avg) and math.isnan(expected[1])) or avg == expected[1]


def test_first_line_is_smallest_line_no_whatever_it_holds(spark):
    # A file numbered from 5 whose first line is a review, plus blank lines.
    files = {"a": [VALID, "", VALID.replace("A|", "B|", 1), ""], "b": with_header(VALID)}
    lines = line_table(spark, files, first_line_no=5)
    kept = sorted((r.file_name, r.line_no) for r in data_lines(lines).collect())
    assert kept == [("a", 7), ("b", 6)]


def test_files_that_start_at_different_line_numbers(spark):
    files = {f"f{i}": with_header(VALID, "", VALID) for i in range(5)}
    files["late"] = [VALID, VALID]
    lines = line_table(spark, files)
    lines = lines.union(line_table(spark, {"shifted": with_header(VALID)}, first_line_no=3))
    assert data_lines(lines).count() == 5 * 2 + 1 + 1


def test_strict_check_covers_columns_no_one_reads(spark):
    bad = "A|1|2|n/a|IPA|1|2|3|4|4.5|100"
    lines = line_table(spark, {"f": with_header(VALID, bad)})
    only_two = parse_strict(data_lines(lines), POSITIONAL_COLUMNS).select("f0", "f9")
    with pytest.raises(PySparkException, match="abv"):
        only_two.collect()
    with pytest.raises(PySparkException, match="abv"):
        parse_strict(data_lines(lines)).count()


def test_crlf_stripping(spark):
    lines = line_table(spark, {"f": with_header(VALID + "\r", "\r", VALID)})
    strict_default = split_valid(data_lines(lines))[1].count()
    assert strict_default == 2
    valid, quarantine = split_valid(data_lines(lines, strip_cr=True))
    assert valid.count() == 2 and quarantine.count() == 0


def test_lenient_nulls_and_extra_fields(spark):
    lines = line_table(
        spark, {"f": with_header("A|x|2|n/a|IPA", "B|1|2|5.0|S|1|2|3|4|4.5|100|extra|more")}
    )
    rows = {r.name: r for r in parse_lenient(data_lines(lines)).collect()}
    assert rows["A"].beer_id is None and rows["A"].brewer_id == 2 and rows["A"].abv is None
    assert rows["A"].style == "IPA" and rows["A"].overall is None and rows["A"].review_time is None
    assert rows["B"].review_time == 100 and rows["B"].overall == 4.5


def test_reports_on_uploads(spark):
    lines = line_table(
        spark,
        {
            "ok": with_header(VALID, VALID),
            "mixed": with_header(VALID, "A|1|2|n/a|IPA|1|2|3|4|4.5|100", ""),
            "header only": with_header(),
            "no header": [VALID, "short|row"],
        },
    )
    data = data_lines(lines)
    verdicts = {r.file_name: (r.data_lines, r.bad_lines, r.accepted) for r in file_verdicts(lines, data).collect()}
    assert verdicts == {
        "ok": (2, 0, True),
        "mixed": (2, 1, False),
        "header only": (0, 0, True),
        "no header": (1, 1, False),
    }
    bad = sorted((r.file_name, r.line_no, r.reason) for r in bad_lines(data).collect())
    assert bad[0][:2] == ("mixed", 3) and "abv" in bad[0][2]
    assert bad[1][:2] == ("no header", 2) and "fields" in bad[1][2]


def test_positional_schema_check(spark):
    lines = line_table(spark, {"f": with_header(VALID)})
    positional = parse_strict(data_lines(lines), POSITIONAL_COLUMNS)
    assert positional_to_reviews(positional).columns[0] == "name"
    with pytest.raises(ValueError, match="columns"):
        positional_to_reviews(positional.drop("f10"))
    with pytest.raises(ValueError, match="type"):
        positional_to_reviews(positional.withColumn("f1", F.col("f1").cast("bigint")))


def test_general_delimited_scan(spark):
    from pyspark.sql import types as T

    from tapline.plans.jobs import scan_delimited

    lines = line_table(spark, {"a": ["x;y;z", "k;1;2.5\r", "", "m;-3;1e3\r"], "b": ["n;4;0.5"]})
    types = [T.StringType(), T.IntegerType(), T.FloatType()]
    rows = sorted(map(tuple, scan_delimited(lines, types, field_separator=";", line_separator="\r\n").collect()))
    assert rows == [("k", 1, 2.5), ("m", -3, 1000.0)]
    everything = scan_delimited(lines.where("file_name = 'b'"), types, field_separator=";", skip_first_line=False)
    assert [tuple(r) for r in everything.collect()] == [("n", 4, 0.5)]
    with pytest.raises(PySparkException, match="malformed"):
        scan_delimited(lines, types, field_separator=";").collect()


def test_data_lines_match_python_for_random_files(spark):
    import datetime as dt
    import random

    from tapline.schema import LINES_SCHEMA

    rng = random.Random(5)
    when = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up files: numbering starts anywhere, lines may be empty or repeated.
    rows = []
    for f in range(12):
        start = rng.choice([1, 1, 1, 0, 3, 100])
        count = rng.randint(1, 8)
        for n in range(start, start + count):
            text = rng.choice(["", "x", "y|z", "\r"])
            rows.append((f"f{f}", n, text, when))
            if rng.random() < 0.15:
                rows.append((f"f{f}", n, text, when))
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    first = {}
    for name, n, _, _ in rows:
        first[name] = min(first.get(name, n), n)
    expected = sorted((name, n, text) for name, n, text, _ in rows if n != first[name] and text != "")
    got = sorted((r.file_name, r.line_no, r.line) for r in data_lines(lines).collect())
    assert got == expected
    stripped = sorted(
        (name, n, text[:-1] if text.endswith("\r") else text)
        for name, n, text, _ in rows
        if n != first[name] and (text[:-1] if text.endswith("\r") else text) != ""
    )
    got = sorted((r.file_name, r.line_no, r.line) for r in data_lines(lines, strip_cr=True).collect())
    assert got == stripped
