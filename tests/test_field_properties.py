"""Property test: the Spark field parser agrees with a plain-Python statement of the rules."""

import math
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lines_util import line_table
from tapline.operators.validation import parse_lenient, split_valid
from tapline.schema import REVIEW_FIELDS
from tapline.sources.lines import data_lines

INTEGER = re.compile(r"-?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
LIMITS = {"int": 2**31, "bigint": 2**63}


def python_value(text, kind):
    """The rules in Python: (parses, value)."""
    if text is None:
        return False, None
    if kind == "string":
        return True, text
    if kind in LIMITS:
        if not INTEGER.fullmatch(text):
            return False, None
        value = int(text)
        return (-LIMITS[kind] <= value < LIMITS[kind]), value
    if re.fullmatch(r"[+-]?NaN", text):
        return True, float("nan")
    if re.fullmatch(r"\+?Infinity", text):
        return True, float("inf")
    if text == "-Infinity":
        return True, float("-inf")
    if DECIMAL.fullmatch(text):
        with np.errstate(over="ignore"):
            return True, float(np.float32(float(text)))
    return False, None


# Field text built from the pieces that matter to the rules: made up for the test.
piece = st.sampled_from(
    ["0", "1", "7", "42", "2147483647", "2147483648", "-", "+", ".", "5", "e", "E", "-3", " ", "\r",
     "NaN", "Infinity", "x", "n/a", ",", "00"]
)
field_text = st.lists(piece, min_size=0, max_size=5).map("".join)
line_fields = st.lists(field_text, min_size=9, max_size=12)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(line_fields, min_size=1, max_size=20))
def test_parser_matches_rules(spark, batch):
    lines = ["|".join(fields) for fields in batch]
    table = line_table(spark, {"f": ["header"] + [ln if ln else "x" for ln in lines]})
    data = data_lines(table)
    valid, quarantine = split_valid(data)
    got_valid = {r.line_no: r for r in valid.collect()}
    got_bad = {r.line_no for r in quarantine.collect()}
    lenient = {i + 2: r for i, r in enumerate(parse_lenient(data.orderBy("line_no")).collect())}
    for i, text in enumerate(ln if ln else "x" for ln in lines):
        line_no = i + 2
        fields = text.split("|")
        checks = [
            python_value(fields[j] if j < len(fields) else None, dtype.simpleString())
            for j, (_, dtype) in enumerate(REVIEW_FIELDS)
        ]
        is_valid = len(fields) == len(REVIEW_FIELDS) and all(ok for ok, _ in checks)
        assert (line_no in got_valid) == is_valid, text
        assert (line_no in got_bad) == (not is_valid), text
        row = lenient[line_no]
        for (name, dtype), (ok, value) in zip(REVIEW_FIELDS, checks):
            expected = value if ok else None
            assert _same(row[name], expected), (text, name, row[name], expected)
