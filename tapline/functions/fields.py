"""Parse and validate the '|'-separated fields of a review line, as column expressions.

Everything here is a built-in Spark expression (split, rlike, try_cast, when), so
it runs inside whole-stage code generation on the executors.  Regular expressions
are anchored with ``\\A`` and ``\\z``: Java's ``$`` also matches before a final
line break, which would let a trailing carriage return through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.schema import REVIEW_FIELDS

FIELD_SEPARATOR = "|"

# Base-10 integer: optional minus sign, ASCII digits only, nothing else.
INTEGER_TEXT = r"\A-?[0-9]+\z"
# Decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
NAN_TEXT = r"\A[+-]?NaN\z"
POSITIVE_INFINITY_TEXT = r"\A\+?Infinity\z"
NEGATIVE_INFINITY_TEXT = r"\A-Infinity\z"


def split_fields(line: Column, separator: str = FIELD_SEPARATOR) -> Column:
    """All fields of ``line``, keeping empty ones, with no quoting or escaping."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)
    return F.split(line, pattern, -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, or null when the line is shorter."""
    return F.get(fields, index)


def parse_integer(text: Column, dtype: T.DataType) -> Column:
    """``text`` as an integer of ``dtype``; null unless strictly base-10 and within range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))


def parse_float(text: Column) -> Column:
    """``text`` as the nearest 32-bit float; null unless a decimal number, NaN or Infinity."""
    return (
        F.when(text.rlike(DECIMAL_TEXT), text.try_cast(T.FloatType()))
        .when(text.rlike(NAN_TEXT), F.lit(float("nan")).cast(T.FloatType()))
        .when(text.rlike(POSITIVE_INFINITY_TEXT), F.lit(float("inf")).cast(T.FloatType()))
        .when(text.rlike(NEGATIVE_INFINITY_TEXT), F.lit(float("-inf")).cast(T.FloatType()))
    )


def parse_value(text: Column, dtype: T.DataType) -> Column:
    """Parse one field to ``dtype``: text is kept exactly, numbers strictly or null."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return parse_integer(text, dtype)
    if isinstance(dtype, T.FloatType):
        return parse_float(text)
    raise TypeError(f"unsupported field type {dtype.simpleString()}")


def _kind(dtype: T.DataType) -> str:
    return {"int": "32-bit integer", "bigint": "64-bit integer", "float": "decimal number"}[
        dtype.simpleString()
    ]


def line_fault(
    fields: Column, parsed: list[Column], spec: list[tuple[str, T.DataType]] = REVIEW_FIELDS
) -> Column:
    """The first fault of a split line, or null when every field is valid.

    ``parsed`` holds the line's parsed fields (from ``typed_fields``); a numeric
    field is faulty exactly when it parsed to null.  A valid line also has
    exactly ``len(spec)`` fields.
    """
    expected = len(spec)
    faults = [
        F.when(
            value.isNull(),
            F.concat(F.lit(f"{name} (field {i + 1}) is not a {_kind(dtype)}: '"), field(fields, i), F.lit("'")),
        )
        for i, ((name, dtype), value) in enumerate(zip(spec, parsed))
        if not isinstance(dtype, T.StringType)
    ]
    return F.when(
        F.size(fields) != expected,
        F.concat(
            F.lit(f"expected {expected} fields, found "), F.size(fields).cast(T.StringType())
        ),
    ).otherwise(F.coalesce(*faults))


def typed_fields(
    fields: Column, spec: list[tuple[str, T.DataType]] = REVIEW_FIELDS, names: list[str] | None = None
) -> list[Column]:
    """One parsed column per field of ``spec``, named by ``names`` (default: the spec's names)."""
    names = names or [name for name, _ in spec]
    return [
        parse_value(field(fields, i), dtype).alias(out)
        for i, ((_, dtype), out) in enumerate(zip(spec, names))
    ]
