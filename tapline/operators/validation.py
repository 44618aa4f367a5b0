"""Turn data lines into typed review records, strictly, leniently or with a quarantine.

All three modes share one parse: split the line on '|' once, parse every field
once (anchored regular expressions, then ``try_cast``), and name the first field
that did not parse, or a wrong field count, as the line's fault.  The strict
check covers every field of the line, including those no later step reads: it
is a filter on the fault of the whole line, which column pruning cannot remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.functions.fields import FIELD_SEPARATOR, line_fault, split_fields, typed_fields
from tapline.schema import POSITIONAL_COLUMNS, REVIEW_COLUMNS, REVIEW_FIELDS

_FIELDS = "_fields"
_FAULT = "_fault"

Spec = list[tuple[str, T.DataType]]


def _parsed_names(spec: Spec) -> list[str]:
    return [f"_v_{name}" for name, _ in spec]


def with_fault(lines: DataFrame, spec: Spec = REVIEW_FIELDS, separator: str = FIELD_SEPARATOR) -> DataFrame:
    """``lines`` plus its split fields, each field parsed once, and the line's first fault.

    Columns added: ``_fields``, ``_v_<name>`` for each field of ``spec``, and
    ``_fault`` (null when the line is valid).
    """
    parsed_names = _parsed_names(spec)
    split = lines.withColumn(_FIELDS, split_fields(F.col("line"), separator))
    parsed = split.select("*", *typed_fields(F.col(_FIELDS), spec, parsed_names))
    fault = line_fault(F.col(_FIELDS), [F.col(c) for c in parsed_names], spec)
    # Catalyst pushes filters down through projections by substituting their
    # definitions, which would parse every line twice (in the filter on _fault
    # and again for the typed columns) and move the strict check before the
    # first-line skip.  It never pushes a filter through a projection holding a
    # non-deterministic expression; spark_partition_id() is always >= 0, so this
    # keeps the value and makes the projection a barrier.
    return parsed.withColumn(_FAULT, F.when(F.spark_partition_id() >= 0, fault))


def _typed(names: list[str] = REVIEW_COLUMNS, spec: Spec = REVIEW_FIELDS) -> list:
    return [F.col(src).alias(dst) for src, dst in zip(_parsed_names(spec), names)]


def fail_on_fault(checked: DataFrame) -> DataFrame:
    """Rows of ``checked``; the job fails on the first row that has a fault.

    ``checked`` comes from ``with_fault``, whose fault column cannot be pushed
    below the first-line skip, so header lines never trip the check.
    """
    error = F.raise_error(
        F.concat(
            F.lit("malformed review line in "),
            F.coalesce(F.col("file_name"), F.lit("?")),
            F.lit(" at line "),
            F.coalesce(F.col("line_no").cast(T.StringType()), F.lit("?")),
            F.lit(": "),
            F.col(_FAULT),
        )
    )
    return checked.where(F.when(F.col(_FAULT).isNotNull(), error).otherwise(F.lit(True)))


def parse_strict(
    data: DataFrame,
    names: list[str] = REVIEW_COLUMNS,
    keep: tuple[str, ...] = (),
    spec: Spec = REVIEW_FIELDS,
    separator: str = FIELD_SEPARATOR,
) -> DataFrame:
    """Typed records from data lines; any malformed line fails the job.

    ``spec`` gives the fields' names and types in line order (default: the review
    record); ``names`` names the output columns (record names or ``f0``..``f10``);
    ``keep`` lists input columns carried in front of them.
    """
    checked = fail_on_fault(with_fault(data, spec, separator))
    return checked.select(*keep, *_typed(names, spec))


def parse_lenient(data: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Named records from data lines without failing.

    Fields past the eleventh are ignored, missing fields are null, and a numeric
    field that does not parse is null.  Text fields are kept exactly.
    """
    fields = split_fields(F.col("line"))
    return data.withColumn(_FIELDS, fields).select(*keep, *typed_fields(F.col(_FIELDS)))


def _stored_line(df: DataFrame):
    """The line exactly as stored (before any carriage-return stripping)."""
    return F.col("stored_line") if "stored_line" in df.columns else F.col("line")


def split_valid(data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine) from data lines, in one parse.

    valid: file_name, line_no and the typed record of every valid line.
    quarantine: file_name, line_no, the line as stored and the reason it failed.
    """
    checked = with_fault(data)
    valid = checked.where(F.col(_FAULT).isNull()).select("file_name", "line_no", *_typed())
    quarantine = checked.where(F.col(_FAULT).isNotNull()).select(
        "file_name", "line_no", _stored_line(checked).alias("line"), F.col(_FAULT).alias("reason")
    )
    return valid, quarantine


def bad_lines(data: DataFrame) -> DataFrame:
    """One row per malformed data line: file_name, line_no, line, reason."""
    return split_valid(data)[1]


def file_verdicts(lines: DataFrame, data: DataFrame) -> DataFrame:
    """One row per file of ``lines``: data_lines, bad_lines and whether it is accepted whole.

    Counting is a partial aggregate per file; files without data lines come from
    the distinct file names of ``lines`` (also aggregated map-side) and count 0.
    """
    counts = (
        with_fault(data)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("data_lines"),
            F.count(F.col(_FAULT)).alias("bad_lines"),
        )
    )
    files = lines.select("file_name").distinct()
    return (
        files.join(counts, "file_name", "left")
        .select(
            "file_name",
            F.coalesce("data_lines", F.lit(0)).cast(T.LongType()).alias("data_lines"),
            F.coalesce("bad_lines", F.lit(0)).cast(T.LongType()).alias("bad_lines"),
        )
        .withColumn("accepted", F.col("bad_lines") == 0)
    )


def positional_to_reviews(positional: DataFrame) -> DataFrame:
    """Rename positional columns f0..f10 to the record's names, one to one.

    Rejects an input whose column count or types differ from the record's.
    """
    expected = [(f"f{i}", dtype) for i, (_, dtype) in enumerate(REVIEW_FIELDS)]
    actual = [(f.name, f.dataType) for f in positional.schema.fields]
    if len(actual) != len(expected):
        raise ValueError(
            f"positional input has {len(actual)} columns, expected {len(expected)}"
        )
    for (name, dtype), (got_name, got_type) in zip(expected, actual):
        if got_type != dtype:
            raise ValueError(
                f"positional column {got_name} has type {got_type.simpleString()}, "
                f"expected {dtype.simpleString()} at position {name}"
            )
    return positional.toDF(*REVIEW_COLUMNS)


__all__ = [
    "POSITIONAL_COLUMNS",
    "bad_lines",
    "fail_on_fault",
    "file_verdicts",
    "parse_lenient",
    "parse_strict",
    "positional_to_reviews",
    "split_valid",
    "with_fault",
]
