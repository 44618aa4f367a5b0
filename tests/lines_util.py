"""Build small line tables for tests."""

from __future__ import annotations

import datetime as dt

from tapline.schema import EXPORT_HEADER, LINES_SCHEMA

ARRIVED = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def line_table(spark, files: dict[str, list[str]], first_line_no: int = 1, arrived=None):
    """A line table: each file's lines numbered from ``first_line_no``."""
    rows = []
    for i, (name, lines) in enumerate(files.items()):
        when = (arrived or {}).get(name, ARRIVED + dt.timedelta(hours=i))
        for j, text in enumerate(lines):
            rows.append((name, first_line_no + j, text, when))
    return spark.createDataFrame(rows, LINES_SCHEMA)


def with_header(*lines: str) -> list[str]:
    return [EXPORT_HEADER, *lines]
