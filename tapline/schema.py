"""Schemas of the review record, its positional form and the line tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The review record, in field order: (column, Spark type).  The order is the
# order of the eleven '|'-separated fields of an export line.
REVIEW_FIELDS: list[tuple[str, T.DataType]] = [
    ("name", T.StringType()),
    ("beer_id", T.IntegerType()),
    ("brewer_id", T.IntegerType()),
    ("abv", T.FloatType()),
    ("style", T.StringType()),
    ("appearance", T.FloatType()),
    ("aroma", T.FloatType()),
    ("palate", T.FloatType()),
    ("taste", T.FloatType()),
    ("overall", T.FloatType()),
    ("review_time", T.LongType()),
]

REVIEW_COLUMNS: list[str] = [name for name, _ in REVIEW_FIELDS]
SCORE_COLUMNS: list[str] = ["appearance", "aroma", "palate", "taste", "overall"]

REVIEW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REVIEW_FIELDS])

# The same record addressed by position: f0 .. f10.
POSITIONAL_COLUMNS: list[str] = [f"f{i}" for i in range(len(REVIEW_FIELDS))]
POSITIONAL_SCHEMA = T.StructType(
    [T.StructField(f"f{i}", t, True) for i, (_, t) in enumerate(REVIEW_FIELDS)]
)

# A line table holds text files line by line: one row per physical line.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)

# The header line that the export writes as each file's first line.
EXPORT_HEADER = "name|beerId|brewerId|ABV|style|appearance|aroma|palate|taste|overall|time"

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("avg_overall", T.DoubleType(), True),
        T.StructField("review_count", T.LongType(), True),
    ]
)
