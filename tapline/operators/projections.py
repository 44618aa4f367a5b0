"""Row-to-row projections of review records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.functions.text import record_text, with_float_text
from tapline.schema import REVIEW_FIELDS

_TEXT = "__text"


def format_reviews(df: DataFrame, include_time: bool = False, prefix: str = "Beer") -> DataFrame:
    """Each review as one line of text, ``Beer(name,beer_id,...,overall)``.

    The review time is left out unless ``include_time``.  Nothing is quoted or
    escaped; integers are base-10, floats as Java prints them, and a null field
    is written ``null`` and keeps its place.
    """
    fields = REVIEW_FIELDS if include_time else REVIEW_FIELDS[:-1]
    floats = [name for name, dtype in fields if isinstance(dtype, T.FloatType)]
    texted = with_float_text(df.select(*[name for name, _ in fields]), floats, _TEXT)
    texts = [
        F.col(name + _TEXT) if name in floats else F.col(name).cast(T.StringType())
        for name, _ in fields
    ]
    return texted.select(record_text(prefix, texts).alias("line"))
