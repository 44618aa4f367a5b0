"""What the text operators share: word rules, block-wise words, intermediate tables."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.session import fresh_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
#: Python's ``bytes.split()`` splits at exactly these.
WORD_BREAKS = r"[\x20\x09-\x0D]+"

_BREAK = re.compile(rb"[\x20\x09-\x0D]")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage with a table every executor can read, so later steps neither
    repeat the work before it nor depend on an executor that may be lost.
    """
    location = fresh_dir(df.sparkSession, label)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def matching_rows(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` and text are in ``keys`` (``left_semi``) or are not (``left_anti``).

    ``keys`` has ``doc_id`` and ``text_hash``, the ``xxhash64`` of the text.  Null ids match null ids, rows that share an
    id but not a text are told apart, and ``docs`` may have columns of any name.
    """
    same_id = F.col("_docs.doc_id").eqNullSafe(F.col("_keys.doc_id"))
    same_text = F.xxhash64("_docs.text") == F.col("_keys.text_hash")
    return docs.alias("_docs").join(keys.select("doc_id", "text_hash").alias("_keys"), same_id & same_text, how)


def words(text: Column) -> Column:
    """The words of ``text`` as an array; null counts as empty text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), lambda word: word != "")


def word_blocks(data: bytes | None, block_bytes: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in lists that cover about ``block_bytes`` each.

    Lower-cases A-Z only.  Blocks end at white space, so no word is cut and a very
    long text needs no word list of its whole length.
    """
    data = (data or b"").lower()
    start = 0
    while start < len(data):
        cut = _BREAK.search(data, start + block_bytes) if start + block_bytes < len(data) else None
        end = cut.start() if cut else len(data)
        if found := data[start:end].split():
            yield found
        start = end
