"""Token counts of whole texts, encoded in batches that return lengths only."""

from __future__ import annotations

import os
import re
from collections import ChainMap
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

#: Text that one call of the tokenizer encodes, in characters.
BATCH_CHARS = 1 << 20
#: Parts whose count a worker remembers, at most, and the longest of them in characters.
REMEMBERED = 1_000_000
REMEMBERED_CHARS = 64

#: White space to the tokenizer's split pattern; Python's own class also has four separators.
_SPACE = r"[^\S\x1c-\x1f]"
_PART = re.compile(rf"{_SPACE}*[\S\x1c-\x1f]+|{_SPACE}+")


def document_token_counts(spark: SparkSession, tables: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every row of ``documents``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_counts(read_table(spark, tables, "documents"), path)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row of ``docs``.

    Counts equal those of the tokenizer at ``tokenizer_path`` for the whole text, without added special
    tokens; special strings inside a text count as the tokenizer takes them by default.  The path must
    be one that every worker can read, and the tokenizer one that splits text before white space (byte-level
    pre-tokenisation without a prefix space).  Null and empty texts have no bytes and no tokens;
    repeated rows and null ids each get a row.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(tokenizer_path)
        for batch in batches:
            totals = counter.count(text.as_py() or "" for text in batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals)], names=["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    counted = docs.select("doc_id", n_bytes, "text").mapInArrow(count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


@lru_cache(maxsize=2)
def counter_of(tokenizer_path: str) -> TokenCounter:
    """The counter for a tokenizer file, loaded once in each worker."""
    return TokenCounter(tokenizer_path)


class TokenCounter:
    """Counts tokens part by part.

    A text is cut before each run of white space, where the tokenizer's split pattern always starts a new
    match, so the counts of the parts add up to that of the text.  Parts repeat a lot, so only new
    ones are encoded, in batches of about ``BATCH_CHARS``, which bounds the memory for a batch
    however long its texts are.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.known: dict[str, int] = {}

    def count(self, texts: Iterable[str]) -> np.ndarray:
        """Number of tokens of each text."""
        totals: list[int] = []
        waiting: list[tuple[int, list[str]]] = []
        size = 0
        for text in texts:
            totals.append(0)
            for start, end in _blocks(text):
                waiting.append((len(totals) - 1, _PART.findall(text, start, end)))
                size += end - start
                if size >= BATCH_CHARS:
                    self._add(waiting, totals)
                    waiting, size = [], 0
        self._add(waiting, totals)
        return np.array(totals, dtype=np.int64)

    def _add(self, waiting: list[tuple[int, list[str]]], totals: list[int]) -> None:
        """Encode the parts not met before and add the counts of all parts to their texts."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*(parts for _, parts in waiting)).difference(self.known))
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        found = dict(zip(new, map(len, encoded)))
        long = {part: found.pop(part) for part in new if len(part) > REMEMBERED_CHARS}
        self.known.update(found)
        count_of = ChainMap(long, self.known).__getitem__ if long else self.known.__getitem__
        for owner, parts in waiting:
            totals[owner] += sum(map(count_of, parts))


_CUT = re.compile(rf"(?<=[^\s\x1c-\x1f]){_SPACE}")


def _blocks(text: str) -> Iterator[tuple[int, int]]:
    """Ranges of about ``BATCH_CHARS`` that end before white space."""
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + BATCH_CHARS) if start + BATCH_CHARS < len(text) else None
        end = cut.start() if cut else len(text)
        yield start, end
        start = end
