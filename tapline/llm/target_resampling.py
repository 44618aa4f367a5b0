"""Draw the documents that resemble a target collection, by importance resampling on hashed features.

Features are runs of consecutive words, counted in buckets by their CRC-32.  The gain of a bucket is the
logarithm of its share in the target over its share in the documents, and a document's weight is the sum
of gains over its features.  Adding Gumbel noise to the weights and taking the highest sums draws without
replacement in proportion to the weights.

The CRC-32 of all features is taken at once.  The checksum is linear in the bytes of a text but for
a constant of its length, so every byte adds a value that depends on itself and on its distance from the
end alone.  These values lie in a table, and XOR over each feature's bytes gives its checksum.  Features longer
than the table are cut into blocks that are folded one after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.common import saved
from tapline.sources.tables import read_table

BUCKETS = 10_000
#: Longest run of words that is a feature.
MAX_WORDS = 1
#: Documents with fewer words are not drawn.
LEAST_WORDS = 20
#: Share of the other documents that is drawn.
PERCENT = 10
SEED = "2024"
#: Bytes of text whose features are hashed at once.
PIECE_BYTES = 1 << 20

#: Digits, letters and all bytes of other characters belong to words; A-Z are lower-cased.
_WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or 48 <= byte <= 57 or 97 <= byte <= 122 else 32 for byte in range(256)
)

#: Distances from the end that the table covers.
_REACH = 64
_POLYNOMIAL = 0xEDB88320


def _byte_values() -> np.ndarray:
    """What each byte (column) adds to a CRC-32 at each distance from the end (row)."""
    values = np.zeros((_REACH, 256), np.uint32)
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = np.where(first & 1, (first >> 1) ^ np.uint32(_POLYNOMIAL), first >> 1)
    values[0] = first
    for distance in range(1, _REACH):
        values[distance] = (values[distance - 1] >> 8) ^ first[values[distance - 1] & 255]
    return values


_VALUES = _byte_values()


def _length_values() -> np.ndarray:
    """The register after so many zero bytes, which is all that a length adds."""
    register = [0xFFFFFFFF]
    for _ in range(_REACH):
        register.append((register[-1] >> 8) ^ int(_VALUES[0][register[-1] & 255]))
    return np.array(register, np.uint32)


_LENGTHS = _length_values()


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every non-empty span ``data[start:end]`` of a byte array."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    blocks = -(-(ends - starts) // _REACH)
    first = np.cumsum(blocks) - blocks
    span = np.repeat(np.arange(len(starts)), blocks)
    # Blocks are cut from the end, so only a span's first block may be shorter than the table.
    block_ends = ends[span] - _REACH * (first[span] + blocks[span] - 1 - np.arange(len(span)))
    block_starts = np.maximum(starts[span], block_ends - _REACH)
    added = _block_values(data, block_starts, block_ends)
    register = _LENGTHS[(block_ends - block_starts)[first]] ^ added[first]
    long = np.flatnonzero(blocks > 1)
    step = 1
    while len(long):
        register[long] = _after_block(register[long]) ^ added[first[long] + step]
        step += 1
        long = long[blocks[long] > step]
    return ~register


def _block_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XOR of what the bytes of each block add."""
    sizes = ends - starts
    at = np.cumsum(sizes) - sizes
    distance = np.repeat(at + sizes - 1, sizes) - np.arange(sizes.sum())
    place = np.repeat(ends - 1, sizes) - distance
    return np.bitwise_xor.reduceat(_VALUES[distance, data[place]], at)


def _after_block(register: np.ndarray) -> np.ndarray:
    """The register after a further block of zero bytes."""
    return (
        _VALUES[_REACH - 1][register & 255]
        ^ _VALUES[_REACH - 2][(register >> 8) & 255]
        ^ _VALUES[_REACH - 3][(register >> 16) & 255]
        ^ _VALUES[_REACH - 4][register >> 24]
    )


def _pieces(texts: Iterable[bytes | None], max_words: int) -> Iterator[tuple[list[int], list[int], bytes]]:
    """Texts joined to pieces of about ``PIECE_BYTES``: row numbers, repeated words, joined text.

    A longer text is cut between words.  Its next piece repeats the last words, so that features that
    cross the cut are found; how many words are repeated is returned for each text.
    """
    rows, repeated, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        text, tail = (text or b"").translate(_WORD_BYTES), []
        while True:
            cut = text.find(b" ", sum(map(len, tail)) + len(tail) + PIECE_BYTES)
            part = text if cut < 0 else text[:cut]
            rows.append(row)
            repeated.append(len(tail))
            parts.append(part)
            size += len(part)
            if size >= PIECE_BYTES:
                yield rows, repeated, b"\n".join(parts)
                rows, repeated, parts, size = [], [], [], 0
            if cut < 0:
                break
            tail = part.rsplit(None, max_words - 1)[1 - max_words :] if max_words > 1 else []
            text = b" ".join([*tail, text[cut:].lstrip()])
    if rows:
        yield rows, repeated, b"\n".join(parts)


def text_buckets(texts: Iterable[bytes | None], max_words: int = MAX_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per piece of text: the row of every feature, its bucket, and the row of every word."""
    for rows, repeated, piece in _pieces(texts, max_words):
        data = np.frombuffer(piece, np.uint8)
        inside = data > 32
        # Leave one separator between words, so that a run of words is one span.
        kept = inside | np.concatenate([[False], inside[:-1]])
        text = np.cumsum(data == 10) - (data == 10)
        data, text, inside = np.where(inside, data, 32)[kept].astype(np.uint8), text[kept], inside[kept]
        edges = np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        of = text[starts]
        number = np.arange(len(starts)) - np.searchsorted(of, of)
        new = number >= np.array(repeated)[of]
        rows = np.array(rows)
        found_rows, buckets = [], []
        for more in range(max_words):
            last = slice(more, None)
            whole = (of[: len(of) - more] == of[last]) & new[last]
            found_rows.append(rows[of[last][whole]])
            buckets.append(span_checksums(data, starts[: len(starts) - more][whole], ends[last][whole]) % BUCKETS)
        yield np.concatenate(found_rows), np.concatenate(buckets).astype(np.int64), rows[of[new]]


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a tenth of ``documents`` by their likeness to ``benchmark``."""
    drawn = resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, max_words: int = MAX_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``target`` needs a column ``text``.  ``rank`` counts the drawn documents from 1 by falling score, ties by
    ``doc_id``, and is null for the others: those with fewer than ``LEAST_WORDS`` words, and those beyond
    ``percent`` of the rest.  Null and empty texts have no features and weight 0.  Noise depends on ``doc_id``
    alone; a null one counts as an empty text there.  Repeated rows each count and are ranked one after the other.
    """
    gains = bucket_gains(bucket_counts(docs, max_words), bucket_counts(target, max_words))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        partial(_weight_batches, gains=gains, max_words=max_words),
        f"doc_id {id_type}, n_words bigint, n_features bigint, weight bigint",
    )
    scored = saved(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"))), "weighed-documents")
    return _ranked(scored, percent)


def gumbel_noise(doc_id: Column) -> Column:
    """Noise in thousandths, drawn from the digest of the seed and the id."""
    text = F.concat(F.lit(f"{SEED}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Number the rows of ``scored`` in one sort that Spark deals over all tasks."""
    able = F.col("n_words") >= LEAST_WORDS
    limit = percent * scored.where(able).count() // 100
    order = [F.desc("able"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    numbered = scored.withColumns({"able": able, "row": F.monotonically_increasing_id()}).orderBy(*order)
    # The number of a task in the high bits, that of the row within the task in the 33 low ones.
    numbered = saved(numbered.withColumn("place", F.monotonically_increasing_id()), "ranked-documents")
    task = F.shiftright("place", 33)
    before, offsets = 0, []
    for row in numbered.groupBy(task.alias("task")).count().orderBy("task").collect():
        offsets.append((row.task, before))
        before += row["count"]
    offsets = F.broadcast(scored.sparkSession.createDataFrame(offsets, "task bigint, before bigint"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return numbered.join(offsets, task == F.col("task")).select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("able") & (rank <= limit), rank).alias("rank")
    )


def bucket_counts(texts: DataFrame, max_words: int = MAX_WORDS) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(
        partial(_count_batches, max_words=max_words), "bucket int, n bigint"
    )
    counts = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def _count_batches(batches: Iterable[pa.RecordBatch], max_words: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, buckets, _ in text_buckets((text.as_py() for text in batch.column("text")), max_words):
            counts += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], names=["bucket", "n"])


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the source, rounded down."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    gains = [
        math.floor(1000 * math.log(float((t + 1) * all_source) / float((s + 1) * all_target)))
        for s, t in zip(source.tolist(), target.tolist())
    ]
    return np.array(gains, np.int64)


def _weight_batches(batches: Iterable[pa.RecordBatch], gains: np.ndarray, max_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, features, weights = (np.zeros(len(batch), np.int64) for _ in range(3))
        for rows, buckets, word_rows in text_buckets((text.as_py() for text in batch.column("text")), max_words):
            words += np.bincount(word_rows, minlength=len(batch))
            features += np.bincount(rows, minlength=len(batch))
            # Sums of doubles are exact up to 2^53.
            weights += np.bincount(rows, gains[buckets], len(batch)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, (words, features, weights))],
            names=["doc_id", "n_words", "n_features", "weight"],
        )
