"""Ranked keyword search over documents by hashed max-sketches.

The more often a document repeats a term, the more the term counts there; this is the term's impact.
The index keeps one sketch for each document: terms are hashed to coordinates, and each coordinate
holds the largest impact that fell on it.  A query looks its terms up in the sketches of a whole batch of
documents at once.  As a coordinate is never below the impact of any of its terms, the weighted sum is an
upper bound of the score.  Documents are then scored exactly from their texts, by falling bound, until
the bound is below the worst score that is still among the best.

Every task keeps its own best documents, and Spark ranks those of all tasks.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tapline.llm.common import saved, word_blocks
from tapline.sources.tables import read_table

TOP = 10
#: Coordinates of a sketch.
SKETCH_WIDTH = 1 << 14
#: Documents whose sketches are looked up at once.
DOCS_AT_ONCE = 512
#: Items, and bytes of their texts, that one pass over the index answers (about; items are dealt by hash).
ITEMS_PER_PASS = 1_000
BYTES_PER_PASS = 8 << 20
#: Repeats of a term up to which a sketch tells them apart; more count as endlessly many.
MOST_REPEATS = 255

#: Letters, digits and all bytes of other characters belong to terms; A-Z are lower-cased.
_TERM_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or 48 <= byte <= 57 or 97 <= byte <= 122 else 32 for byte in range(256)
)


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents of ``documents`` that match each item of ``benchmark`` best."""
    return best_documents(build_index(read_table(spark, tables, "documents")), read_table(spark, tables, "benchmark"))


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text; null has none."""
    counts: Counter[bytes] = Counter()
    for block in word_blocks((text or b"").translate(_TERM_BYTES)):
        counts.update(block)
    return counts


def impact(repeats, length_factor):
    """What a term counts that occurs ``repeats`` times, for numbers or arrays; below 1,000,000."""
    return (1_000_000_000 * repeats) // (1_000 * repeats + 8 * length_factor)


def build_index(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``n_terms`` and the sketch of every row of ``docs``, as a saved table.

    The sketch lists the coordinates in use and the repeats of the most frequent term on each.  The
    impact grows with the repeats, so this is also the term of the largest impact, whatever the average length
    of the documents is by the time of a search.  Null and empty texts have an empty sketch.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = f"doc_id {id_type}, text binary, n_terms bigint, places binary, peaks binary"
    return saved(rows.mapInArrow(_sketch_batches, schema), "search-index")


def _sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, places, peaks = [], [], []
        for text in batch.column("text"):
            counts = term_counts(text.as_py())
            sketch = np.zeros(SKETCH_WIDTH, np.uint8)
            repeats = np.minimum(np.fromiter(counts.values(), np.int64, len(counts)), MOST_REPEATS)
            np.maximum.at(sketch, _coordinates(counts), repeats.astype(np.uint8))
            used = np.flatnonzero(sketch)
            sizes.append(counts.total())
            places.append(used.astype("<u2").tobytes())
            peaks.append(sketch[used].tobytes())
        columns = [batch.column("doc_id"), batch.column("text"), pa.array(sizes, pa.int64())]
        columns += [pa.array(places, pa.binary()), pa.array(peaks, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_terms", "places", "peaks"])


def _coordinates(terms: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, terms), np.int64) % SKETCH_WIDTH


def best_documents(index: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents for each item.

    ``index`` comes from ``build_index``; ``items`` has ``item_id`` and ``text``.  A document's score is the sum
    of weight times impact over the item's terms, repeats included; rare terms weigh more, and repeats count
    less in longer documents.  Documents without any of the terms are left out, so an item has fewer rows, or none
    if it has no terms.  Of equal scores the smaller ``doc_id`` comes first, null last.  Repeated rows
    of ``items`` count once, and rows with one id but different texts are ranked apart; repeated documents
    each take a rank.
    """
    spark = index.sparkSession
    documents, length = index.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    asked = saved(items.select("item_id", F.col("text").cast("binary").alias("text")).distinct(), "search-items")
    count, size = asked.agg(F.count("*"), F.sum(F.length("text"))).first()
    passes = max(math.ceil(count / ITEMS_PER_PASS), math.ceil((size or 0) / BYTES_PER_PASS))
    item_type, doc_type = items.schema["item_id"].dataType, index.schema["doc_id"].dataType
    schema = f"query string, item_id {item_type.simpleString()}, doc_id {doc_type.simpleString()}, score bigint"
    found = spark.createDataFrame([], schema)
    for number in range(passes if documents else 0):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        items_terms = [term_counts(row.text) for row in rows]
        weights = _term_weights(index, sorted(set().union(*items_terms)), documents)
        searches = [
            Search(f"{number}:{i}", row.item_id, {term: n * weights[term] for term, n in terms.items()})
            for i, (row, terms) in enumerate(zip(rows, items_terms))
            if terms
        ]
        best = partial(
            _best_batches, searches=searches, top=top, documents=documents, length=length, item_type=to_arrow_type(item_type)
        )
        found = found.unionByName(index.select("doc_id", "text", "n_terms", "places", "peaks").mapInArrow(best, schema))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _term_weights(index: DataFrame, terms: list[bytes], documents: int) -> dict[bytes, int]:
    """The weight of each of ``terms`` by the number of documents that hold it."""
    counted = index.select("text").mapInArrow(partial(_holder_batches, terms=terms), "term int, holders bigint")
    holders = {row.term: row.holders for row in counted.groupBy("term").agg(F.sum("holders").alias("holders")).collect()}
    return {
        term: math.floor(1_000 * math.log((2 * documents + 2) / (2 * holders.get(i, 0) + 1))) for i, term in enumerate(terms)
    }


def _holder_batches(batches: Iterable[pa.RecordBatch], terms: list[bytes]) -> Iterator[pa.RecordBatch]:
    wanted = frozenset(terms)
    holders: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column("text"):
            present: set[bytes] = set()
            for block in word_blocks((text.as_py() or b"").translate(_TERM_BYTES)):
                present |= wanted.intersection(block)
            holders.update(present)
    found = [(i, holders[term]) for i, term in enumerate(terms) if term in holders]
    numbers, counts = zip(*found) if found else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(counts, pa.int64())], names=["term", "holders"])


@dataclass(frozen=True)
class Search:
    """An item to look for: its terms, each with its weight times its repeats in the item."""

    query: str
    item_id: object
    weights: dict[bytes, int]

    def score(self, counts: Counter[bytes], length_factor: int) -> int:
        """The exact score of a document."""
        return sum(
            weight * impact(counts[term], length_factor) for term, weight in self.weights.items() if term in counts
        )


def _best_batches(
    batches: Iterable[pa.RecordBatch], searches: list[Search], top: int, documents: int, length: int, item_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    """The ``top`` documents of one task for each search."""
    coordinates = [_coordinates(search.weights) for search in searches]
    asked = np.unique(np.concatenate([*coordinates, np.zeros(0, np.int64)]))
    row_of = np.full(SKETCH_WIDTH, -1)
    row_of[asked] = np.arange(len(asked))
    lookups = [(row_of[found], np.array([*search.weights.values()], np.float32)) for search, found in zip(searches, coordinates)]
    best: list[list[tuple]] = [[] for _ in searches]
    id_type = None
    for whole in batches:
        id_type = whole.schema.field("doc_id").type
        for start in range(0, len(whole), DOCS_AT_ONCE):
            batch = whole.slice(start, DOCS_AT_ONCE)
            factors = 25 + (75 * batch.column("n_terms").to_numpy() * documents) // length
            peaks = _asked_peaks(batch, factors, row_of, len(asked))
            ids, texts, counts = batch.column("doc_id").to_pylist(), batch.column("text"), {}
            for search, (rows, weights), kept in zip(searches, lookups, best):
                # The margin covers the rounding of the sums.
                bounds = (weights @ peaks[rows]) * (1 + 2e-7 * (len(rows) + 4))
                worst = -kept[-1][0] if len(kept) == top else 1
                likely = np.flatnonzero(bounds >= worst)
                for i in likely[np.argsort(-bounds[likely])]:
                    if len(kept) == top and bounds[i] < -kept[-1][0]:
                        break
                    if i not in counts:
                        counts[i] = term_counts(texts[int(i)].as_py())
                    if score := search.score(counts[i], int(factors[i])):
                        insort(kept, (-score, ids[i] is None, ids[i] if ids[i] is not None else 0))
                        del kept[top:]
    rows = [
        (search.query, search.item_id, None if missing else doc_id, -score)
        for search, kept in zip(searches, best)
        for score, missing, doc_id in kept
    ]
    if rows:
        queries, items, docs, scores = zip(*rows)
        columns = [pa.array(queries, pa.string()), pa.array(items, item_type), pa.array(docs, id_type), pa.array(scores, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "item_id", "doc_id", "score"])


def _asked_peaks(batch: pa.RecordBatch, factors: np.ndarray, row_of: np.ndarray, rows: int) -> np.ndarray:
    """The largest impact at each coordinate that is asked for (rows) in each document (columns)."""
    places = np.frombuffer(b"".join(batch.column("places").to_pylist()), "<u2")
    repeats = np.frombuffer(b"".join(batch.column("peaks").to_pylist()), np.uint8)
    sizes = np.array([len(sketch) for sketch in batch.column("peaks").to_pylist()], np.int64)
    document = np.repeat(np.arange(len(batch)), sizes)
    asked = row_of[places] >= 0
    places, repeats, document = places[asked], repeats[asked].astype(np.int64), document[asked]
    peaks = np.zeros((rows, len(batch)), np.float32)
    most = np.where(repeats == MOST_REPEATS, 1_000_000, impact(repeats, factors[document]))
    peaks[row_of[places], document] = most
    return peaks
