"""Text probabilities by an interpolated modified Kneser-Ney bigram model.

Spark counts words and word pairs of the training texts.  The counts are stored as sorted arrays that
workers memory-map, so scoring needs neither a copy of the model in memory nor a shuffle of the texts.

Every word has a number, its place among the sorted word hashes, so a pair of words is one 64-bit key.  What
the model knows about a word is looked up on disk as well; memory does not bound the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.common import saved, word_blocks
from tapline.llm.sorted_arrays import SortedArrays, write_sorted_arrays
from tapline.sources.tables import read_table

#: Added to every count where counts are smoothed.
SMOOTHING = 0.1
#: Tokens that a worker takes at a time.
BLOCK_TOKENS = 1 << 19
#: Stored discounts are multiples of one part in so many.
DISCOUNT_PARTS = 1 << 24

_hash = xxhash.xxh64_intdigest
#: No word is empty or holds white space.
_END, _BEGIN = np.array([_hash(b""), _hash(b" ")], np.uint64).view(np.int64)


@dataclass(frozen=True)
class Vocabulary:
    """Counts of all words by hash.  The numbers after the last word stand for the start and for unknown words."""

    words: SortedArrays
    tokens: int
    distinct: int
    texts: int

    def numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each word; the start counts once for each text."""
        distinct, at = np.unique(hashes, return_inverse=True)
        places, counts = self.words.find(distinct)
        start = distinct == _BEGIN
        places = np.where(start, self.distinct, np.where(places < 0, self.distinct + 1, places))
        return places[at], np.where(start, self.texts, counts)[at]

    def pair_keys(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return self.numbers(before)[0] << 32 | self.numbers(tokens)[0]


@dataclass(frozen=True)
class LanguageModel:
    """Counts on disk, by the numbers of the words.

    ``pairs`` has the count of each pair, ``taken`` what the discounts take off all pairs that begin with a
    word, and ``preceded`` the number of different words before a word.  Of the ``links`` between words,
    ``even`` go to each word, known or not, whatever stands before it.
    """

    vocabulary: Vocabulary
    pairs: SortedArrays
    taken: SortedArrays
    preceded: SortedArrays
    discounts: np.ndarray
    link_discounts: np.ndarray
    links: int
    even: float

    def score(self, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Training count, smoothed unigram score and model score (log10) of each token after ``before``."""
        known = self.vocabulary
        (first, totals), (second, counts) = known.numbers(before), known.numbers(tokens)
        base = np.log10((counts + SMOOTHING) / (known.tokens + SMOOTHING * (known.distinct + 1)))
        seen, preceded = _values(self.pairs, first << 32 | second), _values(self.preceded, second)
        kept = (seen - self.discounts[np.minimum(seen, 3)]) / np.maximum(totals, 1)
        left = np.where(totals > 0, _values(self.taken, first) / DISCOUNT_PARTS / np.maximum(totals, 1), 1)
        follows = (preceded - self.link_discounts[np.minimum(preceded, 3)] + self.even) / self.links
        return counts, base, np.log10(kept + left * follows)


def _values(table: SortedArrays, keys: np.ndarray) -> np.ndarray:
    distinct, at = np.unique(keys, return_inverse=True)
    return table.lookup(distinct)[at]


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every row of ``documents`` by a model of those outside the held-out tenth of ids."""
    return text_scores(read_table(spark, tables, "documents"))


def text_scores(docs: DataFrame) -> DataFrame:
    """Token counts and log10 probabilities of every row of ``docs``.

    Tokens are the words, A-Z lower-cased, and one end.  The model learns from the rows that are not
    ``held_out``, which is every tenth by the CRC-32 of the id; ``train_tokens`` is their number of tokens.
    ``n_known`` tokens occur in them.  ``base_score`` is the smoothed unigram probability of the text,
    ``score`` that of the bigram model.  Null, empty and blank texts are one end token.  Rows with a null id
    are learned from; repeated rows count each time and each get a row.  Without rows to learn from, both
    scores are those of a text about which nothing is known: 0 for each token.
    """
    docs = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("binary").alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(learn(docs.where("not held_out")))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((4, batch.num_rows))
            for owners, before, tokens in token_blocks(text.as_py() for text in batch.column("text")):
                counts, base, scores = model.value.score(before, tokens)
                for total, part in zip(sums, (np.ones(len(tokens)), counts > 0, base, scores)):
                    total += np.bincount(owners, part, batch.num_rows)
            found = [sums[0].astype(np.int64), sums[1].astype(np.int64), np.full(batch.num_rows, model.value.vocabulary.tokens), sums[2], sums[3]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), *map(pa.array, found)],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        score,
        f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double",
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def learn(docs: DataFrame) -> LanguageModel:
    """Count ``docs`` (binary column ``text``) and derive the model."""
    words = saved(_counted(docs, lambda before, tokens: tokens), "words")
    texts = F.sum(F.when(F.col("key") == int(_END), F.col("value")))
    tokens, distinct, texts = words.agg(F.coalesce(F.sum("value"), F.lit(0)), F.count("*"), F.coalesce(texts, F.lit(0))).first()
    vocabulary = Vocabulary(write_sorted_arrays(words, "word-counts"), tokens, distinct, texts)
    pairs = saved(_counted(docs, vocabulary.pair_keys), "pairs")
    discounts = _discounts(pairs.where("value <= 4").groupBy("value").count().collect())
    off = F.when(F.col("value") == 1, float(discounts[1])).when(F.col("value") == 2, float(discounts[2])).otherwise(float(discounts[3]))
    taken = pairs.groupBy(F.shiftright("key", 32).alias("key")).agg(F.round(F.sum(off) * DISCOUNT_PARTS).cast("bigint").alias("value"))
    preceded = saved(pairs.groupBy(F.col("key").bitwiseAND(0xFFFFFFFF).alias("key")).agg(F.count("*").alias("value")), "preceded")
    times = dict(map(tuple, preceded.groupBy(F.least("value", F.lit(5)).alias("value")).count().collect()))
    link_discounts = _discounts([(value, n) for value, n in times.items() if value <= 4])
    links = pairs.count()
    even = sum(link_discounts[min(value, 3)] * n for value, n in times.items()) / (distinct + 1)
    return LanguageModel(
        vocabulary,
        write_sorted_arrays(pairs, "pair-counts"),
        write_sorted_arrays(taken, "pair-discounts"),
        write_sorted_arrays(preceded, "words-before"),
        discounts,
        link_discounts,
        links or 1,
        even if links else 1.0,
    )


def _discounts(rows: list) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how often each count occurs."""
    n = dict.fromkeys(range(1, 5), 0) | {int(value): times for value, times in rows}
    if not all(n.values()):
        return np.array([0, 0.5, 1.0, 1.5])  # too few texts to tell
    share = n[1] / (n[1] + 2 * n[2])
    return np.array([0, *(np.clip(i - (i + 1) * share * n[i + 1] / n[i], 0.01, i - 0.01) for i in (1, 2, 3))])


def _counted(docs: DataFrame, key: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``key`` and the number of tokens with it as ``value``; counted in blocks, then shuffled and summed."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() for batch in batches for text in batch.column("text"))
        for _, before, tokens in token_blocks(texts, 4 * BLOCK_TOKENS):
            keys, times = np.unique(key(before, tokens), return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": keys, "value": times})

    counted = docs.select("text").mapInArrow(count, "key bigint, value bigint")
    return counted.groupBy("key").agg(F.sum("value").alias("value"))


def token_blocks(texts: Iterable[bytes | None], size: int = BLOCK_TOKENS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tokens of texts in blocks of about ``size``: number of the text, hash of the word before, own hash."""
    owners, before, tokens, waiting = [], [], [], 0
    for owner, text in enumerate(texts):
        last = _BEGIN
        for words in chain(word_blocks(text), [None]):
            hashes = np.array([_END]) if words is None else np.fromiter(map(_hash, words), np.uint64, len(words)).view(np.int64)
            owners.append(np.full(len(hashes), owner))
            before.append(np.append(last, hashes[:-1]))
            tokens.append(hashes)
            last = hashes[-1]
            waiting += len(hashes)
            if waiting >= size:
                yield np.concatenate(owners), np.concatenate(before), np.concatenate(tokens)
                owners, before, tokens, waiting = [], [], [], 0
    if tokens:
        yield np.concatenate(owners), np.concatenate(before), np.concatenate(tokens)
