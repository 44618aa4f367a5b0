"""Document quality by Bradley-Terry ranking of labelled preference pairs.

A good document is preferred to a poor one.  The chance of that preference is modelled as the
logistic function of the difference of the two scores, and scores are weighted sums of text
features, so the weights come from a logistic regression on feature differences without an
intercept.  The cutoff is the quantile of all labelled scores at the share of poor labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.common import saved, word_blocks
from tapline.sources.tables import read_table

#: Labelled documents of each class that the weights are fitted on, about.
SAMPLE_PER_CLASS = 10_000
#: Preference pairs drawn from the sample.
PAIRS = 60_000
#: Score at the cutoff: documents below it are predicted to be of poor quality.
CUTOFF = 0.3

#: Places of the hash by which the sample is picked, and ranges counted in one pass over the scores.
_PLACES = 1 << 30
_RANGES = 1_000

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = b"0123456789"
_MARKS = b"#*$%&|<>@^~=+{}[]\\_"

FEATURES = (
    "log words", "mean word bytes", "upper share", "digit share", "mark share", "exclamation share",
    "stops per word", "commas per word", "words per line", "repeated neighbours", "top word share",
    "repeated pairs", "new word share", "repeated lines", "unstopped lines",
)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the standardised features, and the score at the cutoff."""

    mean: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]
    threshold: float

    def total(self, features: str) -> Column:
        """Weighted sum of the array column ``features``, standardised."""
        factors = [(m, w / s) for m, w, s in zip(self.mean, self.weights, self.scale)]
        return sum(((F.col(features)[i] - F.lit(m)) * F.lit(f) for i, (m, f) in enumerate(factors)), F.lit(0.0))

    def score(self, features: str) -> Column:
        """Score from 0 to 1 of the array column ``features``; the cutoff quantile maps to ``CUTOFF``."""
        return 1 / (1 + F.exp(F.lit(self.threshold + float(np.log(1 / CUTOFF - 1))) - self.total(features)))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every row of ``documents``, learning from ``labels`` outside the held-out fifth of ids."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    return quality_scores(docs, labels).select("doc_id", "held_out", "score", "predicted")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs``.

    Learns from the rows of ``labels`` (``doc_id``, ``quality`` 0 or 1) whose id is not held out.
    Scores depend on the text alone.  Null, empty and blank texts count as a text without words
    and get its score.  Rows with a null id are scored and not held out.  Labels with a null id or
    quality, or without a document, teach nothing; without labels of both classes every score is
    0.5.  Repeated rows each get a row.
    """
    measured, model = _learned(docs, labels)
    score = model.score("features") if model else F.lit(0.5)
    return measured.select("doc_id", "held_out", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= CUTOFF).cast("int")
    )


def _learned(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, QualityModel | None]:
    """The features of every row of ``docs``, and the model that its labelled rows teach."""
    measured = saved(text_features(docs).withColumn("held_out", held_out("doc_id")), "quality-features")
    labelled = measured.where("not held_out").join(labels.select("doc_id", "quality"), "doc_id")
    return measured, fit_ranking(labelled.select("doc_id", "features", "quality"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows predicted to be of poor quality; columns are unchanged.

    Each row is judged by its own text, also where ids are null or repeated.  Its features are measured again where the
    row lies, which takes less than joining all texts with the verdicts.
    """
    _, model = _learned(docs.select("doc_id", "text"), labels)
    return docs.mapInArrow(partial(_good_batches, model=model), docs.schema) if model else docs


def _good_batches(batches: Iterable[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    factors = np.array(model.weights) / np.array(model.scale)
    for batch in batches:
        texts = (text.as_py() for text in batch.column("text"))
        features = np.array([features_of(text and text.encode()) for text in texts]).reshape(-1, len(FEATURES))
        yield batch.filter(pa.array((features - np.array(model.mean)) @ factors >= model.threshold))


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept for evaluation: the CRC-32 of its id is a multiple of five."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_ranking(labelled: DataFrame) -> QualityModel | None:
    """Fit the ranking to rows of ``doc_id``, ``features`` and ``quality``; None if a class is missing.

    The weights are fitted on about ``SAMPLE_PER_CLASS`` rows of each class, picked by a hash of ``doc_id``.  The cutoff is
    the exact quantile over all rows.
    """
    counts = {row.quality: row["count"] for row in labelled.groupBy("quality").count().collect()}
    if not (counts.get(0) and counts.get(1)):
        return None
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_PLACES))
    classes = []
    for quality in (0, 1):
        share = min(_PLACES, -(-SAMPLE_PER_CLASS * _PLACES // counts[quality]))
        rows = labelled.where((F.col("quality") == quality) & (place < share)).select("features", F.xxhash64("doc_id").alias("order"))
        # The limit matters only if very many rows share an id.
        rows = sorted(rows.limit(2 * SAMPLE_PER_CLASS).collect(), key=lambda row: (row.order, row.features))
        classes.append(np.array([row.features for row in rows]).reshape(-1, len(FEATURES)))
    poor, good = classes
    if not (len(poor) and len(good)):
        return None
    both = np.vstack(classes)
    mean, scale = both.mean(axis=0), both.std(axis=0)
    scale[scale == 0] = 1
    draw = np.random.default_rng(0)
    difference = (good[draw.integers(len(good), size=PAIRS)] - poor[draw.integers(len(poor), size=PAIRS)]) / scale
    weights = _fit_logistic(difference)
    model = QualityModel(tuple(map(float, mean)), tuple(map(float, scale)), tuple(map(float, weights)), 0.0)
    totals = saved(labelled.where("quality in (0, 1)").select(model.total("features").alias("value")), "labelled-scores")
    # Just below it, so that rounding does not part equal texts whose score is the quantile itself.
    return replace(model, threshold=gap_after(totals, counts[0]) - 1e-9)


def gap_after(values: DataFrame, place: int) -> float:
    """Midway between the ``place``-th smallest ``value`` and the next one, exactly, for any number of rows.

    Each pass counts the values in equal ranges and goes on with the range that holds the place, until all
    values in it are equal.
    """
    low, high, count = values.agg(F.min("value"), F.max("value"), F.count("value")).first()
    before = 0
    while low < high:
        width = (high - low) / _RANGES
        number = F.least(F.floor((F.col("value") - low) / width), F.lit(_RANGES - 1)) if width else F.lit(0)
        inside = values.where(F.col("value").between(low, high)).groupBy(number.alias("range"))
        ranges = inside.agg(F.min("value").alias("low"), F.max("value").alias("high"), F.count("*").alias("n"))
        for row in sorted(ranges.collect(), key=lambda row: row.low):
            if before + row.n >= place:
                break
            before += row.n
        if (row.low, row.high) == (low, high):
            break
        low, high = row.low, row.high
    up_to, following = values.agg(
        F.count_if(F.col("value") <= low), F.min(F.when(F.col("value") > low, F.col("value")))
    ).first()
    return low if up_to > place or following is None else (low + following) / 2


def _fit_logistic(difference: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights that maximise the likelihood of preferring the first of each pair, by Newton steps."""
    weights = np.zeros(difference.shape[1])
    for _ in range(steps):
        lost = 1 / (1 + np.exp(np.clip(difference @ weights, -500, 500)))
        gradient = difference.T @ lost / len(difference) - ridge * weights
        spread = (difference * (lost * (1 - lost))[:, None]).T @ difference / len(difference)
        step = np.linalg.solve(spread + ridge * np.eye(len(weights)), gradient)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``features`` (see ``FEATURES``) of every row of ``docs``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(_feature_batches, f"doc_id {id_type}, features array<double>")


def _feature_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [features_of(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(features, pa.list_(pa.float64()))], names=["doc_id", "features"]
        )


def features_of(text: bytes | None) -> list[float]:
    """Shares and rates that tell running prose from lists, shouting, symbols and repetition."""
    text = text or b""
    size = len(text) or 1
    lines = [line.strip() for line in text.split(b"\n")]
    lines = [line for line in lines if line]
    count = pairs = again = neighbours = 0
    seen: Counter[bytes] = Counter()
    seen_pairs: set[tuple[bytes, bytes]] = set()
    for words in word_blocks(text):
        count += len(words)
        seen.update(words)
        following = list(zip(words, words[1:]))
        pairs += len(following)
        neighbours += sum(a == b for a, b in following)
        known = len(seen_pairs)
        seen_pairs.update(following)
        again += len(following) - (len(seen_pairs) - known)
    n = count or 1

    def found(chars: bytes) -> int:
        return len(text) - len(text.translate(None, chars))

    letters = found(_UPPER + _LOWER) or 1
    return [
        float(np.log1p(count)),
        sum(len(word) * times for word, times in seen.items()) / n,
        found(_UPPER) / letters,
        found(_DIGITS) / size,
        min(found(_MARKS) / n, 3.0),
        min(found(b"!") / n, 3.0),
        min(found(b".?") / n, 1.0),
        min(found(b",;") / n, 1.0),
        float(np.log1p(count / (len(lines) or 1))),
        neighbours / (pairs or 1),
        max(seen.values(), default=0) / n,
        again / (pairs or 1),
        len(seen) / n,
        1 - len(set(lines)) / (len(lines) or 1),
        sum(line[-1:] not in b".?!:\"'" for line in lines) / (len(lines) or 1),
    ]
