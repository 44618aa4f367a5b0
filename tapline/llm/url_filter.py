"""URL verdicts: host and path rules first, else naive Bayes over segmented host words.

Names in hosts are often words run together.  A unigram model finds the likeliest split of each name
(Viterbi), so ``cheappills`` gives the same evidence as ``cheap-pills``.  A multinomial naive Bayes
model over these words and those of the path then decides.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.common import saved
from tapline.llm.sorted_arrays import SortedArrays, write_sorted_arrays
from tapline.sources.tables import read_table

#: Rules as host and path, with their verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Words that mark an address as unwanted when the model learns what stands around them.
UNWANTED_WORDS = (
    "ads", "bet", "bets", "casino", "escort", "jackpot", "pills", "poker", "porn", "sex", "slots", "spam",
    "tracker", "viagra", "warez", "xxx",
)
#: Different ones of these words from which a page's content marks its address as unwanted.
UNWANTED_IN_CONTENT = 3
#: Stored weights are multiples of one part in so many.
WEIGHT_PARTS = 1 << 32

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LONGEST_WORD = 24


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge the address of every row of ``pages``."""
    return url_verdicts(read_table(spark, tables, "pages"))


def url_verdicts(pages: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    The host follows the first ``://``, A-Z lower-cased, and the path follows the host, without query and
    fragment; both are empty for null addresses and those without ``://``.  A rule fits its host and all
    hosts under it if the path starts with the rule's; the longest fitting rule decides and is named.  The
    others are judged by the classifier, which allows addresses without words.  It learns from all
    addresses.  Those with one of ``UNWANTED_WORDS`` in the host are unwanted, and so are those whose page, the
    column ``html`` if there is one, holds ``UNWANTED_IN_CONTENT`` different ones.  So it also knows hosts whose
    name says nothing to the list.  If there are none, or no others, it blocks nothing.  Repeated rows and
    null ids each get a row.
    """
    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    told = unwanted_content(F.col("html")) if "html" in pages.columns else F.lit(False)
    parsed = pages.select("page_id", F.translate(part(1), _UPPER, _LOWER).alias("host"), part(2).alias("path"), told.alias("told"))
    segmented = saved(parsed.withColumn("words", _segmenter(count_words(parsed))("host", "path")), "url-words")
    weights, prior = learn_words(segmented)

    @F.pandas_udf("double")
    def unwanted(words: pd.Series) -> pd.Series:
        sizes = words.map(len).to_numpy(np.int64)
        hashes, at = np.unique(np.concatenate([np.empty(0, np.int64), *words]).astype(np.int64), return_inverse=True)
        found = weights.lookup(hashes)[at] / WEIGHT_PARTS
        sums = np.bincount(np.repeat(np.arange(len(words)), sizes), found, len(words))
        return pd.Series(np.where(sizes > 0, sums + prior, -1.0))

    rule = _longest_rule(rules)
    by_rule = F.coalesce(*(F.when(F.col("rule") == name, verdict) for name, verdict in rules.items()))
    judged = segmented.select("page_id", "host", "path", rule.alias("rule"), unwanted(F.transform("words", lambda word: F.xxhash64(word))).alias("odds"))
    verdict = F.coalesce(by_rule, F.when(F.col("odds") > 0, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def unwanted_content(html: Column) -> Column:
    """Whether a page holds enough different ones of ``UNWANTED_WORDS``; false for null."""
    pattern = rf"(?i)\b(?:{'|'.join(UNWANTED_WORDS)})\b"
    found = F.array_distinct(F.transform(F.regexp_extract_all(html, F.lit(pattern), F.lit(0)), F.lower))
    return F.coalesce(F.size(found) >= UNWANTED_IN_CONTENT, F.lit(False))


def _longest_rule(rules: Mapping[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``; null if none does."""
    fitting = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        host, slash, path = rule.partition("/")
        under = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        fitting.append(F.when(under & F.startswith("path", F.lit(slash + path)), rule))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


@dataclass(frozen=True)
class WordCounts:
    """Counts of words by their hash, on disk, and their sum."""

    counts: SortedArrays
    total: int

    def costs(self, names: Iterable[str]) -> dict[str, float]:
        """Cost (negative log probability) of each known word inside ``names``."""
        parts = list({name[i:j] for name in names for i in range(len(name)) for j in range(i + 1, min(len(name), i + _LONGEST_WORD) + 1)})
        # The hash that Spark's xxhash64 gives.
        hashes = np.fromiter((xxhash.xxh64_intdigest(part, 42) for part in parts), np.uint64, len(parts)).view(np.int64)
        distinct, at = np.unique(hashes, return_inverse=True)
        return {part: math.log(self.total / n) for part, n in zip(parts, self.counts.lookup(distinct)[at].tolist()) if n}


def count_words(parsed: DataFrame) -> WordCounts:
    """Count the words that addresses set apart, and each of ``UNWANTED_WORDS`` once more.

    Words are set apart by hyphens in hosts and by any character that is no letter in paths.
    """
    apart = F.concat(
        F.regexp_extract_all("host", F.lit(r"(?<![a-z0-9])[a-z]+(?=-)|(?<=-)[a-z]+(?![a-z0-9])"), F.lit(0)),
        F.regexp_extract_all(F.lower("path"), F.lit(r"(?<![a-z0-9])[a-z]{2,}(?![a-z0-9])"), F.lit(0)),
    )
    unwanted = parsed.sparkSession.createDataFrame([(word,) for word in UNWANTED_WORDS], "word string")
    words = parsed.select(F.explode(apart).alias("word")).unionByName(unwanted).where(F.length("word") <= _LONGEST_WORD)
    counts = saved(words.groupBy(F.xxhash64("word").alias("key")).agg(F.count("*").alias("value")), "url-word-counts")
    return WordCounts(write_sorted_arrays(counts, "url-word-counts"), counts.agg(F.sum("value")).first()[0])


def _segmenter(known: WordCounts):
    @F.pandas_udf("array<string>")
    def words_of(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        names = [re.findall("[a-z]+", host) for host in hosts]
        different = {name for found in names for name in found}
        costs = known.costs(different)
        split = {name: segment(name, costs) for name in different}
        return pd.Series(
            [
                [word for name in found for word in split[name]] + ["/" + word for word in re.findall("[a-z]+", path.lower())]
                for found, path in zip(names, paths)
            ],
            dtype=object,
        )

    return words_of


def segment(name: str, costs: Mapping[str, float]) -> list[str]:
    """The likeliest split of ``name`` into words (Viterbi).

    An unknown word costs a constant and more for each letter, so that unknown names stay whole.  Unknown
    letters beside known words cost as much as five more, so that a short word does not break up a name that
    only happens to hold it.
    """
    best, cut = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = [
            (best[start] + costs[name[start:end]], start)
            for start in range(max(0, end - _LONGEST_WORD), end)
            if name[start:end] in costs
        ]
        # Unknown stretches of any length: the cost per letter allows to extend the one before.
        options += [
            (best[start] + 12 + 2.5 * (end - start + (0 if end - start == len(name) else 5)), start)
            for start in range(max(0, end - 64), end)
        ]
        cost, start = min(options)
        best.append(cost)
        cut.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[cut[end] : end])
        end = cut[end]
    return words[::-1]


def learn_words(segmented: DataFrame) -> tuple[SortedArrays, float]:
    """Log-odds of unwanted over other addresses for each word, by its hash, and before any word."""
    named = F.coalesce(F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED_WORDS))), F.lit(False))
    rows = segmented.select("words", (named | F.col("told")).cast("long").alias("unwanted"))
    bad, every = rows.agg(F.coalesce(F.sum("unwanted"), F.lit(0)), F.count("*")).first()
    if not 0 < bad < every:
        return SortedArrays((), (), ()), -1.0
    words = rows.select("unwanted", F.explode("words").alias("word")).groupBy(F.xxhash64("word").alias("key"))
    words = saved(words.agg(F.sum("unwanted").alias("bad"), F.count("*").alias("all")), "url-word-labels")
    in_bad, in_all, different = words.agg(F.sum("bad"), F.sum("all"), F.count("*")).first()
    smoothed = lambda n, total: F.log((n + 1) / F.lit(float(total + different)))
    weight = smoothed(F.col("bad"), in_bad) - smoothed(F.col("all") - F.col("bad"), in_all - in_bad)
    weights = words.select("key", F.round(weight * WEIGHT_PARTS).cast("bigint").alias("value"))
    return write_sorted_arrays(weights, "url-word-weights"), math.log(bad / (every - bad))
