"""Quality rules whose cutoffs are chosen by risk: few good documents are rejected, provably.

A rule rejects a document if one of its text measures exceeds a cutoff.  For each language the
cutoffs are chosen on labelled documents: of a fixed grid, the lowest for which an exact binomial
test shows that at most ``MAX_FALSE_REJECTION`` of good documents are rejected.  All cutoffs together
are wrong with a chance of at most ``ERROR`` (Bonferroni over strata and measures).
Everything runs as Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.common import saved, words
from tapline.sources.tables import read_table

#: Words in the windows whose repeats are counted.
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Share of good documents that all rules of a stratum together may reject.
MAX_FALSE_REJECTION = 0.05
#: Chance that any chosen cutoff breaks that promise.
ERROR = 0.05

#: What the rules look at: each measure as an expression of the counts.
MEASURES = {
    "symbols": "n_symbols / greatest(n_words, 1)",
    "long_words": "word_chars / greatest(n_words, 1) / 20",
    "same_lines": "n_dup_lines / greatest(n_words, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
}
#: Cutoffs to choose from: 0, 1/64, 2/64 and so on up to 1.
STEPS = 64

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def document_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every row of ``documents`` by rules that are tuned on ``labels``."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    return rule_verdicts(docs, labels)


def rule_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every row of ``docs``.

    ``base_failed`` marks texts with under ten words, or with over a fifth of their words in repeated
    five-word windows.  ``kept`` is false for these and for texts over a cutoff of their stratum, the
    column ``lang``.  ``labels`` has ``doc_id`` and ``quality``, 1 for good documents; labels with a null id
    or without a document say nothing.  A stratum with too few labels to prove any cutoff has none and
    rejects nothing beyond the base.  Null and empty texts count as texts without words.  A null ``lang`` is a
    stratum of its own; repeated rows and null ids each get a row.
    """
    counted = saved(text_counts(docs), "text-counts")
    judged = counted.withColumns({name: _step(F.expr(rule)) for name, rule in MEASURES.items()})
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    cutoffs = saved(choose_cutoffs(judged.where("not base_failed").join(good, "doc_id", "left_semi")), "cutoffs")
    # One row for each language: checked to be few before they are sent to every task.
    if cutoffs.count() <= 10_000:
        cutoffs = F.broadcast(cutoffs)
    cutoffs = cutoffs.withColumnRenamed("lang", "stratum")
    joined = judged.join(cutoffs, F.col("lang").eqNullSafe(F.col("stratum")), "left")
    over = F.lit(False)
    for name in MEASURES:
        over = over | F.coalesce(F.col(name) > F.col(f"{name}_cutoff"), F.lit(False))
    return joined.select("doc_id", *_COUNTS, "base_failed", (~F.col("base_failed") & ~over).alias("kept"))


def _step(value: Column) -> Column:
    """The lowest grid cutoff that ``value`` does not exceed."""
    return F.least(F.ceil(value * STEPS), F.lit(STEPS + 1)).cast("int")


def choose_cutoffs(good: DataFrame) -> DataFrame:
    """``lang`` and a cutoff for each measure, from the grid steps of good documents.

    The false rejections allowed are shared equally between the measures.  A cutoff stands if so few of
    the n good documents exceed it that, were the true share larger than allowed, this would happen
    with a chance below the corrected error.  Higher cutoffs reject no more, so testing from the highest
    down to the first failure needs no correction for their number; strata and measures do.
    """
    steps = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), F.col(name).alias("step")) for name in MEASURES)))
    seen = good.select("lang", steps.alias("at")).groupBy("lang", "at.measure", "at.step").agg(F.count("*").alias("n"))
    whole = seen.groupBy("lang", "measure").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("step", "n"))).alias("at")
    )
    strata = seen.select("lang").distinct().agg(F.count("*").alias("strata")).first()[0]
    allowed = MAX_FALSE_REJECTION / len(MEASURES)
    error = ERROR / (max(strata, 1) * len(MEASURES))
    tried = whole.select("lang", "measure", "total", "at", F.explode(F.sequence(F.lit(0), F.lit(STEPS))).alias("cutoff"))
    above = F.aggregate(
        F.map_entries("at"),
        F.lit(0).cast("bigint"),
        lambda total, entry: total + F.when(entry["key"] > F.col("cutoff"), entry["value"]).otherwise(0),
    )
    tried = tried.select("lang", "measure", "cutoff", "total", above.alias("rejected"))
    proven = F.when(_at_most(F.col("rejected"), F.col("total"), allowed) <= error, F.col("cutoff"))
    return tried.groupBy("lang").agg(
        *(F.min(F.when(F.col("measure") == name, proven)).alias(f"{name}_cutoff") for name in MEASURES)
    )


def _at_most(rejected: Column, total: Column, share: float) -> Column:
    """Chance of at most ``rejected`` successes in ``total`` draws with chance ``share`` each.

    The binomial terms are summed relative to the last one, which is taken as a logarithm, so none
    underflows.  Terms over ten standard deviations below the last one are too small to change the sum and are
    left out, so the work grows with the root of ``total``.  From the mean upwards the chance is too large to
    prove anything and given as 1.
    """
    first = F.greatest(F.lit(1).cast("bigint"), rejected - F.ceil(5 * F.sqrt(total)) - 50)
    upto = F.when(rejected > 0, F.sequence(first, rejected)).otherwise(F.array().cast("array<bigint>"))
    choose = _log_factorial(total) - _log_factorial(rejected) - _log_factorial(total - rejected)
    last = choose + rejected * F.log(F.lit(share)) + (total - rejected) * F.log(F.lit(1 - share))
    terms = F.aggregate(
        F.reverse(upto),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda at, i: _next_term(at, at["term"] * i * (1 - share) / ((total - i + 1) * share)),
    )
    return F.when(rejected < total * share, F.exp(last) * terms["sum"]).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series at n + 10, where it is exact to about ten digits."""
    x = n + F.lit(10.0)
    series = x * F.log(x) - x + F.log(x * 2 * math.pi) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return series - sum((F.log(n + F.lit(float(i))) for i in range(2, 11)), F.log(n + F.lit(1.0)))


def _next_term(at: Column, term: Column) -> Column:
    return F.struct(term.alias("term"), (at["sum"] + term).alias("sum"))


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, the counts and ``base_failed`` of every row of ``docs``.

    Words are runs without white space.  ``word_chars`` are their code points, ``n_symbols`` the
    characters of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in five-word windows that occur twice or more in the text.
    """
    rows = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    rows = rows.select(
        "doc_id",
        "lang",
        words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), has_word).alias("lines"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).alias("n_symbols"),
    )
    window = lambda start: F.xxhash64(*(F.get("words", start + i) for i in range(WINDOW_WORDS)))
    starts = F.sequence(F.lit(0), F.size("words") - WINDOW_WORDS)
    rows = rows.select(
        "doc_id",
        "lang",
        F.size("words").alias("n_words"),
        F.length(F.concat_ws("", "words")).alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("words") > WINDOW_WORDS, F.transform(starts, window)).alias("windows"),
    )
    # Sorting brings equal windows together; most texts have none and are not sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    rows = rows.withColumn("placed", F.when(repeats, placed)).drop("windows")
    same = lambda entry, i: (
        F.coalesce(F.get("placed", i - 1)["window"] == entry["window"], F.lit(False))
        | F.coalesce(F.get("placed", i + 1)["window"] == entry["window"], F.lit(False))
    )
    rows = rows.withColumn("starts", F.sort_array(F.transform(F.filter("placed", same), lambda entry: entry["at"]))).drop("placed")
    following = F.slice("starts", F.lit(2), F.size("starts"))
    covered = F.zip_with("starts", following, lambda at, after: F.least(F.lit(WINDOW_WORDS), after - at))
    covered = F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0))
    rows = rows.withColumn("n_repeat_words", covered)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.select("doc_id", "lang", *(F.col(name).cast("bigint").alias(name) for name in _COUNTS), failed.alias("base_failed"))
