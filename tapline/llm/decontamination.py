"""Find benchmark items inside documents by size-partitioned MinHash containment search.

Items are partitioned by their number of distinct shingles, in powers of two.  The sketch of an
item is its smallest shingle hashes, as many as its partition needs so that an item contained to
the asked degree must share one of them: if at most m shingles may be missing, m + 1 are kept.
Documents are probed with all their shingles, so an item is found however long the text around
it is.  Documents that share a sketch hash are verified by the exact share of the item's shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.common import matching_rows, saved
from tapline.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8

#: Whatever is no letter, mark or digit separates words.
_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document and benchmark item of which the document contains 80% or more."""
    return contained_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` of every item that a document contains.

    ``containment`` is the share of the item's distinct five-word shingles that occur in the
    document; pairs below the asked share are left out.  Case and punctuation do not matter.  Texts
    of fewer than five words are one shingle, so a shorter item is found only in a document that has
    the same words and no others; texts without words contain nothing and are contained in nothing.
    Rows with the same ids, null ids included, give one row with their largest containment.
    """
    return _contained_rows(docs, items, containment).groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` without the rows whose text contains an item; columns are unchanged.

    Rows are judged by their own text, also where ids are null or repeated.
    """
    found = _contained_rows(docs, items, containment).select("doc_id", "text_hash").distinct()
    return matching_rows(docs, saved(found, "contaminated"), "left_anti")


def _contained_rows(docs: DataFrame, items: DataFrame, containment: float) -> DataFrame:
    """The rows of ``docs`` and items that pass, with ``text_hash`` to tell rows of one id apart."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    catalogue = saved(item_sketches(items, containment), "benchmark-sketches").where("size(sketch) > 0")
    sketches = catalogue.select("item_id", F.explode("sketch").alias("shingle"))
    candidates = (
        with_shingles(docs)
        # explode() would add a filter that repeats the split for every shingle.
        .select("doc_id", "text_hash", F.explode_outer("shingles").alias("shingle"))
        .join(saved(sketches, "benchmark-sketches"), "shingle")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("item_id").alias("items"))
    )
    candidates = saved(candidates, "benchmark-candidates").select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "items"
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    verified = (
        with_shingles(docs.join(candidates, same))
        .select("doc_id", "text_hash", F.col("shingles").alias("present"), F.explode("items").alias("item_id"))
        .join(catalogue.select("item_id", "shingles"), "item_id")
        .withColumn("containment", F.size(F.array_intersect("shingles", "present")) / F.size("shingles"))
    )
    return verified.where(F.col("containment") >= containment).select("doc_id", "text_hash", "item_id", "containment")


def item_sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``item_id``, distinct ``shingles`` and ``sketch`` of every item; both are empty without words."""
    shingled = with_shingles(items.select("item_id", "text")).select(
        "item_id", F.array_distinct("shingles").alias("shingles")
    )
    largest = F.pow(2, F.floor(F.log2(F.size("shingles"))) + 1) - 1  # size in the item's partition
    may_miss = F.floor(largest * (1 - containment) + 1e-9).cast("int")
    sketch = F.when(F.size("shingles") == 0, F.col("shingles")).otherwise(
        F.slice(F.sort_array("shingles"), 1, may_miss + 1)
    )
    return shingled.select("item_id", "shingles", sketch.alias("sketch"))


def with_shingles(texts: DataFrame) -> DataFrame:
    """``texts`` with ``shingles``, the hashes of its five-word shingles, in place of ``text``."""
    parts = F.split(F.lower(F.coalesce("text", F.lit(""))), _SEPARATORS)
    split = texts.withColumn("words", F.filter(parts, lambda word: word != "")).drop("text")
    return split.withColumn("shingles", _shingles(F.col("words"))).drop("words")


def _shingles(words: Column) -> Column:
    count = F.size(words)
    shingle = lambda start: F.xxhash64(*(F.get(words, start + i) for i in range(SHINGLE_WORDS)))
    return (
        F.when(count >= SHINGLE_WORDS, F.transform(F.sequence(F.lit(0), count - SHINGLE_WORDS), shingle))
        .when(count > 0, F.array(F.xxhash64(words)))
        .otherwise(F.array().cast("array<bigint>"))
    )
