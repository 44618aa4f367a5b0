"""Clean ``documents`` for training, stage by stage, and encode what is left.

Each stage takes (spark, docs, tables folder) and returns the rows that go on; ``run`` writes each
stage's result to the shared checkpoint folder and reads it back for the next one, so a lost
executor never costs more than the stage at hand.  All stages but the last keep the columns of
``documents``, whatever further ones there are.

Rows are judged one by one, by id and text: rows that share an id but not a text are told apart, and a null id
is as good as any other.  Null and empty texts are texts without words.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm import decontamination, quality_ranking, secret_scan, sentencepiece_fst, simhash_dedup
from tapline.llm.common import saved
from tapline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality ranking predicts to be poor."""
    return quality_ranking.keep_good_documents(docs, read_table(spark, tables, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that contain an item of ``benchmark``."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.coalesce(length, "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    return sentencepiece_fst.encode_and_decode(docs, sentencepiece_fst.default_model_path())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", redact),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; returns the encoded documents."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
