"""Licences in texts, found by the digest of their normalised wording.

Texts that differ only in case, punctuation, white space, copyright lines or equivalent spellings
normalise to the same words, so a join on the digest of these words finds known licence texts at any scale
without comparing texts.  Whole texts are looked up, and so is each of their lines, because licences are
often named in a notice of one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.license_texts import NAMES, NOTICES, SPDX_LINES, TEXTS
from tapline.sources.tables import read_table

#: Spellings that mean the same, as patterns over lower-case words, and the one that stands for them.
SPELLINGS = (
    (r"licenc(e|ed|es|ing)\b", "licens$1"),
    (r"\bsub licens", "sublicens"),
    (r"\backnowledgement", "acknowledgment"),
    (r"\bcopyright owner", "copyright holder"),
    (r"\bnon (commercial|infringement)", "non$1"),
    (r"\bmerchantibility\b", "merchantability"),
    (r"\borganisation", "organization"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\b(version |v)(\d)", "$2"),
    (r"\b(\d) 0\b", "$1"),
    (r"\bhttps\b", "http"),
)

#: Every known text has one of these; texts and lines without one need no further look.
CLUES = r"(?i)licen[cs]|permi(ssion|tted)|(releas|distribut)ed under"

#: Lines with a year, a copyright sign or a name after "Copyright", and reservations on a line of their own.
#: Others may be lines of the licence that happen to begin with the word.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n]*((?i:copyright|©|\(c\))[^\n]*\d{4}[^\n]*|(?i:copyright\x20*(\(c\)|©)|©)[^\n]*"
    r"|Copyright\x20+(?!Act|Holder|Law|Licen|Notice|Owner)\p{Lu}[^\n]*|(?i:all\x20rights\x20reserved)[^\p{L}\n]*)$"
)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each row of ``documents`` consists of or names in a line."""
    return licenses(read_table(spark, tables, "documents"))


def licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``license`` (SPDX identifier), ``scope`` and ``n_found`` of the licences in ``docs``.

    ``scope`` is ``text`` if the whole text is a known one and ``line`` if lines of it are; ``n_found`` counts
    these.  Texts without a known licence, null and empty ones included, give no row.  Rows that share a
    ``doc_id``, null included, are counted together.
    """
    flagged = F.when(F.col("text").rlike(CLUES), F.col("text")).otherwise(F.lit(""))
    texts = docs.select("doc_id", flagged.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(CLUES))
    units = texts.select(
        "doc_id",
        F.explode_outer(F.create_map(F.lit("text"), F.array("text"), F.lit("line"), lines)).alias("scope", "units"),
    ).select("doc_id", "scope", F.explode_outer("units").alias("unit"))
    digests = units.select("doc_id", "scope", digest(F.col("unit")).alias("digest"))
    # The known texts are listed in this package: a few hundred digests.
    found = digests.join(F.broadcast(known_digests(docs.sparkSession)), "digest")
    found = found.groupBy("doc_id", "license", "scope").agg(F.count("*").alias("n_found"))
    return found


def known_digests(spark: SparkSession) -> DataFrame:
    """``digest`` and ``license`` of every known text and notice, each digest once."""
    notices = [(license, notice.format(name)) for license, name in NAMES for notice in NOTICES]
    known = spark.createDataFrame([*TEXTS, *notices, *SPDX_LINES], "license string, text string")
    return known.groupBy(digest(F.col("text")).alias("digest")).agg(F.min("license").alias("license"))


def digest(text: Column) -> Column:
    """SHA-256 of the normalised words of ``text``."""
    return F.sha2(normalized(text).cast("binary"), 256)


def normalized(text: Column) -> Column:
    """Lower-case words of ``text`` with single spaces, without copyright lines, in one spelling."""
    text = F.lower(F.regexp_replace(text, _COPYRIGHT_LINE, ""))
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for pattern, spelling in SPELLINGS:
        text = F.regexp_replace(text, pattern, spelling)
    return text
