"""The export name that a partner most likely means, despite typos.

Two names within two edits of each other share a part: if one is cut in three, two edits leave at least one of the
three parts whole, and it lies at most two places further on in the other name.  So every export name is listed
under its three parts, every partner name asks for its own substrings that may be one, and only names
that meet are compared.  This works on distinct names; how many reviews a beer has does not matter.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.fields import field, split_fields
from tapline.plans.partners import NAME, PARTNER_TABLES
from tapline.schema import REVIEW_FIELDS
from tapline.sources.lines import data_lines
from tapline.sources.tables import read_review_lines, read_table

MAX_EDITS = 2


def plain_name(name: str) -> str:
    """``name`` without outer spaces, case-folded, with composed characters."""
    return unicodedata.normalize("NFC", name.strip(" ").casefold())


def _parts(length: int) -> list[tuple[int, int]]:
    """Start and end of the parts that a name of ``length`` characters is cut in."""
    bounds = [length * i // (MAX_EDITS + 1) for i in range(MAX_EDITS + 2)]
    return list(zip(bounds, bounds[1:]))


def own_keys(plain: str) -> set[str]:
    """What a name is listed under: its length, and number and text of each part."""
    return {f"{len(plain)}:{i}:{plain[start:end]}" for i, (start, end) in enumerate(_parts(len(plain)))}


def asked_keys(plain: str) -> set[str]:
    """The keys under which all names within ``MAX_EDITS`` edits are found."""
    found = set()
    for length in range(max(len(plain) - MAX_EDITS, 0), len(plain) + MAX_EDITS + 1):
        for i, (start, end) in enumerate(_parts(length)):
            for at in range(max(start - MAX_EDITS, 0), start + MAX_EDITS + 1):
                if at + end - start <= len(plain):
                    found.add(f"{length}:{i}:{plain[at : at + end - start]}")
    return found


def _key_batches(batches: Iterable[pa.RecordBatch], asked: bool) -> Iterator[pa.RecordBatch]:
    keys_of = asked_keys if asked else own_keys
    for batch in batches:
        plain = [plain_name(name.as_py()) for name in batch.column("name")]
        keys = pa.array([list(keys_of(name)) for name in plain], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(plain, pa.string()), keys], names=["name", "plain", "keys"])


def _with_keys(names: DataFrame, asked: bool) -> DataFrame:
    return names.select("name").mapInArrow(partial(_key_batches, asked=asked), "name string, plain string, keys array<string>")


def named_lines(lines: DataFrame) -> DataFrame:
    """The ``name`` of every data line with eleven fields."""
    fields = data_lines(lines).select(split_fields(F.col("line")).alias("fields"))
    return fields.where(F.size("fields") == len(REVIEW_FIELDS)).select(field(F.col("fields"), NAME).alias("name"))


def correct_names(sent: DataFrame, known: DataFrame) -> DataFrame:
    """For each ``name`` of ``sent`` that ``known`` lacks, the ``export_name`` of ``known`` at the smallest ``distance``.

    Outer spaces, case and the composition of characters do not count as edits.  Of several names at that
    distance the most frequent is taken, then the first by code points.  Both are null if none is within two edits.
    """
    counts = known.groupBy("name").agg(F.count("*").alias("n"))
    unknown = _with_keys(sent.distinct().join(counts, "name", "left_anti"), asked=True)
    listed = _with_keys(counts, asked=False).join(counts, "name")
    # Spellings that are alike once plain are all at the same distance from any name, so the best of them will do.
    listed = listed.groupBy("plain").agg(F.first("keys").alias("keys"), F.min(F.struct((-F.col("n")).alias("order"), F.col("name").alias("export_name"))).alias("best"))
    pairs = (
        unknown.select(F.col("plain").alias("asked"), F.explode("keys").alias("key")).distinct()
        .join(listed.select("plain", "best", F.explode("keys").alias("key")), "key")
        .select("asked", "plain", "best").distinct()
        .withColumn("distance", F.levenshtein("asked", "plain", MAX_EDITS))
        .where("distance >= 0")
    )
    best = pairs.groupBy("asked").agg(F.min(F.struct("distance", "best")).alias("found"))
    return unknown.join(best, F.col("plain") == F.col("asked"), "left").select(
        "name", F.col("found.best.export_name").alias("export_name"), F.col("found.distance").alias("distance")
    )


def partner_name_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each name that partners send and the exports lack, the export name it most likely means."""
    sent = reduce(DataFrame.unionByName, (named_lines(read_table(spark, base_dir, name)) for name in PARTNER_TABLES))
    return correct_names(sent, named_lines(read_review_lines(spark, base_dir)))
