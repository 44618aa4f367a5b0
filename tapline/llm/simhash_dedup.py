"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two 64-bit fingerprints within three bits of each other have a midpoint: a value that each
reaches by flipping at most one bit, with one further bit left open.  So every fingerprint
emits the variants within half the radius, variants are shuffled, and fingerprints that
meet in one are linked.  Emitting every variant of every fingerprint would take over two
thousand rows each.  A first, coarse round therefore leaves a whole block of bits open
(about 130 rows each).  Fingerprints that meet there are linked to a neighbour if it is near
enough.  What remains are groups that hold several components.  The members of small ones are compared, and
only those of large ones emit the exact variants, so no step lists the pairs of a large group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.llm.common import matching_rows, saved, word_blocks
from tapline.llm.components import connected_components
from tapline.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

#: First and last-plus-one bit of the blocks that the coarse round leaves open in turn.
BLOCKS = ((0, 22), (22, 43), (43, 64))
#: Members of a group up to which comparing them takes less work than their exact variants.
COMPARED_MEMBERS = 256


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every row of ``documents`` with its fingerprint and near-duplicate class."""
    return near_duplicate_classes(read_table(spark, tables, "documents"))


def near_duplicate_classes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Words are runs without white space, A-Z lower-cased; a shingle is ``shingle_words`` of
    them, repeats included, and a text with fewer words is one shingle.  Documents whose
    fingerprints differ in at most three bits are linked, and ``component_id`` is the smallest
    ``doc_id`` reachable over links, a document's own included.

    Null, empty and blank texts have fingerprint zero and link like any other.  Repeated rows
    stay and share a class.  A null ``doc_id`` stays null; its class is named by the other
    members, and null when none has an id.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _classified(docs, shingle_words).select(
        "doc_id",
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def _classified(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``print`` of every row, and the ``first`` row of its class.

    The first row is the one with the smallest id and then the smallest hash; rows without an id come last.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = prints.groupBy("print").agg(F.min(row).alias("smallest"))
    roots = connected_components(linked_fingerprints(distinct.select("print")))
    named = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "smallest", F.coalesce("root", "print").alias("root")
    )
    classes = named.groupBy("root").agg(F.min("smallest").alias("first"))
    members = saved(named.join(classes, "root").select("print", "first"), "classes")
    return prints.join(members, "print")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, the one with the smallest id; columns are unchanged.

    Rows are told apart by id and text, so one that merely shares its id with another is judged by its own text.
    Of rows that repeat both, one stays.  Rows without an id stay only if no row of their class has one.
    """
    rows = _classified(docs.select("doc_id", "text"), shingle_words)
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    keys = rows.groupBy("doc_id", "text_hash").agg(F.max(is_first).alias("kept"), F.count("*").alias("rows"))
    keys = saved(keys.where("not kept or rows > 1"), "duplicates")
    single = matching_rows(docs, keys, "left_anti")
    repeated = keys.where("kept")
    if repeated.isEmpty():
        return single
    return single.unionByName(matching_rows(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and the SimHash ``print`` (as a signed 64-bit number) of every row of ``docs``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(partial(_print_batches, width=shingle_words), f"doc_id {id_type}, text_hash bigint, print bigint")


def _print_batches(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text.as_py(), width) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(np.array(prints, np.uint64).view(np.int64))],
            names=["doc_id", "text_hash", "print"],
        )


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in over half of the shingles' hashes."""
    total, ones = 0, np.zeros(64, np.int64)
    for hashes in _shingle_hashes(text, width):
        total += len(hashes)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _shingle_hashes(text: bytes | None, width: int) -> Iterator[np.ndarray]:
    digest = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    carried: list[bytes] = []
    whole = True
    for block in word_blocks(text):
        carried += block
        if len(carried) >= width:
            shingles = map(b" ".join, zip(*(carried[i:] for i in range(width))))
            yield np.fromiter(map(digest, shingles), dtype="<u8")
            carried = carried[len(carried) - width + 1 :]
            whole = False
    if whole and carried:
        yield np.array([digest(b" ".join(carried))], dtype="<u8")


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """``(print, least)`` links that join all distinct ``print`` values within three bits.

    Every link is between fingerprints that are connected over steps of at most three bits, and every pair
    within three bits is connected over links.
    """
    coarse = prints.select("print", F.explode(F.array(*_coarse_variants(F.col("print")))).alias("met"))
    group = Window.partitionBy("block", "value").orderBy("print")
    meeting = (
        coarse.select("print", "met.*")
        .withColumns({"least": F.first("print").over(group), "before": F.lag("print").over(group), "after": F.lead("print").over(group)})
        .where("before is not null or after is not null")
        .drop("after")
    )
    meeting = saved(meeting, "meeting-fingerprints")
    # Near copies meet in very many groups.  Most are within reach of a neighbour or of the smallest member,
    # and once these are joined, a missing link can only be in a group that still holds two components.
    close = [meeting.select("print", F.col(other).alias("least")).where("print != least").where(_near("print", "least")) for other in ("least", "before")]
    roots = connected_components(close[0].union(close[1]))
    known = meeting.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "block", "value", "flipped", F.coalesce("root", "print").alias("root")
    )
    groups = known.groupBy("block", "value").agg(
        F.count("*").alias("members"), F.count_if(F.col("flipped") == 0).alias("unflipped"),
        F.min("root").alias("lowest"), F.max("root").alias("highest"),
    )
    open_groups = groups.where("lowest != highest").drop("lowest", "highest")
    left = saved(known.join(open_groups, ["block", "value"]), "unlinked-fingerprints")
    small = F.col("members") <= COMPARED_MEMBERS
    found = _compared(left.where(small)).union(_split_by_midpoints(left.where(~small)))
    return found.union(roots.select("node", "root")).distinct()


def _near(one: str, other: str) -> Column:
    return F.bit_count(F.col(one).bitwiseXOR(F.col(other))) <= MAX_DISTANCE


def _compared(members: DataFrame) -> DataFrame:
    """Links between the components of each small group, from comparing its members."""
    group = members.groupBy("block", "value").agg(F.collect_list(F.struct("root", "print")).alias("members"))

    def links(one: Column) -> Column:
        near = lambda other: (one["root"] < other["root"]) & (F.bit_count(one["print"].bitwiseXOR(other["print"])) <= MAX_DISTANCE)
        return F.transform(F.filter("members", near), lambda other: F.struct(other["print"].alias("print"), one["print"].alias("least")))

    return group.select(F.explode(F.flatten(F.transform("members", links))).alias("link")).select("link.*")


def _split_by_midpoints(members: DataFrame) -> DataFrame:
    """Links within each large group, from the exact midpoints that its members share."""
    points = None
    for block, (first, last) in enumerate(BLOCKS):
        inside = [_bit(i) for i in range(first, last)]
        variant = F.col("value").bitwiseOR(F.col("print").bitwiseAND(F.lit(_signed(sum(1 << i for i in range(first, last))))))
        # Only fingerprints that agree outside the block can differ in two or three bits inside it.
        agreeing = (F.col("flipped") == 0) & (F.col("unflipped") > 1)
        flips = F.when(agreeing, _longs([0, *inside])).otherwise(_longs([0]))
        here = members.where(F.col("block") == block).select("print", F.explode(flips).alias("flip"), variant.alias("variant"))
        here = here.select("print", F.col("variant").bitwiseXOR(F.col("flip")).alias("variant"), F.explode(_longs(inside)).alias("open"))
        here = here.select("print", "open", F.col("variant").bitwiseAND(F.bitwise_not("open")).alias("point"))
        points = here if points is None else points.union(here)
    # At most 128 fingerprints lie within one flip of a midpoint.
    least = F.min("print").over(Window.partitionBy("open", "point"))
    links = points.select("print", least.alias("least")).where("print != least").distinct()
    return links.where(_near("print", "least"))


def _coarse_variants(value: Column) -> list[Column]:
    """Per block: the bits outside it, as they are and with each of them flipped."""
    found = []
    for block, (first, last) in enumerate(BLOCKS):
        outside = [i for i in range(64) if not first <= i < last]
        keep = F.lit(_signed(sum(1 << i for i in outside)))
        for flip in (0, *map(_bit, outside)):
            found.append(
                F.struct(
                    F.lit(block).cast("tinyint").alias("block"),
                    F.lit(int(flip != 0)).cast("tinyint").alias("flipped"),
                    value.bitwiseXOR(F.lit(flip).cast("bigint")).bitwiseAND(keep).alias("value"),
                )
            )
    return found


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _bit(i: int) -> int:
    return _signed(1 << i)


def _longs(values: list[int]) -> Column:
    return F.array(*(F.lit(value).cast("bigint") for value in values))
