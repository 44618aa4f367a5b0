"""How long reviews take to arrive, to decide how long monthly reports stay open.

The delays of each feed are kept as a small table: per partner the number of lines and a quantile sketch.
A load reads its new files only and merges their sketches into the table, so its cost does not grow with what was
loaded before, and a hot partner costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.functions.fields import field, parse_integer, split_fields
from tapline.plans.insights import MILLISECOND_TIMES_FROM
from tapline.schema import REVIEW_FIELDS
from tapline.session import fresh_dir
from tapline.sources.batches import (
    committed_files,
    committed_ids,
    file_ranges,
    new_batch_id,
    read_batches,
    unloaded_files,
    write_batch,
)
from tapline.sources.lines import data_lines
from tapline.sources.tables import read_table

#: Size of a quantile sketch.  Ranks are off by about 0.02 percent of the lines; a full sketch takes about 0.8 MB.
SKETCH_SIZE = 32_768
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
DAY_MILLIS = 86_400_000.0

STATE_SCHEMA = T.StructType(
    [
        T.StructField("partner", T.StringType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("delays", T.BinaryType()),
    ]
)


def partner_of_file() -> Column:
    """The second part of ``file_name``, or the empty text."""
    return F.coalesce(F.get(F.split("file_name", "/", -1), F.lit(1)), F.lit(""))


def line_delays(lines: DataFrame, partner: Column) -> DataFrame:
    """``partner`` and ``delay`` in days of every data line that has all fields and a whole number as its time."""
    fields = data_lines(lines, strip_cr=True).select(
        partner.alias("partner"), "arrived_at", split_fields(F.col("line")).alias("fields")
    )
    time = parse_integer(field(F.col("fields"), len(REVIEW_FIELDS) - 1), T.LongType())
    timed = fields.where(F.size("fields") == len(REVIEW_FIELDS)).select("partner", "arrived_at", time.alias("time"))
    # As doubles: whole milliseconds stay exact, and times far out of range don't overflow.
    sent = F.col("time").cast("double") * F.when(F.col("time") < MILLISECOND_TIMES_FROM, 1000.0).otherwise(1.0)
    arrived = F.unix_micros(F.col("arrived_at").cast("timestamp")) / F.lit(1000.0)
    return timed.where("time is not null").select("partner", ((arrived - sent) / DAY_MILLIS).alias("delay"))


def merged(states: DataFrame) -> DataFrame:
    """One row for each partner of several states."""
    return states.groupBy("partner").agg(
        F.sum("line_count").alias("line_count"), F.kll_merge_agg_double("delays", SKETCH_SIZE).alias("delays")
    )


def delay_state(spark: SparkSession, root: str) -> DataFrame:
    """What the table at ``root`` holds after its last load."""
    ids = committed_ids(spark, root)
    rows = read_batches(spark, root, STATE_SCHEMA, ids[-1:]) if ids else None
    return spark.createDataFrame([], STATE_SCHEMA) if rows is None else rows.select(*STATE_SCHEMA.fieldNames())


def load_delays(spark: SparkSession, lines: DataFrame, root: str, partner: Column) -> str | None:
    """Add the files of ``lines`` that the table at ``root`` lacks; the id of the load, or None if there are none."""
    new, new_files = unloaded_files(lines, committed_files(spark, root))
    if new_files == 0:
        return None
    found = line_delays(new, partner).groupBy("partner").agg(
        F.count(F.lit(1)).alias("line_count"), F.kll_sketch_agg_double("delay", SKETCH_SIZE).alias("delays")
    )
    load = new_batch_id(spark, root)
    state = merged(delay_state(spark, root).unionByName(found))
    write_batch(spark, root, load, state, file_ranges(new), file_count=new_files)
    return load


def delay_report(states: DataFrame) -> DataFrame:
    """``partner``, ``line_count`` and the delays that half, 90 and 99 percent of the lines keep to."""
    quantile = lambda share: F.kll_sketch_get_quantile_double("delays", F.lit(share))
    return merged(states).select("partner", "line_count", *(quantile(q).alias(name) for name, q in QUANTILES.items()))


def review_arrival_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delays for each partner, over uploads and backfills, and in a row without a partner for the exports.

    Each feed has a state of its own and is loaded in two steps: what had arrived by the middle of its time, then the
    whole feed, of which only the files still missing are read.
    """
    root = fresh_dir(spark, "arrival-delays")
    partners = {
        "review_lines": F.lit(None).cast("string"),
        "upload_lines": partner_of_file(),
        "backfill_lines": partner_of_file(),
    }
    states = []
    for feed, partner in partners.items():
        lines = read_table(spark, base_dir, feed)
        first, last = lines.agg(F.min("arrived_at"), F.max("arrived_at")).first()
        if first is not None:
            load_delays(spark, lines.where(F.col("arrived_at") <= first + (last - first) / 2), f"{root}/{feed}", partner)
        load_delays(spark, lines, f"{root}/{feed}", partner)
        states.append(delay_state(spark, f"{root}/{feed}"))
    exports, uploads, backfills = states
    return delay_report(exports.unionByName(uploads).unionByName(backfills))
