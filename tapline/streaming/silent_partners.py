"""Raise an alert when a partner's files stop coming.

Time is the stream's own: the latest arrival of any partner so far.  A partner is silent once that is more than the
allowed time after its own latest arrival, so alerts are raised while others still send, also for partners that never
send again.

Each micro-batch publishes one folder with its new alerts and every partner's latest arrival.  A batch that runs
again after a stop finds its folder and does nothing, so no alert is lost or raised twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapline.plans.insights import partner_of
from tapline.sources.publish import list_names, publish
from tapline.streaming.average import line_stream

SILENT_AFTER_HOURS = 720
HOUR = 3_600_000_000  # microseconds

ALERTS = "partner string, last_arrival timestamp, alert_at timestamp"
PARTNERS = "partner string, latest bigint, raised boolean"


def _batch_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders of all finished micro-batches, oldest first."""
    return [f"{root}/{name}" for name in list_names(spark, root) if name.startswith("batch-")]


def raised_alerts(spark: SparkSession, root: str) -> DataFrame:
    """``partner``, ``last_arrival`` and ``alert_at`` of every silence so far."""
    folders = [f"{folder}/alerts" for folder in _batch_folders(spark, root)]
    return spark.read.schema(ALERTS).parquet(*folders) if folders else spark.createDataFrame([], ALERTS)


def note_arrivals(lines: DataFrame, root: str, batch_id: int, hours: int = SILENT_AFTER_HOURS) -> None:
    """Publish the alerts that follow from one micro-batch of ``lines`` (``file_name``, ``arrived_at``).

    Batches come in the order of arrival.  A row older than its partner's latest one changes nothing, nor does a
    repeated row or one without a time.
    """
    spark, folder = lines.sparkSession, f"{root}/batch-{batch_id:020d}"
    earlier = _batch_folders(spark, root)
    if folder in earlier:
        return
    known = spark.read.schema(PARTNERS).parquet(f"{earlier[-1]}/partners") if earlier else spark.createDataFrame([], PARTNERS)

    # Within half the allowed time there is no silence, so first and last arrival of such a span are enough,
    # however many rows a partner sends.
    time = F.unix_micros("arrived_at")
    arrivals = lines.where("arrived_at is not null").select(
        F.coalesce(partner_of(F.col("file_name")), F.lit("")).alias("partner"), time.alias("first"), time.alias("last"), F.lit(False).alias("raised")
    )
    before = known.select("partner", F.col("latest").alias("first"), F.col("latest").alias("last"), "raised")
    span = F.floor(F.col("first") / (hours * HOUR / 2))
    spans = arrivals.unionByName(before).groupBy("partner", span.alias("span")).agg(
        F.min("first").alias("first"), F.max(F.struct("last", "raised")).alias("end")
    )
    spans = spans.join(known.select("partner", "latest"), "partner", "left").where("latest is null or end.last >= latest")
    spans = spans.select("partner", F.greatest("first", "latest").alias("first"), "end.*")

    by_time = Window.partitionBy("partner").orderBy("first")
    silence = F.col("last") + hours * HOUR
    clock = F.lit(spans.agg(F.max("last")).first()[0])
    timed = spans.withColumn("next", F.lead("first").over(by_time))
    silent = timed.withColumn("silent", F.coalesce(F.col("next"), clock) > silence)
    alerts = silent.where("silent and not raised").select(
        "partner", F.timestamp_micros("last").alias("last_arrival"), F.timestamp_micros(silence).alias("alert_at")
    )
    partners = silent.where("next is null").select("partner", F.col("last").alias("latest"), (F.col("raised") | F.col("silent")).alias("raised"))

    def write(staging: str) -> None:
        alerts.write.parquet(f"{staging}/alerts")
        partners.write.parquet(f"{staging}/partners")

    publish(spark, folder, write)


def start_silence_alerts(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint_dir: str,
    *,
    hours: int = SILENT_AFTER_HOURS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start watching the line-table files that land in ``source_dir``; read the alerts with ``raised_alerts``."""
    root = root.rstrip("/")
    writer = (
        line_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: note_arrivals(batch, root, batch_id, hours))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
