"""Session helpers: where durable intermediate and job output folders live."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir``, or the context's checkpoint
    directory).  There is no fallback to a machine-local folder: on a cluster,
    intermediate data must live where every executor can read it.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"no shared checkpoint folder: set {CHECKPOINT_DIR_CONF} on the session"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the checkpoint root, for one run's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def list_with_few_tasks(spark: SparkSession) -> None:
    """From now on, this session lists files with a few tasks for each core.

    By default Spark starts one task for each of up to 10,000 paths, which takes far longer than listing them.
    """
    most = min(int(spark.conf.get(LISTING_TASKS_CONF)), 4 * spark.sparkContext.defaultParallelism)
    spark.conf.set(LISTING_TASKS_CONF, most)
