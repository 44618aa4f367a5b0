"""Jobs survive lost tasks: a task that dies mid-write is retried and the output holds each row once."""

import os
import subprocess
import sys
import textwrap
from pathlib import Path

# Runs in its own Spark process with task retries enabled (local[2,3]).  The
# input is made up for the test; a Python function fails the first attempt of
# every task after it has produced some rows, as a lost executor would.
SCRIPT = textwrap.dedent(
    """
    import sys
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F, types as T
    sys.path.insert(0, {repo!r})
    from lines_util import line_table, with_header
    from tapline.plans.uploads import load_upload_files, loaded_reviews, quarantined_lines
    from tapline.sources.sinks import write_table

    spark = (SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")

    root = {root!r}

    @F.udf(T.StringType())
    def flaky(line):
        ctx = TaskContext.get()
        if ctx.attemptNumber() == 0 and line.startswith("R7|"):
            open(f"{{root}}/lost-{{ctx.stageId()}}-{{ctx.partitionId()}}", "w").close()
            raise RuntimeError("task lost")
        return line

    files = {{f"f{{i}}": with_header(*[f"R{{j}}|{{j}}|2|5.0|IPA|1|2|3|4|4.5|{{j}}" for j in range(20)]) for i in range(6)}}
    lines = line_table(spark, files).repartition(3).withColumn("line", flaky("line"))
    load_upload_files(spark, lines, root + "/uploads")
    reviews = loaded_reviews(spark, root + "/uploads")
    assert reviews.count() == 6 * 20, reviews.count()
    assert reviews.select("file_name", "line_no").distinct().count() == 6 * 20
    assert quarantined_lines(spark, root + "/uploads").count() == 0
    out = write_table(spark, lines.select("file_name", "line_no"), root + "/table")
    assert spark.read.parquet(out).count() == 6 * 21
    import glob
    assert glob.glob(root + "/lost-*"), "no task was lost"
    print("SURVIVED")
    """
)


def test_lost_tasks_are_retried_without_duplicates(workdir):
    tests_dir = Path(__file__).resolve().parent
    script = SCRIPT.format(repo=str(tests_dir.parent), root=workdir)
    env = {**os.environ, "PYTHONPATH": f"{tests_dir}:{tests_dir.parent}"}
    done = subprocess.run(
        [sys.executable, "-c", script], capture_output=True, text=True, timeout=600, env=env
    )
    assert "SURVIVED" in done.stdout, done.stderr[-3000:]
