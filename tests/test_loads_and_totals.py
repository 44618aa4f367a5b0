"""Idempotent upload loads, running totals and their streaming forms."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lines_util import ARRIVED, line_table, with_header
from tapline.operators.aggregates import average_with_count
from tapline.operators.validation import parse_strict
from tapline.plans.jobs import ingest_export, review_average
from tapline.plans.uploads import load_upload_files, loaded_reviews, quarantined_lines
from tapline.sources.batches import FILE_RANGE, data_root, write_batch
from tapline.sources.lines import data_lines
from tapline.streaming.average import current_means, start_running_totals
from tapline.streaming.ingest import start_upload_ingest
from tapline.streaming.totals import latest_totals, merge_in_arrival_order, merge_new_files

GOOD = "A|1|2|5.0|IPA|1|2|3|4|4.5|100"
OTHER = "B|3|4|6.0|Stout|2|2|2|2|2.0|200"
BAD = "A|1|2|n/a|IPA|1|2|3|4|4.5|100"


def uploads(spark):
    return line_table(
        spark,
        {
            "u1": with_header(GOOD, BAD, ""),
            "u2": with_header(OTHER, GOOD + "\r"),
            "u3": [GOOD, OTHER],
        },
    )


def test_upload_load_splits_and_reruns_change_nothing(spark, workdir):
    root = f"{workdir}/uploads"
    assert load_upload_files(spark, uploads(spark), root) is not None
    first = sorted(map(tuple, loaded_reviews(spark, root).collect()))
    quarantine = sorted((r.file_name, r.line_no, r.line) for r in quarantined_lines(spark, root).collect())
    assert [(r[0], r[1]) for r in first] == [("u1", 2), ("u2", 2), ("u3", 2)]
    assert quarantine == [("u1", 3, BAD), ("u2", 3, GOOD + "\r")]
    assert load_upload_files(spark, uploads(spark), root) is None
    assert sorted(map(tuple, loaded_reviews(spark, root).collect())) == first
    assert quarantined_lines(spark, root).count() == 2


def test_crlf_aware_load_is_a_superset(spark, workdir):
    plain, crlf = f"{workdir}/plain", f"{workdir}/crlf"
    load_upload_files(spark, uploads(spark), plain)
    load_upload_files(spark, uploads(spark), crlf, strip_cr=True)
    a = set(map(tuple, loaded_reviews(spark, plain).collect()))
    b = set(map(tuple, loaded_reviews(spark, crlf).collect()))
    assert a < b and len(b - a) == 1


def test_uncommitted_batch_is_invisible(spark, workdir):
    root = f"{workdir}/uploads"
    load_upload_files(spark, uploads(spark), root)
    before = loaded_reviews(spark, root).count()
    # A batch whose data was published but whose commit never happened.
    orphan = loaded_reviews(spark, root).withColumn("kind", F.lit("valid"))
    orphan.write.partitionBy("kind").parquet(f"{data_root(root)}/batch=99999999999999999999-orphan")
    assert loaded_reviews(spark, root).count() == before


def test_totals_merge_once_per_file(spark, workdir):
    root = f"{workdir}/totals"
    arrived = {"e1": ARRIVED, "e2": ARRIVED + dt.timedelta(days=1), "e3": ARRIVED + dt.timedelta(days=2)}
    lines = line_table(
        spark, {"e1": with_header(GOOD, OTHER), "e2": with_header(GOOD), "e3": with_header(GOOD, "")}, arrived=arrived
    )
    merge_in_arrival_order(spark, lines, root, windows=3)
    assert merge_new_files(spark, lines, root) is None
    totals = {r.name: (r.sum_overall, r.review_count) for r in latest_totals(spark, root).collect()}
    assert totals == {"A": (13.5, 3), "B": (2.0, 1)}
    expected = {
        r.name: r.review_count for r in average_with_count(parse_strict(data_lines(lines))).collect()
    }
    assert {k: v[1] for k, v in totals.items()} == expected


def _land(lines, landing):
    lines.coalesce(1).write.mode("append").parquet(landing)


def test_streaming_totals_resume_without_double_counting(spark, workdir):
    landing, totals, ckpt = f"{workdir}/landing", f"{workdir}/totals", f"{workdir}/ckpt"
    first = line_table(spark, {"e1": with_header(GOOD, OTHER)})
    later = line_table(spark, {"e2": with_header(GOOD), "e0-late": with_header(OTHER)})
    _land(first, landing)
    start_running_totals(spark, landing, totals, ckpt).awaitTermination()
    assert {r.name: r.review_count for r in current_means(spark, totals).collect()} == {"A": 1, "B": 1}
    _land(later, landing)
    start_running_totals(spark, landing, totals, ckpt).awaitTermination()
    start_running_totals(spark, landing, totals, ckpt).awaitTermination()
    means = {r.name: (r.avg_overall, r.review_count) for r in current_means(spark, totals).collect()}
    assert means == {"A": (4.5, 2), "B": (2.0, 2)}


def test_streaming_ingest_exactly_once(spark, workdir):
    landing, table, ckpt = f"{workdir}/landing", f"{workdir}/table", f"{workdir}/ckpt"
    _land(uploads(spark), landing)
    start_upload_ingest(spark, landing, table, ckpt).awaitTermination()
    # Landing the same files again (a re-delivery) must not load them twice.
    _land(uploads(spark), landing)
    start_upload_ingest(spark, landing, table, ckpt).awaitTermination()
    assert loaded_reviews(spark, table).count() == 3
    assert quarantined_lines(spark, table).count() == 2


def test_strict_jobs_write_nothing_on_a_bad_line(spark, workdir):
    source = f"{workdir}/lines"
    line_table(spark, {"e1": with_header(GOOD), "e2": with_header(BAD)}).write.parquet(source)
    with pytest.raises(PySparkException, match="malformed"):
        ingest_export(spark, source, f"{workdir}/reviews")
    with pytest.raises(PySparkException, match="malformed"):
        review_average(spark, source, f"{workdir}/avg", by_position=True)
    assert not [p for p in os.listdir(workdir) if p != "lines"]


def test_positional_job_equals_named_job(spark, workdir):
    source = f"{workdir}/lines"
    line_table(spark, {"e1": with_header(GOOD, OTHER, GOOD), "e2": [GOOD, OTHER]}).write.parquet(source)
    a = review_average(spark, source, f"{workdir}/p", by_position=True)
    b = review_average(spark, source, f"{workdir}/n", by_position=False)
    assert sorted(map(tuple, spark.read.parquet(a).collect())) == sorted(map(tuple, spark.read.parquet(b).collect()))
    with pytest.raises(FileExistsError):
        review_average(spark, source, a, by_position=True)


def test_write_batch_refuses_existing_batch(spark, workdir):
    df = spark.createDataFrame([("f", 1, 2)], FILE_RANGE)
    write_batch(spark, f"{workdir}/t", "1", df, df)
    with pytest.raises(FileExistsError):
        write_batch(spark, f"{workdir}/t", "1", df, df)


def test_crlf_aware_quarantine_keeps_lines_as_stored(spark, workdir):
    root = f"{workdir}/crlf"
    lines = line_table(spark, {"c": with_header(GOOD + "\r", BAD + "\r")})
    load_upload_files(spark, lines, root, strip_cr=True)
    assert [r.line for r in quarantined_lines(spark, root).collect()] == [BAD + "\r"]
    assert loaded_reviews(spark, root).count() == 1


def test_large_batch_path_of_the_loaded_check(spark, monkeypatch):
    import tapline.sources.batches as batches

    # Force the path for batches above the name-filter bound.
    monkeypatch.setattr(batches, "FILTER_MAX_FILES", 1)
    lines = line_table(spark, {"a": with_header(GOOD), "b": with_header(OTHER), "c": with_header(GOOD)})
    loaded = spark.createDataFrame([("a", 1, 2), ("zz", 1, 9)], FILE_RANGE)
    rest, new = batches.unloaded_files(lines, loaded)
    assert new == 2 and sorted({r.file_name for r in rest.collect()}) == ["b", "c"]
    monkeypatch.setattr(batches, "BROADCAST_MAX_KEYS", 0)
    rest, new = batches.unloaded_files(lines, loaded)
    assert new == 2 and sorted({r.file_name for r in rest.collect()}) == ["b", "c"]
    rest, new = batches.unloaded_files(lines, spark.createDataFrame([("q", 1, 2)], FILE_RANGE))
    assert new == 3 and rest.count() == lines.count()


def test_stream_crash_between_publish_and_commit_counts_once(spark, workdir, monkeypatch):
    import tapline.sources.batches as batches

    landing, totals, ckpt = f"{workdir}/landing", f"{workdir}/totals", f"{workdir}/ckpt"
    _land(line_table(spark, {"e1": with_header(GOOD, OTHER), "e2": with_header(GOOD)}), landing)
    real_publish = batches.publish
    calls = {"log": 0}

    def crash_on_first_commit(spark_, location, write):
        if "/log/" in location and calls["log"] == 0:
            calls["log"] += 1
            raise RuntimeError("stopped before the commit entry")
        return real_publish(spark_, location, write)

    monkeypatch.setattr(batches, "publish", crash_on_first_commit)
    query = start_running_totals(spark, landing, totals, ckpt)
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert calls["log"] == 1
    assert current_means(spark, totals).count() == 0
    start_running_totals(spark, landing, totals, ckpt).awaitTermination()
    means = {r.name: (r.avg_overall, r.review_count) for r in current_means(spark, totals).collect()}
    assert means == {"A": (4.5, 2), "B": (2.0, 1)}


def test_totals_do_not_depend_on_batching(spark, workdir):
    import random

    rng = random.Random(3)
    names = ["A", "B", "Kölsch", " pad ", ""]
    # Made-up export files with random names and half-point scores.
    files = {
        f"e{f}": with_header(
            *[
                f"{rng.choice(names)}|1|2|5.0|IPA|1|2|3|4|{rng.randint(2, 10) / 2}|{f}"
                for _ in range(rng.randint(1, 6))
            ]
        )
        for f in range(15)
    }
    lines = line_table(spark, files)
    expected = {
        r.name: (r.avg_overall, r.review_count)
        for r in average_with_count(parse_strict(data_lines(lines))).collect()
    }
    names_by_batch = sorted(files)
    rng.shuffle(names_by_batch)
    root = f"{workdir}/totals"
    cut = sorted(rng.sample(range(1, len(names_by_batch)), 3))
    batches = [names_by_batch[a:b] for a, b in zip([0, *cut], [*cut, len(names_by_batch)])]
    batches.append(names_by_batch[:5])  # a replay of files already merged
    for batch in batches:
        merge_new_files(spark, lines.where(F.col("file_name").isin(batch)), root)
    got = {
        r.name: (r.sum_overall / r.review_count, r.review_count) for r in latest_totals(spark, root).collect()
    }
    assert got == expected


def test_a_merge_counts_although_the_clock_steps_back(spark, workdir, monkeypatch):
    import time

    root = f"{workdir}/clock"
    merge_new_files(spark, line_table(spark, {"a": with_header(GOOD)}), root)
    monkeypatch.setattr(time, "time_ns", lambda: 1)
    merge_new_files(spark, line_table(spark, {"b": with_header(GOOD, GOOD)}), root)
    assert latest_totals(spark, root).first().review_count == 3


def test_a_committed_batch_without_its_data_is_an_error(spark, workdir):
    root = f"{workdir}/lost"
    merge_new_files(spark, line_table(spark, {"a": with_header(GOOD)}), root)
    Path(data_root(root)).rename(f"{workdir}/elsewhere")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        latest_totals(spark, root).count()


@pytest.mark.parametrize("few", [True, False])
def test_a_further_part_of_a_merged_file_stops_the_run_with_its_name(spark, workdir, monkeypatch, few):
    import tapline.sources.batches as batches

    if not few:
        monkeypatch.setattr(batches, "FILTER_MAX_FILES", 0)
    lines = line_table(spark, {"whole": with_header(GOOD), "split": with_header(GOOD, OTHER, GOOD)})
    merge_new_files(spark, lines.where("line_no <= 2"), workdir)
    assert merge_new_files(spark, lines.where("line_no <= 2"), workdir) is None
    with pytest.raises(ValueError, match="split"):
        merge_new_files(spark, lines, workdir)
