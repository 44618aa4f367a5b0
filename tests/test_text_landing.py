"""Plain-text files taken in as they land, over several micro-batches and a restart."""

from pathlib import Path

from tapline.plans.uploads import loaded_reviews, quarantined_lines
from tapline.streaming.text_landing import start_text_landing, table_roots
from tapline.streaming.totals import latest_totals


def _land(folder, name, lines):
    """Land a made-up review file whole, as a rename would."""
    target = Path(folder) / name
    target.parent.mkdir(parents=True, exist_ok=True)
    hidden = target.with_name("_arriving")
    hidden.write_text("".join(f"{line}\n" for line in ["header", *lines]), encoding="utf-8")
    hidden.rename(target)


def _line(name, overall):
    return f"{name}|1|2|5.0|IPA|3|3|3|3|{overall}|100"


def test_files_count_once_over_batches_and_restarts(spark, workdir):
    landing, root = f"{workdir}/landing", f"{workdir}/tables"

    def run(**options):
        query = start_text_landing(spark, landing, root, f"{workdir}/progress", **options)
        query.awaitTermination()
        assert query.exception() is None

    _land(landing, "p1/a[1] b.psv", [_line("Ale", 2), "", _line("Ale", 2), "Ale|broken"])
    _land(landing, "p2/a.psv", [_line("月影", 4.5)])
    _land(landing, "p2/empty.psv", [])
    run(max_files_per_trigger=1)
    _land(landing, "p2/b.psv", [_line("Ale", 5), _line("Ale", "n/a\r")])
    run()
    run()

    reviews, totals = table_roots(root)
    assert sorted(map(tuple, latest_totals(spark, totals).collect())) == [("Ale", 9.0, 3), ("月影", 4.5, 1)]
    assert loaded_reviews(spark, reviews).count() == 4
    bad = quarantined_lines(spark, reviews).collect()
    assert sorted((row.file_name.rsplit("/")[-2], row.line_no, row.line) for row in bad) == [
        ("p1", 5, "Ale|broken"),
        ("p2", 3, _line("Ale", "n/a\r")),
    ]


def test_many_small_files_take_few_tasks(spark, workdir):
    most = 4 * spark.sparkContext.defaultParallelism
    for i in range(max(most, 32) + 8):
        _land(f"{workdir}/landing", f"p{i}/a.psv", [_line("Ale", 3)])
    query = start_text_landing(spark, f"{workdir}/landing", f"{workdir}/tables", f"{workdir}/progress")
    query.awaitTermination()
    assert query.exception() is None

    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert tasks and max(tasks) <= max(most, 8)
    assert [row.review_count for row in latest_totals(spark, table_roots(f"{workdir}/tables")[1]).collect()] == [max(most, 32) + 8]
