"""The command-line entry point runs the jobs with explicit locations."""

from pathlib import Path

from lines_util import line_table, with_header
from tapline.cli import main
from tapline.plans.uploads import quarantined_lines
from tapline.streaming.totals import latest_totals


def test_cli_jobs(spark, workdir, sf001):
    lines = f"{workdir}/lines"
    line_table(spark, {"e1": with_header("A|1|2|5.0|IPA|1|2|3|4|4.5|100", "B|3|4|6.0|S|2|2|2|2|2.0|200")}).write.parquet(lines)
    assert main(["review-average", "--input", lines, "--output", f"{workdir}/avg", "--by-position"], spark) == 0
    assert sorted(map(tuple, spark.read.parquet(f"{workdir}/avg").collect())) == [("A", 4.5, 1), ("B", 2.0, 1)]
    assert main(["merge-totals", "--input", lines, "--table", f"{workdir}/totals"], spark) == 0
    assert main(["merge-totals", "--input", lines, "--table", f"{workdir}/totals"], spark) == 0
    assert latest_totals(spark, f"{workdir}/totals").count() == 2
    text = Path(f"{workdir}/text")
    text.mkdir()
    (text / "e2.psv").write_text("header\nA|1|2|5.0|IPA|1|2|3|4|4.5|100\nA|broken\n")
    raw = ["--input", str(text), "--source-format", "text"]
    assert main(["merge-totals", *raw, "--table", f"{workdir}/totals", "--skip-malformed"], spark) == 0
    assert ("A", 9.0, 2) in list(map(tuple, latest_totals(spark, f"{workdir}/totals").collect()))
    assert main(["load-uploads", *raw, "--table", f"{workdir}/uploads"], spark) == 0
    assert quarantined_lines(spark, f"{workdir}/uploads").count() == 1
    assert main(["report", "name_collisions", "--tables", sf001, "--output", f"{workdir}/collisions"], spark) == 0
    assert Path(f"{workdir}/collisions").is_dir()
