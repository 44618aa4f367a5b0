"""Delays of arriving reviews: exact counts and quantiles within the allowed error, load by load."""

import datetime
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from helpers import duckdb_rows, spark_rows
from tapline.plans import arrival_delays

FEEDS = ("review_lines", "upload_lines", "backfill_lines")


def plain_delays(base):
    """Sorted delays of each partner, line by line."""
    found = defaultdict(list)
    for feed in FEEDS:
        rows = duckdb_rows(f"SELECT file_name, line_no, line, epoch_us(arrived_at) FROM {feed}", {feed: f"{base}/{feed}.parquet"})
        first = {}
        for name, number, _, _ in rows:
            first[name] = min(number, first.get(name, number))
        for name, number, line, arrived in rows:
            fields = line.removesuffix("\r").split("|")
            digits = fields[-1].removeprefix("-")
            if number == first[name] or len(fields) != 11 or not (digits.isascii() and digits.isdigit()):
                continue
            time = int(fields[-1])
            if not -(2**63) <= time < 2**63:
                continue
            parts = name.split("/")
            partner = None if feed == "review_lines" else parts[1] if len(parts) > 1 else ""
            found[partner].append((arrived / 1000 - (time if time >= 10**11 else time * 1000)) / 86_400_000)
    return {partner: sorted(delays) for partner, delays in found.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_counts_are_exact_and_quantiles_close(spark, request, which):
    base = request.getfixturevalue(which)
    want = plain_delays(base)
    rows = {row[0]: row[1:] for row in spark_rows(arrival_delays.review_arrival_delay(spark, base))}
    assert want and {partner: row[0] for partner, row in rows.items()} == {p: len(delays) for p, delays in want.items()}
    for partner, (count, *quantiles) in rows.items():
        for share, value in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_right(want[partner], value + 1e-9) >= (share - 0.001) * count
            assert bisect_left(want[partner], value - 1e-9) <= (share + 0.001) * count


def test_each_load_reads_new_files_only_and_a_rerun_changes_nothing(spark, workdir):
    def lines(*files):
        day = datetime.datetime(2020, 1, 11, tzinfo=datetime.timezone.utc)
        rows = [(name, n, text, day) for name, texts in files for n, text in enumerate(["header", *texts])]
        return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, arrived_at timestamp")

    def review(days):
        return "|" * 10 + str(int(datetime.datetime(2020, 1, 11, tzinfo=datetime.timezone.utc).timestamp()) - days * 86_400)

    load = lambda table: arrival_delays.load_delays(spark, table, workdir, arrival_delays.partner_of_file())
    report = lambda: sorted(spark_rows(arrival_delays.delay_report(arrival_delays.delay_state(spark, workdir))))
    one = ("in/a/1", [review(1), review(2), review(3), "", "short|line", review(1) + "x"])
    assert report() == []
    assert load(lines(one)) and report() == [("a", 3, 2.0, 3.0, 3.0)]
    assert load(lines(one)) is None and report() == [("a", 3, 2.0, 3.0, 3.0)]
    more = [one, ("in/a/2", [review(9), review(9) + "\r"]), ("plain", [review(-1)])]
    assert load(lines(*more)) and report() == [("", 1, -1.0, -1.0, -1.0), ("a", 5, 3.0, 9.0, 9.0)]
    assert load(lines(*more)) is None and report()[1][1] == 5
