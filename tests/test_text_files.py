"""Raw text files read as line tables, with exact line numbers across file splits."""

from pathlib import Path

from pyspark.sql import types as T

from tapline.plans.jobs import scan_delimited
from tapline.schema import EXPORT_HEADER, REVIEW_FIELDS
from tapline.sources.text_files import read_text_lines


def _write(folder: Path, name: str, lines: list[str], end: str = "\n") -> None:
    (folder / name).write_bytes("".join(line + end for line in lines).encode("utf-8"))


def test_line_numbers_survive_split_files(spark, workdir):
    folder = Path(workdir) / "raw"
    folder.mkdir()
    # Made-up review files: one long file, one with CRLF endings and blanks,
    # one with a single line and no final line break.
    long_lines = [EXPORT_HEADER] + [f"Beer {i}|{i}|7|5.0|IPA|1|2|3|4|4.5|{1000 + i}" for i in range(300)]
    _write(folder, "long.psv", long_lines)
    _write(folder, "crlf.psv", [EXPORT_HEADER, "Kölsch|1|2|4.8|Kölsch|3|3|3|3|3.5|1", ""], end="\r\n")
    (folder / "tiny.psv").write_bytes(b"only|line")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        lines = read_text_lines(spark, str(folder))
        got = sorted((Path(r.file_name).name, r.line_no, r.line) for r in lines.collect())
        assert lines.rdd.getNumPartitions() > 3
        small_broadcast = sorted(
            (Path(r.file_name).name, r.line_no, r.line)
            for r in read_text_lines(spark, str(folder), broadcast_max_blocks=0).collect()
        )
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = sorted(
        [("long.psv", i + 1, t) for i, t in enumerate(long_lines)]
        + [
            ("crlf.psv", 1, EXPORT_HEADER + "\r"),
            ("crlf.psv", 2, "Kölsch|1|2|4.8|Kölsch|3|3|3|3|3.5|1\r"),
            ("crlf.psv", 3, "\r"),
            ("tiny.psv", 1, "only|line"),
        ]
    )
    assert got == want
    assert small_broadcast == want


def test_typed_scan_of_raw_files(spark, workdir):
    folder = Path(workdir) / "raw"
    folder.mkdir()
    _write(folder, "a.psv", [EXPORT_HEADER, "A|1|2|5.0|IPA|1|2|3|4|4.5|100", "", "B|3|4|6.0|Stout|2|2|2|2|2.0|200"])
    _write(folder, "b.psv", [EXPORT_HEADER, "C|5|6|7.0|Lager|1|1|1|1|1.0|300"], end="\r\n")
    types = [t for _, t in REVIEW_FIELDS]
    rows = scan_delimited(read_text_lines(spark, str(folder)), types, line_separator="\r\n")
    assert sorted(r.f0 for r in rows.collect()) == ["A", "B", "C"]
    assert {r.f10 for r in rows.collect()} == {100, 200, 300}
    assert isinstance(rows.schema["f3"].dataType, T.FloatType)


def test_average_job_on_raw_files(spark, workdir):
    from tapline.plans.jobs import review_average

    folder = Path(workdir) / "raw"
    folder.mkdir()
    _write(folder, "a.psv", [EXPORT_HEADER, "A|1|2|5.0|IPA|1|2|3|4|4.5|100", "A|1|2|5.0|IPA|1|2|3|4|3.5|101"])
    _write(folder, "b.psv", ["A|9|9|5.0|IPA|1|2|3|4|1.0|1", "B|3|4|6.0|Stout|2|2|2|2|2.0|200"])
    out = review_average(spark, str(folder), f"{workdir}/avg", by_position=True, source_format="text")
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == [("A", 4.0, 2), ("B", 2.0, 1)]


def test_line_numbers_match_python_for_random_files_and_splits(spark, workdir):
    import random

    rng = random.Random(11)
    # Made-up text: random lengths, empty lines, carriage returns and multi-byte characters.
    alphabet = ["a", "b", "|", " ", "ö", "月", "\r", "7"]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for case in range(4):
            folder = Path(workdir) / f"raw{case}"
            folder.mkdir()
            expected = []
            for f in range(rng.randint(1, 4)):
                lines = [
                    "".join(rng.choice(alphabet) for _ in range(rng.choice([0, 1, 5, 30, 120])))
                    for _ in range(rng.randint(1, 60))
                ]
                lines = [line.replace("\r", "") if i % 3 else line for i, line in enumerate(lines)]
                (folder / f"f{f}.txt").write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
                expected += [(f"f{f}.txt", i + 1, line) for i, line in enumerate(lines)]
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(rng.choice([64, 100, 333, 4096])))
            got = [(Path(r.file_name).name, r.line_no, r.line) for r in read_text_lines(spark, str(folder)).collect()]
            assert sorted(got) == sorted(expected), case
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
