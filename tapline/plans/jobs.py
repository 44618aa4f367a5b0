"""Batch jobs over review files held as line tables.

Each job comes in two forms: a function of explicit input and output locations,
which is what a scheduler runs, and a function of (spark, table_folder) that
reads the folder's line table, writes to a new folder under the session's
checkpoint root, and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tapline.operators import aggregates as agg
from tapline.operators.validation import parse_strict
from tapline.operators.validation import positional_to_reviews as rename_positional
from tapline.operators.validation import split_valid
from tapline.plans.uploads import load_upload_files, loaded_reviews
from tapline.schema import POSITIONAL_COLUMNS, RESULT_SCHEMA, REVIEW_COLUMNS
from tapline.session import fresh_dir
from tapline.sources.delimited import read_delimited, write_delimited
from tapline.sources.lines import data_lines
from tapline.sources.sinks import write_table
from tapline.sources.tables import read_review_lines, read_reviews, read_upload_lines, table_path
from tapline.sources.text_files import read_text_lines


def scan_delimited(
    lines: DataFrame,
    types: list[T.DataType],
    *,
    field_separator: str = "|",
    line_separator: str = "\n",
    skip_first_line: bool = True,
) -> DataFrame:
    """Typed delimited scan: every data line as positional columns ``f0``, ``f1``, ...

    ``types`` gives one Spark type per field (string, int, bigint or float).
    ``line_separator`` is ``"\n"`` or ``"\r\n"`` (then one trailing carriage
    return is removed from every line).  With ``skip_first_line`` each file's
    first line is skipped; empty lines always are.  A line with another number
    of fields, or a number that does not parse, fails the job.
    """
    if line_separator not in ("\n", "\r\n"):
        raise ValueError(f"unsupported line separator {line_separator!r}")
    spec = [(f"f{i}", t) for i, t in enumerate(types)]
    data = data_lines(lines, skip_first_line=skip_first_line, strip_cr=line_separator == "\r\n")
    return parse_strict(data, [n for n, _ in spec], spec=spec, separator=field_separator)


def scan_lines_positional(lines: DataFrame) -> DataFrame:
    """Typed positional columns f0..f10 of every data line; a malformed line fails the job."""
    return parse_strict(data_lines(lines), POSITIONAL_COLUMNS)


def scan_lines_named(lines: DataFrame) -> DataFrame:
    """Named typed review records of every data line; a malformed line fails the job."""
    return parse_strict(data_lines(lines), REVIEW_COLUMNS)


def read_line_source(spark: SparkSession, location: str, source_format: str = "lines") -> DataFrame:
    """Review files at ``location``: a Parquet line table (``"lines"``) or raw text files (``"text"``)."""
    if source_format == "lines":
        return spark.read.parquet(location)
    if source_format == "text":
        return read_text_lines(spark, location)
    raise ValueError(f"unknown source format {source_format!r}; use 'lines' or 'text'")


def ingest_export(
    spark: SparkSession, lines_location: str, output_location: str, source_format: str = "lines"
) -> str:
    """Load trusted export files into a typed review table at ``output_location``.

    Every field of every data line is checked; one malformed line fails the run
    and nothing is written.  The table appears all at once, and an existing
    output location is never written again.  ``source_format`` says whether the
    input is a line table or a folder of raw text files.
    """
    reviews = scan_lines_named(read_line_source(spark, lines_location, source_format))
    return write_table(spark, reviews, output_location)


def review_average(
    spark: SparkSession,
    lines_location: str,
    output_location: str,
    *,
    by_position: bool,
    source_format: str = "lines",
) -> str:
    """Each name's mean overall score and review count over review files, written as a table.

    ``by_position`` reads the eleven fields as positional columns and groups by
    position 0 with measure position 9; otherwise the fields are read straight
    into named records.  A malformed data line fails the run; output appears all
    at once or not at all.  ``source_format`` is ``"lines"`` (a line table) or
    ``"text"`` (a folder of raw delimited files).
    """
    lines = read_line_source(spark, lines_location, source_format)
    if by_position:
        rows = scan_lines_positional(lines)
        result = agg.average_with_count(rows, 0, 9).toDF(*RESULT_SCHEMA.fieldNames())
    else:
        result = agg.average_with_count(scan_lines_named(lines), "name", "overall")
    return write_table(spark, result, output_location)


# Named queries over a table folder.


def scan_positional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export files as eleven typed positional columns f0..f10."""
    return scan_lines_positional(read_review_lines(spark, base_dir))


def scan_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export files as named typed review records."""
    return scan_lines_named(read_review_lines(spark, base_dir))


def positional_to_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positional rows of the export files renamed to review records, after a schema check."""
    return rename_positional(scan_positional(spark, base_dir))


def ingest_review_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the export files into a new typed review table and read it back."""
    out = ingest_export(spark, table_path(base_dir, "review_lines"), fresh_dir(spark, "reviews"))
    return spark.read.parquet(out)


def review_average_job_positional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the positional mean-and-count job on the export files; read its output back."""
    out = review_average(
        spark, table_path(base_dir, "review_lines"), fresh_dir(spark, "average"), by_position=True
    )
    return spark.read.parquet(out)


def review_average_job_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the named-record mean-and-count job on the export files; read its output back."""
    out = review_average(
        spark, table_path(base_dir, "review_lines"), fresh_dir(spark, "average"), by_position=False
    )
    return spark.read.parquet(out)


def ingest_uploads_with_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load partner uploads into a new table with quarantine; the valid typed rows."""
    root = fresh_dir(spark, "uploads")
    load_upload_files(spark, read_upload_lines(spark, base_dir), root)
    return loaded_reviews(spark, root)


def ingest_uploads_crlf_aware(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``ingest_uploads_with_quarantine``, accepting ``\\r\\n`` line endings too."""
    root = fresh_dir(spark, "uploads")
    load_upload_files(spark, read_upload_lines(spark, base_dir), root, strip_cr=True)
    return loaded_reviews(spark, root)


def upload_average_with_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each name's mean overall score and count over the valid lines of partner uploads."""
    valid, _ = split_valid(data_lines(read_upload_lines(spark, base_dir)))
    return agg.average_with_count(valid, "name", "overall")


def write_result_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each name's mean and count as '|'-delimited files; read them back."""
    result = agg.average_with_count(read_reviews(spark, base_dir), "name", "overall")
    out = write_delimited(spark, result, fresh_dir(spark, "result-text"))
    return read_delimited(spark, out, RESULT_SCHEMA)


def write_result_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each name's mean and count as a typed Parquet table; read it back."""
    result = agg.average_with_count(read_reviews(spark, base_dir), "name", "overall")
    out = write_table(spark, result, fresh_dir(spark, "result-table"))
    return spark.read.parquet(out)
