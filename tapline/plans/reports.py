"""Named reports over a table folder: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is a folder holding the tables ``beer_reviews``, ``review_lines`` and
``upload_lines`` as Parquet datasets.  Each function reads only the table it needs;
Spark prunes the scan to the columns the report uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapline.operators import aggregates as agg
from tapline.operators.projections import format_reviews as render_reviews
from tapline.operators.validation import bad_lines, file_verdicts, parse_lenient
from tapline.sources.lines import data_lines
from tapline.sources.tables import read_reviews, read_upload_lines


def average_with_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each name's mean overall score and number of scored reviews."""
    return agg.average_with_count(read_reviews(spark, base_dir), "name", "overall")


def average_with_count_by_beer_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean overall score and review count per beer id; beers sharing a name stay apart."""
    return agg.average_with_count(read_reviews(spark, base_dir), "beer_id", "overall")


def average_with_count_by_brewer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean overall score and review count per brewer id."""
    return agg.average_with_count(read_reviews(spark, base_dir), "brewer_id", "overall")


def average_with_count_by_style(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean overall score and review count per style."""
    return agg.average_with_count(read_reviews(spark, base_dir), "style", "overall")


def average_abv_by_style(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean strength per style over reviews with a known strength, and their number."""
    return agg.average_with_count(read_reviews(spark, base_dir), "style", "abv")


def aspect_averages_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per name, the mean of each of the five scores and the number of reviews."""
    return agg.score_averages(read_reviews(spark, base_dir), "name")


def project_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review's name, overall score and a constant 1."""
    return agg.project_measure(read_reviews(spark, base_dir), "name", "overall")


def group_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of the measure at position 9 (overall) per key at position 0 (name)."""
    return agg.grouped_sums(read_reviews(spark, base_dir), 0, 9)


def grouped_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of the overall score per name."""
    return agg.grouped_sums(read_reviews(spark, base_dir), "name", "overall")


def grouped_sum_and_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per name, the summed overall score and the number of reviews."""
    return agg.grouped_sum_and_count(read_reviews(spark, base_dir), "name", "overall")


def mean_from_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per name, the summed overall score divided by the number of reviews."""
    sums = agg.grouped_sum_and_count(read_reviews(spark, base_dir), "name", "overall")
    return agg.mean_from_sums(sums, "name", "sum_overall", "review_count")


def name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names shared by two or more beer ids, with their beer and review counts."""
    return agg.name_collisions(read_reviews(spark, base_dir), "name", "beer_id")


def format_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every review as ``Beer(name,...,overall)`` text, without the review time."""
    return render_reviews(read_reviews(spark, base_dir), include_time=False)


def format_reviews_with_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every review as ``Beer(name,...,overall,review_time)`` text."""
    return render_reviews(read_reviews(spark, base_dir), include_time=True)


def scan_reviews_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partner uploads as named review columns; fields that do not parse are null."""
    return parse_lenient(data_lines(read_upload_lines(spark, base_dir)))


def bad_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every malformed data line of the partner uploads, with its file, number and fault."""
    return bad_lines(data_lines(read_upload_lines(spark, base_dir)))


def file_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded file: data lines, malformed lines, and whether it can be accepted whole."""
    lines = read_upload_lines(spark, base_dir)
    return file_verdicts(lines, data_lines(lines))
