"""What the reviews tell about beers and styles.

* ``beer_catalog`` — a list of beers by id, made from what most of their reviews say.
* ``aspect_weights_by_style`` — how much each aspect score weighs in a style's overall score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.sources.tables import read_reviews

ASPECTS = ("appearance", "aroma", "palate", "taste")
WEIGHTS = ("intercept", *(f"w_{aspect}" for aspect in ASPECTS))
LOWEST, HIGHEST = 1, 5

#: A 32-bit float from 1 to 5 is a whole number of these steps, so sums of products stay exact.
STEPS = 1 << 23


def usual_values(reviews: DataFrame) -> DataFrame:
    """One row per ``beer_id`` with the most frequent name, brewer, style and known strength.

    Each is chosen on its own; of equally frequent values the smallest is taken.  A beer's reviews
    are counted map-side, so what is shuffled and held per beer is its distinct values.
    """
    known = F.when(~F.isnan("abv"), F.col("abv"))
    usual = {"name": F.col("name"), "brewer_id": F.col("brewer_id"), "style": F.col("style"), "abv": known}
    return reviews.groupBy("beer_id").agg(
        *(F.mode(value, deterministic=True).alias(column) for column, value in usual.items()),
        F.count(F.lit(1)).alias("review_count"),
    )


def aspect_weights(reviews: DataFrame) -> DataFrame:
    """Per style, the least-squares weights of the aspect scores in the overall score.

    Uses the reviews whose five scores all lie from 1 to 5; ``review_count`` is their number.  A style
    whose scores do not determine the weights has null in all of them.

    Equal score combinations are counted first, and their sums of products are exact whole numbers.
    So a style costs a few rows however many reviews it has, and whether its weights are determined
    never depends on rounding.
    """
    scores = (*ASPECTS, "overall")
    used = F.coalesce(F.forall(F.array(*scores), lambda score: score.between(LOWEST, HIGHEST)), F.lit(False))
    steps = [F.when(used, (F.col(score).cast(T.DoubleType()) * STEPS).cast(T.LongType())).alias(score) for score in scores]
    combinations = reviews.select("style", *steps).groupBy("style", *scores).agg(F.count(F.lit(1)).alias("n"))
    exact = lambda column: F.col(column).cast(T.DecimalType(19, 0))
    one = F.when(F.col("overall").isNotNull(), F.lit(STEPS).cast(T.DecimalType(19, 0)))
    factors = [one, *map(exact, scores)]
    products = [
        F.coalesce(F.sum((a * b).cast(T.DecimalType(18, 0)) * F.col("n")), F.lit(0)).cast(T.StringType())
        for i, a in enumerate(factors[:-1])
        for b in factors[i:]
    ]
    used_rows = F.sum(F.when(F.col("overall").isNotNull(), F.col("n")).otherwise(0))
    sums = combinations.groupBy("style").agg(F.array(*products).alias("products"), used_rows.alias("review_count"))
    weights = ", ".join(f"{name} double" for name in WEIGHTS)
    return sums.mapInArrow(_solved, f"style string, {weights}, review_count bigint")


def _solved(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        solved = [solve([int(x) for x in products]) for products in batch.column("products").to_pylist()]
        columns = [pa.array([row and row[i] for row in solved], pa.float64()) for i in range(len(WEIGHTS))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("style"), *columns, batch.column("review_count")], names=["style", *WEIGHTS, "review_count"]
        )


def solve(products: list[int]) -> list[float] | None:
    """Weights from the upper triangle of the normal equations, row by row; None if not determined."""
    size, values = len(WEIGHTS), iter(products)
    rows = [[Fraction(0)] * (size + 1) for _ in range(size)]
    for i in range(size):
        for j in range(i, size + 1):
            rows[i][j] = Fraction(next(values))
            if j < size:
                rows[j][i] = rows[i][j]
    for i in range(size):
        pivot = next((row for row in rows[i:] if row[i]), None)
        if pivot is None:
            return None
        rows.remove(pivot)
        rows.insert(i, [value / pivot[i] for value in pivot])
        for j, row in enumerate(rows):
            if j != i:
                rows[j] = [value - row[i] * known for value, known in zip(row, rows[i])]
    return [float(row[size]) for row in rows]


def beer_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per beer id with its usual name, brewer, style and strength."""
    return usual_values(read_reviews(spark, base_dir))


def aspect_weights_by_style(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per style, how much appearance, aroma, palate and taste weigh in the overall score."""
    return aspect_weights(read_reviews(spark, base_dir))


_USUAL = """
(SELECT beer_id, {0} FROM beer_reviews WHERE {0} IS NOT NULL AND {1} GROUP BY beer_id, {0}
 QUALIFY ROW_NUMBER() OVER (PARTITION BY beer_id ORDER BY COUNT(*) DESC, {0}) = 1)
"""

BEER_CATALOG_SQL = f"""
SELECT beer_id, name, brewer_id, style, abv, review_count
FROM (SELECT beer_id, COUNT(*) AS review_count FROM beer_reviews GROUP BY beer_id)
LEFT JOIN {_USUAL.format("name", "true")} USING (beer_id)
LEFT JOIN {_USUAL.format("brewer_id", "true")} USING (beer_id)
LEFT JOIN {_USUAL.format("style", "true")} USING (beer_id)
LEFT JOIN {_USUAL.format("abv", "NOT isnan(abv)")} USING (beer_id)
"""
