"""DuckDB SQL for the reports over ``beer_reviews``, each computing what the
report of the same name computes.  Tests run these on DuckDB over the same
tables and compare the results with the Spark reports.
"""

AVERAGE_WITH_COUNT_SQL = """
SELECT name, AVG(overall) AS avg_overall, COUNT(overall) AS review_count
FROM beer_reviews GROUP BY name
"""

AVERAGE_WITH_COUNT_BY_BEER_ID_SQL = """
SELECT beer_id, AVG(overall) AS avg_overall, COUNT(overall) AS review_count
FROM beer_reviews GROUP BY beer_id
"""

AVERAGE_WITH_COUNT_BY_BREWER_SQL = """
SELECT brewer_id, AVG(overall) AS avg_overall, COUNT(overall) AS review_count
FROM beer_reviews GROUP BY brewer_id
"""

AVERAGE_WITH_COUNT_BY_STYLE_SQL = """
SELECT style, AVG(overall) AS avg_overall, COUNT(overall) AS review_count
FROM beer_reviews GROUP BY style
"""

AVERAGE_ABV_BY_STYLE_SQL = """
SELECT style, AVG(abv) AS avg_abv, COUNT(abv) AS review_count
FROM beer_reviews GROUP BY style
"""

ASPECT_AVERAGES_BY_NAME_SQL = """
SELECT name,
       AVG(appearance) AS avg_appearance, AVG(aroma) AS avg_aroma, AVG(palate) AS avg_palate,
       AVG(taste) AS avg_taste, AVG(overall) AS avg_overall, COUNT(*) AS review_count
FROM beer_reviews GROUP BY name
"""

PROJECT_MEASURE_SQL = """
SELECT name, overall, CAST(1 AS BIGINT) AS one FROM beer_reviews
"""

GROUP_BY_POSITION_SQL = """
SELECT name, SUM(CAST(overall AS DOUBLE)) AS sum_overall FROM beer_reviews GROUP BY 1
"""

GROUPED_SUM_SQL = """
SELECT name, SUM(CAST(overall AS DOUBLE)) AS sum_overall FROM beer_reviews GROUP BY name
"""

GROUPED_SUM_AND_COUNT_SQL = """
SELECT name, SUM(CAST(overall AS DOUBLE)) AS sum_overall, CAST(COUNT(*) AS BIGINT) AS review_count
FROM beer_reviews GROUP BY name
"""

MEAN_FROM_SUMS_SQL = """
SELECT name, SUM(CAST(overall AS DOUBLE)) / COUNT(*) AS avg_overall, CAST(COUNT(*) AS BIGINT) AS review_count
FROM beer_reviews GROUP BY name
"""

NAME_COLLISIONS_SQL = """
SELECT name, COUNT(DISTINCT beer_id) AS beer_count, CAST(COUNT(*) AS BIGINT) AS review_count
FROM beer_reviews GROUP BY name HAVING COUNT(DISTINCT beer_id) >= 2
"""

NORMALIZED_NAME_AVERAGE_SQL = """
SELECT lower(trim(name)) AS name_key,
       SUM(CAST(overall AS DOUBLE)) / COUNT(overall) AS avg_overall,
       COUNT(overall) AS review_count,
       COUNT(DISTINCT name) AS spellings
FROM beer_reviews GROUP BY 1
"""

MONTHLY_AVERAGE_BY_NAME_SQL = """
SELECT name,
       CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(
         CASE WHEN review_time >= 100000000000 THEN floor(review_time / 1000) ELSE review_time END
         / 86400) AS INTEGER)) AS DATE) AS month,
       AVG(overall) AS avg_overall,
       COUNT(overall) AS review_count
FROM beer_reviews GROUP BY 1, 2
"""

DUPLICATE_SUBMISSIONS_SQL = """
WITH copies AS (
  SELECT name, overall, COUNT(*) AS copies FROM beer_reviews
  GROUP BY name, beer_id, brewer_id, abv, style, appearance, aroma, palate, taste, overall, review_time
)
SELECT name,
       CAST(SUM(copies) AS BIGINT) AS review_count,
       CAST(SUM(copies - 1) AS BIGINT) AS repeat_count,
       SUM(CAST(overall AS DOUBLE) * copies) / SUM(CASE WHEN overall IS NOT NULL THEN copies END) AS avg_overall,
       AVG(CAST(overall AS DOUBLE)) AS avg_overall_without_repeats
FROM copies GROUP BY name
"""

TOP_RATED_BY_STYLE_SQL = """
WITH means AS (
  SELECT style, name, AVG(CAST(overall AS DOUBLE)) AS avg_overall, COUNT(overall) AS review_count
  FROM beer_reviews WHERE NOT isnan(overall) GROUP BY style, name
  HAVING COUNT(overall) >= 10
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY style ORDER BY avg_overall DESC, review_count DESC, name ASC) AS rank
  FROM means
)
SELECT style, CAST(rank AS INTEGER) AS rank, name, avg_overall, review_count FROM ranked WHERE rank <= 10
"""

REVIEW_TIME_UNITS_SQL = """
SELECT name, beer_id, brewer_id, review_time,
       CAST(floor(review_time / 1000) AS BIGINT) AS review_seconds,
       CAST(DATE '1970-01-01' + CAST(floor(floor(review_time / 1000) / 86400) AS INTEGER) AS DATE) AS review_date
FROM beer_reviews WHERE review_time >= 100000000000
"""
