r"""DuckDB SQL for the queries over line tables, each computing what the query of
the same name computes.  Tests run these on DuckDB over the same tables and
compare the results with the Spark queries.

Every statement starts from the same steps: a file's first line is the row with
its smallest ``line_no``; it and empty lines are dropped; each other line is split
on '|' and checked field by field; ``reason`` names the first fault, worded as
the Spark code words it.
"""

_INTEGER = "'-?[0-9]+'"
_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

# Record fields in line order: (column, SQL type, kind of check).
_FIELDS = [
    ("name", "VARCHAR", "text"),
    ("beer_id", "INTEGER", "int"),
    ("brewer_id", "INTEGER", "int"),
    ("abv", "FLOAT", "float"),
    ("style", "VARCHAR", "text"),
    ("appearance", "FLOAT", "float"),
    ("aroma", "FLOAT", "float"),
    ("palate", "FLOAT", "float"),
    ("taste", "FLOAT", "float"),
    ("overall", "FLOAT", "float"),
    ("review_time", "BIGINT", "bigint"),
]


def _value(x: str, sql_type: str, kind: str) -> str:
    """SQL for field text ``x`` parsed to its type; NULL when it does not parse."""
    if kind == "text":
        return x
    if kind in ("int", "bigint"):
        return f"CASE WHEN regexp_full_match({x}, {_INTEGER}) THEN TRY_CAST({x} AS {sql_type}) END"
    return (
        f"CASE WHEN regexp_full_match({x}, '[+-]?NaN') THEN CAST('NaN' AS FLOAT) "
        f"WHEN regexp_full_match({x}, '\\+?Infinity') THEN CAST('Infinity' AS FLOAT) "
        f"WHEN {x} = '-Infinity' THEN CAST('-Infinity' AS FLOAT) "
        f"WHEN regexp_full_match({x}, {_DECIMAL}) THEN TRY_CAST({x} AS FLOAT) END"
    )


def _fault(i: int, column: str, sql_type: str, kind: str) -> str:
    x = f"f[{i + 1}]"
    what = {"int": "32-bit integer", "bigint": "64-bit integer", "float": "decimal number"}[kind]
    label = f"{column} (field {i + 1}) is not a {what}: "
    return f"WHEN ({_value(x, sql_type, kind)}) IS NULL THEN '{label}''' || {x} || ''''"


def _checked(table: str, strip_cr: bool = False) -> str:
    line = "CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END" if strip_cr else "line"
    faults = "\n      ".join(_fault(i, c, t, k) for i, (c, t, k) in enumerate(_FIELDS) if k != "text")
    values = ",\n    ".join(f"{_value(f'f[{i + 1}]', t, k)} AS {c}" for i, (c, t, k) in enumerate(_FIELDS))
    return f"""
WITH source AS (
  SELECT file_name, line_no, {line} AS line FROM {table}
),
firsts AS (
  SELECT file_name, MIN(line_no) AS first_no FROM source GROUP BY file_name
),
data AS (
  SELECT s.file_name, s.line_no, s.line, string_split(s.line, '|') AS f
  FROM source s JOIN firsts ON s.file_name = firsts.file_name
  WHERE s.line_no <> firsts.first_no AND s.line <> ''
),
checked AS (
  SELECT file_name, line_no, line,
    CASE WHEN len(f) <> 11 THEN 'expected 11 fields, found ' || len(f)
      {faults}
    END AS reason,
    {values}
  FROM data
)
"""


_COLUMNS = ", ".join(c for c, _, _ in _FIELDS)

BAD_LINE_REPORT_SQL = _checked("upload_lines") + """
SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""

FILE_VALIDATION_REPORT_SQL = _checked("upload_lines") + """
SELECT files.file_name,
       CAST(COALESCE(c.data_lines, 0) AS BIGINT) AS data_lines,
       CAST(COALESCE(c.bad_lines, 0) AS BIGINT) AS bad_lines,
       COALESCE(c.bad_lines, 0) = 0 AS accepted
FROM (SELECT DISTINCT file_name FROM upload_lines) files
LEFT JOIN (SELECT file_name, COUNT(*) AS data_lines, COUNT(reason) AS bad_lines
           FROM checked GROUP BY file_name) c
  ON files.file_name = c.file_name
"""

UPLOAD_AVERAGE_WITH_COUNT_SQL = _checked("upload_lines") + """
SELECT name, AVG(overall) AS avg_overall, COUNT(*) AS review_count
FROM checked WHERE reason IS NULL GROUP BY name
"""

INGEST_UPLOADS_WITH_QUARANTINE_SQL = _checked("upload_lines") + f"""
SELECT file_name, line_no, {_COLUMNS} FROM checked WHERE reason IS NULL
"""

INGEST_UPLOADS_CRLF_AWARE_SQL = _checked("upload_lines", strip_cr=True) + f"""
SELECT file_name, line_no, {_COLUMNS} FROM checked WHERE reason IS NULL
"""

SCAN_REVIEWS_LENIENT_SQL = _checked("upload_lines") + f"""
SELECT {_COLUMNS} FROM checked
"""

SCAN_REVIEWS_SQL = _checked("review_lines") + f"""
SELECT {_COLUMNS} FROM checked
"""

SCAN_POSITIONAL_SQL = _checked("review_lines") + """
SELECT """ + ", ".join(f"{c} AS f{i}" for i, (c, _, _) in enumerate(_FIELDS)) + """ FROM checked
"""

REVIEW_LINES_AVERAGE_SQL = _checked("review_lines") + """
SELECT name, AVG(overall) AS avg_overall, COUNT(*) AS review_count FROM checked GROUP BY name
"""

REVIEW_LINES_TOTALS_SQL = _checked("review_lines") + """
SELECT name, SUM(CAST(overall AS DOUBLE)) AS sum_overall, COUNT(*) AS review_count,
       SUM(CAST(overall AS DOUBLE)) / COUNT(*) AS avg_overall
FROM checked GROUP BY name
"""

PARTNER_UPLOAD_QUALITY_SQL = _checked("upload_lines") + """
, verdicts AS (
  SELECT files.file_name,
         COALESCE(c.data_lines, 0) AS data_lines,
         COALESCE(c.bad_lines, 0) AS bad_lines
  FROM (SELECT DISTINCT file_name FROM upload_lines) files
  LEFT JOIN (SELECT file_name, COUNT(*) AS data_lines, COUNT(reason) AS bad_lines
             FROM checked GROUP BY file_name) c
    ON files.file_name = c.file_name
)
SELECT split_part(file_name, '/', 2) AS partner,
       COUNT(*) AS files,
       CAST(SUM(data_lines) AS BIGINT) AS data_lines,
       CAST(SUM(bad_lines) AS BIGINT) AS bad_lines,
       COUNT(*) FILTER (WHERE bad_lines = 0) AS accepted_files
FROM verdicts GROUP BY 1
"""

REEXPORTED_FILES_SQL = """
WITH firsts AS (
  SELECT file_name, MIN(line_no) AS first_no FROM review_lines GROUP BY file_name
),
data AS (
  SELECT r.file_name, r.line, r.arrived_at
  FROM review_lines r JOIN firsts ON r.file_name = firsts.file_name
  WHERE r.line_no <> firsts.first_no AND r.line <> ''
),
files AS (
  SELECT file_name, COUNT(*) AS data_lines, MIN(arrived_at) AS arrived_at,
         string_agg(line, chr(10) ORDER BY line) AS content
  FROM data GROUP BY file_name
),
ranked AS (
  SELECT *, FIRST_VALUE(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS earlier_file_name,
         FIRST_VALUE(arrived_at) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS earlier_arrived_at
  FROM files
)
SELECT file_name, earlier_file_name, data_lines, arrived_at, earlier_arrived_at
FROM ranked WHERE file_name <> earlier_file_name
"""

REUPLOADED_FILES_SQL = REEXPORTED_FILES_SQL.replace("review_lines", "upload_lines")
