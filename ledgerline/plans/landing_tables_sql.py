"""Reference SQL (DuckDB dialect) for the line-level landing jobs.

Views are named after the landing inventory tables.
"""

# Every line of every delivered file, 1-based, trailing CR removed.
FILE_LINES_SQL = """
SELECT f.*, i AS line_no,
  regexp_replace(string_split(f.body, chr(10))[i], '\\r$', '') AS line
FROM {table} f, range(1, len(string_split(f.body, chr(10))) + 1) r(i)
"""


def file_lines(table: str) -> str:
    return FILE_LINES_SQL.replace("{table}", table)


CSV_SHORT_ROW_QUARANTINE_SQL = f"""
WITH lines AS ({file_lines('csv_landing')}),
counted AS (
  SELECT folder, file_name, line_no, line,
    len(string_split(line, delimiter)) AS fields
  FROM lines WHERE line <> ''
),
headers AS (SELECT folder, file_name, fields AS header_fields FROM counted WHERE line_no = 1)
SELECT c.folder, c.file_name, CAST(c.line_no AS INTEGER) AS line_no, CAST(c.fields AS INTEGER) AS fields, c.line
FROM counted c JOIN headers h USING (folder, file_name)
WHERE c.line_no > 1 AND c.fields < h.header_fields
"""

JSON_CORRUPT_LINE_QUARANTINE_SQL = f"""
WITH lines AS ({file_lines('json_landing')})
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, line
FROM lines
WHERE folder = 'landing/json/lines' AND line <> ''
  AND NOT coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false)
"""
