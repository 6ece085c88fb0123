"""Reference SQL for the car listing jobs, written for DuckDB over views named after the input tables.

Lines come from splitting each file body at line feeds; fields follow the CSV quoting rules
(a quoted field may hold commas, a doubled quote stands for one quote).
"""

STAMP_SQL = "TIMESTAMP '2024-09-12 13:00:46.880141'"

_LINES = r"""
WITH split AS (
  SELECT file_id, string_split(body, chr(10)) AS parts FROM car_files),
numbered AS (
  SELECT file_id, parts, unnest(generate_series(1, len(parts))) AS i FROM split),
lines AS (
  SELECT file_id, CAST(i AS INTEGER) AS line_no, regexp_replace(parts[i], chr(13) || '$', '') AS line
  FROM numbered),
fielded AS (
  SELECT file_id, line_no, line,
         CAST(length(regexp_replace(line, '"(?:[^"]|"")*"', '', 'g'))
              - length(replace(regexp_replace(line, '"(?:[^"]|"")*"', '', 'g'), ',', '')) + 1 AS INTEGER) AS n_fields,
         regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*)', 1) AS f1,
         regexp_extract(line, '^(?:"(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*)', 1) AS f2
  FROM lines WHERE line_no > 1 AND line <> ''),
listings AS (
  SELECT file_id,
         nullif(CASE WHEN len(f1) >= 2 AND starts_with(f1, '"') AND ends_with(f1, '"')
                     THEN replace(f1[2:-2], '""', '"') ELSE f1 END, '') AS model,
         CASE WHEN n_fields >= 2 THEN
           nullif(CASE WHEN len(f2) >= 2 AND starts_with(f2, '"') AND ends_with(f2, '"')
                       THEN replace(f2[2:-2], '""', '"') ELSE f2 END, '') END AS manufacturer
  FROM fielded)
"""

CSV_SCAN_SQL = _LINES + "SELECT file_id, model, manufacturer FROM listings"

CSV_QUARANTINE_SQL = _LINES + """SELECT file_id, line_no, line, n_fields FROM fielded WHERE n_fields <> 2"""

LOCAL_RELATION_SQL = "SELECT model, manufacturer FROM local_cars"

RENAME_COLUMNS_SQL = "SELECT model AS car_model, manufacturer AS car_maker FROM local_cars"

FILTER_NOT_EQUAL_SQL = _LINES + "SELECT file_id, model, manufacturer FROM listings WHERE manufacturer <> 'Audi'"

SELECT_COLUMNS_SQL = _LINES + "SELECT manufacturer, model FROM listings"

STAMP_PROCESSED_TIME_SQL = f"SELECT model, manufacturer, {STAMP_SQL} AS processedDDTM FROM local_cars"

UNION_ALL_SQL = _LINES + """SELECT model, manufacturer FROM listings
UNION ALL SELECT model, manufacturer FROM local_cars"""

UNION_BY_NAME_SQL = UNION_ALL_SQL

MERGE_FILTER_STAMP_SQL = f"""SELECT model, manufacturer, {STAMP_SQL} AS processedDDTM FROM (
  SELECT p_name AS model, p_brand AS manufacturer FROM part
  UNION ALL SELECT model, manufacturer FROM local_cars)
WHERE manufacturer <> 'Brand#1'"""

CAR_MERGE_EXPORT_SQL = _LINES + f"""SELECT model, manufacturer, {STAMP_SQL} AS processedDDTM FROM (
  SELECT model, manufacturer FROM listings
  UNION ALL SELECT model, manufacturer FROM local_cars)
WHERE manufacturer <> 'Audi'"""

CAR_FILE_STREAM_INGEST_SQL = CSV_SCAN_SQL
