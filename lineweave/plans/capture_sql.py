"""Reference SQL for the plan capture jobs, written for DuckDB over views named after the input tables."""

FIRST_COPIES = """first_copies AS (
  SELECT * FROM plans QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY received_at) = 1)"""

SECTIONS = FIRST_COPIES + r""",
split AS (
  SELECT *, string_split(plan_text, chr(10)) AS lines,
         list_position(string_split(plan_text, chr(10)), '== Analyzed Logical Plan ==') AS header_at
  FROM first_copies
  WHERE plan_text IS NOT NULL AND NOT regexp_full_match(plan_text, '[ \t\n\r\f\v]*')),
after_header AS (
  SELECT *, CASE WHEN header_at > 0 THEN lines[header_at + 2:] END AS after FROM split),
sections AS (
  SELECT *,
         CASE WHEN header_at > 0 THEN lines[header_at + 1] END AS schema_line,
         CASE WHEN header_at > 0 THEN
                CASE WHEN list_position(list_transform(after, lambda x: x = '' OR starts_with(x, '== ')), true) IS NULL
                     THEN after
                     ELSE after[1:list_position(list_transform(after, lambda x: x = '' OR starts_with(x, '== ')), true) - 1]
                END
              ELSE string_split(regexp_replace(plan_text, '[\r\n]+$', ''), chr(10)) END AS analyzed
  FROM after_header),
classified AS (
  SELECT *,
         CASE WHEN list_bool_or(list_transform(analyzed, lambda x:
                     length(x) - length(replace(x, '(', '')) <> length(x) - length(replace(x, ')', ''))
                     OR length(x) - length(replace(x, '[', '')) <> length(x) - length(replace(x, ']', ''))))
              THEN 'malformed'
              WHEN list_bool_or(list_transform(analyzed, lambda x: regexp_matches(x, '\.\.\. \d+ more fields')))
              THEN 'truncated'
              ELSE 'ok' END AS status
  FROM sections)"""

PLAN_DEDUP_SQL = "WITH " + FIRST_COPIES + "\nSELECT flow_id, domain, app_name, captured_at, received_at, plan_text FROM first_copies"

PLAN_SECTION_EXTRACT_SQL = "WITH " + SECTIONS + """
SELECT flow_id, schema_line, array_to_string(analyzed, chr(10)) AS analyzed_text FROM sections"""

PLAN_SCAN_STATUS_SQL = "WITH " + SECTIONS + """
SELECT flow_id, status, CAST(len(analyzed) AS INTEGER) AS n_lines FROM classified
UNION ALL
SELECT flow_id, 'empty', NULL FROM first_copies
WHERE plan_text IS NULL OR regexp_full_match(plan_text, '[ \t\n\r\f\v]*')"""

DAILY_DOMAIN_ACTIVITY_SQL = "WITH " + FIRST_COPIES + """
SELECT domain, CAST(captured_at AS DATE) AS day, count(*) AS n_flows, count(DISTINCT app_name) AS n_apps,
       count(*) FILTER (WHERE received_at > captured_at + INTERVAL 1 HOUR) AS n_late
FROM first_copies GROUP BY domain, CAST(captured_at AS DATE)"""

CAPTURE_LAG_BY_DOMAIN_SQL = "WITH " + FIRST_COPIES + """,
lags AS (SELECT domain, CAST(floor(date_diff('microsecond', captured_at, received_at) / 1000000.0) AS BIGINT) AS lag
         FROM first_copies)
SELECT domain, count(*) AS n_flows, max(lag) AS max_lag_s, count(*) FILTER (WHERE lag > 3600) AS n_over_1h,
       count(*) FILTER (WHERE lag > 86400) AS n_over_1d
FROM lags GROUP BY domain"""

DUPLICATE_PLAN_GROUPS_SQL = "WITH " + SECTIONS + r""",
normal AS (
  SELECT flow_id, domain, app_name, regexp_replace(array_to_string(analyzed, chr(10)), '#\d+L?', '', 'g') AS form
  FROM classified WHERE status IN ('ok', 'truncated'))
SELECT min(flow_id) AS group_id, count(*) AS n_flows, count(DISTINCT domain) AS n_domains,
       count(DISTINCT app_name) AS n_apps
FROM normal GROUP BY form HAVING count(*) >= 2"""

STREAM_PLAN_DEDUP_SQL = PLAN_DEDUP_SQL

STREAM_DOMAIN_ACTIVITY_WINDOWS_SQL = "WITH " + FIRST_COPIES + """
SELECT domain, date_trunc('hour', captured_at) AS window_start, count(*) AS n_flows,
       count(DISTINCT app_name) AS n_apps
FROM first_copies
WHERE received_at <= date_trunc('hour', captured_at) + INTERVAL 3 HOUR
GROUP BY domain, date_trunc('hour', captured_at)"""
