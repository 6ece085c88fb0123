"""Reference SQL for the event log jobs, written for DuckDB over a view named `event_logs`."""

CAPTURES = r"""events AS (
  SELECT *, json_extract_string(line, '$.Event') AS event, CAST(json_extract(line, '$.executionId') AS BIGINT) AS execution_id
  FROM event_logs
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND json_type(line, '$.Event') = 'VARCHAR' ELSE false END),
starts AS (
  SELECT * FROM events WHERE event LIKE '%SparkListenerSQLExecutionStart' AND execution_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY app_id, execution_id ORDER BY line_id) = 1),
ends AS (
  SELECT app_id, execution_id, bool_or(coalesce(json_extract_string(line, '$.errorMessage'), '') <> '') AS failed
  FROM events WHERE event LIKE '%SparkListenerSQLExecutionEnd' GROUP BY ALL),
names AS (
  SELECT app_id, json_extract_string(line, '$."App Name"') AS app_name
  FROM events WHERE event LIKE '%SparkListenerApplicationStart'
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY line_id) = 1),
captures AS (
  SELECT app_id, execution_id, app_name AS domain, app_name,
         make_timestamp(CAST(json_extract(line, '$.time') AS BIGINT) * 1000) AS captured_at, landed_at AS received_at,
         json_extract_string(line, '$.physicalPlanDescription') AS plan_text,
         CASE WHEN failed IS NULL THEN 'unfinished' WHEN failed THEN 'failed' ELSE 'succeeded' END AS status
  FROM starts LEFT JOIN ends USING (app_id, execution_id) LEFT JOIN names USING (app_id))"""

#: All columns but flow_id, which is a hash.
PLAN_CAPTURES = "WITH " + CAPTURES + "\nSELECT * FROM captures"

WRITES = CAPTURES + r""",
texts AS (
  SELECT *, CASE WHEN contains(plan_text, '== Analyzed Logical Plan ==')
                 THEN regexp_extract(plan_text, '== Analyzed Logical Plan ==\n[^\n]*\n((?:[^\n=][^\n]*\n?)*)', 1)
                 ELSE plan_text END AS analyzed
  FROM captures WHERE status = 'succeeded'),
writes AS (
  SELECT app_id, execution_id, captured_at, analyzed, string_split(analyzed, chr(10))[1] AS command,
         replace(regexp_extract(string_split(analyzed, chr(10))[1], '`[^ ]+`'), '`', '') AS target_table
  FROM texts WHERE starts_with(analyzed, 'InsertIntoHadoopFsRelationCommand')),
lineage AS (
  SELECT source_table, target_table, count(*) AS n_executions, min(captured_at) AS first_at, max(captured_at) AS last_at
  FROM (SELECT DISTINCT app_id, execution_id, captured_at, target_table,
               unnest(regexp_extract_all(analyzed, '\bRelation ([^\[\n]+)\[', 1)) AS source_table FROM writes)
  GROUP BY ALL)"""

TABLE_LINEAGE_SQL = "WITH " + WRITES + "\nSELECT * FROM lineage"

TABLE_IMPACT_SQL = "WITH RECURSIVE " + WRITES + """,
reach AS (
  SELECT source_table AS table_name, target_table AS affected_table, 1 AS distance FROM lineage
  UNION
  SELECT table_name, target_table, distance + 1 FROM reach JOIN lineage ON affected_table = source_table
  WHERE distance <= (SELECT count(DISTINCT target_table) FROM lineage) AND distance < 40)
SELECT table_name, affected_table, min(distance) AS distance FROM reach GROUP BY ALL"""

TABLE_SCHEMA_CHANGES_SQL = "WITH " + WRITES + r""",
listed AS (
  SELECT *, string_split(regexp_extract(command, '\[([^\[]*)\]$', 1), ', ') AS columns
  FROM writes WHERE NOT regexp_matches(command, '\.\.\. \d+ more fields\]$')),
pairs AS (
  SELECT *, lag(columns) OVER (PARTITION BY target_table ORDER BY captured_at, app_id, execution_id) AS before FROM listed),
changes AS (
  SELECT *, unnest(list_filter(columns, lambda c: NOT list_contains(before, c))) AS column_name, 'added' AS change
  FROM pairs WHERE before IS NOT NULL
  UNION ALL
  SELECT *, unnest(list_filter(before, lambda c: NOT list_contains(columns, c))), 'removed' FROM pairs WHERE before IS NOT NULL)
SELECT DISTINCT target_table, app_id, execution_id, column_name, change, captured_at AS changed_at FROM changes"""

STALLED_EXECUTIONS_SQL = r"""WITH events AS (
  SELECT *, json_extract_string(line, '$.Event') AS event, CAST(json_extract(line, '$.executionId') AS BIGINT) AS execution_id,
         make_timestamp(CAST(json_extract(line, '$.time') AS BIGINT) * 1000) AS event_at
  FROM event_logs
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND json_type(line, '$.Event') = 'VARCHAR' ELSE false END),
starts AS (
  SELECT app_id, execution_id, event_at AS started_at FROM events
  WHERE event LIKE '%SparkListenerSQLExecutionStart' AND execution_id IS NOT NULL AND event_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY app_id, execution_id ORDER BY line_id) = 1)
SELECT * FROM starts s
WHERE started_at + INTERVAL 2 MINUTE < (SELECT max(landed_at) FROM event_logs)
  AND NOT EXISTS (SELECT 1 FROM events e WHERE e.event LIKE '%SparkListenerSQLExecutionEnd' AND e.app_id = s.app_id
                    AND e.execution_id = s.execution_id AND e.event_at <= s.started_at + INTERVAL 2 MINUTE)"""
