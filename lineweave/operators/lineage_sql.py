"""Reference SQL for the lineage jobs, written for DuckDB over views named after the input tables.

Each constant states what one job returns, computed in a different way from the Spark code: a
correlated subquery finds parents and a recursive CTE walks the tree from the root, where the
Spark jobs use running window values. The tests compare both. The prefix is 'pico'.
"""

SUPPORTED_LIST = "('Project', 'Filter', 'Union', 'LogicalRelation', 'LocalRelation')"

_DEDUP = "dedup AS (SELECT DISTINCT * FROM plan_nodes)"

_VALIDATION = """
flow_facts AS (
  SELECT flow_id, max(domain) AS domain, count(DISTINCT node_id) AS n_nodes, count(*) AS n_rows,
         min(node_id) AS min_id, max(node_id) AS max_id
  FROM dedup GROUP BY flow_id),
steps AS (
  SELECT flow_id, depth, lag(depth) OVER (PARTITION BY flow_id ORDER BY node_id) AS prev FROM dedup),
bad AS (
  SELECT flow_id,
         bool_or(CASE WHEN prev IS NULL THEN depth <> 1 ELSE depth < 2 OR depth > prev + 1 END) AS bad
  FROM steps GROUP BY flow_id),
validation AS (
  SELECT f.flow_id, f.domain, CAST(f.n_nodes AS INTEGER) AS n_nodes,
         CASE WHEN f.n_rows > f.n_nodes THEN 'conflict'
              WHEN f.min_id <> 0 OR f.max_id <> f.n_nodes - 1 THEN 'gap'
              WHEN b.bad THEN 'bad_depth'
              WHEN f.domain IS NULL THEN 'no_domain'
              ELSE 'ok' END AS status
  FROM flow_facts f JOIN bad b USING (flow_id))"""

_LINKED = """
valid AS (
  SELECT d.* REPLACE (v.domain AS domain) FROM dedup d JOIN validation v USING (flow_id) WHERE v.status = 'ok'),
parents AS (
  SELECT c.flow_id, c.node_id,
         (SELECT max(p.node_id) FROM valid p
          WHERE p.flow_id = c.flow_id AND p.depth = c.depth - 1 AND p.node_id < c.node_id) AS parent_id
  FROM valid c),
linked AS (
  SELECT v.flow_id, v.domain, v.node_id, v.depth, v.op, v."columns", v.condition, v.by_name,
         v.allow_missing_col, p.parent_id,
         CAST(row_number() OVER (PARTITION BY v.flow_id, p.parent_id ORDER BY v.node_id) - 1 AS INTEGER)
           AS child_index
  FROM valid v JOIN parents p USING (flow_id, node_id)),
labelled AS (
  SELECT *, CAST(depth AS VARCHAR) || '_' || CAST(child_index AS VARCHAR) AS label FROM linked),
survivors AS (
  SELECT flow_id, node_id FROM labelled WHERE parent_id IS NULL AND op IN """ + SUPPORTED_LIST + """
  UNION ALL
  SELECT c.flow_id, c.node_id FROM labelled c JOIN survivors w ON c.flow_id = w.flow_id AND c.parent_id = w.node_id
  WHERE c.op IN """ + SUPPORTED_LIST + """),
pruned AS (
  SELECT l.* FROM labelled l JOIN survivors s USING (flow_id, node_id)),
qualified AS (
  SELECT *, 'pico_' || op || '_' || label || '@' || domain AS qualified_name FROM pruned)"""

_ENTITIES = """
with_parent AS (
  SELECT c.*, p.label AS parent_label, p.qualified_name AS parent_qualified_name
  FROM qualified c LEFT JOIN qualified p ON c.flow_id = p.flow_id AND c.parent_id = p.node_id),
edges AS (
  SELECT flow_id, domain, node_id AS child_id, parent_id, 'pico_spark_data_type' AS type_name,
         'pico_spark_data_' || parent_label || '-' || label || '@' || domain AS qualified_name,
         'pico_spark_data_' || parent_label || '-' || label || '@' || domain AS name
  FROM with_parent WHERE parent_id IS NOT NULL),
child_inputs AS (
  SELECT e.flow_id, e.parent_id AS node_id, list(e.qualified_name ORDER BY c.child_index) AS inputs
  FROM edges e JOIN qualified c ON e.flow_id = c.flow_id AND e.child_id = c.node_id
  GROUP BY e.flow_id, e.parent_id),
processes AS (
  SELECT q.flow_id, q.domain, q.node_id, q.op,
         CASE q.op WHEN 'Project' THEN 'pico_spark_project_type' WHEN 'Filter' THEN 'pico_spark_filter_type'
                   WHEN 'Union' THEN 'pico_spark_union_type'
                   WHEN 'LocalRelation' THEN 'pico_spark_LocalRelation_type'
                   ELSE 'pico_spark_LogicalRelation_type' END AS type_name,
         q.qualified_name,
         CASE q.op WHEN 'Project' THEN 'pico_project_' || q.label WHEN 'Filter' THEN 'pico_filter_' || q.label
                   WHEN 'Union' THEN 'pico_union_' || q.label
                   WHEN 'LocalRelation' THEN 'pico_local_relation_' || q.label || '@' || q.domain
                   ELSE 'pico_logicalRelation_' || q.label || '@' || q.domain END AS name,
         q."columns", q.condition, q.allow_missing_col AS is_all, q.by_name,
         coalesce(ci.inputs, ['pico_spark_data_input@' || q.domain]) AS inputs,
         [CASE WHEN q.parent_id IS NULL THEN 'pico_spark_data_output@' || q.domain
               ELSE 'pico_spark_data_' || q.parent_label || '-' || q.label || '@' || q.domain END] AS outputs
  FROM with_parent q LEFT JOIN child_inputs ci USING (flow_id, node_id)),
boundaries AS (
  SELECT flow_id, domain, r.role, 'pico_spark_data_type' AS type_name,
         'pico_spark_data_' || r.role || '@' || domain AS qualified_name,
         'pico_spark_data_' || r.role || '@' || domain AS name
  FROM qualified, (VALUES ('output'), ('input')) r(role) WHERE parent_id IS NULL),
flows AS (
  SELECT flow_id, max(CASE WHEN parent_id IS NULL THEN domain END) AS domain,
         list(qualified_name ORDER BY node_id) AS members
  FROM qualified GROUP BY flow_id),
relationships AS (
  SELECT flow_id, parent_id, node_id AS child_id, 'pico_x_pico' AS type_name,
         parent_qualified_name AS end1, qualified_name AS end2
  FROM with_parent WHERE parent_id IS NOT NULL)"""


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(p.strip() for p in parts) + "\n"


_BASE = _with(_DEDUP, _VALIDATION, _LINKED)
_FULL = _with(_DEDUP, _VALIDATION, _LINKED, _ENTITIES)

PLAN_NODE_DEDUP_SQL = "SELECT DISTINCT * FROM plan_nodes"

PLAN_NODE_VALIDATION_SQL = _with(_DEDUP, _VALIDATION) + "SELECT flow_id, domain, n_nodes, status FROM validation"

LINK_NODES_SQL = _BASE + """SELECT flow_id, domain, node_id, depth, op, "columns", condition, by_name,
  allow_missing_col, parent_id, child_index FROM linked"""

LABEL_NODES_SQL = _BASE + """SELECT flow_id, domain, node_id, depth, op, "columns", condition, by_name,
  allow_missing_col, parent_id, child_index, label FROM labelled"""

PRUNE_UNSUPPORTED_SQL = _BASE + """SELECT flow_id, domain, node_id, depth, op, "columns", condition, by_name,
  allow_missing_col, parent_id, child_index, label FROM pruned"""

QUALIFY_NODES_SQL = _BASE + """SELECT flow_id, domain, node_id, depth, op, "columns", condition, by_name,
  allow_missing_col, parent_id, child_index, label, qualified_name FROM qualified"""

UNIQUE_LABELS_SQL = _BASE + """SELECT flow_id, domain, node_id, depth, op, "columns", condition, by_name,
  allow_missing_col, parent_id, child_index, CAST(depth AS VARCHAR) || '_' || CAST(node_id AS VARCHAR) AS label,
  'pico_' || op || '_' || CAST(depth AS VARCHAR) || '_' || CAST(node_id AS VARCHAR) || '@' || domain AS qualified_name
  FROM pruned"""

UNSUPPORTED_ROOT_FLOWS_SQL = _BASE + """SELECT v.flow_id, f.domain, v.op AS root_op
  FROM valid v JOIN validation f USING (flow_id)
  WHERE v.node_id = 0 AND v.op NOT IN """ + SUPPORTED_LIST


def _processes_of(op: str, details: str) -> str:
    return _FULL + f"""SELECT flow_id, node_id, type_name, qualified_name, name, {details}
  FROM processes WHERE op = '{op}'"""


PROJECT_PROCESSES_SQL = _processes_of("Project", '"columns"')
FILTER_PROCESSES_SQL = _processes_of("Filter", "condition")
UNION_PROCESSES_SQL = _processes_of("Union", "is_all, by_name")
LOCAL_RELATION_PROCESSES_SQL = _processes_of("LocalRelation", '"columns"')
SOURCE_RELATION_PROCESSES_SQL = _processes_of("LogicalRelation", '"columns"')

PROCESS_INPUTS_SQL = _FULL + "SELECT flow_id, node_id, inputs FROM processes"
PROCESS_OUTPUTS_SQL = _FULL + "SELECT flow_id, node_id, outputs FROM processes"
EDGE_DATASETS_SQL = _FULL + "SELECT * FROM edges"
BOUNDARY_DATASETS_SQL = _FULL + "SELECT * FROM boundaries"
FLOW_ENTITIES_SQL = _FULL + """SELECT flow_id, domain, 'pico_spark_flow_type' AS type_name,
  'pico_spark_flow@' || domain AS qualified_name, 'pico_spark_flow@' || domain AS name, members,
  CAST(len(members) AS INTEGER) AS n_members FROM flows"""
PROCESS_RELATIONSHIPS_SQL = _FULL + "SELECT * FROM relationships"

# Request bodies. json_merge_patch drops null members the way Spark's to_json leaves out NULL
# fields; references inside arrays are cleaned of a null qualifiedName the same way.
_PAYLOADS = """
payloads AS (
  SELECT flow_id, domain, 'dataset' AS kind, CAST(NULL AS INTEGER) AS node_id, type_name, qualified_name,
         CASE role WHEN 'output' THEN 1 ELSE 2 END AS phase,
         json_merge_patch('{}', json_object('entity', json_object('typeName', type_name, 'attributes', json_object(
           'qualifiedName', qualified_name, 'name', name,
           'description', CASE role WHEN 'output' THEN 'Data written by the final operation of a Spark flow'
                                    ELSE 'Data read by the source operations of a Spark flow' END,
           'domain', domain)))) AS body
  FROM boundaries
  UNION ALL
  SELECT flow_id, domain, 'dataset', child_id, type_name, qualified_name, 3,
         json_merge_patch('{}', json_object('entity', json_object('typeName', type_name, 'attributes', json_object(
           'qualifiedName', qualified_name, 'name', name,
           'description', 'Intermediate data passed from one Spark operation to the next', 'domain', domain))))
  FROM edges
  UNION ALL
  SELECT flow_id, domain, 'process', node_id, type_name, qualified_name, 4,
         replace(json_merge_patch('{}', json_object('entity', json_object('typeName', type_name, 'attributes', json_object(
           'qualifiedName', qualified_name, 'name', name,
           'description', CASE op WHEN 'Project' THEN 'Spark projection: computes the listed output expressions'
                                  WHEN 'Filter' THEN 'Spark filter: keeps the rows that satisfy the condition'
                                  WHEN 'Union' THEN 'Spark union: concatenates the rows of its inputs'
                                  WHEN 'LocalRelation' THEN 'Spark in-memory relation with the listed columns'
                                  ELSE 'Spark data source scan with the listed columns' END,
           'columns', CASE WHEN op IN ('Project', 'LocalRelation', 'LogicalRelation') THEN "columns" END,
           'condition', CASE WHEN op = 'Filter' THEN condition END,
           'isAll', CASE WHEN op = 'Union' THEN is_all END,
           'byName', CASE WHEN op = 'Union' THEN by_name END,
           'inputs', list_transform(inputs, lambda n: json_object('typeName', 'pico_spark_data_type',
                                                                  'uniqueAttributes', json_object('qualifiedName', n))),
           'outputs', list_transform(outputs, lambda n: json_object('typeName', 'pico_spark_data_type',
                                                                    'uniqueAttributes', json_object('qualifiedName', n)))
         )))), '{"qualifiedName":null}', '{}')
  FROM processes
  UNION ALL
  SELECT flow_id, domain, 'flow', CAST(NULL AS INTEGER), 'pico_spark_flow_type', 'pico_spark_flow@' || domain, 5,
         replace(json_merge_patch('{}', json_object('entity', json_object('typeName', 'pico_spark_flow_type',
           'attributes', json_object(
             'qualifiedName', 'pico_spark_flow@' || domain, 'name', 'pico_spark_flow@' || domain,
             'description', 'Spark flow: every operation of one recorded query', 'domain', domain,
             'relatedPicoSparkEntities', list_transform(members, lambda n: json_object(
               'typeName', 'pico_spark_process_type', 'uniqueAttributes', json_object('qualifiedName', n))))))),
           '{"qualifiedName":null}', '{}')
  FROM flows
  UNION ALL
  SELECT r.flow_id, f.domain, 'relationship', r.child_id, r.type_name, CAST(NULL AS VARCHAR), 6,
         json_merge_patch('{}', json_object('typeName', r.type_name,
           'end1', json_object('typeName', 'pico_spark_process_type', 'uniqueAttributes', json_object('qualifiedName', r.end1)),
           'end2', json_object('typeName', 'pico_spark_process_type', 'uniqueAttributes', json_object('qualifiedName', r.end2))))
  FROM relationships r JOIN flows f USING (flow_id))"""

_REQUESTS_BASE = _with(_DEDUP, _VALIDATION, _LINKED, _ENTITIES, _PAYLOADS)

RENDER_PAYLOADS_SQL = _REQUESTS_BASE + """SELECT flow_id, kind, node_id, type_name, qualified_name,
  CAST(body AS VARCHAR) AS body FROM payloads"""

EXPORT_REQUESTS_SQL = _REQUESTS_BASE + """SELECT p.flow_id, f.domain,
  CAST(row_number() OVER (PARTITION BY p.flow_id ORDER BY p.phase, p.node_id) AS INTEGER) AS seq,
  CAST(p.phase AS INTEGER) AS phase, CASE WHEN p.phase = 6 THEN 'relationship' ELSE 'entity' END AS endpoint,
  p.type_name, p.qualified_name, CAST(p.body AS VARCHAR) AS body
FROM payloads p JOIN flows f USING (flow_id)"""

NODE_LINEAGE_EXPORT_SQL = EXPORT_REQUESTS_SQL

REQUEST_COUNTS_BY_PHASE_SQL = _REQUESTS_BASE + """SELECT CAST(phase AS INTEGER) AS phase,
  CASE WHEN phase = 6 THEN 'relationship' ELSE 'entity' END AS endpoint,
  count(*) AS n_requests, count(DISTINCT flow_id) AS n_flows
FROM payloads GROUP BY phase"""

STALE_CATALOG_ENTITIES_SQL = _REQUESTS_BASE + """,
times AS (SELECT flow_id, max(captured_at) AS flow_at FROM plan_nodes GROUP BY flow_id),
sent AS (
  SELECT f.domain, p.qualified_name, p.type_name, p.flow_id, t.flow_at,
         dense_rank() OVER (PARTITION BY f.domain ORDER BY t.flow_at DESC NULLS LAST, p.flow_id DESC) AS age
  FROM payloads p JOIN flows f USING (flow_id) JOIN times t USING (flow_id)
  WHERE p.phase <= 5)
SELECT domain, qualified_name, type_name, flow_id AS last_flow_id, flow_at AS last_captured_at
FROM sent QUALIFY row_number() OVER (PARTITION BY domain, qualified_name ORDER BY age) = 1 AND age > 1"""
