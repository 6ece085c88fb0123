"""Reference SQL for the lineage reports, written for DuckDB over views named after the input tables.

Tree questions are answered with recursive CTEs over parent links (the Spark jobs use running
window values), so the two sides compute each answer differently.
"""

from lineweave.operators.lineage_sql import _DEDUP, _ENTITIES, _LINKED, _VALIDATION, _with

_TREE = """
ancestry AS (
  SELECT flow_id, node_id, parent_id AS ancestor_id, 1 AS distance FROM pruned WHERE parent_id IS NOT NULL
  UNION ALL
  SELECT a.flow_id, a.node_id, p.parent_id, a.distance + 1
  FROM ancestry a JOIN pruned p ON p.flow_id = a.flow_id AND p.node_id = a.ancestor_id
  WHERE p.parent_id IS NOT NULL),
paths AS (
  SELECT flow_id, node_id, label AS path, 1 AS n_steps FROM pruned WHERE parent_id IS NULL
  UNION ALL
  SELECT c.flow_id, c.node_id, p.path || '/' || c.label, p.n_steps + 1
  FROM pruned c JOIN paths p ON c.flow_id = p.flow_id AND c.parent_id = p.node_id),
leaves AS (
  SELECT p.flow_id, p.node_id,
         NOT EXISTS (SELECT 1 FROM pruned c WHERE c.flow_id = p.flow_id AND c.parent_id = p.node_id) AS is_leaf
  FROM pruned p)"""

_BASE = _with(_DEDUP, _VALIDATION, _LINKED, _TREE)
_FULL = _with(_DEDUP, _VALIDATION, _LINKED, _ENTITIES)

DOMAIN_FLOW_COUNTS_SQL = _BASE + """
SELECT d.domain, count(DISTINCT d.flow_id) AS n_flows, count(*) AS n_rows,
       count(DISTINCT CASE WHEN v.status = 'ok' THEN d.flow_id END) AS n_valid_flows,
       count(s.node_id) AS n_surviving_nodes
FROM dedup d JOIN validation v USING (flow_id)
LEFT JOIN pruned s ON v.status = 'ok' AND s.flow_id = d.flow_id AND s.node_id = d.node_id
GROUP BY d.domain"""

FLOW_SHAPE_GROUPS_SQL = _BASE + """,
shapes AS (
  SELECT flow_id, string_agg(CAST(depth AS VARCHAR) || ':' || op, ' ' ORDER BY node_id) AS shape,
         max(domain) AS domain
  FROM valid GROUP BY flow_id)
SELECT shape, count(*) AS n_flows, count(DISTINCT domain) AS n_domains, min(flow_id) AS first_flow_id
FROM shapes GROUP BY shape"""

FLOW_SHAPE_STATS_SQL = _BASE + """,
fanout AS (
  SELECT flow_id, max(n) AS max_fanout FROM (
    SELECT flow_id, parent_id, count(*) AS n FROM linked WHERE parent_id IS NOT NULL GROUP BY flow_id, parent_id)
  GROUP BY flow_id),
kept AS (SELECT flow_id, count(*) AS n FROM pruned GROUP BY flow_id),
per_flow AS (
  SELECT l.flow_id, count(*) AS n_nodes, max(l.depth) AS max_depth,
         count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM linked c WHERE c.flow_id = l.flow_id AND c.parent_id = l.node_id)) AS n_leaves
  FROM linked l GROUP BY l.flow_id)
SELECT p.flow_id, CAST(p.n_nodes AS INTEGER) AS n_nodes, CAST(p.max_depth AS INTEGER) AS max_depth,
       CAST(p.n_leaves AS INTEGER) AS n_leaves, CAST(coalesce(f.max_fanout, 0) AS INTEGER) AS max_fanout,
       CAST(coalesce(k.n, 0) AS INTEGER) AS n_surviving
FROM per_flow p LEFT JOIN fanout f USING (flow_id) LEFT JOIN kept k USING (flow_id)"""

OP_KIND_COVERAGE_SQL = _BASE + """,
per_flow AS (
  SELECT l.flow_id, max(l.domain) AS domain, count(*) AS n_nodes, count(s.node_id) AS n_surviving
  FROM labelled l LEFT JOIN pruned s USING (flow_id, node_id) GROUP BY l.flow_id)
SELECT domain, count(*) AS n_flows, count(*) FILTER (WHERE n_surviving = 0) AS n_empty_flows,
       CAST(sum(n_nodes) AS BIGINT) AS n_nodes, CAST(sum(n_surviving) AS BIGINT) AS n_surviving,
       sum(n_surviving) / sum(n_nodes) AS coverage
FROM per_flow GROUP BY domain"""

PRUNED_NODE_SUMMARY_SQL = _BASE + """
SELECT l.op, count(*) AS n_removed, count(DISTINCT l.flow_id) AS n_flows
FROM labelled l ANTI JOIN pruned s USING (flow_id, node_id)
GROUP BY l.op"""

FILTER_CONDITION_USAGE_SQL = _BASE + """
SELECT condition, count(*) AS n_nodes, count(DISTINCT flow_id) AS n_flows, count(DISTINCT domain) AS n_domains
FROM pruned WHERE op = 'Filter' GROUP BY condition"""

FLOWS_READING_COLUMN_SQL = _BASE + """
SELECT flow_id, max(domain) AS domain, CAST(count(*) AS INTEGER) AS n_nodes
FROM pruned WHERE op = 'LogicalRelation' AND list_contains("columns", 'manufacturer')
GROUP BY flow_id"""

TOP_DOMAINS_BY_PROCESSES_SQL = _BASE + """
SELECT CAST(row_number() OVER (ORDER BY n_processes DESC, domain ASC NULLS LAST) AS INTEGER) AS rank,
       domain, n_processes, n_flows
FROM (SELECT domain, count(*) AS n_processes, count(DISTINCT flow_id) AS n_flows FROM pruned GROUP BY domain)
QUALIFY rank <= 10"""

NAME_COLLISIONS_WITHIN_FLOW_SQL = _BASE + """
SELECT flow_id, qualified_name, CAST(count(*) AS INTEGER) AS n_nodes, list_sort(list(node_id)) AS node_ids
FROM qualified GROUP BY flow_id, qualified_name HAVING count(*) >= 2"""

DOMAIN_COLLISIONS_ACROSS_FLOWS_SQL = _BASE + """,
per_name AS (
  SELECT domain, qualified_name, count(DISTINCT flow_id) AS n FROM qualified GROUP BY domain, qualified_name),
names AS (
  SELECT domain, count(qualified_name) AS n_process_names,
         count(*) FILTER (WHERE qualified_name IS NOT NULL AND n >= 2) AS n_shared_names
  FROM per_name GROUP BY domain),
flows AS (
  SELECT domain, count(DISTINCT flow_id) AS n_flows FROM qualified GROUP BY domain
  HAVING count(DISTINCT flow_id) >= 2)
SELECT f.domain, f.n_flows, n.n_process_names, n.n_shared_names
FROM flows f JOIN names n ON f.domain IS NOT DISTINCT FROM n.domain"""

NODE_ANCESTORS_SQL = _BASE + """
SELECT flow_id, node_id, ancestor_id, CAST(distance AS INTEGER) AS distance FROM ancestry"""

NODE_PATHS_SQL = _BASE + """
SELECT flow_id, node_id, path, CAST(n_steps AS INTEGER) AS n_steps FROM paths"""

SUBTREE_SIZES_SQL = _BASE + """
SELECT l.flow_id, l.node_id, CAST(1 + count(a.node_id) AS INTEGER) AS subtree_size,
       CAST((CASE WHEN l.is_leaf THEN 1 ELSE 0 END) + count(a.node_id) FILTER (WHERE d.is_leaf) AS INTEGER)
         AS n_sources
FROM leaves l
LEFT JOIN ancestry a ON a.flow_id = l.flow_id AND a.ancestor_id = l.node_id
LEFT JOIN leaves d ON d.flow_id = a.flow_id AND d.node_id = a.node_id
GROUP BY l.flow_id, l.node_id, l.is_leaf"""

APPROX_COLUMN_HEAVY_HITTERS_SQL = _BASE + """,
entries AS (SELECT unnest("columns") AS entry FROM pruned WHERE op = 'Project'),
total AS (SELECT count(*) AS t FROM entries)
SELECT entry, count(*) AS est_count, count(*) / max(t) AS share
FROM entries, total GROUP BY entry HAVING count(*) >= 0.01 * max(t)"""

FLOW_INVARIANTS_CHECK_SQL = _FULL + """,
counts AS (
  SELECT q.flow_id, count(*) AS n_nodes FROM qualified q GROUP BY q.flow_id),
per_flow AS (
  SELECT c.flow_id, c.n_nodes,
         (SELECT count(*) FROM processes p WHERE p.flow_id = c.flow_id) AS n_processes,
         (SELECT count(*) FROM boundaries b WHERE b.flow_id = c.flow_id)
           + (SELECT count(*) FROM edges e WHERE e.flow_id = c.flow_id) AS n_datasets,
         (SELECT count(*) FROM relationships r WHERE r.flow_id = c.flow_id) AS n_relationships
  FROM counts c)
SELECT flow_id, CAST(n_nodes AS INTEGER) AS n_nodes, CAST(n_processes AS INTEGER) AS n_processes,
       CAST(n_datasets AS INTEGER) AS n_datasets, CAST(n_relationships AS INTEGER) AS n_relationships,
       CAST(n_processes + n_datasets + 1 + n_relationships AS INTEGER) AS n_requests,
       n_processes = n_nodes AND n_datasets = n_nodes + 1 AND n_relationships = n_nodes - 1 AS ok
FROM per_flow"""
