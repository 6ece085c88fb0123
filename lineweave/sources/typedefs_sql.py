"""Reference SQL for the type-definition reports, written for DuckDB over views named after the input tables.

Documents are parsed with DuckDB's JSON functions; the Spark jobs use the VARIANT type.
"""

_DEFS = """
WITH RECURSIVE
docs AS (
  SELECT doc_id, doc FROM typedef_docs
  WHERE doc IS NOT NULL AND json_valid(doc) AND json_type(doc) = 'ARRAY'),
elements AS (
  SELECT doc_id, CAST(i AS INTEGER) AS ordinal, doc->(CAST(i AS INTEGER)) AS el
  FROM (SELECT doc_id, doc, unnest(range(CAST(json_array_length(doc) AS BIGINT))) AS i FROM docs)),
entity_defs AS (
  SELECT doc_id, ordinal, d->>'$.name' AS name, d
  FROM (SELECT doc_id, ordinal, unnest(CAST(el->'$.entityDefs' AS JSON[])) AS d FROM elements
        WHERE json_type(el) = 'OBJECT' AND json_type(el->'$.entityDefs') = 'ARRAY')),
relationship_defs AS (
  SELECT doc_id, ordinal, d->>'$.name' AS name, d
  FROM (SELECT doc_id, ordinal, unnest(CAST(el->'$.relationshipDefs' AS JSON[])) AS d FROM elements
        WHERE json_type(el) = 'OBJECT' AND json_type(el->'$.relationshipDefs') = 'ARRAY')),
named AS (
  SELECT doc_id, ordinal, name FROM entity_defs WHERE name IS NOT NULL
  UNION ALL SELECT doc_id, ordinal, name FROM relationship_defs WHERE name IS NOT NULL),
super_refs AS (
  SELECT doc_id, ordinal, name, unnest(CAST(d->'$.superTypes' AS VARCHAR[])) AS ref
  FROM entity_defs WHERE name IS NOT NULL AND json_type(d->'$.superTypes') = 'ARRAY'),
refs AS (
  SELECT doc_id, ordinal, name, ref FROM super_refs WHERE ref IS NOT NULL
  UNION ALL SELECT doc_id, ordinal, name, d->>'$.endDef1.type' FROM relationship_defs
    WHERE name IS NOT NULL AND d->>'$.endDef1.type' IS NOT NULL
  UNION ALL SELECT doc_id, ordinal, name, d->>'$.endDef2.type' FROM relationship_defs
    WHERE name IS NOT NULL AND d->>'$.endDef2.type' IS NOT NULL)"""

TYPEDEF_ATTRIBUTE_CATALOG_SQL = _DEFS + """,
attrs AS (
  SELECT doc_id, ordinal, name AS type_name, unnest(CAST(d->'$.attributeDefs' AS JSON[])) AS a
  FROM entity_defs WHERE json_type(d->'$.attributeDefs') = 'ARRAY')
SELECT doc_id, ordinal, type_name, a->>'$.name' AS attribute, a->>'$.typeName' AS attribute_type,
       TRY_CAST(a->>'$.isOptional' AS BOOLEAN) AS is_optional
FROM attrs"""

TYPEDEF_ORDER_CHECK_SQL = _DEFS + """,
defined AS (SELECT doc_id, name, min(ordinal) AS defined_at FROM named GROUP BY doc_id, name),
checked AS (
  SELECT r.doc_id, r.name, count(*) AS n_refs, bool_and(t.defined_at < r.ordinal) AS ok
  FROM refs r JOIN defined t ON t.doc_id = r.doc_id AND t.name = r.ref
  GROUP BY r.doc_id, r.name)
SELECT d.doc_id, d.name, CAST(d.defined_at AS INTEGER) AS defined_at,
       CAST(coalesce(c.n_refs, 0) AS INTEGER) AS n_refs, coalesce(c.ok, true) AS ok
FROM defined d LEFT JOIN checked c ON c.doc_id = d.doc_id AND c.name = d.name"""

TYPEDEF_SUPERTYPE_CLOSURE_SQL = _DEFS + """,
edges AS (SELECT DISTINCT doc_id, name AS type_name, ref AS ancestor FROM super_refs WHERE ref IS NOT NULL),
reach AS (
  SELECT doc_id, type_name, ancestor, 1 AS distance FROM edges
  UNION
  SELECT r.doc_id, r.type_name, e.ancestor, r.distance + 1
  FROM reach r JOIN edges e ON e.doc_id = r.doc_id AND e.type_name = r.ancestor
  WHERE r.distance < 64)
SELECT doc_id, type_name, ancestor, CAST(min(distance) AS INTEGER) AS distance
FROM reach GROUP BY doc_id, type_name, ancestor"""
