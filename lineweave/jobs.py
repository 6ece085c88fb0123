"""Ready-to-run jobs: each reads the input tables stored under `tables_dir` and returns its result.

Every job takes `(spark, tables_dir)`, where `tables_dir` holds one Parquet table per name
(`plan_nodes.parquet`, `plans.parquet`, `car_files.parquet`, ...). Parameters use the defaults
below; the operator modules take them as arguments for other values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave import DEFAULT_PREFIX
from lineweave.operators import column_lineage as CL
from lineweave.operators import entities as E
from lineweave.operators import exact_bodies as XB
from lineweave.operators import export as X
from lineweave.operators import graph as G
from lineweave.operators import history as H
from lineweave.operators import plan_changes as PC
from lineweave.operators import publish as PUB
from lineweave.operators import rebuild as R
from lineweave.operators import similarity as SIM
from lineweave.operators import stale as STALE
from lineweave.operators import stats as ST
from lineweave.operators import subplans as SUB
from lineweave.operators import table_lineage as TL
from lineweave.operators import tables as T
from lineweave.operators import unused_columns as UC
from lineweave.plans import capture as P
from lineweave.plans import export as PX
from lineweave.plans import live as LIVE
from lineweave.plans import scan as S
from lineweave.session import materialize_by_flow, new_run_dir, partitions_for, read_table, spread
from lineweave.sources import cars as C
from lineweave.sources import event_logs as EV
from lineweave.sources import typedefs as D
from lineweave.streaming import captures as SC
from lineweave.streaming import cars as SCARS
from lineweave.streaming import stalled as STALLED

PREFIX = DEFAULT_PREFIX
# The processing time stamped on car listings: fixed, so that reruns give equal results.
STAMP_AT = dt.datetime(2024, 9, 12, 13, 0, 46, 880141)
EXCLUDED_MANUFACTURER = "Audi"
EXCLUDED_BRAND = "Brand#1"
SEARCHED_COLUMN = "manufacturer"


# ---------------------------------------------------------------------------- car listings

def _car_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "car_files").select("file_id", "body"))


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.scan_car_files(_car_files(spark, tables_dir))


def _local(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.local_relation(read_table(spark, tables_dir, "local_cars"))


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings parsed from the landed CSV files: file_id, model, manufacturer."""
    return _listings(spark, tables_dir)


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV lines that do not hold exactly two fields."""
    return C.quarantine_car_lines(_car_files(spark, tables_dir))


def local_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The in-memory listings as an ordinary table."""
    return _local(spark, tables_dir)


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-memory listings with columns renamed by position to car_model, car_maker."""
    return T.rename_columns(_local(spark, tables_dir), ["car_model", "car_maker"])


def filter_not_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose manufacturer is present and not exactly 'Audi'."""
    return T.filter_not_equal(_listings(spark, tables_dir), "manufacturer", EXCLUDED_MANUFACTURER)


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings reduced to manufacturer, model."""
    return T.select_columns(_listings(spark, tables_dir), ["manufacturer", "model"])


def stamp_processed_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-memory listings with one processing timestamp appended."""
    return T.stamp_processed_time(_local(spark, tables_dir), STAMP_AT)


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV listings followed by the in-memory listings, by position."""
    return T.union_all(_listings(spark, tables_dir).select("model", "manufacturer"), _local(spark, tables_dir))


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV listings plus in-memory listings given as (manufacturer, model), matched by name."""
    local = read_table(spark, tables_dir, "local_cars").select("manufacturer", "model")
    return T.union_by_name(_listings(spark, tables_dir).select("model", "manufacturer"), local)


def merge_filter_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts as (model, manufacturer) plus in-memory listings, brand 'Brand#1' dropped, stamped."""
    parts = T.rename_columns(read_table(spark, tables_dir, "part").select("p_name", "p_brand"),
                             ["model", "manufacturer"])
    return T.merge_filter_stamp(parts, _local(spark, tables_dir), "manufacturer", EXCLUDED_BRAND,
                                ["model", "manufacturer"], STAMP_AT)


# ---------------------------------------------------------------------------- lineage structure

def _plan_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plan_nodes")


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.label_nodes(G.link_nodes(G.valid_nodes(_plan_nodes(spark, tables_dir))))


def _qualified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.lineage_nodes(_plan_nodes(spark, tables_dir), PREFIX)


def plan_node_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """plan_nodes without exact repeated rows."""
    return G.dedup_plan_nodes(_plan_nodes(spark, tables_dir))


def plan_node_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flow: domain, node count and tree status."""
    return G.validate_flows(G.dedup_plan_nodes(_plan_nodes(spark, tables_dir)))


def link_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid flows' nodes with parent_id and child_index."""
    return G.link_nodes(G.valid_nodes(_plan_nodes(spark, tables_dir))).select(*G.LINKED_COLUMNS)


def label_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked nodes with their depth_childindex label."""
    return _labelled(spark, tables_dir).select(*G.LABELLED_COLUMNS)


def prune_unsupported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled nodes that survive pruning of unsupported kinds and their subtrees."""
    return G.prune_unsupported(_labelled(spark, tables_dir)).select(*G.LABELLED_COLUMNS)


def qualify_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving nodes with their catalog qualified_name."""
    return _qualified(spark, tables_dir).select(*G.QUALIFIED_COLUMNS)


def unique_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving nodes labelled depth_nodeid, so names are unique within a flow."""
    return G.unique_labels(G.prune_unsupported(_labelled(spark, tables_dir)), PREFIX).select(*G.QUALIFIED_COLUMNS)


def unsupported_root_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid flows whose root kind is unsupported."""
    return G.unsupported_root_flows(_plan_nodes(spark, tables_dir))


# ---------------------------------------------------------------------------- lineage entities

def _processes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.process_rows(_qualified(spark, tables_dir), PREFIX)


def project_processes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog process per surviving projection node."""
    return E.processes_of_kind(_processes(spark, tables_dir), "Project")


def filter_processes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog process per surviving filter node."""
    return E.processes_of_kind(_processes(spark, tables_dir), "Filter")


def union_processes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog process per surviving union node, with its two flags."""
    return E.processes_of_kind(_processes(spark, tables_dir), "Union")


def local_relation_processes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog process per surviving in-memory source node."""
    return E.processes_of_kind(_processes(spark, tables_dir), "LocalRelation")


def source_relation_processes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog process per surviving data-source scan node."""
    return E.processes_of_kind(_processes(spark, tables_dir), "LogicalRelation")


def process_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The datasets each surviving node reads."""
    return E.process_inputs(_processes(spark, tables_dir))


def process_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one dataset each surviving node writes."""
    return E.process_outputs(_processes(spark, tables_dir))


def edge_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One intermediate dataset per parent-child edge of surviving nodes."""
    return E.edge_datasets(_qualified(spark, tables_dir), PREFIX)


def boundary_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output and input dataset of each flow with survivors."""
    return E.boundary_datasets(_qualified(spark, tables_dir), PREFIX)


def flow_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flow entity per plan, listing its processes in pre-order."""
    return E.flow_entities(_qualified(spark, tables_dir), PREFIX)


def process_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One containment link per parent-child edge of surviving processes."""
    return E.process_relationships(_qualified(spark, tables_dir), PREFIX)


def _materialized_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The qualified nodes feed five entity tables: written once, bucketed by flow_id, every table
    # reads them without another shuffle.
    return materialize_by_flow(_qualified(spark, tables_dir), f"{new_run_dir(spark, 'lineage_nodes')}/nodes",
                               partitions_for(_plan_nodes(spark, tables_dir)))


def _tables(spark: SparkSession, tables_dir: str) -> X.LineageTables:
    return X.build_tables(_materialized_nodes(spark, tables_dir), PREFIX)


def render_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entity row rendered as its JSON request body."""
    return X.render_payloads(_tables(spark, tables_dir), PREFIX)


def render_payloads_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request body as one exact text, so that bodies can be compared as strings."""
    return XB.exact_payloads(_tables(spark, tables_dir), PREFIX)


def export_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog request of every flow, numbered in dependency order."""
    return X.export_requests(_tables(spark, tables_dir), PREFIX)


def stale_catalog_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities that earlier exports of a domain left in the catalog and its latest flow no longer has."""
    times = STALE.flow_times(_plan_nodes(spark, tables_dir))
    return STALE.stale_catalog_entities(_qualified(spark, tables_dir), times, PREFIX)


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which catalog entities each domain had, and from when to when."""
    nodes = _plan_nodes(spark, tables_dir)
    return H.catalog_history(_materialized_nodes(spark, tables_dir), STALE.flow_times(nodes), PREFIX)


def distinct_names_by_span(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Estimated distinct process names per domain over any span of days, from daily summaries that are written first."""
    output_dir = output_dir or new_run_dir(spark, "daily_names")
    times = STALE.flow_times(_plan_nodes(spark, tables_dir))
    H.daily_name_sketches(_qualified(spark, tables_dir), times).write.parquet(output_dir)
    return H.distinct_names_by_span(spark.read.parquet(output_dir))


def car_merge_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     at: dt.datetime = STAMP_AT) -> DataFrame:
    """The whole car job: CSV listings plus in-memory listings, 'Audi' dropped, stamped and written.

    The result is written as Parquet to `output_dir` (default: a fresh folder under the shared
    checkpoint folder) and read back from there.
    """
    output_dir = output_dir or new_run_dir(spark, "car_merge_export")
    listings = _listings(spark, tables_dir).select("model", "manufacturer")
    result = T.merge_filter_stamp(listings, _local(spark, tables_dir), "manufacturer",
                                  EXCLUDED_MANUFACTURER, ["model", "manufacturer"], at)
    result.write.mode("errorifexists").parquet(output_dir)
    return spark.read.parquet(output_dir)


# ---------------------------------------------------------------------------- plan captures

def _plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plans")


def _captures(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    # Copies of a flow agree on every column but received_at, so deduplicating a projection is
    # the same as projecting the deduplicated rows, and plan text is not read unless needed.
    plans = _plans(spark, tables_dir)
    return P.dedup_captures(plans.select(*columns) if columns else plans)


def plan_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One capture per flow: the copy received first."""
    return _captures(spark, tables_dir)


def plan_section_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema line and analyzed plan text of each non-blank capture."""
    return P.extract_sections(_captures(spark, tables_dir, ("flow_id", "received_at", "plan_text")))


def plan_scan_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each capture classified as ok, truncated, malformed or empty."""
    return P.plan_scan_status(_captures(spark, tables_dir, ("flow_id", "received_at", "plan_text")))


def plan_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan-node rows scanned from the analyzed plans of usable captures."""
    return S.plan_scan(_captures(spark, tables_dir, ("flow_id", "domain", "received_at", "plan_text")))


# ---------------------------------------------------------------------------- whole exports

def node_lineage_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every catalog request from recorded plan nodes; all lineage tables are written alongside."""
    output_dir = output_dir or new_run_dir(spark, "node_lineage_export")
    return PX.node_lineage_export(_plan_nodes(spark, tables_dir), output_dir, PREFIX)


def plan_text_lineage_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every catalog request from captured plan text; scanned nodes and lineage tables are written alongside."""
    output_dir = output_dir or new_run_dir(spark, "plan_text_lineage_export")
    return PX.plan_text_lineage_export(_plans(spark, tables_dir), output_dir, PREFIX)


def live_query_export(spark: SparkSession, tables_dir: str, domain: str = "parts") -> DataFrame:
    """Every catalog request of the parts query, type definitions first, taken from the query itself without running it."""
    parts = read_table(spark, tables_dir, "part").select(F.col("p_name").alias("model"), F.col("p_brand").alias("manufacturer"))
    local = C.local_table(spark, _local(spark, tables_dir).collect())  # a handful of rows, whatever the scale
    query = T.merge_filter_stamp(parts, local, "manufacturer", EXCLUDED_BRAND, ["model", "manufacturer"], STAMP_AT)
    return LIVE.query_requests(query, domain, PREFIX)


# ---------------------------------------------------------------------------- type definitions

def _typedefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.scan_typedefs(read_table(spark, tables_dir, "typedef_docs"))


def typedef_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One compact JSON document per array element of each type-definition document, or an error row."""
    return _typedefs(spark, tables_dir)


def typedef_attribute_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attribute declared by the entity definitions."""
    return D.attribute_catalog(_typedefs(spark, tables_dir))


def typedef_order_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each definition comes after the definitions it builds on."""
    return D.order_check(_typedefs(spark, tables_dir))


def typedef_supertype_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every type each entity definition inherits from, with the distance."""
    return D.supertype_closure(_typedefs(spark, tables_dir))


def typedef_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-definition requests numbered in send order, with error rows for bad documents."""
    return D.registration_requests(_typedefs(spark, tables_dir))


# ---------------------------------------------------------------------------- reports

def daily_domain_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows per domain and capture day, with late arrivals."""
    return ST.daily_domain_activity(_captures(spark, tables_dir, ("flow_id", "domain", "app_name", "captured_at",
                                                                  "received_at")))


def capture_lag_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late plan captures arrive, per domain."""
    return ST.capture_lag_by_domain(_captures(spark, tables_dir, ("flow_id", "domain", "captured_at", "received_at")))


def duplicate_plan_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows whose analyzed plans are identical apart from attribute ids."""
    return ST.duplicate_plan_groups(_captures(spark, tables_dir, ("flow_id", "domain", "app_name", "received_at",
                                                                  "plan_text")))


def domain_flow_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows, node rows, valid flows and surviving nodes per domain."""
    return ST.domain_flow_counts(_plan_nodes(spark, tables_dir))


def flow_shape_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid flows grouped by identical tree shape."""
    return ST.flow_shape_groups(G.valid_nodes(_plan_nodes(spark, tables_dir)))


def flow_shape_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, depth, leaves, widest fan-out and surviving part of each valid flow."""
    return ST.flow_shape_stats(G.valid_nodes(_plan_nodes(spark, tables_dir)))


def op_kind_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain, how much of its recorded plans lineage keeps."""
    return ST.op_kind_coverage(_labelled(spark, tables_dir))


def pruned_node_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node kinds that lineage drops, with counts."""
    return ST.pruned_node_summary(_labelled(spark, tables_dir))


def _survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.prune_unsupported(_labelled(spark, tables_dir))


def filter_condition_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter predicates of recorded plans and how widely they are used."""
    return ST.filter_condition_usage(_survivors(spark, tables_dir))


def flows_reading_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows whose data sources provide the column 'manufacturer'."""
    return ST.flows_reading_column(_survivors(spark, tables_dir), SEARCHED_COLUMN)


def top_domains_by_processes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten domains contributing the most lineage processes."""
    return ST.top_domains_by_processes(_survivors(spark, tables_dir))


def name_collisions_within_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog names shared by several nodes of one flow."""
    return ST.name_collisions_within_flow(_qualified(spark, tables_dir))


def domain_collisions_across_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domains reported by several flows, whose catalog names would overwrite each other."""
    return ST.domain_collisions_across_flows(_qualified(spark, tables_dir))


def node_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ancestor of every surviving node."""
    return ST.node_ancestors(_survivors(spark, tables_dir))


def node_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path of labels from the root to each surviving node."""
    return ST.node_paths(_survivors(spark, tables_dir))


def subtree_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage nodes and sources below each surviving node."""
    return ST.subtree_sizes(_survivors(spark, tables_dir))


def approx_distinct_names_per_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct process names per domain."""
    return ST.approx_distinct_names_per_domain(_qualified(spark, tables_dir))


def approx_depth_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of plan depth over valid flows."""
    return ST.approx_depth_quantiles(flow_shape_stats(spark, tables_dir))


def approx_column_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output expressions that make up at least 1% of all projection entries."""
    return ST.column_heavy_hitters(_survivors(spark, tables_dir))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_requests(spark, tables_dir)


def request_counts_by_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog requests per export phase."""
    return ST.request_counts_by_phase(_requests(spark, tables_dir))


def reference_resolution_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References in request bodies that do not point at an entity sent earlier in the flow."""
    return ST.unresolved_references(_requests(spark, tables_dir), partitions_for(_plan_nodes(spark, tables_dir)))


def flow_invariants_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flow, whether the lineage outputs have the counts the tree implies."""
    qualified = _materialized_nodes(spark, tables_dir)
    tables = X.build_tables(qualified, PREFIX)
    return ST.flow_invariants(qualified, tables.processes, X.datasets_table(tables), tables.relationships,
                              X.export_requests(tables, PREFIX))


# ---------------------------------------------------------------------------- continuous jobs

def _stream_source(spark: SparkSession, tables_dir: str, name: str):
    return f"{tables_dir.rstrip('/')}/{name}.parquet", read_table(spark, tables_dir, name).schema


def stream_plan_dedup(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Plan captures read as a stream; each flow's first capture emitted once."""
    run_dir = run_dir or new_run_dir(spark, "stream_plan_dedup")
    path, schema = _stream_source(spark, tables_dir, "plans")
    return SC.stream_plan_dedup(spark, path, schema, f"{run_dir}/out", f"{run_dir}/checkpoint")


def plan_stream_lineage(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Plan captures read as a stream; each flow's lineage requests exported once."""
    run_dir = run_dir or new_run_dir(spark, "plan_stream_lineage")
    path, schema = _stream_source(spark, tables_dir, "plans")
    return SC.plan_stream_lineage(spark, path, schema, f"{run_dir}/out", f"{run_dir}/checkpoint", PREFIX)


def stream_domain_activity_windows(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Flows per domain and hourly capture window over the plan stream, late captures dropped."""
    run_dir = run_dir or new_run_dir(spark, "stream_domain_activity_windows")
    path, schema = _stream_source(spark, tables_dir, "plans")
    return SC.stream_domain_activity_windows(spark, path, schema, f"{run_dir}/out", f"{run_dir}/checkpoint")


def car_file_stream_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Landed car files read as a stream into a listings table, bad lines set aside."""
    run_dir = run_dir or new_run_dir(spark, "car_file_stream_ingest")
    path, schema = _stream_source(spark, tables_dir, "car_files")
    return SCARS.car_file_stream_ingest(spark, path, schema, f"{run_dir}/out", f"{run_dir}/checkpoint")


def stalled_executions(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Event logs read as a stream; the executions that started and did not end within two minutes."""
    run_dir = run_dir or new_run_dir(spark, "stalled_executions")
    path, schema = _stream_source(spark, tables_dir, "event_logs")
    return STALLED.stalled_executions(spark, path, schema, f"{run_dir}/out", f"{run_dir}/checkpoint")


# ---------------------------------------------------------------------------- catalog sink

def publish_catalog(spark: SparkSession, tables_dir: str, transport=None) -> DataFrame:
    """Send type definitions and every flow's requests; one response row per request.

    Without a `transport`, requests go to a dry-run transport that sends nothing and accepts all.
    """
    transport = transport or PUB.dry_run_transport
    return PUB.publish(typedef_registration(spark, tables_dir), export_requests(spark, tables_dir), transport)


# ---------------------------------------------------------------------------- similar jobs

def near_duplicate_plan_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of flows whose plans are nearly the same (MinHash and banding over plan lines)."""
    return SIM.near_duplicate_groups(_captures(spark, tables_dir, ("flow_id", "domain", "app_name", "received_at",
                                                                   "plan_text")))


def flow_shape_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid flows clustered by node kinds and tree shape (k-means)."""
    valid = G.valid_nodes(_plan_nodes(spark, tables_dir))
    return SIM.shape_clusters(valid, ST.flow_shape_stats(valid))


# ---------------------------------------------------------------------------- event logs

def event_log_plan_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan captures from landed Spark event logs, written as a `plans` table with the bad lines beside it."""
    return EV.land_captures(read_table(spark, tables_dir, "event_logs"), new_run_dir(spark, "event_logs"))


def _log_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.plan_captures(read_table(spark, tables_dir, "event_logs"))


def _table_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.table_writes(_log_captures(spark, tables_dir))


def table_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tables feed which, from the writes that applications made."""
    return TL.table_lineage(_table_writes(spark, tables_dir))


def table_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table affected, directly or through others, when a given table changes."""
    return TL.table_impact(table_lineage(spark, tables_dir))


def table_schema_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns that written tables gained or lost, and the execution that changed them."""
    return TL.table_schema_changes(_table_writes(spark, tables_dir))


def column_lineage(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The source columns of every output column; executions that cannot be traced are written beside, with their status."""
    output_dir = output_dir or new_run_dir(spark, "column_lineage")
    captures = _log_captures(spark, tables_dir)
    CL.column_lineage(captures).write.parquet(f"{output_dir}/column_lineage.parquet")
    CL.untraced(captures).write.parquet(f"{output_dir}/untraced.parquet")
    return spark.read.parquet(f"{output_dir}/column_lineage.parquet")


def column_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table column affected, directly or through other tables, when a given column changes."""
    captures = _log_captures(spark, tables_dir)
    return CL.column_impact(CL.column_lineage(captures), TL.table_writes(captures))


def shared_subplans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts of plans that many executions repeat, with how many executions and different plans hold them."""
    return SUB.shared_subplans(_log_captures(spark, tables_dir))


def table_rebuild_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which order tables must be rebuilt after a failure; tables of one level can be rebuilt at the same time."""
    return R.rebuild_order(table_lineage(spark, tables_dir).checkpoint())


def table_reachability_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two short lists per table that tell whether one table affects another."""
    return R.reachability_index(table_lineage(spark, tables_dir).checkpoint())


def outdated_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables that are out of date because something they are built from was written later."""
    return R.outdated_tables(_table_writes(spark, tables_dir))


def unused_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of written tables that no query uses, so that they can be dropped."""
    captures = _log_captures(spark, tables_dir)
    return UC.unused_columns(captures, TL.table_writes(captures))


def plan_changes_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was inserted, removed or replaced in the plan that fills a table since the table's previous write."""
    return PC.plan_changes(_table_writes(spark, tables_dir))
