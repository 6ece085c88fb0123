"""lineweave: batch table jobs and data lineage for Spark, written as DataFrame jobs.

The package reads, combines, filters and timestamps tables, and turns recorded query plans of
many Spark jobs into lineage tables (processes, datasets, flows, relationships) and ordered
metadata-catalog requests. Every operator is a DataFrame -> DataFrame function; Spark plans and
runs all of the work.
"""

__all__ = ["DEFAULT_PREFIX", "SUPPORTED_OPS"]

# Name prefix of every catalog type and entity name.
DEFAULT_PREFIX = "pico"

# The plan node kinds that lineage keeps; any other kind is dropped with its whole subtree.
SUPPORTED_OPS = ("Project", "Filter", "Union", "LogicalRelation", "LocalRelation")
