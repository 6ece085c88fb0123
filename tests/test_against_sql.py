"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from lineweave import jobs as J
from lineweave.operators import lineage_sql, stats_sql
from lineweave.plans import capture_sql
from lineweave.sources import cars_sql, event_logs_sql, typedefs_sql
from oracle import assert_same_rows

MODULES = [cars_sql, lineage_sql, capture_sql, stats_sql, typedefs_sql, event_logs_sql]
CASES = sorted({name[: -len("_SQL")].lower(): getattr(m, name) for m in MODULES for name in dir(m)
                if name.endswith("_SQL") and not name.startswith("_") and name != "STAMP_SQL"
                and hasattr(J, name[: -len("_SQL")].lower())}.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, sql):
    tables_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(J, name)(spark, tables_dir), sql, tables_dir)
