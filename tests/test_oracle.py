"""Reports against SQL stating what they return, run by DuckDB over the same tables.

The odd tables carry nulls, repeated rows and repeated keys; the smallest regular tables are
checked too.
"""

import os

import pytest

from oracle_compare import compare
from variantgraph.plans import jobs, reports

SQL_NAMES = sorted(p[:-4] for p in os.listdir(reports.SQL_DIR) if p.endswith(".sql"))
RUNS = {n: getattr(reports, n, None) or getattr(jobs, f"{n}_on_tables") for n in SQL_NAMES}


@pytest.mark.parametrize("name", RUNS)
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_report_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables under TEST_DATA_DIR")
    ok, message = compare(RUNS[name](spark, data_dir), data_dir, reports.expected_sql(name))
    assert ok, message
