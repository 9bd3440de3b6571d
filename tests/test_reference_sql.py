"""Every job that has reference SQL beside it returns the same rows as that SQL in DuckDB.

Runs over sf0.01 and over a small copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tablescout.plans import catalog_jobs, chat_jobs, loader_jobs, retrieval_jobs
from tests.compare import assert_same_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "tablescout" / "plans"
JOBS = {}
for module in (catalog_jobs, chat_jobs, loader_jobs, retrieval_jobs):
    for name in dir(module):
        if not name.startswith("_"):
            JOBS.setdefault(name, getattr(module, name))
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("data_set", SETS)
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, data_root, name, data_set):
    data_dir = os.path.join(data_root, data_set)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {data_set} tables")
    sql = (SQL_DIR / f"{name}.sql").read_text()
    assert_same_rows(JOBS[name](spark, data_dir), sql, data_dir)
