"""Every job with a DuckDB statement of its result gives the same rows."""

from __future__ import annotations

from pathlib import Path

import pytest

from auditlens.plans import audit_jobs, collection_jobs, fleet_jobs, triage_jobs
from tests.compare import canon_rows, duck, duck_rows

SQL_DIR = Path(audit_jobs.__file__).parent / "sql"
MODULES = (audit_jobs, collection_jobs, fleet_jobs, triage_jobs)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_job_matches_sql(spark, tables_dir, name):
    check(spark, tables_dir, name)


@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    """The same over tables with NULLs, repeated rows and repeated keys."""
    check(spark, odd_dir, name)


# Jobs whose first column numbers rows, where rows tied on the numbering
# order may take their ids in either order.
NUMBERED = {"append_batch": ("batch_id", "start_time")}


def untie(rows, cols, order):
    """Replace each id by the sorted ids of its tie group, so any order of
    ids within a group of tied rows compares equal."""
    idx = [cols.index(c) for c in order]
    groups: dict = {}
    for r in rows:
        groups.setdefault(tuple(r[i] for i in idx), []).append(r[0])
    return [(tuple(sorted(groups[tuple(r[i] for i in idx)])),) + tuple(r[1:]) for r in rows]


def check(spark, tables_dir, name):
    df = job(name)(spark, tables_dir)
    got_rows = [tuple(r) for r in df.collect()]
    cols, rows = duck_rows(duck(tables_dir), (SQL_DIR / f"{name}.sql").read_text())
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    if name in NUMBERED:
        assert sorted(r[0] for r in got_rows) == list(range(1, len(got_rows) + 1))
        got_rows = untie(got_rows, df.columns, NUMBERED[name])
        rows = untie([tuple(r) for r in rows], df.columns, NUMBERED[name])
    got = canon_rows(got_rows)
    want = canon_rows(rows)
    assert len(got) == len(want)
    assert got == want
