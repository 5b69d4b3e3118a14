"""Physical plans: no Python in any job, filters and columns pruned at the scan."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from auditlens.operators.summary import merge_counts
from auditlens.plans import audit_jobs, fleet_jobs, triage_jobs

# Jobs that write a snapshot while their plan is built are left out here.
WRITES_WHILE_PLANNING = {"share_snapshot_job", "share_migration_plan_job"}


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def jobs():
    for module in (audit_jobs, triage_jobs, fleet_jobs):
        for name in sorted(dir(module)):
            if name.endswith("_job") and name not in WRITES_WHILE_PLANNING:
                yield name, getattr(module, name)


@pytest.mark.parametrize("name,job", list(jobs()))
def test_no_python_in_the_plan(spark, tables_dir, name, job):
    plan = plan_of(job(spark, tables_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, name


def test_access_report_prunes_the_trace_scan(spark, tables_dir):
    plan = plan_of(audit_jobs.access_report_job(spark, tables_dir))
    assert "EqualTo(event_class,114)" in plan
    assert "GreaterThanOrEqual(database_id,5)" in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "event_class" in line]
    assert scan and all("text_data" not in line and "spid" not in line for line in scan)


def test_hash_search_filters_statistics_at_the_scan(spark, tables_dir):
    plan = plan_of(triage_jobs.query_search_by_hash_job(spark, tables_dir))
    assert "EqualTo(query_hash" in plan


def test_summary_aggregates_raw_rows_by_hash(spark, tables_dir):
    plan = plan_of(audit_jobs.hourly_summary_job(spark, tables_dir))
    # In the operator tree (printed top-down before the details), the
    # aggregate nearest the scan is a hash aggregate with map-side combine.
    tree = plan.split("\n\n")[0].splitlines()
    aggregates = [line for line in tree if "Aggregate (" in line]
    assert "Scan parquet" in tree[-1]
    assert "HashAggregate" in aggregates[-1]


def test_the_database_is_tested_before_anything_is_counted(spark, tables_dir):
    plan = plan_of(audit_jobs.database_activity_job(spark, tables_dir))
    tree = [line for line in plan.split("\n\n")[0].splitlines() if "(" in line]
    below = tree[max(i for i, line in enumerate(tree) if "Aggregate (" in line) :]
    number = next(line.split("(")[1].split(")")[0] for line in below if "Filter (" in line)
    assert "ledger" in plan.split(f"\n({number}) Filter")[1].split("\n\n")[0]


def test_the_time_range_reaches_the_scan(spark, tables_dir):
    assert "GreaterThanOrEqual(start_time,2024-01-15" in plan_of(audit_jobs.access_report_job(spark, tables_dir))
    assert "LessThan(start_time,2025-01-14" in plan_of(audit_jobs.fleet_database_trend_job(spark, tables_dir))


def test_merging_counts_shuffles_them_once(spark):
    at = dt.datetime(2024, 6, 1, 10)
    rows = [(at, "Sales", "WS1", "bob", "", 2, 1), (at, "sales ", "ws1", "BOB", "", 3, 2), (at, "Sales", "WS1", "bob", None, 4, 3)]
    names = "database_name string, host_name string, login_name string, application_name string"
    parts = spark.createDataFrame(rows, f"date_hour timestamp_ntz, {names}, hits long, batch_id long")
    merged = merge_counts(parts, track_batches=True)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    found = {tuple(r)[1:] for r in merged.collect()}
    assert found == {("Sales", "WS1", "BOB", "", 5, 1, 2), ("Sales", "WS1", "bob", None, 4, 3, 3)}
