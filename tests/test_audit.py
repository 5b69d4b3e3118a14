"""Edge cases of capture, cleaning, the hourly rollups and the reports."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from auditlens.operators import capture, quality, reports, summary
from auditlens.plans import audit_jobs
from tests.rows import summary_df, summary_row, trace_df, trace_row, ts

PARAMS = {"MonitoringServer": "MON01", "SQLInstanceName": "DB01"}


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def test_hour_floor_keeps_the_last_millisecond_in_its_hour(spark):
    t = trace_df(
        spark,
        [
            trace_row(start="2024-06-01 10:00:00", seq=1),
            trace_row(start="2024-06-01 10:59:59.997", seq=2),
            trace_row(start="2024-06-01 11:00:00", seq=3),
        ],
    )
    out = {r["date_hour"]: r["hits"] for r in rows_of(summary.hourly_summary(capture.audit_rows(t)))}
    assert out == {ts("2024-06-01 10:00:00"): 2, ts("2024-06-01 11:00:00"): 1}


def test_capture_keeps_user_databases_and_null_apps(spark):
    t = trace_df(
        spark,
        [
            trace_row(database_id=4, seq=1),
            trace_row(database_id=5, seq=2),
            trace_row(database_id=None, seq=3),
            trace_row(app=None, seq=4),
            trace_row(app="SQL Server Profiler - 1234", seq=5),
            trace_row(app="sql server profiler", seq=6),
            trace_row(event_class=12, seq=7),
        ],
    )
    kept = sorted(r["event_sequence"] for r in rows_of(capture.capture_filter(t)))
    assert kept == [2, 4]


def test_normalize_drops_missing_keys_and_cuts_widths(spark):
    t = trace_df(
        spark,
        [
            trace_row(host=None, seq=1),
            trace_row(start=None, seq=2),
            trace_row(database=None, seq=3),
            trace_row(app="a" * 150, login="l" * 300, database="d" * 60, text="t" * 1200, host="h" * 40, seq=4),
            trace_row(host="", seq=5),
        ],
    )
    out = {r["event_sequence"]: r for r in rows_of(capture.normalize_events(t))}
    assert sorted(out) == [4, 5]
    r = out[4]
    assert (len(r["application_name"]), len(r["login_name"]), len(r["database_name"]), len(r["text_data"])) == (
        100,
        255,
        50,
        1000,
    )
    assert r["host_name"] == "h" * 40
    assert "spid" not in r


def test_null_and_empty_application_share_a_summary_key_but_not_a_call_key(spark):
    t = trace_df(
        spark,
        [trace_row(app=None, seq=1), trace_row(app=None, seq=2), trace_row(app="", seq=3), trace_row(app="", seq=4)],
    )
    audit = capture.audit_rows(t)
    s = rows_of(summary.hourly_summary(audit))
    assert [(r["application_name"], r["hits"]) for r in s] == [("", 4)]
    calls = sorted(("<null>" if r["application_name"] is None else r["application_name"], r["calls"]) for r in rows_of(summary.transaction_summary(audit)))
    assert calls == [("", 2), ("<null>", 2)]


def test_case_and_trailing_space_variants_group_together(spark):
    t = trace_df(spark, [trace_row(host="WS1", seq=1), trace_row(host="ws1", seq=2), trace_row(host="ws1 ", seq=3)])
    s = rows_of(summary.hourly_summary(capture.audit_rows(t)))
    assert [(r["host_name"], r["hits"]) for r in s] == [("WS1", 3)]


def test_long_login_keeps_last_40_characters_across_batches(spark):
    login = "CORP\\" + "x" * 35 + "abcde"
    t = trace_df(
        spark,
        [
            trace_row(login=login, trace_file="/t/txn_audit_1.trc", seq=1),
            trace_row(login=login, trace_file="/t/txn_audit_2.trc", seq=2),
        ],
    )
    parts = summary.hourly_summary(capture.audit_rows(t), by_batch=True)
    merged = rows_of(summary.merge_counts(parts))
    assert len(merged) == 1
    assert merged[0]["login_name"] == login[-40:] and merged[0]["hits"] == 2


def test_long_host_is_rejected_not_cut(spark):
    t = trace_df(spark, [trace_row(host="h" * 31, seq=1), trace_row(host="h" * 30, seq=2)])
    assert [r["event_sequence"] for r in rows_of(capture.audit_rows(t))] == [2]
    rej = rows_of(capture.rejected_rows(t))
    assert [(r["event_sequence"], r["reason"]) for r in rej] == [(1, "long_host_name")]


def test_merge_adds_matching_keys_and_keeps_others(spark):
    base = summary_df(spark, [summary_row("2024-06-01 10:00:00", hits=3), summary_row("2024-06-01 11:00:00", hits=1)])
    delta = summary_df(
        spark, [summary_row("2024-06-01 10:00:00", host="ws1", hits=2), summary_row("2024-06-01 12:00:00", hits=5)]
    )
    out = {(r["date_hour"].hour, r["host_name"]): r["hits"] for r in rows_of(summary.merge_summary(base, delta))}
    assert out == {(10, "WS1"): 5, (11, "WS1"): 1, (12, "WS1"): 5}


def test_one_year_cutoff_is_exclusive_for_the_report_and_inclusive_for_last_access(spark):
    as_of = dt.datetime(2025, 1, 15)
    s = summary_df(
        spark,
        [summary_row("2024-01-15 00:00:00", host="WS1"), summary_row("2024-01-15 01:00:00", host="WS2")],
    )
    report = rows_of(reports.access_report(s, [], as_of))
    assert [r["host_name"] for r in report] == ["WS2"]
    last = rows_of(reports.database_last_access(s, "ledger", as_of))
    assert sorted(r["host_name"] for r in last) == ["WS1", "WS2"]


def test_peak_is_the_largest_hour_not_a_sum(spark):
    s = summary_df(
        spark, [summary_row("2024-06-01 10:00:00", hits=9), summary_row("2024-06-01 11:00:00", hits=2)]
    )
    (r,) = rows_of(reports.access_report(s, [], dt.datetime(2025, 1, 15)))
    assert r["peak_hourly_hits"] == 9 and r["last_access"] == ts("2024-06-01 11:00:00")


def test_report_is_sorted_ignoring_case(spark):
    s = summary_df(
        spark,
        [
            summary_row("2024-06-01 10:00:00", database="beta"),
            summary_row("2024-06-01 10:00:00", database="Alpha"),
            summary_row("2024-06-01 10:00:00", database="alpha", host="A"),
        ],
    )
    out = [(r["database_name"], r["host_name"]) for r in rows_of(reports.access_report(s, [], "2025-01-15"))]
    assert out == [("alpha", "A"), ("Alpha", "WS1"), ("beta", "WS1")]


def test_trend_quirks(spark):
    databases = spark.createDataFrame(
        [("Sales", 0), ("Never", 0), ("Outside", 0)], "name string, state int"
    )
    s = summary_df(
        spark,
        [
            summary_row("2024-01-12 10:00:00", database="sales", hits=2),
            summary_row("2024-01-12 11:00:00", database="SALES ", hits=3),
            summary_row("2024-01-20 00:00:00", database="Sales", hits=1),
            summary_row("2023-05-01 00:00:00", database="Outside", hits=1),
        ],
    )
    start, end = "2024-01-10 00:00:00", "2024-01-20 00:00:00"
    out = sorted(tuple(r) for r in reports.database_trend(databases, s, start, end, "Sales").collect())
    assert out == [("Sales", "01/12/24", 5), ("Sales", "01/20/24", 1)]
    assert [tuple(r) for r in reports.database_trend(databases, s, start, end, "never").collect()] == [
        ("Never", None, None)
    ]
    assert reports.database_trend(databases, s, start, end, "Outside").count() == 0
    assert reports.database_trend(databases, s, start, end, "NotInCatalog").count() == 0
    # The end hour passes even when the range is empty.
    swapped = reports.database_trend(databases, s, end, start, "Sales").collect()
    assert [tuple(r) for r in swapped] == []
    swapped = reports.database_trend(databases, s, "2024-02-01", end, "Sales").collect()
    assert [tuple(r) for r in swapped] == [("Sales", "01/20/24", 1)]


def test_unused_databases_flag_offline(spark):
    databases = spark.createDataFrame(
        [("master", 0), ("tempdb", 0), ("archive", 6), ("Ledger", 0), ("Idle", 1)], "name string, state int"
    )
    s = summary_df(spark, [summary_row("2024-06-01 10:00:00", database="LEDGER ")])
    out = sorted(tuple(r) for r in reports.unused_databases(databases, s).collect())
    assert out == [("Idle", 1), ("archive (offline)", 6)]


def test_constraint_violations_one_row_per_broken_rule(spark):
    t = trace_df(
        spark,
        [
            trace_row(host=None, start=None, seq=1),
            trace_row(text="t" * 1001, seq=2),
            trace_row(seq=3),
            trace_row(database_id=None, seq=4),
        ],
    )
    out = sorted((r["event_sequence"], r["reason"]) for r in rows_of(quality.check_constraints(t)))
    assert out == [(1, "null_host_name"), (1, "null_start_time"), (2, "long_text_data"), (4, "null_database_id")]
    counts = {r["reason"]: r["violations"] for r in rows_of(quality.reject_counts(t))}
    assert counts == {"null_host_name": 1, "null_start_time": 1, "long_text_data": 1, "null_database_id": 1}


def test_late_rows_are_counted_against_earlier_batches(spark):
    t = trace_df(
        spark,
        [
            trace_row(start="2024-06-01 10:00:00", trace_file="/t/txn_audit_1.trc", seq=1),
            trace_row(start="2024-06-01 12:00:00", trace_file="/t/txn_audit_2.trc", seq=2),
            trace_row(start="2024-06-01 11:00:00", trace_file="/t/txn_audit_3.trc", seq=3),
            trace_row(start="2024-06-01 11:30:00", trace_file="/t/txn_audit_3.trc", seq=4),
            trace_row(start="2024-06-01 09:00:00", trace_file="/t/txn_audit_3.trc", seq=5),
        ],
    )
    out = sorted((r["batch_id"], r["date_hour"].hour, r["late_hits"]) for r in rows_of(
        quality.late_event_report(capture.audit_rows(t))
    ))
    assert out == [(3, 9, 1), (3, 11, 2)]


def test_hourly_summary_matches_a_pandas_count(spark, small_dir):
    raw = audit_jobs.trace_table(spark, small_dir).toPandas()
    got = summary.hourly_summary(capture.audit_rows(audit_jobs.trace_table(spark, small_dir))).toPandas()
    app = raw["application_name"]
    keep = (
        (raw["event_class"] == 114)
        & (raw["database_id"] >= 5)
        & (app.isna() | ~app.fillna("").str.lower().str.startswith("sql server profiler"))
        & raw["host_name"].notna()
        & raw["start_time"].notna()
        & raw["database_name"].notna()
        & (raw["host_name"].str.len() <= 30)
    )
    a = raw[keep].copy()
    key = pd.DataFrame(
        {
            "h": a["start_time"].dt.floor("h"),
            "d": a["database_name"].str[:50].str.rstrip(" ").str.lower(),
            "o": a["host_name"].str.rstrip(" ").str.lower(),
            "l": a["login_name"].fillna("").str[:255].str[-40:].str.rstrip(" ").str.lower(),
            "p": a["application_name"].fillna("").str[:100].str.rstrip(" ").str.lower(),
        }
    )
    want = key.groupby(list(key.columns)).size()
    assert len(got) == len(want)
    assert int(got["hits"].sum()) == int(keep.sum())


def test_duplicate_keys_are_reported_once_per_row(spark):
    s = summary_df(
        spark,
        [
            summary_row("2024-06-01 10:00:00", hits=1),
            summary_row("2024-06-01 10:00:00", hits=2),
            summary_row("2024-06-01 11:00:00", hits=3),
        ],
    )
    key = ["date_hour", "database_name", "host_name", "login_name", "application_name"]
    no_rules = [("never", F.lit(False))]
    out = sorted(
        (r["hits"], r["reason"]) for r in rows_of(quality.check_constraints(s, no_rules, key=key))
    )
    assert out == [(1, "duplicate_key"), (2, "duplicate_key")]
