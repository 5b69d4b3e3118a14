"""Labels, scores and search of the query triage, on hand-built statistics."""

import datetime as dt
from decimal import Decimal

import pytest

from auditlens.operators import triage

STATS = (
    "plan_handle binary, statement_start_offset int, sql_handle binary, query_hash binary, "
    "execution_count bigint, total_elapsed_time bigint, max_elapsed_time bigint, min_elapsed_time bigint, "
    "total_worker_time bigint, total_logical_reads bigint, last_execution_time timestamp_ntz"
)
WHEN = dt.datetime(2024, 6, 1, 10, 0)


def stat(i, n, avg_s, max_s, cpu_s, reads=0, sql=None, qhash=b"\x00" * 8):
    us = 1_000_000
    return (
        bytes([i, 0xAF]),
        0,
        sql or bytes([i, 1]),
        qhash,
        n,
        int(round(avg_s * us)) * n,
        int(round(max_s * us)),
        0,
        int(round(cpu_s * us)) * n,
        reads,
        WHEN,
    )


# count, avg elapsed, max elapsed, avg CPU (seconds) -> reason, concern, score
CASES = [
    (100, 1, 10, 1, "outlier", "max_5x_avg", Decimal("11.00")),
    (10, 20, 30, 20, "very_slow", "max_10s", Decimal("2.50")),
    (3, 5, 6, 5, "rare_expensive", "rare_3s", Decimal("2.20")),
    (10, 1, 2, 0.2, "waiting", "", Decimal("7.00")),
    (10, 1, 5, 1, "ok", "max_5x_avg", Decimal("6.00")),
    (10, 1, 1, 1, "ok", "", Decimal("2.00")),
    (1, 0, 0, 0, "outlier", "max_5x_avg", None),
    (10, 1, 2, 0, "waiting", "", None),
    (10, 1, 1.005, 1, "ok", "", Decimal("2.01")),
]


@pytest.fixture()
def stats(spark):
    rows = [stat(i, n, a, m, c) for i, (n, a, m, c, *_rest) in enumerate(CASES)]
    return spark.createDataFrame(rows, STATS)


def by_handle(df, col):
    return {bytes(r["plan_handle"])[0]: r[col] for r in df.collect()}


def test_reason_concern_and_score(stats):
    reasons = by_handle(triage.toxicity_reason(stats), "toxicity_reason")
    concerns = by_handle(triage.query_concern(stats), "concern")
    scores = by_handle(triage.toxicity_score(stats), "toxicity_score")
    for i, (*_, reason, concern, score) in enumerate(CASES):
        assert (reasons[i], concerns[i], scores[i]) == (reason, concern, score), i


def test_toxic_only_ignores_the_reason(stats):
    kept = sorted(by_handle(triage.query_concern(stats, toxic_only=True), "concern"))
    assert kept == [0, 1, 2, 4, 6]


def test_averages_divide_as_integers_first(spark):
    row = (b"\x01", 0, b"\x02", b"\x03", 2, 7, 7, 0, 7, 7, WHEN)
    (m,) = triage.query_metrics(spark.createDataFrame([row], STATS)).collect()
    assert m["avg_elapsed_sec"] == Decimal("0.000003")
    assert m["total_elapsed_sec"] == Decimal("0.000007")
    assert m["avg_logical_reads"] == 3


def test_eviction_statement_text(spark):
    row = (bytes.fromhex("06af"), 0, b"\x02", b"\x03", 1, 1, 1, 1, 1, 1, WHEN)
    (r,) = triage.eviction_statement(spark.createDataFrame([row], STATS)).collect()
    assert r["free_proc_statement"] == "DBCC FREEPROCCACHE (0x06AF);"


def test_huge_ratios_give_null_scores(spark):
    row = (b"\x01", 0, b"\x02", b"\x03", 1, 1, 10**12, 0, 1, 0, WHEN)
    (r,) = triage.toxicity_score(spark.createDataFrame([row], STATS)).collect()
    assert r["toxicity_score"] is None


def search_fixture(spark):
    target = bytes.fromhex("9A3107C45E22B018")
    stats = spark.createDataFrame(
        [
            stat(1, 10, 1, 1, 1, sql=b"t1", qhash=target),
            stat(2, 10, 1, 1, 1, sql=b"t2"),
            stat(3, 10, 1, 1, 1, sql=b"t3", qhash=target),
            stat(4, 10, 1, 1, 1, sql=b"t4"),
            stat(5, 10, 1, 1, 1, sql=b"none", qhash=target),
            stat(6, 10, 1, 1, 1, sql=b"t6"),
        ],
        STATS,
    )
    texts = spark.createDataFrame(
        [
            (b"t1", "select 1"),
            (b"t2", "UPDATE dbo.LEDGER_ENTRIES set x = 1"),
            (b"t3", "select * from sys.dm_exec_query_stats"),
            (b"t4", "select * from ledgerXentries"),
            (b"t6", None),
        ],
        "sql_handle binary, text string",
    )
    return target, stats, texts


def test_search_by_hash_or_text(spark):
    target, stats, texts = search_fixture(spark)
    found = by_handle(triage.search_queries(stats, texts, target, "ledger_entries"), "qry_text")
    # 3 is diagnostic, 5 has no text row, 6 has NULL text; _ in the search matches X.
    assert sorted(found) == [1, 2, 4]
    assert triage.search_queries(stats, texts, None, "").count() == 0
    by_text = by_handle(triage.search_queries(stats, texts, None, "ledger_entries"), "qry_text")
    assert sorted(by_text) == [2, 4]
    with_diag = by_handle(triage.search_queries(stats, texts, target, None, exclude_diagnostic=False), "qry_text")
    assert sorted(with_diag) == [1, 3]


def test_exclude_own_session_and_programs(spark):
    target, stats, texts = search_fixture(spark)
    requests = spark.createDataFrame(
        [(57, bytes([1, 0xAF])), (57, bytes([1, 0xAF])), (57, None), (60, bytes([2, 0xAF])), (99, bytes([4, 0xAF]))],
        "session_id int, plan_handle binary",
    )
    sessions = spark.createDataFrame(
        [(57, "Studio"), (60, "MonitorAgent 7.1 ")], "session_id int, program_name string"
    )
    kept = sorted(by_handle(triage.exclude_sessions(stats, requests, 57), "plan_handle"))
    assert kept == [2, 3, 4, 5, 6]
    kept = sorted(
        by_handle(triage.exclude_sessions(stats, requests, 57, sessions, ["monitoragent 7.1"]), "plan_handle")
    )
    assert kept == [3, 4, 5, 6]


def test_triage_is_sorted_by_score_with_nulls_last(spark):
    rows = [stat(i, n, a, m, c, sql=b"s", qhash=b"q" * 8) for i, (n, a, m, c, *_rest) in enumerate(CASES)]
    stats = spark.createDataFrame(rows, STATS)
    texts = spark.createDataFrame([(b"s", "select")], "sql_handle binary, text string")
    requests = spark.createDataFrame([], "session_id int, plan_handle binary")
    out = triage.find_toxic_queries(stats, texts, requests, query_hash=b"q" * 8, own_session_id=57).collect()
    scores = [r["toxicity_score"] for r in out]
    present = [s for s in scores if s is not None]
    assert present == sorted(present, reverse=True)
    assert scores[len(present):] == [None] * (len(scores) - len(present))
    assert [c for c in out[0].asDict()] == triage.TRIAGE_COLUMNS


def test_extreme_counters_do_not_overflow(spark):
    big = 9_000_000_000_000_000_000
    row = (b"\x01", 0, b"\x02", b"\x03", 1, big, big, big, big, big, WHEN)
    df = spark.createDataFrame([row], STATS)
    (r,) = triage.toxicity_reason(df).collect()
    (c,) = triage.query_concern(df).collect()
    (s,) = triage.toxicity_score(df).collect()
    assert (r["toxicity_reason"], c["concern"], s["toxicity_score"]) == ("very_slow", "max_10s", Decimal("2.00"))
