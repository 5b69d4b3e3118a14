"""Reports on a few hand-made summary rows, worked out by hand."""

import time

from auditlens.operators import cutover, inventory, quality, triage
from auditlens.schemas import SHARE_CONFIG_SCHEMA
from tests.rows import summary_row, trace_df, trace_row, ts

AS_OF = "2025-01-15"
PARAMS = {"MonitoringServer": "MON01", "SQLInstanceName": "DB01"}
ROWS = [
    summary_row("2023-06-01 10:00:00", hits=9),
    summary_row("2024-06-01 10:00:00", hits=2),
    summary_row("2024-06-01 11:00:00", host="ws1 ", database="LEDGER", login="CORP\\amy", hits=3),
    summary_row("2024-06-02 11:00:00", host="MON01", hits=50),
    summary_row("2024-06-02 12:00:00", database="Stock", hits=4),
]
CATALOG = [(7, "Ledger", 0), (8, "Stock", 0), (9, "Idle", 6), (1, "master", 0)]


def test_import_counts_list_every_file(spark):
    files = ["/t/a_1.trc", "/t/a_2.trc", "/t/a_2.trc", "/t/a_2.trc", "/t/a_3.trc"]
    events = [trace_row(trace_file=files[0]), trace_row(trace_file=files[1]), trace_row(host="h" * 31, trace_file=files[1]), trace_row(host=None, trace_file=files[1]), trace_row(event_class=10, trace_file=files[4])]
    got = {r["batch_id"]: tuple(r)[2:] for r in quality.import_row_counts(trace_df(spark, events)).collect()}
    assert got == {1: (1, 1, 0), 2: (3, 1, 1), 3: (1, 0, 0)}


def test_twenty_thousand_permissions_of_one_share_fold_fast(spark):
    entries = [(k, f"CORP\\u{k % 10_000}", "Read" if k < 10_000 else "Full", "Allow", "CI", "None") for k in range(20_000)]
    share = spark.createDataFrame([("old1", "data", "E:\\data", None, [], entries)], SHARE_CONFIG_SCHEMA)
    won = share.select(inventory.effective_entries("ntfs").alias("e"))
    won.count()
    begun = time.monotonic()
    (row,) = won.collect()
    assert len(row["e"]) == 10_000 and {e["rights"] for e in row["e"]} == {"Full"}
    assert time.monotonic() - begun < 20  # seconds on a busy machine; comparing all pairs takes minutes


def test_accounts_to_recreate(spark):
    users = spark.createDataFrame([("old1", "bob", True), ("old1", "guest", False)], "host string, name string, enabled boolean")
    (only,) = inventory.account_plan(users).collect()
    assert (only["host"], only["name"]) == ("old1", "bob") and only["statement"].startswith("net.exe user bob ")


def traced(spark, *rows):
    """Trace rows with the host they were taken on in front."""
    from pyspark.sql import functions as F

    frames = [trace_df(spark, [row]).withColumn("instance_host", F.lit(host)) for host, row in rows]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def test_stale_logins_and_clients_to_move(spark):
    events = traced(
        spark,
        ("OLD1", trace_row(login="corp\\BOB ", start="2024-06-01 10:20:00", host="WS1", app="App")),
        ("old1", trace_row(login="CORP\\bob", start="2024-06-01 11:20:00", host="ws1 ", app=None)),
        ("old1", trace_row(login="CORP\\amy", start="2023-06-01 10:20:00")),
        ("old1", trace_row(login="CORP\\bob", start="2024-07-01 10:20:00", host="OLD1")),
        ("old1", trace_row(login="CORP\\bob", start="2024-07-01 10:20:00", host="MONSRV01")),
        ("old2", trace_row(login="CORP\\bob", start="2023-07-01 10:20:00")),
    )
    logins = spark.createDataFrame(
        [("old1", "CORP\\Bob", False, False), ("old1", "CORP\\amy", False, False), ("old1", "sa", True, False), ("old2", "CORP\\bob", False, False), ("old3", "x", False, False)],
        "host string, name string, is_disabled boolean, is_system boolean",
    )
    stale = sorted(tuple(r) for r in cutover.stale_logins(logins, events, AS_OF).collect())
    assert stale == [("old1", "CORP\\amy", ts("2023-06-01 10:00:00"), True), ("old2", "CORP\\bob", ts("2023-07-01 10:00:00"), False), ("old3", "x", None, False)]
    hosts = spark.createDataFrame([("Old1.corp.example", "new1.corp.example", "corp.example")], "source_fqdn string, target_fqdn string, target_domain string")
    clients = sorted(tuple(r)[2:] for r in cutover.client_cutover_list(hosts, events, "MONSRV01", as_of=AS_OF).collect())
    assert clients == [("WS1", "App", 1, 1, ts("2024-06-01 10:00:00"), 1), ("ws1 ", "", 1, 1, ts("2024-06-01 11:00:00"), 1)]


def test_worst_shapes_sum_their_statements(spark):
    second = 1_000_000
    stats = spark.createDataFrame(
        [
            (b"p1", 0, b"s1", b"h1", 2, 4 * second, 3 * second, second, 4 * second),
            (b"p1", 9, b"s2", b"h1", 2, 8 * second, 5 * second, second, 8 * second),
            (b"p2", 0, b"s3", b"h1", 1, 9 * second, 9 * second, 9 * second, second),
            (b"p3", 0, b"s4", b"h2", 1, 30 * second, 30 * second, 30 * second, 30 * second),
        ],
        "plan_handle binary, statement_start_offset int, sql_handle binary, query_hash binary, execution_count long,"
        " total_elapsed_time long, max_elapsed_time long, min_elapsed_time long, total_worker_time long",
    )
    texts = spark.createDataFrame([(b"s1", "one"), (b"s2", "two"), (b"s3", None)], "sql_handle binary, text string")
    got = [(bytes(r["query_hash"]), r["statements"], r["plans"], r["executions"], float(r["total_elapsed_sec"]), float(r["avg_elapsed_sec"]), r["toxicity_reason"], r["qry_text"]) for r in triage.worst_query_shapes(stats, texts).collect()]
    assert got == [(b"h2", 1, 1, 1, 30.0, 30.0, "very_slow", None), (b"h1", 3, 2, 5, 21.0, 4.2, "ok", "two")]
