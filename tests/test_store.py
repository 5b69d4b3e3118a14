"""The audit store: replays, resets, compaction, streaming and trace readers."""

import os

import pytest
from pyspark.sql import functions as F

from auditlens.operators import capture, reports, summary
from auditlens.plans import collection_jobs
from auditlens.schemas import INSTANCE_TRACE_SCHEMA, TRACE_SCHEMA
from auditlens.session import default_parallelism
from auditlens.sources.audit_store import AuditStore
from auditlens.sources.trace import read_trace
from auditlens.sql_reports import register_sql_reports
from tests.rows import trace_df, trace_row

PARAMS = {"MonitoringServer": "MON01", "SQLInstanceName": "DB01"}


def sample_rows():
    rows = []
    seq = 0
    for batch in range(1, 6):
        for i in range(6):
            seq += 1
            hour = 8 + batch + (i % 3)
            if batch == 4 and i == 0:
                hour = 5  # a late row: older than hours of earlier batches
            rows.append(
                trace_row(
                    host=["WS1", "ws1 ", "WS2"][i % 3],
                    app=[None, "", "App"][i % 3],
                    login="CORP\\bob" if i % 2 else None,
                    start=f"2024-06-01 {hour:02d}:{10 + i:02d}:00",
                    seq=seq,
                    trace_file=f"/t/txn_audit_{batch}.trc",
                )
            )
    rows.append(trace_row(host="h" * 31, seq=999, trace_file="/t/txn_audit_2.trc"))
    rows.append(rows[3])  # an exact copy is a real second hit
    return rows


def as_set(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture()
def trace(spark):
    return trace_df(spark, sample_rows())


def one_shot(trace):
    return as_set(summary.hourly_summary(capture.audit_rows(trace)))


def test_load_numbers_rows_and_rejects_long_hosts(spark, trace, work_dir):
    store = AuditStore(spark, work_dir)
    report = {r["batch_id"]: (r["rows_imported"], r["rows_rejected"]) for r in store.load(trace).collect()}
    assert report[2] == (6, 1) and report[1] == (7, 0)
    assert store.last_import == {"rows_imported": 31, "rows_rejected": 1}
    audit = store.audit().orderBy("id").collect()
    assert [r["id"] for r in audit] == list(range(1, len(audit) + 1))
    keys = [(r["batch_id"], r["start_time"]) for r in audit]
    assert keys == sorted(keys)
    assert [r["reason"] for r in store.rejects().collect()] == ["long_host_name"]
    assert as_set(store.summary()) == one_shot(trace)


def test_replay_replaces_its_own_batch(spark, trace, work_dir):
    store = AuditStore(spark, work_dir)
    store.load(trace)
    before = as_set(store.summary())
    audit_before = store.audit().count()
    store.load(trace.filter(F.col("trace_file").endswith("_2.trc")))
    assert as_set(store.summary()) == before
    assert store.audit().count() == audit_before


def test_rerunning_batches_leaves_the_audit_table_unchanged(spark, trace, work_dir):
    store = AuditStore(spark, work_dir)
    store.load(trace)
    before = as_set(store.audit())
    store.load(trace.filter(F.col("trace_file").endswith("_2.trc") | F.col("trace_file").endswith("_4.trc")))
    assert as_set(store.audit()) == before
    # A batch whose rows changed gets a new id range after all others.
    changed = trace.filter(F.col("trace_file").endswith("_1.trc")).limit(3)
    store.load(changed)
    ids = sorted(r["id"] for r in store.audit().filter(F.col("batch_id") == 1).collect())
    assert ids == list(range(len(before) + 1, len(before) + 4))


def test_batches_in_any_grouping_and_order_give_the_same_summary(spark, trace, work_dir):
    store = AuditStore(spark, work_dir)
    for n in (5, 3, 1, 4, 2):
        store.load(trace.filter(F.col("trace_file").endswith(f"_{n}.trc")))
    assert as_set(store.summary()) == one_shot(trace)
    tracked = {r["hits"]: (r["first_batch_id"], r["last_batch_id"]) for r in store.summary(track_batches=True).collect()}
    assert all(first <= last for first, last in tracked.values())


@pytest.mark.parametrize("split", [1, 3, 5])
def test_compaction_does_not_depend_on_the_split(spark, trace, work_dir, split):
    store = AuditStore(spark, work_dir)
    b = F.regexp_extract("trace_file", r"(\d+)\.trc$", 1).cast("int")
    store.load(trace.filter(b <= split))
    store.compact()
    store.load(trace.filter(b > split))
    assert as_set(store.summary()) == one_shot(trace)
    assert as_set(store.compact(), ["date_hour", "database_name", "host_name", "login_name", "application_name", "hits"]) == one_shot(trace)
    stored = spark.read.parquet(store.path("summary"))
    assert "day" in stored.columns and stored.agg(F.max("last_batch_id")).first()[0] == 5


def test_a_load_that_died_before_its_log_is_never_read(spark, trace, work_dir):
    store = AuditStore(spark, work_dir)
    store.load(trace)
    before = as_set(store.summary())
    # Leave counts and rows of a new file without its entry among the imports, as a load killed mid-way would.
    for table in ("counts", "audit"):
        rows = spark.read.parquet(store.path(table)).filter("trace_file LIKE '%_1.trc'")
        rows = rows.withColumns({"trace_file": F.lit("/t/txn_audit_6.trc"), "batch_id": F.lit(6).cast("long"), "load": F.col("load") + 1})
        assert rows.count() > 0
        rows.checkpoint().write.mode("append").partitionBy("load").parquet(store.path(table))
    assert as_set(store.summary()) == before
    store.load(trace.filter(F.col("trace_file").endswith("_3.trc")))
    assert as_set(store.summary()) == before and store.audit().count() == sum(row[-1] for row in before)


def test_the_files_of_a_load_do_not_grow_with_its_trace_files(spark, work_dir):
    rows = [trace_row(seq=n, trace_file=f"/t/txn_audit_{n}.trc") for n in range(1, 61)]
    store = AuditStore(spark, work_dir)
    store.load(trace_df(spark, rows))
    for table in ("audit", "counts"):
        stored = [name for _, _, names in os.walk(store.path(table)) for name in names if name.endswith(".parquet")]
        assert 0 < len(stored) <= default_parallelism(spark), table
    # One batch of them, loaded again with another row, replaces itself only.
    store.load(trace_df(spark, [rows[6], rows[6]]))
    counted = {r["batch_id"]: r["count"] for r in store.audit().groupBy("batch_id").count().collect()}
    assert counted == {n: 1 + (n == 7) for n in range(1, 61)}


def test_rebuild_equals_merging_batches(spark, trace, work_dir):
    store = AuditStore(spark, work_dir)
    store.load(trace)
    store.rebuild()
    assert as_set(store.summary()) == one_shot(trace)


def test_reset_starts_numbering_again_and_keeps_parameters(spark, trace, work_dir):
    store = AuditStore(spark, work_dir)
    store.set_parameters(PARAMS)
    store.load(trace)
    first_ids = sorted(r["id"] for r in store.audit().collect())
    store.reset()
    assert {r["store"]: r["row_count"] for r in store.row_counts().collect()} == {"audit": 0, "summary": 0}
    assert dict(store.parameters().collect()) == PARAMS
    store.load(trace)
    assert sorted(r["id"] for r in store.audit().collect()) == first_ids
    assert as_set(store.summary()) == one_shot(trace)


def test_replace_mode_keeps_only_the_newest_batch(spark, trace, work_dir):
    store = AuditStore(spark, work_dir)
    store.load(trace)
    store.load(trace.filter(~F.col("trace_file").endswith("_5.trc")), mode="replace")
    assert {r["batch_id"] for r in store.audit().collect()} == {4}
    store.load(trace.filter(F.col("trace_file").endswith("_5.trc")))
    assert {r["batch_id"] for r in store.audit().collect()} == {4, 5}
    assert as_set(store.summary()) == one_shot(trace)


def numbered(trace, *numbers):
    return trace.filter(F.regexp_extract("trace_file", r"(\d+)\.trc$", 1).cast("int").isin(*numbers))


@pytest.mark.parametrize("maintain", ["compact", "rebuild"])
def test_files_that_arrive_or_are_replayed_after_a_snapshot_count(spark, work_dir, maintain):
    one = [trace_row(seq=n, start=f"2024-06-0{n} 10:00:00", trace_file=f"/t/txn_audit_{n}.trc") for n in range(1, 6)]
    trace = trace_df(spark, one)
    store = AuditStore(spark, work_dir)
    store.load(numbered(trace, 1, 2, 4, 5))
    getattr(store, maintain)()
    store.load(numbered(trace, 3))
    hits = lambda: sum(r["hits"] for r in store.summary().collect())
    assert hits() == 5
    getattr(store, maintain)()
    assert hits() == 5
    # A corrected file 2 with three rows, one of them on the day of file 4.
    fixed = [trace_row(seq=20 + n, start=f"2024-06-0{d} 11:00:00", trace_file="/t/txn_audit_2.trc") for n, d in enumerate((2, 2, 4))]
    store.load(trace_df(spark, fixed))
    assert hits() == 7 and store.audit().count() == 7
    getattr(store, maintain)()
    assert hits() == 7
    # And one whose rows are all gone.
    store.load(trace_df(spark, [trace_row(event_class=10, trace_file="/t/txn_audit_2.trc")]))
    assert hits() == 4 and store.audit().count() == 4


def test_files_without_a_number_are_stored_and_do_not_replace_each_other(spark, work_dir):
    names = ["/t/audit.trc", "/t/other.trc", "/t/txn_audit_99999999999999999999999.trc", "/t/txn_audit_1.trc"]
    rows = [trace_row(seq=k, trace_file=name) for k, name in enumerate(names * 2)] + [trace_row(host="h" * 31, trace_file=names[0])]
    store = AuditStore(spark, work_dir)
    for name in names:
        report = store.load(trace_df(spark, [r for r in rows if r[-1] == name])).collect()
        assert [(r["trace_file"], r["rows_imported"], r["rows_rejected"]) for r in report] == [(name, 2, int(name == names[0]))]
    audit = store.audit().collect()
    assert len(audit) == 8 and len({r["id"] for r in audit}) == 8
    assert {r["batch_id"] for r in audit} == {None, 1}
    assert store.rejects().count() == 1 and sum(r["hits"] for r in store.summary().collect()) == 8


def write_files(spark, rows, folder, name):
    """One export file per trace file, directly in the watched folder."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    table = pa.Table.from_pylist(
        [dict(zip(TRACE_SCHEMA.fieldNames(), r)) for r in rows],
        schema=pa.schema(
            [
                ("event_sequence", pa.int64()), ("event_class", pa.int32()), ("host_name", pa.string()),
                ("application_name", pa.string()), ("login_name", pa.string()), ("start_time", pa.timestamp("us")),
                ("database_name", pa.string()), ("database_id", pa.int32()), ("spid", pa.int32()),
                ("text_data", pa.string()), ("trace_file", pa.string()),
            ]
        ),
    )
    pq.write_table(table, os.path.join(folder, name + ".parquet"))


def test_streams_read_tables_of_several_parts(spark, small_dir, work_dir):
    from auditlens.plans import audit_jobs, collection_jobs

    read_trace(spark, f"{small_dir}/trace_events.parquet").repartition(3).write.parquet(f"{work_dir}/trace_events.parquet")
    spark.read.parquet(f"{small_dir}/ignore_rules.parquet").write.parquet(f"{work_dir}/ignore_rules.parquet")
    for stream, batch in (
        (collection_jobs.audit_stream_job, audit_jobs.hourly_summary_job),
        (collection_jobs.streaming_transaction_summary_job, audit_jobs.transaction_summary_job),
        (collection_jobs.streaming_access_report_job, audit_jobs.access_report_job),
    ):
        want = batch(spark, small_dir)
        assert as_set(stream(spark, work_dir), want.columns) == as_set(want) != []


def test_trace_reader_accepts_csv_json_and_parquet(spark, work_dir):
    rows = sample_rows()[:5] + [trace_row(text='multi\nline, "quoted"', seq=77)]
    df = trace_df(spark, rows)
    df.write.parquet(f"{work_dir}/p")
    df.write.options(
        header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(f"{work_dir}/c")
    df.write.json(f"{work_dir}/j")
    df.write.format("xml").options(rowTag="event", rootTag="events").save(f"{work_dir}/x")
    want = as_set(df)
    with open(f"{work_dir}/spaced.csv", "w") as fh:
        fh.write(",".join(TRACE_SCHEMA.fieldNames()) + "\n")
        fh.write("1,114,WS1,,,2024-06-01 09:10:00.123456,Ledger,7,60,SELECT 1,/t/txn_audit_1.trc\n")
    (spaced,) = read_trace(spark, f"{work_dir}/spaced.csv", "csv").collect()
    assert spaced["start_time"].microsecond == 123456 and spaced["application_name"] is None
    for fmt, path in (("parquet", "p"), ("csv", "c"), ("json", "j"), ("xml", "x")):
        got = read_trace(spark, f"{work_dir}/{path}", fmt)
        assert got.schema == TRACE_SCHEMA
        assert as_set(got) == want, fmt


def test_trace_reader_fills_missing_columns_with_null(spark, work_dir):
    df = trace_df(spark, sample_rows()[:3]).drop("text_data", "spid")
    df.write.parquet(f"{work_dir}/narrow")
    got = read_trace(spark, f"{work_dir}/narrow")
    assert got.filter(F.col("text_data").isNotNull() | F.col("spid").isNotNull()).count() == 0
    assert got.count() == 3


def test_stream_reads_the_same_rows_as_a_batch(spark, work_dir):
    df = trace_df(spark, sample_rows())
    df.write.parquet(f"{work_dir}/src")
    stream = read_trace(spark, f"{work_dir}/src", stream=True)
    q = stream.writeStream.format("memory").queryName("trace_rows_test").trigger(availableNow=True).start()
    q.awaitTermination()
    assert as_set(spark.table("trace_rows_test")) == as_set(df)


def test_xml_keeps_every_character_as_a_batch_and_as_a_stream(spark, work_dir):
    texts = [None, "", " ", " a ", "x\r\ny\rz\nw\t", "<b>&amp;</b> ]]> \"q\" '", "é😀", "null"]
    df = trace_df(spark, [trace_row(app=t, text=t, seq=k) for k, t in enumerate(texts)])
    df.write.format("xml").options(rowTag="event", rootTag="events").save(f"{work_dir}/x")
    assert as_set(read_trace(spark, f"{work_dir}/x", "xml")) == as_set(df)
    rows = read_trace(spark, f"{work_dir}/x", "xml", stream=True)
    rows.writeStream.format("memory").queryName("xml_rows_test").trigger(availableNow=True).start().awaitTermination()
    assert as_set(spark.table("xml_rows_test")) == as_set(df)


def test_a_fleet_keeps_instances_with_equal_file_names_apart(spark, work_dir):
    rows = [("OLD1", *trace_row()), ("old1 ", *trace_row(seq=2)), ("old2", *trace_row()), ("old2", *trace_row(host="h" * 31))]
    df = spark.createDataFrame(rows, INSTANCE_TRACE_SCHEMA)
    store = AuditStore(spark, f"{work_dir}/store", extra_keys=["instance_host"])
    for name, part in (("a", df.filter("trim(lower(instance_host)) = 'old1'")), ("b", df.filter("instance_host = 'old2'")), ("b", None)):
        if part is not None:
            part.write.format("xml").options(rowTag="event", rootTag="events").save(f"{work_dir}/{name}")
        report = collection_jobs.collect_fleet(spark, f"{work_dir}/{name}", store)
    assert [tuple(r) for r in report.collect()] == [("old2", 1, 1)]
    for _ in range(2):
        assert as_set(store.summary(), ["instance_host", "hits"]) == [("OLD1", 2), ("old2", 1)]
        store.compact()
    assert store.rejects().count() == 1


def test_cycles_merge_and_archive_while_late_parts_arrive(spark, trace, work_dir):
    source, archive = f"{work_dir}/incoming", f"{work_dir}/archive"
    trace.repartition(7).write.parquet(source)
    given = {name for name in os.listdir(source) if name.endswith(".parquet")}
    store = collection_jobs.run_audit_cycles(spark, source, archive, files_per_cycle=2)
    assert as_set(store.summary()) == one_shot(trace)
    (day,) = collection_jobs.daily_collection(store).collect()
    assert (day["summary_rows"], day["hits"], day["trace_files"]) == (len(one_shot(trace)), 31, 5)
    moved = {name for _, _, names in os.walk(archive) for name in names if name.endswith(".parquet")}
    left = {name for name in os.listdir(source) if name.endswith(".parquet")}
    assert moved and moved | left == given and not moved & left


def test_reports_answer_plain_sql(spark, trace, work_dir):
    rows = summary.hourly_summary(capture.audit_rows(trace)).checkpoint()
    catalog = spark.createDataFrame([(7, "ledger", 0), (8, "Idle", 0)], "database_id int, name string, state int")
    register_sql_reports(spark, rows, catalog, PARAMS)
    first, last = "TIMESTAMP_NTZ '2024-06-01 00:00:00'", "TIMESTAMP_NTZ '2024-06-01 10:00:00'"
    one = lambda sql: [tuple(r) for r in spark.sql(sql).collect()]
    assert one("SELECT audit_parameter('monitoringserver '), audit_parameter('other')") == [("MON01", None)]
    hits = sum(r["hits"] for r in rows.filter("date_hour <= '2024-06-01 10:00:00'").collect())
    found = one(f"SELECT c.name, t.hits FROM database_catalog c, LATERAL database_trend(c.name, {first}, {last}) t")
    trend = reports.database_trend(catalog, rows, "2024-06-01 00:00:00", "2024-06-01 10:00:00", "Ledger").collect()
    assert found == [("ledger", hits)] == [(r["database_name"], r["hits"]) for r in trend]
    assert sum(r[3] for r in one(f"SELECT * FROM database_users('LEDGER', {first})")) == 31
    assert one(f"SELECT * FROM database_users('Idle', {first})") == []
