"""Ready-made collection jobs: load a folder's trace into a fresh audit store.

Each job makes its own store under the session's checkpoint folder
(``spark.checkpoint.dir``), so runs never share or overwrite each other's
tables, and returns what it reads back from the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.functions.text import norm_key
from auditlens.operators.quality import rejected_rows_by_file
from auditlens.operators.reports import access_report
from auditlens.operators.rules import excluded_hosts, legit_actions
from auditlens.operators.summary import host_excluded
from auditlens.plans.audit_jobs import trace_table
from auditlens.plans.settings import DEFAULT, Settings
from auditlens.schemas import CALLS_SCHEMA, INSTANCE_TRACE_SCHEMA
from auditlens.session import is_folder, new_work_dir
from auditlens.sources.audit_store import AuditStore
from auditlens.sources.tables import read_table
from auditlens.sources.trace import read_trace
from auditlens.sql_reports import register_sql_reports
from auditlens.streaming.audit_stream import audit_stream, refresh_access_report

TRACE_TABLE = "trace_events.parquet"


def new_store(spark: SparkSession, settings: Settings = DEFAULT) -> AuditStore:
    """An empty audit store with the estate's parameters recorded."""
    store = AuditStore(spark, new_work_dir(spark, "audit-store"))
    store.set_parameters(settings.parameters)
    return store


def loaded_store(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> AuditStore:
    store = new_store(spark, settings)
    store.load(trace_table(spark, tables_dir))
    return store


def hourly_audit_collection_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """One collection run over every trace file; the stored summary after it."""
    return loaded_store(spark, tables_dir, settings).summary()


def append_batch_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Store the audit rows per batch and return the stored rows with their ids."""
    return loaded_store(spark, tables_dir, settings).audit()


def incremental_summary_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The summary folded over batches in order, with the batches that fed each row.

    The fold of per-batch counts is associative, so folding batch after
    batch equals one grouped sum over every batch's partial counts; the
    first and last contributing batch come out of the same aggregate.
    """
    return loaded_store(spark, tables_dir, settings).summary(track_batches=True)


def summary_rebuild_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Recompute the summary from the whole audit store and make it the stored one."""
    store = loaded_store(spark, tables_dir, settings)
    store.rebuild()
    return store.summary()


def reset_collection_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Load everything, reset, and report the (empty) store sizes."""
    store = loaded_store(spark, tables_dir, settings)
    store.reset()
    return store.row_counts()


def _streamed_store(spark: SparkSession, tables_dir: str, settings: Settings, hooks=(), max_files_per_trigger=None) -> AuditStore:
    store = new_store(spark, settings)
    table = f"{tables_dir.rstrip('/')}/{TRACE_TABLE}"
    # A stream reads a folder: the table's own, or the one that its single file lies in.
    source, glob = (table, None) if is_folder(spark, table) else (tables_dir, TRACE_TABLE)
    query = audit_stream(spark, source, store, path_glob=glob, on_batch=hooks, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"trace stream failed: {query.exception()}")
    return store


def audit_stream_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stream the folder's trace files into a store; the final stored summary."""
    return _streamed_store(spark, tables_dir, settings).summary()


def streaming_transaction_summary_job(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Hourly call counts kept by the stream, without monitoring and instance hosts."""
    store = _streamed_store(spark, tables_dir, settings)
    hosts = excluded_hosts(store.parameters())
    calls = store.calls().filter(~host_excluded(F.col("host_name"), hosts))
    return calls.select(*CALLS_SCHEMA.fieldNames())


def streaming_access_report_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The access report refreshed after every micro-batch; the final one."""
    rules = read_table(spark, tables_dir, "ignore_rules")
    hook = refresh_access_report(rules, settings.parameters, settings.excluded_databases, settings.as_of)
    store = _streamed_store(spark, tables_dir, settings, hooks=[hook])
    legit = legit_actions(store.summary(), store.parameters(), settings.excluded_databases)
    return access_report(legit, rules, settings.as_of)


def rejected_rows_by_file_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Load everything, then count the reject table per trace file and reason."""
    return rejected_rows_by_file(loaded_store(spark, tables_dir, settings).rejects())


def daily_collection(store: AuditStore) -> DataFrame:
    """Per day with audit rows: summary rows, their hits, and the trace files that brought them."""
    day = F.to_date("date_hour").alias("day")
    hits = store.summary().groupBy(day).agg(F.count(F.lit(1)).alias("summary_rows"), F.sum("hits").alias("hits"))
    files = store.counts().groupBy(day).agg(F.count_distinct("trace_file").alias("trace_files"))
    return hits.join(files, "day")


def run_audit_cycles(
    spark: SparkSession, source: str, archive_dir: str, settings: Settings = DEFAULT, files_per_cycle: int = 4, cycles_per_merge: int = 2
) -> AuditStore:
    """Import the trace files in ``source`` cycle by cycle until none is left.

    Counts are merged into the stored summary as the cycles go, and each cycle
    moves the files of the one before, whose rows are stored, to ``archive_dir``.
    """
    store = new_store(spark, settings)
    query = audit_stream(
        spark, source, store, max_files_per_trigger=files_per_cycle, compact_every=cycles_per_merge, archive_dir=archive_dir
    )
    query.awaitTermination()
    return store


def collect_fleet(spark: SparkSession, source: str, store: AuditStore, format: str = "xml") -> DataFrame:
    """Import the trace exports of many instances; returns rows imported and rejected per instance.

    ``store`` has ``instance_host`` among its keys. Every host numbers its own
    files, so a file is known by its host and path, and collecting it again
    replaces it.
    """
    events = read_trace(spark, source, format, schema=INSTANCE_TRACE_SCHEMA)
    host = norm_key("instance_host")
    report = store.load(events.withColumn("trace_file", F.concat_ws(":", host, F.col("trace_file"))))
    of_host = F.substring_index("trace_file", ":", 1).alias("instance_host")
    return report.groupBy(of_host).agg(F.sum("rows_imported").alias("rows_imported"), F.sum("rows_rejected").alias("rows_rejected"))


def fleet_store(spark: SparkSession) -> AuditStore:
    """An empty store that keeps the summary of every instance apart."""
    return AuditStore(spark, new_work_dir(spark, "fleet-store"), extra_keys=["instance_host"])


def sql_reports_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily hits of every catalog database and the monitoring server's name, asked for in plain SQL."""
    summary = loaded_store(spark, tables_dir, settings).summary()
    register_sql_reports(spark, summary, read_table(spark, tables_dir, "database_catalog"), settings.parameters, settings.excluded_databases)
    return spark.sql(
        """SELECT c.name AS database_name, t.day, t.hits, audit_parameter('MonitoringServer') AS monitoring_server
        FROM database_catalog c,
          LATERAL database_trend(c.name, CAST(:first_hour AS TIMESTAMP_NTZ), CAST(:last_hour AS TIMESTAMP_NTZ)) t""",
        {"first_hour": str(settings.fleet_trend_start), "last_hour": str(settings.fleet_trend_end)},
    )
