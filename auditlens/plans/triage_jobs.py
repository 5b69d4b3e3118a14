"""Ready-made query-triage jobs over a folder of statistics snapshots.

Reads ``query_stats``, ``sql_texts``, ``exec_requests`` and
``exec_sessions`` from the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.operators import triage, workload
from auditlens.operators.reports import SYSTEM_DATABASES
from auditlens.plans.audit_jobs import trace_table
from auditlens.plans.settings import DEFAULT, Settings
from auditlens.sources.tables import read_table


def _stats(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "query_stats")


def query_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triage.query_metrics(_stats(spark, tables_dir))


def toxicity_reason_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triage.toxicity_reason(_stats(spark, tables_dir))


def query_concern_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triage.query_concern(_stats(spark, tables_dir))


def toxicity_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triage.toxicity_score(_stats(spark, tables_dir))


def eviction_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triage.eviction_statement(_stats(spark, tables_dir))


def exclude_sessions_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return triage.exclude_sessions(
        _stats(spark, tables_dir), read_table(spark, tables_dir, "exec_requests"), settings.own_session_id
    )


def search_queries_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return triage.search_queries(
        _stats(spark, tables_dir),
        read_table(spark, tables_dir, "sql_texts"),
        query_hash=settings.query_hash,
        search=settings.search,
    )


def query_search_by_hash_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return triage.search_queries(
        _stats(spark, tables_dir), read_table(spark, tables_dir, "sql_texts"), query_hash=settings.query_hash
    )


def query_search_by_text_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return triage.search_queries(
        _stats(spark, tables_dir), read_table(spark, tables_dir, "sql_texts"), search=settings.search
    )


def _find(spark: SparkSession, d: str, settings: Settings, **options) -> DataFrame:
    return triage.find_toxic_queries(
        _stats(spark, d),
        read_table(spark, d, "sql_texts"),
        read_table(spark, d, "exec_requests"),
        read_table(spark, d, "exec_sessions"),
        query_hash=settings.query_hash,
        search=settings.search,
        own_session_id=settings.own_session_id,
        **options,
    )


def find_toxic_queries_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return _find(spark, tables_dir, settings)


def toxic_queries_only_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return _find(spark, tables_dir, settings, toxic_only=True)


def triage_excluding_programs_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return _find(spark, tables_dir, settings, excluded_programs=settings.excluded_programs)


def worst_query_shapes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triage.worst_query_shapes(read_table(spark, tables_dir, "query_stats"), read_table(spark, tables_dir, "sql_texts"))


def database_references_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached statements that mention a user database of the catalog."""
    names = read_table(spark, tables_dir, "database_catalog").select(F.col("name").alias("database_name"))
    names = names.filter(~F.lower("database_name").isin(*SYSTEM_DATABASES))
    return triage.statement_references(_stats(spark, tables_dir), read_table(spark, tables_dir, "sql_texts"), names)


def query_load_by_login_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.query_load_by_login(trace_table(spark, tables_dir), _stats(spark, tables_dir), read_table(spark, tables_dir, "sql_texts"))


def statement_workload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.statement_workload(trace_table(spark, tables_dir))
