"""Ready-made access-audit jobs over a folder of tables.

Each job takes ``(spark, tables_dir)`` and reads ``trace_events`` (and, where
needed, ``ignore_rules`` and ``database_catalog``) from that folder. The
summary the reports use is the hourly rollup of all audit rows, computed on
the fly; stored collections are in ``auditlens.plans.collection_jobs``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.functions.text import like_match
from auditlens.functions.time import ntz_lit, one_year_before
from auditlens.operators import capture, quality, reports, rules, summary
from auditlens.operators.gaps import collection_gaps
from auditlens.plans.settings import DEFAULT, Settings
from auditlens.sources.tables import read_table
from auditlens.sources.trace import read_trace


def trace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trace rows of a tables folder, read with the trace schema."""
    return read_trace(spark, f"{tables_dir.rstrip('/')}/trace_events.parquet", "parquet")


def summary_of(
    spark: SparkSession,
    tables_dir: str,
    keep: Column | None = None,
    since: dt.datetime | None = None,
    until: dt.datetime | None = None,
) -> DataFrame:
    """The hourly summary of the audit rows of the folder's trace.

    ``keep`` tests the summary's names before anything is counted. ``since``
    and ``until`` bound the hours wanted; they become plain bounds on the event
    time, which reach the scan, so older files are skipped.
    """
    events = trace_table(spark, tables_dir)
    if since is not None:
        events = events.filter(F.col("start_time") >= ntz_lit(since))
    if until is not None:
        events = events.filter(F.col("start_time") < ntz_lit(until + dt.timedelta(hours=1)))
    return summary.hourly_summary(capture.audit_rows(events), keep=keep)


def legit_of(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT,
    keep: Column | None = None,
    since: dt.datetime | None = None,
) -> DataFrame:
    """Summary rows of real use, tested before they are counted."""
    legit = rules.legit_condition(settings.parameters, settings.excluded_databases)
    return summary_of(spark, tables_dir, legit if keep is None else legit & keep, since)


def databases_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of all databases with audit rows, from the columns of the capture rules alone."""
    audit = capture.audit_rows(trace_table(spark, tables_dir), with_batch_id=False)
    return audit.select("database_name").distinct()


def read_trace_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trace_table(spark, tables_dir)


def capture_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capture.capture_filter(trace_table(spark, tables_dir))


def normalize_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capture.normalize_events(trace_table(spark, tables_dir))


def hourly_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary_of(spark, tables_dir)


def transaction_summary_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    hosts = rules.excluded_hosts(settings.parameters)
    audit = capture.audit_rows(trace_table(spark, tables_dir), with_batch_id=False)
    return summary.transaction_summary(audit, excluded_hosts=hosts)


def transaction_summary_all_hosts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    audit = capture.audit_rows(trace_table(spark, tables_dir), with_batch_id=False)
    return summary.transaction_summary(audit, excluded_hosts=None)


def legit_actions_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return legit_of(spark, tables_dir, settings)


def apply_ignore_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.apply_ignore_rules(summary_of(spark, tables_dir), read_table(spark, tables_dir, "ignore_rules"))


def access_report_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    legit = legit_of(spark, tables_dir, settings, since=one_year_before(settings.as_of))
    return reports.access_report(legit, read_table(spark, tables_dir, "ignore_rules"), settings.as_of)


def access_report_for_database_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    wanted = like_match("database_name", settings.database_pattern, rtrim_value=True)
    legit = legit_of(spark, tables_dir, settings, wanted, one_year_before(settings.as_of))
    return reports.access_report(
        legit, read_table(spark, tables_dir, "ignore_rules"), settings.as_of, database=settings.database_pattern
    )


def _database(settings: Settings) -> Column:
    return reports.name_is("database_name", settings.database)


def database_activity_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.database_activity(summary_of(spark, tables_dir, _database(settings)), settings.database)


def database_legit_activity_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.database_legit_activity(
        legit_of(spark, tables_dir, settings, _database(settings)), settings.database
    )


def database_last_access_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    legit = legit_of(spark, tables_dir, settings, _database(settings), one_year_before(settings.as_of))
    return reports.database_last_access(legit, settings.database, settings.as_of)


def database_drilldown_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    s = summary_of(spark, tables_dir, _database(settings))
    legit = rules.legit_actions(s, settings.parameters, settings.excluded_databases)
    return reports.database_drilldown(s, legit, settings.database, settings.as_of)


def database_trend_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.database_trend(
        read_table(spark, tables_dir, "database_catalog"),
        summary_of(spark, tables_dir, _database(settings), min(settings.trend_start, settings.trend_end), settings.trend_end),
        settings.trend_start,
        settings.trend_end,
        settings.database,
        databases_seen(spark, tables_dir),
    )


def fleet_database_trend_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.fleet_database_trend(
        read_table(spark, tables_dir, "database_catalog"),
        summary_of(spark, tables_dir, None, settings.fleet_trend_start, settings.fleet_trend_end),
        settings.fleet_trend_start,
        settings.fleet_trend_end,
        databases_seen(spark, tables_dir),
    )


def unused_databases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unused_databases(read_table(spark, tables_dir, "database_catalog"), summary_of(spark, tables_dir))


def database_usage_overview_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    s = summary_of(spark, tables_dir)
    legit = rules.legit_actions(s, settings.parameters, settings.excluded_databases)
    return reports.database_usage_overview(read_table(spark, tables_dir, "database_catalog"), s, legit, settings.as_of)


def hourly_hits_by_database_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.hourly_hits_by_database(legit_of(spark, tables_dir, settings))


def trace_constraint_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_constraints(trace_table(spark, tables_dir))


def reject_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reject_counts(trace_table(spark, tables_dir))


def import_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.import_row_counts(trace_table(spark, tables_dir))


def late_event_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_event_report(capture.audit_rows(trace_table(spark, tables_dir)))


def login_activity_span_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.login_activity_span(legit_of(spark, tables_dir, settings))


def database_hourly_peaks_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return reports.database_hourly_peaks(legit_of(spark, tables_dir, settings))


def collection_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collection_gaps(trace_table(spark, tables_dir))
