"""Capture rules and cleaning of raw trace rows before they are stored.

The trace keeps schema-object-access events (class 114) on user databases
(id 5 and up) and leaves out the profiler's own traffic. Loading then drops
rows without host, time or database and cuts text columns to the widths of
the audit table. A host longer than the audit table's 30 characters cannot be
stored; such rows are sent to a reject table instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.text import first_chars, like_match
from auditlens.sources.trace import batch_id_from_file

OBJECT_ACCESS_EVENT = 114
FIRST_USER_DATABASE_ID = 5
PROFILER_APP_PATTERN = "SQL Server Profiler%"

# Widths of the audit table's text columns, in characters.
AUDIT_WIDTHS = {
    "host_name": 30,
    "application_name": 100,
    "login_name": 255,
    "database_name": 50,
    "text_data": 1000,
}
REQUIRED_AUDIT_COLUMNS = ("host_name", "start_time", "database_name")


def capture_condition(
    event_class: int = OBJECT_ACCESS_EVENT,
    min_database_id: int = FIRST_USER_DATABASE_ID,
    excluded_app: str | None = PROFILER_APP_PATTERN,
) -> Column:
    """Predicate of the capture rules (a NULL database id fails)."""
    cond = (F.col("event_class") == event_class) & (F.col("database_id") >= min_database_id)
    if excluded_app:
        app = F.col("application_name")
        cond = cond & (app.isNull() | ~like_match(app, excluded_app))
    return cond


def capture_filter(
    events: DataFrame,
    event_class: int = OBJECT_ACCESS_EVENT,
    min_database_id: int = FIRST_USER_DATABASE_ID,
    excluded_app: str | None = PROFILER_APP_PATTERN,
) -> DataFrame:
    """Keep the events the trace would capture; values are unchanged.

    The class and database-id tests are plain comparisons, so they reach the
    Parquet scan as pushed filters.
    """
    return events.filter(capture_condition(event_class, min_database_id, excluded_app))


def normalize_events(events: DataFrame) -> DataFrame:
    """Drop rows missing host, time or database; cut text to audit widths.

    The host is neither cut nor trimmed (a long host is a rejected row, not a
    shortened one); ``spid`` is dropped; duplicates are kept.
    """
    kept = events.dropna(subset=list(REQUIRED_AUDIT_COLUMNS))
    cut = {
        name: first_chars(name, width)
        for name, width in AUDIT_WIDTHS.items()
        if name != "host_name" and name in events.columns
    }
    out = kept.withColumns(cut)
    return out.drop("spid") if "spid" in out.columns else out


def host_fits() -> Column:
    """The stored host must fit the audit table's host width."""
    return F.char_length("host_name") <= AUDIT_WIDTHS["host_name"]


def audit_rows(events: DataFrame, with_batch_id: bool = True) -> DataFrame:
    """Trace rows as they are stored: captured, cleaned, host width checked.

    With ``with_batch_id`` the import batch (the number of the trace file) is
    added as ``batch_id``.
    """
    rows = normalize_events(capture_filter(events)).filter(host_fits())
    if with_batch_id and "trace_file" in rows.columns:
        rows = rows.withColumn("batch_id", batch_id_from_file("trace_file"))
    return rows


def rejected_rows(events: DataFrame) -> DataFrame:
    """Captured, complete rows that cannot be stored, with the reason."""
    rows = normalize_events(capture_filter(events)).filter(~host_fits())
    rows = rows.withColumn("reason", F.lit("long_host_name"))
    if "trace_file" in rows.columns:
        rows = rows.withColumn("batch_id", batch_id_from_file("trace_file"))
    return rows
