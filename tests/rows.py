"""Small hand-built tables for the edge-case tests."""

from __future__ import annotations

import datetime as dt

from auditlens.schemas import SUMMARY_SCHEMA, TRACE_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def trace_row(
    host="WS1",
    app="App",
    login="CORP\\bob",
    start="2024-06-01 10:00:00",
    database="Ledger",
    database_id=7,
    event_class=114,
    seq=1,
    text="SELECT 1",
    trace_file="/traces/SRV/txn_audit_1.trc",
    spid=60,
):
    return (
        seq,
        event_class,
        host,
        app,
        login,
        ts(start) if start else None,
        database,
        database_id,
        spid,
        text,
        trace_file,
    )


def trace_df(spark, rows):
    return spark.createDataFrame(rows, TRACE_SCHEMA)


def summary_row(hour, database="Ledger", host="WS1", login="CORP\\bob", app="App", hits=1):
    return (ts(hour), database, host, login, app, hits)


def summary_df(spark, rows):
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)
