"""Statements and their load, on small tables worked out by hand."""

import pytest
from pyspark.sql import functions as F

from auditlens.operators.workload import query_load_by_login, statement_shape, statement_workload
from tests.rows import trace_df, trace_row, ts

SHAPES = {
    "SELECT * FROM T WHERE a = 'it''s' AND b = 12 ;": "select * from t where a = ? and b = ?",
    "select x1, n'a', N'b' , 3.5 from #t2 where c in (1, 2,\n 0x1F)": "select x1, ?.? from #t2 where c in (?)",
    "EXEC sp_executesql N'SELECT ''a'', @p  FROM t', N'@p int', @p = 4": "select ?, @p from t",
    "exec my_sp_executesql 'a'": "exec my_sp_executesql ?",
    "select 'never closed; select 5": "select ?",
    ";; \t": "",
    "select 1a, b1, @1 -- ünï": "select ?, b1, @1 -- ünï",
    "SP_EXECUTESQL @stmt": "sp_executesql @stmt",
}


def test_shapes(spark):
    rows = spark.createDataFrame([(t,) for t in [*SHAPES, None]], "text string")
    assert dict(tuple(r) for r in rows.select("text", statement_shape(F.col("text"))).collect()) == SHAPES | {None: None}
    long = spark.createDataFrame([("select '" + "x''" * 20_000 + "' , " + "7, " * 20_000 + "8",)], "text string")
    assert long.select(statement_shape(F.col("text"))).first()[0] == "select ?"


@pytest.fixture()
def events(spark):
    return trace_df(spark, [
        trace_row(text="select 1", start="2024-06-01 10:00:00"),
        trace_row(text="SELECT 2;", start="2024-06-01 09:30:00", login="corp\\BOB ", database="LEDGER", host="ws2"),
        trace_row(text="select 3", login=None, app=None),
        trace_row(text="select x"), trace_row(text="select x"), trace_row(text=None),
        trace_row(text="select 4", event_class=10),
    ])


def test_workload(events):
    assert sorted(map(tuple, statement_workload(events).collect())) == [
        ("LEDGER", "select ?", 3, 2, 2, ts("2024-06-01 09:30:00"), ts("2024-06-01 10:00:00")),
        ("Ledger", "select x", 2, 1, 1, ts("2024-06-01 10:00:00"), ts("2024-06-01 10:00:00")),
    ]


def test_load(spark, events):
    stats = spark.createDataFrame(
        [(b"a", 3_000_000, 600_000), (b"b", 3_000_000, 0), (b"c", 1_000_000, 1_000_000), (b"d", 500_000, 0), (b"e", 250_000, 0)],
        "sql_handle binary, total_elapsed_time long, total_worker_time long",
    )
    texts = spark.createDataFrame([(b"a", "Select 77"), (b"b", "select 'z'"), (b"c", "SELECT X"), (b"d", "drop t"), (b"e", None)], "sql_handle binary, text string")
    found = query_load_by_login(events, stats, texts)
    columns = ["login_name", "application_name", "events", "elapsed_sec", "cpu_sec", "top_statement"]
    assert sorted((tuple(r) for r in found.select(columns).collect()), key=str) == sorted([
        ("CORP\\bob", "App", 5, 5.0, 1.4, "select ?"), ("", "", 1, 2.0, 0.2, "select ?"), (None, None, 0, 0.75, 0.0, None),
    ], key=str)
    assert query_load_by_login(events, stats.filter("false"), texts).count() == 2
