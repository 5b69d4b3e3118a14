"""What applications ask of the databases: statements without their values, and whose they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.text import norm_key
from auditlens.operators.capture import audit_rows
from auditlens.operators.summary import summary_key_values

_WORD = r"\p{L}\p{N}_@#$"
# Stands for what is being replaced; no text has this character.
_MARK = "\uffff"


def statement_shape(text: Column) -> Column:
    """A statement without the values it carries, so that its repetitions become equal.

    Of a call of ``sp_executesql`` only the statement that it runs stays. Then
    quoted texts, numbers and whole lists of them become ``?``, letters lower
    case, runs of white space one space, and semicolons at the ends go.
    """
    # Two quotes within a quoted text stand for one. Patterns without repeated groups
    # are used throughout, as those would exhaust the stack on long statements, and
    # each begins with the rarest character, before it looks at what stands in front.
    after = F.regexp_extract(text, rf"(?is)sp_executesql(?<![{_WORD}]sp_executesql)(?![{_WORD}])[^']*+('.*)", 1)
    inner = F.substring_index(F.replace(F.substring(after, 2, 1 << 30), F.lit("''"), F.lit(_MARK)), "'", 1)
    text = F.lower(F.when(after != "", F.replace(inner, F.lit(_MARK), F.lit("'"))).otherwise(text))
    for pattern, new in (
        (r"'[^']*+(?:'|\z)", _MARK),  # a text with quotes in it gives several marks in a row
        (rf"(?:n(?<![{_WORD}]n))?{_MARK}+", "?"),
        (rf"[0-9](?<![{_WORD}][0-9])[{_WORD}]*", "?"),
        (r"(?<=\?)\s*+,\s*+(?=\?)", _MARK),
        (rf"{_MARK}\?", ""),
        (r"\s+", " "),
    ):
        text = F.regexp_replace(text, pattern, new)
    return F.trim(text, F.lit(" ;"))


def _audited(events: DataFrame) -> DataFrame:
    """Audit rows by the summary's names, with the time and the shape of their whole text."""
    rows = audit_rows(events.withColumn("_text", F.col("text_data")), with_batch_id=False)
    names = summary_key_values(rows)
    del names["date_hour"]
    return rows.select("start_time", statement_shape(F.col("_text")).alias("statement"), *[v.alias(k) for k, v in names.items()])


def statement_workload(events: DataFrame) -> DataFrame:
    """The distinct statements run on each database: how often, by how many logins and clients, and when.

    Equal statements of one client and login are counted before the shuffle, so a
    busy application costs a row per task and statement.
    """
    rows = _audited(events.filter(F.col("text_data").isNotNull()))
    exact = rows.groupBy("database_name", "statement", norm_key("login_name").alias("_login"), norm_key("host_name").alias("_client")).agg(
        F.count(F.lit(1)).alias("events"), F.min("start_time").alias("first_seen"), F.max("start_time").alias("last_seen")
    )
    return exact.groupBy(norm_key("database_name").alias("_database"), "statement").agg(
        F.min("database_name").alias("database_name"),
        F.sum("events").alias("events"),
        F.count_distinct("_login").alias("logins"),
        F.count_distinct("_client").alias("clients"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ).select("database_name", "statement", "events", "logins", "clients", "first_seen", "last_seen")


def query_load_by_login(events: DataFrame, stats: DataFrame, texts: DataFrame) -> DataFrame:
    """The time of all cached statements, shared out among the logins and applications that ran them.

    A statement's time is divided equally among the audit rows that have it.
    Time of statements that no audit row has goes to one row without a login, so
    the sums are those of the statistics. ``top_statement`` costs its login most.
    """
    times = ("total_elapsed_time", "total_worker_time")
    shapes = texts.select("sql_handle", statement_shape(F.col("text")).alias("statement"))
    cost = stats.join(shapes, "sql_handle", "left").groupBy("statement").agg(*[F.sum(c).alias(c) for c in times])
    exact = _audited(events).groupBy("login_name", "application_name", "statement").agg(F.count(F.lit(1)).alias("events"))
    users = exact.groupBy(norm_key("login_name").alias("_login"), norm_key("application_name").alias("_app"), "statement").agg(
        F.min("login_name").alias("login_name"), F.min("application_name").alias("application_name"), F.sum("events").alias("events")
    )
    runs = users.groupBy("statement").agg(F.sum("events").alias("runs"))
    priced = cost.join(runs, "statement", "left")
    known = priced.filter(F.col("runs").isNotNull())
    share = lambda c: F.coalesce(F.col(c) * F.col("events") / F.col("runs"), F.lit(0.0))
    shared = users.join(known, "statement", "left").withColumns({"_elapsed": share(times[0]), "_cpu": share(times[1])})
    loads = shared.groupBy("_login", "_app").agg(
        F.min("login_name").alias("login_name"),
        F.min("application_name").alias("application_name"),
        F.sum("events").alias("events"),
        (F.sum("_elapsed") / 1e6).alias("elapsed_sec"),
        (F.sum("_cpu") / 1e6).alias("cpu_sec"),
        F.max_by("statement", F.when(F.col("_elapsed") > 0, F.col("_elapsed"))).alias("top_statement"),
    ).drop("_login", "_app")
    nobody = priced.filter(F.col("runs").isNull()).agg(
        F.count(F.lit(1)).alias("_n"), *[(F.sum(c) / 1e6).alias(name) for c, name in zip(times, ("elapsed_sec", "cpu_sec"))]
    ).filter("_n > 0").drop("_n").withColumn("events", F.lit(0).cast("long"))
    return loads.unionByName(nobody, allowMissingColumns=True)
