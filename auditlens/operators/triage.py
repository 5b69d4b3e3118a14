"""Query triage over snapshots of cached statement statistics.

Statistics are cumulative counters per cached statement, in microseconds.
Every label and score works on exact integers: averages are integer
divisions first (``total div count``), seconds are exact decimals with six
places, and the score is computed in ``decimal(38,0)`` so no floating point
ever decides a threshold.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.text import like_match, norm_key
from auditlens.operators.like_join import like_pairs

DIAGNOSTIC_PATTERN = "%dm_exec_query_stats%"

STATS_COLUMNS = [
    "plan_handle",
    "statement_start_offset",
    "sql_handle",
    "query_hash",
    "execution_count",
    "total_elapsed_time",
    "max_elapsed_time",
    "min_elapsed_time",
    "total_worker_time",
    "total_logical_reads",
    "last_execution_time",
]
METRIC_COLUMNS = [
    "plan_handle",
    "statement_start_offset",
    "query_hash",
    "execution_count",
    "total_elapsed_sec",
    "max_elapsed_sec",
    "min_elapsed_sec",
    "avg_elapsed_sec",
    "total_cpu_sec",
    "avg_cpu_sec",
    "avg_logical_reads",
    "last_execution_time",
]
TRIAGE_COLUMNS = [
    "plan_handle",
    "query_hash",
    "execution_count",
    "max_elapsed_sec",
    "avg_elapsed_sec",
    "avg_cpu_sec",
    "avg_logical_reads",
    "last_execution_time",
    "toxicity_reason",
    "concern",
    "toxicity_score",
    "free_proc_statement",
    "qry_text",
]

MICROS = 1_000_000
SECONDS = "decimal(38,6)"
# Thresholds, in microseconds, of the reason and concern labels.
VERY_SLOW_US = 30 * MICROS
RARE_EXPENSIVE_US = 5 * MICROS
MAX_10S_US = 10 * MICROS
RARE_3S_US = 3 * MICROS
RARE_COUNT = 3
SCORE_LIMIT = 100_000_000


def avg_micros(total: str) -> Column:
    """``total div execution_count`` in whole microseconds (NULL for count 0)."""
    n = F.col("execution_count")
    return F.when(n != 0, F.expr(f"`{total}` div execution_count"))


def micros_to_seconds(c: Column) -> Column:
    return (c.cast("decimal(38,0)") / F.lit(MICROS)).cast(SECONDS)


def query_metrics(stats: DataFrame) -> DataFrame:
    """Elapsed, CPU and read metrics in exact seconds and per-execution averages."""
    avg_elapsed = avg_micros("total_elapsed_time")
    avg_cpu = avg_micros("total_worker_time")
    return stats.select(
        "plan_handle",
        "statement_start_offset",
        "query_hash",
        "execution_count",
        micros_to_seconds(F.col("total_elapsed_time")).alias("total_elapsed_sec"),
        micros_to_seconds(F.col("max_elapsed_time")).alias("max_elapsed_sec"),
        micros_to_seconds(F.col("min_elapsed_time")).alias("min_elapsed_sec"),
        micros_to_seconds(avg_elapsed).alias("avg_elapsed_sec"),
        micros_to_seconds(F.col("total_worker_time")).alias("total_cpu_sec"),
        micros_to_seconds(avg_cpu).alias("avg_cpu_sec"),
        avg_micros("total_logical_reads").alias("avg_logical_reads"),
        "last_execution_time",
    )


def _wide(c: Column) -> Column:
    # Products of microsecond counts are compared in decimal(38,0), so no
    # value, however large, overflows under ANSI arithmetic.
    return c.cast("decimal(38,0)")


def reason_expr() -> Column:
    """First matching reason a statement misbehaves (ASCII codes)."""
    n = F.col("execution_count")
    a = _wide(avg_micros("total_elapsed_time"))
    c = _wide(avg_micros("total_worker_time"))
    m = _wide(F.col("max_elapsed_time"))
    return (
        F.when(m >= a * 10, "outlier")
        .when(m >= VERY_SLOW_US, "very_slow")
        .when((n <= RARE_COUNT) & (a >= RARE_EXPENSIVE_US), "rare_expensive")
        .when(a >= c * 5, "waiting")
        .otherwise("ok")
    )


def concern_expr() -> Column:
    """First matching concern, or ``''``; independent of the reason."""
    n = F.col("execution_count")
    a = _wide(avg_micros("total_elapsed_time"))
    m = _wide(F.col("max_elapsed_time"))
    return (
        F.when(m >= a * 5, "max_5x_avg")
        .when(m >= MAX_10S_US, "max_10s")
        .when((n <= RARE_COUNT) & (a >= RARE_3S_US), "rare_3s")
        .otherwise("")
    )


def exact_div(num: Column, den: Column) -> Column:
    """Truncating division of non-negative whole decimals, exactly.

    Subtracting the (exact) remainder first makes the decimal quotient a
    whole number, so no rounding of the division's scale can creep in.
    """
    num = num.cast("decimal(38,0)")
    den = den.cast("decimal(38,0)")
    return ((num - num % den) / den).cast("decimal(38,0)")


def score_expr() -> Column:
    """``max/avg + avg/avg_cpu`` as ``decimal(10,2)``; NULL on a zero divisor.

    Each ratio is truncated to nine decimals and the sum rounded half up to
    two: hundredths = (M*10^9 div A + A*10^9 div C + 5*10^6) div 10^7, all in
    ``decimal(38,0)``. A ratio of 10^8 or more, or a score that large, is
    NULL (it does not fit ``decimal(10,2)``).
    """
    m = F.col("max_elapsed_time").cast("decimal(38,0)")
    a = avg_micros("total_elapsed_time").cast("decimal(38,0)")
    c = avg_micros("total_worker_time").cast("decimal(38,0)")
    e9 = F.lit(1_000_000_000).cast("decimal(38,0)")
    limit = F.lit(SCORE_LIMIT).cast("decimal(38,0)")
    fits = (a > 0) & (c > 0) & (m < a * limit) & (a < c * limit)
    r1 = exact_div(m * e9, F.when(fits, a))
    r2 = exact_div(a * e9, F.when(fits, c))
    hundredths = exact_div(r1 + r2 + F.lit(5_000_000), F.lit(10_000_000))
    score = (hundredths / F.lit(100)).cast("decimal(10,2)")
    return F.when(fits & (hundredths < limit * 100), score)


def eviction_expr(width: int = 100) -> Column:
    """``DBCC FREEPROCCACHE (0x<HEX>);`` text; the ``0x…`` part is cut to ``width``."""
    handle = F.substring(F.concat(F.lit("0x"), F.upper(F.hex("plan_handle"))), 1, width)
    return F.concat(F.lit("DBCC FREEPROCCACHE ("), handle, F.lit(");"))


def toxicity_reason(stats: DataFrame) -> DataFrame:
    return stats.select("plan_handle", "statement_start_offset", reason_expr().alias("toxicity_reason"))


def query_concern(stats: DataFrame, toxic_only: bool = False) -> DataFrame:
    out = stats.select("plan_handle", "statement_start_offset", concern_expr().alias("concern"))
    return out.filter(F.col("concern") != "") if toxic_only else out


def toxicity_score(stats: DataFrame) -> DataFrame:
    return stats.select("plan_handle", "statement_start_offset", score_expr().alias("toxicity_score"))


def eviction_statement(stats: DataFrame) -> DataFrame:
    """The eviction command for each plan, as text only; it is never run."""
    return stats.select("plan_handle", "statement_start_offset", eviction_expr().alias("free_proc_statement"))


def search_queries(
    stats: DataFrame,
    texts: DataFrame,
    query_hash: bytes | None = None,
    search: str | None = None,
    exclude_diagnostic: bool = True,
) -> DataFrame:
    """Statistics with their text (``qry_text``) matching a hash or a search.

    Rows without a text row are dropped. A row is kept when its query hash
    equals ``query_hash`` or its text is LIKE ``'%' + search + '%'``
    ignoring case (``search`` is itself a LIKE pattern). Empty arguments
    count as absent; with neither there are no rows. ``exclude_diagnostic``
    drops NULL texts and texts over the statistics view itself.

    Planned as two selective branches instead of one filter over the full
    join: statistics of the hash (filter pushed into the scan) joined to the
    texts, and texts matching the search joined to the other statistics.
    Each join has one side already filtered small; where its size is known in
    advance or measured small at run time, Spark broadcasts it, and otherwise
    both sides are shuffled by handle.
    """
    has_hash = bool(query_hash)
    has_search = bool(search)
    out_cols = STATS_COLUMNS + ["qry_text"]
    t = texts.select("sql_handle", F.col("text").alias("qry_text"))
    if exclude_diagnostic:
        t = t.filter(F.col("qry_text").isNotNull() & ~like_match("qry_text", DIAGNOSTIC_PATTERN))
    if not has_hash and not has_search:
        return stats.join(t, "sql_handle").select(*out_cols).filter(F.lit(False))
    parts: list[DataFrame] = []
    hash_eq = F.col("query_hash") == F.lit(bytes(query_hash)) if has_hash else None
    if has_hash:
        parts.append(stats.filter(hash_eq).join(t, "sql_handle").select(*out_cols))
    if has_search:
        found = t.filter(like_match("qry_text", f"%{search}%"))
        other = stats.filter(~F.coalesce(hash_eq, F.lit(False))) if has_hash else stats
        parts.append(other.join(found, "sql_handle").select(*out_cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def statement_references(stats: DataFrame, texts: DataFrame, names: DataFrame) -> DataFrame:
    """Statistics of all statements that mention any of ``names``, one row per name and statement.

    ``names`` has one column, ``database_name``, with any number of search terms;
    each finds what ``search_queries`` finds for it alone. Texts and terms meet
    through three-character keys, so most pairs are never compared.
    """
    known = texts.filter(F.col("text").isNotNull() & ~like_match("text", DIAGNOSTIC_PATTERN))
    terms = names.dropna().distinct().withColumn("pattern", F.concat(F.lit("%"), F.lower("database_name"), F.lit("%")))
    found = like_pairs(known.select(F.col("sql_handle").alias("id"), F.lower("text").alias("value")), terms)
    named = found.join(terms, "pattern").select(F.col("id").alias("sql_handle"), "database_name")
    shown = named.join(known.select("sql_handle", F.col("text").alias("qry_text")), "sql_handle")
    return stats.join(shown, "sql_handle").select(
        "database_name", "plan_handle", "statement_start_offset", "query_hash", "execution_count", "last_execution_time", "qry_text"
    )


def exclude_sessions(
    stats: DataFrame,
    requests: DataFrame,
    own_session_id: int | None,
    sessions: DataFrame | None = None,
    excluded_programs: Iterable[str] = (),
) -> DataFrame:
    """Drop plans running in the caller's session or under listed programs.

    A plan is dropped when some request of session ``own_session_id`` runs
    it, or some request whose session's program is in ``excluded_programs``
    (ignoring case and trailing spaces). Requests with a NULL plan match
    nothing. Written as ``left_anti`` joins, so a plan with several matching
    requests is dropped once and rows are never duplicated.
    """
    out = stats
    req = requests.filter(F.col("plan_handle").isNotNull())
    if own_session_id is not None:
        own = req.filter(F.col("session_id") == own_session_id).select("plan_handle")
        out = out.join(own, "plan_handle", "left_anti")
    programs = sorted({p.rstrip(" ").lower() for p in excluded_programs})
    if programs:
        if sessions is None:
            raise ValueError("sessions are needed to exclude programs")
        monitored = sessions.filter(norm_key("program_name").isin(programs)).select("session_id")
        plans = req.join(monitored, "session_id", "left_semi").select("plan_handle")
        out = out.join(plans, "plan_handle", "left_anti")
    return out


def find_toxic_queries(
    stats: DataFrame,
    texts: DataFrame,
    requests: DataFrame,
    sessions: DataFrame | None = None,
    query_hash: bytes | None = None,
    search: str | None = None,
    own_session_id: int | None = None,
    exclude_diagnostic: bool = True,
    toxic_only: bool = False,
    excluded_programs: Iterable[str] = (),
) -> DataFrame:
    """The triage list: matching statements, labelled, scored, worst first.

    Search, session exclusion, metrics, reason, concern, score and eviction
    text combined; ``toxic_only`` keeps rows with a concern (the reason is
    not consulted). Highest score first, NULL scores last, no limit.
    """
    found = search_queries(stats, texts, query_hash, search, exclude_diagnostic)
    kept = exclude_sessions(found, requests, own_session_id, sessions, excluded_programs)
    avg_elapsed = avg_micros("total_elapsed_time")
    avg_cpu = avg_micros("total_worker_time")
    out = kept.select(
        "plan_handle",
        "query_hash",
        "execution_count",
        micros_to_seconds(F.col("max_elapsed_time")).alias("max_elapsed_sec"),
        micros_to_seconds(avg_elapsed).alias("avg_elapsed_sec"),
        micros_to_seconds(avg_cpu).alias("avg_cpu_sec"),
        avg_micros("total_logical_reads").alias("avg_logical_reads"),
        "last_execution_time",
        reason_expr().alias("toxicity_reason"),
        concern_expr().alias("concern"),
        score_expr().alias("toxicity_score"),
        eviction_expr().alias("free_proc_statement"),
        "qry_text",
    )
    if toxic_only:
        out = out.filter(F.col("concern") != "")
    return out.orderBy(F.col("toxicity_score").desc_nulls_last())


def worst_query_shapes(stats: DataFrame, texts: DataFrame) -> DataFrame:
    """Every query shape by the time it costs overall, worst first.

    Counters are summed per plan and then per shape, so a shape that holds
    much of the table shrinks before it meets in one task. The text is that of
    the shape's costliest statement that has one; only handles are compared
    until it is chosen.
    """
    per_plan = stats.groupBy("query_hash", "plan_handle").agg(
        F.count(F.lit(1)).alias("statements"),
        *[F.sum(c).alias(c) for c in ("execution_count", "total_elapsed_time", "total_worker_time")],
        F.max("max_elapsed_time").alias("max_elapsed_time"),
    )
    shapes = per_plan.groupBy("query_hash").agg(
        F.sum("statements").alias("statements"),
        F.count("plan_handle").alias("plans"),
        *[F.sum(c).alias(c) for c in ("execution_count", "total_elapsed_time", "total_worker_time")],
        F.max("max_elapsed_time").alias("max_elapsed_time"),
    )
    known = texts.filter(F.col("text").isNotNull())
    costs = stats.join(known.select("sql_handle"), "sql_handle", "left_semi").groupBy("query_hash", "sql_handle").agg(
        F.max("total_elapsed_time").alias("_cost")
    )
    costliest = costs.groupBy("query_hash").agg(F.max("_cost").alias("_cost"))
    shown = costs.join(costliest, ["query_hash", "_cost"]).join(known, "sql_handle")
    shown = shown.groupBy("query_hash").agg(F.min("text").alias("qry_text"))
    return (
        shapes.join(shown, "query_hash", "left")
        .select(
            "query_hash",
            "statements",
            "plans",
            F.col("execution_count").alias("executions"),
            micros_to_seconds(F.col("total_elapsed_time")).alias("total_elapsed_sec"),
            micros_to_seconds(F.col("total_worker_time")).alias("total_cpu_sec"),
            micros_to_seconds(F.col("max_elapsed_time")).alias("max_elapsed_sec"),
            micros_to_seconds(avg_micros("total_elapsed_time")).alias("avg_elapsed_sec"),
            F.when(F.col("execution_count") != 0, reason_expr()).alias("toxicity_reason"),
            "qry_text",
        )
        .orderBy(F.desc("total_elapsed_sec"))
    )
