"""Access reports over the hourly summary.

Reports take the summary (or its legit rows) as input, never raw events:
the summary is already aggregated per hour, so every report here is a scan
with pushed filters and at most one small aggregate. Names are compared,
grouped and sorted ignoring case and trailing spaces, showing the smallest
raw spelling of each group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.functions.text import group_ignoring_case, like_match, norm_key
from auditlens.functions.time import ntz_lit, one_year_before
from auditlens.operators.rules import apply_ignore_rules
from auditlens.schemas import KEY_COLUMNS, SUMMARY_COLUMNS

SYSTEM_DATABASES = ("master", "model", "msdb", "tempdb")
TAG_SUMMARY = "#TransSummary"
TAG_LEGIT = "#LegitActions"
TAG_PAST_YEAR = "#PastYear"
OFFLINE_STATE = 6

TimeArg = dt.datetime | dt.date | str | None


def name_is(c: str, value: str) -> Column:
    """True where a name equals ``value``, ignoring case and trailing spaces."""
    return norm_key(c) == F.lit(value.rstrip(" ").lower())


def access_report(
    legit: DataFrame,
    rules: DataFrame | Iterable[tuple[str, str]],
    as_of: TimeArg = None,
    database: str = "",
) -> DataFrame:
    """Who used each database in the past year, from where, and when last.

    Applies the ignore rules, an optional LIKE on the database name (``''``
    means all; the caller supplies any ``%``) and keeps hours strictly after
    ``as_of`` minus one year. One row per database, host, login and
    application: ``last_access`` is the latest hour and ``peak_hourly_hits``
    the largest single hourly count (not a sum). Sorted by database, host and
    login ignoring case.
    """
    cutoff = one_year_before(as_of)
    rows = apply_ignore_rules(legit, rules)
    if database:
        rows = rows.filter(like_match("database_name", database, rtrim_value=True))
    rows = rows.filter(F.col("date_hour") > ntz_lit(cutoff))
    out = group_ignoring_case(
        rows, [], KEY_COLUMNS, {"last_access": ("max", "date_hour"), "peak_hourly_hits": ("max", "hits")}
    ).withColumn("peak_hourly_hits", F.col("peak_hourly_hits").cast("bigint"))
    return out.orderBy(*[norm_key(c) for c in KEY_COLUMNS], *KEY_COLUMNS)


def database_activity(summary: DataFrame, database: str) -> DataFrame:
    """Every summary row of one database, newest first, tagged ``#TransSummary``."""
    rows = summary.filter(name_is("database_name", database))
    return rows.select(F.lit(TAG_SUMMARY).alias("tag"), *SUMMARY_COLUMNS).orderBy(F.col("date_hour").desc())


def database_legit_activity(legit: DataFrame, database: str) -> DataFrame:
    """Every legit row of one database, newest first, tagged ``#LegitActions``."""
    rows = legit.filter(name_is("database_name", database))
    return rows.select(F.lit(TAG_LEGIT).alias("tag"), *SUMMARY_COLUMNS).orderBy(F.col("date_hour").desc())


def _last_access_rows(legit: DataFrame, database: str, as_of: TimeArg) -> DataFrame:
    cutoff = one_year_before(as_of)
    rows = legit.filter(name_is("database_name", database)).filter(F.col("date_hour") >= ntz_lit(cutoff))
    return group_ignoring_case(rows, [], ["host_name", "login_name"], {"last_access": ("max", "date_hour")})


def database_last_access(legit: DataFrame, database: str, as_of: TimeArg = None) -> DataFrame:
    """Latest hour per host and login of one database within the past year.

    The cutoff (``as_of`` minus one year) is inclusive here, unlike
    ``access_report``. All applications count together. Newest first,
    tagged ``#PastYear``.
    """
    out = _last_access_rows(legit, database, as_of)
    return out.select(F.lit(TAG_PAST_YEAR).alias("tag"), "host_name", "login_name", "last_access").orderBy(
        F.col("last_access").desc(), "host_name", "login_name"
    )


def database_drilldown(summary: DataFrame, legit: DataFrame, database: str, as_of: TimeArg = None) -> DataFrame:
    """The single-database review as one tagged result.

    ``#TransSummary``: all summary rows of the database; ``#LegitActions``:
    its legit rows; ``#PastYear``: each host and login's last hour in the
    past year (database, application and hits NULL). Tags in that order,
    newest hour first within each.
    """
    cols = ["tag", *SUMMARY_COLUMNS]
    part_summary = summary.filter(name_is("database_name", database)).select(
        F.lit(TAG_SUMMARY).alias("tag"), *SUMMARY_COLUMNS, F.lit(0).alias("_tag_rank")
    )
    part_legit = legit.filter(name_is("database_name", database)).select(
        F.lit(TAG_LEGIT).alias("tag"), *SUMMARY_COLUMNS, F.lit(1).alias("_tag_rank")
    )
    past = _last_access_rows(legit, database, as_of).select(
        F.lit(TAG_PAST_YEAR).alias("tag"),
        F.col("last_access").alias("date_hour"),
        F.lit(None).cast("string").alias("database_name"),
        "host_name",
        "login_name",
        F.lit(None).cast("string").alias("application_name"),
        F.lit(None).cast("bigint").alias("hits"),
        F.lit(2).alias("_tag_rank"),
    )
    out = part_summary.unionByName(part_legit).unionByName(past)
    return out.orderBy("_tag_rank", F.col("date_hour").desc()).select(*cols)


def _daily_hits(summary: DataFrame, start: TimeArg, end: TimeArg, end_quirk: bool) -> DataFrame:
    lo, hi = ntz_lit(start), ntz_lit(end)
    in_range = F.col("date_hour").between(lo, hi)
    if end_quirk:
        in_range = in_range | (F.col("date_hour") == hi)
    return (
        summary.filter(in_range)
        .groupBy(
            norm_key("database_name").alias("_k"),
            F.date_format("date_hour", "MM/dd/yy").alias("fixed_date"),
        )
        .agg(F.sum("hits").cast("bigint").alias("hits"))
    )


def _trend(databases: DataFrame, seen: DataFrame, daily: DataFrame) -> DataFrame:
    catalog = databases.select(F.col("name"), norm_key("name").alias("_k"))
    seen = seen.select(norm_key("database_name").alias("_k")).distinct()
    in_range = catalog.join(daily, "_k", "inner").select(
        F.col("name").alias("database_name"), "fixed_date", "hits"
    )
    never = catalog.join(seen, "_k", "left_anti").select(
        F.col("name").alias("database_name"),
        F.lit(None).cast("string").alias("fixed_date"),
        F.lit(None).cast("bigint").alias("hits"),
    )
    return in_range.unionByName(never)


def database_trend(
    databases: DataFrame,
    summary: DataFrame,
    start: TimeArg,
    end: TimeArg,
    database: str,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Daily hits of one catalog database over an inclusive range.

    ``seen`` holds the names of all databases ever used, for callers whose
    ``summary`` covers the range only.

    Keeps the source's quirks: the range applies after pairing catalog and
    summary rows, so a database never summarised gives one row of NULLs, one
    seen only outside the range gives none, and an hour equal to ``end``
    passes even when ``start > end``. ``fixed_date`` is ``MM/dd/yy`` text.
    No gap filling and no order.
    """
    catalog = databases.filter(name_is("name", database))
    rows = summary.filter(name_is("database_name", database))
    ever = rows if seen is None else seen.filter(name_is("database_name", database))
    return _trend(catalog, ever, _daily_hits(rows, start, end, end_quirk=True))


def fleet_database_trend(
    databases: DataFrame, summary: DataFrame, start: TimeArg, end: TimeArg, seen: DataFrame | None = None
) -> DataFrame:
    """Daily hits of every catalog database over ``start <= hour <= end``.

    The summary is aggregated per database and day before it meets the
    catalog, so the join sees at most one row per database and day.
    Databases never summarised give one row of NULLs; summary names missing
    from the catalog are left out. ``seen`` is as in ``database_trend``.
    """
    return _trend(databases, summary if seen is None else seen, _daily_hits(summary, start, end, end_quirk=False))


def unused_databases(
    databases: DataFrame,
    summary: DataFrame,
    system_databases: Iterable[str] = SYSTEM_DATABASES,
) -> DataFrame:
    """Catalog databases with no summary row at all; offline ones flagged.

    Monitoring traffic counts as use. ``name`` gets ``' (offline)'`` when
    the state is 6.
    """
    system = sorted({s.rstrip(" ").lower() for s in system_databases})
    seen = summary.select(norm_key("database_name").alias("_k")).distinct()
    catalog = databases.filter(~norm_key("name").isin(system)).withColumn("_k", norm_key("name"))
    unused = catalog.join(seen, "_k", "left_anti")
    label = F.concat(
        F.col("name"), F.when(F.col("state") == OFFLINE_STATE, F.lit(" (offline)")).otherwise(F.lit(""))
    )
    return unused.select(label.alias("name"), F.col("state").cast("int").alias("state"))


def database_usage_overview(
    databases: DataFrame,
    summary: DataFrame,
    legit: DataFrame,
    as_of: TimeArg = None,
    system_databases: Iterable[str] = SYSTEM_DATABASES,
) -> DataFrame:
    """One line per catalog database: traffic, past-year use, users, last access.

    Users are distinct host and login pairs. Counted in two steps (per user,
    then per database) so each step aggregates partially before its shuffle
    and no database's rows gather in one task.
    """
    cutoff = ntz_lit(one_year_before(as_of))
    system = sorted({s.rstrip(" ").lower() for s in system_databases})
    totals = summary.groupBy(norm_key("database_name").alias("_k")).agg(
        F.sum("hits").cast("bigint").alias("total_hits")
    )
    recent = F.col("date_hour") > cutoff
    per_user = legit.groupBy(
        norm_key("database_name").alias("_k"),
        norm_key("host_name").alias("_kh"),
        norm_key("login_name").alias("_kl"),
    ).agg(
        F.sum(F.when(recent, F.col("hits"))).alias("_recent_hits"),
        F.max("date_hour").alias("_last"),
    )
    legit_stats = per_user.groupBy("_k").agg(
        F.sum("_recent_hits").cast("bigint").alias("legit_hits_past_year"),
        F.count("_recent_hits").cast("bigint").alias("distinct_users_past_year"),
        F.max("_last").alias("last_legit_access"),
    )
    catalog = databases.filter(~norm_key("name").isin(system)).select(
        "name", F.col("state").cast("int").alias("state"), norm_key("name").alias("_k")
    )
    out = catalog.join(totals, "_k", "left").join(legit_stats, "_k", "left")
    return out.select(
        F.col("name").alias("database_name"),
        "state",
        F.coalesce("total_hits", F.lit(0)).cast("bigint").alias("total_hits"),
        F.coalesce("legit_hits_past_year", F.lit(0)).cast("bigint").alias("legit_hits_past_year"),
        F.coalesce("distinct_users_past_year", F.lit(0)).cast("bigint").alias("distinct_users_past_year"),
        F.col("last_legit_access").cast(T.TimestampNTZType()).alias("last_legit_access"),
        F.col("total_hits").isNull().alias("unused"),
    )


def hourly_hits_by_database(legit: DataFrame) -> DataFrame:
    """Legit hits per hour and database, summed over hosts, logins and apps."""
    out = group_ignoring_case(legit, ["date_hour"], ["database_name"], {"hits": ("sum", "hits")})
    return out.withColumn("hits", F.col("hits").cast("bigint"))


def login_activity_span(legit: DataFrame) -> DataFrame:
    """Per database and login: first and last hour seen, hits and hosts.

    For access reviews: a recent ``first_seen`` is a new user of the
    database, an old ``last_seen`` one who left. Hosts are counted ignoring
    case and trailing spaces. Counted per host first, then per login, so
    each step aggregates partially before its shuffle.
    """
    per_host = group_ignoring_case(
        legit,
        [],
        ["database_name", "login_name", "host_name"],
        {"first_seen": ("min", "date_hour"), "last_seen": ("max", "date_hour"), "total_hits": ("sum", "hits")},
    ).withColumn("hosts", F.lit(1))
    out = group_ignoring_case(
        per_host,
        [],
        ["database_name", "login_name"],
        {
            "first_seen": ("min", "first_seen"),
            "last_seen": ("max", "last_seen"),
            "total_hits": ("sum", "total_hits"),
            "hosts": ("sum", "hosts"),
        },
    )
    return out.select(
        "database_name",
        "login_name",
        "first_seen",
        "last_seen",
        F.col("total_hits").cast("bigint").alias("total_hits"),
        F.col("hosts").cast("bigint").alias("hosts"),
    )


def database_hourly_peaks(legit: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` busiest hours of legit traffic per database (a top-k report).

    Ranked by hits, the later hour first on ties. The ranking window runs
    over one database's hourly totals, whose size is bounded by the number
    of hours in the data, not by its volume.
    """
    hourly = hourly_hits_by_database(legit).withColumn("_k", norm_key("database_name"))
    w = Window.partitionBy("_k").orderBy(F.col("hits").desc(), F.col("date_hour").desc())
    ranked = hourly.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select(
        "database_name", "date_hour", "hits", F.col("rank").cast("int").alias("rank")
    )
