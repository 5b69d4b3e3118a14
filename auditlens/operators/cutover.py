"""Reports that join the traces of migrating hosts with their inventories.

Each row of the trace names the host that was traced in ``instance_host``.
Names are compared ignoring case and trailing spaces.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.text import norm_key
from auditlens.functions.time import hour_floor, ntz_lit, one_year_before
from auditlens.operators.capture import REQUIRED_AUDIT_COLUMNS, audit_rows, capture_filter, host_fits
from auditlens.operators.components import connected_components
from auditlens.operators.inventory import admin_share, migratable_logins, short_name, starts_with_ci
from auditlens.operators.summary import summary_key_values


def _access(events: DataFrame) -> DataFrame:
    """The audit rows of all traced hosts, with uncut names, the hour and the traced host as ``_host``."""
    kept = capture_filter(events).dropna(subset=list(REQUIRED_AUDIT_COLUMNS)).filter(host_fits())
    return kept.withColumns({"_host": norm_key("instance_host"), "_hour": hour_floor("start_time")})


def _without_use(logins: DataFrame, used: DataFrame, since: Column) -> DataFrame:
    """Logins to copy that ``used`` (``_host, _login, last_access``) does not show after ``since``."""
    traced = used.groupBy("_host").agg((F.max("last_access") > since).alias("_traced"))
    kept = migratable_logins(logins).withColumns({"_host": norm_key("host"), "_login": norm_key("name")})
    kept = kept.join(used, ["_host", "_login"], "left").join(traced, "_host", "left")
    return kept.filter(F.col("last_access").isNull() | (F.col("last_access") <= since))


def stale_logins(logins: DataFrame, events: DataFrame, as_of=None) -> DataFrame:
    """Logins that a migration would copy although nobody used them in the past year.

    ``last_access`` is the latest hour of any use. ``host_traced`` is false
    where the host has no traced access in that year at all, so that the
    login's silence proves nothing.
    """
    used = _access(events).groupBy("_host", norm_key("login_name").alias("_login")).agg(F.max("_hour").alias("last_access"))
    return _without_use(logins, used, ntz_lit(one_year_before(as_of))).select(
        "host", "name", "last_access", F.coalesce("_traced", F.lit(False)).alias("host_traced")
    )


def logins_left_behind(host_map: DataFrame, logins: DataFrame, events: DataFrame, as_of=None) -> DataFrame:
    """People and services that used a migrating host in the past year, but have no login that would be copied.

    ``disabled`` marks those whose login exists and is disabled. System logins
    and ``NT`` service names exist on every host and are left out.
    """
    name = F.col("login_name")
    rows = _access(events).filter(
        (F.col("_hour") > ntz_lit(one_year_before(as_of))) & (norm_key(name) != "") & ~starts_with_ci(name, "NT ")
    )
    exact = rows.groupBy("_host", "login_name").agg(F.max("_hour").alias("last_access"), F.count(F.lit(1)).alias("hits"))
    used = exact.groupBy("_host", norm_key(name).alias("_login")).agg(
        F.min("login_name").alias("login_name"), F.max("last_access").alias("last_access"), F.sum("hits").alias("hits")
    )
    known = logins.groupBy(norm_key("host").alias("_host"), norm_key("name").alias("_login")).agg(
        F.bool_or(~F.col("is_disabled") | F.col("is_system")).alias("_stays")
    )
    left = used.join(known, ["_host", "_login"], "left").filter(~F.coalesce("_stays", F.lit(False)))
    return _migrating(host_map).join(left, "_host").select(
        "source_fqdn", "target_fqdn", "login_name", F.col("_stays").isNotNull().alias("disabled"), "last_access", "hits"
    )


def _migrating(host_map: DataFrame) -> DataFrame:
    return host_map.select("source_fqdn", "target_fqdn", norm_key(short_name("source_fqdn")).alias("_host"))


def client_traffic(
    events: DataFrame, monitoring_server: str, excluded_databases: Iterable[str] = ("dba_admin", "audit_store"), as_of=None
) -> DataFrame:
    """The past year's audit rows of each traced host (``_host``) that come from real clients, by summary key.

    Housekeeping databases, the monitoring server and the host's own traffic
    do not count.
    """
    rows = audit_rows(events, with_batch_id=False)
    keys = summary_key_values(rows)
    rows = rows.select(norm_key("instance_host").alias("_host"), *[value.alias(name) for name, value in keys.items()])
    return rows.filter(
        (F.col("date_hour") > ntz_lit(one_year_before(as_of)))
        & ~norm_key("database_name").isin([d.rstrip(" ").lower() for d in excluded_databases])
        & (norm_key("host_name") != monitoring_server.rstrip(" ").lower())
        & (norm_key("host_name") != F.col("_host"))
    )


def client_cutover_list(
    host_map: DataFrame,
    events: DataFrame,
    monitoring_server: str,
    excluded_databases: Iterable[str] = ("dba_admin", "audit_store"),
    as_of=None,
) -> DataFrame:
    """Clients and applications that used each migrating host in the past year.

    Rows are counted by exact names first, so busy clients shrink before the
    shuffle.
    """
    rows = client_traffic(events, monitoring_server, excluded_databases, as_of)
    exact = rows.groupBy(
        "_host", "host_name", "application_name", norm_key("login_name").alias("_login"), norm_key("database_name").alias("_database")
    ).agg(F.max("date_hour").alias("last_access"), F.count(F.lit(1)).alias("hits"))
    clients = exact.groupBy("_host", norm_key("host_name").alias("_h"), norm_key("application_name").alias("_a")).agg(
        F.min("host_name").alias("client_host"),
        F.min("application_name").alias("application_name"),
        F.count_distinct("_login").alias("logins"),
        F.count_distinct("_database").alias("databases"),
        F.max("last_access").alias("last_access"),
        F.sum("hits").alias("hits"),
    )
    return _migrating(host_map).join(clients, "_host").select(
        "source_fqdn", "target_fqdn", "client_host", "application_name", "logins", "databases", "last_access", "hits"
    )


def host_groups(host_map: DataFrame, events: DataFrame, as_of=None) -> DataFrame:
    """``host, group_name``: migrating hosts that used each other in the past year, directly or through others.

    Names are short and lower case; a group is called after its smallest host.
    """
    hosts = _migrating(host_map).select("_host").distinct()
    rows = _access(events).filter(F.col("_hour") > ntz_lit(one_year_before(as_of)))
    links = rows.select(F.col("_host").alias("a"), norm_key("host_name").alias("b")).distinct()
    for end in ("a", "b"):
        links = links.join(hosts.withColumnRenamed("_host", end), end, "left_semi")
    groups = connected_components(links).withColumnRenamed("node", "_host")
    return hosts.join(groups, "_host", "left").select(
        F.col("_host").alias("host"), F.coalesce("root", "_host").alias("group_name")
    )


def migration_groups(host_map: DataFrame, events: DataFrame, as_of=None) -> DataFrame:
    """Each migrating host with the group that must move together, and the group's size.

    A host's databases reach others through linked servers, so hosts that use
    each other are moved at once.
    """
    groups = host_groups(host_map, events, as_of).withColumnRenamed("host", "_host")
    rows = _migrating(host_map).join(groups, "_host")
    sizes = rows.groupBy("group_name").agg(F.count(F.lit(1)).alias("group_hosts"))
    return rows.join(sizes, "group_name").select("source_fqdn", "target_fqdn", "group_name", "group_hosts")


_WEEK = 168


def migration_windows(
    host_map: DataFrame,
    events: DataFrame,
    monitoring_server: str,
    excluded_databases: Iterable[str] = ("dba_admin", "audit_store"),
    as_of=None,
    downtime: int = 4,
) -> DataFrame:
    """The quietest ``downtime`` successive hours of the week for each group that must move together.

    Hours are counted from Monday 00:00; a window may run over the end of the
    week. Among equally quiet windows the first one wins.
    """
    groups = host_groups(host_map, events, as_of).checkpoint()
    hour = F.weekday("date_hour") * 24 + F.hour("date_hour")
    traffic = client_traffic(events, monitoring_server, excluded_databases, as_of)
    by_host = traffic.groupBy(F.col("_host").alias("host"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("hits"))
    by_group = by_host.join(groups, "host").groupBy("group_name", "hour").agg(F.sum("hits").alias("hits"))
    # Every hour counts in the windows that begin up to ``downtime - 1`` hours before it.
    begins = F.transform(F.sequence(F.lit(0), F.lit(downtime - 1)), lambda back: (F.col("hour") - back + _WEEK) % _WEEK)
    counted = by_group.select("group_name", F.explode(begins).alias("start"), "hits")
    quiet = groups.select("group_name").distinct()
    quiet = quiet.select("group_name", F.explode(F.sequence(F.lit(0), F.lit(_WEEK - 1))).alias("start"), F.lit(0).cast("long").alias("hits"))
    windows = counted.unionByName(quiet).groupBy("group_name", "start").agg(F.sum("hits").alias("hits"))
    best = windows.groupBy("group_name").agg(
        F.min(F.struct("hits", "start")).alias("best"), (F.sum("hits") / downtime).cast("long").alias("all_hits")
    )
    sizes = _migrating(host_map).join(groups.withColumnRenamed("host", "_host"), "_host").groupBy("group_name").agg(
        F.count(F.lit(1)).alias("group_hosts")
    )
    return best.join(sizes, "group_name").select(
        "group_name",
        "group_hosts",
        (F.floor(F.col("best.start") / 24) + 1).cast("int").alias("weekday"),
        (F.col("best.start") % 24).cast("int").alias("start_hour"),
        F.col("best.hits").alias("window_hits"),
        "all_hits",
    )


def migration_overview(
    host_map: DataFrame,
    local_users: DataFrame,
    shares: DataFrame,
    logins: DataFrame,
    events: DataFrame,
    monitoring_server: str,
    excluded_databases: Iterable[str] = ("dba_admin", "audit_store"),
    as_of=None,
) -> DataFrame:
    """One line per migrating host: what a migration would copy, what of it is stale, and who still uses the host.

    The trace is read and grouped once; stale logins and clients both come
    from that usage table, which has a row per host, login and client.
    """
    since = ntz_lit(one_year_before(as_of))
    housekeeping = [d.rstrip(" ").lower() for d in excluded_databases]
    usage = _access(events).groupBy(
        "_host",
        norm_key("login_name").alias("_login"),
        norm_key("host_name").alias("_client"),
        norm_key("database_name").isin(housekeeping).alias("_housekeeping"),
    ).agg(F.max("_hour").alias("last_access"))
    used = usage.groupBy("_host", "_login").agg(F.max("last_access").alias("last_access"))
    real = ~F.col("_housekeeping") & ~F.col("_client").isin(monitoring_server.rstrip(" ").lower()) & (F.col("_client") != F.col("_host"))
    clients = usage.filter(real & (F.col("last_access") > since)).groupBy("_host").agg(
        F.count_distinct("_client").alias("clients"), F.max("last_access").alias("last_access")
    )
    host = norm_key("host").alias("_host")
    counted = {
        "users": local_users.filter("enabled").select(host),
        "shares": shares.filter(~admin_share("share_name")).select(host),
        "logins": migratable_logins(logins).select(host),
        "stale_logins": _without_use(logins, used, since).select("_host"),
    }
    out = _migrating(host_map).join(clients, "_host", "left")
    for name, rows in counted.items():
        out = out.join(rows.groupBy("_host").agg(F.count(F.lit(1)).alias(name)), "_host", "left")
    counts = [*counted, "clients"]
    return out.fillna(0, counts).select("source_fqdn", "target_fqdn", *counts, "last_access")
