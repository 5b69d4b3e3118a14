"""Ready-made migration-plan jobs over a folder of fleet inventories.

Reads ``host_map``, ``local_users``, ``group_members``, ``share_configs`` and
``logins``. Jobs that keep a share snapshot write it under the session's
checkpoint folder and plan from the reloaded copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.operators import cutover
from auditlens.operators import inventory as inv
from auditlens.operators.share_access import share_access
from auditlens.plans.settings import DEFAULT, Settings
from auditlens.schemas import SHARE_CONFIG_SCHEMA
from auditlens.session import new_work_dir
from auditlens.sources.tables import read_table


SNAPSHOT_FORMATS = ("parquet", "json")


def save_share_snapshot(spark: SparkSession, configs: DataFrame, path: str, format: str = "parquet") -> DataFrame:
    """Write the nested share records to ``path`` and return the reloaded copy.

    Parquet and JSON both keep the nested lists exactly, including the
    difference between an empty list and a missing one.
    """
    if format not in SNAPSHOT_FORMATS:
        raise ValueError(f"snapshot format is one of {SNAPSHOT_FORMATS}")
    configs.write.mode("errorifexists").format(format).save(path)
    return spark.read.schema(SHARE_CONFIG_SCHEMA).format(format).load(path)


def account_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.account_plan(read_table(spark, tables_dir, "local_users"))


def membership_plan_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return inv.membership_plan(read_table(spark, tables_dir, "group_members"), settings.domain_prefix)


def retarget_names_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    plan = inv.membership_plan(read_table(spark, tables_dir, "group_members"), settings.domain_prefix)
    return inv.retarget_names(plan, read_table(spark, tables_dir, "host_map"))


def account_migration_plan_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return inv.account_migration_plan(
        read_table(spark, tables_dir, "local_users"),
        read_table(spark, tables_dir, "group_members"),
        read_table(spark, tables_dir, "host_map"),
        settings.domain_prefix,
    )


def share_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    configs = inv.share_configs(read_table(spark, tables_dir, "share_configs"))
    return save_share_snapshot(spark, configs, new_work_dir(spark, "share-snapshot"))


def share_grants_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return inv.share_grants(read_table(spark, tables_dir, "share_configs"), settings.drive_map)


def effective_acl_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return inv.effective_acl(read_table(spark, tables_dir, "share_configs"), settings.drive_map)


def share_migration_plan_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    configs = inv.share_configs(read_table(spark, tables_dir, "share_configs"))
    snapshot = save_share_snapshot(spark, configs, new_work_dir(spark, "share-snapshot"))
    return inv.share_migration_plan(snapshot, read_table(spark, tables_dir, "host_map"), settings.drive_map)


def migratable_logins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.migratable_logins(read_table(spark, tables_dir, "logins"))


def promote_accounts_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return inv.promote_accounts(
        read_table(spark, tables_dir, "logins"),
        read_table(spark, tables_dir, "host_map"),
        settings.production_suffix,
        settings.account_replacements,
    )


def login_migration_plan_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return inv.login_migration_plan(
        read_table(spark, tables_dir, "logins"),
        read_table(spark, tables_dir, "host_map"),
        settings.production_suffix,
        settings.account_replacements,
    )


def unmapped_hosts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.unmapped_hosts(
        read_table(spark, tables_dir, "host_map"),
        read_table(spark, tables_dir, "local_users"),
        read_table(spark, tables_dir, "group_members"),
        read_table(spark, tables_dir, "share_configs"),
        read_table(spark, tables_dir, "logins"),
    )


def stale_logins_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    events = read_table(spark, tables_dir, "instance_trace_events")
    return cutover.stale_logins(read_table(spark, tables_dir, "logins"), events, settings.as_of)


def client_cutover_list_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return cutover.client_cutover_list(
        read_table(spark, tables_dir, "host_map"),
        read_table(spark, tables_dir, "instance_trace_events"),
        settings.monitoring_server,
        settings.excluded_databases,
        settings.as_of,
    )


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "instance_trace_events")


def logins_left_behind_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    hosts, logins = read_table(spark, tables_dir, "host_map"), read_table(spark, tables_dir, "logins")
    return cutover.logins_left_behind(hosts, logins, _events(spark, tables_dir), settings.as_of)


def migration_groups_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return cutover.migration_groups(read_table(spark, tables_dir, "host_map"), _events(spark, tables_dir), settings.as_of)


def migration_windows_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return cutover.migration_windows(
        read_table(spark, tables_dir, "host_map"),
        _events(spark, tables_dir),
        settings.monitoring_server,
        settings.excluded_databases,
        settings.as_of,
        settings.downtime_hours,
    )


def migration_overview_job(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return cutover.migration_overview(
        *[read_table(spark, tables_dir, name) for name in ("host_map", "local_users", "share_configs", "logins")],
        _events(spark, tables_dir),
        settings.monitoring_server,
        settings.excluded_databases,
        settings.as_of,
    )


def share_access_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return share_access(read_table(spark, tables_dir, "share_configs"), read_table(spark, tables_dir, "group_members"))
