"""The audit reports as views and functions of Spark SQL, for analysts who write queries themselves.

After ``register_sql_reports`` a session has

* the views ``audit_summary``, ``legit_actions`` and ``database_catalog``,
* ``audit_parameter(name)``, such as the monitoring server's host,
* ``database_trend(database, first_hour, last_hour)``, a database's hits per day,
* ``database_users(database, since)``, who used a database and when last.

Functions with tables as results stand in FROM, also after LATERAL with columns
of other tables as arguments.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from auditlens.operators.rules import legit_actions
from auditlens.schemas import PARAMETER_SCHEMA

_SAME = "lower(rtrim({0})) = lower(rtrim({1}))"

FUNCTIONS = [
    f"""audit_parameter(name STRING) RETURNS STRING
    RETURN SELECT max(param_value) FROM audit_parameters WHERE {_SAME.format('param_name', 'audit_parameter.name')}""",
    f"""database_trend(database STRING, first_hour TIMESTAMP_NTZ, last_hour TIMESTAMP_NTZ)
    RETURNS TABLE (day DATE, hits BIGINT)
    RETURN SELECT CAST(s.date_hour AS DATE), sum(s.hits) FROM audit_summary s
      WHERE {_SAME.format('s.database_name', 'database_trend.database')}
        AND s.date_hour BETWEEN database_trend.first_hour AND database_trend.last_hour
      GROUP BY CAST(s.date_hour AS DATE)""",
    f"""database_users(database STRING, since TIMESTAMP_NTZ)
    RETURNS TABLE (host_name STRING, login_name STRING, last_access TIMESTAMP_NTZ, hits BIGINT)
    RETURN SELECT min(l.host_name), min(l.login_name), max(l.date_hour), sum(l.hits) FROM legit_actions l
      WHERE {_SAME.format('l.database_name', 'database_users.database')} AND l.date_hour > database_users.since
      GROUP BY lower(rtrim(l.host_name)), lower(rtrim(l.login_name))""",
]


def register_sql_reports(
    spark: SparkSession,
    summary: DataFrame,
    databases: DataFrame,
    params: Mapping[str, str],
    excluded_databases: Iterable[str] = ("dba_admin", "audit_store"),
) -> None:
    """Make the audit views and functions known to the session; a second call replaces them.

    ``summary`` is read on every call of a report, so it should be a stored one.
    """
    summary.createOrReplaceTempView("audit_summary")
    legit_actions(summary, params, excluded_databases).createOrReplaceTempView("legit_actions")
    databases.createOrReplaceTempView("database_catalog")
    spark.createDataFrame(list(params.items()), PARAMETER_SCHEMA).createOrReplaceTempView("audit_parameters")
    for function in FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function}")
