"""Hourly rollups of audit rows and their additive merge.

Two rollups exist side by side:

* the stored **summary** (``hourly_summary``): hits per hour, database,
  host, login and application, with a NULL application or login turned into
  ``''`` and the login shortened to its last 40 characters, so it fits the
  summary table's key;
* the **call counts** view (``transaction_summary``): the same grouping
  straight from audit rows, keeping NULLs and full logins.

Text parts of the key are grouped ignoring case and trailing spaces and show
the smallest raw spelling of their group. Counting is a plain grouped count,
so Spark aggregates partially on the map side and a busy key costs one row
per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.text import first_chars, group_ignoring_case, last_chars, norm_key
from auditlens.functions.time import hour_floor
from auditlens.schemas import KEY_COLUMNS

# Widths of the summary table's key columns, in characters.
SUMMARY_WIDTHS = {
    "database_name": 100,
    "host_name": 30,
    "login_name": 40,
    "application_name": 100,
}


def summary_key_values(audit: DataFrame, time_col: str = "start_time") -> dict[str, Column]:
    """The summary's displayed key values of each audit row."""
    return {
        "date_hour": hour_floor(time_col),
        "database_name": first_chars("database_name", SUMMARY_WIDTHS["database_name"]),
        "host_name": first_chars("host_name", SUMMARY_WIDTHS["host_name"]),
        "login_name": last_chars(F.coalesce(F.col("login_name"), F.lit("")), SUMMARY_WIDTHS["login_name"]),
        "application_name": first_chars(
            F.coalesce(F.col("application_name"), F.lit("")), SUMMARY_WIDTHS["application_name"]
        ),
    }


def _grouped_count(
    rows: DataFrame,
    time_col: str,
    count_col: str,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    out = group_ignoring_case(rows, [time_col, *extra_keys], KEY_COLUMNS, {count_col: ("count", None)})
    return out.withColumn(count_col, F.col(count_col).cast("bigint"))


def hourly_summary(
    audit: DataFrame, batch_id: int | None = None, by_batch: bool = False, keep: Column | None = None
) -> DataFrame:
    """Hits per hour and key from audit rows.

    ``batch_id`` restricts the rollup to one import batch (the hourly cycle's
    mode); ``None`` rolls up every row (the one-shot mode). ``by_batch``
    keeps ``batch_id`` as an extra key, giving each batch's partial counts.
    ``keep`` is a test of the summary's key columns that treats all spellings
    of a name alike; it runs before the counting, on the same key values.
    """
    rows = audit if batch_id is None else audit.filter(F.col("batch_id") == batch_id)
    rows = rows.select(*(["batch_id"] if by_batch else []), *[
        v.alias(k) for k, v in summary_key_values(rows).items()
    ])
    if keep is not None:
        rows = rows.filter(keep)
    return _grouped_count(rows, "date_hour", "hits", extra_keys=["batch_id"] if by_batch else [])


def host_excluded(host: Column, hosts: Iterable[str]) -> Column:
    """True when ``host`` equals one of ``hosts``, ignoring case and trailing spaces."""
    keys = sorted({h.rstrip(" ").lower() for h in hosts})
    return norm_key(host).isin(keys)


def transaction_summary(
    audit: DataFrame,
    excluded_hosts: Iterable[str] | None = None,
    by_batch: bool = False,
) -> DataFrame:
    """Calls per hour and key straight from audit rows.

    ``excluded_hosts`` are left out (the monitoring server and the audited
    instance); ``None`` excludes nothing. A NULL application or login stays
    NULL and forms its own group, apart from ``''``.
    """
    rows = audit
    if excluded_hosts:
        rows = rows.filter(~host_excluded(F.col("host_name"), excluded_hosts))
    rows = rows.select(
        *(["batch_id"] if by_batch else []),
        hour_floor("start_time").alias("hour"),
        *KEY_COLUMNS,
    )
    return _grouped_count(rows, "hour", "calls", extra_keys=["batch_id"] if by_batch else [])


def merge_counts(
    parts: DataFrame,
    time_col: str = "date_hour",
    count_col: str = "hits",
    track_batches: bool = False,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Fold any number of partial counts into one row per key.

    Counts add up; each key shows the smallest spelling seen on any side.
    With ``track_batches`` the rows carry ``first_batch_id`` and
    ``last_batch_id`` (or a ``batch_id`` to start them from).
    """
    names = [*extra_keys, *KEY_COLUMNS]
    aggs = [F.min(c).alias(c) for c in names] + [F.sum(count_col).cast("bigint").alias(count_col)]
    if track_batches:
        first = "first_batch_id" if "first_batch_id" in parts.columns else "batch_id"
        last = "last_batch_id" if "last_batch_id" in parts.columns else "batch_id"
        aggs += [F.min(first).alias("first_batch_id"), F.max(last).alias("last_batch_id")]
    # Counts are few per key, so adding them up before the shuffle would save no rows.
    by_name = parts.repartition(time_col, *[norm_key(c) for c in names])
    out = by_name.groupBy(time_col, *[norm_key(c).alias(f"_k_{c}") for c in names]).agg(*aggs)
    return out.drop(*[f"_k_{c}" for c in names])


def merge_summary(summary: DataFrame, delta: DataFrame, track_batches: bool = False) -> DataFrame:
    """Additive upsert of ``delta`` into ``summary``.

    Matching keys add their hits, new keys are inserted, untouched rows stay.
    Expressed as a union and a grouped sum, so it never creates two rows for
    one key and equals summarising all rows at once.
    """
    return merge_counts(summary.unionByName(delta, allowMissingColumns=True), track_batches=track_batches)
