"""Data-quality checks of the collection: rule violations, rejects, late rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from auditlens.functions.text import norm_key
from auditlens.functions.time import hour_floor
from auditlens.operators.capture import AUDIT_WIDTHS, capture_condition
from auditlens.operators.numbering import exclusive_running
from auditlens.sources.trace import batch_id_from_file


def audit_rules() -> list[tuple[str, Column]]:
    """Reason and violation test of every audit-table rule.

    NULL is never too long; lengths are in characters (code points).
    """
    out: list[tuple[str, Column]] = []
    for name in ("host_name", "start_time", "database_name", "database_id"):
        out.append((f"null_{name}", F.col(name).isNull()))
    for name in ("host_name", "application_name", "login_name", "database_name", "text_data"):
        out.append((f"long_{name}", F.coalesce(F.char_length(name) > AUDIT_WIDTHS[name], F.lit(False))))
    return out


def check_constraints(
    df: DataFrame,
    rules: Sequence[tuple[str, Column]] | None = None,
    reason_col: str = "reason",
    key: Sequence[str] | None = None,
) -> DataFrame:
    """One row per input row and broken rule, with the rule's reason.

    A row breaking two rules gives two rows; rows breaking none are absent.
    Row rules are evaluated per row with an array of reasons and
    ``explode``, so they need no shuffle. With ``key``, rows whose key
    occurs more than once are reported as ``duplicate_key`` too.
    """
    rules = list(rules or audit_rules())
    reasons = F.array(*[F.when(test, F.lit(reason)) for reason, test in rules])
    broken = F.filter(reasons, lambda r: r.isNotNull())
    out = df.withColumn(reason_col, F.explode(broken))
    if key:
        out = out.unionByName(duplicate_keys(df, key, reason_col))
    return out


def duplicate_keys(df: DataFrame, key: Sequence[str], reason_col: str = "reason") -> DataFrame:
    """Rows whose ``key`` occurs more than once, tagged ``duplicate_key``.

    Keys are counted with a grouped count (partial per task), and only the
    repeated keys are joined back, so even a key shared by a third of all
    rows never gathers its rows in one task before the join, where adaptive
    execution splits it. NULL keys compare equal, as in a primary key check,
    and text keys ignore case and trailing spaces.
    """
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    keys = {f"_key_{n}": norm_key(k) if k in text else F.col(k) for n, k in enumerate(key)}
    repeated = df.groupBy(*[c.alias(k) for k, c in keys.items()]).count().filter(F.col("count") > 1).drop("count")
    cond = [c.eqNullSafe(F.col(k)) for k, c in keys.items()]
    hits = df.join(repeated, cond, "left_semi")
    return hits.withColumn(reason_col, F.lit("duplicate_key"))


def reject_counts(df: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Rows breaking each rule; reasons nobody broke are absent.

    One global aggregate of conditional counts (partial per task), then
    unpivoted to one row per reason.
    """
    rules = list(rules or audit_rules())
    counts = df.agg(*[F.count_if(test).alias(reason) for reason, test in rules])
    long = counts.unpivot([], [r for r, _ in rules], "reason", "violations")
    return long.filter(F.col("violations") > 0).select("reason", F.col("violations").cast("bigint"))


def import_row_counts(df: DataFrame) -> DataFrame:
    """Per trace file: rows read, imported into the audit store, and rejected.

    Captured rows are those passing the capture rules with host, time and
    database present; of those, a host over the audit width is rejected.
    """
    captured = capture_condition() & F.col("host_name").isNotNull() & F.col("start_time").isNotNull() & F.col(
        "database_name"
    ).isNotNull()
    fits = F.char_length("host_name") <= AUDIT_WIDTHS["host_name"]
    out = df.groupBy("trace_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.coalesce(captured & fits, F.lit(False))).alias("rows_imported"),
        F.count_if(F.coalesce(captured & ~fits, F.lit(False))).alias("rows_rejected"),
    )
    return out.select(
        "trace_file",
        batch_id_from_file("trace_file").alias("batch_id"),
        F.col("rows_read").cast("bigint"),
        F.col("rows_imported").cast("bigint"),
        F.col("rows_rejected").cast("bigint"),
    )


def exclusive_running_max(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add the maximum of ``value_col`` over all rows with a smaller ``order_col``."""
    return exclusive_running(df, order_col, value_col, out_col, "max")


def late_event_report(audit: DataFrame) -> DataFrame:
    """Per batch, the earlier hours it changed with late rows.

    A batch's high mark is the latest hour among rows of all smaller batch
    ids; its rows before that mark are late. Rows are first counted per
    batch and hour (partial aggregation), so everything after that works on
    one row per batch and hour.
    """
    per_hour = audit.groupBy("batch_id", hour_floor("start_time").alias("date_hour")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_batch = per_hour.groupBy("batch_id").agg(F.max("date_hour").alias("_batch_max"))
    marks = exclusive_running_max(per_batch, "batch_id", "_batch_max", "_high_mark").select("batch_id", "_high_mark")
    late = per_hour.join(marks, "batch_id").filter(F.col("date_hour") < F.col("_high_mark"))
    return late.select("batch_id", "date_hour", F.col("_n").cast("bigint").alias("late_hits"))


def rejected_rows_by_file(rejects: DataFrame) -> DataFrame:
    """Rows sent to the reject table, per trace file and reason."""
    out = rejects.groupBy("trace_file", "batch_id", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    return out.select("trace_file", "batch_id", "reason", F.col("rejected").cast("bigint"))
