"""Row identities without a global window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the order columns (plus a unique tie
breaker, so even a huge group of identical rows is split across tasks) and
sorted within tasks. A row's task and its place there, written with the row,
fix its position; the sizes of the tasks before give the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.session import checkpoint_root, default_parallelism

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the row's position within the partition in the lower 33.
_POSITION_BITS = 33


def with_places(df: DataFrame, order_cols: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Sort the rows and add ``part`` and ``place``: the task and the position in it.

    Ascending ``(part, place)`` is the order of ``order_cols``; rows equal in
    all of them follow each other in an arbitrary order. The places hold for
    one evaluation, because a range shuffle that runs again may split rows
    elsewhere: write the rows before using them twice.
    """
    n = num_partitions or default_parallelism(df.sparkSession)
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = keyed.repartitionByRange(n, *order_cols, "_tie").sortWithinPartitions(*order_cols, "_tie")
    at = ranged.withColumn("_at", F.monotonically_increasing_id())
    return at.withColumns(
        {
            "part": F.shiftright("_at", _POSITION_BITS).cast("int"),
            "place": F.col("_at").bitwiseAND((1 << _POSITION_BITS) - 1),
        }
    ).drop("_tie", "_at")


def exclusive_running(df: DataFrame, order_col: str, value_col: str, out_col: str, how: str = "sum") -> DataFrame:
    """Add the sum (or maximum) of ``value_col`` over all rows with a smaller
    ``order_col``; the first row gets 0 for a sum and NULL for a maximum.

    ``df`` has one row per ``order_col``. The rows are dealt to tasks by ranges
    of equal size, however the values are spread; running values within each
    range meet the totals of the ranges before it, one row per task. The
    ranged rows are checkpointed, so both come from the same ranges.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    n = default_parallelism(df.sparkSession)
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(n, order_col).withColumn("_range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(agg(value_col).alias("_total"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_range", agg("_total").over(earlier).alias("_before"))
    out = ranged.withColumn("_within", agg(value_col).over(within)).join(F.broadcast(totals), "_range")
    if how == "sum":
        value = F.coalesce("_within", F.lit(0)) + F.coalesce("_before", F.lit(0))
    else:
        value = F.greatest("_within", "_before")
    return out.withColumn(out_col, value).drop("_range", "_within", "_before")
