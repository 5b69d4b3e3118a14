"""Holes in a collection: hours without events and trace files that never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.time import hour_floor, ntz_lit
from auditlens.operators.numbering import exclusive_running
from auditlens.sources.trace import batch_id_from_file

_FIRST_HOUR = "1970-01-01 00:00:00"


def missing_runs(present: DataFrame, kind: str = "kind", number: str = "number") -> DataFrame:
    """``kind, first, last``: the longest runs of whole numbers that are missing between present ones.

    ``present`` has each number once per kind. A run lies between a number and
    the greatest one before it, which comes from running maxima over ranges of
    the numbers, so no task ever holds them all.
    """
    at = present.select(F.struct(F.col(kind).alias("kind"), F.col(number).alias("number")).alias("at"))
    at = exclusive_running(at.withColumn("value", F.col("at")), "at", "value", "before", how="max")
    gaps = at.filter((F.col("before.kind") == F.col("at.kind")) & (F.col("at.number") - F.col("before.number") > 1))
    return gaps.select(
        F.col("at.kind").alias("kind"),
        (F.col("before.number") + 1).alias("first"),
        (F.col("at.number") - 1).alias("last"),
    )


def collection_gaps(events: DataFrame) -> DataFrame:
    """One row per unbroken run of missing hours (``hours``) or file numbers (``files``).

    Hours count as missing when no event of any kind starts in them, between
    the first and the last event; file numbers between the smallest and the
    largest one. A database only counts as unused if nothing is missing.
    Events without a time, and files without a number, are left out of that part.
    """
    hour = F.timestamp_diff("HOUR", ntz_lit(_FIRST_HOUR), hour_floor("start_time"))
    # One row per hour and file, before each part is looked at on its own.
    seen = events.select(hour.alias("hours"), batch_id_from_file("trace_file").alias("files")).distinct()
    numbers = F.explode(F.create_map(F.lit("hours"), F.col("hours"), F.lit("files"), F.col("files"))).alias("kind", "number")
    runs = missing_runs(seen.select(numbers).dropna().distinct())
    of_hours = F.col("kind") == "hours"
    start = ntz_lit(_FIRST_HOUR)
    return runs.select(
        "kind",
        F.when(of_hours, F.timestamp_add("HOUR", F.col("first").cast("int"), start)).alias("first_hour"),
        F.when(of_hours, F.timestamp_add("HOUR", F.col("last").cast("int"), start)).alias("last_hour"),
        F.when(~of_hours, F.col("first")).alias("first_file"),
        F.when(~of_hours, F.col("last")).alias("last_file"),
        (F.col("last") - F.col("first") + 1).alias("missing"),
    )
