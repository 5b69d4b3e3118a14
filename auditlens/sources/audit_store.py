"""The audit store: audit rows, rejects, hourly counts and the summary as plain Parquet tables.

``<root>/gen=<g>/``
    ``audit``    cleaned rows and rejects, a folder per load, every batch in a file of it
    ``counts``   hourly counts per trace file, a folder per load
    ``imports``  one row per trace file and load, appended when the load is done
    ``summary``  the merged hourly counts, by day
``<root>/parameters``, ``<root>/_generations``  parameter values and restarts

Of a trace file that was loaded again only the newest load counts, so a replay
replaces itself and nothing else. A load writes as many files as it has tasks, however
many trace files it brings. A stream may see one trace file over several micro-batches;
each is a ``part`` of the file that is replaced by itself. The summary is merged
day by day: a merge counts the days anew that files touched since the last one,
and reading does the same without writing. A reset starts a new generation.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.functions.text import first_chars
from auditlens.functions.time import hour_floor
from auditlens.operators.capture import (
    AUDIT_WIDTHS,
    REQUIRED_AUDIT_COLUMNS,
    capture_condition,
    capture_filter,
    host_fits,
    normalize_events,
)
from auditlens.operators.numbering import exclusive_running
from auditlens.operators.summary import merge_counts, summary_key_values
from auditlens.schemas import AUDIT_SCHEMA, KEY_COLUMNS, SUMMARY_SCHEMA
from auditlens.session import path_exists
from auditlens.sources.trace import batch_id_from_file

def _columns(schema: T.StructType, *left_out: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields if f.name not in left_out)


SCHEMAS = {
    "audit": _columns(AUDIT_SCHEMA, "id", "batch_id")
    + ", event_sequence long, event_class int, reason string, place long, batch_id long, trace_file string, part long, load long",
    "counts": _columns(SUMMARY_SCHEMA) + ", rejected long, batch_id long, trace_file string, part long, load long",
    "imports": "trace_file string, part long, batch_id long, rows_imported long, rows_rejected long, first_id long, "
    "days array<date>, shown boolean, replaces boolean, load long",
    "summary": _columns(SUMMARY_SCHEMA) + ", first_batch_id long, last_batch_id long, load long, day date",
    "parameters": "version long, param_name string, param_value string",
    "_generations": "generation long, created_at timestamp_ntz",
}
_WITH_NAMES = ("audit", "counts", "summary")  # tables that hold the extra keys too
_WHOLE_FILE = -1  # the part of a trace file that was loaded in one go
_SHARE = ["trace_file", "part"]
_VERSION = [*_SHARE, "load"]


class AuditStore:
    """Audit rows and the hourly summary of one audited instance.

    ``extra_keys`` are further names that are stored, and that the summary is
    taken apart by, such as the traced host of a whole fleet.
    """

    def __init__(self, spark: SparkSession, root: str, extra_keys: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.extra_keys = list(extra_keys)
        self.last_import: dict[str, int] = {}
        self._generation: int | None = None

    def path(self, table: str) -> str:
        return f"{self.root}/gen={self.generation}/{table}"

    def _read(self, table: str, path: str | None = None) -> DataFrame:
        path, schema = path or self.path(table), SCHEMAS[table]
        if table in _WITH_NAMES:
            schema = ", ".join([*(f"{key} string" for key in self.extra_keys), schema])
        if path_exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    @property
    def generation(self) -> int:
        """The current generation, read once per store object."""
        if self._generation is None:
            found = self._read("_generations", f"{self.root}/_generations").agg(F.max("generation")).first()[0]
            self._generation = found or 0
            if found is None:
                self.reset()
        return self._generation

    def reset(self) -> None:
        """Start afresh with empty tables, ids from 1 and a new stream checkpoint; parameters are kept."""
        self._generation = self.generation + 1
        row = [(self._generation, dt.datetime.now().replace(microsecond=0))]
        self.spark.createDataFrame(row, SCHEMAS["_generations"]).write.mode("append").parquet(f"{self.root}/_generations")

    @property
    def checkpoint_dir(self) -> str:
        """Stream checkpoint of the current generation."""
        return self.path("checkpoint")

    def set_parameters(self, params: Mapping[str, str]) -> None:
        """Record a new version of the parameter table."""
        path = f"{self.root}/parameters"
        version = self._read("parameters", path).agg(F.max("version")).first()[0] or 0
        rows = [(version + 1, name, value) for name, value in params.items()]
        self.spark.createDataFrame(rows, SCHEMAS["parameters"]).write.mode("append").parquet(path)

    def parameters(self) -> DataFrame:
        """The newest parameter table as ``(param_name, param_value)``."""
        log = self._read("parameters", f"{self.root}/parameters")
        return log.join(log.agg(F.max("version").alias("version")), "version").select("param_name", "param_value")

    # -- loading ----------------------------------------------------------

    def imports(self) -> DataFrame:
        """What is stored: one row per trace file, or per part of it that a stream delivered."""
        newest = Window.partitionBy(*_SHARE)
        whole = F.max(F.when(F.col("part") == _WHOLE_FILE, F.col("load"))).over(Window.partitionBy("trace_file"))
        log = self._read("imports").withColumns({"_newest": F.max("load").over(newest), "_whole": F.coalesce(whole, F.lit(0))})
        return log.filter((F.col("load") == F.col("_newest")) & (F.col("load") >= F.col("_whole"))).drop("_newest", "_whole")

    def load(self, events: DataFrame, mode: str = "append", epoch: int | None = None) -> DataFrame:
        """Import trace rows, file by file; ``batch_id`` is the number in a file's name.

        Rows are captured and cleaned; those whose host does not fit are
        rejected with a reason. Ids number the rows by batch, file, time and
        event sequence; a file loaded again with as many rows keeps its ids.
        ``epoch`` names the micro-batch of a stream that the rows come from.
        ``mode='replace'`` shows only the newest file of this load, and files
        loaded later, in the audit table (the older one-batch mode); every file
        counts in the summary either way.

        Returns rows imported and rejected per trace file; their totals, as the
        write itself saw them, are in ``last_import``. A load that died part way
        is put right by running it again.
        """
        if mode not in ("append", "replace"):
            raise ValueError("mode is 'append' or 'replace'")
        load, part = self._next_load(), _WHOLE_FILE if epoch is None else epoch
        events = events.withColumns({"trace_file": F.coalesce("trace_file", F.lit("unnamed")), "part": F.lit(part).cast("long")})
        self._file_counts(events).write.parquet(f"{self.path('counts')}/load={load}")
        rows = normalize_events(capture_filter(events)).withColumns(
            {"batch_id": batch_id_from_file("trace_file"), "reason": F.when(~host_fits(), "long_host_name")}
        )
        # A trace file is closed at a fixed size, so numbering one takes bounded work.
        order = Window.partitionBy("batch_id", "trace_file", F.isnull("reason")).orderBy("start_time", "event_sequence")
        rows = rows.withColumn("place", (F.row_number().over(order) - 1).cast("long"))
        seen = Observation()
        rows = rows.observe(
            seen, F.count_if(F.isnull("reason")).alias("rows_imported"), F.count("reason").alias("rows_rejected")
        )
        rows.write.parquet(f"{self.path('audit')}/load={load}")
        self.last_import = seen.get

        files = self._read("counts").filter(F.col("load") == load).groupBy("trace_file", "part", "batch_id", "load").agg(
            F.sum("hits").alias("rows_imported"),
            F.sum("rejected").alias("rows_rejected"),
            F.collect_set(F.to_date("date_hour")).alias("days"),
        )
        files = self._with_ids(files).withColumns({"shown": F.lit(True), "replaces": F.lit(mode == "replace")})
        if mode == "replace":
            newest = files.agg(F.max(F.struct("batch_id", "trace_file"))["trace_file"].alias("_newest"))
            files = files.crossJoin(newest).withColumn("shown", F.col("trace_file") == F.col("_newest")).drop("_newest")
        files.write.mode("append").parquet(self.path("imports"))
        done = self._read("imports").filter(F.col("load") == load)
        return done.select("trace_file", "batch_id", "rows_imported", "rows_rejected")

    def _next_load(self) -> int:
        """The time in microseconds, and always above every earlier load."""
        return max(time.time_ns() // 1000, (self._read("imports").agg(F.max("load")).first()[0] or 0) + 1)

    def _with_ids(self, files: DataFrame) -> DataFrame:
        """Give each file its ``first_id``: the one it has, if it brings as many rows again, or one after all others."""
        log = self._read("imports").agg(F.max(F.col("first_id") + F.col("rows_imported"))).first()[0] or 1
        kept = self.imports().select(*_SHARE, "rows_imported", F.col("first_id").alias("_kept"))
        files = exclusive_running(files.withColumn("_order", F.struct("batch_id", "trace_file")), "_order", "rows_imported", "_earlier")
        files = files.join(kept, [*_SHARE, "rows_imported"], "left")
        return files.withColumn("first_id", F.coalesce("_kept", F.lit(log) + F.col("_earlier"))).drop("_order", "_earlier", "_kept")

    # -- reading ----------------------------------------------------------

    def audit(self) -> DataFrame:
        """Stored audit rows. After a ``mode='replace'`` load only its newest
        file, and files loaded later, are visible."""
        log = self.imports()
        since = log.agg(F.coalesce(F.max(F.when(F.col("replaces"), F.col("load"))), F.lit(0)).alias("_since"))
        shown = log.crossJoin(since).filter((F.col("load") >= F.col("_since")) & F.col("shown"))
        rows = self._read("audit").filter("reason IS NULL").join(shown.select(*_VERSION, "first_id"), _VERSION)
        return rows.withColumn("id", F.col("first_id") + F.col("place")).select(*self.extra_keys, *AUDIT_SCHEMA.fieldNames())

    def rejects(self) -> DataFrame:
        rows = self._read("audit").filter("reason IS NOT NULL").drop("place")
        return rows.join(self.imports().select(*_VERSION), _VERSION, "left_semi").drop("load")

    def counts(self) -> DataFrame:
        """Hourly counts per trace file, with names as they were stored."""
        counts = self._read("counts").filter("hits > 0").drop("rejected")
        return counts.join(self.imports().select(*_VERSION), _VERSION, "left_semi").drop("load")

    def calls(self) -> DataFrame:
        """Hourly call counts over all files (NULLs and full logins kept)."""
        calls = self.counts().withColumnsRenamed({"date_hour": "hour", "hits": "calls"})
        return merge_counts(calls, time_col="hour", count_col="calls", extra_keys=self.extra_keys)

    def _days(self) -> DataFrame:
        """``day, load, merged``: the last load that touched each day, and whether the merged summary has it.

        A file that was loaded again touches its earlier days too.
        """
        log = self._read("imports").withColumn("load", F.max("load").over(Window.partitionBy("trace_file")))
        touched = log.select(F.explode("days").alias("day"), "load").groupBy("day").agg(F.max("load").alias("load"))
        merged = self._read("summary").groupBy("day").agg(F.max("load").alias("_merged"))
        return touched.join(merged, "day", "left").select("day", "load", F.coalesce(F.col("_merged") >= F.col("load"), F.lit(False)).alias("merged"))

    def _recounted(self, days: DataFrame) -> DataFrame:
        """The summary of the days that the merged one lacks, from the counts of all files."""
        missing = days.filter(~F.col("merged")).select("day", "load")
        counts = self.counts().withColumn("day", F.to_date("date_hour")).join(missing.select("day"), "day", "left_semi")
        return merge_counts(self._as_summary(counts), track_batches=True, extra_keys=self.extra_keys)

    def summary(self, track_batches: bool = False) -> DataFrame:
        """The stored hourly summary: one row per key, hits over all files."""
        days = self._days()
        merged = self._read("summary").filter("hits > 0").join(days.filter("merged").select("day"), "day", "left_semi")
        rows = merged.drop("day", "load").unionByName(self._recounted(days))
        return rows if track_batches else rows.select(*self.extra_keys, *SUMMARY_SCHEMA.fieldNames())

    # -- maintenance ------------------------------------------------------

    def compact(self) -> DataFrame:
        """Merge the counts of all days that changed since the last merge into the stored summary."""
        days = self._days().filter("NOT merged").drop("merged").checkpoint()
        self._merge(self._recounted(days.withColumn("merged", F.lit(False))), days)
        return self.summary(track_batches=True)

    def rebuild(self) -> DataFrame:
        """Recompute the stored summary from the whole audit table in one pass."""
        keys = ["batch_id", hour_floor("start_time").alias("date_hour"), *self.extra_keys, *KEY_COLUMNS]
        counts = self.audit().groupBy(*keys).agg(F.count(F.lit(1)).alias("hits"))
        rows = merge_counts(self._as_summary(counts), track_batches=True, extra_keys=self.extra_keys)
        self._merge(rows, self._days().drop("merged").checkpoint())
        return self.summary(track_batches=True)

    def _merge(self, rows: DataFrame, days: DataFrame) -> None:
        """Overwrite ``days`` of the stored summary; a day left without rows keeps one without a key."""
        rows = rows.withColumn("day", F.to_date("date_hour")).join(days, "day")
        rows = rows.unionByName(days, allowMissingColumns=True)
        writer = rows.repartition("day").sortWithinPartitions("day", "date_hour").write.partitionBy("day")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path("summary"))

    def row_counts(self) -> DataFrame:
        """``(store, row_count)`` of the audit table and the stored summary."""
        counts = [("audit", self.audit().count()), ("summary", self.summary().count())]
        return self.spark.createDataFrame(counts, "store string, row_count bigint")

    def _file_counts(self, events: DataFrame) -> DataFrame:
        """Hourly counts per trace file, with names exactly as stored; files without audit rows have one row of zeros."""
        captured = F.coalesce(capture_condition(), F.lit(False))
        for name in REQUIRED_AUDIT_COLUMNS:
            captured = captured & F.col(name).isNotNull()
        stored = captured & F.coalesce(host_fits(), F.lit(False))
        names = {key: F.col(key) for key in self.extra_keys} | {key: first_chars(key, AUDIT_WIDTHS[key]) for key in KEY_COLUMNS}
        # Rows that are not stored have no key, and fall together in one row.
        keys = [F.when(stored, value).alias(key) for key, value in ({"date_hour": hour_floor("start_time")} | names).items()]
        counts = events.groupBy("trace_file", "part", *keys).agg(
            F.count_if(stored).alias("hits"), F.count_if(captured & ~stored).alias("rejected")
        )
        return counts.withColumn("batch_id", batch_id_from_file("trace_file"))

    def _as_summary(self, counts: DataFrame) -> DataFrame:
        """Counts per trace file under the summary's key values, with the batches behind them."""
        keys = summary_key_values(counts, "date_hour")
        return counts.select(
            *self.extra_keys,
            *[keys[c].alias(c) for c in ("date_hour", *KEY_COLUMNS)],
            "hits",
            F.col("batch_id").alias("first_batch_id"),
            F.col("batch_id").alias("last_batch_id"),
        )
