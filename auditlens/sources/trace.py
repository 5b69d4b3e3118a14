"""Reading exported trace files as one table, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.schemas import TRACE_SCHEMA

SUPPORTED_FORMATS = ("parquet", "csv", "json", "xml")
XML_ROW = "event"


def read_trace(
    spark: SparkSession,
    path: str | list[str],
    format: str = "parquet",
    stream: bool = False,
    schema: T.StructType = TRACE_SCHEMA,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    mode: str = "FAILFAST",
    archive_dir: str | None = None,
) -> DataFrame:
    """Read trace export files with the declared schema (never inferred).

    ``path`` is a file, a folder or a list of them (batch) or a folder
    (stream). Values come back exactly as stored; a column missing from a
    file reads as NULL. CSV exports need a header row and tell NULL (an
unquoted empty field) from ``''`` (a quoted one); text timestamps may
    use a space or ``T`` between date and time and are read as
    ``timestamp_ntz``. XML exports have one ``<event>`` per row with an element
    per column; a missing element is NULL. A CSV, JSON or XML value that does not fit its column
    fails the read (``mode='FAILFAST'``) rather than turning into NULL;
    pass ``'PERMISSIVE'`` to accept such rows with NULLs. A stream given an
    ``archive_dir`` moves each file there once the micro-batch after it starts,
    when its rows are stored; by default files stay where they are.
    """
    fmt = format.lower()
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported trace format {format!r}; use one of {SUPPORTED_FORMATS}")
    reader = spark.readStream if stream else spark.read
    reader = reader.format(fmt).schema(schema)
    if fmt == "csv":
        # An unquoted empty field is NULL, a quoted one ("") the empty
        # string; surrounding spaces are kept.
        reader = (
            reader.option("header", "true")
            .option("multiLine", "true")
            .option("escape", '"')
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
        )
    if fmt == "xml":
        # A missing element is NULL, an empty one the empty string.
        reader = reader.option("rowTag", XML_ROW).option("ignoreSurroundingSpaces", "false")
    if fmt in ("csv", "json", "xml"):
        reader = reader.option("mode", mode)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if stream and archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if stream:
        if not isinstance(path, str):
            raise ValueError("a trace stream reads one folder")
        return reader.load(path)
    return reader.load(path if isinstance(path, str) else list(path))


def batch_id_from_file(trace_file: Column | str = "trace_file") -> Column:
    """Import batch number of a trace file: the integer before ``.trc``."""
    c = F.col(trace_file) if isinstance(trace_file, str) else trace_file
    digits = F.regexp_extract(c, r"(\d+)\.[tT][rR][cC]$", 1)
    # No number, or one too long for bigint, gives NULL rather than failing the load.
    return digits.try_cast("bigint")
