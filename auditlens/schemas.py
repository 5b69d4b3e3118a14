"""Explicit schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw rows of an exported object-access trace.
TRACE_SCHEMA = T.StructType(
    [
        T.StructField("event_sequence", T.LongType()),
        T.StructField("event_class", T.IntegerType()),
        T.StructField("host_name", T.StringType()),
        T.StructField("application_name", T.StringType()),
        T.StructField("login_name", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("database_id", T.IntegerType()),
        T.StructField("spid", T.IntegerType()),
        T.StructField("text_data", T.StringType()),
        T.StructField("trace_file", T.StringType()),
    ]
)

# The same rows from a fleet of instances, with the host that was traced.
INSTANCE_TRACE_SCHEMA = T.StructType([T.StructField("instance_host", T.StringType()), *TRACE_SCHEMA.fields])

# Cleaned rows stored per import batch, with an identity.
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("host_name", T.StringType()),
        T.StructField("application_name", T.StringType()),
        T.StructField("login_name", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("database_id", T.IntegerType()),
        T.StructField("text_data", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

KEY_COLUMNS = ["database_name", "host_name", "login_name", "application_name"]

# Hourly usage summary; the first five columns are the key.
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("date_hour", T.TimestampNTZType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("host_name", T.StringType()),
        T.StructField("login_name", T.StringType()),
        T.StructField("application_name", T.StringType()),
        T.StructField("hits", T.LongType()),
    ]
)

SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]

# Hourly call counts straight from audit rows (NULLs and full logins kept).
CALLS_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("host_name", T.StringType()),
        T.StructField("login_name", T.StringType()),
        T.StructField("application_name", T.StringType()),
        T.StructField("calls", T.LongType()),
    ]
)

PARAMETER_SCHEMA = T.StructType(
    [
        T.StructField("param_name", T.StringType()),
        T.StructField("param_value", T.StringType()),
    ]
)

SHARE_PERMISSION = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("access_right", T.StringType()),
        T.StructField("access_control_type", T.StringType()),
    ]
)

NTFS_ENTRY = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("identity", T.StringType()),
        T.StructField("rights", T.StringType()),
        T.StructField("access_control_type", T.StringType()),
        T.StructField("inheritance_flags", T.StringType()),
        T.StructField("propagation_flags", T.StringType()),
    ]
)

SHARE_CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("share_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("share_permissions", T.ArrayType(SHARE_PERMISSION)),
        T.StructField("ntfs", T.ArrayType(NTFS_ENTRY)),
    ]
)
