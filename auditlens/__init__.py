"""auditlens: database operations analytics on Spark.

Three areas, each a set of plain functions from DataFrames to a DataFrame:

* access auditing - trace events to an hourly usage summary and the reports
  built on it (``auditlens.operators.capture``, ``.summary``, ``.rules``,
  ``.reports``, ``.quality``), stored by ``auditlens.sources.audit_store`` and
  kept current by ``auditlens.streaming``;
* query triage - label, score and explain cached statement statistics
  (``auditlens.operators.triage``);
* fleet inventory - migration plans for accounts, shares and logins of many
  hosts (``auditlens.operators.inventory``).

``auditlens.plans`` wires these into ready-made jobs that read a folder of
Parquet tables.
"""

__version__ = "0.1.0"
