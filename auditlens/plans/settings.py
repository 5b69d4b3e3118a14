"""Settings of the ready-made jobs: the estate's parameters in one place.

The values describe one production estate: its monitoring server and the
audited instance's own host (both excluded from "real use"), its
housekeeping databases, the report date, and the defaults of the triage and
migration jobs. Jobs take a ``Settings`` so another estate only swaps this
object.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Access auditing.
    as_of: dt.datetime = dt.datetime(2025, 1, 15, 0, 0, 0)
    monitoring_server: str = "MONSRV01"
    instance_name: str = "SQLPRD01"
    excluded_databases: tuple[str, ...] = ("dba_admin", "audit_store")
    database: str = "Ledger"
    database_pattern: str = "Re%"
    trend_start: dt.datetime = dt.datetime(2024, 1, 10, 0, 0, 0)
    trend_end: dt.datetime = dt.datetime(2024, 1, 20, 0, 0, 0)
    fleet_trend_start: dt.datetime = dt.datetime(2024, 12, 1, 0, 0, 0)
    fleet_trend_end: dt.datetime = dt.datetime(2025, 1, 14, 0, 0, 0)
    # Query triage.
    query_hash: bytes = bytes.fromhex("9A3107C45E22B018")
    search: str = "ledger_entries"
    own_session_id: int = 57
    excluded_programs: tuple[str, ...] = ("MonitorAgent 7.1",)
    # Fleet inventory.
    domain_prefix: str = "CORP"
    drive_map: dict[str, str] = field(default_factory=lambda: {"E:": "F:"})
    production_suffix: str = "corp.example"
    downtime_hours: int = 4
    account_replacements: tuple[tuple[str, str], ...] = (("CORPTEST\\", "CORP\\"), (".UAT", "2"))

    @property
    def parameters(self) -> dict[str, str]:
        """The audit parameter table as name -> value."""
        return {"MonitoringServer": self.monitoring_server, "SQLInstanceName": self.instance_name}


DEFAULT = Settings()
