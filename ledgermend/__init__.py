"""Spark jobs that find unpaid EV-chop debits in a wallet ledger and plan their repair.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``   -- read the ledger tables and the raw export files (CSV sheets, JSON arrays).
* ``functions`` -- column expressions: money coercion, JSON payload fields, ids, time.
* ``operators`` -- detection, candidates, requests, totals, checks and reports.
* ``plans``     -- whole flows that read the tables, write dry-run plans and report totals.
* ``streaming`` -- Structured Streaming versions of detection and current-state upkeep.

Nothing collects ledger rows to the driver; every step is a Spark plan.
"""

from ledgermend.config import RepairConfig, TimeWindow, DEFAULT_CONFIG

__all__ = ["RepairConfig", "TimeWindow", "DEFAULT_CONFIG"]
