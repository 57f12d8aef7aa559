"""Current-state log table: log exports merged by request id, the latest version winning."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgermend.config import DEFAULT_CONFIG, RepairConfig
from ledgermend.session import output_path
from ledgermend.sources.tables import Ledger
from ledgermend.streaming import blocks


def upsert_log(spark: SparkSession, increment: DataFrame, target: str) -> DataFrame:
    """Merge ``increment`` into the current-state table at ``target`` and return the table.

    An older version never overwrites a newer one, exact copies change nothing, and merging the
    same increment again yields the same rows, so increments may arrive in any order or twice.
    Only the request-id blocks the increment touches are rewritten. One writer per target.
    """
    staging = output_path(spark, "work", "upsert_staging", uuid.uuid4().hex)
    blocks.upsert_blocks(spark, increment, target, staging)
    return blocks.read_current(spark, target)


def txn_log_upsert(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Upsert the log of ``source`` into its current-state table in the shared folder."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return upsert_log(spark, Ledger(spark, source).txn_log, output_path(spark, "tables", "txn_log_current", tag))
