"""Detection jobs: open debits, markers, candidate rows and the flagship plain candidates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.config import DEFAULT_CONFIG, RepairConfig
from ledgermend.operators import detect
from ledgermend.session import output_path
from ledgermend.sources.tables import Ledger


def detection(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> detect.Detection:
    """Detection over the tables at ``source``; the window's current log rows are written once
    to a fresh folder under the shared output folder and shared by every branch of the run."""
    t = Ledger(spark, source)
    slice_path = output_path(spark, "work", "log_window", uuid.uuid4().hex)
    return detect.Detection(
        t.txn_log, t.txn_history, t.hand_users, t.hand_results, config.window, slice_path=slice_path
    )


def open_debits(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Processed debits in the window with no credit or reconciliation in the window."""
    return detect.open_debits(Ledger(spark, source).txn_log, config.window)


def open_debits_null_aware(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """As ``open_debits``, but one closer with a NULL id empties the result (SQL ``NOT IN``)."""
    return detect.open_debits(Ledger(spark, source).txn_log, config.window, null_aware=True)


def open_markers(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Zero-splash markers in the window that belong to open debits."""
    return detection(spark, source, config).open_markers().select(
        "evchop_transaction_id", "transaction_id", "hand_id", "table_id", "created_date"
    )


def candidate_log_rows(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every current log row in the window whose id carries an open zero-splash marker."""
    return detection(spark, source, config).candidate_log_rows().select(
        "evchop_id", "transaction_id", "hand_id", "table_id", "transaction_type_id",
        "transaction_amount", "created_date",
    )


def users_per_hand(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Participant rows with a non-negative fee per hand, started at or after the window start."""
    return detect.users_per_hand(Ledger(spark, source).hand_users, config.window)


def hand_facts(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Participant count, profit/loss and fee for the hands of open zero-splash markers."""
    return detection(spark, source, config).hand_facts()


def plain_candidates(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flagship: log rows of unsplashed open debits with their hand facts and the remaining pot owed."""
    return detection(spark, source, config).plain_candidates()


def detection_from_current(
    spark: SparkSession, current_path: str, source: str, config: RepairConfig = DEFAULT_CONFIG
) -> detect.Detection:
    """Detection over a current-state log table (one row per request id), as ``txn_log_upsert``
    and ``stream_log_current_state`` keep it.

    No version resolution over the log's history is needed, and the window filter is pushed into
    the scan, where parquet statistics skip the time-clustered id blocks outside the window.
    """
    from ledgermend.streaming.blocks import read_current

    t = Ledger(spark, source)
    current = read_current(spark, current_path)
    return detect.Detection(current, t.txn_history, t.hand_users, t.hand_results, config.window, current=True)
