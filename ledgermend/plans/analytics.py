"""Approximate, sampled and learned analyses of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.config import DEFAULT_CONFIG, RepairConfig
from ledgermend.operators import models, sampling
from ledgermend.operators.versions import latest_versions
from ledgermend.sources.tables import Ledger

# Hands and debits from this time on are held out: models train before it and score after it.
MODEL_CUTOFF = "2025-05-28 00:00:00"


def approx_distinct_players_daily(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate distinct players and exact seats per day."""
    return sampling.approx_distinct_players_daily(Ledger(spark, source).hand_users)


def approx_top_tables(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tables carrying at least 1% of all log rows as stored."""
    return sampling.heavy_tables(Ledger(spark, source).txn_log)


def audit_sample(
    spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG, rate: float = 0.01, seed: int = 7
) -> DataFrame:
    """About one closed debit in a hundred per table, at least one per table, repeatable by seed."""
    return sampling.audit_sample(latest_versions(Ledger(spark, source).txn_log), rate, seed)


def fee_examples(spark: SparkSession, source: str) -> DataFrame:
    t = Ledger(spark, source)
    log = latest_versions(t.txn_log)
    pots = (
        log.where(F.col("transaction_type_id") == 176)
        .groupBy(F.col("hand_id").alias("game_id"))
        .agg(F.min_by("transaction_amount", "evchop_id").alias("pot_after_rake"))
    )
    results = t.hand_results.where(F.col("evchop_profit_loss").isNotNull() & F.col("evchop_fee").isNotNull())
    return results.join(pots, "game_id", "left")


def fee_model(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fee learned from hand amounts; hands far from the learned fee are flagged."""
    return models.fee_model(fee_examples(spark, source), MODEL_CUTOFF)


def stuck_risk_model(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Risk that a recent debit stays unclosed for 24 hours, learned from earlier debits."""
    return models.stuck_risk_model(latest_versions(Ledger(spark, source).txn_log), MODEL_CUTOFF)
