"""One repair cycle: the plain, splash, stuck and partner flows, with one control line per flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.config import DEFAULT_CONFIG, RepairConfig
from ledgermend.plans import exports, repair
from ledgermend.schemas import MONEY_SUM


def _control(flow: str, plan: DataFrame, amount: str) -> DataFrame:
    return plan.agg(
        F.lit(flow).alias("flow"),
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM).alias("credit_total"),
    )


def repair_entry_run(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write all four plans and their quarantines (dry run) and report a control line per flow.

    Each flow overwrites its own plan, so rerunning a stopped cycle ends with the same plans and
    no duplicate rows. The control lines are computed from the written plans.
    """
    plain = repair.plain_repair_run(spark, source, config)
    splash = exports.splash_repair_run(spark, source, config)
    stuck = repair.stuck_refund_from_log(spark, source, config)
    partner = exports.partner_replay_run(spark, source, config)
    lines = [
        _control("plain", plain, "credit_total"),
        _control("splash", splash, "credit_total"),
        _control("stuck", stuck, "credit_total"),
        _control("partner", partner, "credit_amount"),
    ]
    out = lines[0]
    for line in lines[1:]:
        out = out.unionByName(line)
    return out
