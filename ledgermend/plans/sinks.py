"""Dry-run plan sinks: requests are written to a table and summed, never sent.

A rerun replaces the plan (overwrite), so a stopped and restarted cycle ends with the same rows
and no duplicates. Totals are gathered with an ``Observation`` in the same pass as the write.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgermend.schemas import MONEY_SUM
from ledgermend.session import output_path

log = logging.getLogger("ledgermend")


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as parquet, replacing what was there, and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def plan_path(spark: SparkSession, name: str, part: str = "requests") -> str:
    return output_path(spark, "plans", name, part)


def write_plan(
    df: DataFrame,
    name: str,
    amount: Column | None = None,
    part: str = "requests",
) -> tuple[DataFrame, dict]:
    """Write a request plan and return (written plan, totals).

    Totals are the row count and the exact sum of ``amount`` (0.00 when empty).
    """
    spark = df.sparkSession
    obs = Observation(f"{name}_{part}_totals")
    amount = amount if amount is not None else F.lit(0)
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM).alias("credit_total"),
    )
    written = write_table(observed, plan_path(spark, name, part))
    totals = obs.get
    log.info("%s %s: %s requests, total %s", name, part, totals.get("requests"), totals.get("credit_total"))
    return written, totals


def write_repair_plan(requests: DataFrame, name: str, amount: Column | None = None) -> tuple[DataFrame, dict]:
    """Dry run: record every request of a flow in its plan table with totals; nothing is sent."""
    return write_plan(requests, name, amount if amount is not None else F.col("credit_total"))


def write_outcomes(
    df: DataFrame,
    name: str,
    outcome: Column,
    amount: Column | None = None,
    counted: str | None = None,
) -> tuple[DataFrame, dict]:
    """Write every row once, partitioned by ``outcome`` (for example accepted / rejected), in one pass.

    Returns the written table (with its ``outcome`` column) and totals observed in the same pass:
    rows per outcome and, when ``counted`` names an outcome, the exact sum of ``amount`` over it.
    """
    spark = df.sparkSession
    out = df.withColumn("outcome", outcome)
    obs = Observation(f"{name}_outcomes")
    aggs = [F.count(F.lit(1)).alias("rows")]
    if counted is not None:
        picked = F.col("outcome") == F.lit(counted)
        aggs.append(F.count(F.when(picked, 1)).alias("requests"))
        aggs.append(
            F.coalesce(F.sum(F.when(picked, amount if amount is not None else F.lit(0))), F.lit(0))
            .cast(MONEY_SUM)
            .alias("credit_total")
        )
    path = plan_path(spark, name, "outcomes")
    out.observe(obs, *aggs).write.mode("overwrite").partitionBy("outcome").parquet(path)
    totals = obs.get
    log.info("%s: %s", name, totals)
    return spark.read.schema(out.schema).parquet(path), totals
