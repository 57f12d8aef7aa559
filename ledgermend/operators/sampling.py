"""Approximate counts and reproducible audit samples.

* Distinct players per day use HyperLogLog++ (``approx_count_distinct``): fixed-size sketches per
  task, merged in the shuffle, so a day with a third of all seats costs no more memory than any other.
* Heavy-hitter tables are counted per table with map-side partial aggregation; the output holds at
  most 100 tables (each carries at least 1%), whatever the input size.
* The audit sample draws ids by a seeded hash, so the same seed gives the same sample on any
  partitioning, and no table's ids are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.config import CLOSER_TYPES, DEBIT


def approx_distinct_players_daily(users: DataFrame, rsd: float = 0.01) -> DataFrame:
    return users.groupBy(F.to_date("started").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("players"),
        F.count(F.lit(1)).alias("seats"),
    )


def heavy_tables(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Tables carrying at least ``share`` of all rows, with their row counts and share."""
    total = log.select(F.count(F.lit(1))).scalar()
    counts = log.groupBy("table_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return counts.where(F.col("rows_estimate") >= F.lit(share) * total).select(
        "table_id", "rows_estimate", (F.col("rows_estimate") / total).cast("double").alias("share")
    )


def uniform(key: str, seed: int) -> F.Column:
    """A reproducible uniform draw in [0, 1) from a key and a seed."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    return (F.pmod(h, F.lit(1 << 53)) / F.lit(float(1 << 53))).cast("double")


def audit_sample(log_current: DataFrame, rate: float = 0.01, seed: int = 7) -> DataFrame:
    """Closed debits drawn at ``rate`` per id, plus one id for any table left without a draw.

    Every id gets a seeded uniform draw u. The ids with u < rate are the sample; each table's
    id with the smallest u is added. If a table has any drawn id, its smallest-u id is one of
    them, so the union adds exactly one id to tables that had none and nothing elsewhere.
    """
    rows = log_current.where(F.col("transaction_id").isNotNull())
    per_id = rows.groupBy("transaction_id").agg(
        F.max((F.col("transaction_type_id") == DEBIT).cast("int")).alias("_debit"),
        F.max(F.col("transaction_type_id").isin(*CLOSER_TYPES).cast("int")).alias("_closer"),
        F.min(F.when(F.col("transaction_type_id") == DEBIT, F.col("table_id"))).alias("table_id"),
        F.min(F.when(F.col("transaction_type_id") == DEBIT, F.col("hand_id"))).alias("hand_id"),
    )
    population = per_id.where((F.col("_debit") == 1) & (F.col("_closer") == 1)).select(
        "transaction_id", "table_id", "hand_id", uniform("transaction_id", seed).alias("u")
    )
    drawn = population.where(F.col("u") < rate).select("transaction_id", "table_id", "hand_id")
    fallback = population.groupBy("table_id").agg(
        F.min_by(F.struct("transaction_id", "hand_id"), F.col("u")).alias("_pick")
    ).select(F.col("_pick.transaction_id").alias("transaction_id"), "table_id", F.col("_pick.hand_id").alias("hand_id"))
    return drawn.unionByName(fallback).dropDuplicates(["transaction_id"])
