"""Outages of poker tables, told from debits that got stuck close together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermend.schemas import MONEY_SUM

GAP_HOURS = 3


def _microseconds(moment: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {moment})")


def table_outages(stuck: DataFrame, users: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """One row per outage: stuck debits of a table, each at most ``gap_hours`` after the one before.

    ``stuck`` has transaction_id, table_id, hand_id, created_date and refund. Debits in one slot as long as the gap
    belong together, so slots are summed up first and only their first and last moments are put in order: a table
    that holds most debits is a short list of slots by then. Debits without a table count as those of one table.
    """
    gap = gap_hours * 3_600_000_000
    debits = stuck.withColumn("at", _microseconds("created_date")).withColumn("slot", F.floor(F.col("at") / gap))
    slots = debits.groupBy("table_id", "slot").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min("created_date").alias("started_at"),
        F.max("created_date").alias("ended_at"), F.count(F.lit(1)).alias("debits"), F.sum("refund").alias("refund"))
    of_table = Window.partitionBy("table_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(of_table) > gap, F.lit(True))
    numbered = slots.withColumn("begins", begins.cast("int")).withColumn("outage", F.sum("begins").over(of_table))
    outages = numbered.groupBy("table_id", "outage").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("debits").alias("debits"),
        F.coalesce(F.sum("refund"), F.lit(0)).cast(MONEY_SUM).alias("refund_amount"))

    def same(left: DataFrame, right: DataFrame, other: str) -> Column:
        return left["table_id"].eqNullSafe(right["table_id"]) & (left[other] == right[other])

    hands = debits.select("table_id", "slot", "hand_id").distinct()
    hands = hands.join(numbered, same(hands, numbered, "slot")).select(
        hands["table_id"], "outage", F.col("hand_id").alias("game_id")).distinct()
    players = hands.join(users.select("game_id", "user_id"), "game_id").groupBy("table_id", "outage").agg(
        F.count_distinct("user_id").alias("players"))
    return outages.join(players, same(outages, players, "outage"), "left").select(
        outages["table_id"], "started_at", "ended_at", "debits", "refund_amount", F.coalesce("players", F.lit(0)).alias("players"))


# Reference SQL (DuckDB dialect) over a view ``stuck`` of the stuck debits and ``hand_users``.
TABLE_OUTAGES_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN created_date <= lag(created_date) OVER t + INTERVAL 3 HOUR THEN 0 ELSE 1 END AS begins
  FROM stuck WINDOW t AS (PARTITION BY table_id ORDER BY created_date)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY table_id ORDER BY created_date) AS outage FROM marked)
SELECT n.table_id, min(created_date), max(created_date), count(*), coalesce(sum(refund), 0),
       (SELECT count(DISTINCT user_id) FROM hand_users u JOIN numbered m ON u.game_id = m.hand_id
        WHERE m.table_id IS NOT DISTINCT FROM n.table_id AND m.outage = n.outage)
FROM numbered n GROUP BY n.table_id, n.outage
"""
