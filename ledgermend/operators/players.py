"""Players' wallets just before a debit, and how many different players were active in any range of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermend.config import DEBIT
from ledgermend.operators.versions import distinct_entries
from ledgermend.schemas import MONEY, MONEY_SUM

BALANCE_TYPES = {"deposit_amount": "DEPOSIT", "win_amount": "WIN", "promo_amount": "PROMO"}
BUSY_PLAYERS = 1000  # anyone else has at most a thousandth of all rows
SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8 %, so 5 % is out of reach in practice


def debits_with_players(current: DataFrame, users: DataFrame) -> DataFrame:
    """Every debited transaction with each player of its hand: transaction_id, hand_id, debited_at, user_id."""
    debits = (
        current.where((F.col("transaction_type_id") == DEBIT) & F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min("created_date").alias("debited_at"), F.min_by("hand_id", "evchop_id").alias("hand_id"))
    )
    seats = users.select(F.col("game_id").alias("hand_id"), "user_id").distinct()
    return debits.join(seats, "hand_id").select("transaction_id", "hand_id", "debited_at", "user_id")


def busiest_players(rows: DataFrame, players: int) -> DataFrame:
    """The ``players`` user_id with the most rows. Ties go by id, so the same rows always give the same players."""
    return rows.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(players).select("user_id")


def balance_before(
    questions: DataFrame, entries: DataFrame, coin_type: str = "CASH", busy_players: int = BUSY_PLAYERS
) -> DataFrame:
    """``questions`` (with user_id and debited_at) with the player's balance from entries made strictly before.

    Entries and questions are laid on one time line per player and added up along it. Only the lines of the busiest
    players are cut into hours, whose opening balances come from the hourly sums. So a player with a third of all
    entries is spread over as many groups as there are hours, and everyone else's rows are shuffled once.
    """
    booked = distinct_entries(entries.where(F.col("coin_type") == coin_type)).select(
        "user_id", F.col("created_date").alias("at"), F.lit(None).cast(
            questions.select(F.struct("*")).schema[0].dataType).alias("question"), "balance_type", "amount")
    asked = questions.where("user_id IS NOT NULL AND debited_at IS NOT NULL").select(
        "user_id", F.col("debited_at").alias("at"), F.struct("*").alias("question"),
        F.lit(None).cast("string").alias("balance_type"), F.lit(None).cast(MONEY).alias("amount"))
    line = booked.unionByName(asked)
    busy = F.broadcast(busiest_players(line, busy_players))
    hour = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01 00:00:00', at)")
    amounts = {
        "total_amount": F.sum("amount"),
        **{name: F.sum(F.when(F.col("balance_type") == kind, F.col("amount"))) for name, kind in BALANCE_TYPES.items()}}
    last_entry_at = F.max(F.when(F.col("question").isNull(), F.col("at")))

    hours = line.join(busy, "user_id", "left_semi").groupBy("user_id", hour.alias("hour")).agg(
        *[total.alias(a) for a, total in amounts.items()], last_entry_at.alias("last_entry_at"))
    before = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = hours.select("user_id", "hour", F.struct(
        *[F.sum(a).over(before).alias(a) for a in amounts],
        F.max("last_entry_at").over(before).alias("last_entry_at")).alias("opening"))

    # Without an hour, a line stays whole. A question sorts before entries of the same moment, which do not count.
    cut = line.join(busy.withColumn("busy", F.lit(True)), "user_id", "left").withColumn("hour", F.when(F.col("busy"), hour))
    inside = Window.partitionBy("user_id", "hour").orderBy("at", F.col("question").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = cut.select("user_id", "hour", "question", F.struct(
        *[total.over(inside).alias(a) for a, total in amounts.items()],
        last_entry_at.over(inside).alias("last_entry_at")).alias("inside")).where("question IS NOT NULL")
    zero = F.lit(0).cast(MONEY_SUM)
    return found.join(opening, ["user_id", "hour"], "left").select(
        "question.*",
        *[(F.coalesce(f"opening.{a}", zero) + F.coalesce(f"inside.{a}", zero)).cast(MONEY_SUM).alias(a) for a in amounts],
        F.coalesce("inside.last_entry_at", "opening.last_entry_at").alias("last_entry_at"))


# --- active players --------------------------------------------------------------------------------


def daily_players(users: DataFrame) -> DataFrame:
    """One small summary per day of the players seated that day: day, players (a mergeable HyperLogLog sketch)."""
    return users.groupBy(F.to_date("started").alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("players"))


def players_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated number of different players from ``first`` to ``last``, both included, from the daily summaries."""
    merged = summaries.where(F.col("day").between(first, last)).agg(F.hll_union_agg("players").alias("players"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("players"), F.lit(0)).alias("players"))


def rolling_players(summaries: DataFrame, days: tuple[int, ...] = (7, 30)) -> DataFrame:
    """For each day with a summary, the estimated different players of the last ``days`` days, itself included."""
    each = summaries.select(F.col("day").alias("of"), "players", F.explode(F.sequence(F.lit(0), F.lit(max(days) - 1))).alias("age"))
    spread = each.select(F.date_add("of", F.col("age")).alias("day"), "age", "players")
    merged = spread.join(summaries.select("day"), "day", "left_semi").groupBy("day").agg(
        *[F.hll_union_agg(F.when(F.col("age") < n, F.col("players"))).alias(f"players_{n}d") for n in days])
    return merged.select("day", *[F.hll_sketch_estimate(f"players_{n}d").alias(f"players_{n}d") for n in days])


PLAYER_BALANCE_AT_DEBIT_SQL = """
WITH log AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY evchop_id ORDER BY last_updated_date DESC) = 1),
d AS (SELECT transaction_id, min(created_date) AS debited_at, arg_min_null(hand_id, evchop_id) AS hand_id
      FROM log WHERE transaction_type_id = 176 AND transaction_id IS NOT NULL GROUP BY 1),
q AS (SELECT DISTINCT transaction_id, u.user_id, hand_id, debited_at FROM d JOIN hand_users u ON u.game_id = d.hand_id),
e AS (SELECT DISTINCT * FROM wallet_entries WHERE coin_type = 'CASH')
SELECT q.transaction_id, q.user_id, hand_id, debited_at, coalesce(sum(amount), 0),
       coalesce(sum(amount) FILTER (balance_type = 'DEPOSIT'), 0), coalesce(sum(amount) FILTER (balance_type = 'WIN'), 0),
       coalesce(sum(amount) FILTER (balance_type = 'PROMO'), 0), max(created_date)
FROM q LEFT JOIN e ON e.user_id = q.user_id AND e.created_date < q.debited_at
GROUP BY 1, 2, 3, 4
"""
