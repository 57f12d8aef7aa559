"""One settlement record per debited transaction, put together from every ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermend.config import DEBIT, SPLASH_MARKER
from ledgermend.operators.detect import is_closer
from ledgermend.schemas import MONEY_SUM


def _sum(amount: Column | str, name: str) -> Column:
    return F.sum(amount).cast(MONEY_SUM).alias(name)


def settlement_facts(ledgers: dict[str, DataFrame], results: DataFrame, users: DataFrame) -> DataFrame:
    """Amounts of each debited transaction in all ledgers, with its hand's result and number of players.

    ``ledgers`` are cleaned ledgers by name (``sources.by_transaction``). Each is summed per transaction before it is
    joined, so no join multiplies rows. Where they are stored in buckets of transaction ids, neither these sums nor
    the joins move any row.
    """
    log, amount = ledgers["txn_log"], F.col("transaction_amount")
    debit, closer = F.col("transaction_type_id") == DEBIT, is_closer()
    facts = log.groupBy("transaction_id").agg(
        F.min_by(F.when(debit, F.struct("hand_id", "table_id", amount.alias("debit_amount"))),
                 F.when(debit, F.col("evchop_id"))).alias("debit"),
        F.min(F.when(debit, F.col("created_date"))).alias("debited_at"),
        F.min(F.when(closer, F.col("created_date"))).alias("closed_at"),
        _sum(F.when(closer, amount), "closer_amount"),
    ).where("debited_at IS NOT NULL")
    movement = {name: F.when(F.col("type") == kind, F.col("amount"))
                for name, kind in (("pool_debit", "SPLASH_DEBIT"), ("pool_credit", "SPLASH_CREDIT"))}
    sums = {
        "txn_history": [_sum(F.when(F.col("transaction_type_id") == SPLASH_MARKER, amount), "marker_amount")],
        "pool_ledger": [_sum(value, name) for name, value in movement.items()],
        "wallet_entries": [_sum("amount", "wallet_amount")],
        "splash_wallet_entries": [_sum("amount", "partner_amount")],
    }
    for name, columns in sums.items():
        facts = facts.join(ledgers[name].groupBy("transaction_id").agg(*columns), "transaction_id", "left")
    players = users.groupBy(F.col("game_id").alias("hand_id")).agg(F.count_distinct("user_id").alias("players"))
    hands = results.select(F.col("game_id").alias("hand_id"), F.col("evchop_profit_loss").alias("profit_loss"),
                           F.col("evchop_fee").alias("fee"))
    return (
        facts.select("*", "debit.*").join(hands, "hand_id", "left").join(players, "hand_id", "left")
        .select("transaction_id", "hand_id", "table_id", "debit_amount", "debited_at", "closed_at", "closer_amount",
                "marker_amount", "pool_debit", "pool_credit", "wallet_amount", "partner_amount", "profit_loss", "fee",
                F.coalesce("players", F.lit(0)).alias("players"))
    )


SETTLEMENT_FACTS_SQL = """
WITH log AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY evchop_id ORDER BY last_updated_date DESC) = 1),
debits AS (SELECT * FROM log WHERE transaction_type_id = 176 AND transaction_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY evchop_id) = 1),
history AS (SELECT DISTINCT * FROM txn_history), wallet AS (SELECT DISTINCT * FROM wallet_entries),
splash AS (SELECT DISTINCT * FROM splash_wallet_entries),
dates AS (SELECT transaction_id, min(created_date) FILTER (transaction_type_id = 176) AS debited_at,
                 min(created_date) FILTER (transaction_type_id IN (175, 213)) AS closed_at,
                 sum(transaction_amount) FILTER (transaction_type_id IN (175, 213)) AS closer_amount FROM log GROUP BY 1),
m AS (SELECT transaction_id, sum(transaction_amount) AS s FROM history WHERE transaction_type_id = 208 GROUP BY 1),
p AS (SELECT transaction_id, sum(amount) FILTER (type = 'SPLASH_DEBIT') AS d, sum(amount) FILTER (type = 'SPLASH_CREDIT') AS c
      FROM pool_ledger GROUP BY 1),
w AS (SELECT transaction_id, sum(amount) AS s FROM wallet GROUP BY 1),
s AS (SELECT transaction_id, sum(amount) AS s FROM splash GROUP BY 1),
u AS (SELECT game_id, count(DISTINCT user_id) AS n FROM hand_users GROUP BY 1)
SELECT d.transaction_id, d.hand_id, d.table_id, d.transaction_amount, debited_at, closed_at, closer_amount,
       m.s, p.d, p.c, w.s, s.s, r.evchop_profit_loss, r.evchop_fee, coalesce(u.n, 0)
FROM debits d JOIN dates USING (transaction_id) LEFT JOIN m USING (transaction_id) LEFT JOIN p USING (transaction_id)
LEFT JOIN w USING (transaction_id) LEFT JOIN s USING (transaction_id)
LEFT JOIN hand_results r ON r.game_id = d.hand_id LEFT JOIN u ON u.game_id = d.hand_id
"""
