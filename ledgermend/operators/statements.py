"""What changed between two repair cycles, and how much player money debited pots hold day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermend.config import TimeWindow
from ledgermend.functions.time import ntz
from ledgermend.operators.detect import is_closer, is_processed_debit
from ledgermend.schemas import MONEY, MONEY_SUM

_CHANGE_COLUMNS = (
    "transaction_id", "hand_id", "transaction_type_id", "is_processed", "transaction_amount", "created_date",
)


def open_debit_changes(log: DataFrame, window: TimeWindow, earlier: str) -> DataFrame:
    """Debits open at ``earlier`` or at the window's end, each by what became of it in between.

    The log is taken as it was known at either moment: the versions stored until then, of which the latest per
    request counts. Both states come from one aggregate per request and are judged in one aggregate per transaction,
    so the log is read once and no state is written. ``change`` is 'kept', 'cleared', 'new' or, for a debit made
    before ``earlier`` that was not open then, 'late'.
    """
    cutoffs = (ntz(earlier), ntz(window.end))
    version = F.struct(*_CHANGE_COLUMNS)
    updated = F.col("last_updated_date")
    requests = log.where(updated <= cutoffs[1]).groupBy("evchop_id").agg(
        *[F.max_by(F.when(updated <= c, version), F.when(updated <= c, updated)).alias(f"at{k}") for k, c in enumerate(cutoffs)])
    known = requests.select("evchop_id", F.explode(F.array(
        *[F.struct(F.lit(k).alias("state"), F.col(f"at{k}").alias("row")) for k in (0, 1)]))).select(
        "evchop_id", "col.state", "col.row.*")
    known = known.where(
        F.col("transaction_id").isNotNull() & (F.col("created_date") >= ntz(window.start))
        & (F.col("created_date") <= F.when(F.col("state") == 0, cutoffs[0]).otherwise(cutoffs[1])))

    def summary(state: int) -> list[Column]:
        debit = (F.col("state") == state) & is_processed_debit()
        closed = F.coalesce(F.bool_or((F.col("state") == state) & is_closer()), F.lit(False))
        return [
            (F.coalesce(F.bool_or(debit), F.lit(False)) & ~closed).alias(f"open{state}"),
            F.struct(
                F.min(F.when(debit, F.col("hand_id"))).alias("hand_id"),
                F.min(F.when(debit, F.col("created_date"))).alias("first_created"),
                F.min_by(F.when(debit, F.col("transaction_amount")), F.when(debit, F.col("evchop_id"))).alias("debit_amount"),
            ).alias(f"debit{state}"),
        ]

    found = known.groupBy("transaction_id").agg(*summary(0), *summary(1)).where("open0 OR open1")
    change = (
        F.when(F.col("open0") & F.col("open1"), "kept").when(F.col("open0"), "cleared")
        .when(F.col("debit1.first_created") > cutoffs[0], "new").otherwise("late")
    )
    return found.select("transaction_id", change.alias("change"),
                        F.when(F.col("open1"), F.col("debit1")).otherwise(F.col("debit0")).alias("debit")).select(
        "transaction_id", "change", "debit.hand_id", "debit.first_created", "debit.debit_amount")


def held_money(current: DataFrame) -> DataFrame:
    """One line per day on which a pot was debited or closed: money held before, taken, released and held after.

    ``current`` has one row per request. Amounts are summed per day before the running balance, which therefore runs
    over one row per calendar day, however many transactions there are.
    """
    debit = is_processed_debit()
    ids = (
        current.where(F.col("transaction_id").isNotNull() & (debit | is_closer())).groupBy("transaction_id")
        .agg(F.min_by(F.when(debit, F.coalesce("transaction_amount", F.lit(0).cast(MONEY))),
                      F.when(debit, F.col("evchop_id"))).alias("amount"),
             F.min(F.when(debit, F.col("created_date"))).alias("taken"),
             F.min(F.when(is_closer(), F.col("created_date"))).alias("closed"))
        .where("taken IS NOT NULL")
    )
    zero = F.lit(0).cast(MONEY)
    taken = F.struct(F.to_date("taken").alias("day"), F.col("amount").alias("taken"), zero.alias("released"), F.lit(1).alias("held"))
    released = F.when(F.col("closed").isNotNull(), F.struct(
        F.to_date(F.greatest("taken", "closed")).alias("day"), zero.alias("taken"), F.col("amount").alias("released"),
        F.lit(-1).alias("held")))
    days = (
        ids.select(F.inline(F.array_compact(F.array(taken, released)))).groupBy("day")
        .agg(F.sum("taken").cast(MONEY_SUM).alias("taken_amount"), F.sum("released").cast(MONEY_SUM).alias("released_amount"),
             F.sum("held").alias("held"))
    )
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("taken_amount") - F.col("released_amount")).over(until).cast(MONEY_SUM)
    return days.select(
        "day", (closing - F.col("taken_amount") + F.col("released_amount")).cast(MONEY_SUM).alias("opening_amount"),
        "taken_amount", "released_amount", closing.alias("closing_amount"), F.sum("held").over(until).alias("held_ids"))


# --- reference SQL (DuckDB dialect), used by the tests as an independent statement -----------

REPAIR_CYCLE_CHANGES_SQL = """
WITH at1 AS (SELECT * FROM txn_log WHERE last_updated_date <= TIMESTAMP '2025-05-25 20:00:00'
             QUALIFY row_number() OVER (PARTITION BY evchop_id ORDER BY last_updated_date DESC) = 1),
at2 AS (SELECT * FROM txn_log WHERE last_updated_date <= TIMESTAMP '2025-05-27 20:00:00'
        QUALIFY row_number() OVER (PARTITION BY evchop_id ORDER BY last_updated_date DESC) = 1),
w1 AS (SELECT * FROM at1 WHERE created_date BETWEEN TIMESTAMP '2025-05-22 06:00:00' AND TIMESTAMP '2025-05-25 20:00:00'),
w2 AS (SELECT * FROM at2 WHERE created_date BETWEEN TIMESTAMP '2025-05-22 06:00:00' AND TIMESTAMP '2025-05-27 20:00:00'),
open1 AS (SELECT transaction_id, min(hand_id) AS hand_id, min(created_date) AS first_created,
                 arg_min(transaction_amount, evchop_id) AS debit_amount
          FROM w1 WHERE transaction_type_id = 176 AND is_processed <> 0 AND transaction_id IS NOT NULL
            AND transaction_id NOT IN (SELECT transaction_id FROM w1 WHERE transaction_type_id IN (175, 213) AND transaction_id IS NOT NULL)
          GROUP BY transaction_id),
open2 AS (SELECT transaction_id, min(hand_id) AS hand_id, min(created_date) AS first_created,
                 arg_min(transaction_amount, evchop_id) AS debit_amount
          FROM w2 WHERE transaction_type_id = 176 AND is_processed <> 0 AND transaction_id IS NOT NULL
            AND transaction_id NOT IN (SELECT transaction_id FROM w2 WHERE transaction_type_id IN (175, 213) AND transaction_id IS NOT NULL)
          GROUP BY transaction_id)
SELECT o2.transaction_id,
       CASE WHEN o1.transaction_id IS NOT NULL THEN 'kept'
            WHEN o2.first_created > TIMESTAMP '2025-05-25 20:00:00' THEN 'new' ELSE 'late' END AS change,
       o2.hand_id, o2.first_created, o2.debit_amount
FROM open2 o2 LEFT JOIN open1 o1 ON o1.transaction_id = o2.transaction_id
UNION ALL
SELECT transaction_id, 'cleared', hand_id, first_created, debit_amount
FROM open1 WHERE transaction_id NOT IN (SELECT transaction_id FROM open2)
"""

HELD_MONEY_STATEMENT_SQL = """
WITH log AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY evchop_id ORDER BY last_updated_date DESC) = 1),
d AS (SELECT transaction_id, coalesce(min_by(coalesce(transaction_amount, 0), evchop_id), 0) AS amount, min(created_date) AS taken
      FROM log WHERE transaction_type_id = 176 AND is_processed <> 0 AND transaction_id IS NOT NULL GROUP BY 1),
c AS (SELECT transaction_id, min(created_date) AS closed FROM log WHERE transaction_type_id IN (175, 213) GROUP BY 1),
ids AS (SELECT d.*, CASE WHEN closed < taken THEN taken ELSE closed END AS released FROM d LEFT JOIN c USING (transaction_id)),
days AS (SELECT CAST(taken AS DATE) AS day FROM ids UNION SELECT CAST(released AS DATE) FROM ids WHERE released IS NOT NULL),
facts AS (
  SELECT day,
    (SELECT coalesce(sum(amount), 0) FROM ids WHERE CAST(taken AS DATE) < day) AS taken_before,
    (SELECT coalesce(sum(amount), 0) FROM ids WHERE CAST(released AS DATE) < day) AS released_before,
    (SELECT coalesce(sum(amount), 0) FROM ids WHERE CAST(taken AS DATE) = day) AS taken_amount,
    (SELECT coalesce(sum(amount), 0) FROM ids WHERE CAST(released AS DATE) = day) AS released_amount,
    (SELECT count(*) FROM ids WHERE CAST(taken AS DATE) <= day AND (released IS NULL OR CAST(released AS DATE) > day)) AS held_ids
  FROM days)
SELECT day, taken_before - released_before, taken_amount, released_amount,
       taken_before - released_before + taken_amount - released_amount, held_ids
FROM facts
"""
