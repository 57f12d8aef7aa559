"""Reports over the ledger: latency, aging, exposure, activity rollups, balances and pool totals.

All of them are grouped aggregates with partial (map-side) aggregation, so a hot key such as a
busy table or a frequent player is combined inside each task before the shuffle. Percentiles are
exact: values are first counted per (group, value), which bounds the rows per group by the number
of distinct values, then a cumulative count picks the nearest rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermend.config import CLOSER_TYPES, DEBIT, TimeWindow
from ledgermend.functions.time import ntz, seconds_between
from ledgermend.operators.detect import is_processed_debit
from ledgermend.schemas import MONEY_SUM


def money_sum(col: Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


# --- closer latency ------------------------------------------------------------------------------


def debit_closer_latency(log_current: DataFrame) -> DataFrame:
    """Per id with a debit and a closer: debit_at, closed_at, closer_type (of the earliest closer), latency."""
    rows = log_current.where(
        F.col("transaction_id").isNotNull()
        & F.col("transaction_type_id").isin(DEBIT, *CLOSER_TYPES)
    )
    is_closer = F.col("transaction_type_id").isin(*CLOSER_TYPES)
    per_id = rows.groupBy("transaction_id").agg(
        F.min(F.when(F.col("transaction_type_id") == DEBIT, F.col("created_date"))).alias("debit_at"),
        F.min(F.when(is_closer, F.struct("created_date", "transaction_type_id"))).alias("_first"),
    )
    return per_id.where(F.col("debit_at").isNotNull() & F.col("_first").isNotNull()).select(
        "transaction_id",
        "debit_at",
        F.col("_first.created_date").alias("closed_at"),
        F.col("_first.transaction_type_id").alias("closer_type"),
        seconds_between(F.col("debit_at"), F.col("_first.created_date")).alias("latency"),
    )


def nearest_rank(values: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact nearest-rank quantiles per group: the smallest value with at least q of the group at or below it.

    Values are counted per (group, value) first, so each group holds one row per distinct value.
    """
    counted = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counted.withColumn("_cum", F.sum("_n").over(w)).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy(*keys))
    )
    # cum / total >= q, in integers: cum * 10000 >= q * 10000 * total.
    aggs = [
        F.min(F.when(F.col("_cum") * F.lit(10000) >= F.lit(int(round(q * 10000))) * F.col("_total"), F.col(value))).alias(
            name
        )
        for name, q in quantiles.items()
    ]
    return cum.groupBy(*keys).agg(*aggs)


def closer_latency_stats(log_current: DataFrame) -> DataFrame:
    lat = debit_closer_latency(log_current).withColumn("day", F.to_date("debit_at"))
    base = lat.groupBy("day").agg(
        F.count(F.lit(1)).alias("closed"), F.max("latency").cast("bigint").alias("max_seconds")
    )
    ranks = nearest_rank(lat, ["day"], "latency", {"p50_seconds": 0.5, "p90_seconds": 0.9})
    return base.join(ranks, "day").select(
        "day",
        "closed",
        F.col("p50_seconds").cast("bigint"),
        F.col("p90_seconds").cast("bigint"),
        "max_seconds",
    )


def approx_closer_latency_quantiles(log_current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 per closer type (Greenwald-Khanna sketch, mergeable across tasks)."""
    lat = debit_closer_latency(log_current)
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return lat.groupBy("closer_type").agg(F.count(F.lit(1)).alias("closed"), q.alias("_q")).select(
        F.col("closer_type").cast("int"),
        "closed",
        F.col("_q")[0].cast("bigint").alias("p50_seconds"),
        F.col("_q")[1].cast("bigint").alias("p90_seconds"),
        F.col("_q")[2].cast("bigint").alias("p99_seconds"),
    )


# --- open debits at a cut-off ----------------------------------------------------------------------


def open_as_of(log_current: DataFrame, cutoff: str) -> DataFrame:
    """Ids debited by ``cutoff`` with no closer at or before it: first_debit_at and debit_amount."""
    c = ntz(cutoff)
    debit = is_processed_debit() & (F.col("created_date") <= c)
    closer = F.col("transaction_type_id").isin(*CLOSER_TYPES) & (F.col("created_date") <= c)
    rows = log_current.where(F.col("transaction_id").isNotNull() & (debit | closer))
    agg = rows.groupBy("transaction_id").agg(
        F.min(F.when(debit, F.col("created_date"))).alias("first_debit_at"),
        F.max(closer.cast("int")).alias("_closed"),
        F.min_by(F.when(debit, F.col("transaction_amount")), F.when(debit, F.col("evchop_id"))).alias("debit_amount"),
    )
    return agg.where(F.col("first_debit_at").isNotNull() & (F.col("_closed") == 0)).drop("_closed")


AGE_BUCKETS = ("<1h", "1h-24h", "1d-3d", ">=3d")


def open_debit_aging(log_current: DataFrame, cutoff: str) -> DataFrame:
    age = seconds_between(F.col("first_debit_at"), ntz(cutoff))
    bucket = (
        F.when(age < 3600, "<1h")
        .when(age < 86400, "1h-24h")
        .when(age < 3 * 86400, "1d-3d")
        .otherwise(">=3d")
    )
    return (
        open_as_of(log_current, cutoff)
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("open_ids"), money_sum(F.col("debit_amount")).alias("amount"))
    )


def open_exposure_by_day(open_chosen: DataFrame) -> DataFrame:
    """Owed amount per debit day and mini-game, from open debits carrying their chosen row's game."""
    return open_chosen.groupBy(
        F.to_date("first_created").alias("day"), F.col("chosen_game_type").alias("game_type")
    ).agg(
        F.count(F.lit(1)).alias("open_ids"),
        F.count_distinct("hand_id").alias("hands"),
        money_sum(F.col("debit_amount")).alias("amount"),
    )


def player_open_exposure(shares: DataFrame) -> DataFrame:
    """Open debits and expected amount per player, from the shares in one request of each open debit."""
    return shares.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("open_hands"),
        money_sum(F.col("expected_amount")).alias("expected_amount"),
    )


# --- tables ----------------------------------------------------------------------------------------


def table_activity_rollup(log_current: DataFrame, open_chosen: DataFrame, window: TimeWindow) -> DataFrame:
    in_w = log_current.where(F.col("created_date").between(ntz(window.start), ntz(window.end)))
    is_debit = F.col("transaction_type_id") == DEBIT
    activity = in_w.groupBy("table_id").agg(
        F.count_distinct("hand_id").alias("hands"),
        F.count(F.when(is_debit, 1)).alias("debit_rows"),
        F.count(F.when(F.col("transaction_type_id").isin(*CLOSER_TYPES), 1)).alias("closer_rows"),
        money_sum(F.when(is_debit, F.col("transaction_amount"))).alias("debit_amount"),
    )
    opened = open_chosen.groupBy(F.col("chosen_table_id").alias("_table")).agg(
        F.count(F.lit(1)).alias("open_ids"), money_sum(F.col("debit_amount")).alias("open_amount")
    )
    # A NULL table id is a group of its own on both sides.
    joined = activity.join(opened, activity["table_id"].eqNullSafe(opened["_table"]), "left")
    return joined.select(
        "table_id",
        "hands",
        "debit_rows",
        "closer_rows",
        "debit_amount",
        F.coalesce(F.col("open_ids"), F.lit(0)).cast("bigint").alias("open_ids"),
        F.coalesce(F.col("open_amount"), F.lit(0)).cast(MONEY_SUM).alias("open_amount"),
    )


def top_open_tables(rollup: DataFrame, k: int = 10) -> DataFrame:
    """The k tables owing the most; a global top-k keeps only k rows per task before the final merge."""
    top = rollup.where(F.col("open_ids") > 0).orderBy(F.col("open_amount").desc(), F.col("table_id").asc()).limit(k)
    w = Window.orderBy(F.col("open_amount").desc(), F.col("table_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "table_id", "open_ids", "open_amount")


def daily_ledger_summary(log_current: DataFrame) -> DataFrame:
    """Rows, distinct ids and amount per (day, type), per day, and overall.

    An id is counted once at each level: at the first of its types on a day, and at the first of its days. So all
    three levels are sums over the same few rows per id, and no row is repeated for each level.
    """
    per_id = log_current.groupBy("transaction_id", F.to_date("created_date").alias("day"), "transaction_type_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("transaction_amount").alias("amount"))
    types = Window.partitionBy("transaction_id", "day").orderBy("transaction_type_id")
    days = Window.partitionBy("transaction_id").orderBy("day", "transaction_type_id")
    known = F.col("transaction_id").isNotNull()
    counted = per_id.select(
        "day", "transaction_type_id", "rows", "amount", known.alias("of_type"),
        (known & (F.row_number().over(types) == 1)).alias("of_day"), (known & (F.row_number().over(days) == 1)).alias("of_all"))
    per_type = counted.groupBy("day", "transaction_type_id").agg(
        F.sum("rows").alias("rows"), F.sum("amount").alias("amount"),
        *[F.count_if(level).alias(level) for level in ("of_type", "of_day", "of_all")])
    level = F.grouping_id()
    return per_type.rollup("day", "transaction_type_id").agg(
        F.when(level == 0, "type").when(level == 1, "day").otherwise("all").alias("level"),
        F.sum("rows").alias("rows"),
        F.when(level == 0, F.sum("of_type")).when(level == 1, F.sum("of_day")).otherwise(F.sum("of_all")).alias("ids"),
        money_sum(F.col("amount")).alias("amount"),
    ).select("level", "day", F.col("transaction_type_id").cast("int"), "rows", "ids", "amount")


# --- players and wallets -------------------------------------------------------------------------


def user_fee_totals(users: DataFrame) -> DataFrame:
    fee = F.col("evchop_fee")
    return users.groupBy("user_id").agg(
        F.count_distinct("game_id").alias("hands"),
        F.count(F.lit(1)).alias("seats"),
        money_sum(F.when(fee >= 0, fee)).alias("fee_total"),
        F.count(F.when(fee < 0, 1)).alias("negative_rows"),
        F.count(F.when(fee.isNull(), 1)).alias("null_rows"),
    )


def partner_balance_daily(entries: DataFrame) -> DataFrame:
    amount = F.col("amount")
    return entries.groupBy("partner_id", F.to_date("created_date").alias("day"), "coin_type").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("user_id").alias("users"),
        money_sum(F.when(amount < 0, amount)).alias("debit_amount"),
        money_sum(F.when(amount > 0, amount)).alias("credit_amount"),
        money_sum(amount).alias("net_amount"),
    )


def balance_breakup(entries: DataFrame, lookups: DataFrame | None = None) -> DataFrame:
    """Balances per (user, partner, coin); ``lookups`` (user_id, partner_id, coin_types array)
    restricts the result to the requested users and coins, as a batch of balance enquiries."""
    if lookups is not None:
        wanted = lookups.select("user_id", "partner_id", F.explode("coin_types").alias("coin_type"))
        entries = entries.join(wanted, ["user_id", "partner_id", "coin_type"], "left_semi")
    amount = F.col("amount")
    bt = F.col("balance_type")
    return entries.groupBy("user_id", "partner_id", "coin_type").agg(
        money_sum(amount).alias("total_amount"),
        money_sum(F.when(bt == "DEPOSIT", amount)).alias("deposit_amount"),
        money_sum(F.when(bt == "WIN", amount)).alias("win_amount"),
        money_sum(F.when(bt == "PROMO", amount)).alias("promo_amount"),
    )


def pool_totals(
    pool: DataFrame,
    window: TimeWindow,
    mini_game_type: str,
    game_type: str,
    big_blind: str,
    types: tuple[str, ...],
) -> DataFrame:
    rows = pool.where(
        F.col("created_date").between(ntz(window.start), ntz(window.end))
        & (F.col("mini_game_type") == mini_game_type)
        & (F.col("game_type") == game_type)
        & (F.col("big_blind") == F.lit(big_blind).cast("decimal(18,2)"))
        & F.col("type").isin(*types)
    )
    return rows.groupBy("type").agg(money_sum(F.col("amount")).alias("amount"), F.count(F.lit(1)).alias("entries"))
