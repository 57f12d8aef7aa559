"""Credit and refund requests, reconciliation requests, control totals and pending-request reduction.

Requests are flat rows with the wallet credit request's fields in snake_case. Amounts stay exact
decimals end to end; a NULL amount is never turned into 0 silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermend.config import CLOSER_TYPES, RepairConfig
from ledgermend.functions.ids import rebuild_transaction_id
from ledgermend.functions.json import debit_amounts
from ledgermend.functions.money import zero
from ledgermend.schemas import MONEY, MONEY_SUM

REQUEST_COLUMNS = (
    "transaction_id", "hand_id", "table_id", "big_blind", "no_of_user", "mini_game_type",
    "tournament_type", "pot_after_rake", "splash_drop_amount", "evchop_fees",
    "remaining_pot_after_rake", "remaining_splash_drop_amount", "credit_total",
)


def credit_total(*amounts: Column) -> Column:
    """Sum of the credited amounts, exact; NULL if any part is NULL."""
    total = amounts[0]
    for a in amounts[1:]:
        total = total + a
    return total.cast(MONEY)


def build_plain_credit(candidates: DataFrame, config: RepairConfig) -> DataFrame:
    """Credit for a hand without splash: the remaining pot plus the fee, from the plain candidates."""
    return candidates.select(
        "evchop_id",
        "transaction_id",
        "hand_id",
        "table_id",
        "big_blind",
        "no_of_user",
        F.col("game_type").alias("mini_game_type"),
        "tournament_type",
        F.lit(config.credit_type).alias("transaction_type"),
        F.lit(config.credit_status).alias("status"),
        F.col("transaction_amount").alias("pot_after_rake"),
        zero().alias("splash_drop_amount"),
        F.col("evchop_fee").alias("evchop_fees"),
        "remaining_pot_after_rake",
        zero().alias("remaining_splash_drop_amount"),
        credit_total(F.col("evchop_fee"), F.col("remaining_pot_after_rake")).alias("credit_total"),
        F.lit(config.credit_message).alias("meta_message"),
    )


def build_stuck_refund(stuck: DataFrame, leading: tuple[str, ...] = ("transaction_id",)) -> DataFrame:
    """Full refund of a stuck debit: pot and splash returned, no fee, no users."""
    return stuck.select(
        *leading,
        "hand_id",
        "table_id",
        "big_blind",
        "mini_game_type",
        "tournament_type",
        F.lit(0).cast("bigint").alias("no_of_user"),
        "pot_after_rake",
        "splash_drop_amount",
        zero().alias("evchop_fees"),
        F.col("pot_after_rake").alias("remaining_pot_after_rake"),
        F.col("splash_drop_amount").alias("remaining_splash_drop_amount"),
        credit_total(F.col("pot_after_rake"), F.col("splash_drop_amount")).alias("credit_total"),
    )


def build_splash_credit(sheet: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Credit from a splash sheet's stated amounts; the id is the text of the hand id and the table id.

    ``keep`` names sheet columns carried along unchanged after the request fields."""
    return sheet.select(
        "file_id",
        "line_no",
        "transaction_id",
        "hand_id",
        "table_id",
        "big_blind",
        F.col("settled_users").alias("no_of_user"),
        F.col("game_type").alias("mini_game_type"),
        "tournament_type",
        F.col("debit_pot_after_rake").alias("pot_after_rake"),
        "splash_drop_amount",
        "evchop_fees",
        "remaining_pot_after_rake",
        "remaining_splash_drop_amount",
        credit_total(
            F.col("evchop_fees"), F.col("remaining_pot_after_rake"), F.col("remaining_splash_drop_amount")
        ).alias("credit_total"),
        *keep,
    )


def build_reconciliation(chosen_open: DataFrame, config: RepairConfig) -> DataFrame:
    """The 11-field reconciliation request for each open debit, from its chosen debit row."""
    _, _, pot, splash = debit_amounts(F.col("chosen_payload"))
    return chosen_open.select(
        "transaction_id",
        F.col("chosen_table_id").alias("table_id"),
        F.col("chosen_hand_id").alias("hand_id"),
        F.lit(config.wallet_type).alias("wallet_type"),
        F.lit(config.reconciliation_comment).alias("comment"),
        F.col("chosen_big_blind").alias("big_blind"),
        F.col("chosen_game_type").alias("mini_game_type"),
        F.col("chosen_tournament_type").alias("tournament_type"),
        F.col("chosen_no_of_users").alias("no_of_user"),
        pot.alias("pot_after_rake"),
        splash.alias("splash_drop_amount"),
        F.col("chosen_meta_data").alias("meta_data"),
    )


# --- control totals ----------------------------------------------------------------------------


def money_sum(col: Column) -> Column:
    """Exact sum as decimal(28,2), 0.00 for no rows."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def plan_totals(requests: DataFrame, *amounts: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Exactly one row: request count and the exact sum of the listed amounts over complete rows.

    ``skipped`` counts rows where any listed amount is NULL.
    """
    complete = F.lit(True)
    for a in amounts:
        complete = complete & F.col(a).isNotNull()
    total = credit_total(*[F.col(a) for a in amounts])
    cols = [
        F.count(F.lit(1)).alias("requests"),
        money_sum(F.when(complete, total)).alias("credit_total"),
        F.count(F.when(~complete, F.lit(1))).alias("skipped"),
    ]
    for name, col in (extra or {}).items():
        cols.append(col.alias(name))
    return requests.agg(*cols)


# --- pending requests --------------------------------------------------------------------------


def applied_keys(log: DataFrame, config: RepairConfig) -> DataFrame:
    """Ids already credited or reconciled at any time, as request keys."""
    return (
        log.where(F.col("transaction_type_id").isin(*CLOSER_TYPES) & F.col("transaction_id").isNotNull())
        .select("transaction_id", F.lit(config.credit_type).alias("transaction_type"))
        .distinct()
    )


def pending_requests(requests: DataFrame, applied: DataFrame) -> DataFrame:
    """One row per request key (transaction_id, transaction_type) not yet applied.

    'pending' when all requests of the key agree in every field but ``evchop_id``; 'conflict'
    otherwise, with no credit total. Keys hold a retry or two, so the grouping is even.
    """
    fields = [c for c in requests.columns if c not in ("evchop_id", "transaction_id", "transaction_type")]
    body = F.struct(*[F.col(c) for c in fields])
    grouped = requests.groupBy("transaction_id", "transaction_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(body).alias("_variants"),
        F.min("credit_total").alias("_total"),
    )
    status = F.when(F.col("_variants") <= 1, "pending").otherwise("conflict")
    return grouped.join(applied, ["transaction_id", "transaction_type"], "left_anti").select(
        "transaction_id",
        "transaction_type",
        status.alias("status"),
        "requests",
        F.when(F.col("_variants") <= 1, F.col("_total")).cast(MONEY).alias("credit_total"),
    )


# --- validation --------------------------------------------------------------------------------


def validate_requests(requests: DataFrame, codes: DataFrame) -> DataFrame:
    """Resolve enum names to codes and list every wallet API rule a request breaks.

    The code table is small and fixed; the join is left to the planner, which broadcasts it by
    its measured size.
    """
    mini = codes.where(F.col("enum_name") == "MiniGameType").select(
        F.col("name").alias("mini_game_type"), F.col("code").alias("mini_game_code")
    ).dropDuplicates(["mini_game_type"])
    game = codes.where(F.col("enum_name") == "GameType").select(
        F.col("name").alias("tournament_type"), F.col("code").alias("tournament_code")
    ).dropDuplicates(["tournament_type"])
    joined = requests.join(mini, "mini_game_type", "left").join(game, "tournament_type", "left")
    expected_id = rebuild_transaction_id(F.col("hand_id"), F.col("table_id"))
    checks = [
        (F.col("mini_game_code").isNull(), "unknown_mini_game_type"),
        (F.col("tournament_code").isNull(), "unknown_tournament_type"),
        (
            F.col("pot_after_rake").isNull()
            | F.col("evchop_fees").isNull()
            | F.col("remaining_pot_after_rake").isNull(),
            "null_amount",
        ),
        (F.col("remaining_pot_after_rake") < F.lit(0), "negative_remaining_pot"),
        (~F.col("transaction_id").eqNullSafe(expected_id), "bad_transaction_id"),
        (
            F.col("hand_id").isNull() | F.col("table_id").isNull() | (F.col("hand_id") <= 0) | (F.col("table_id") <= 0),
            "bad_id",
        ),
    ]
    reasons = F.array_sort(
        F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for c, r in checks]))
    )
    return joined.select(
        "*",
        reasons.alias("reasons"),
    ).withColumn("valid", F.size("reasons") == 0)
