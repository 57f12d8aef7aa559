"""Jobs over raw export files: typed ingestion with quarantine, and the splash, stuck and partner flows.

Each run writes its plan and its quarantine (rejected rows with file, position and reason) to the
shared folder and returns the written plan. Nothing is sent.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.config import DEFAULT_CONFIG, RepairConfig
from ledgermend.functions.money import remaining_splash, to_long, to_money_number
from ledgermend.operators import candidates, credits, crosscheck, repair
from ledgermend.operators.versions import distinct_postings, latest_versions
from ledgermend.plans.detection import detection
from ledgermend.plans.sinks import write_outcomes, write_plan
from ledgermend.schemas import MONEY, MONEY_SUM
from ledgermend.sources import exports
from ledgermend.sources.tables import Ledger

log = logging.getLogger("ledgermend")

JSON_EXPORT_COLUMNS = (
    "file_id", "row_index", "kind", "evchop_id", "transaction_id", "hand_id", "table_id",
    "transaction_type_id", "is_processed", "transaction_amount", "created_date", "no_of_user",
    "evchop_profit_loss", "evchop_fee", "remaining_pot_after_rake", "pot_after_rake", "splash_drop_amount",
)

SHEET_COLUMNS = (
    "file_id", "line_no", "layout", "evchop_transaction_id", "hand_id", "table_id", "game_type",
    "tournament_type", "big_blind", "transaction_amount", "sheet_transaction_id", "transaction_id",
    "created_date", "debit_pot_after_rake", "splash_drop_amount", "evchop_fees", "ev_profitloss",
    "remaining_pot_after_rake", "remaining_splash_drop_amount", "settled_users", "splash_drop",
)

# Amount cells of a sheet row that a splash credit is built from; junk in any rejects the row.
SPLASH_REQUEST_AMOUNTS = (
    "debit_pot_after_rake", "splash_drop_amount", "evchop_fees",
    "remaining_pot_after_rake", "remaining_splash_drop_amount",
)


def _files(spark: SparkSession, source: str) -> DataFrame:
    return Ledger(spark, source).export_files


# --- JSON exports --------------------------------------------------------------------------------


def ingest_json_exports(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plain and stuck JSON exports as one typed table; invalid elements quarantined with a reason."""
    typed = exports.typed_log_exports(_files(spark, source))
    outcome = F.when(F.col("reason").isNull(), "loaded").otherwise("quarantined")
    written, _ = write_outcomes(typed.select(*JSON_EXPORT_COLUMNS, "reason"), "ingest_json_exports", outcome)
    return written.where(F.col("outcome") == "loaded").select(*JSON_EXPORT_COLUMNS)


def _stuck_elements(spark: SparkSession, source: str) -> DataFrame:
    """Stuck export elements with the rejection reason of the refund flow (non-numeric amounts)."""
    typed = exports.typed_log_exports(_files(spark, source)).where(F.col("kind") == "stuck")
    # Blank amounts are 0.00 by now, so a missing one was not a number, whatever else is wrong with the element.
    reject = F.when(F.col("reason").isin("not_a_json_array", "not_an_object"), F.col("reason"))
    for amount in ("pot_after_rake", "splash_drop_amount"):
        reject = reject.when(F.col(amount).isNull(), F.lit(f"bad_{amount}"))
    return typed.withColumn("reject", reject).withColumnRenamed("game_type", "mini_game_type")


def stuck_refund_run(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole stuck-table flow from JSON exports: each stuck debit mirrored into a full refund, no fee."""
    elements = _stuck_elements(spark, source)
    rows = repair.build_stuck_refund(
        elements.withColumnRenamed("reject", "rejected_for"),
        leading=("file_id", "row_index", "transaction_id", "rejected_for"),
    )
    outcome = F.when(F.col("rejected_for").isNull(), "planned").otherwise("rejected")
    written, _ = write_outcomes(rows, "stuck_refund_run", outcome, F.col("credit_total"), "planned")
    return written.where(F.col("outcome") == "planned").drop("outcome", "rejected_for")


def stuck_totals(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Count and exact sum of pot and splash over accepted stuck refunds; rejected elements counted."""
    elements = _stuck_elements(spark, source)
    accepted = F.col("reject").isNull()
    return elements.agg(
        F.count(F.when(accepted, 1)).alias("requests"),
        repair.money_sum(F.when(accepted, F.col("pot_after_rake") + F.col("splash_drop_amount"))).alias(
            "credit_total"
        ),
        F.count(F.when(F.col("reject").startswith("bad_"), 1)).alias("rejected"),
    )


# --- splash sheets -------------------------------------------------------------------------------


def ingest_splash_sheets(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Splash sheets of every layout as one typed table by header name; junk rows quarantined."""
    typed = exports.typed_sheets(_files(spark, source), blank_amount_is_zero=False)
    outcome = F.when(F.col("reason").isNull(), "loaded").otherwise("quarantined")
    written, _ = write_outcomes(typed.select(*SHEET_COLUMNS, "reason"), "ingest_splash_sheets", outcome)
    return written.where(F.col("outcome") == "loaded").select(*SHEET_COLUMNS)


def sheet_table(spark: SparkSession, source: str) -> DataFrame:
    """Valid sheet rows, typed by header name, without writing anything."""
    rows = exports.typed_sheets(_files(spark, source), blank_amount_is_zero=False)
    return rows.where(F.col("reason").isNull()).select(*SHEET_COLUMNS)


def _splash_rows(spark: SparkSession, source: str) -> DataFrame:
    """Sheet rows for the splash flow: blank amounts are 0.00; junk in a request amount or in an id rejects."""
    rows = exports.typed_sheets(_files(spark, source), blank_amount_is_zero=True)
    reject = F.when(~F.coalesce(F.col("transaction_id").rlike("^[0-9]+$"), F.lit(False)), F.lit("bad_transaction_id"))
    for a in SPLASH_REQUEST_AMOUNTS:
        reject = reject.when(F.col(a).isNull(), F.lit(f"bad_{a}"))
    return rows.withColumn("reject", reject)


def splash_repair_run(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole splash flow: sheets of three layouts to written dry-run credits with rebuilt ids."""
    rows = _splash_rows(spark, source)
    requests = repair.build_splash_credit(rows.withColumnRenamed("reject", "rejected_for"), keep=("rejected_for",))
    outcome = F.when(F.col("rejected_for").isNull(), "planned").otherwise("rejected")
    written, _ = write_outcomes(requests, "splash_repair_run", outcome, F.col("credit_total"), "planned")
    return written.where(F.col("outcome") == "planned").drop("outcome", "rejected_for")


def splash_totals(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Requests and exact sum of fee + remaining pot + remaining splash; rejected rows counted."""
    rows = _splash_rows(spark, source)
    accepted = F.col("reject").isNull()
    total = F.col("evchop_fees") + F.col("remaining_pot_after_rake") + F.col("remaining_splash_drop_amount")
    return rows.agg(
        F.count(F.when(accepted, 1)).alias("requests"),
        repair.money_sum(F.when(accepted, total)).alias("credit_total"),
        F.count(F.when(~accepted, 1)).alias("rejected"),
    )


def export_coverage(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """For every open debit, whether the exported files hold it once and for the flow that should repair it."""
    plain = exports.typed_log_exports(_files(spark, source)).where("kind = 'plain' AND reason IS NULL")
    accepted = {
        "plain": plain,
        "splash": _splash_rows(spark, source).where("reject IS NULL"),
        "stuck": _stuck_elements(spark, source).where("reject IS NULL"),
    }
    exported = reduce(DataFrame.unionByName, [rows.select("transaction_id", F.lit(flow).alias("flow")) for flow, rows in accepted.items()])
    found = detection(spark, source, config)
    routes = candidates.routing_report(found).join(found.open_debits().select("transaction_id", "debit_amount"), "transaction_id")
    return credits.export_coverage(routes, exported)


def remaining_pot_mismatch(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sheet rows whose stated remaining pot is not the debited pot plus profit/loss."""
    rows = exports.typed_sheets(_files(spark, source), blank_amount_is_zero=False).where(F.col("reason").isNull())
    computed = (F.col("debit_pot_after_rake") + F.col("ev_profitloss")).cast(MONEY)
    return rows.where(
        F.col("debit_pot_after_rake").isNotNull()
        & F.col("ev_profitloss").isNotNull()
        & F.col("remaining_pot_after_rake").isNotNull()
        & (F.col("remaining_pot_after_rake") != computed)
    ).select(
        "file_id",
        "line_no",
        "transaction_id",
        F.col("remaining_pot_after_rake").alias("stated"),
        computed.alias("computed"),
        (F.col("remaining_pot_after_rake") - computed).cast(MONEY).alias("difference"),
    )


# --- partner batches -----------------------------------------------------------------------------


def credits_amount(credits) -> F.Column:
    """Exact sum of the ``amount`` fields of a batch's credit list; NULL amounts add nothing."""
    return F.aggregate(
        credits,
        F.lit(0).cast(MONEY_SUM),
        lambda acc, c: (acc + F.coalesce(to_money_number(c["amount"]), F.lit(0).cast(MONEY))).cast(MONEY_SUM),
    )


def partner_batches(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    return batch_facts(exports.partner_rows(_files(spark, source)), config)


def batch_facts(rows: DataFrame, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hand, table, number of credits and their amount of each stored batch."""
    credits = F.col("batch.splashShareableCreditPayload")
    return rows.select(
        "file_id",
        "row_index",
        "transaction_id",
        to_long(F.col("batch.handId")).alias("hand_id"),
        to_long(F.col("batch.tableId")).alias("table_id"),
        F.col("batch.splashTransactionType").alias("splash_transaction_type"),
        F.coalesce(F.size(credits), F.lit(0)).cast("bigint").alias("credit_count"),
        credits_amount(credits).alias("_sum"),
        F.lit(config.partner_action).alias("action"),
        "payload",
        "batch",
    ).withColumn("credit_amount", F.coalesce(F.col("_sum"), F.lit(0).cast(MONEY_SUM))).drop("_sum")


def partner_replay_run(
    spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG, keep_payload: bool = False
) -> DataFrame:
    """Whole partner flow: each stored batch recorded unchanged as a request to replay, with a count.

    The written plan keeps the payload text exactly as exported; the returned rows summarise it.
    """
    batches = partner_batches(spark, source, config).select(
        "file_id", "row_index", "transaction_id", "hand_id", "table_id", "splash_transaction_type",
        "credit_count", "credit_amount", "action", "payload",
    )
    written, totals = write_plan(batches, "partner_replay_run", F.col("credit_amount"))
    log.info("partner batches: %s, credit total %s", totals["requests"], totals["credit_total"])
    return written if keep_payload else written.drop("payload")


def flatten_partner_credits(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per user credit inside the stored partner batches."""
    rows = exports.partner_rows(_files(spark, source))
    exploded = rows.select(
        "file_id",
        "row_index",
        "transaction_id",
        to_long(F.col("batch.handId")).alias("hand_id"),
        F.posexplode(F.col("batch.splashShareableCreditPayload")).alias("credit_index", "c"),
    )
    return exploded.select(
        "file_id",
        "row_index",
        F.col("credit_index").cast("int").alias("credit_index"),
        "transaction_id",
        "hand_id",
        to_long(F.col("c.userId")).alias("user_id"),
        to_long(F.col("c.partnerId")).alias("partner_id"),
        to_money_number(F.col("c.amount")).alias("amount"),
        F.col("c.internalReferenceNumber").alias("internal_reference_number"),
        F.col("c.coinType").alias("coin_type"),
        F.col("c.balanceType").alias("balance_type"),
    )


def partner_totals(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Batches, user credits and their exact amount, in one row."""
    rows = exports.partner_rows(_files(spark, source))
    credits = F.col("batch.splashShareableCreditPayload")
    per_batch = rows.select(
        F.coalesce(F.size(credits), F.lit(0)).alias("n"),
        credits_amount(credits).alias("amount"),
    )
    return per_batch.agg(
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum(F.greatest(F.col("n"), F.lit(0))), F.lit(0)).cast("bigint").alias("credits"),
        repair.money_sum(F.col("amount")).alias("credit_amount"),
    )


# --- exports against the ledger ------------------------------------------------------------------


def _valid_log_exports(spark: SparkSession, source: str) -> DataFrame:
    return exports.typed_log_exports(_files(spark, source)).where(F.col("reason").isNull())


def splash_sheet_marker_check(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sheet rows whose stated splash differs from the ledger's splash markers of the same id."""
    rows = exports.typed_sheets(_files(spark, source), blank_amount_is_zero=False).where(F.col("reason").isNull())
    return crosscheck.splash_sheet_marker_check(rows, distinct_postings(Ledger(spark, source).txn_history))


def export_log_consistency(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exported plain and stuck rows that no longer agree with the current log row."""
    return crosscheck.export_log_consistency(_valid_log_exports(spark, source), latest_versions(Ledger(spark, source).txn_log))


def exported_repairs_closed(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exported plain and stuck rows whose debit has been credited or reconciled in the log since."""
    return crosscheck.exported_repairs_closed(_valid_log_exports(spark, source), latest_versions(Ledger(spark, source).txn_log))


def partner_pool_reconciliation(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Partner batches whose credits do not add up to the splash debited from the pool for the id."""
    batches = partner_batches(spark, source, config).where(F.col("transaction_id").isNotNull())
    return crosscheck.partner_pool_reconciliation(batches, Ledger(spark, source).pool_ledger)


def remaining_splash_mismatch(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sheet rows whose stated remaining splash is not the dropped splash minus the splash already shared.

    Only sheets that record the shared part (a ``splash_drop`` column, layout C) can be checked.
    """
    rows = exports.typed_sheets(_files(spark, source), blank_amount_is_zero=False).where(F.col("reason").isNull())
    computed = remaining_splash(F.col("splash_drop_amount"), F.col("splash_drop"))
    return rows.where(
        (F.col("layout") == "C")
        & F.col("splash_drop_amount").isNotNull()
        & F.col("remaining_splash_drop_amount").isNotNull()
        & (F.col("remaining_splash_drop_amount") != computed)
    ).select(
        "file_id",
        "line_no",
        "transaction_id",
        F.col("remaining_splash_drop_amount").alias("stated"),
        computed.alias("computed"),
        (F.col("remaining_splash_drop_amount") - computed).cast(MONEY).alias("difference"),
    )
