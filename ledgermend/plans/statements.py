"""Jobs on the state of settlements: what changed, what is held, what each transaction and player came to."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.config import DEFAULT_CONFIG, RepairConfig
from ledgermend.operators import outages, partner_requests, players, settlement, statements, wallet_requests
from ledgermend.operators.repair import applied_keys
from ledgermend.operators.versions import distinct_entries, latest_versions
from ledgermend.plans import exports, repair
from ledgermend.plans.sinks import plan_path, write_outcomes, write_table
from ledgermend.session import output_path
from ledgermend.sources.by_transaction import store_by_transaction
from ledgermend.sources.tables import Ledger

EARLIER_CUTOFF = "2025-05-25 20:00:00"


def repair_cycle_changes(
    spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG, earlier: str = EARLIER_CUTOFF
) -> DataFrame:
    """Open debits that are new, late, kept or cleared since an earlier cut-off, as the log was known at both."""
    return statements.open_debit_changes(Ledger(spark, source).txn_log, config.window, earlier)


def held_money_statement(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Player money held in debited pots, day by day."""
    return statements.held_money(latest_versions(Ledger(spark, source).txn_log))


def settlement_facts(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """One record per debited transaction from every ledger, written as a table."""
    ledger = Ledger(spark, source)
    facts = settlement.settlement_facts(store_by_transaction(spark, source), ledger.hand_results, ledger.hand_users)
    return write_table(facts, output_path(spark, "facts", "settlements"))


def partner_request_run(
    spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG, action: str | None = None
) -> DataFrame:
    """Partner batches once each, those to send written apart from those held back. Nothing is sent."""
    config = replace(config, partner_action=action or config.partner_action)
    booked = distinct_entries(Ledger(spark, source).splash_wallet_entries)
    rows = partner_requests.partner_requests(exports.partner_batches(spark, source, config), booked, config.partner_action)
    outcome = F.when(F.col("decision") == "send", "send").otherwise("held")
    written, _ = write_outcomes(rows, "partner_request_run", outcome, F.col("credit_amount"), "send")
    return written.drop("outcome")


def stuck_table_outages(
    spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG, gap_hours: int = outages.GAP_HOURS
) -> DataFrame:
    """Outages per poker table, with the debits and players they hit and the amount to refund."""
    stuck = repair.stuck_candidates(spark, source, config).select(
        "transaction_id", "table_id", "hand_id", "created_date",
        (F.col("pot_after_rake") + F.col("splash_drop_amount")).alias("refund"))
    # Written once: the debits are read again to count players.
    stuck = write_table(stuck, output_path(spark, "work", "stuck_debits", uuid.uuid4().hex))
    return outages.table_outages(stuck, Ledger(spark, source).hand_users, gap_hours)


def player_balance_at_debit(
    spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG, coin_type: str = "CASH"
) -> DataFrame:
    """What each seated player's wallet held just before each debit."""
    ledger = Ledger(spark, source)
    asked = players.debits_with_players(latest_versions(ledger.txn_log), ledger.hand_users)
    return players.balance_before(asked, ledger.wallet_entries, coin_type).select(
        "transaction_id", "user_id", "hand_id", "debited_at", "total_amount", *players.BALANCE_TYPES, "last_entry_at")


def active_players_rolling(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate different players of the last 7 and 30 days, from daily summaries that are written and kept."""
    summaries = write_table(players.daily_players(Ledger(spark, source).hand_users), output_path(spark, "summaries", "daily_players"))
    return players.rolling_players(summaries)


def wallet_request_run(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Complete wallet requests of the plain, splash and stuck plans, those to send apart from those held back."""
    plans = {
        "plain": repair.plain_repair_run(spark, source, config),
        "splash": exports.splash_repair_run(spark, source, config),
        "stuck": exports.stuck_refund_run(spark, source, config),
    }
    rows = wallet_requests.wallet_requests(plans, applied_keys(Ledger(spark, source).txn_log, config), config)
    outcome = F.when(F.col("decision") == "send", "send").otherwise("held")
    written, _ = write_outcomes(rows, "wallet_request_run", outcome)
    return written.drop("outcome")


def partner_wallet_reconciliation(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Partner batch credits that the wallet did not book as exported; credits without an id are written apart."""
    places = ("file_id", "row_index", "credit_index")  # files repeat batches
    credits = exports.flatten_partner_credits(spark, source, config).drop(*places).distinct()
    booked = distinct_entries(Ledger(spark, source).splash_wallet_entries).where("amount > 0")
    write_table(partner_requests.without_key(credits, booked), plan_path(spark, "partner_wallet_reconciliation", "without_id"))
    return partner_requests.wallet_differences(credits, booked)
