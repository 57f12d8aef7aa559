"""Repair jobs: candidates of each flow, routing, and the written dry-run plans with their totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.config import CREDIT, DEFAULT_CONFIG, RepairConfig
from ledgermend.functions.json import debit_amounts
from ledgermend.functions.time import ntz
from ledgermend.operators import candidates, credits, repair
from ledgermend.operators.candidates import OPEN_CTE, PAYLOAD_AMOUNTS
from ledgermend.operators.detect import HAND_FACTS_CTE, PLAIN_CANDIDATES_SQL, Detection
from ledgermend.operators.versions import latest_versions
from ledgermend.plans.detection import detection
from ledgermend.plans.sinks import write_outcomes, write_plan, write_table
from ledgermend.schemas import MONEY_SUM
from ledgermend.session import output_path
from ledgermend.sources.tables import Ledger


def splash_candidates(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Positive-splash markers of open debits, with the debited pot."""
    return candidates.splash_candidates(detection(spark, source, config))


def stuck_candidates(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open debits whose hand never got a result, with amounts from the stored request."""
    return candidates.stuck_candidates(detection(spark, source, config)).select(
        "transaction_id", "evchop_id", "hand_id", "table_id", "pot_after_rake", "splash_drop_amount", "created_date"
    )


def stuck_refunds_from_log(det: Detection) -> DataFrame:
    return repair.build_stuck_refund(candidates.stuck_candidates(det), leading=("transaction_id", "evchop_id"))


def stuck_refund_from_log(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stuck-table refunds selected from the ledger; the plan is written and nothing is sent."""
    refunds = stuck_refunds_from_log(detection(spark, source, config))
    written, _ = write_plan(refunds, "stuck_refund_from_log", F.col("credit_total"))
    return written


def splash_repair_from_log(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole splash flow from the ledger: the credit of every open debit that had a splash, written and not sent."""
    requests = credits.splash_credits(detection(spark, source, config), Ledger(spark, source).pool_ledger)
    written, _ = write_plan(requests, "splash_repair_from_log", F.col("credit_total"))
    return written


def credited_amount_audit(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Closed debits that were credited more or less than their hand owed."""
    ledger = Ledger(spark, source)
    return credits.credit_differences(ledger.txn_log, ledger.hand_results)


def routing_report(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every open debit with one repair route: stuck, splash, plain or unresolved."""
    return candidates.routing_report(detection(spark, source, config))


def dropped_open_debits(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unresolved open debits and the first missing piece (marker, result, participants)."""
    return candidates.dropped_open_debits(detection(spark, source, config))


def late_closers(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open debits that were in fact closed after the window end."""
    return candidates.late_closers(detection(spark, source, config))


def plain_requests(det: Detection, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    return repair.build_plain_credit(det.owed_rows(), config)


def plain_repair_run(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole plain flow: base tables to a written dry-run plan of EV-chop credits, with totals."""
    requests = plain_requests(detection(spark, source, config), config)
    written, _ = write_plan(requests, "plain_repair_run", F.col("credit_total"))
    return written


def plain_totals(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Request count, exact credit total and rows skipped for a NULL amount, over the plain plan."""
    requests = plain_requests(detection(spark, source, config), config)
    return repair.plan_totals(requests, "evchop_fees", "remaining_pot_after_rake")


def pending_from(det: Detection, log: DataFrame, config: RepairConfig) -> DataFrame:
    return repair.pending_requests(plain_requests(det, config), repair.applied_keys(log, config))


def pending_requests(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plain requests reduced to one per key, minus those applied; conflicts written apart."""
    t = Ledger(spark, source)
    det = detection(spark, source, config)
    pending = pending_from(det, t.txn_log, config)
    # One pass: pending requests and conflicts land in separate partitions of one table.
    written, _ = write_outcomes(pending, "pending_requests", F.col("status"))
    return written.drop("outcome")


def request_validation_run(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plain requests checked against the code table and the wallet API rules; valid and invalid written apart."""
    t = Ledger(spark, source)
    requests = plain_requests(detection(spark, source, config), config)
    checked = repair.validate_requests(requests, t.enum_codes).select(
        "evchop_id", "transaction_id", "mini_game_code", "tournament_code", "reasons", "valid"
    )
    outcome = F.when(F.col("valid"), "valid").otherwise("invalid")
    written, _ = write_outcomes(checked, "request_validation_run", outcome)
    return written.drop("outcome")


def reconciliation_request_run(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every open debit shaped into the reconciliation request, written as a dry-run plan."""
    det = detection(spark, source, config)
    opened = det.with_json(det.open_debits(carry=candidates.CHOSEN), "chosen_")
    requests = repair.build_reconciliation(opened, config)
    written, _ = write_plan(requests, "reconciliation_request_run")
    return written


def extract_debit_amounts(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pot and splash of every stored debit request, lifted out of the JSON payload."""
    log = latest_versions(Ledger(spark, source).txn_log).where(F.col("transaction_type_id") == 176)
    valid, hand, pot, splash = debit_amounts(F.col("payload"))
    return log.select(
        "evchop_id",
        "transaction_id",
        valid.alias("payload_valid"),
        hand.alias("payload_hand_id"),
        pot.alias("pot_after_rake"),
        splash.alias("splash_drop_amount"),
    )


def repair_until_settled(
    spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG, max_rounds: int = 10
) -> DataFrame:
    """Apply the pending plain credits as closers and detect again until nothing more is owed.

    The window's current rows are written once and read by every round. Each round's new closer rows are
    written to the shared folder and read back too, so the next round's plan starts from a short lineage.
    One small summary row per round reaches the driver.
    """
    t = Ledger(spark, source)
    base = detection(spark, source, config).log_window
    stored = t.txn_log.select("transaction_id", "transaction_type_id")
    added: DataFrame | None = None
    rounds = []
    work = output_path(spark, "plans", "repair_until_settled")
    for n in range(1, max_rounds + 1):
        current = base if added is None else base.unionByName(added)
        det = Detection(current, t.txn_history, t.hand_users, t.hand_results, config.window, current=True)
        closed = stored if added is None else stored.unionByName(added.select(*stored.columns))
        pending = write_table(pending_from(det, closed, config), f"{work}/round={n}/requests")
        summary = pending.agg(
            F.count(F.when(F.col("status") == "pending", 1)).alias("pending"),
            F.count(F.when(F.col("status") == "conflict", 1)).alias("conflicts"),
            F.coalesce(F.sum(F.when(F.col("status") == "pending", F.col("credit_total"))), F.lit(0))
            .cast(MONEY_SUM)
            .alias("credit_total"),
        ).first()
        rounds.append((n, summary["pending"], summary["conflicts"], summary["credit_total"]))
        if summary["pending"] == 0:
            break
        closers = pending.where(F.col("status") == "pending").select(
            *[
                (
                    F.col("transaction_id") if c == "transaction_id"
                    else F.lit(CREDIT).alias(c) if c == "transaction_type_id"
                    else ntz(config.window.end).alias(c) if c in ("created_date", "last_updated_date")
                    else F.lit(None).cast(base.schema[c].dataType).alias(c)
                )
                for c in base.columns
            ]
        )
        new_rows = write_table(closers, f"{work}/round={n}/closers")
        added = new_rows if added is None else added.unionByName(new_rows)
    return spark.createDataFrame(
        rounds, "round int, pending bigint, conflicts bigint, credit_total decimal(28,2)"
    )


# --- reference SQL (DuckDB) for the tests -----------------------------------------------------


PLAIN_REPAIR_RUN_SQL = f"""
WITH pc AS ({PLAIN_CANDIDATES_SQL})
SELECT evchop_id, transaction_id, hand_id, table_id, big_blind, no_of_user, game_type AS mini_game_type,
       tournament_type, 'EVCHOP_CREDIT' AS transaction_type, 'EVCHOP_CREDIT_SUCCESS' AS status,
       transaction_amount AS pot_after_rake, 0.00::DECIMAL(18,2) AS splash_drop_amount, evchop_fee AS evchop_fees,
       remaining_pot_after_rake, 0.00::DECIMAL(18,2) AS remaining_splash_drop_amount,
       CAST(evchop_fee + remaining_pot_after_rake AS DECIMAL(18,2)) AS credit_total,
       'EvChop credit trxn fix' AS meta_message
FROM pc
"""

PLAIN_TOTALS_SQL = f"""
WITH r AS ({PLAIN_REPAIR_RUN_SQL})
SELECT count(*) AS requests,
       COALESCE(sum(evchop_fees + remaining_pot_after_rake), 0)::DECIMAL(28,2) AS credit_total,
       count(*) FILTER (WHERE evchop_fees IS NULL OR remaining_pot_after_rake IS NULL) AS skipped
FROM r
"""

PENDING_REQUESTS_SQL = f"""
WITH r AS ({PLAIN_REPAIR_RUN_SQL}),
g AS (SELECT transaction_id, transaction_type, count(*) AS requests,
             count(DISTINCT row(hand_id, table_id, big_blind, no_of_user, mini_game_type, tournament_type, status,
                                pot_after_rake, splash_drop_amount, evchop_fees, remaining_pot_after_rake,
                                remaining_splash_drop_amount, credit_total, meta_message)) AS v,
             min(credit_total) AS t
      FROM r GROUP BY transaction_id, transaction_type)
SELECT transaction_id, transaction_type, CASE WHEN v <= 1 THEN 'pending' ELSE 'conflict' END AS status,
       requests, CASE WHEN v <= 1 THEN t END AS credit_total
FROM g
WHERE transaction_id NOT IN (SELECT transaction_id FROM txn_log
                             WHERE transaction_type_id IN (175, 213) AND transaction_id IS NOT NULL)
"""

REQUEST_VALIDATION_RUN_SQL = f"""
WITH r AS ({PLAIN_REPAIR_RUN_SQL}),
mini AS (SELECT name, min(code) AS code FROM enum_codes WHERE enum_name = 'MiniGameType' GROUP BY name),
game AS (SELECT name, min(code) AS code FROM enum_codes WHERE enum_name = 'GameType' GROUP BY name),
j AS (SELECT r.*, mini.code AS mini_game_code, game.code AS tournament_code
      FROM r LEFT JOIN mini ON r.mini_game_type = mini.name LEFT JOIN game ON r.tournament_type = game.name),
x AS (SELECT evchop_id, transaction_id, mini_game_code, tournament_code,
        list_sort(list_filter([
          CASE WHEN mini_game_code IS NULL THEN 'unknown_mini_game_type' END,
          CASE WHEN tournament_code IS NULL THEN 'unknown_tournament_type' END,
          CASE WHEN pot_after_rake IS NULL OR evchop_fees IS NULL OR remaining_pot_after_rake IS NULL THEN 'null_amount' END,
          CASE WHEN remaining_pot_after_rake < 0 THEN 'negative_remaining_pot' END,
          CASE WHEN transaction_id IS DISTINCT FROM (CAST(hand_id AS VARCHAR) || CAST(table_id AS VARCHAR)) THEN 'bad_transaction_id' END,
          CASE WHEN hand_id IS NULL OR table_id IS NULL OR hand_id <= 0 OR table_id <= 0 THEN 'bad_id' END
        ], lambda x: x IS NOT NULL)) AS reasons
      FROM j)
SELECT *, len(reasons) = 0 AS valid FROM x
"""

RECONCILIATION_REQUEST_RUN_SQL = f"""
WITH {OPEN_CTE}
SELECT transaction_id, table_id, hand_id, 'EV_CHOP' AS wallet_type, 'EvChop reconciliation' AS comment,
       big_blind, game_type AS mini_game_type, tournament_type, no_of_users AS no_of_user,
       {PAYLOAD_AMOUNTS}, meta_data
FROM (SELECT c.* EXCLUDE (hand_id), d.hand_id FROM chosen c JOIN log d ON d.evchop_id = c.evchop_id)
"""

EXTRACT_DEBIT_AMOUNTS_SQL = f"""
WITH log AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY evchop_id ORDER BY last_updated_date DESC) = 1)
SELECT evchop_id, transaction_id,
       COALESCE(json_valid(payload) AND starts_with(ltrim(payload), '{{'), false) AS payload_valid,
       CASE WHEN json_valid(payload) AND starts_with(ltrim(payload), '{{')
            THEN TRY_CAST(json_extract_string(payload, '$.handID') AS BIGINT) END AS payload_hand_id,
       {PAYLOAD_AMOUNTS}
FROM log WHERE transaction_type_id = 176
"""


_ROUTES_CTE = f"""
{HAND_FACTS_CTE},
od AS (SELECT transaction_id, min(hand_id) AS hand_id FROM w
       WHERE transaction_type_id = 176 AND is_processed <> 0
         AND transaction_id IN (SELECT transaction_id FROM open_ids)
       GROUP BY transaction_id),
stuck AS (SELECT transaction_id FROM od WHERE NOT EXISTS (SELECT 1 FROM hand_results r WHERE r.game_id = od.hand_id)),
splash AS (SELECT DISTINCT transaction_id FROM hist
           WHERE created_date BETWEEN TIMESTAMP '2025-05-22 06:00:00' AND TIMESTAMP '2025-05-27 20:00:00'
             AND transaction_type_id = 208 AND transaction_amount > 0
             AND transaction_id IN (SELECT transaction_id FROM open_ids)),
plain AS (SELECT DISTINCT q1.transaction_id FROM w q1 JOIN facts f ON q1.hand_id = f.game_id
          WHERE q1.transaction_id IN (SELECT transaction_id FROM markers)),
routes AS (SELECT od.transaction_id, od.hand_id,
                  CASE WHEN od.transaction_id IN (SELECT transaction_id FROM stuck) THEN 'stuck'
                       WHEN od.transaction_id IN (SELECT transaction_id FROM splash) THEN 'splash'
                       WHEN od.transaction_id IN (SELECT transaction_id FROM plain) THEN 'plain'
                       ELSE 'unresolved' END AS route
           FROM od)
"""

ROUTING_REPORT_SQL = f"""
WITH {_ROUTES_CTE}
SELECT transaction_id, hand_id, route FROM routes
"""

DROPPED_OPEN_DEBITS_SQL = f"""
WITH {_ROUTES_CTE}
SELECT transaction_id, hand_id,
       CASE WHEN transaction_id NOT IN (SELECT transaction_id FROM markers) THEN 'no_marker'
            WHEN NOT EXISTS (SELECT 1 FROM hand_results r WHERE r.game_id = routes.hand_id
                             AND r.started > TIMESTAMP '2025-05-22 06:00:00') THEN 'no_result'
            WHEN NOT EXISTS (SELECT 1 FROM hand_users u WHERE u.game_id = routes.hand_id AND u.evchop_fee >= 0
                             AND u.started >= TIMESTAMP '2025-05-22 06:00:00') THEN 'no_participants'
            ELSE 'other' END AS reason
FROM routes WHERE route = 'unresolved'
"""
