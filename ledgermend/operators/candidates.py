"""Candidates for the splash and stuck-table flows, and the routing of every open debit to one flow.

Every frame here is keyed by ``transaction_id`` and derived from the open-debit aggregate, so the
joins between them are co-partitioned on that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.config import CLOSER_TYPES
from ledgermend.functions.json import debit_amounts
from ledgermend.functions.time import ntz
from ledgermend.operators.detect import Detection, filter_hand_results, open_markers, users_per_hand

# Columns of the chosen debit row (smallest evchop_id among an id's open debit rows) that the
# flows need. Its JSON is looked up with ``Detection.with_json``.
CHOSEN = (
    "evchop_id", "table_id", "hand_id", "created_date", "last_updated_date",
    "big_blind", "game_type", "tournament_type", "no_of_users",
)


def splash_candidates(det: Detection) -> DataFrame:
    """Markers with a positive splash for open debits, paired with the debited pot."""
    opened = det.open_debits().select("transaction_id", F.col("debit_amount").alias("debit_pot_after_rake"))
    markers = open_markers(det.history, opened, det.window, "positive")
    return markers.join(opened, "transaction_id", "inner").select(
        "evchop_transaction_id",
        "transaction_id",
        "hand_id",
        "table_id",
        F.col("transaction_amount").alias("splash_drop_amount"),
        "debit_pot_after_rake",
        "created_date",
    )


def without_result(det: Detection) -> DataFrame:
    """Open debits whose hand never got a result."""
    return det.open_debits(carry=CHOSEN).join(
        det.results.select(F.col("game_id").alias("hand_id")), "hand_id", "left_anti"
    )


def stuck_candidates(det: Detection) -> DataFrame:
    """Open debits whose hand never got a result, with pot and splash lifted from the stored request."""
    _, _, pot, splash = debit_amounts(F.col("chosen_payload"))
    return det.with_json(without_result(det), "chosen_").select(
        "transaction_id",
        F.col("chosen_evchop_id").alias("evchop_id"),
        "hand_id",
        F.col("chosen_table_id").alias("table_id"),
        pot.alias("pot_after_rake"),
        splash.alias("splash_drop_amount"),
        F.col("chosen_created_date").alias("created_date"),
        F.col("chosen_big_blind").alias("big_blind"),
        F.col("chosen_game_type").alias("mini_game_type"),
        F.col("chosen_tournament_type").alias("tournament_type"),
    )


def routing_report(det: Detection) -> DataFrame:
    """One route per open debit: stuck, splash, plain or unresolved, first match wins.

    The four id sets are tagged, unioned and folded by one aggregate on ``transaction_id``.
    """
    opened = det.open_debits().select("transaction_id", "hand_id", F.lit(0).alias("tag"))
    stuck = without_result(det).select("transaction_id", F.lit(None).cast("bigint").alias("hand_id"), F.lit(1).alias("tag"))
    splash = splash_candidates(det).select("transaction_id", F.lit(None).cast("bigint").alias("hand_id"), F.lit(2).alias("tag"))
    plain = det.owed_rows().select("transaction_id", F.lit(None).cast("bigint").alias("hand_id"), F.lit(3).alias("tag"))
    tagged = opened.unionByName(stuck).unionByName(splash).unionByName(plain)
    folded = tagged.groupBy("transaction_id").agg(
        F.max((F.col("tag") == 0).cast("int")).alias("_open"),
        F.min(F.when(F.col("tag") == 0, F.col("hand_id"))).alias("hand_id"),
        F.min(F.when(F.col("tag") > 0, F.col("tag"))).alias("_first"),
    )
    route = (
        F.when(F.col("_first") == 1, "stuck")
        .when(F.col("_first") == 2, "splash")
        .when(F.col("_first") == 3, "plain")
        .otherwise("unresolved")
    )
    return folded.where(F.col("_open") == 1).select("transaction_id", "hand_id", route.alias("route"))


def dropped_open_debits(det: Detection) -> DataFrame:
    """Unresolved open debits with the first missing piece that drops them from the plain flow."""
    routes = routing_report(det).where(F.col("route") == "unresolved")
    marked = det.open_markers().select("transaction_id").distinct().withColumn("_has_marker", F.lit(True))
    results = (
        filter_hand_results(det.results, det.window)
        .select(F.col("game_id").alias("hand_id"))
        .distinct()
        .withColumn("_has_result", F.lit(True))
    )
    counted = (
        users_per_hand(det.users, det.window)
        .select(F.col("game_id").alias("hand_id"))
        .withColumn("_has_users", F.lit(True))
    )
    joined = (
        routes.join(marked, "transaction_id", "left")
        .join(results, "hand_id", "left")
        .join(counted, "hand_id", "left")
    )
    reason = (
        F.when(F.col("_has_marker").isNull(), "no_marker")
        .when(F.col("_has_result").isNull(), "no_result")
        .when(F.col("_has_users").isNull(), "no_participants")
        .otherwise("other")
    )
    return joined.select("transaction_id", "hand_id", reason.alias("reason"))


def late_closers(det: Detection) -> DataFrame:
    """Open ids that were closed after the window end, so must not be paid again."""
    opened = det.open_debits().select("transaction_id")
    later = det.log.where(
        F.col("transaction_type_id").isin(*CLOSER_TYPES)
        & (F.col("created_date") > ntz(det.window.end))
        & F.col("transaction_id").isNotNull()
    )
    agg = later.groupBy("transaction_id").agg(
        F.min(F.struct("created_date", "transaction_type_id")).alias("_first"),
        F.count(F.lit(1)).alias("closers"),
    )
    return agg.join(opened, "transaction_id", "left_semi").select(
        "transaction_id",
        F.col("_first.created_date").alias("first_closer_at"),
        F.col("_first.transaction_type_id").alias("closer_type"),
        "closers",
    )


# --- reference SQL (DuckDB) -------------------------------------------------------------------

OPEN_CTE = """
log AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY evchop_id ORDER BY last_updated_date DESC) = 1),
w AS (SELECT * FROM log WHERE created_date BETWEEN TIMESTAMP '2025-05-22 06:00:00' AND TIMESTAMP '2025-05-27 20:00:00'),
debits AS (SELECT * FROM w WHERE transaction_type_id = 176 AND is_processed <> 0 AND transaction_id IS NOT NULL
           AND transaction_id NOT IN (SELECT transaction_id FROM w WHERE transaction_type_id IN (175, 213)
                                      AND transaction_id IS NOT NULL)),
od AS (SELECT transaction_id, min(hand_id) AS hand_id, arg_min(transaction_amount, evchop_id) AS debit_amount,
              arg_min(evchop_id, evchop_id) AS c_evchop_id
       FROM debits GROUP BY transaction_id),
chosen AS (SELECT od.transaction_id, od.hand_id, od.debit_amount, d.*  EXCLUDE (transaction_id, hand_id)
           FROM od JOIN debits d ON d.evchop_id = od.c_evchop_id),
hist AS (SELECT DISTINCT * FROM txn_history)
"""

PAYLOAD_AMOUNTS = """
CASE WHEN json_valid(payload) AND starts_with(ltrim(payload), '{')
     THEN COALESCE(TRY_CAST(json_extract_string(payload, '$.evChopDebitAmount.potAfterRake') AS DECIMAL(18,2)),
                   TRY_CAST(TRY_CAST(json_extract_string(payload, '$.evChopDebitAmount.potAfterRake') AS DOUBLE) AS DECIMAL(18,2)))
     END AS pot_after_rake,
CASE WHEN json_valid(payload) AND starts_with(ltrim(payload), '{')
     THEN COALESCE(TRY_CAST(json_extract_string(payload, '$.evChopDebitAmount.splashDropAmount') AS DECIMAL(18,2)),
                   TRY_CAST(TRY_CAST(json_extract_string(payload, '$.evChopDebitAmount.splashDropAmount') AS DOUBLE) AS DECIMAL(18,2)))
     END AS splash_drop_amount
"""

SPLASH_CANDIDATES_SQL = f"""
WITH {OPEN_CTE}
SELECT h.evchop_transaction_id, h.transaction_id, h.hand_id, h.table_id, h.transaction_amount AS splash_drop_amount,
       od.debit_amount AS debit_pot_after_rake, h.created_date
FROM hist h JOIN od ON h.transaction_id = od.transaction_id
WHERE h.created_date BETWEEN TIMESTAMP '2025-05-22 06:00:00' AND TIMESTAMP '2025-05-27 20:00:00'
  AND h.transaction_type_id = 208 AND h.transaction_amount > 0
"""

STUCK_CANDIDATES_SQL = f"""
WITH {OPEN_CTE}
SELECT transaction_id, evchop_id, hand_id, table_id, {PAYLOAD_AMOUNTS}, created_date
FROM chosen c
WHERE NOT EXISTS (SELECT 1 FROM hand_results r WHERE r.game_id = c.hand_id)
"""

STUCK_REFUND_FROM_LOG_SQL = f"""
WITH {OPEN_CTE},
s AS (SELECT transaction_id, evchop_id, hand_id, table_id, big_blind, game_type AS mini_game_type, tournament_type,
             {PAYLOAD_AMOUNTS}
      FROM chosen c WHERE NOT EXISTS (SELECT 1 FROM hand_results r WHERE r.game_id = c.hand_id))
SELECT transaction_id, evchop_id, hand_id, table_id, big_blind, mini_game_type, tournament_type,
       0::BIGINT AS no_of_user, pot_after_rake, splash_drop_amount, 0.00::DECIMAL(18,2) AS evchop_fees,
       pot_after_rake AS remaining_pot_after_rake, splash_drop_amount AS remaining_splash_drop_amount,
       CAST(pot_after_rake + splash_drop_amount AS DECIMAL(18,2)) AS credit_total
FROM s
"""

LATE_CLOSERS_SQL = f"""
WITH {OPEN_CTE}
SELECT transaction_id, min(created_date) AS first_closer_at,
       arg_min(transaction_type_id, (created_date, transaction_type_id)) AS closer_type, count(*) AS closers
FROM log
WHERE transaction_type_id IN (175, 213) AND created_date > TIMESTAMP '2025-05-27 20:00:00'
  AND transaction_id IN (SELECT transaction_id FROM od)
GROUP BY transaction_id
"""
