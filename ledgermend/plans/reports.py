"""Report and audit jobs over the ledger tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.config import DEBIT, DEFAULT_CONFIG, POOL_TYPES, SPLASH_MARKER, RepairConfig
from ledgermend.operators import audit, pots, reports
from ledgermend.operators.candidates import CHOSEN
from ledgermend.operators.detect import Detection, open_debit_summary
from ledgermend.operators.versions import distinct_entries, distinct_postings, latest_versions
from ledgermend.plans.sinks import plan_path, write_table
from ledgermend.session import output_path
from ledgermend.sources.tables import Ledger


def _log(spark: SparkSession, source: str) -> DataFrame:
    return latest_versions(Ledger(spark, source).txn_log)


def _open_chosen(spark: SparkSession, source: str, config: RepairConfig) -> DataFrame:
    return open_debit_summary(_log(spark, source), config.window, carry=CHOSEN)


# --- latency -----------------------------------------------------------------------------------


def closer_latency_stats(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per debit day: closed ids, exact nearest-rank median and 90th percentile, and maximum latency."""
    return reports.closer_latency_stats(_log(spark, source))


def approx_closer_latency_quantiles(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate p50/p90/p99 debit-to-closer latency per closer type."""
    return reports.approx_closer_latency_quantiles(_log(spark, source))


# --- open debits ---------------------------------------------------------------------------------


def open_debit_aging(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open debits at the window end, bucketed by age, with the amount owed per bucket."""
    return reports.open_debit_aging(_log(spark, source), config.window.end)


def open_exposure_by_day(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Owed amount on open debits per debit day and mini-game."""
    return reports.open_exposure_by_day(_open_chosen(spark, source, config))


def flatten_pots(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per request, pot and player from the stored pot metadata."""
    return pots.flatten_pots(_log(spark, source))


def _debit_pot_rows(spark: SparkSession, source: str) -> DataFrame:
    return pots.flatten_pots(_log(spark, source).where(F.col("transaction_type_id") == 176))


def player_ev_shares(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Expected share of each player in each debited pot, from the stored win chances."""
    return pots.player_ev_shares(_debit_pot_rows(spark, source)).select(
        "evchop_id", "player_id", "hand_id", "pots", "expected_amount"
    )


def player_open_exposure(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per player, the expected share of pots still held in open debits."""
    t = Ledger(spark, source)
    found = Detection(t.txn_log, t.txn_history, t.hand_users, t.hand_results, config.window)
    # Pots are read only of the debits left open, not of the whole log.
    debits = found.with_json(found.open_debits(carry=("evchop_id", "last_updated_date")), "chosen_").select(
        F.col("chosen_evchop_id").alias("evchop_id"), "transaction_id", "hand_id",
        F.lit(DEBIT).alias("transaction_type_id"), F.col("chosen_meta_data").alias("meta_data"))
    return reports.player_open_exposure(pots.player_ev_shares(pots.flatten_pots(debits)))


def player_link_components(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Players grouped by shared pots, directly or through others, with component sizes."""
    rows = _debit_pot_rows(spark, source)
    nodes = rows.where(F.col("player_id").isNotNull()).select(F.col("player_id").alias("node"))
    labels = pots.connected_components(
        spark, nodes, pots.player_links(rows), output_path(spark, "work", "player_link_components")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("player_id"), F.col("label").alias("component_id"), "component_size"
    )


def table_activity_rollup(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per table over the window: hands, debits, closers, open debits and amounts."""
    log = _log(spark, source)
    return reports.table_activity_rollup(log, open_debit_summary(log, config.window, carry=CHOSEN), config.window)


def top_open_tables(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG, k: int = 10) -> DataFrame:
    """The k tables owing the most on open debits."""
    return reports.top_open_tables(table_activity_rollup(spark, source, config), k)


def daily_ledger_summary(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Requests and amounts per day and type, with day subtotals and a grand total."""
    return reports.daily_ledger_summary(_log(spark, source))


def user_fee_totals(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fees per user over all hands, with refunds and unknown fees counted apart."""
    return reports.user_fee_totals(Ledger(spark, source).hand_users)


def partner_balance_daily(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Wallet debits, credits and net per partner, day and coin."""
    return reports.partner_balance_daily(distinct_entries(Ledger(spark, source).wallet_entries))


def balance_breakup(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Total, deposit, win and promo balance per user, partner and coin, for all users at once."""
    return reports.balance_breakup(distinct_entries(Ledger(spark, source).wallet_entries))


def pool_totals(
    spark: SparkSession,
    source: str,
    config: RepairConfig = DEFAULT_CONFIG,
    mini_game_type: str = "TEXAS_HOLDEM",
    game_type: str = "RING",
    big_blind: str = "10.00",
    types: tuple[str, ...] = POOL_TYPES,
) -> DataFrame:
    """Splash pool movement totals per type for a date range, mini-game, game type and big blind."""
    return reports.pool_totals(Ledger(spark, source).pool_ledger, config.window, mini_game_type, game_type, big_blind, types)


# --- audits --------------------------------------------------------------------------------------


def unmatched_closers(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Credits and reconciliations with a NULL id or no debit of the same id."""
    return audit.unmatched_closers(_log(spark, source))


def retried_debits(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ids debited more than once, with processed and failed counts."""
    return audit.retried_debits(_log(spark, source))


def duplicate_log_rows(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Request ids stored more than once, split into exact copies and changed versions."""
    return audit.duplicate_log_rows(Ledger(spark, source).txn_log)


def transaction_id_check(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Log rows whose id is not the hand id followed by the table id."""
    return audit.transaction_id_check(_log(spark, source))


def payload_row_mismatch(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Debit requests whose stored payload disagrees with the row it is stored in."""
    return audit.payload_row_mismatch(_log(spark, source))


def enum_name_drift(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored game names that are not exact wallet API enum names."""
    t = Ledger(spark, source)
    return audit.enum_name_drift(_log(spark, source), distinct_postings(t.txn_history), t.enum_codes)


def history_log_reconciliation(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Successful debits in the log against debit postings in the history, by id."""
    t = Ledger(spark, source)
    return audit.history_log_reconciliation(
        _log(spark, source), distinct_postings(t.txn_history.where(F.col("transaction_type_id") == DEBIT)))


def splash_pool_reconciliation(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Splash parts in history markers against splash debits in the pool ledger."""
    t = Ledger(spark, source)
    markers = t.txn_history.where(F.col("transaction_type_id") == SPLASH_MARKER)
    return audit.splash_pool_reconciliation(distinct_postings(markers), t.pool_ledger)


def fee_rule_violations(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hands whose fee is not 3% of the loss, or of pot after rake minus the profit."""
    t = Ledger(spark, source)
    return audit.fee_rule_violations(audit.expected_fees(t.hand_results, _log(spark, source)))


def pot_sum_check(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Requests whose pot amounts do not add up to the stated total pot."""
    return pots.pot_sum_check(_log(spark, source))


def win_chance_check(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pots whose win chances do not add up to 100 within 0.01."""
    return pots.win_chance_check(pots.flatten_pots(_log(spark, source)))


def txn_history_load(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """The history with each posted row once, written as a clean table."""
    clean = distinct_postings(Ledger(spark, source).txn_history)
    return write_table(clean, plan_path(spark, "txn_history_load", "table"))


def control_audit(spark: SparkSession, source: str, config: RepairConfig = DEFAULT_CONFIG) -> DataFrame:
    """One line per data-quality pattern: rows checked and violations found (zero still gives a line)."""
    from ledgermend.plans import exports

    t = Ledger(spark, source)
    log = _log(spark, source)
    history = distinct_postings(t.txn_history)
    stated = ("debit_pot_after_rake", "ev_profitloss", "remaining_pot_after_rake")
    sheet = exports.sheet_table(spark, source).select(*stated).dropna()
    issue = F.col("issue").isNotNull()

    def line(name: str, checked: DataFrame, violated: Column) -> DataFrame:
        """Both counts from one pass over the rows checked."""
        return checked.agg(F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("checked"),
                           F.count_if(violated).alias("violations"))

    lines = [
        line("fee_rule", audit.expected_fees(t.hand_results, log).where("expected_fee IS NOT NULL"),
             F.col("evchop_fee") != F.col("expected_fee")),
        line("remaining_pot", sheet,
             F.col("remaining_pot_after_rake") != F.col("debit_pot_after_rake") + F.col("ev_profitloss")),
        line("pot_sum", pots.pot_sums(log), F.col("pot_sum") != F.col("total_pot")),
        line("win_chance", pots.chance_sums(pots.flatten_pots(log)), pots.chances_off()),
        line("transaction_id", log, audit.transaction_id_issue().isNotNull()),
        line("history_log", audit.compared_debits(log, history.where(F.col("transaction_type_id") == DEBIT)), issue),
        line("splash_pool", audit.compared_splashes(
            history.where(F.col("transaction_type_id") == SPLASH_MARKER), t.pool_ledger), issue),
    ]
    return reduce(DataFrame.unionByName, lines)


# --- reference SQL (DuckDB) for the tests -----------------------------------------------------

_LOG = """log AS (SELECT * FROM txn_log
               QUALIFY row_number() OVER (PARTITION BY evchop_id ORDER BY last_updated_date DESC) = 1)"""

_OPEN_CHOSEN = f"""{_LOG},
w AS (SELECT * FROM log WHERE created_date BETWEEN TIMESTAMP '2025-05-22 06:00:00' AND TIMESTAMP '2025-05-27 20:00:00'),
debits AS (SELECT * FROM w WHERE transaction_type_id = 176 AND is_processed <> 0 AND transaction_id IS NOT NULL
           AND transaction_id NOT IN (SELECT transaction_id FROM w WHERE transaction_type_id IN (175, 213)
                                      AND transaction_id IS NOT NULL)),
od AS (SELECT transaction_id, min(hand_id) AS hand_id, min(created_date) AS first_created,
              arg_min(transaction_amount, evchop_id) AS debit_amount, min(evchop_id) AS c_evchop_id
       FROM debits GROUP BY transaction_id),
oc AS (SELECT od.*, d.game_type AS c_game_type, d.table_id AS c_table_id
       FROM od JOIN debits d ON d.evchop_id = od.c_evchop_id)"""

_LATENCY = f"""{_LOG},
per_id AS (SELECT transaction_id,
                  min(created_date) FILTER (WHERE transaction_type_id = 176) AS debit_at,
                  min(created_date) FILTER (WHERE transaction_type_id IN (175, 213)) AS closed_at
           FROM log WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
lat AS (SELECT transaction_id, debit_at, CAST(debit_at AS DATE) AS day,
               date_diff('second', debit_at, closed_at) AS latency
        FROM per_id WHERE debit_at IS NOT NULL AND closed_at IS NOT NULL)"""

CLOSER_LATENCY_STATS_SQL = f"""
WITH {_LATENCY},
ranked AS (SELECT day, latency, count(*) OVER (PARTITION BY day) AS n,
                  row_number() OVER (PARTITION BY day ORDER BY latency) AS rn FROM lat)
SELECT day, max(n) AS closed,
       min(latency) FILTER (WHERE rn * 100 >= 50 * n) AS p50_seconds,
       min(latency) FILTER (WHERE rn * 100 >= 90 * n) AS p90_seconds,
       max(latency) AS max_seconds
FROM ranked GROUP BY day
"""

OPEN_DEBIT_AGING_SQL = f"""
WITH {_LOG},
c AS (SELECT * FROM log WHERE created_date <= TIMESTAMP '2025-05-27 20:00:00' AND transaction_id IS NOT NULL),
od AS (SELECT transaction_id, min(created_date) AS first_at, arg_min(transaction_amount, evchop_id) AS amount
       FROM c WHERE transaction_type_id = 176 AND is_processed <> 0
         AND transaction_id NOT IN (SELECT transaction_id FROM c WHERE transaction_type_id IN (175, 213))
       GROUP BY transaction_id),
b AS (SELECT *, date_diff('second', first_at, TIMESTAMP '2025-05-27 20:00:00') AS age FROM od)
SELECT CASE WHEN age < 3600 THEN '<1h' WHEN age < 86400 THEN '1h-24h' WHEN age < 259200 THEN '1d-3d' ELSE '>=3d' END AS bucket,
       count(*) AS open_ids, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM b GROUP BY 1
"""

OPEN_EXPOSURE_BY_DAY_SQL = f"""
WITH {_OPEN_CHOSEN}
SELECT CAST(first_created AS DATE) AS day, c_game_type AS game_type, count(*) AS open_ids,
       count(DISTINCT hand_id) AS hands, CAST(sum(debit_amount) AS DECIMAL(28,2)) AS amount
FROM oc GROUP BY 1, 2
"""

_POTS = f"""{_LOG},
m AS (SELECT evchop_id, transaction_id, hand_id, transaction_type_id,
             CASE WHEN json_valid(meta_data) AND starts_with(ltrim(meta_data), '{{')
                  THEN json_extract(meta_data, '$.potDetails') END AS pd
      FROM log),
m2 AS (SELECT *, CAST(pd AS JSON[]) AS pots FROM m WHERE pd IS NOT NULL AND json_type(pd) = 'ARRAY'),
p AS (SELECT evchop_id, transaction_id, hand_id, transaction_type_id,
             generate_subscripts(pots, 1) - 1 AS pot_index, unnest(pots) AS pot FROM m2),
p2 AS (SELECT *, CAST(json_extract(pot, '$.playerDetails') AS JSON[]) AS players FROM p
       WHERE json_type(json_extract(pot, '$.playerDetails')) = 'ARRAY'),
pl AS (SELECT evchop_id, transaction_id, hand_id, transaction_type_id, pot_index,
              TRY_CAST(json_extract_string(pot, '$.potId') AS INTEGER) AS pot_id,
              TRY_CAST(json_extract_string(pot, '$.potAmount') AS DECIMAL(18,2)) AS pot_amount,
              generate_subscripts(players, 1) - 1 AS player_index, unnest(players) AS player FROM p2),
fp AS (SELECT evchop_id, transaction_id, hand_id, transaction_type_id, CAST(pot_index AS INTEGER) AS pot_index,
              pot_id, pot_amount, CAST(player_index AS INTEGER) AS player_index,
              TRY_CAST(json_extract_string(player, '$.playerId') AS BIGINT) AS player_id,
              TRY_CAST(json_extract_string(player, '$.winChance') AS DECIMAL(5,2)) AS win_chance
       FROM pl)"""

FLATTEN_POTS_SQL = f"""
WITH {_POTS}
SELECT evchop_id, transaction_id, hand_id, pot_index, pot_id, pot_amount, player_index, player_id, win_chance FROM fp
"""

_SHARES = f"""{_POTS},
sh AS (SELECT evchop_id, player_id, min(hand_id) AS hand_id, count(*) AS pots,
              CAST(CAST(round(sum(pot_amount * win_chance), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS expected_amount
       FROM fp WHERE transaction_type_id = 176 GROUP BY evchop_id, player_id)"""

PLAYER_EV_SHARES_SQL = f"""
WITH {_SHARES}
SELECT * FROM sh
"""

PLAYER_OPEN_EXPOSURE_SQL = f"""
WITH {_SHARES},
{_OPEN_CHOSEN.replace(_LOG + ",", "", 1)}
SELECT sh.player_id, count(DISTINCT oc.transaction_id) AS open_hands,
       CAST(sum(sh.expected_amount) AS DECIMAL(28,2)) AS expected_amount
FROM oc JOIN sh ON sh.evchop_id = oc.c_evchop_id
GROUP BY sh.player_id
"""

WIN_CHANCE_CHECK_SQL = f"""
WITH {_POTS}
SELECT evchop_id, pot_index, count(*) AS players, CAST(sum(win_chance) AS DECIMAL(7,2)) AS chance_sum
FROM fp GROUP BY evchop_id, pot_index
HAVING abs(sum(win_chance) - 100) > 0.01
"""

POT_SUM_CHECK_SQL = f"""
WITH {_LOG},
m AS (SELECT evchop_id, transaction_id,
             CASE WHEN json_valid(meta_data) AND starts_with(ltrim(meta_data), '{{')
                  THEN meta_data END AS md
      FROM log),
m2 AS (SELECT evchop_id, transaction_id, md,
              TRY_CAST(json_extract_string(md, '$.totalPotAmount') AS DECIMAL(18,2)) AS total_pot,
              CAST(json_extract(md, '$.potDetails') AS JSON[]) AS pots
       FROM m WHERE md IS NOT NULL AND json_type(json_extract(md, '$.potDetails')) = 'ARRAY'
         AND json_extract(md, '$.totalPotAmount') IS NOT NULL
         AND json_type(json_extract(md, '$.totalPotAmount')) <> 'NULL'),
s AS (SELECT evchop_id, transaction_id, total_pot, CAST(len(pots) AS INTEGER) AS pots,
             CAST(COALESCE((SELECT sum(COALESCE(TRY_CAST(json_extract_string(x, '$.potAmount') AS DECIMAL(18,2)), 0))
                            FROM unnest(pots) AS t(x)), 0) AS DECIMAL(18,2)) AS pot_sum
      FROM m2)
SELECT evchop_id, transaction_id, pots, total_pot, pot_sum FROM s WHERE pot_sum <> total_pot
"""

TABLE_ACTIVITY_ROLLUP_SQL = f"""
WITH {_OPEN_CHOSEN},
a AS (SELECT table_id, count(DISTINCT hand_id) AS hands,
             count(*) FILTER (WHERE transaction_type_id = 176) AS debit_rows,
             count(*) FILTER (WHERE transaction_type_id IN (175, 213)) AS closer_rows,
             CAST(COALESCE(sum(transaction_amount) FILTER (WHERE transaction_type_id = 176), 0) AS DECIMAL(28,2)) AS debit_amount
      FROM w GROUP BY table_id),
o AS (SELECT c_table_id AS table_id, count(*) AS open_ids, CAST(sum(debit_amount) AS DECIMAL(28,2)) AS open_amount
      FROM oc GROUP BY 1)
SELECT a.table_id, hands, debit_rows, closer_rows, debit_amount, COALESCE(open_ids, 0) AS open_ids,
       CAST(COALESCE(open_amount, 0) AS DECIMAL(28,2)) AS open_amount
FROM a LEFT JOIN o ON a.table_id IS NOT DISTINCT FROM o.table_id
"""

TOP_OPEN_TABLES_SQL = f"""
WITH r AS ({TABLE_ACTIVITY_ROLLUP_SQL})
SELECT CAST(row_number() OVER (ORDER BY open_amount DESC, table_id ASC) AS INTEGER) AS rank, table_id, open_ids, open_amount
FROM r WHERE open_ids > 0 ORDER BY open_amount DESC, table_id ASC LIMIT 10
"""

DAILY_LEDGER_SUMMARY_SQL = f"""
WITH {_LOG}
SELECT CASE grouping(CAST(created_date AS DATE), transaction_type_id) WHEN 0 THEN 'type' WHEN 1 THEN 'day' ELSE 'all' END AS level,
       CAST(created_date AS DATE) AS day, transaction_type_id, count(*) AS rows,
       count(DISTINCT transaction_id) AS ids, CAST(COALESCE(sum(transaction_amount), 0) AS DECIMAL(28,2)) AS amount
FROM log GROUP BY ROLLUP (CAST(created_date AS DATE), transaction_type_id)
"""

USER_FEE_TOTALS_SQL = """
SELECT user_id, count(DISTINCT game_id) AS hands, count(*) AS seats,
       CAST(COALESCE(sum(evchop_fee) FILTER (WHERE evchop_fee >= 0), 0) AS DECIMAL(28,2)) AS fee_total,
       count(*) FILTER (WHERE evchop_fee < 0) AS negative_rows, count(*) FILTER (WHERE evchop_fee IS NULL) AS null_rows
FROM hand_users GROUP BY user_id
"""

_ENTRIES = "e AS (SELECT * FROM wallet_entries QUALIFY row_number() OVER (PARTITION BY entry_id) = 1)"

PARTNER_BALANCE_DAILY_SQL = f"""
WITH {_ENTRIES}
SELECT partner_id, CAST(created_date AS DATE) AS day, coin_type, count(*) AS entries, count(DISTINCT user_id) AS users,
       CAST(COALESCE(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,2)) AS debit_amount,
       CAST(COALESCE(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28,2)) AS credit_amount,
       CAST(COALESCE(sum(amount), 0) AS DECIMAL(28,2)) AS net_amount
FROM e GROUP BY 1, 2, 3
"""

BALANCE_BREAKUP_SQL = f"""
WITH {_ENTRIES}
SELECT user_id, partner_id, coin_type,
       CAST(COALESCE(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount,
       CAST(COALESCE(sum(amount) FILTER (WHERE balance_type = 'DEPOSIT'), 0) AS DECIMAL(28,2)) AS deposit_amount,
       CAST(COALESCE(sum(amount) FILTER (WHERE balance_type = 'WIN'), 0) AS DECIMAL(28,2)) AS win_amount,
       CAST(COALESCE(sum(amount) FILTER (WHERE balance_type = 'PROMO'), 0) AS DECIMAL(28,2)) AS promo_amount
FROM e GROUP BY 1, 2, 3
"""

POOL_TOTALS_SQL = """
SELECT type, CAST(sum(amount) AS DECIMAL(28,2)) AS amount, count(*) AS entries
FROM pool_ledger
WHERE created_date BETWEEN TIMESTAMP '2025-05-22 06:00:00' AND TIMESTAMP '2025-05-27 20:00:00'
  AND mini_game_type = 'TEXAS_HOLDEM' AND game_type = 'RING' AND big_blind = 10.00
  AND type IN ('SPLASH_DEBIT', 'SPLASH_CREDIT', 'SPLASH_ROLLBACK', 'SPLASH_TOPUP', 'SPLASH_SHAREABLE_CREDIT')
GROUP BY type
"""

UNMATCHED_CLOSERS_SQL = f"""
WITH {_LOG}
SELECT evchop_id, transaction_id, transaction_type_id, hand_id, transaction_amount, created_date,
       CASE WHEN transaction_id IS NULL THEN 'null_id' ELSE 'no_debit' END AS reason
FROM log c WHERE transaction_type_id IN (175, 213)
  AND (transaction_id IS NULL OR NOT EXISTS (SELECT 1 FROM log d WHERE d.transaction_type_id = 176
                                             AND d.transaction_id = c.transaction_id))
"""

RETRIED_DEBITS_SQL = f"""
WITH {_LOG}
SELECT transaction_id, count(*) AS debit_rows,
       count(*) FILTER (WHERE is_processed <> 0) AS processed_rows,
       count(*) FILTER (WHERE transaction_status_id = 293) AS failed_rows,
       min(created_date) AS first_created, max(created_date) AS last_created,
       (count(DISTINCT transaction_amount) > 1 OR (count(transaction_amount) > 0 AND count(transaction_amount) < count(*))) AS amounts_differ
FROM log WHERE transaction_type_id = 176 AND transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
"""

DUPLICATE_LOG_ROWS_SQL = """
SELECT evchop_id, count(*) AS rows, count(DISTINCT last_updated_date) AS versions,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM txn_log t2 WHERE t2.evchop_id = t.evchop_id)) AS exact_copies,
       min(last_updated_date) AS first_updated, max(last_updated_date) AS last_updated,
       count(DISTINCT COALESCE(CAST(is_processed AS VARCHAR), 'null')) > 1 AS processed_changed
FROM txn_log t GROUP BY evchop_id HAVING count(*) > 1
"""

TRANSACTION_ID_CHECK_SQL = f"""
WITH {_LOG},
x AS (SELECT evchop_id, transaction_id, CAST(hand_id AS VARCHAR) || CAST(table_id AS VARCHAR) AS expected,
             transaction_type_id,
             CASE WHEN transaction_id IS NULL THEN 'null_id'
                  WHEN hand_id IS NULL OR table_id IS NULL THEN 'null_part'
                  WHEN transaction_id <> CAST(hand_id AS VARCHAR) || CAST(table_id AS VARCHAR) THEN 'mismatch' END AS issue
      FROM log)
SELECT * FROM x WHERE issue IS NOT NULL
"""

PAYLOAD_ROW_MISMATCH_SQL = f"""
WITH {_LOG},
d AS (SELECT evchop_id, hand_id, table_id, transaction_id, game_type, transaction_amount,
             CASE WHEN json_valid(payload) AND starts_with(ltrim(payload), '{{') THEN payload END AS p
      FROM log WHERE transaction_type_id = 176),
v AS (SELECT evchop_id, 'handID' AS field, CAST(hand_id AS VARCHAR) AS row_value,
             CAST(TRY_CAST(json_extract_string(p, '$.handID') AS BIGINT) AS VARCHAR) AS payload_value FROM d WHERE p IS NOT NULL
      UNION ALL
      SELECT evchop_id, 'tableID', CAST(table_id AS VARCHAR),
             CAST(TRY_CAST(json_extract_string(p, '$.tableID') AS BIGINT) AS VARCHAR) FROM d WHERE p IS NOT NULL
      UNION ALL
      SELECT evchop_id, 'transactionID', transaction_id, json_extract_string(p, '$.transactionID') FROM d WHERE p IS NOT NULL
      UNION ALL
      SELECT evchop_id, 'miniGameType', game_type, json_extract_string(p, '$.miniGameType') FROM d WHERE p IS NOT NULL
      UNION ALL
      SELECT evchop_id, 'evChopDebitAmount.potAfterRake', CAST(transaction_amount AS VARCHAR),
             CAST(COALESCE(TRY_CAST(json_extract_string(p, '$.evChopDebitAmount.potAfterRake') AS DECIMAL(18,2)),
                           TRY_CAST(TRY_CAST(json_extract_string(p, '$.evChopDebitAmount.potAfterRake') AS DOUBLE) AS DECIMAL(18,2)))
                  AS VARCHAR) FROM d WHERE p IS NOT NULL)
SELECT evchop_id, field, row_value, payload_value FROM v WHERE row_value IS DISTINCT FROM payload_value
UNION ALL
SELECT evchop_id, 'payload', NULL, NULL FROM d WHERE p IS NULL
"""

ENUM_NAME_DRIFT_SQL = f"""
WITH {_LOG},
hist AS (SELECT DISTINCT * FROM txn_history),
vals AS (SELECT 'txn_log' AS source_table, 'game_type' AS column_name, 'MiniGameType' AS enum_name, game_type AS raw_value FROM log
         UNION ALL SELECT 'txn_log', 'tournament_type', 'GameType', tournament_type FROM log
         UNION ALL SELECT 'txn_history', 'game_type', 'MiniGameType', game_type FROM hist
         UNION ALL SELECT 'txn_history', 'tournament_type', 'GameType', tournament_type FROM hist)
SELECT source_table, column_name, raw_value,
       EXISTS (SELECT 1 FROM enum_codes e WHERE e.enum_name = v.enum_name AND e.name = upper(trim(v.raw_value))) AS normalized_known,
       count(*) AS rows
FROM vals v
WHERE raw_value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM enum_codes e WHERE e.enum_name = v.enum_name AND e.name = v.raw_value)
GROUP BY source_table, column_name, raw_value, enum_name
"""

HISTORY_LOG_RECONCILIATION_SQL = f"""
WITH {_LOG},
hist AS (SELECT DISTINCT * FROM txn_history),
l AS (SELECT transaction_id, arg_min(transaction_amount, evchop_id) AS a FROM log
      WHERE transaction_type_id = 176 AND transaction_status_id = 294 AND transaction_id IS NOT NULL GROUP BY 1),
h AS (SELECT transaction_id, arg_min(transaction_amount, evchop_transaction_id) AS a FROM hist
      WHERE transaction_type_id = 176 AND transaction_id IS NOT NULL GROUP BY 1)
SELECT COALESCE(l.transaction_id, h.transaction_id) AS transaction_id,
       CASE WHEN h.transaction_id IS NULL THEN 'missing_in_history' WHEN l.transaction_id IS NULL THEN 'missing_in_log'
            ELSE 'amount_mismatch' END AS issue,
       l.a AS log_amount, h.a AS history_amount
FROM l FULL OUTER JOIN h ON l.transaction_id = h.transaction_id
WHERE l.transaction_id IS NULL OR h.transaction_id IS NULL OR l.a IS DISTINCT FROM h.a
"""

SPLASH_POOL_RECONCILIATION_SQL = """
WITH hist AS (SELECT DISTINCT * FROM txn_history),
m AS (SELECT transaction_id, CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS a FROM hist
      WHERE transaction_type_id = 208 AND transaction_amount > 0 GROUP BY 1),
p AS (SELECT transaction_id, CAST(sum(amount) AS DECIMAL(28,2)) AS a FROM pool_ledger WHERE type = 'SPLASH_DEBIT' GROUP BY 1)
SELECT COALESCE(m.transaction_id, p.transaction_id) AS transaction_id,
       CASE WHEN p.transaction_id IS NULL THEN 'missing_in_pool' WHEN m.transaction_id IS NULL THEN 'missing_marker'
            ELSE 'amount_mismatch' END AS issue,
       m.a AS marker_amount, p.a AS pool_amount
FROM m FULL OUTER JOIN p ON m.transaction_id = p.transaction_id
WHERE m.transaction_id IS NULL OR p.transaction_id IS NULL OR m.a IS DISTINCT FROM p.a
"""

FEE_RULE_VIOLATIONS_SQL = f"""
WITH {_LOG},
pots AS (SELECT hand_id AS game_id, arg_min(transaction_amount, evchop_id) AS pot FROM log
         WHERE transaction_type_id = 176 GROUP BY 1),
r AS (SELECT r.game_id, r.evchop_profit_loss, p.pot AS pot_after_rake, r.evchop_fee,
             CAST(round(CASE WHEN r.evchop_profit_loss < 0 THEN -r.evchop_profit_loss
                             ELSE p.pot - r.evchop_profit_loss END * 0.03, 2) AS DECIMAL(18,2)) AS expected_fee
      FROM hand_results r LEFT JOIN pots p ON p.game_id = r.game_id
      WHERE r.evchop_profit_loss IS NOT NULL AND r.evchop_fee IS NOT NULL)
SELECT *, CAST(evchop_fee - expected_fee AS DECIMAL(18,2)) AS difference FROM r
WHERE expected_fee IS NOT NULL AND evchop_fee <> expected_fee
"""

TXN_HISTORY_LOAD_SQL = "SELECT DISTINCT * FROM txn_history"
