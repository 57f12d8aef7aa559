"""Report and audit jobs against independent reference SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from ledgermend.operators.reports import daily_ledger_summary
from ledgermend.plans import exports
from ledgermend.plans import reports as R
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root, duck

CASES = [
    (R.closer_latency_stats, R.CLOSER_LATENCY_STATS_SQL),
    (R.open_debit_aging, R.OPEN_DEBIT_AGING_SQL),
    (R.open_exposure_by_day, R.OPEN_EXPOSURE_BY_DAY_SQL),
    (R.flatten_pots, R.FLATTEN_POTS_SQL),
    (R.player_ev_shares, R.PLAYER_EV_SHARES_SQL),
    (R.player_open_exposure, R.PLAYER_OPEN_EXPOSURE_SQL),
    (R.win_chance_check, R.WIN_CHANCE_CHECK_SQL),
    (R.pot_sum_check, R.POT_SUM_CHECK_SQL),
    (R.table_activity_rollup, R.TABLE_ACTIVITY_ROLLUP_SQL),
    (R.top_open_tables, R.TOP_OPEN_TABLES_SQL),
    (R.daily_ledger_summary, R.DAILY_LEDGER_SUMMARY_SQL),
    (R.user_fee_totals, R.USER_FEE_TOTALS_SQL),
    (R.partner_balance_daily, R.PARTNER_BALANCE_DAILY_SQL),
    (R.balance_breakup, R.BALANCE_BREAKUP_SQL),
    (R.pool_totals, R.POOL_TOTALS_SQL),
    (R.unmatched_closers, R.UNMATCHED_CLOSERS_SQL),
    (R.retried_debits, R.RETRIED_DEBITS_SQL),
    (R.duplicate_log_rows, R.DUPLICATE_LOG_ROWS_SQL),
    (R.transaction_id_check, R.TRANSACTION_ID_CHECK_SQL),
    (R.payload_row_mismatch, R.PAYLOAD_ROW_MISMATCH_SQL),
    (R.enum_name_drift, R.ENUM_NAME_DRIFT_SQL),
    (R.history_log_reconciliation, R.HISTORY_LOG_RECONCILIATION_SQL),
    (R.splash_pool_reconciliation, R.SPLASH_POOL_RECONCILIATION_SQL),
    (R.fee_rule_violations, R.FEE_RULE_VIOLATIONS_SQL),
    (R.txn_history_load, R.TXN_HISTORY_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    path = os.path.join(data_root(), folder)
    got = job(spark, path)
    expected = duck(path).execute(sql).fetchall()
    assert_same_rows(spark_rows(got), expected, label=f"{job.__name__}@{folder}")


def test_components_match_union_find(spark, sf001):
    from ledgermend.operators.versions import latest_versions
    from ledgermend.sources.tables import Ledger

    got = {r["player_id"]: (r["component_id"], r["component_size"]) for r in R.player_link_components(spark, sf001).collect()}
    rows = R.flatten_pots(spark, sf001).where("player_id is not null").collect()
    debit_ids = {
        r["evchop_id"]
        for r in latest_versions(Ledger(spark, sf001).txn_log).where("transaction_type_id = 176").select("evchop_id").collect()
    }
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    pots: dict[tuple, list[int]] = {}
    for r in rows:
        if r["evchop_id"] in debit_ids:
            pots.setdefault((r["evchop_id"], r["pot_index"]), []).append(r["player_id"])
    for players in pots.values():
        for p in players:
            find(p)
            a, b = find(players[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members: dict[int, list[int]] = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    expected = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    assert got == expected


def test_control_audit_has_seven_lines(spark, sf001):
    rows = {r["check_name"]: r for r in R.control_audit(spark, sf001).collect()}
    assert set(rows) == {"fee_rule", "remaining_pot", "pot_sum", "win_chance", "transaction_id", "history_log", "splash_pool"}
    checks = {
        "fee_rule": R.fee_rule_violations, "pot_sum": R.pot_sum_check, "win_chance": R.win_chance_check,
        "transaction_id": R.transaction_id_check, "history_log": R.history_log_reconciliation,
        "splash_pool": R.splash_pool_reconciliation, "remaining_pot": exports.remaining_pot_mismatch,
    }
    assert {name: r["violations"] for name, r in rows.items()} == {name: c(spark, sf001).count() for name, c in checks.items()}
    assert all(r["violations"] <= r["checked"] for r in rows.values())


def test_daily_summary_counts_each_id_once_per_level(spark):
    # Made-up rows: transaction, type, day, amount. Ids come back on other days and types; each column is null once.
    log = spark.createDataFrame(
        [("a", 176, 1, 5), ("a", 175, 1, 5), ("a", 175, 2, 1), ("a", 175, 2, 1), (None, 176, 1, 2), ("b", None, 2, None), ("b", 176, None, 3)],
        "transaction_id string, transaction_type_id int, day int, amount int").selectExpr(
        "transaction_id", "transaction_type_id", "cast(amount AS decimal(18,2)) AS transaction_amount",
        "timestamp_ntz'2025-04-30 10:00:00' + make_dt_interval(day) AS created_date")
    found = daily_ledger_summary(log)
    assert sorted(map(tuple, found.selectExpr("level", "day(day)", "transaction_type_id", "rows", "ids", "int(amount)").collect()), key=str) == [
        ("all", None, None, 7, 2, 17), ("day", 1, None, 3, 1, 12), ("day", 2, None, 3, 2, 2), ("day", None, None, 1, 1, 3),
        ("type", 1, 175, 1, 1, 5), ("type", 1, 176, 2, 1, 7), ("type", 2, 175, 2, 1, 2), ("type", 2, None, 1, 1, 0),
        ("type", None, 176, 1, 1, 3)]
    assert daily_ledger_summary(log.limit(0)).collect() == []
    # Rows are repeated for the levels only once they are summed, not before they are shuffled.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.index("Expand"):]
