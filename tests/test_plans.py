"""Plan shape: built-in operators only (no Python UDFs), no nested-loop or cartesian joins, and
filters and column pruning reaching the parquet scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgermend.plans import analytics, detection, exports, repair, reports

LAZY_JOBS = [
    detection.open_debits, detection.open_debits_null_aware, detection.users_per_hand,
    repair.routing_report, repair.dropped_open_debits, repair.late_closers, repair.extract_debit_amounts,
    repair.plain_totals, exports.splash_totals, exports.stuck_totals, exports.partner_totals,
    exports.remaining_pot_mismatch, exports.flatten_partner_credits,
    reports.closer_latency_stats, reports.open_debit_aging, reports.open_exposure_by_day, reports.flatten_pots,
    reports.player_ev_shares, reports.player_open_exposure, reports.table_activity_rollup, reports.top_open_tables,
    reports.daily_ledger_summary, reports.user_fee_totals, reports.partner_balance_daily, reports.balance_breakup,
    reports.pool_totals, reports.unmatched_closers, reports.retried_debits, reports.duplicate_log_rows,
    reports.transaction_id_check, reports.payload_row_mismatch, reports.enum_name_drift,
    reports.history_log_reconciliation, reports.splash_pool_reconciliation, reports.fee_rule_violations,
    reports.pot_sum_check, reports.win_chance_check, analytics.approx_distinct_players_daily,
    analytics.approx_top_tables, analytics.audit_sample,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_plan_stays_in_the_jvm_without_pair_joins(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in text, f"{job.__name__} plans {bad}"


def test_window_filter_and_pruning_reach_the_scan(spark, sf001):
    text = plan_text(detection.plain_candidates(spark, sf001))
    history_scans = [line for line in text.splitlines() if "PushedFilters" in line and "created_date" in line]
    assert history_scans, "window bounds are not pushed into any scan"
    text = plan_text(reports.user_fee_totals(spark, sf001))
    schema_lines = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schema_lines and all("started" not in line for line in schema_lines)
