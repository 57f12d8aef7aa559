"""Repair jobs against independent reference SQL, plus plan-writing behaviour."""

from __future__ import annotations

import os

import pytest

from ledgermend.operators import candidates
from ledgermend.plans import repair
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root, duck

CASES = [
    (repair.splash_candidates, candidates.SPLASH_CANDIDATES_SQL),
    (repair.stuck_candidates, candidates.STUCK_CANDIDATES_SQL),
    (repair.stuck_refund_from_log, candidates.STUCK_REFUND_FROM_LOG_SQL),
    (repair.late_closers, candidates.LATE_CLOSERS_SQL),
    (repair.plain_repair_run, repair.PLAIN_REPAIR_RUN_SQL),
    (repair.plain_totals, repair.PLAIN_TOTALS_SQL),
    (repair.pending_requests, repair.PENDING_REQUESTS_SQL),
    (repair.request_validation_run, repair.REQUEST_VALIDATION_RUN_SQL),
    (repair.reconciliation_request_run, repair.RECONCILIATION_REQUEST_RUN_SQL),
    (repair.extract_debit_amounts, repair.EXTRACT_DEBIT_AMOUNTS_SQL),
    (repair.routing_report, repair.ROUTING_REPORT_SQL),
    (repair.dropped_open_debits, repair.DROPPED_OPEN_DEBITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    path = os.path.join(data_root(), folder)
    got = job(spark, path)
    expected = duck(path).execute(sql).fetchall()
    assert_same_rows(spark_rows(got), expected, label=f"{job.__name__}@{folder}")


def test_routing_covers_every_open_debit_once(spark, sf001):
    from ledgermend.plans import detection

    routes = repair.routing_report(spark, sf001)
    opened = detection.open_debits(spark, sf001)
    assert routes.count() == opened.count() == routes.select("transaction_id").distinct().count()
    by_route = {r["route"]: r["count"] for r in routes.groupBy("route").count().collect()}
    assert set(by_route) <= {"stuck", "splash", "plain", "unresolved"}
    plain_ids = repair.plain_repair_run(spark, sf001).select("transaction_id").distinct()
    stuck = repair.stuck_candidates(spark, sf001).select("transaction_id")
    splash = repair.splash_candidates(spark, sf001).select("transaction_id").distinct()
    expected_plain = plain_ids.subtract(stuck).subtract(splash).count()
    assert by_route.get("plain", 0) == expected_plain


def test_dropped_are_the_unresolved(spark, sf001):
    dropped = repair.dropped_open_debits(spark, sf001)
    unresolved = repair.routing_report(spark, sf001).where("route = 'unresolved'")
    assert dropped.count() == unresolved.count()
    assert {r["reason"] for r in dropped.select("reason").distinct().collect()} <= {
        "no_marker", "no_result", "no_participants", "other"
    }


def test_repair_until_settled_ends_with_nothing_pending(spark, sf001):
    rounds = repair.repair_until_settled(spark, sf001).orderBy("round").collect()
    assert rounds[-1]["pending"] == 0
    first = repair.pending_requests(spark, sf001)
    assert rounds[0]["pending"] == first.where("status = 'pending'").count()
    assert len(rounds) <= 10


def test_plan_rerun_replaces(spark, sf001):
    a = repair.plain_repair_run(spark, sf001).count()
    b = repair.plain_repair_run(spark, sf001).count()
    assert a == b
