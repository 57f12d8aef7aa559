"""Credits worked out from the ledgers, audits of paid credits, and how exported files cover open debits."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from ledgermend.plans import delivery, exports, repair
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


def test_splash_credits_are_those_routed_to_splash(spark, sf001):
    found = {r["transaction_id"] for r in repair.splash_repair_from_log(spark, sf001).collect()}
    routed = {r["transaction_id"] for r in repair.routing_report(spark, sf001).where("route = 'splash'").collect()}
    stuck = {r["transaction_id"] for r in repair.stuck_refund_from_log(spark, sf001).collect()}
    assert found == routed and found and not found & stuck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coverage_matches_counting_the_exported_rows(spark, folder):
    path = os.path.join(data_root(), folder)
    rows = {
        "plain": exports.ingest_json_exports(spark, path).where("kind = 'plain'"),
        "splash": exports.splash_repair_run(spark, path),
        "stuck": exports.stuck_refund_run(spark, path),
    }
    counts = {flow: Counter(r["transaction_id"] for r in df.select("transaction_id").collect()) for flow, df in rows.items()}
    amounts = {r["transaction_id"]: r["debit_amount"] for r in _open_debits(spark, path)}
    expected = []
    for r in repair.routing_report(spark, path).collect():
        n = {flow: counts[flow][r["transaction_id"]] for flow in counts}
        total = sum(n.values())
        coverage = "missing" if not total else "repeated" if total > 1 else "covered" if n.get(r["route"]) else "other_flow"
        expected.append((r["transaction_id"], r["hand_id"], r["route"], amounts[r["transaction_id"]], *n.values(), coverage))
    assert_same_rows(spark_rows(exports.export_coverage(spark, path)), expected)


def _open_debits(spark, path):
    from ledgermend.plans import detection

    return detection.open_debits(spark, path).collect()


def test_unconfirmed_requests_are_settled_by_the_ledgers(spark, tmp_out):
    def silent(request):
        raise TimeoutError("no answer")

    def answers(request):
        return {"response": True}

    ids = ["paid", "part", "unpaid"]  # made-up requests
    requests = spark.createDataFrame([("plain", i, "CREDIT", json.dumps({"id": i})) for i in ids],
                                     "flow string, transaction_id string, transaction_type string, request string")
    booked = spark.createDataFrame([("paid", "CREDIT", True), ("part", "CREDIT", False), ("other", "CREDIT", True)],
                                   "transaction_id string, transaction_type string, complete boolean")

    def settle(**wait):
        found = delivery.resolve_unconfirmed(spark, tmp_out, booked, **wait).collect()
        return {r["transaction_id"]: r["resolution"] for r in found}

    def deliver(transport):
        found = delivery.deliver(requests, transport, tmp_out).collect()
        return {r["transaction_id"]: r["status"] for r in found}

    assert settle() == {}
    assert set(deliver(silent).values()) == {"unconfirmed"}
    assert settle() == {"paid": "confirmed", "part": "waiting", "unpaid": "waiting"}
    assert settle(wait=dt.timedelta(0)) == {"part": "partly_paid", "unpaid": "released"}
    assert deliver(silent) == {"part": "unconfirmed", "unpaid": "unconfirmed"}
    assert settle(wait=dt.timedelta(0)) == {"part": "partly_paid", "unpaid": "released"}
    assert deliver(answers) == {"part": "unconfirmed", "unpaid": "delivered"}
    assert settle(wait=dt.timedelta(0)) == {"part": "partly_paid"}
    status = {r["status"]: r["requests"] for r in delivery.delivery_status(requests, tmp_out).collect()}
    assert status == {"delivered": 2, "unconfirmed": 1}
