"""Delivery: every row gets an outcome, failures do not stop the run, and a rerun pays nothing twice."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import functions as F

from ledgermend.plans import cycle, delivery, exports, repair

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyWallet:
    """Made-up wallet for the test: raises on one id, refuses another, accepts the rest."""

    def __init__(self, fail_id, refuse_id):
        self.fail_id, self.refuse_id = fail_id, refuse_id

    def __call__(self, request):
        if request["transactionID"] == self.fail_id:
            raise ConnectionRefusedError("wallet unreachable")
        return {"response": request["transactionID"] != self.refuse_id, "idempotent": False}


def test_credit_delivery_records_every_outcome_and_resumes(spark, sf001, tmp_out):
    requests = delivery.credit_requests({"plain": repair.plain_repair_run(spark, sf001)})
    ids = sorted(r["transaction_id"] for r in requests.where("excluded IS NULL").collect())
    assert len(ids) == len(set(ids)) >= 3
    wallet = FlakyWallet(ids[0], ids[1])
    ack = f"{tmp_out}/acks"
    first = {r["transaction_id"]: r["status"] for r in delivery.deliver(requests, wallet, ack).where("status <> 'excluded'").collect()}
    assert len(first) == len(ids)
    assert first[ids[0]] == "failed" and first[ids[1]] == "refused"
    assert all(first[i] == "delivered" for i in ids[2:])
    second = {r["transaction_id"]: r["status"] for r in delivery.deliver(requests, wallet, ack).where("status <> 'excluded'").collect()}
    assert second == {ids[0]: "failed"}


def test_dry_run_is_default(spark, sf001):
    out = delivery.credit_delivery_run(spark, sf001)
    assert out.count() > 0
    assert {r["status"] for r in out.select("status").distinct().collect()} == {"dry_run", "excluded"}
    closed = spark.read.parquet(f"{sf001}/txn_log.parquet").where("transaction_type_id IN (175, 213)")
    sent = out.where("status = 'dry_run'")
    assert sent.join(closed, "transaction_id", "left_semi").isEmpty()
    plans = delivery.written_credit_plans(spark, sf001)
    assert out.count() == sum(plan.count() for plan in plans.values())


def test_partner_delivery_records_user_results(spark, sf001, tmp_out):
    def wallet(batch):
        credits = batch.get("splashShareableCreditPayload") or []
        return {
            "transaction_successful": True,
            "splashUserResponse": [{"userId": c["userId"], "response": True, "idempotent": False} for c in credits],
        }

    plan = exports.partner_replay_run(spark, sf001, keep_payload=True)
    requests = plan.select(
        F.lit("partner").alias("flow"), "transaction_id",
        F.col("splash_transaction_type").alias("transaction_type"), F.col("payload").alias("request"),
    )
    out = delivery.deliver(requests, wallet, f"{tmp_out}/partner_acks", "transaction_successful")
    assert out.count() == requests.count()
    assert out.where("status = 'delivered'").count() == delivery.sendable(requests).where("excluded IS NULL").count() > 0
    again = delivery.deliver(requests, wallet, f"{tmp_out}/partner_acks", "transaction_successful")
    assert again.where("status <> 'excluded'").isEmpty()


def test_entry_run_reports_four_flows(spark, sf001):
    lines = {r["flow"]: r for r in cycle.repair_entry_run(spark, sf001).collect()}
    assert set(lines) == {"plain", "splash", "stuck", "partner"}
    plain = repair.plain_totals(spark, sf001).collect()[0]
    assert lines["plain"]["requests"] == plain["requests"]
    assert lines["plain"]["credit_total"] == plain["credit_total"]
    splash = exports.splash_totals(spark, sf001).collect()[0]
    assert lines["splash"]["requests"] == splash["requests"]
    assert lines["splash"]["credit_total"] == splash["credit_total"]
    again = {r["flow"]: r for r in cycle.repair_entry_run(spark, sf001).collect()}
    assert again == lines


def test_delivery_status_counts_every_planned_request(spark, sf001, tmp_out):
    requests = delivery.credit_requests({"plain": repair.plain_repair_run(spark, sf001)})
    ids = sorted(r["transaction_id"] for r in requests.where("excluded IS NULL").collect())
    ack = f"{tmp_out}/acks"
    before = {r["status"]: r["requests"] for r in delivery.delivery_status(requests, ack).collect()}
    excluded = {"excluded": before["excluded"]} if "excluded" in before else {}
    assert before == excluded | {"pending": len(ids)}
    delivery.deliver(requests, FlakyWallet(ids[0], ids[1]), ack)
    after = {r["status"]: r["requests"] for r in delivery.delivery_status(requests, ack).collect()}
    assert after == excluded | {"failed": 1, "refused": 1, "delivered": len(ids) - 2}


def test_rows_that_must_not_be_sent_are_excluded_with_a_reason(spark):
    # Made-up requests, one or two per reason.
    rows = [
        ("plain", 2, "1", "{}", True), ("plain", 2, "1", "{}", True), ("stuck", 0, "2", "{}", True), ("plain", 2, "2", "{}", True),
        ("plain", 2, "3", "{}", True), ("plain", 2, "3", "{1}", True), ("plain", 2, None, "{}", True), ("plain", 2, None, "{}", True),
        ("plain", 2, "4", "{}", False), ("plain", 2, "5", "{}", True),
    ]
    requests = spark.createDataFrame(rows, "flow string, rank int, transaction_id string, request string, payable boolean")
    applied = spark.createDataFrame([("5", "C")], "transaction_id string, transaction_type string")
    found = delivery.sendable(requests.selectExpr("*", "'C' AS transaction_type"), applied)
    assert sorted((str(r["transaction_id"]), r["flow"], str(r["excluded"])) for r in found.collect()) == [
        ("1", "plain", "None"), ("1", "plain", "repeat"), ("2", "plain", "other_flow"), ("2", "stuck", "None"),
        ("3", "plain", "conflict"), ("3", "plain", "conflict"), ("4", "plain", "missing_amount"),
        ("5", "plain", "already_applied"), ("None", "plain", "missing_id"), ("None", "plain", "missing_id"),
    ]


def test_a_stopped_run_resumes_without_sending_twice(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(delivery, "GROUP_ROWS", 10)
    requests = spark.range(40).selectExpr(
        "'plain' AS flow", "cast(id AS string) AS transaction_id", "'C' AS transaction_type",
        """concat('{"transactionID": "', id, '"}') AS request""")
    record, calls = delivery._record, []

    def stop_early(rows, path):
        calls.append(path)
        if path.endswith("outcomes") and len(calls) > 4:
            raise KeyboardInterrupt
        record(rows, path)

    monkeypatch.setattr(delivery, "_record", stop_early)
    wallet = FlakyWallet(None, None)
    try:
        delivery.deliver(requests, wallet, tmp_out)
    except KeyboardInterrupt:
        pass
    monkeypatch.setattr(delivery, "_record", record)
    before = {r["transaction_id"] for r in spark.read.parquet(f"{tmp_out}/outcomes").collect()}
    intended = {r["transaction_id"] for r in spark.read.parquet(f"{tmp_out}/intents").collect()}
    assert 0 < len(before) < len(intended) < 40
    after = {r["transaction_id"]: r["status"] for r in delivery.deliver(requests, wallet, tmp_out).collect()}
    assert {i for i, s in after.items() if s == "unconfirmed"} == intended - before
    assert {i for i, s in after.items() if s == "delivered"} == {str(i) for i in range(40)} - intended


def test_the_wallet_gets_its_own_request_format(spark, sf001):
    for flow, plan in delivery.written_credit_plans(spark, sf001).items():
        row = plan.where("transaction_id IS NOT NULL AND credit_total IS NOT NULL").first()
        body = json.loads(delivery.credit_requests({flow: plan}).where(F.col("transaction_id") == row["transaction_id"]).first()["request"])
        assert len(body) == 15 and body["transactionType"] == "EVCHOP_CREDIT" and body["status"] == "EVCHOP_CREDIT_SUCCESS"
        assert body["handID"] == row["hand_id"] and body["tableID"] == row["table_id"]
        assert body["evChopDebitAmount"]["potAfterRake"] == float(row["pot_after_rake"])
        assert set(body["evChopCreditAmount"]) == {"evChopFees", "remainingPotAfterRake", "remainingSplashDropAmount"}
        assert json.loads(body["evChopCreditMetaData"]) == {"message": "EvChop credit trxn fix"}


def test_an_error_that_may_hide_a_payment_is_never_sent_again(spark, tmp_out):
    def wallet(request):
        """Made-up wallet: one request times out, one never leaves."""
        if request["transactionID"] == "1":
            raise TimeoutError("no reply")
        if request["transactionID"] == "2":
            raise delivery.NotSent("no route")
        return {"response": True}

    requests = spark.range(4).selectExpr(
        "'plain' AS flow", "cast(id AS string) AS transaction_id", "'C' AS transaction_type",
        """concat('{"transactionID": "', id, '"}') AS request""")
    first = {r["transaction_id"]: r["status"] for r in delivery.deliver(requests, wallet, tmp_out).collect()}
    assert first == {"0": "delivered", "1": "unconfirmed", "2": "failed", "3": "delivered"}
    again = {r["transaction_id"]: r["status"] for r in delivery.deliver(requests, lambda r: {"response": True}, tmp_out).collect()}
    assert again == {"1": "unconfirmed", "2": "delivered"}


# Delivers 60 made-up requests with a wallet that logs each call and kills its own worker at the first call for id 7.
LOST_WORKER = """
import json, os, signal, sys
from pyspark.sql import SparkSession
from ledgermend.plans import delivery

folder = sys.argv[1]
spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", folder).getOrCreate())

def wallet(request):
    name = request["transactionID"]
    with open(f"{folder}/calls", "a") as file:
        file.write(name + "\\n")
    if name == "7":
        os.kill(os.getpid(), signal.SIGKILL)
    return {"response": True}

requests = spark.range(60).selectExpr("'plain' AS flow", "cast(id AS string) AS transaction_id", "'C' AS transaction_type",
    \"\"\"concat('{"transactionID": "', id, '"}') AS request\"\"\")
for run in (1, 2):
    found = delivery.deliver(requests, wallet, f"{folder}/acks").collect()
    with open(f"{folder}/run{run}", "w") as file:
        json.dump({r["transaction_id"]: r["status"] for r in found}, file)
"""


def test_a_lost_worker_sends_nothing_twice(tmp_out):
    root = str(Path(__file__).parent.parent)
    subprocess.run([sys.executable, "-c", LOST_WORKER, tmp_out], check=True, timeout=240, capture_output=True,
                   env=os.environ | {"PYTHONPATH": root})
    calls = Counter(Path(tmp_out, "calls").read_text().split())
    first, second = (json.loads(Path(tmp_out, f"run{run}").read_text()) for run in (1, 2))
    assert max(calls.values()) == 1
    assert len(first) == 60 and first["7"] == "unconfirmed"
    assert all(calls[i] == 1 for i, status in first.items() if status == "delivered")
    assert second == {i: "unconfirmed" for i, status in first.items() if status == "unconfirmed"}
