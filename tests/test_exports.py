"""Export-file jobs against a brute-force reading of the same files with Python's csv and json modules."""

from __future__ import annotations

import csv
import json
import os
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgermend.plans import exports as E
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root

FOLDERS = ["sf0.01", "sf0.1", "odd"]


def files(folder, kind):
    t = pq.read_table(os.path.join(data_root(), folder, "export_files.parquet")).to_pylist()
    return [f for f in t if f["kind"] == kind]


def money(text):
    if text is None:
        return None
    if isinstance(text, (int, float)):
        text = repr(text)
    t = str(text).strip()
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t):
        return None
    try:
        return Decimal(t).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None


def sheet_rows(folder):
    out = []
    for f in files(folder, "splash_sheet"):
        body = f["body"].lstrip("﻿")
        lines = re.split(r"\r?\n", body)
        header = [re.sub(r"^#\s*", "", h.strip()).lower() for h in next(csv.reader([lines[0]]))]
        for i, line in enumerate(lines[1:], start=2):
            cells = [c.strip() for c in next(csv.reader([line]))] if line else []
            if not any(cells):
                continue
            row = {h: (cells[j] if j < len(cells) else "") for j, h in enumerate(header) if h}
            out.append((f["file_id"], i, row))
    return out


def splash_expected(folder):
    used = ["debit_pot_after_rake", "splash_drop_amount", "evchopfees", "remaining_pot_after_rake",
            "remainingsplashdropamount"]
    accepted, rejected = [], 0
    for fid, line, r in sheet_rows(folder):
        vals = {}
        bad = False
        for k in used:
            v = r.get(k, "")
            vals[k] = Decimal("0.00") if v == "" else money(v)
            bad |= vals[k] is None
        if bad:
            rejected += 1
            continue
        accepted.append((fid, line, r["hand_id"] + r["table_id"], vals))
    return accepted, rejected


@pytest.mark.parametrize("folder", FOLDERS)
def test_splash_repair_run(spark, folder):
    got = E.splash_repair_run(spark, os.path.join(data_root(), folder)).select(
        "file_id", "line_no", "transaction_id", "pot_after_rake", "splash_drop_amount", "evchop_fees",
        "remaining_pot_after_rake", "remaining_splash_drop_amount", "credit_total",
    )
    accepted, _ = splash_expected(folder)
    expected = [
        (fid, line, tid, v["debit_pot_after_rake"], v["splash_drop_amount"], v["evchopfees"],
         v["remaining_pot_after_rake"], v["remainingsplashdropamount"],
         v["evchopfees"] + v["remaining_pot_after_rake"] + v["remainingsplashdropamount"])
        for fid, line, tid, v in accepted
    ]
    assert_same_rows(spark_rows(got), expected, label=f"splash@{folder}")


@pytest.mark.parametrize("folder", FOLDERS)
def test_splash_totals(spark, folder):
    accepted, rejected = splash_expected(folder)
    total = sum((v["evchopfees"] + v["remaining_pot_after_rake"] + v["remainingsplashdropamount"]
                 for *_, v in accepted), Decimal("0.00"))
    got = E.splash_totals(spark, os.path.join(data_root(), folder)).collect()
    assert_same_rows([tuple(got[0])], [(len(accepted), total, rejected)])


def stuck_expected(folder):
    accepted, rejected = [], 0
    for f in files(folder, "stuck"):
        for i, el in enumerate(json.loads(f["body"])):
            amounts = []
            for k in ("potAfterRake", "splashDropAmount"):
                v = el.get(k)
                amounts.append(Decimal("0.00") if v is None or str(v).strip() == "" else money(v))
            if any(a is None for a in amounts):
                rejected += 1
                continue
            accepted.append((f["file_id"], i, el["TRANSACTION_ID"], amounts[0], amounts[1], amounts[0] + amounts[1]))
    return accepted, rejected


@pytest.mark.parametrize("folder", FOLDERS)
def test_stuck_refund_run(spark, folder):
    got = E.stuck_refund_run(spark, os.path.join(data_root(), folder)).select(
        "file_id", "row_index", "transaction_id", "pot_after_rake", "splash_drop_amount", "credit_total"
    )
    accepted, rejected = stuck_expected(folder)
    assert_same_rows(spark_rows(got), accepted, label=f"stuck@{folder}")
    totals = E.stuck_totals(spark, os.path.join(data_root(), folder)).collect()[0]
    assert (totals["requests"], totals["rejected"]) == (len(accepted), rejected)
    assert totals["credit_total"] == sum((a[-1] for a in accepted), Decimal("0.00"))


def partner_expected(folder):
    batches, credits = [], []
    for f in files(folder, "partner"):
        for i, el in enumerate(json.loads(f["body"])):
            p = el["PAYLOAD"]
            batch = json.loads(p) if isinstance(p, str) else p
            items = batch.get("splashShareableCreditPayload") or []
            amount = sum((money(c.get("amount")) or Decimal("0.00") for c in items), Decimal("0.00"))
            batches.append((f["file_id"], i, el["TRANSACTION_ID"], int(batch["handId"]), len(items), amount))
            for j, c in enumerate(items):
                credits.append((f["file_id"], i, j, el["TRANSACTION_ID"], int(c["userId"]), money(c.get("amount"))))
    return batches, credits


@pytest.mark.parametrize("folder", FOLDERS)
def test_partner_flow(spark, folder):
    path = os.path.join(data_root(), folder)
    batches, credits = partner_expected(folder)
    got = E.partner_replay_run(spark, path).select(
        "file_id", "row_index", "transaction_id", "hand_id", "credit_count", "credit_amount"
    )
    assert_same_rows(spark_rows(got), batches, label="batches")
    flat = E.flatten_partner_credits(spark, path).select(
        "file_id", "row_index", "credit_index", "transaction_id", "user_id", "amount"
    )
    assert_same_rows(spark_rows(flat), credits, label="credits")
    totals = E.partner_totals(spark, path).collect()[0]
    assert (totals["batches"], totals["credits"]) == (len(batches), len(credits))
    assert totals["credit_amount"] == sum((c[-1] or 0 for c in credits), Decimal("0.00"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_json_exports_round_trip(spark, folder):
    path = os.path.join(data_root(), folder)
    got = E.ingest_json_exports(spark, path).select("file_id", "row_index", "kind", "evchop_id", "transaction_amount")
    expected = []
    for kind in ("plain", "stuck"):
        for f in files(folder, kind):
            for i, el in enumerate(json.loads(f["body"])):
                expected.append((f["file_id"], i, kind, int(el["EVCHOP_ID"]), money(el["TRANSACTION_AMOUNT"])))
    assert_same_rows(spark_rows(got), expected, label="json")


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_splash_sheets_by_header(spark, folder):
    path = os.path.join(data_root(), folder)
    got = E.ingest_splash_sheets(spark, path).select("file_id", "line_no", "layout", "transaction_id", "ev_profitloss")
    expected = []
    for fid, line, r in sheet_rows(folder):
        amounts = ["big_blind", "transaction_amount", "debit_pot_after_rake", "splash_drop_amount", "evchopfees",
                   "ev_profitloss", "remaining_pot_after_rake", "remainingsplashdropamount", "splash_drop"]
        if any(r.get(a, "") != "" and money(r[a]) is None for a in amounts):
            continue
        layout = "C" if "splash_drop" in r else "B" if "splash total fees" in r else "A"
        pl = money(r["ev_profitloss"]) if r.get("ev_profitloss") else None
        expected.append((fid, line, layout, r["hand_id"] + r["table_id"], pl))
    assert_same_rows(spark_rows(got), expected, label="sheets")


def test_missing_amount_column_fails(spark, tmp_out):
    # Made-up sheet for the test: layout A without the fee column.
    from pyspark.sql import Row

    body = "HAND_ID,TABLE_ID,debit_pot_after_rake,splash_drop_amount,remaining_pot_after_rake,remainingSplashDropAmount\n1,2,3,4,5,6\n"
    df = spark.createDataFrame([Row(file_id=1, file_name="x.csv", kind="splash_sheet", exported_at=None, body=body)],
                               "file_id bigint, file_name string, kind string, exported_at timestamp_ntz, body string")
    df.write.mode("overwrite").parquet(os.path.join(tmp_out, "export_files.parquet"))
    with pytest.raises(Exception, match="evchopfees"):
        E.splash_repair_run(spark, tmp_out).collect()


LATEST = """log AS (SELECT * FROM txn_log
               QUALIFY row_number() OVER (PARTITION BY evchop_id ORDER BY last_updated_date DESC) = 1)"""


def exported_rows(folder):
    out = []
    for kind in ("plain", "stuck"):
        for f in files(folder, kind):
            for i, el in enumerate(json.loads(f["body"])):
                out.append((f["file_id"], i, kind, el))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exported_repairs_closed(spark, folder):
    from tests.conftest import duck

    path = os.path.join(data_root(), folder)
    closed = dict(duck(path).execute(
        f"WITH {LATEST} SELECT transaction_id, count(*) FROM log WHERE transaction_type_id IN (175, 213) "
        "AND transaction_id IS NOT NULL GROUP BY 1").fetchall())
    expected = [(fid, i, kind, el["TRANSACTION_ID"], closed[el["TRANSACTION_ID"]])
                for fid, i, kind, el in exported_rows(folder) if el["TRANSACTION_ID"] in closed]
    got = E.exported_repairs_closed(spark, path).select("file_id", "row_index", "kind", "transaction_id", "closers")
    assert_same_rows(spark_rows(got), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_log_consistency(spark, folder):
    from tests.conftest import duck

    path = os.path.join(data_root(), folder)
    debits = {r[0]: r[1:] for r in duck(path).execute(
        f"WITH {LATEST} SELECT transaction_id, arg_min(hand_id, evchop_id), arg_min(table_id, evchop_id), "
        "arg_min(transaction_type_id, evchop_id), arg_min(is_processed, evchop_id), arg_min(transaction_amount, evchop_id) "
        "FROM log WHERE transaction_type_id = 176 AND transaction_id IS NOT NULL GROUP BY 1").fetchall()}
    fields = ("hand_id", "table_id", "transaction_type_id", "is_processed", "transaction_amount")
    keys = ("HAND_ID", "TABLE_ID", "TRANSACTION_TYPE_ID", "IS_PROCESSED", "TRANSACTION_AMOUNT")
    expected = []
    for fid, i, kind, el in exported_rows(folder):
        tid = el["TRANSACTION_ID"]
        if tid not in debits:
            expected.append((fid, i, kind, "transaction_id"))
            continue
        for field, key, log_value in zip(fields, keys, debits[tid]):
            ev = money(el[key]) if field == "transaction_amount" else el[key]
            if (ev is None) != (log_value is None) or (ev is not None and Decimal(str(ev)) != Decimal(str(log_value))):
                expected.append((fid, i, kind, field))
    got = E.export_log_consistency(spark, path).select("file_id", "row_index", "kind", "field")
    assert_same_rows(spark_rows(got), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_splash_sheet_marker_check(spark, folder):
    from tests.conftest import duck

    path = os.path.join(data_root(), folder)
    markers = dict(duck(path).execute(
        "SELECT transaction_id, sum(transaction_amount) FROM (SELECT DISTINCT * FROM txn_history) "
        "WHERE transaction_type_id = 208 GROUP BY 1").fetchall())
    amounts = ["big_blind", "transaction_amount", "debit_pot_after_rake", "splash_drop_amount", "evchopfees",
               "ev_profitloss", "remaining_pot_after_rake", "remainingsplashdropamount", "splash_drop"]
    expected = []
    for fid, line, r in sheet_rows(folder):
        if any(r.get(a, "") != "" and money(r[a]) is None for a in amounts):
            continue
        tid = r["hand_id"] + r["table_id"]
        stated = money(r["splash_drop_amount"]) if r.get("splash_drop_amount") else None
        if tid not in markers:
            expected.append((fid, line, "no_marker"))
        elif stated != markers[tid]:
            expected.append((fid, line, "amount_mismatch"))
    got = E.splash_sheet_marker_check(spark, path).select("file_id", "line_no", "issue")
    assert_same_rows(spark_rows(got), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_partner_pool_reconciliation(spark, folder):
    from tests.conftest import duck

    path = os.path.join(data_root(), folder)
    pool = dict(duck(path).execute(
        "SELECT transaction_id, sum(amount) FROM pool_ledger WHERE type = 'SPLASH_DEBIT' GROUP BY 1").fetchall())
    batches: dict[str, set] = {}
    amount: dict[str, Decimal] = {}
    for f in sorted(files(folder, "partner"), key=lambda f: f["file_id"]):
        for el in json.loads(f["body"]):
            p = el["PAYLOAD"]
            batch = json.loads(p) if isinstance(p, str) else p
            key = json.dumps(batch, sort_keys=True)
            batches.setdefault(el["TRANSACTION_ID"], set()).add(key)
            items = batch.get("splashShareableCreditPayload") or []
            amount.setdefault(el["TRANSACTION_ID"], sum((money(c.get("amount")) or 0 for c in items), Decimal("0.00")))
    expected = []
    for tid, variants in batches.items():
        if len(variants) > 1:
            expected.append((tid, "conflicting_batches"))
        elif tid not in pool:
            expected.append((tid, "missing_in_pool"))
        elif amount[tid] != pool[tid]:
            expected.append((tid, "amount_mismatch"))
    got = E.partner_pool_reconciliation(spark, path).select("transaction_id", "issue")
    assert_same_rows(spark_rows(got), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_remaining_splash_mismatch(spark, folder):
    path = os.path.join(data_root(), folder)
    amounts = ["big_blind", "transaction_amount", "debit_pot_after_rake", "splash_drop_amount", "evchopfees",
               "ev_profitloss", "remaining_pot_after_rake", "remainingsplashdropamount", "splash_drop"]
    expected = []
    for fid, line, r in sheet_rows(folder):
        if "splash_drop" not in r or any(r.get(a, "") != "" and money(r[a]) is None for a in amounts):
            continue
        if not r.get("splash_drop_amount") or not r.get("remainingsplashdropamount"):
            continue
        computed = money(r["splash_drop_amount"]) - (money(r["splash_drop"]) if r["splash_drop"] else Decimal("0"))
        if money(r["remainingsplashdropamount"]) != computed:
            expected.append((fid, line, computed))
    got = E.remaining_splash_mismatch(spark, path).select("file_id", "line_no", "computed")
    assert_same_rows(spark_rows(got), expected)


def test_one_long_export_is_typed_by_several_tasks(spark):
    # A made-up export of 100,000 elements in a single file.
    elements = [{"EVCHOP_ID": i, "TRANSACTION_ID": str(i), "TRANSACTION_AMOUNT": 1.25, "potAfterRake": "2.50"} for i in range(100_000)]
    one_file = spark.createDataFrame([(1, "stuck", json.dumps(elements))], "file_id long, kind string, body string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        typed = E.exports.typed_log_exports(one_file).select("row_index", "evchop_id", "pot_after_rake", F.spark_partition_id().alias("task"))
        parts = typed.groupBy("task").agg(F.count("*").alias("n"), F.sum("evchop_id").alias("ids"), F.sum("pot_after_rake").alias("pot"),
                                          F.count_if(F.col("row_index") != F.col("evchop_id")).alias("moved")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(parts) > 4 and max(p["n"] for p in parts) < 50_000
    assert sum(p["n"] for p in parts) == 100_000 and sum(p["ids"] for p in parts) == sum(range(100_000))
    assert sum(p["pot"] for p in parts) == 250_000 and not any(p["moved"] for p in parts)
