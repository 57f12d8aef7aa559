"""Hand-built edge cases of the repair rules on tiny made-up ledgers.

Every ledger here is invented for the test: one processed debit of 100.00 with a zero-splash
marker, two participants, profit/loss -30.00 and fee 0.90, then one change per case.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgermend import schemas
from ledgermend.functions.time import parse_ntz
from ledgermend.plans import detection, exports, repair

START = dt.datetime(2025, 5, 22, 6, 0, 0)
END = dt.datetime(2025, 5, 27, 20, 0, 0)
MID = dt.datetime(2025, 5, 24, 12, 0, 0)
HAND, TABLE = 10000010001, 1000001
TID = f"{HAND}{TABLE}"


def log_row(evchop_id, type_id=176, processed=1, tid=TID, at=MID, amount="100.00", status=294, game="TEXAS_HOLDEM"):
    return (evchop_id, game, "RING", Decimal("1.00"), HAND, TABLE, 2, Decimal(amount), tid, type_id, status,
            processed, "{}", "{}", at, at)


def base_tables(**over):
    t = {
        "txn_log": [log_row(1)],
        "txn_history": [(1, "TEXAS_HOLDEM", "RING", Decimal("1.00"), HAND, TABLE, 2, Decimal("0.00"), TID, 208, 329, MID, MID)],
        "hand_results": [(HAND, Decimal("-30.00"), Decimal("0.90"), MID)],
        "hand_users": [(HAND, TABLE, 501, Decimal("0.45"), MID), (HAND, TABLE, 502, Decimal("0.45"), MID)],
        "pool_ledger": [],
        "wallet_entries": [],
        "export_files": [],
        "enum_codes": [("MiniGameType", 1, "TEXAS_HOLDEM"), ("GameType", 6, "RING")],
    }
    t.update(over)
    return t


def ledger(spark, tables):
    folder = tempfile.mkdtemp(prefix="ledgermend-case-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def plan(spark, **over):
    return repair.plain_repair_run(spark, ledger(spark, base_tables(**over))).collect()


def test_base_case(spark):
    rows = plan(spark)
    assert len(rows) == 1
    r = rows[0]
    assert (r["remaining_pot_after_rake"], r["no_of_user"], r["credit_total"]) == (Decimal("70.00"), 2, Decimal("70.90"))


def test_a_request_without_update_time_is_kept(spark):
    undated = [(*log_row(1)[:-1], None)]
    folder = ledger(spark, base_tables(txn_log=undated))
    assert [(r["evchop_id"], r["payload"]) for r in detection.plain_candidates(spark, folder).collect()] == [(1, "{}")]
    assert repair.reconciliation_request_run(spark, folder).count() == 1
    no_result = ledger(spark, base_tables(txn_log=undated, hand_results=[]))
    assert [r["evchop_id"] for r in repair.stuck_candidates(spark, no_result).collect()] == [1]


@pytest.mark.parametrize("closer", [(175, 1), (213, 1), (175, 0), (213, None)])
def test_any_closer_in_window_closes(spark, closer):
    assert plan(spark, txn_log=[log_row(1), log_row(2, type_id=closer[0], processed=closer[1], status=297)]) == []


@pytest.mark.parametrize("flag", [0, None])
def test_unprocessed_debit_is_not_owed(spark, flag):
    assert plan(spark, txn_log=[log_row(1, processed=flag)]) == []


@pytest.mark.parametrize("at", [START, END])
def test_window_edges_are_kept(spark, at):
    hist = [(1, "TEXAS_HOLDEM", "RING", Decimal("1.00"), HAND, TABLE, 2, Decimal("0.00"), TID, 208, 329, at, at)]
    assert len(plan(spark, txn_log=[log_row(1, at=at)], txn_history=hist)) == 1


def test_empty_ledger_gives_zero_totals(spark):
    folder = ledger(spark, base_tables(txn_log=[], txn_history=[], hand_results=[], hand_users=[]))
    totals = repair.plain_totals(spark, folder).collect()[0]
    assert (totals["requests"], totals["credit_total"], totals["skipped"]) == (0, Decimal("0.00"), 0)


def test_null_closer_id_is_ignored_but_empties_null_aware(spark):
    folder = ledger(spark, base_tables(txn_log=[log_row(1), log_row(2, type_id=175, tid=None, status=297)]))
    assert detection.open_debits(spark, folder).count() == 1
    assert detection.open_debits_null_aware(spark, folder).count() == 0
    assert len(repair.plain_repair_run(spark, folder).collect()) == 1


def test_retry_gives_two_candidates_and_one_pending_request(spark):
    folder = ledger(spark, base_tables(txn_log=[log_row(1), log_row(2)]))
    assert repair.plain_repair_run(spark, folder).count() == 2
    pending = repair.pending_requests(spark, folder).collect()
    assert [(p["status"], p["requests"], p["credit_total"]) for p in pending] == [("pending", 2, Decimal("70.90"))]


def test_closer_after_window_stays_open_but_is_not_pending(spark):
    later = END + dt.timedelta(seconds=1)
    folder = ledger(spark, base_tables(txn_log=[log_row(1), log_row(2, type_id=175, at=later, status=297)]))
    assert repair.plain_repair_run(spark, folder).count() == 1
    assert repair.pending_requests(spark, folder).count() == 0
    assert repair.late_closers(spark, folder).count() == 1


def test_hand_started_exactly_at_window_start_is_dropped(spark):
    users = [(HAND, TABLE, 501, Decimal("0.45"), START), (HAND, TABLE, 502, Decimal("0.45"), START)]
    assert plan(spark, hand_results=[(HAND, Decimal("-30.00"), Decimal("0.90"), START)], hand_users=users) == []


@pytest.mark.parametrize("missing", ["txn_history", "hand_results", "hand_users"])
def test_missing_piece_drops_the_debit_and_is_reported(spark, missing):
    folder = ledger(spark, base_tables(**{missing: []}))
    assert repair.plain_repair_run(spark, folder).count() == 0
    routes = repair.routing_report(spark, folder).collect()
    assert len(routes) == 1 and routes[0]["route"] in ("unresolved", "stuck")


def test_request_counts_non_negative_fee_rows_not_seated_users(spark):
    users = [(HAND, TABLE, u, fee, MID) for u, fee in
             [(1, Decimal("0")), (2, Decimal("1")), (3, Decimal("-1")), (4, None)]]
    rows = plan(spark, hand_users=users, txn_log=[log_row(1)])
    assert rows[0]["no_of_user"] == 2


def sheet(header_extra, rows, layout_prefix=""):
    head = layout_prefix + ("EVCHOP_TRANSACTION_ID,GAME_TYPE,TOURNAMENT_TYPE,BIG_BLIND,HAND_ID,TABLE_ID,NO_OF_USERS,"
                            "TRANSACTION_AMOUNT,TRANSACTION_ID,TRANSACTION_TYPE_ID,TRANSACTION_STATUS_ID,CREATED_DATE,"
                            "LAST_UPDATED_DATE,") + header_extra
    return "﻿" + "\r\n".join([head] + rows) + "\r\n"


A_HEADER = ("debit_pot_after_rake,splash_drop_amount,evchopFees,ev_profitloss,remaining_pot_after_rake,"
            "remainingSplashDropAmount,no of users")


def splash_ledger(spark, bodies):
    files = [(i + 1, f"sheet{i}.csv", "splash_sheet", MID, b) for i, b in enumerate(bodies)]
    return ledger(spark, base_tables(export_files=files))


def test_sheet_amounts_blank_junk_and_exact_sums(spark):
    base = f"7,TEXAS_HOLDEM,RING,1,{HAND},{TABLE},2,5,1E+17,208,329,5/24/2025 12:00,5/24/2025 12:00,"
    body = sheet(A_HEADER, [
        base + "100.00,5.00,,-30,70.00,0.10,2",
        base + "100.00,5.00,abc,-30,70.00,0.20,2",
        base + "100.00,5.00,0.90,-30,99.00,0.20,2",
    ])
    folder = splash_ledger(spark, [body])
    rows = sorted(exports.splash_repair_run(spark, folder).collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in rows] == [2, 4]
    assert rows[0]["evchop_fees"] == Decimal("0.00")
    assert rows[0]["transaction_id"] == "100000100011000001"
    assert rows[1]["remaining_pot_after_rake"] == Decimal("99.00")
    totals = exports.splash_totals(spark, folder).collect()[0]
    assert totals["rejected"] == 1
    assert totals["credit_total"] == Decimal("70.10") + Decimal("100.10")


def test_missing_fee_column_fails_the_job(spark):
    body = sheet("debit_pot_after_rake,splash_drop_amount,remaining_pot_after_rake,remainingSplashDropAmount,no of users",
                 [f"7,TEXAS_HOLDEM,RING,1,{HAND},{TABLE},2,5,x,208,329,5/24/2025 12:00,5/24/2025 12:00,1,1,1,1,2"])
    with pytest.raises(Exception, match="evchopfees"):
        exports.splash_repair_run(spark, splash_ledger(spark, [body])).collect()


def test_three_layouts_give_identical_requests(spark):
    values = dict(pot="100.00", splash="5.00", fees="0.90", pl="-30.00", rem="70.00", rsplash="0.50", users="2")
    prefix = f"7,TEXAS_HOLDEM,RING,1,{HAND},{TABLE},2,5,1E+17,208,329,5/24/2025 12:00,5/24/2025 12:00,"
    a = sheet(A_HEADER, [prefix + "{pot},{splash},{fees},{pl},{rem},{rsplash},{users}".format(**values)])
    b = sheet(A_HEADER + ",splash total fees", [prefix + "{pot},{splash},{fees},{pl},{rem},{rsplash},{users},".format(**values)])
    c_header = (",evChopFees,debit_pot_after_rake,splash_drop_amount,ev_profitloss,remainingSplashDropAmount,"
                "no of users,splash_fees,remaining_pot_after_rake,splash_drop,,,")
    c = sheet(c_header, [prefix + ",{fees},{pot},{splash},{pl},{rsplash},{users},0.1,{rem},4.5,,,".format(**values),
                         ",,,,,,,,,,,,,,,,,,,,,,,,,", ",,,,,,,,,,,,,,,,,,,,,,,,,"], layout_prefix="# ")
    folder = splash_ledger(spark, [a, b, c])
    rows = exports.splash_repair_run(spark, folder).drop("file_id").collect()
    assert len(rows) == 3
    assert len({tuple(r) for r in rows}) == 1


def test_partner_payload_object_or_text_gives_same_credits(spark):
    # Made-up partner batch for the test.
    batch = ('{"handId": 5, "tableId": 6, "transactionId": "56", "gameType": "RING", "miniGameType": "OMAHA", '
             '"splashTransactionType": "SPLASH_SHAREABLE_CREDIT", "splashShareableCreditPayload": '
             '[{"userId": 1, "partnerId": 10001, "amount": 0.1, "internalReferenceNumber": "r1", '
             '"coinType": "CASH", "balanceType": "WIN"}, {"userId": 2, "partnerId": 10002, "amount": 0.2, '
             '"internalReferenceNumber": "r2", "coinType": "CASH", "balanceType": "WIN"}]}')
    import json

    as_object = json.dumps([{"TRANSACTION_ID": "56", "PAYLOAD": json.loads(batch)}])
    as_text = json.dumps([{"TRANSACTION_ID": "56", "PAYLOAD": batch}])
    files = [(1, "a.json", "partner", MID, as_object), (2, "b.json", "partner", MID, as_text)]
    folder = ledger(spark, base_tables(export_files=files))
    credits = exports.flatten_partner_credits(spark, folder).drop("file_id").collect()
    by_file = {}
    for c in credits:
        by_file.setdefault(c["row_index"], []).append(tuple(c))
    assert len(credits) == 4
    runs = exports.partner_replay_run(spark, folder).collect()
    assert {r["credit_amount"] for r in runs} == {Decimal("0.30")}


def test_unknown_enum_name_is_rejected_with_reason(spark):
    folder = ledger(spark, base_tables(txn_log=[log_row(1, game="texas holdem")]))
    checked = repair.request_validation_run(spark, folder).collect()
    assert len(checked) == 1
    assert not checked[0]["valid"]
    assert "unknown_mini_game_type" in checked[0]["reasons"]


def _sheet(*rows):
    """A made-up splash sheet of layout A with the given hand id, big blind, fee and remaining pot per row."""
    header = ("TRANSACTION_ID,HAND_ID,TABLE_ID,BIG_BLIND,debit_pot_after_rake,splash_drop_amount,evchopFees,"
              "ev_profitloss,remaining_pot_after_rake,remainingSplashDropAmount,no of users")
    return "\r\n".join([header, *(f"1E+5,{hand},7,{blind},10,1,{fee},0,{pot},1,2" for hand, blind, fee, pot in rows)])


def _stored_exports(spark, folder, rows):
    frame = spark.createDataFrame(rows, "file_id long, file_name string, kind string, body string")
    frame.selectExpr("file_id", "file_name", "kind", "timestamp_ntz'2025-06-01 00:00:00' AS exported_at", "body").write.parquet(
        f"{folder}/export_files.parquet")
    return folder


def test_each_credited_amount_is_judged_on_its_own(spark, tmp_out):
    sheet = _sheet((1, 2, 3, 4), (2, "n/a", "#VALUE!", 4), ("x9", 2, 3, 4), (3, "n/a", "", 4))
    stuck = '[{"TRANSACTION_ID": "17", "BIG_BLIND": "junk", "potAfterRake": "junk", "splashDropAmount": "1"}, ' \
            '{"TRANSACTION_ID": "27", "potAfterRake": "5", "splashDropAmount": ""}, 4]'
    source = _stored_exports(spark, f"{tmp_out}/in", [
        (1, "a", "splash_sheet", sheet), (2, "b", "stuck", stuck), (3, "c", "stuck", "[]")])
    planned = exports.splash_repair_run(spark, source).select("transaction_id", "credit_total").collect()
    assert sorted((r[0], float(r[1])) for r in planned) == [("17", 8.0), ("37", 5.0)]
    assert tuple(map(float, exports.splash_totals(spark, source).first())) == (2, 13.0, 2)
    assert [r["transaction_id"] for r in exports.stuck_refund_run(spark, source).collect()] == ["27"]
    assert tuple(map(float, exports.stuck_totals(spark, source).first())) == (1, 5.0, 1)


def test_dates_that_a_session_zone_skips_stay_as_written(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("2025-03-09 02:30:00", "no date")], "a string, b string").select(
            *[parse_ntz(F.col(c), "yyyy-MM-dd HH:mm:ss").cast("string") for c in "ab"]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2025-03-09 02:30:00", None)
