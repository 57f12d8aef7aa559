"""Statements and records of settlements against reference SQL, brute force and their own laws."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgermend.config import TimeWindow
from ledgermend.operators import outages, players, settlement, statements
from ledgermend.plans import detection, exports, repair
from ledgermend.plans import statements as jobs
from ledgermend.sources.by_transaction import store_by_transaction
from ledgermend.sources.tables import Ledger
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root, duck

CASES = [
    (jobs.repair_cycle_changes, statements.REPAIR_CYCLE_CHANGES_SQL),
    (jobs.held_money_statement, statements.HELD_MONEY_STATEMENT_SQL),
    (jobs.settlement_facts, settlement.SETTLEMENT_FACTS_SQL),
    (jobs.player_balance_at_debit, players.PLAYER_BALANCE_AT_DEBIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(spark_rows(job(spark, path)), duck(path).execute(sql).fetchall(), label=f"{job.__name__}@{folder}")


def test_changes_follow_the_log_as_it_was_known(spark):
    # Made-up requests: id, transaction, type, processed, created day, updated day. The cut-offs are days 3 and 6.
    rows = [
        (1, "kept", 176, 1, 1, 1), (2, "cleared", 176, 1, 1, 1), (3, "cleared", 175, 1, 4, 4),
        (4, "new", 176, 1, 5, 5), (5, "late", 176, 1, 2, 4), (6, "changed", 176, 0, 2, 2), (6, "changed", 176, 1, 2, 5),
        (7, "closed later", 176, 1, 2, 2), (8, "closed later", 213, 1, 7, 7), (9, "withdrawn", 176, 1, 1, 1),
        (9, "withdrawn", 176, 0, 1, 5), (10, "unknown yet", 176, 1, 5, 8),
    ]
    log = spark.createDataFrame(rows, "evchop_id long, transaction_id string, transaction_type_id int, is_processed int, c int, u int")
    day = "timestamp_ntz'2025-05-01 00:00:00' + make_dt_interval({})"
    log = log.selectExpr("*", "evchop_id AS hand_id", "cast(evchop_id AS decimal(18,2)) AS transaction_amount",
                         f"{day.format('c - 1')} AS created_date", f"{day.format('u - 1')} AS last_updated_date")
    found = statements.open_debit_changes(log, TimeWindow("2025-05-01 00:00:00", "2025-05-06 00:00:00"), "2025-05-03 00:00:00")
    assert {r["transaction_id"]: r["change"] for r in found.collect()} == {
        "kept": "kept", "cleared": "cleared", "new": "new", "late": "late", "changed": "late", "closed later": "kept",
        "withdrawn": "cleared"}


def test_settlement_joins_by_transaction_move_no_rows(spark, sf001):
    stored = store_by_transaction(spark, sf001, buckets=4)
    ledger = Ledger(spark, sf001)
    no_hands = settlement.settlement_facts(stored, ledger.hand_results.limit(0), ledger.hand_users.limit(0))
    plan = no_hands.select("transaction_id", "closer_amount", "marker_amount", "pool_debit", "wallet_amount",
                           "partner_amount")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(transaction_id" not in plan and "Bucketed: true" in plan


def test_outages_match_ordering_every_debit(spark, sf001):
    con = duck(sf001)
    stuck = repair.stuck_refund_from_log(spark, sf001).select("transaction_id", "credit_total")
    rows = repair.stuck_candidates(spark, sf001).select("transaction_id", "table_id", "hand_id", "created_date").join(
        stuck, "transaction_id").withColumnRenamed("credit_total", "refund").toPandas()
    con.register("stuck_rows", rows)
    con.execute("CREATE VIEW stuck AS SELECT * REPLACE (CAST(refund AS DECIMAL(18,2)) AS refund) FROM stuck_rows")
    found = spark_rows(jobs.stuck_table_outages(spark, sf001))
    assert_same_rows(found, con.execute(outages.TABLE_OUTAGES_SQL).fetchall())
    assert sum(r[3] for r in found) == len(rows)


def test_an_outage_ends_after_the_gap(spark):
    # Made-up debits: minutes after midnight per table; exactly three hours still join.
    minutes = {1: [10, 100, 280, 461], 2: [0], None: [5, 185, 366, 900]}
    rows = [(f"{t}-{m}", t, 1, m, 1) for t, found in minutes.items() for m in found]
    stuck = spark.createDataFrame(rows, "transaction_id string, table_id long, hand_id long, m int, r int").selectExpr(
        "transaction_id", "table_id", "hand_id", "cast(r AS decimal(18,2)) AS refund",
        "timestamp_ntz'2025-05-01 00:00:00' + make_dt_interval(0, 0, m) AS created_date")
    users = spark.createDataFrame([(1, 7), (1, 8), (1, 7)], "game_id long, user_id long")
    found = outages.table_outages(stuck, users).selectExpr(
        "table_id", "hour(started_at) * 60 + minute(started_at)", "hour(ended_at) * 60 + minute(ended_at)", "debits", "players")
    assert set(map(tuple, found.collect())) == {
        (1, 10, 280, 3, 2), (1, 461, 461, 1, 2), (2, 0, 0, 1, 2), (None, 5, 185, 2, 2), (None, 366, 366, 1, 2), (None, 900, 900, 1, 2)}


def test_a_busy_players_entries_are_spread_and_ties_do_not_count(spark):
    # Made-up entries: one player with one entry a minute over two days, asked at every seventh minute.
    moment = "timestamp_ntz'2025-05-01 00:00:00' + make_dt_interval(0, 0, cast(id AS int))"
    entries = spark.range(2880).selectExpr(
        "id AS entry_id", "1L AS user_id", "'CASH' AS coin_type", "'WIN' AS balance_type", "cast(1 AS decimal(18,2)) AS amount",
        f"{moment} AS created_date")
    asked = spark.range(0, 2880, 7).selectExpr("id", "1L AS user_id", f"{moment} AS debited_at")
    found = players.balance_before(asked, entries)
    assert all(r["id"] == r["win_amount"] == r["total_amount"] for r in found.collect())
    assert "hashpartitioning(user_id" in found._jdf.queryExecution().toString()


def test_only_the_busiest_players_time_lines_are_cut(spark):
    # Made-up entries and questions: entry or question id, player, minute. Entry 3 is stored twice, entry 5 has no time.
    moment = "timestamp_ntz'2025-05-01 00:00:00' + make_dt_interval(0, 0, minute)"
    entries = spark.createDataFrame(
        [(1, 1, 10), (2, 1, 70), (3, 1, 200), (3, 1, 200), (4, 2, 30), (5, 2, None), (6, 3, 500), (7, None, 1)],
        "entry_id long, user_id long, minute int").selectExpr(
        "entry_id", "user_id", "'CASH' AS coin_type", "if(entry_id = 2, 'WIN', 'OTHER') AS balance_type",
        "cast(entry_id AS decimal(18,2)) AS amount", f"{moment} AS created_date")
    asked = spark.createDataFrame(
        [(1, 1, 70), (2, 1, 71), (3, 1, 900), (3, 1, 900), (4, 2, 30), (5, 2, 31), (6, 3, 500), (7, 4, 9), (8, None, 9), (9, 1, None)],
        "id long, user_id long, minute int").selectExpr("id", "user_id", f"{moment} AS debited_at")
    minute = "timestampdiff(MINUTE, timestamp_ntz'2025-05-01 00:00:00', last_entry_at)"
    for busy in (0, 1, 1000):
        found = players.balance_before(asked, entries, busy_players=busy)
        assert sorted(map(tuple, found.selectExpr("id", "int(total_amount)", "int(win_amount)", minute).collect()), key=str) == [
            (1, 1, 0, 10), (2, 3, 2, 70), (3, 6, 2, 200), (3, 6, 2, 200), (4, 5, 0, None), (5, 9, 0, 30), (6, 0, 0, None), (7, 0, 0, None)]
    # The hourly sums, shuffled a second time, take in the busiest players only.
    assert "Join LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()


def test_rolling_players_are_within_the_error_for_any_range(spark, sf001):
    seats = defaultdict(set)
    for r in Ledger(spark, sf001).hand_users.select(F.to_date("started").alias("d"), "user_id").distinct().collect():
        seats[r["d"]].add(r["user_id"])

    def exact(first, last):
        return len(set().union(*[found for day, found in seats.items() if first <= day <= last]))

    def near(estimate, true):
        return abs(estimate - true) <= -(-true * 5 // 100)

    rolling = jobs.active_players_rolling(spark, sf001).collect()
    assert {r["day"] for r in rolling} == set(seats)
    for r in rolling:
        assert near(r["players_7d"], exact(r["day"] - dt.timedelta(6), r["day"]))
        assert near(r["players_30d"], exact(r["day"] - dt.timedelta(29), r["day"]))
    summaries = players.daily_players(Ledger(spark, sf001).hand_users)
    days = sorted(seats)
    for first, last in ((days[0], days[-1]), (days[2], days[5]), (days[3], days[3]), (dt.date(2000, 1, 1), dt.date(2000, 1, 2))):
        assert near(players.players_between(summaries, first, last).first()["players"], exact(first, last))


# --- partner requests --------------------------------------------------------------------------------


def plain_partner_requests(files, booked):
    """The decisions in plain Python."""
    copies, values = Counter(), {}
    for body in files:
        for element in json.loads(body):
            if not isinstance(element, dict):
                continue
            payload = element.get("PAYLOAD")
            if isinstance(payload, str):
                try:
                    payload = json.loads(payload)
                except ValueError:
                    pass
            key = (element.get("TRANSACTION_ID"), json.dumps(payload, sort_keys=True))
            copies[key] += 1
            values[key] = payload
    per_id = Counter(i for i, _ in copies)
    found = []
    for (i, text), n in copies.items():
        batch = values[i, text]
        credits = batch.get("splashShareableCreditPayload") or [] if isinstance(batch, dict) else []
        if i is None or not isinstance(batch, dict) or str(batch.get("transactionId")) != i:
            decision = "unusable"
        elif credits and all((i, int(c["userId"]), int(c["partnerId"])) in booked for c in credits):
            decision = "applied"
        else:
            decision = "conflict" if per_id[i] > 1 else "send"
        found.append((str(i), n, decision, text))
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_partner_requests_match_plain_decisions(spark, folder):
    path = os.path.join(data_root(), folder)
    rows = jobs.partner_request_run(spark, path).collect()
    files = [r["body"] for r in Ledger(spark, path).export_files.where("kind = 'partner'").collect()]
    booked = {(r["transaction_id"], r["user_id"], r["partner_id"]) for r in Ledger(spark, path).splash_wallet_entries.collect()}
    assert sorted((str(r["transaction_id"]), r["copies"], r["decision"], json.dumps(json.loads(r["payload"]), sort_keys=True))
                  for r in rows) == plain_partner_requests(files, booked)
    assert sum(r["copies"] for r in rows) == exports.partner_batches(spark, path).count()
    sent = [r["transaction_id"] for r in rows if r["decision"] == "send"]
    assert len(sent) == len(set(sent)) > 0


def test_changes_add_up_to_the_open_debits(spark, sf001):
    changes = Counter(r["change"] for r in jobs.repair_cycle_changes(spark, sf001).collect())
    assert changes["kept"] + changes["new"] + changes["late"] > 0 and changes["kept"] + changes["cleared"] > 0
    assert detection.open_debits(spark, sf001).count() > 0


# --- wallet requests and credits -----------------------------------------------------------------------


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wallet_requests_match_plain_decisions(spark, folder):
    path = os.path.join(data_root(), folder)
    found = jobs.wallet_request_run(spark, path).collect()
    plans = {"plain": repair.plain_repair_run(spark, path), "splash": exports.splash_repair_run(spark, path),
             "stuck": exports.stuck_refund_run(spark, path)}
    closed = {r["transaction_id"] for r in Ledger(spark, path).txn_log.where("transaction_type_id IN (175, 213)").collect()}
    names = ["transaction_id", "hand_id", "table_id", "pot_after_rake", "splash_drop_amount", "remaining_pot_after_rake",
             "remaining_splash_drop_amount", "evchop_fees", "big_blind", "mini_game_type", "tournament_type", "no_of_user"]
    bodies = defaultdict(list)
    for flow, plan in plans.items():
        for r in plan.collect():
            bodies[tuple(r[n] for n in names)].append(flow)
    per_id = Counter(body[0] for body in bodies)

    def decision(body):
        if None in body[:8]:
            return "incomplete"
        return "applied" if body[0] in closed else "conflict" if per_id[body[0]] > 1 else "send"

    expected = [(*body, sorted(set(flows)), len(flows), decision(body)) for body, flows in bodies.items()]
    got = [(r["transactionID"], r["handID"], r["tableID"], *r["evChopDebitAmount"], *r["evChopCreditAmount"], r["bigBlind"],
            r["miniGameType"], r["tournamentType"], r["noOfUser"], r["flows"], r["requests"], r["decision"]) for r in found]
    assert_same_rows(got, expected)
    assert len(found[0]) == 18 and sum(r["requests"] for r in found) == sum(plan.count() for plan in plans.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_partner_credits_match_plain_sums(spark, folder):
    path = os.path.join(data_root(), folder)
    batch, wallet, entries = defaultdict(int), defaultdict(int), {}
    credits = exports.flatten_partner_credits(spark, path).drop("file_id", "row_index", "credit_index").collect()
    for r in set(credits):
        batch[r["transaction_id"], r["user_id"], r["partner_id"]] += r["amount"] or 0
    for r in Ledger(spark, path).splash_wallet_entries.where("amount > 0").collect():
        entries[r["entry_id"]] = r
    number = Counter()
    for r in entries.values():
        wallet[r["transaction_id"], r["user_id"], r["partner_id"]] += r["amount"]
        number[r["transaction_id"], r["user_id"], r["partner_id"]] += 1
    expected = []
    for key in batch.keys() | wallet.keys():
        a, b = batch.get(key), wallet.get(key)
        if None not in key and a != b:
            issue = "missing_in_wallet" if b is None else "missing_in_batches" if a is None else "amount_mismatch"
            expected.append((*key, issue, a, b, number[key]))
    assert expected
    assert_same_rows(spark_rows(jobs.partner_wallet_reconciliation(spark, path)), expected)
