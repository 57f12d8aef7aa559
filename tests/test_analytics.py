"""Approximate counts, the audit sample and the models against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgermend.plans import analytics as A
from tests.conftest import duck


def test_distinct_players_within_five_percent(spark, sf001):
    got = {r["day"]: (r["players"], r["seats"]) for r in A.approx_distinct_players_daily(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT CAST(started AS DATE), count(DISTINCT user_id), count(*) FROM hand_users GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for day, players, seats in exact:
        assert got[day][1] == seats
        assert abs(got[day][0] - players) <= math.ceil(0.05 * players)


def test_top_tables_cover_heavy_hitters(spark, sf001):
    got = {r["table_id"]: r["rows_estimate"] for r in A.approx_top_tables(spark, sf001).collect()}
    con = duck(sf001)
    total = con.execute("SELECT count(*) FROM txn_log").fetchone()[0]
    exact = dict(con.execute("SELECT table_id, count(*) FROM txn_log GROUP BY 1").fetchall())
    must = {t for t, n in exact.items() if n >= 0.01 * total}
    assert must <= set(got)
    for t, est in got.items():
        assert exact[t] >= 0.005 * total
        assert abs(est - exact[t]) <= 0.005 * total


def test_audit_sample_bounds_and_repeatability(spark, sf001):
    a = A.audit_sample(spark, sf001)
    rows = a.collect()
    ids = [r["transaction_id"] for r in rows]
    assert len(ids) == len(set(ids))
    b = {r["transaction_id"] for r in A.audit_sample(spark, sf001).collect()}
    assert set(ids) == b
    pop = duck(sf001).execute(
        """WITH log AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY evchop_id ORDER BY last_updated_date DESC) = 1),
           ids AS (SELECT transaction_id, min(table_id) FILTER (WHERE transaction_type_id = 176) AS table_id FROM log
                   WHERE transaction_id IS NOT NULL GROUP BY 1
                   HAVING bool_or(transaction_type_id = 176) AND bool_or(transaction_type_id IN (175, 213)))
           SELECT table_id, list(transaction_id) FROM ids GROUP BY 1"""
    ).fetchall()
    per_table = {}
    for r in rows:
        per_table.setdefault(r["table_id"], []).append(r["transaction_id"])
    for table, members in pop:
        drawn = per_table.get(table, [])
        n = len(members)
        assert 1 <= len(drawn) <= max(1, 0.01 * n + 4 * math.sqrt(0.01 * n)) + 1
        assert set(drawn) <= set(members)


def test_fee_model_beats_the_mean(spark, sf001):
    scored = A.fee_model(spark, sf001)
    ex = A.fee_examples(spark, sf001).select("game_id", "started")
    held = scored.join(ex, "game_id").where(F.col("started") >= F.lit(A.MODEL_CUTOFF).cast("timestamp_ntz"))
    mean = held.agg(F.avg("evchop_fee")).first()[0]
    r = held.agg(
        F.avg(F.abs(F.col("evchop_fee") - F.col("predicted_fee"))).alias("mae"),
        F.avg(F.abs(F.col("evchop_fee") - F.lit(float(mean)))).alias("base"),
    ).first()
    assert r["mae"] <= 0.5 * r["base"]


def test_stuck_risk_auc(spark, sf001):
    scored = A.stuck_risk_model(spark, sf001)
    assert scored.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.60


def test_approx_latency_quantiles_within_rank_bounds(spark, sf001):
    from ledgermend.plans import reports as R

    got = {r["closer_type"]: r for r in R.approx_closer_latency_quantiles(spark, sf001).collect()}
    lat = duck(sf001).execute(
        """WITH log AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY evchop_id ORDER BY last_updated_date DESC) = 1),
           d AS (SELECT transaction_id, min(created_date) AS debit_at FROM log
                 WHERE transaction_type_id = 176 AND transaction_id IS NOT NULL GROUP BY 1),
           c AS (SELECT transaction_id, arg_min(transaction_type_id, (created_date, transaction_type_id)) AS t,
                        min(created_date) AS closed_at FROM log
                 WHERE transaction_type_id IN (175, 213) AND transaction_id IS NOT NULL GROUP BY 1)
           SELECT c.t, date_diff('second', d.debit_at, c.closed_at) FROM d JOIN c USING (transaction_id)"""
    ).fetchall()
    by_type = {}
    for t, v in lat:
        by_type.setdefault(t, []).append(v)
    assert set(got) == set(by_type)

    def rank(vals, q):
        k = max(1, math.ceil(q * len(vals)))
        return vals[min(k, len(vals)) - 1]

    for t, vals in by_type.items():
        vals.sort()
        assert got[t]["closed"] == len(vals)
        for col, q in (("p50_seconds", 0.5), ("p90_seconds", 0.9), ("p99_seconds", 0.99)):
            lo, hi = rank(vals, max(q - 0.01, 0.0)), rank(vals, min(q + 0.01, 1.0))
            assert lo <= got[t][col] <= hi, (t, col)


def test_risk_features_are_known_at_debit_time(spark, sf001):
    from ledgermend.operators import models
    from ledgermend.operators.versions import latest_versions
    from ledgermend.sources.tables import Ledger

    log = latest_versions(Ledger(spark, sf001).txn_log)
    first = log.where("transaction_type_id = 176").groupBy("transaction_id").agg(
        F.min_by("evchop_id", F.struct("created_date", "evchop_id")).alias("first_id"))
    only_first = log.join(first, F.col("evchop_id") == F.col("first_id"), "left_semi").withColumn("is_processed", F.lit(None).cast("int"))
    with_all, with_first = (set(map(tuple, models.debit_examples(rows).drop("label").collect())) for rows in (log, only_first))
    assert with_all == with_first and with_all
