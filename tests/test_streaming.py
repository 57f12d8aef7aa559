"""Streaming jobs: final state equals the reference SQL, and a stop and restart loses and repeats nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgermend import schemas
from ledgermend.plans import upsert
from ledgermend.streaming import reference_sql as S
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root, duck


def _split_log(spark, folder, parts):
    """Write the log in stored order as ``parts`` files (made-up arrival batches for the test)."""
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(data_root(), folder, "txn_log.parquet"))
    staged = tempfile.mkdtemp(prefix="ledgermend-split-")
    n = table.num_rows
    for p in range(parts):
        lo, hi = p * n // parts, (p + 1) * n // parts
        os.makedirs(os.path.join(staged, f"part{p}"))
        pq.write_table(table.slice(lo, hi - lo), os.path.join(staged, f"part{p}", "rows.parquet"))
    return staged, n


def test_upsert_increments_in_any_order(spark):
    staged, _ = _split_log(spark, "sf0.01", 3)
    target = os.path.join(tempfile.mkdtemp(prefix="ledgermend-upsert-"), "current")
    for p in (2, 0, 1, 0):
        inc = spark.read.schema(schemas.TXN_LOG).parquet(os.path.join(staged, f"part{p}"))
        result = upsert.upsert_log(spark, inc, target)
    expected = duck(os.path.join(data_root(), "sf0.01")).execute(S.TXN_LOG_UPSERT_SQL).fetchall()
    assert_same_rows(spark_rows(result), expected)


def test_detection_from_current_state_matches_and_pushes_the_window(spark, sf001):
    from ledgermend.plans import detection

    target = os.path.join(tempfile.mkdtemp(prefix="ledgermend-current-"), "current")
    inc = spark.read.schema(schemas.TXN_LOG).parquet(os.path.join(sf001, "txn_log.parquet"))
    upsert.upsert_log(spark, inc, target)
    det = detection.detection_from_current(spark, target, sf001)
    assert_same_rows(spark_rows(det.plain_candidates()), spark_rows(detection.plain_candidates(spark, sf001)))
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        det.open_debits().explain("formatted")
    assert "PushedFilters: [IsNotNull(created_date), GreaterThanOrEqual(created_date" in buf.getvalue()


def test_upsert_rewrites_only_touched_blocks(spark, tmp_out):
    from ledgermend.streaming import blocks

    target = os.path.join(tmp_out, "current")
    # Made-up log rows for the test: ids in two blocks, then an update touching only one.
    def rows(*spec):
        import datetime as dt
        from decimal import Decimal

        at = dt.datetime(2025, 5, 24, 12)
        return spark.createDataFrame(
            [(i, "OMAHA", "RING", Decimal("1.00"), 1, 1, 2, Decimal(a), "t", 176, 294, 1, "{}", "{}", at,
              at + dt.timedelta(seconds=v)) for i, a, v in spec],
            schemas.TXN_LOG,
        )

    blocks.upsert_blocks(spark, rows((1, "1.00", 0), (5, "5.00", 0)), target, f"{tmp_out}/s1", block_size=4)
    untouched = [f for f in os.listdir(os.path.join(target, "id_block=1"))]
    blocks.upsert_blocks(spark, rows((1, "9.00", 1), (2, "2.00", 0)), target, f"{tmp_out}/s2", block_size=4)
    assert sorted(os.listdir(os.path.join(target, "id_block=1"))) == sorted(untouched)
    got = {r["evchop_id"]: r["transaction_amount"] for r in blocks.read_current(spark, target).collect()}
    from decimal import Decimal

    assert got == {1: Decimal("9.00"), 2: Decimal("2.00"), 5: Decimal("5.00")}


def test_one_shuffle_both_picks_versions_and_gathers_blocks(spark, tmp_out):
    from ledgermend.streaming import blocks

    # Made-up requests: id, transaction, amount, minute of the update. Id 9 is stored twice, its older version comes last.
    stored = [(1, "a", "1.00", 0), (9, None, "9.00", 5), (9, None, "9.00", 5), (4, "d", None, 1), (8, "h", "8.00", 2), (9, "i", "3.00", 1)]
    updated = "timestamp_ntz'2025-05-01 00:00:00' + make_dt_interval(0, 0, minute)"
    few = spark.createDataFrame(stored, "evchop_id long, transaction_id string, amount string, minute int").selectExpr(
        "evchop_id", "transaction_id", "cast(amount AS decimal(18,2)) AS transaction_amount", f"{updated} AS last_updated_date")
    rows = few.select(*[
        (F.col(f.name) if f.name in few.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in schemas.TXN_LOG.fields])
    for attempt in (1, 2):  # into a new table, then into the stored one
        blocks.upsert_blocks(spark, rows, f"{tmp_out}/current", f"{tmp_out}/s{attempt}", block_size=4)
        found = blocks.read_current(spark, f"{tmp_out}/current").selectExpr("evchop_id", "transaction_id", "int(transaction_amount)")
        assert sorted(map(tuple, found.collect())) == [(1, "a", 1), (4, "d", None), (8, "h", 8), (9, None, 9)]

    latest = blocks.latest_by_range(rows.withColumn(blocks.BLOCK, F.expr("evchop_id div 4")))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "rangepartitioning(evchop_id" in plan
