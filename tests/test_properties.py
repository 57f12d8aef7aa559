"""Properties that hold whatever the data: partition-independence, conservation of rows, refunds."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgermend.plans import detection, exports, reports, repair
from ledgermend.sources import exports as export_sources
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


@pytest.mark.parametrize(
    "job", [detection.plain_candidates, repair.routing_report, reports.closer_latency_stats, reports.table_activity_rollup]
)
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(job(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_accepted_and_rejected_rows_add_up_to_the_input(spark, folder):
    path = os.path.join(data_root(), folder)
    files = pq.read_table(os.path.join(path, "export_files.parquet")).to_pylist()
    stuck_elements = sum(len(json.loads(f["body"])) for f in files if f["kind"] == "stuck")
    stuck = exports.stuck_totals(spark, path).collect()[0]
    assert stuck["requests"] + stuck["rejected"] == stuck_elements
    sheet_rows = export_sources.typed_sheets(spark.read.parquet(os.path.join(path, "export_files.parquet")), True).count()
    splash = exports.splash_totals(spark, path).collect()[0]
    assert splash["requests"] + splash["rejected"] == sheet_rows


def test_stuck_refund_returns_the_whole_debit(spark, sf001):
    refunds = repair.stuck_refund_from_log(spark, sf001)
    debits = repair.extract_debit_amounts(spark, sf001)
    joined = refunds.join(debits.select("evchop_id", F.col("pot_after_rake").alias("p"), F.col("splash_drop_amount").alias("s")), "evchop_id")
    assert joined.count() == refunds.count()
    bad = joined.where(
        ~F.col("pot_after_rake").eqNullSafe(F.col("p"))
        | ~F.col("splash_drop_amount").eqNullSafe(F.col("s"))
        | (F.col("evchop_fees") != 0)
        | (F.col("no_of_user") != 0)
        | ~F.col("credit_total").eqNullSafe(F.col("p") + F.col("s"))
    )
    assert bad.count() == 0


def test_balance_lookups_match_the_bulk_breakup(spark, sf001):
    from ledgermend.operators import reports as ops
    from ledgermend.operators.versions import distinct_entries
    from ledgermend.sources.tables import Ledger

    entries = distinct_entries(Ledger(spark, sf001).wallet_entries)
    some = entries.select("user_id", "partner_id").distinct().orderBy("user_id", "partner_id").limit(5)
    lookups = some.withColumn("coin_types", F.array(F.lit("CASH"), F.lit("FPP_BONUS")))
    got = ops.balance_breakup(entries, lookups)
    full = ops.balance_breakup(entries).join(some, ["user_id", "partner_id"], "left_semi").where(
        F.col("coin_type").isin("CASH", "FPP_BONUS")
    )
    assert_same_rows(spark_rows(got), spark_rows(full))


def test_cluster_settings_scale_with_input():
    from ledgermend.session import cluster_conf

    small = cluster_conf(10 * 1024**3, executors=10)
    large = cluster_conf(100 * 1024**4, executors=1000)
    assert int(small["spark.sql.shuffle.partitions"]) == 80
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert large["spark.sql.autoBroadcastJoinThreshold"] == "-1"
    assert large["spark.speculation"] == "false"
