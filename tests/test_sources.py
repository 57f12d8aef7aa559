"""Ledger tables read from a catalog and from a JDBC database give the same results as parquet."""

from __future__ import annotations

import os
import tempfile

from ledgermend.plans import detection
from ledgermend.sources.tables import scan_ledger
from tests.compare import assert_same_rows, spark_rows

TABLES = ("txn_log", "txn_history", "hand_results", "hand_users")


def test_jdbc_source_reads_in_key_ranges(spark, sf001):
    url = f"jdbc:derby:{tempfile.mkdtemp(prefix='ledgermend-derby-')}/ledger;create=true"
    for name in TABLES:
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.jdbc(url, name)
    log = scan_ledger(spark, url, "txn_log", jdbc_partitions=4)
    assert log.rdd.getNumPartitions() == 4
    assert log.schema == scan_ledger(spark, sf001, "txn_log").schema
    assert_same_rows(spark_rows(detection.plain_candidates(spark, url)), spark_rows(detection.plain_candidates(spark, sf001)))


def test_catalog_source(spark, sf001):
    db = "ledger_" + os.urandom(4).hex()
    spark.sql(f"CREATE DATABASE {db}")
    for name in TABLES:
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.saveAsTable(f"{db}.{name}")
    assert_same_rows(
        spark_rows(detection.open_debits(spark, f"catalog:{db}")), spark_rows(detection.open_debits(spark, sf001))
    )


def test_export_files_on_storage_parse_like_stored_exports(spark, sf001):
    import pyarrow.parquet as pq
    from pyspark.sql import functions as F

    from ledgermend.sources import exports

    folder = tempfile.mkdtemp(prefix="ledgermend-files-")
    stored = pq.read_table(os.path.join(sf001, "export_files.parquet")).to_pylist()
    paths = {}
    for f in stored:
        path = os.path.join(folder, f"{f['kind']}_{f['file_id']}.txt")
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(f["body"])
        paths.setdefault(f["kind"], []).append(path)
    files = spark.read.parquet(os.path.join(sf001, "export_files.parquet"))

    sheets = exports.read_csv_sheet(spark, paths["splash_sheet"]).drop("file_id")
    expected = exports.typed_sheets(files, blank_amount_is_zero=False).drop("file_id")
    assert_same_rows(spark_rows(sheets), spark_rows(expected))

    stuck = exports.read_json_export(spark, paths["stuck"], "stuck").drop("file_id")
    expected = exports.typed_log_exports(files).where(F.col("kind") == "stuck").drop("file_id")
    assert_same_rows(spark_rows(stuck), spark_rows(expected))
