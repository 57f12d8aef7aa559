"""Cleaned ledgers stored in buckets of transaction ids, for jobs that join them by transaction.

Storing moves each ledger once. Every later sum or join by transaction id then reads matching buckets side by side
and needs no exchange, however many jobs follow.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgermend.operators.versions import distinct_entries, distinct_postings, latest_versions
from ledgermend.session import output_path
from ledgermend.sources.tables import Ledger

LEDGERS = ("txn_log", "txn_history", "pool_ledger", "wallet_entries", "splash_wallet_entries")
_WIDE = ("payload", "meta_data")


def cleaned(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Each ledger without JSON, repeated rows, old versions and rows that have no transaction id."""
    ledger = Ledger(spark, source)
    current = {
        "txn_log": latest_versions(ledger.txn_log).drop(*_WIDE),
        "txn_history": distinct_postings(ledger.txn_history),
        "pool_ledger": ledger.pool_ledger,
        "wallet_entries": distinct_entries(ledger.wallet_entries),
        "splash_wallet_entries": distinct_entries(ledger.splash_wallet_entries),
    }
    return {name: rows.where("transaction_id IS NOT NULL") for name, rows in current.items()}


def store_by_transaction(spark: SparkSession, source: str, buckets: int | None = None) -> dict[str, DataFrame]:
    """Write the cleaned ledgers as bucketed tables ``by_transaction_<ledger>`` and return them.

    A later call replaces the table names; files of earlier calls stay, so that readers are not disturbed. ``buckets``
    defaults to the session's number of shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = output_path(spark, "by_transaction", uuid.uuid4().hex)
    stored = {}
    for name, rows in cleaned(spark, source).items():
        table = f"by_transaction_{name}"
        # One task per bucket writes one file per bucket.
        (rows.repartition(buckets, "transaction_id").write.mode("overwrite").option("path", f"{folder}/{name}")
         .bucketBy(buckets, "transaction_id").sortBy("transaction_id").saveAsTable(table))
        stored[name] = spark.table(table)
    return stored
