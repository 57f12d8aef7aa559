"""Scans of the ledger tables with their declared schemas.

Tables are addressed by a base location that holds one ``<name>.parquet`` per table, or by a
catalog table name. Reading with an explicit schema keeps column pruning and filter pushdown
intact and makes a schema drift fail here, at the boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend import schemas


# Numeric key of each table that a JDBC read is split on.
JDBC_SPLIT_KEYS = {
    "txn_log": "evchop_id",
    "txn_history": "evchop_transaction_id",
    "hand_results": "game_id",
    "hand_users": "game_id",
    "pool_ledger": "pool_entry_id",
    "wallet_entries": "entry_id",
    "splash_wallet_entries": "entry_id",
    "export_files": "file_id",
}


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_ledger(spark: SparkSession, source: str, name: str, jdbc_partitions: int = 64) -> DataFrame:
    """Read one ledger table with its declared schema.

    ``source`` is one of:

    * a folder holding ``<name>.parquet`` (the default);
    * ``catalog:<database>`` for tables ``<database>.<name>`` of the session catalog;
    * a JDBC URL (``jdbc:...``) for tables ``<name>`` of a database. The read is split into
      ``jdbc_partitions`` ranges of the table's numeric key, whose bounds come from one
      ``min``/``max`` query, so the database is read by parallel range scans.
    """
    schema = schemas.TABLES[name]
    if source.startswith("catalog:"):
        return _typed(spark.table(f"{source[len('catalog:'):]}.{name}"), schema)
    if source.startswith("jdbc:"):
        reader = spark.read.format("jdbc").option("url", source).option("preferTimestampNTZ", "true")
        key = JDBC_SPLIT_KEYS.get(name)
        if key is None:
            return _typed(reader.option("dbtable", name).load(), schema)
        # MIN and MAX are pushed to the database, which answers them from its index.
        bounds = (
            reader.option("dbtable", name)
            .option("pushDownAggregate", "true")
            .load()
            .agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
            .first()
        )
        if bounds is None or bounds["lo"] is None:
            return _typed(reader.option("dbtable", name).load(), schema)
        split = (
            reader.option("dbtable", name)
            .option("partitionColumn", key)
            .option("lowerBound", str(int(bounds["lo"])))
            .option("upperBound", str(int(bounds["hi"]) + 1))
            .option("numPartitions", str(jdbc_partitions))
        )
        return _typed(split.load(), schema)
    return spark.read.schema(schema).parquet(f"{source.rstrip('/')}/{name}.parquet")


class Ledger:
    """Lazily opened ledger tables under one base location."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source

    def table(self, name: str) -> DataFrame:
        return scan_ledger(self.spark, self.source, name)

    @property
    def txn_log(self) -> DataFrame:
        return self.table("txn_log")

    @property
    def txn_history(self) -> DataFrame:
        return self.table("txn_history")

    @property
    def hand_results(self) -> DataFrame:
        return self.table("hand_results")

    @property
    def hand_users(self) -> DataFrame:
        return self.table("hand_users")

    @property
    def pool_ledger(self) -> DataFrame:
        return self.table("pool_ledger")

    @property
    def wallet_entries(self) -> DataFrame:
        return self.table("wallet_entries")

    @property
    def splash_wallet_entries(self) -> DataFrame:
        return self.table("splash_wallet_entries")

    @property
    def export_files(self) -> DataFrame:
        return self.table("export_files")

    @property
    def enum_codes(self) -> DataFrame:
        return self.table("enum_codes")
