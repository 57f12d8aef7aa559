"""The current-state log table, upserted in place one block of request ids at a time.

The table is partitioned by ``id_block = evchop_id div block_size``. A request id never leaves
its block, so an upsert only has to rewrite the blocks its rows fall in: the touched blocks are
read, merged with the new rows (latest version per request id wins), written to a fresh staging
folder, and then swapped in with dynamic partition overwrite. Untouched blocks are not read or
written. Request ids grow with arrival time, so recent rows touch few blocks, and each block
holds a narrow time range whose parquet statistics let a time-window filter skip it.

Merging is idempotent (rerunning an upsert, or replaying a micro-batch, writes the same rows).
One writer per table at a time; readers may see a block swap half done while a commit runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend import schemas
from ledgermend.operators.versions import latest_versions
from ledgermend.streaming.versioned import filesystem

BLOCK = "id_block"
DEFAULT_BLOCK_SIZE = 1 << 20


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p, jvm = filesystem(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current-state table with the log's 16 columns (empty if it does not exist yet)."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schemas.TXN_LOG)
    df = spark.read.parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schemas.TXN_LOG.fields])


def latest_by_range(rows: DataFrame) -> DataFrame:
    """Latest versions, each task holding a range of request ids sorted by block.

    One shuffle and one sort serve both to choose versions and to write a few files of good size per block.
    """
    return latest_versions(rows.repartitionByRange("evchop_id"), BLOCK)


def upsert_blocks(
    spark: SparkSession, increment: DataFrame, path: str, staging_root: str, block_size: int = DEFAULT_BLOCK_SIZE
) -> None:
    """Merge ``increment`` (log rows) into the table at ``path``, rewriting only touched blocks."""
    block = (F.col("evchop_id") / F.lit(block_size)).cast("bigint")
    rows = increment.select(*schemas.TXN_LOG_COLUMNS).withColumn(BLOCK, block)
    if not _exists(spark, path):
        latest_by_range(rows).write.mode("overwrite").partitionBy(BLOCK).parquet(path)
        return
    current = spark.read.parquet(path)
    touched = rows.select(BLOCK).distinct()
    merged = latest_by_range(
        current.join(touched, BLOCK, "left_semi").select(*schemas.TXN_LOG_COLUMNS, BLOCK).unionByName(rows)
    )
    staging = f"{staging_root}/{uuid.uuid4().hex}"
    merged.write.partitionBy(BLOCK).parquet(staging)
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BLOCK)
        .parquet(path)
    )
