"""Where jobs keep what they write: a shared folder that every executor can reach.

The folder comes from the session: ``ledgermend.output.dir`` if set, else ``spark.checkpoint.dir``.
Only a local-mode session without either gets a fresh private folder, so a cluster job never
writes to a machine-local temporary path.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_CONF = "ledgermend.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """Base folder for plans, checkpoints and written tables."""
    base = _conf(spark, OUTPUT_CONF) or _conf(spark, "spark.checkpoint.dir")
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or ledgermend.output.dir) to a folder shared by all executors"
        )
    base = tempfile.mkdtemp(prefix="ledgermend-")
    spark.conf.set(OUTPUT_CONF, base)
    return base


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), *parts])


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD/DataFrame checkpoints go to the shared folder and return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = output_path(spark, "checkpoints")
    sc.setCheckpointDir(path)
    return path


def cluster_conf(input_bytes: int, executors: int, cores_per_executor: int = 4) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of ledger data on ``executors`` executors.

    Shuffle partitions start at about one per 256 MiB of input (at least two waves of the
    cluster's cores) and adaptive execution coalesces small ones and splits skewed ones at run
    time, so a busy table or a frequent player does not leave one task holding a third of a
    stage. Speculation stays off because delivery jobs must not run a send twice.
    """
    target = 256 * 1024 * 1024
    cores = max(1, executors * cores_per_executor)
    partitions = max(2 * cores, -(-input_bytes // target))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target),
        # Broadcast only what adaptive execution has measured at run time, never on estimates.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.speculation": "false",
    }
