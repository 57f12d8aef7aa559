"""Current state of the raw tables: one row per request id (log) or per posting (history).

The log stores every version of a request (same ``evchop_id``, later ``last_updated_date``) and
sometimes the same version twice. The history stores some postings twice, as exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(log: DataFrame, *within: str) -> DataFrame:
    """One row per ``evchop_id``: the version with the greatest ``last_updated_date``.

    Rows equal in (evchop_id, last_updated_date) are exact copies, so any one of them stands for
    all. One shuffle on ``evchop_id``; request ids carry a handful of versions at most, so the
    partitions are even. Columns not used downstream are pruned through the window by Catalyst.
    A version filter (for example the detection window) must be applied after this step, since
    the latest version decides whether a request is in or out. ``within`` names columns that follow
    from the request id, such as its block; each task's rows then come sorted by them.
    """
    w = Window.partitionBy(*within, "evchop_id").orderBy(F.col("last_updated_date").desc())
    return (
        log.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def distinct_postings(history: DataFrame) -> DataFrame:
    """One row per ``evchop_transaction_id``; repeated rows are exact copies.

    Because copies are whole-row equal, filters may run before this step, which keeps date
    pruning on the scan.
    """
    return history.dropDuplicates(["evchop_transaction_id"])


def distinct_entries(entries: DataFrame) -> DataFrame:
    """One row per wallet ``entry_id``; repeated rows are exact copies."""
    return entries.dropDuplicates(["entry_id"])
