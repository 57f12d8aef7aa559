"""Labels by document id, as the quality models read them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


def quality_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, label`` with one row per document; unlabelled and null ids are left out.

    A document labelled both 0 and 1 counts as 0.
    """
    return (
        labels.select(F.col("doc_id").cast(LongType()).alias("doc_id"), F.col("quality").cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )


def remainder(doc_id, divisor: int):
    """The fold of a document: CRC-32 of its id as text, modulo ``divisor``; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % divisor, F.lit(0))
