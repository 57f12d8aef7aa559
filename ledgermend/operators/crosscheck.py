"""Cross-checks between exported repair inputs and the ledger they were taken from.

Exports are snapshots: a spreadsheet of splash settlements, JSON lists of plain and stuck debits.
The ledger keeps moving after they are taken, so before paying from an export these checks find
rows whose ledger facts no longer agree, and rows whose debit has been closed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.config import CLOSER_TYPES, SPLASH_MARKER
from ledgermend.schemas import MONEY_SUM


def splash_sheet_marker_check(sheet_rows: DataFrame, history_rows: DataFrame) -> DataFrame:
    """Sheet rows whose stated splash differs from the ledger's splash markers for the same id.

    The marker amount is the sum of the id's type-208 postings. Ids are the rebuilt ones (hand
    then table), never the sheet's rounded id.
    """
    markers = (
        history_rows.where(F.col("transaction_type_id") == SPLASH_MARKER)
        .groupBy("transaction_id")
        .agg(F.sum("transaction_amount").cast(MONEY_SUM).alias("marker_splash"))
    )
    joined = sheet_rows.select(
        "file_id", "line_no", "transaction_id", F.col("splash_drop_amount").alias("sheet_splash")
    ).join(markers, "transaction_id", "left")
    issue = (
        F.when(F.col("marker_splash").isNull(), "no_marker")
        .when(~F.col("sheet_splash").cast(MONEY_SUM).eqNullSafe(F.col("marker_splash")), "amount_mismatch")
    )
    return joined.where(issue.isNotNull()).select(
        "file_id", "line_no", "transaction_id", "sheet_splash", "marker_splash", issue.alias("issue")
    )


EXPORT_FIELDS = ("hand_id", "table_id", "transaction_type_id", "is_processed", "transaction_amount")


def export_log_consistency(exported: DataFrame, log_current: DataFrame) -> DataFrame:
    """Exported debits compared with the ledger's debit of the same transaction id, field by field.

    The ledger side is the id's debit row with the smallest evchop_id (export files carry their
    own request ids). One row per (element, field) that differs, or one 'transaction_id' row
    when the ledger has no debit with that id. Values are shown as text.
    """
    debits = (
        log_current.where((F.col("transaction_type_id") == 176) & F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min_by(F.struct(*[F.col(c) for c in EXPORT_FIELDS]), "evchop_id").alias("_log"))
    )
    joined = exported.select("file_id", "row_index", "kind", "transaction_id", *EXPORT_FIELDS).join(
        debits, "transaction_id", "left"
    )
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                F.col(c).cast("string").alias("export_value"),
                F.col(f"_log.{c}").cast("string").alias("log_value"),
            )
            for c in EXPORT_FIELDS
        ]
    )
    missing = F.array(
        F.struct(
            F.lit("transaction_id").alias("field"),
            F.col("transaction_id").cast("string").alias("export_value"),
            F.lit(None).cast("string").alias("log_value"),
        )
    )
    exploded = joined.select(
        "file_id", "row_index", "kind", "transaction_id",
        F.explode(F.when(F.col("_log").isNull(), missing).otherwise(pairs)).alias("d"),
    ).select("file_id", "row_index", "kind", "transaction_id", "d.*")
    return exploded.where(
        (F.col("field") == "transaction_id") | ~F.col("export_value").eqNullSafe(F.col("log_value"))
    )


def exported_repairs_closed(exported: DataFrame, log_current: DataFrame) -> DataFrame:
    """Exported plain and stuck rows whose transaction id has a credit or reconciliation in the log.

    Paying them from the export would pay twice.
    """
    closers = (
        log_current.where(F.col("transaction_type_id").isin(*CLOSER_TYPES) & F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.min(F.struct("created_date", "transaction_type_id")).alias("_first"),
            F.count(F.lit(1)).alias("closers"),
        )
    )
    return exported.select("file_id", "row_index", "kind", "transaction_id").join(closers, "transaction_id").select(
        "file_id",
        "row_index",
        "kind",
        "transaction_id",
        F.col("_first.transaction_type_id").alias("closer_type"),
        F.col("_first.created_date").alias("first_closer_at"),
        "closers",
    )


def partner_pool_reconciliation(batches: DataFrame, pool: DataFrame) -> DataFrame:
    """Partner credit batches compared with the splash debited from the pool for the same id.

    A batch shares out a splash, so its credits should add up to the pool's SPLASH_DEBIT total
    for the id. Repeated copies of a batch count once (whether stored as an object or as JSON
    text); different batches under one id are reported as 'conflicting_batches'.
    """
    per_id = batches.groupBy("transaction_id").agg(
        F.min_by("credit_amount", F.struct("file_id", "row_index")).alias("batch_amount"),
        F.count_distinct("batch").alias("_variants"),
    )
    debited = (
        pool.where(F.col("type") == "SPLASH_DEBIT")
        .groupBy("transaction_id")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("pool_debit"))
    )
    joined = per_id.join(debited, "transaction_id", "left")
    issue = (
        F.when(F.col("_variants") > 1, "conflicting_batches")
        .when(F.col("pool_debit").isNull(), "missing_in_pool")
        .when(F.col("batch_amount") != F.col("pool_debit"), "amount_mismatch")
    )
    return joined.where(issue.isNotNull()).select(
        "transaction_id",
        F.when(F.col("_variants") == 1, F.col("batch_amount")).alias("batch_amount"),
        "pool_debit",
        issue.alias("issue"),
    )
