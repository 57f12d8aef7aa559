"""Learned checks: the EV-chop fee model and the risk that a new debit stays unclosed.

Both train distributed Spark ML estimators on features built with DataFrame expressions; nothing
is collected to the driver but the fitted coefficients or trees.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermend.config import CLOSER_TYPES, DEBIT
from ledgermend.functions.json import is_json_object, parse_debit_payload, parse_meta_data
from ledgermend.functions.money import to_money_number
from ledgermend.functions.time import ntz
from ledgermend.session import checkpoint_dir

TABLE_GROUPS = 64

# --- fee model -----------------------------------------------------------------------------------


def fee_features(examples: DataFrame) -> DataFrame:
    """Amounts the fee can depend on: the loss, and pot minus profit for winning hands."""
    pl = F.col("evchop_profit_loss").cast("double")
    pot = F.col("pot_after_rake").cast("double")
    return examples.select(
        "*",
        F.when(pl < 0, -pl).otherwise(F.lit(0.0)).alias("f_loss"),
        F.when((pl >= 0) & pot.isNotNull(), pot - pl).otherwise(F.lit(0.0)).alias("f_gain_base"),
        F.when((pl >= 0) & pot.isNull(), F.lit(1.0)).otherwise(F.lit(0.0)).alias("f_no_pot"),
        F.when(pl >= 0, pl).otherwise(F.lit(0.0)).alias("f_profit"),
    )


def fee_model(examples: DataFrame, train_before: str, tolerance: float = 1.00, relative: float = 0.20) -> DataFrame:
    """Fit fee ~ amounts on hands started before ``train_before`` and flag hands far from the fit."""
    feats = fee_features(examples)
    assembler = VectorAssembler(
        inputCols=["f_loss", "f_gain_base", "f_no_pot", "f_profit"], outputCol="features"
    )
    data = assembler.transform(feats).withColumn("label", F.col("evchop_fee").cast("double"))
    train = data.where(F.col("started") < ntz(train_before))
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, loss="huber").fit(train)
    scored = model.transform(data)
    diff = F.abs(F.col("evchop_fee").cast("double") - F.col("prediction"))
    return scored.select(
        "game_id",
        "evchop_fee",
        F.col("prediction").alias("predicted_fee"),
        (diff > F.lit(tolerance) + F.lit(relative) * F.col("prediction")).alias("flagged"),
    )


# --- stuck risk ------------------------------------------------------------------------------------


def debit_examples(log_current: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """One example per debited id: features known at debit time, and the label.

    label = 1 when no closer of the id is created within ``horizon_hours`` after the first debit. Features come only
    from the id's first debit row and the request stored with it: retries, the processed flag and closers are known
    later, so they are not used.
    """
    rows = log_current.where(F.col("transaction_id").isNotNull())
    debit, closer = F.col("transaction_type_id") == DEBIT, F.col("transaction_type_id").isin(*CLOSER_TYPES)
    known = F.struct("table_id", "game_type", "tournament_type", "big_blind", "no_of_users", "transaction_amount",
                     "payload", "meta_data")
    ids = rows.groupBy("transaction_id").agg(
        F.min(F.when(debit, F.col("created_date"))).alias("debit_at"),
        F.min_by(F.when(debit, known), F.when(debit, F.struct("created_date", "evchop_id"))).alias("d"),
        F.collect_set(F.when(closer, F.col("created_date"))).alias("closed_at"),  # an id has a few closers at most
    ).where("debit_at IS NOT NULL")
    in_time = F.exists("closed_at", lambda at: at.between(
        F.col("debit_at"), F.col("debit_at") + F.expr(f"INTERVAL {horizon_hours} HOURS")))
    payload = parse_debit_payload(F.col("d.payload"))
    meta = parse_meta_data(F.col("d.meta_data"))

    def number(column: Column | str) -> Column:
        return F.coalesce(F.col(column).cast("double") if isinstance(column, str) else column.cast("double"), F.lit(0.0))

    return ids.select(
        "transaction_id", "debit_at", F.when(in_time, 0).otherwise(1).alias("label"),
        F.coalesce("d.game_type", F.lit("?")).alias("game_type"),
        F.coalesce("d.tournament_type", F.lit("?")).alias("tournament_type"),
        F.pmod(F.xxhash64("d.table_id"), F.lit(TABLE_GROUPS)).cast("string").alias("table_group"),
        number("d.big_blind").alias("f_big_blind"), number("d.no_of_users").alias("f_users"),
        number("d.transaction_amount").alias("f_amount"),
        is_json_object(F.col("d.payload")).cast("double").alias("f_payload_ok"),
        is_json_object(F.col("d.meta_data")).cast("double").alias("f_meta_ok"),
        number(to_money_number(payload["evChopDebitAmount"]["splashDropAmount"])).alias("f_splash"),
        number(F.size(meta["potDetails"])).alias("f_pots"), F.hour("debit_at").cast("double").alias("f_hour"),
    )


def checkpointed_examples(log_current: DataFrame) -> DataFrame:
    """The examples, written once, as each of the model's fits reads them again."""
    checkpoint_dir(log_current.sparkSession)
    return debit_examples(log_current).checkpoint()


def stuck_risk_model(log_current: DataFrame, train_before: str, seed: int = 11) -> DataFrame:
    """Train a gradient-boosted classifier on past debits and score debits from ``train_before`` on.

    Tables differ in how often they get stuck. A table enters as one of ``TABLE_GROUPS`` groups, whose risk the
    classifier learns from the training labels like that of any other category.
    """
    examples = checkpointed_examples(log_current)
    cut = ntz(train_before)
    numeric = [c for c in examples.columns if c.startswith("f_")]
    kinds = {"game_type": "i_game", "tournament_type": "i_tournament", "table_group": "i_table"}
    stages = [
        *[StringIndexer(inputCol=column, outputCol=index, handleInvalid="keep") for column, index in kinds.items()],
        VectorAssembler(inputCols=[*numeric, *kinds.values()], outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=seed, maxBins=2 * TABLE_GROUPS),
    ]
    model = Pipeline(stages=stages).fit(examples.where(F.col("debit_at") < cut))
    scored = model.transform(examples.where(F.col("debit_at") >= cut))
    return scored.select(
        "transaction_id",
        "debit_at",
        vector_to_array(F.col("probability"))[1].alias("risk"),
        "label",
    )
