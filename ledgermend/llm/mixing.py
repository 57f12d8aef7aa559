"""Mixing sources to target weights by repeating or thinning their documents.

Sizes are summed per source and targets are set from the sources' weights. A source's repetition rate is its
target over its size; each document is taken floor(rate) times, plus once more with a probability equal to
the fraction, drawn from a hash of its id. Of ``SEEDS`` hash seeds, each source uses the one whose draw comes
nearest to its target, which keeps the mix near its targets even where a source has few documents.

Everything is a DataFrame expression; hot sources meet only partial aggregates and broadcast lookups.

Defined results: a null text has size 0; a null source is a source of its own, ordered last; repeated rows of
an id are drawn alike; where no document has a word, all targets are 0 and each document is taken 0 times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermend.llm.storage import checkpointed, free_name, join_lookup

WEIGHTS = (5, 2, 1)  # by position in the order of source names, repeating
TOTAL_SHARE = 1.5  # words in the mix against words in the documents
MAX_RATE = 2.0
SEEDS = 32


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but space, tab, line feed, vertical tab, form feed, return."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    The words of the mix are dealt out by weight. A source gets at most ``MAX_RATE`` times its size; what
    that leaves over goes to the others, again by weight.
    """
    everything = Window.partitionBy(F.lit(0))  # one row per source from here on
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    position = (F.row_number().over(by_name) - 1) % len(WEIGHTS)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), position.cast("int") + 1)
    # Sources reach their limits in the order of limit over weight. If all before one are at their limit,
    # ``level`` is what the others get per unit of weight; the first source that it doesn't fill sets it.
    filling = everything.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("limit", MAX_RATE * F.col("source_size"))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("total", TOTAL_SHARE * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onward))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"),
                                          F.struct("full_at", "level"))).over(everything)["level"])
        .select("source", "source_size",
                F.least("limit", F.coalesce(F.col("level"), F.lit(0.0)) * F.col("weight")).alias("target"))
    )


def _copies(doc_id: Column, rate: Column, seed: Column) -> Column:
    drawn = F.shiftrightunsigned(F.xxhash64(doc_id, seed), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(drawn < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def mixing_plan(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target, rate, seed`` per source, from rows of ``doc_id, source, size``."""
    targets = checkpointed(source_targets(sizes).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))
    named = targets.withColumnRenamed("source", "of")
    drawn = (
        join_lookup(sizes, named, sizes["source"].eqNullSafe(named["of"]))
        .withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(SEEDS - 1))))
        .groupBy("source", "seed")
        .agg(F.sum(F.col("size") * _copies(F.col("doc_id"), F.col("rate"), F.col("seed"))).alias("taken"))
    )
    named = checkpointed(drawn).withColumnRenamed("source", "of")
    return (
        targets.join(named, targets["source"].eqNullSafe(named["of"]))
        .groupBy("source", "source_size", "target", "rate")
        .agg(F.min(F.struct(F.abs(F.col("taken") - F.col("target")), "seed"))["seed"].alias("seed"))
    )


def _sizes(docs: DataFrame) -> DataFrame:
    return checkpointed(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                    F.col("source").cast("string").alias("source"),
                                    word_count(F.col("text")).alias("size")))


def mix_report(spark: SparkSession, source: str) -> DataFrame:
    """What the mix takes of each document: ``doc_id, size, source_size, target, taken``."""
    sizes = _sizes(spark.read.parquet(f"{source}/documents.parquet"))
    plan = checkpointed(mixing_plan(sizes)).withColumnRenamed("source", "of")
    taken = F.col("size") * _copies(F.col("doc_id"), F.col("rate"), F.col("seed"))
    return join_lookup(sizes, plan, sizes["source"].eqNullSafe(plan["of"])).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed documents: each row as often as its source's rate has it, with all its columns."""
    plan = checkpointed(mixing_plan(_sizes(docs)))
    name = free_name(docs, "mix")
    plan = plan.select(F.struct("source", "rate", "seed").alias(name))
    copies = _copies(docs["doc_id"].cast("long"), F.col(name)["rate"], F.col(name)["seed"])
    return (
        join_lookup(docs, plan, docs["source"].cast("string").eqNullSafe(plan[name]["source"]))
        .withColumn(name, F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .drop(name)
    )
