"""The pipeline from documents to training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from ledgermend.llm import quality_rules


def test_stages_run_on_each_others_output(spark, odd, tmp_out):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd).write.parquet(f"{tmp_out}/{number}")
        docs = spark.read.parquet(f"{tmp_out}/{number}")
        if name != "packing":
            assert docs.columns == columns
        if name in ("quality classifier", "quality rules", "near duplicates"):
            assert 0 < docs.count() <= count
            count = docs.count()
    assert docs.where("n_words > length").isEmpty() and docs.count() > 0


def test_quality_rules_reject_what_the_classifier_let_through(spark, sf001, tmp_out):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    corpus_pipeline.classify_quality(spark, docs, sf001).write.parquet(tmp_out + "/accepted")
    accepted = spark.read.parquet(tmp_out + "/accepted")
    # A made-up document: the words of a bad one in reverse order, so that no training text equals it.
    verdict = quality_rules.judged(F.col("text"), None)
    bad = (docs.join(labels.where("quality = 0").select("doc_id").distinct(), "doc_id").withColumn("verdict", verdict)
           .where(~quality_rules.base_failed(F.col("verdict"))).orderBy("doc_id").limit(1))
    planted = (bad.withColumn("text", F.concat_ws(" ", F.reverse(F.split("text", " ")))).withColumn("doc_id", F.lit(-1).cast("long"))
               .select(accepted.columns))
    assert planted.select(quality_rules.base_failed(verdict)).first()[0] is False
    kept = {r["doc_id"] for r in corpus_pipeline.apply_quality_rules(spark, accepted.union(planted), sf001).collect()}
    assert -1 not in kept and len(kept) > 0.9 * accepted.count()
