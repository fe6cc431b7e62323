"""The learned intent model (held-out accuracy) and generated summaries (freshness, language)."""

from __future__ import annotations

from pyspark.sql import functions as F

from kigyo.functions.language import language_gate
from kigyo.operators.learned_intent import train_learned_intent
from kigyo.operators.marts import stale_summaries
from kigyo.plans import intent, master
from kigyo.session import fresh_path
from kigyo.sources.tables import read_table
from tests.conftest import data_root


def test_learned_intent_separates_held_out_companies(spark):
    # Made-up training rows: companies with funding events win, others do not.
    ids = spark.range(4000).withColumnRenamed("id", "company_id")
    rows = ids.select(
        "company_id",
        (F.col("company_id") % 7).cast("int").alias("job_postings_30d"),
        (F.col("company_id") % 5).cast("int").alias("job_postings_prev_30d"),
        (F.col("company_id") % 3).cast("int").alias("funding_events_90d"),
        (F.col("company_id") % 11).cast("int").alias("news_mentions_30d"),
        ((F.col("company_id") % 13) / 26.0).alias("employee_growth_rate"),
    ).withColumn("label", F.when(F.col("funding_events_90d") > 0, 1.0).otherwise(0.0))
    _model, auc, n = train_learned_intent(rows, fresh_path(spark, "test_intent_model"))
    assert n > 2500 and auc is not None and auc > 0.95


def test_learned_intent_scores_every_company(spark):
    root = data_root("sf0.01")
    scores = intent.intent_model_training(spark, root)
    n = read_table(spark, root, "companies").select("company_id").distinct().count()
    assert scores.count() == n == scores.select("company_id").distinct().count()
    bad = scores.filter((F.col("learned_score") < 0) | (F.col("learned_score") > 1) | F.col("learned_score").isNull())
    assert bad.count() == 0


def test_generated_summaries_are_fresh_and_japanese(spark):
    root = data_root("sf0.01")
    gen = master.company_summary_generation(spark, root)
    stale = master.stale_summaries(spark, root)
    assert sorted(r[0] for r in gen.select("company_id").collect()) == sorted(r[0] for r in stale.select("company_id").collect())
    named = gen.join(read_table(spark, root, "companies").filter(F.length("company_name") > 0).select("company_id"), "company_id")
    assert named.filter(F.size(language_gate(F.col("summary_text"))) > 0).count() == 0
    old = read_table(spark, root, "summaries").join(gen.select("company_id"), "company_id", "left_anti")
    refreshed = old.unionByName(gen.drop("reason"))
    again = stale_summaries(read_table(spark, root, "companies"), refreshed)
    assert again.count() == 0
