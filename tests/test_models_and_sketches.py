"""Approximate sketches against exact answers, and models on held-out leads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadlens.operators import propensity
from leadlens.plans import jobs


def test_distinct_contacts_within_five_percent(spark, sf01):
    leads = jobs.clean_leads(spark, sf01).filter(F.col("day").isNotNull())
    exact = {
        (r.month, r.source): r.n
        for r in leads.groupBy(F.trunc("day", "MM").alias("month"), F.col("source_label").alias("source"))
        .agg(F.count_distinct("contact_key").alias("n")).collect()
    }
    got = jobs.approx_distinct_contacts(spark, sf01).collect()
    assert {(r.month, r.source) for r in got} == set(exact)
    for r in got:
        assert abs(r.distinct_contacts - exact[(r.month, r.source)]) <= 0.05 * exact[(r.month, r.source)]
        assert r.distinct_contacts <= r.leads


def test_probability_quantiles_rank_condition(spark, sf01):
    leads = jobs.clean_leads(spark, sf01).filter(F.col("odoo_probability").isNotNull())
    values = {}
    for r in leads.select("source_label", "odoo_probability").collect():
        values.setdefault(r.source_label, []).append(r.odoo_probability)
    for r in jobs.approx_probability_quantiles(spark, sf01).collect():
        xs = sorted(values[r.source])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(1 for x in xs if x < v)
            at_most = sum(1 for x in xs if x <= v)
            # Some rank held by v lies within 1% of n (at least one rank) of q * n.
            assert below - max(1, 0.01 * n) <= q * n <= at_most + max(1, 0.01 * n)


def test_handoff_model_beats_chance_on_held_out_leads(spark, sf01):
    leads = jobs.clean_leads(spark, sf01)
    features = propensity.lead_features(leads).filter(F.col("day") < F.lit(dt.date(2026, 5, 6))).withColumn(
        "label", F.coalesce(F.col("was_handed_off"), F.lit(False)).cast("double")
    )
    auc = propensity.held_out_auc(features, "label", propensity.handoff_pipeline())
    # About 4,000 held-out leads put the standard error of the AUC near 0.01.
    assert auc > 0.52


def test_won_model_finds_a_known_pattern(spark):
    """Made-up leads whose wins hang on source and calls."""
    n = F.col("id")
    features = spark.range(4000).select(
        n.alias("lead_id"),
        F.concat(F.lit("source="), n % 3).alias("source_key"), (n % 2).cast("double").alias("ai"), F.lit(1.0).alias("handed"),
        F.log1p(n % 7).alias("log_calls"), F.log1p(n % 11).alias("log_chats"), (n % 5).cast("double").alias("weekday"),
        (n % 24).cast("double").alias("hour"), ((n % 3 == 0) & (n % 7 > 2)).cast("double").alias("label"),
    )
    assert propensity.held_out_auc(features, "label", propensity.won_pipeline()) > 0.85
