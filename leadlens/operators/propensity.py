"""Lead propensity models: hand-off and win likelihood from lead attributes.

Spark ML logistic regression: features are assembled with built-in
transformers, the optimizer aggregates gradients across executors, and
scoring is a distributed map. Nothing is collected except the fitted
coefficients.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens import config as C
from leadlens.functions import columns as X

CATEGORICAL = ("source_key", "stage_key", "status_key")
NUMERIC = ("ai", "log_calls", "log_chats", "crm_probability", "crm_probability_missing", "weekday", "hour")
# The win model sees neither the CRM's probability it is compared with nor the
# status and stage, which are set when a lead closes and tell the outcome.
WON_NUMERIC = ("ai", "handed", "log_calls", "log_chats", "weekday", "hour")


def lead_features(leads: DataFrame, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Model inputs of prepared clean leads (numeric and categorical columns)."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), X.utc_wall_clock("first_contact_at"))
    return leads.select(
        "lead_id", "day", "source_label", "disposition", "was_handed_off", "odoo_won", "odoo_probability",
        X.stage_label().alias("stage"),
        # Category values become feature names, which may not be empty.
        F.concat(F.lit("source="), F.col("source_label")).alias("source_key"),
        F.concat(F.lit("stage="), X.stage_label()).alias("stage_key"),
        F.concat(F.lit("status="), X.status_label()).alias("status_key"),
        X.is_true("ai_handled").cast("double").alias("ai"),
        X.is_true("was_handed_off").cast("double").alias("handed"),
        F.log1p(F.greatest(X.zero_if_null("outbound_call_count"), F.lit(0))).alias("log_calls"),
        F.log1p(F.greatest(X.zero_if_null("conversation_count"), F.lit(0))).alias("log_chats"),
        F.coalesce(F.col("odoo_probability"), F.lit(0.0)).alias("crm_probability"),
        F.col("odoo_probability").isNull().cast("double").alias("crm_probability_missing"),
        F.coalesce(F.dayofweek("day"), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce(F.hour(local), F.lit(0)).cast("double").alias("hour"),
    )


def _pipeline(label: str, categorical=CATEGORICAL, numeric=NUMERIC) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + list(numeric), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit_cached(pipeline: Pipeline, df: DataFrame) -> PipelineModel:
    """Fit with the training rows computed once.

    The indexers and the optimizer pass over the rows many times; the rows
    are persisted for the fit and released afterwards, so the lead scan and
    feature expressions run once instead of once per pass.
    """
    rows = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


def _score(model: PipelineModel, df: DataFrame, name: str) -> DataFrame:
    return model.transform(df).withColumn(name, vector_to_array("probability")[1])


def fit_handoff_model(features: DataFrame, as_of: dt.date, maturity_days: int = 14) -> PipelineModel:
    """Learn hand-off likelihood from leads old enough for their hand-off to be known.

    Trains on leads first contacted more than `maturity_days` before as_of,
    with a null hand-off flag read as not handed off.
    """
    past = features.filter(F.col("day") < F.lit(as_of - dt.timedelta(days=maturity_days))).withColumn(
        "label", X.is_true("was_handed_off").cast("double")
    )
    # Status is the outcome itself for closed leads; leave it out for hand-offs.
    return fit_cached(handoff_pipeline(), past)


def _has_rows(df: DataFrame) -> bool:
    return df.limit(1).count() > 0


def handoff_propensity(leads: DataFrame, as_of: dt.date, tz: str = C.REPORT_ZONE, maturity_days: int = 14) -> DataFrame:
    """Score the active leads not yet handed off by their hand-off likelihood.

    With no lead old enough to learn from, the scores are null.
    """
    features = lead_features(leads, tz)
    current = features.filter(F.col("disposition").isNull() & ~X.is_true("was_handed_off"))
    past = features.filter(F.col("day") < F.lit(as_of - dt.timedelta(days=maturity_days)))
    if _has_rows(past):
        current = _score(fit_handoff_model(features, as_of, maturity_days), current, "handoff_score")
    else:
        current = current.withColumn("handoff_score", F.lit(None).cast("double"))
    return current.select("lead_id", F.col("source_label").alias("source"), "day", "stage", "handoff_score")


def won_pipeline() -> Pipeline:
    return _pipeline("label", categorical=("source_key",), numeric=WON_NUMERIC)


def handoff_pipeline() -> Pipeline:
    return _pipeline("label", categorical=("source_key", "stage_key"))


def won_propensity(leads: DataFrame, tz: str = C.REPORT_ZONE) -> DataFrame:
    """A model close probability (0-100) for every open lead, next to the CRM's own.

    Learns from settled leads, those won or with a disposition; their own
    model probability is null, as are all without a settled lead to learn from.
    """
    features = lead_features(leads, tz).withColumn("label", X.is_true("odoo_won").cast("double"))
    settled = X.is_true("odoo_won") | F.col("disposition").isNotNull()
    past = features.filter(settled)
    if _has_rows(past):
        scored = _score(fit_cached(won_pipeline(), past), features, "score").withColumn("score", F.when(~settled, F.col("score")))
    else:
        scored = features.withColumn("score", F.lit(None).cast("double"))
    return scored.select(
        "lead_id", F.col("source_label").alias("source"),
        F.col("odoo_probability").alias("crm_probability"),
        (F.col("score") * 100).alias("model_probability"),
    )


def held_out_auc(features: DataFrame, label: str, pipeline: Pipeline, test_fraction: float = 0.3, seed: int = 7) -> float:
    """Area under ROC on a held-out split (split by a hash of lead_id)."""
    bucket = F.abs(F.xxhash64("lead_id", F.lit(seed))) % 1000
    train = features.filter(bucket >= int(test_fraction * 1000))
    test = features.filter(bucket < int(test_fraction * 1000))
    model = fit_cached(pipeline, train)
    scored = model.transform(test)
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction").evaluate(scored)
