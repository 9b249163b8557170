"""Logistic regression models for rating propensity and negative feedback, based on answer features.

Features are bucketed and identical examples are aggregated into weighted rows, so the optimiser
iterates over the distinct feature combinations instead of over all events.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.definitions import SLO_MS
from answergauge.scratch import checkpoint

# Log2 length in buckets of width 0.5, centred on 360 tokens. The squared term lets the model
# penalise both very short and very long answers.
_LOG_LENGTH_SQL = (
    "bround(2 * log2(least(greatest(coalesce(response_tokens, 360), 32), 4096) / 360))"
)

# Feature hashing handles nulls and unseen categories without a vocabulary.
FEATURES = {
    "f_module": "module_tag",
    "f_role": "user_role",
    "f_country": "country",
    "f_plan": "plan",
    "f_firm_size": "firm_size_bucket",
    "f_cached": "is_cached",
    "f_slow": f"response_latency_ms > {SLO_MS}",
    "f_thin_retrieval": "retrieved_chunks < 3",
    "f_retrieval": "least(greatest(retrieved_chunks, 0), 12)",
    "f_retrieval_unknown": "int(retrieved_chunks is null)",
    "f_length": _LOG_LENGTH_SQL,
    "f_length_squared": f"pow({_LOG_LENGTH_SQL}, 2)",
}
NUM_HASH_FEATURES = 2**12
REGULARIZATION = 0.01
# Predicted probabilities are clipped so they are never exactly 0 or 1.
PROBABILITY_EPSILON = 1e-6


def fit_rating_propensity(enriched: DataFrame) -> PipelineModel | None:
    """Fit a model of the probability that an answer receives any valid feedback."""
    return _fit_classifier(
        enriched,
        yes="int(valid_feedback_count > 0)",
        no="int(valid_feedback_count = 0)",
    )


def fit_rejection(enriched: DataFrame) -> PipelineModel | None:
    """Fit a model of the probability that a valid rating is negative. Each rating is one training example."""
    rated = enriched.where("valid_feedback_count > 0")
    return _fit_classifier(
        rated, yes="negative_feedback_count", no="positive_feedback_count"
    )


def with_probability(enriched: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the predicted ``probability`` to each event, defaulting to 0.5 if there is no model."""
    if model is None:
        return enriched.withColumn("probability", F.lit(0.5))
    scored = model.transform(enriched.selectExpr("*", *_feature_expressions()))
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(PROBABILITY_EPSILON)),
        F.lit(1 - PROBABILITY_EPSILON),
    )
    return scored.withColumn("probability", clipped).selectExpr(
        *enriched.columns, "probability"
    )


def _feature_expressions() -> list[str]:
    return [f"{expr} as {name}" for name, expr in FEATURES.items()]


def _fit_classifier(enriched: DataFrame, yes: str, no: str) -> PipelineModel | None:
    """Fit on the per-event class counts ``yes`` and ``no``; return ``None`` unless both classes are present."""
    train_df = checkpoint(
        enriched.groupBy(*map(F.expr, _feature_expressions()))
        .agg(F.expr(f"sum({yes}) as ayes"), F.expr(f"sum({no}) as noes"))
        .selectExpr(*FEATURES, "stack(2, 1D, ayes, 0D, noes) as (label, weight)")
        .where("weight > 0")
    )
    if train_df.select("label").distinct().count() < 2:
        return None
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=REGULARIZATION,
        rawPredictionCol="",
        predictionCol="",
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)
