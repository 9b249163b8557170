"""Predict response latency from module, response length, retrieved chunks and cache usage.

Timeouts would heavily skew a mean, so events are first aggregated to the median latency per
feature combination. A weighted regression on the log medians then smooths them and
generalizes to unseen combinations.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.operators.percentiles import exact_percentiles
from answergauge.scratch import checkpoint

# Cached responses skip generation, so length and retrieval do not affect their latency.
_IS_GENERATED_SQL = "int(is_cached is not true)"
# Log2 of the response length relative to 360 tokens, rounded to the nearest 0.25.
_LOG_LENGTH_SQL = "bround(4 * log2(least(greatest(coalesce(response_tokens, 360), 16), 16384) / 360)) / 4"
_CHUNK_COUNT_SQL = "least(greatest(retrieved_chunks, 0), 32)"

FEATURES = {
    "f_cached": "coalesce(string(is_cached), 'unknown')",
    "f_module": f"{_IS_GENERATED_SQL} || module_tag",
    "f_length": f"{_IS_GENERATED_SQL} * {_LOG_LENGTH_SQL}",
    "f_length_squared": f"{_IS_GENERATED_SQL} * pow({_LOG_LENGTH_SQL}, 2)",
    "f_retrieval": f"{_IS_GENERATED_SQL} * {_CHUNK_COUNT_SQL}",
    "f_retrieval_by_length": f"{_IS_GENERATED_SQL} * {_CHUNK_COUNT_SQL} * {_LOG_LENGTH_SQL}",
    "f_retrieval_unknown": f"{_IS_GENERATED_SQL} * int(retrieved_chunks is null)",
}
NUM_HASH_FEATURES = 2**9
REGULARIZATION = 1e-3
# Histogram buckets per unit of log latency, giving a resolution of 1%.
LOG_STEPS = 100
# Log of the largest latency that the source column can represent.
MAX_LOG_LATENCY = 44


def fit_latency_model(events: DataFrame) -> PipelineModel | None:
    """Fit the model on staged events with a valid latency; return ``None`` if there are none."""
    bucket_expr = f"bigint({LOG_STEPS} * log1p(response_latency_ms) + 0.5) as step"
    histogram = (
        events.where("is_valid_latency")
        .groupBy(*map(F.expr, [*_feature_expressions(), bucket_expr]))
        .count()
    )
    medians = exact_percentiles(
        histogram, list(FEATURES), "step", "count", {"median": 0.5}
    )
    training_df = checkpoint(medians.selectExpr("*", f"median / {LOG_STEPS} as label"))
    if training_df.isEmpty():
        return None
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    regression = LinearRegression(
        weightCol="count", regParam=REGULARIZATION, solver="normal"
    )
    return Pipeline(stages=[hasher, regression]).fit(training_df)


def with_expected_latency(events: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``expected_latency_ms`` to each event. The column is null if ``model`` is ``None``."""
    if model is None:
        return events.selectExpr("*", "double(null) as expected_latency_ms")
    latency_expr = f"expm1(least(greatest(prediction, 0), {MAX_LOG_LATENCY}))"
    predictions = model.transform(events.selectExpr("*", *_feature_expressions()))
    return predictions.selectExpr(
        *events.columns, f"{latency_expr} as expected_latency_ms"
    )


def _feature_expressions() -> list[str]:
    return [f"{expr} as {name}" for name, expr in FEATURES.items()]
