"""Statistical adjustments and ML models over the snapshot in a data directory.

Each model is trained on the previous period, published under ``output``, and reloaded from there
to score the recent period, which is held out from training.
"""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from answergauge.learning import (
    bootstrap,
    comments,
    latency,
    raking,
    ratings,
    shrinkage,
    themes,
)
from answergauge.learning.registry import load_model, publish_model
from answergauge.plans.enrichment import attach_feedback
from answergauge.plans.models import Models, WindowModels
from answergauge.plans.periods import PREVIOUS_START, RECENT_START
from answergauge.sources.store import Store


def quality_score_intervals(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Return weekly quality scores with 95% bootstrap intervals to show the uncertainty of low-volume weeks."""
    return bootstrap.bootstrap_score_intervals(
        Models.of(spark, data_dir).window_facts, seed
    )


def raked_positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly positive rate, with ratings weighted to match the distribution of all answers."""
    models = Models.of(spark, data_dir)
    return raking.raked_positive_rate(models.with_context(models.window_facts))


def shrunk_workspace_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workspace's recent positive rate, shrunk towards the platform rate using a fitted prior."""
    models = Models.of(spark, data_dir)
    recent_facts = attach_feedback(
        models.events_since(RECENT_START), models.feedback_counts
    )
    return shrinkage.compute_shrunk_rates(recent_facts, models.workspaces)


def feedback_propensity_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each recent answer's probability of being rated, to measure selection bias in the feedback."""
    scored = _score_recent(
        spark, data_dir, output, "feedback_propensity", ratings.fit_rating_propensity
    )
    return scored.selectExpr(
        "event_id", "valid_feedback_count > 0 as has_feedback", "probability"
    )


def negative_feedback_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability of a negative rating for each recent answer, including unrated ones."""
    scored = _score_recent(
        spark, data_dir, output, "negative_feedback", ratings.fit_rejection
    )
    return scored.select(
        "event_id", "valid_feedback_count", "negative_feedback_count", "probability"
    )


def expected_latency_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return actual and expected latency per recent answer, to distinguish slowdowns from longer answers."""
    models = Models.of(spark, data_dir)
    train_df = models.events_since(PREVIOUS_START).where(
        f"not {models.window.is_recent('event_date')}"
    )
    model = _publish_and_reload_model(
        Store(spark, output), "expected_latency", latency.fit_latency_model(train_df)
    )
    scored = latency.with_expected_latency(models.events_since(RECENT_START), model)
    return scored.select("event_id", "response_latency_ms", "expected_latency_ms")


def reason_tag_suggestions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest a reason tag for each new or untagged complaint, without exposing the comment text."""
    models = Models.of(spark, data_dir)
    complaints = comments.select_complaints(models.feedback, models.window)
    fitted_model = comments.fit_reason_tagger(complaints.where("is_training"))
    model = _publish_and_reload_model(
        Store(spark, output), "reason_tagger", fitted_model
    )
    return comments.suggest_reasons(complaints.where("not is_training"), model)


def feedback_text_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recurring complaint, praise and subject keywords in the comments, per period and module."""
    models = Models.of(spark, data_dir)
    events = models.events_since(PREVIOUS_START)
    return themes.extract_comment_themes(
        models.feedback, events, models.window, models.much_rated
    )


def _score_recent(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    name: str,
    fit: Callable[[DataFrame], PipelineModel | None],
) -> DataFrame:
    models = WindowModels.of(spark, data_dir)
    enriched = models.with_context(models.window_facts)
    is_recent = models.window.is_recent("event_date")
    model = _publish_and_reload_model(
        Store(spark, output), name, fit(enriched.where(f"not {is_recent}"))
    )
    return ratings.with_probability(enriched.where(is_recent), model)


def _publish_and_reload_model(
    store: Store, name: str, model: PipelineModel | None
) -> PipelineModel | None:
    publish_model(store, name, model)
    return load_model(store, name)
