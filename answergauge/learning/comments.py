"""Text classification of restricted feedback comments. Comment text never appears in the results."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame

from answergauge.definitions import REASON_TAGS
from answergauge.functions.text import sql_list
from answergauge.plans.periods import RECENT_START, ReportingWindow

# A token is a sequence of letters, or a single character in scripts written without spaces.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
WORD_PATTERN = rf"[{_UNSPACED_SCRIPTS}]|[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]+"
NUM_HASH_FEATURES = 2**15


def select_complaints(feedback: DataFrame, window: ReportingWindow) -> DataFrame:
    """Select negative feedback with a comment. ``is_training`` flags tagged rows from before the recent period."""
    is_training = f"reason_tag in {sql_list(REASON_TAGS)} and date(created_at) < {window.day(RECENT_START)}"
    return feedback.where("thumbs = -1 and trim(free_text) <> ''").selectExpr(
        "feedback_id",
        "reason_tag",
        "lower(free_text) as comment",
        f"({is_training}) is true as is_training",
    )


def fit_reason_tagger(training_df: DataFrame) -> PipelineModel | None:
    """Fit a naive Bayes classifier that predicts reason tags from comments; return ``None`` without training data.

    Tokens are hashed, so the saved model contains no vocabulary and is language-agnostic.
    """
    indexer = StringIndexer(
        inputCol="reason_tag", outputCol="label", stringOrderType="alphabetAsc"
    )
    training_df.persist()
    try:
        indexer_model = indexer.fit(training_df)
        if not indexer_model.labels:
            return None
        stages = [
            RegexTokenizer(
                inputCol="comment",
                outputCol="words",
                pattern=WORD_PATTERN,
                gaps=False,
                toLowercase=False,
            ),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=NUM_HASH_FEATURES,
                binary=True,
            ),
            NaiveBayes(modelType="complement"),
            IndexToString(
                inputCol="prediction",
                outputCol="suggested_tag",
                labels=indexer_model.labels,
            ),
        ]
        return Pipeline(stages=stages).fit(indexer_model.transform(training_df))
    finally:
        training_df.unpersist()


def suggest_reasons(comments: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each complaint's original tag and the tag predicted from its comment alone."""
    if model is None:
        return comments.selectExpr(
            "feedback_id", "reason_tag", "string(null) as suggested_tag"
        )
    return model.transform(comments).select(
        "feedback_id", "reason_tag", "suggested_tag"
    )
