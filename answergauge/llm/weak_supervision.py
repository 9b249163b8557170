"""Weakly supervised quality scoring, with rule accuracies learned without labels (Dawid and Skene, 1979).

Each document has a latent label, good or bad. A rule either abstains, which carries no information, or votes,
with separate accuracies on good and bad documents. Expectation-maximization estimates these accuracies from
agreement between rules across the corpus. The score is the posterior probability of being good, so one
negative vote from an unreliable rule does not reject a document, as it would if all rules had to pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answergauge.llm.tables import materialize
from answergauge.llm.text_signals import compute_text_signals

# Fitting collects one count per vote pattern, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12

# Priors, weighted as PRIOR_DOCUMENTS pseudo-observations. Each rule detects only some types of
# low-quality text, so it is expected to miss many bad documents.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.95
PRIOR_ACCURACY_ON_BAD = 0.5
PRIOR_DOCUMENTS = 10

MIN_WORDS_FOR_RATIOS = 20


@dataclass(frozen=True)
class Rule:
    """A labelling rule with SQL predicates on the text signals for voting good or bad. Abstains if neither matches."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad or 0 to abstain."""
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


def _per_word_rule(name: str, signal: str, good: str, bad: str) -> Rule:
    ratio_sql = f"if(n_words >= {MIN_WORDS_FOR_RATIOS}, {signal} / n_words, null)"
    return Rule(name, f"{ratio_sql} {good}", f"{ratio_sql} {bad}")


RULES = (
    _per_word_rule(
        "word_length", "word_chars", good="between 3 and 10", bad="not between 2 and 14"
    ),
    _per_word_rule("symbols", "n_symbols", good="<= 0.05", bad="> 0.1"),
    _per_word_rule("letters", "n_lettered_words", good=">= 0.9", bad="< 0.8"),
    _per_word_rule("plain_words", "n_plain_words", good=">= 0.85", bad="< 0.75"),
    _per_word_rule("function_words", "n_short_words", good=">= 0.12", bad="< 0.08"),
    _per_word_rule("shouting", "n_capital_words", good="<= 0.1", bad="> 0.25"),
    _per_word_rule("noise", "n_noisy_words", good="<= 0.03", bad="> 0.1"),
    _per_word_rule(
        "sentences",
        "n_sentence_ends",
        good="between 0.02 and 0.25",
        bad="not between 0.005 and 0.4",
    ),
    _per_word_rule("repeated_phrases", "n_repeat_words", good="<= 0.25", bad="> 0.5"),
    _per_word_rule("echoes", "n_echo_words", good="<= 0.05", bad="> 0.15"),
    _per_word_rule("dominant_word", "top_word_count", good="<= 0.15", bad="> 0.25"),
    Rule(
        "repeated_lines",
        good="n_lines > 2 and n_dup_lines <= 0.1 * n_lines",
        bad="n_dup_lines > 0.3 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The estimated share of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes_df: DataFrame, n_rules: int) -> "LabelModel":
        """Fit the model to the ``votes`` column, running EM until the log-likelihood converges."""
        histogram = votes_df.groupBy("votes").count().toArrow()
        votes = (
            histogram["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_rules)
        )
        order = np.lexsort(votes.T)
        pos_votes = votes[order] > 0
        neg_votes = votes[order] < 0
        counts = histogram["count"].to_numpy()[order]

        n_good = n_bad = np.zeros(len(counts))
        prev_log_likelihood = -np.inf
        while True:
            sensitivity, specificity = _estimate_accuracies(
                n_good @ pos_votes,
                n_good @ neg_votes,
                n_bad @ pos_votes,
                n_bad @ neg_votes,
            )
            good_share = (n_good.sum() + PRIOR_DOCUMENTS * PRIOR_GOOD_SHARE) / (
                n_good.sum() + n_bad.sum() + PRIOR_DOCUMENTS
            )

            log_joint_good = (
                np.log(good_share)
                + pos_votes @ np.log(sensitivity)
                + neg_votes @ np.log1p(-sensitivity)
            )
            log_joint_bad = (
                np.log1p(-good_share)
                + neg_votes @ np.log(specificity)
                + pos_votes @ np.log1p(-specificity)
            )
            log_marginal = np.logaddexp(log_joint_good, log_joint_bad)
            if (
                abs((log_likelihood := counts @ log_marginal) - prev_log_likelihood)
                <= 1e-10 * counts.sum()
            ):
                return cls(float(good_share), sensitivity, specificity)
            n_good = counts * np.exp(log_joint_good - log_marginal)
            n_bad = counts * np.exp(log_joint_bad - log_marginal)
            prev_log_likelihood = log_likelihood

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document with these votes is good."""
        log_odds = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        for i, (sensitivity, specificity) in enumerate(
            zip(self.accuracy_on_good, self.accuracy_on_bad)
        ):
            pos_weight = float(np.log(sensitivity / (1 - specificity)))
            neg_weight = float(np.log((1 - sensitivity) / specificity))
            log_odds += (
                F.when(votes[i] > 0, pos_weight)
                .when(votes[i] < 0, neg_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the text signals, ``votes``, ``quality_probability`` and ``is_good`` for each row.

    Duplicate rows each contribute to the fit. The default rules all abstain on null, blank or very short text,
    so its probability is the corpus's share of good documents. A text without words is never marked good.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be between 1 and {MAX_RULES} rules")
    votes_df = materialize(
        compute_text_signals(docs).withColumn(
            "votes", F.array(*[rule.vote() for rule in rules])
        )
    )
    model = LabelModel.fit(votes_df, len(rules))
    scored = votes_df.withColumn(
        "quality_probability", model.probability(F.col("votes"))
    )
    return scored.withColumn(
        "is_good", (F.col("quality_probability") >= threshold) & (F.col("n_words") > 0)
    )


def _estimate_accuracies(
    true_pos: np.ndarray,
    false_neg: np.ndarray,
    false_pos: np.ndarray,
    true_neg: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return MAP estimates of rule accuracy on good (positive) and bad documents from expected confusion counts.

    A negative vote must never raise a document's score, so a rule that appears worse than chance gets zero weight.
    """
    smoothed_true_pos = true_pos + PRIOR_DOCUMENTS * PRIOR_ACCURACY_ON_GOOD
    smoothed_false_pos = false_pos + PRIOR_DOCUMENTS * (1 - PRIOR_ACCURACY_ON_BAD)
    n_good = true_pos + false_neg + PRIOR_DOCUMENTS
    n_bad = false_pos + true_neg + PRIOR_DOCUMENTS
    positive_rate = (smoothed_true_pos + smoothed_false_pos) / (n_good + n_bad)
    return np.maximum(smoothed_true_pos / n_good, positive_rate), 1 - np.minimum(
        smoothed_false_pos / n_bad, positive_rate
    )
