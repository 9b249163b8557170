"""Fit a classifier chain (Read et al., 2011) on a bounded sparse matrix of binary features (cues).

Each category has a logistic regression model whose inputs are a text's features and the probabilities
predicted by the previous models in the chain. Training a later model on in-sample predictions would make it
rely on them too much, so it is trained on out-of-fold probabilities instead: each row's probabilities come
from models that were not trained on that row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A model uses at most MAX_FEATURES features, each overrepresented in its category (G-test, p < 0.001).
MAX_FEATURES = 512
MIN_G_STATISTIC = 10.83

L1_PENALTY = 0.5
L2_PENALTY = 0.01
NUM_ITERATIONS = 25


@dataclass(frozen=True)
class CategoryModel:
    """Logistic model for one category, with weights for the features, intercept and previous probabilities."""

    cue_weights: np.ndarray
    chain_weights: np.ndarray

    def predict(
        self, rows: np.ndarray, features: np.ndarray, prev_probs: np.ndarray
    ) -> np.ndarray:
        """Predict a probability for each row of ``prev_probs``. Text ``rows[i]`` contains ``features[i]``."""
        feature_logits = np.bincount(rows, self.cue_weights[features], len(prev_probs))
        return _logistic(
            feature_logits + _with_intercept(prev_probs) @ self.chain_weights
        )


def fit_chain(
    rows: np.ndarray,
    features: np.ndarray,
    n_features: int,
    labels: np.ndarray,
    folds: np.ndarray,
) -> list[CategoryModel]:
    """Fit one model per column of ``labels`` (1, 0 or NaN for unknown). ``folds`` holds each text's fold."""
    models = []
    prev_probs = np.empty((len(labels), 0))
    for y in labels.T:
        is_labelled = ~np.isnan(y)
        models.append(
            _fit_category_model(rows, features, n_features, prev_probs, y, is_labelled)
        )
        if len(models) < labels.shape[1]:
            out_of_fold = np.empty(len(labels))
            for fold in np.unique(folds):
                model = _fit_category_model(
                    rows,
                    features,
                    n_features,
                    prev_probs,
                    y,
                    is_labelled & (folds != fold),
                )
                out_of_fold[folds == fold] = model.predict(rows, features, prev_probs)[
                    folds == fold
                ]
            prev_probs = np.column_stack([prev_probs, out_of_fold])
    return models


def predict_chain(
    models: Sequence[CategoryModel],
    rows: np.ndarray,
    features: np.ndarray,
    n_texts: int,
) -> np.ndarray:
    """Return predicted probabilities with one column per model in the chain."""
    probabilities = np.empty((n_texts, 0))
    for model in models:
        probabilities = np.column_stack(
            [probabilities, model.predict(rows, features, probabilities)]
        )
    return probabilities


def _fit_category_model(
    rows: np.ndarray,
    features: np.ndarray,
    n_features: int,
    prev_probs: np.ndarray,
    y: np.ndarray,
    train_mask: np.ndarray,
) -> CategoryModel:
    """Fit an elastic-net logistic regression by coordinate descent. Only the intercept may be negative, so
    benign words cannot offset abusive ones."""
    rows, features = (np.cumsum(train_mask) - 1)[rows[train_mask[rows]]], features[
        train_mask[rows]
    ]
    y = y[train_mask]
    dense = _with_intercept(prev_probs[train_mask]).T
    model = CategoryModel(np.zeros(n_features), np.zeros(len(dense)))
    if not y.any():
        model.chain_weights[0] = -np.inf
        return model

    model.chain_weights[0] = np.log(y.sum() / (len(y) - y.sum() + 1))
    log_odds = np.full(len(y), model.chain_weights[0])
    selected = _select_features(features, y[rows], y, n_features)
    columns = [
        (model.cue_weights, feature, rows[features == feature], 1.0)
        for feature in selected
    ]
    columns += [
        (model.chain_weights, idx, slice(None), values)
        for idx, values in enumerate(dense)
    ]
    for _ in range(NUM_ITERATIONS):
        for weights, idx, row_idx, values in columns:
            is_intercept = weights is model.chain_weights and idx == 0
            predicted = _logistic(log_odds[row_idx])
            gradient = (
                ((predicted - y[row_idx]) * values).sum()
                + L2_PENALTY * weights[idx]
                + L1_PENALTY * (not is_intercept)
            )
            hessian = (predicted * (1 - predicted) * values**2).sum() + L2_PENALTY
            step = min(
                max(
                    -gradient / hessian,
                    -1.0,
                    -np.inf if is_intercept else -weights[idx],
                ),
                1.0,
            )
            weights[idx] += step
            log_odds[row_idx] += step * values
    return model


def _select_features(
    features: np.ndarray, feature_labels: np.ndarray, y: np.ndarray, n_features: int
) -> np.ndarray:
    """Return the features significantly associated with the positive class, by descending G statistic."""
    n_present = np.bincount(features, minlength=n_features)
    n_pos_present = np.bincount(features, feature_labels, n_features)
    n, n_pos = len(y), y.sum()
    split_log_likelihood = _log_likelihood(n_pos_present, n_present) + _log_likelihood(
        n_pos - n_pos_present, n - n_present
    )
    g_statistic = (
        2
        * (split_log_likelihood - _log_likelihood(n_pos, n))
        * (n_pos_present * n > n_pos * n_present)
    )
    top_features = np.argsort(-g_statistic, kind="stable")[:MAX_FEATURES]
    return top_features[g_statistic[top_features] >= MIN_G_STATISTIC]


def _log_likelihood(n_pos: np.ndarray, n: np.ndarray | int) -> np.ndarray:
    return sum(
        count * np.log(np.maximum(count, 1) / np.maximum(n, 1))
        for count in (n_pos, n - n_pos)
    )


def _with_intercept(prev_probs: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(prev_probs)), prev_probs])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
