"""Toxicity scoring with a chain of linear classifiers, one per category.

Features indicate which lower-cased words and stems occur in a text at least once, and which at least twice.
Stems generalize to inflections not seen in training. Spark extracts features from a bounded sample of labelled
texts and selects those most associated with a positive label in any category. The chain is fitted on that
bounded feature matrix and then scores full texts without a shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answergauge.llm.arrays import (
    Ragged,
    list_lengths,
    to_list_array,
    concat_ranges,
    find_run_boundaries,
    text_bytes,
    iter_text_slices,
)
from answergauge.llm.chains import CategoryModel, fit_chain, predict_chain
from answergauge.llm.documents import doc_id, sanitize_text
from answergauge.llm.key_weights import KeyExtractor, count_keys
from answergauge.llm.tables import materialize
from answergauge.llm.words import Words, hash_strings, shingle_sets
from answergauge.operators.dedup import keep_first

STEM_BYTES = range(4, 10)
VOCABULARY_SIZE = 2048

# The constants of the 64-bit FNV hash.
_FNV_OFFSET = np.uint64(0xCBF29CE484222325)
_FNV_PRIME = np.uint64(0x100000001B3)

# Common English keywords that indicate the abuse category of a toxic text.
ABUSE_KEYWORDS = {
    "threat": ("die", "hurt", "kill", "murder", "shoot", "stab"),
    "profanity": ("bastard", "crap", "damn", "fuck", "shit"),
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain: ordered categories, feature hashes (``cues``) and a model per category (``links``)."""

    categories: tuple[str, ...]
    cues: np.ndarray
    links: list[CategoryModel]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return one row of category probabilities per text."""
        features = _extract_features(texts, among=self.cues)
        return predict_chain(
            self.links,
            features.rows,
            np.searchsorted(self.cues, features.values),
            len(texts),
        )


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the 0/1 ``categories`` for at most ``max_rows`` labelled ids, sampled by hash.

    Labels with no id or no matching document are ignored, and a null label means unknown. Conflicting labels
    resolve to positive. Texts that share an id are deduplicated, with the text hash as the tie-breaker.
    """
    label_aggs = [
        F.max(F.signum(F.col(name).cast("double"))).alias(name) for name in categories
    ]
    doc_labels = (
        labels.where("doc_id is not null")
        .dropna(how="all", subset=categories)
        .groupBy(doc_id())
        .agg(*label_aggs)
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    sample = (
        docs.select(doc_id(), "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("text", sanitize_text())
    )
    return keep_first(sample, ["doc_id"], [F.xxhash64("text")])


def with_category_labels(
    sample: DataFrame,
    label_col: str,
    keywords: Mapping[str, Sequence[str]] = ABUSE_KEYWORDS,
) -> DataFrame:
    """Derive category labels from the overall ``label_col``: positive if the text is toxic and has a category keyword."""
    patterns = {
        category: rf"(?i)\b(?:{'|'.join(words)})\b"
        for category, words in keywords.items()
    }
    conditions = {
        category: (F.col(label_col) > 0) & F.col("text").rlike(pattern)
        for category, pattern in patterns.items()
    }
    return sample.withColumns(
        {
            category: condition.cast("double")
            for category, condition in conditions.items()
        }
    )


def train(
    sample: DataFrame, categories: Sequence[str], n_folds: int = 4
) -> ToxicityModel:
    """Fit a classifier chain over ``categories``, in order, on the output of :func:`sample_labelled_docs`.

    Most near-duplicates with the same labels are removed, as they would otherwise count as independent evidence
    and leak between folds. A category without a positive example gets probability 0 for every text.
    """
    labels = F.array(
        *[F.coalesce(F.col(name).cast("double"), F.lit(np.nan)) for name in categories]
    )
    signature = _text_hashes_column(_compute_minhashes).alias("signature")
    with_signatures = sample.select("doc_id", "text", labels.alias("labels"), signature)
    examples = materialize(
        keep_first(with_signatures, ["labels", "signature"], [F.col("doc_id")])
    )
    vocabulary = _select_features(examples)

    fold = F.pmod(F.xxhash64("doc_id"), F.lit(n_folds)).alias("fold")
    featurized = examples.select(
        "doc_id",
        fold,
        "labels",
        _text_hashes_column(partial(_extract_features, among=vocabulary)).alias("cues"),
    )
    table = featurized.toArrow().sort_by("doc_id")
    features = Ragged.of(table["cues"])
    targets = Ragged.of(table["labels"]).values.reshape(-1, len(categories))
    models = fit_chain(
        features.rows,
        np.searchsorted(vocabulary, features.values),
        len(vocabulary),
        targets,
        table["fold"].to_numpy(),
    )
    return ToxicityModel(tuple(categories), vocabulary, models)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, one ``<category>_probability`` per category and ``is_toxic`` for each row.

    ``is_toxic`` is true if the last category's probability is at least ``threshold``. Null or blank text
    scores like any text with no selected features. Features are not scaled by text length, and duplicate
    rows get the same scores.
    """
    scored = docs.select(doc_id(), _predict_probabilities(model).alias("scores"))
    probability_cols = [
        F.col("scores")[i].alias(f"{name}_probability")
        for i, name in enumerate(model.categories)
    ]
    return scored.select(
        "doc_id",
        *probability_cols,
        (F.element_at("scores", -1) >= threshold).alias("is_toxic"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` would flag as toxic."""
    return docs.where(F.element_at(_predict_probabilities(model), -1) < threshold)


def _predict_probabilities(model: ToxicityModel) -> Column:
    @F.arrow_udf("array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        scores = np.concatenate(
            [model.predict(text_slice) for text_slice in _parts(texts)]
        )
        return to_list_array(scores.ravel(), np.full(len(scores), len(model.links)))

    return predict(sanitize_text())


def _text_hashes_column(extractor: KeyExtractor) -> Column:
    @F.arrow_udf("array<long>")
    def extract_hashes(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [extractor(text_slice).to_arrow() for text_slice in _parts(texts)]
        )

    return extract_hashes("text")


def _compute_minhashes(texts: pa.Array) -> Ragged:
    """Return each text's two smallest shingle hashes, which near-duplicates usually share and other texts rarely do."""
    shingles = shingle_sets(texts, 3)
    return Ragged(shingles.values.view(np.int64), shingles.lengths).where(
        concat_ranges(0, shingles.lengths) < 2
    )


def _select_features(examples: DataFrame) -> np.ndarray:
    """Return the sorted hashes of the features most over-represented in positive examples, by Poisson deviance."""
    is_positive = "array_contains(labels, 1D)"
    positive_rate = examples.selectExpr(
        f"coalesce(avg(int({is_positive})), 0)"
    ).first()[0]
    counts = count_keys(examples, _extract_features, is_positive).select(
        "key",
        F.col("marked").alias("seen"),
        (F.col("frequency") * positive_rate).alias("expected"),
    )
    deviance = F.expr("seen * ln(seen / expected) - seen + expected")
    top_features = (
        counts.where("seen > greatest(1, expected)")
        .orderBy(deviance.desc(), "key")
        .limit(VOCABULARY_SIZE)
    )
    return np.array(sorted(row.key for row in top_features.collect()), np.int64)


def _parts(texts: pa.Array) -> list[pa.Array]:
    return [
        batch["text"] for batch in iter_text_slices([pa.record_batch({"text": texts})])
    ] or [texts]


def _extract_features(texts: pa.Array, among: np.ndarray | None = None) -> Ragged:
    """Return each text's features in ascending order, optionally restricted to those in ``among``.

    A feature is the hash of a word or stem, with the lowest bit set to 0 for its first occurrence and 1 for its second.
    """
    words = Words.of(texts)
    word_hashes = _hash_terms_and_stems(words.vocabulary)
    if among is not None:
        word_hashes = word_hashes.where(
            _is_in(word_hashes.values, np.unique(among & ~1))
        )
    unique_hashes, hash_ids = np.unique(word_hashes.values, return_inverse=True)
    occurrences = Ragged(hash_ids, word_hashes.lengths).take(words.ids.values)
    packed_keys = np.sort(
        np.repeat(words.ids.rows, occurrences.lengths) << 32 | occurrences.values
    )
    occurrence_index = concat_ranges(0, np.diff(find_run_boundaries(packed_keys)))
    features = Ragged(
        unique_hashes[packed_keys & 0xFFFFFFFF] + occurrence_index,
        words.ids.sums(occurrences.lengths),
    ).where(occurrence_index < 2)
    return features if among is None else features.where(_is_in(features.values, among))


def _hash_terms_and_stems(words: pa.Array) -> Ragged:
    """Hash each word's terms and their stems. Stems are prefixes, so their hashes are intermediate FNV-1a states."""
    term_lists = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    terms = text_bytes(term_lists.flatten())
    padded = np.pad(terms.values, (0, STEM_BYTES.stop))
    starts = terms.offsets[:-1]
    hash_arrays = [hash_strings(term_lists.flatten())]
    state = np.full(len(starts), _FNV_OFFSET)
    for length in range(1, STEM_BYTES.stop):
        state = (state ^ padded[starts + length - 1]) * _FNV_PRIME
        if length in STEM_BYTES:
            hash_arrays.append(state)
    hashes = Ragged(
        np.column_stack(hash_arrays).view(np.int64).ravel() & ~1,
        list_lengths(term_lists) * len(hash_arrays),
    )
    return hashes.where((terms.lengths[:, None] >= (1, *STEM_BYTES)).ravel())


def _is_in(values: np.ndarray, unique_values: np.ndarray) -> np.ndarray:
    return pd.Index(unique_values).get_indexer(values) >= 0
