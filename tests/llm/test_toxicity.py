import random

import numpy as np
import pytest

from answergauge.frames import create_small_dataframe
from answergauge.llm import chains, queries, toxicity
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text
from tests.support import index_by_key

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on synthetic texts where "zorgle" marks an insult and "blargh" marks a threat."""
    rows = make_edge_case_rows()
    labels = [
        (9001, 0, 0, 0),
        (9007, 0, None, 0),
        (9007, 0, 0, None),
        (None, 1, 1, 1),
        (77777, 1, 1, 1),
    ]
    for id_ in range(400):
        is_insult, is_threat = id_ % 7 == 0, id_ % 11 == 0
        rows.append(
            (
                id_,
                make_random_text(id_, 40, vocabulary=300)
                + " zorgle" * is_insult
                + " blargh" * is_threat,
            )
        )
        labels.append(
            (id_, int(is_insult), int(is_threat), int(is_insult or is_threat))
        )
    sample = toxicity.sample_labelled_docs(
        documents(spark, rows),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
        CATEGORIES,
    )
    return toxicity.train(sample, CATEGORIES)


def test_distinguishes_categories_across_spelling_variants_and_text_lengths(
    spark, model
):
    rows = [
        (1, "you ¡ZORGLE!"),
        (2, "w1 " * 300_000 + "blargh"),
        (3, "such zorglers"),
        (4, make_random_text(4, 5000, 300)),
    ]
    scores = index_by_key(
        toxicity.score_toxicity(documents(spark, rows), model), "doc_id"
    )
    predictions = [
        (row.insult_probability > 0.5, row.threat_probability > 0.5, row.is_toxic)
        for row in scores.values()
    ]
    assert dict(zip(scores, predictions)) == {
        1: (True, False, True),
        2: (False, True, True),
        3: (True, False, True),
        4: (False, False, False),
    }


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    docs = documents(spark, [*make_edge_case_rows(), (None, "zorgle")])
    non_toxic_docs = toxicity.drop_toxic(docs, model)
    assert non_toxic_docs.columns == docs.columns and non_toxic_docs.count() == len(
        make_edge_case_rows()
    )
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


def test_model_trained_without_positive_labels_drops_no_rows(spark):
    docs = documents(spark, [(1, "zorgle"), (2, None)])
    for labels in ([], [(1, 0, 0, 0)]):
        sample = toxicity.sample_labelled_docs(
            docs, create_small_dataframe(spark, labels, LABELS_SCHEMA), CATEGORIES
        )
        assert (
            toxicity.drop_toxic(docs, toxicity.train(sample, CATEGORIES)).count() == 2
        )


def test_chained_classifier_learns_from_upstream_probability():
    """The second category has too few labels to learn twenty feature weights, but is predictable from the first."""
    row_indices = np.arange(0, 2000, 5)
    feature_indices = np.arange(400) % 20
    first_labels = (np.arange(2000) % 5 == 0).astype(float)
    second_labels = np.where(np.arange(2000) < 50, first_labels, np.nan)
    classifiers = chains.fit_chain(
        row_indices,
        feature_indices,
        20,
        np.column_stack([first_labels, second_labels]),
        np.arange(2000) % 3,
    )
    assert not classifiers[1].cue_weights.any()
    assert (
        (
            chains.predict_chain(classifiers, row_indices, feature_indices, 2000)[:, 1]
            > 0.5
        )
        == first_labels
    ).all()


def test_overfitted_upstream_classifier_gets_low_chain_weight():
    """Each feature occurs in only one fold, so the first classifier's out-of-fold predictions carry no signal."""
    rng = random.Random(0)
    folds = np.arange(600) % 3
    labels = np.array([float(rng.random() < 0.2) for _ in range(600)])
    row_indices = np.flatnonzero(labels)
    classifiers = chains.fit_chain(
        row_indices, folds[row_indices], 3, np.column_stack([labels, labels]), folds
    )
    assert (
        classifiers[0].cue_weights.min() > 3 and classifiers[1].chain_weights[1] < 0.5
    )


def test_held_out_documents_are_classified_accurately(spark, large_dir):
    docs = queries.read_documents(spark, large_dir)
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    sample = toxicity.sample_labelled_docs(
        docs, labels.where("doc_id % 4 > 0"), ["toxic"]
    )
    model = toxicity.train(
        toxicity.with_category_labels(sample, "toxic"),
        [*toxicity.ABUSE_KEYWORDS, "toxic"],
    )
    held_out = (
        toxicity.score_toxicity(docs, model)
        .join(labels.where("doc_id % 4 = 0"), "doc_id")
        .collect()
    )
    # Measure recall on high-quality texts only: noise overwrote the abusive words in some texts still labelled toxic.
    assert (
        np.mean([row.is_toxic for row in held_out if row.toxic and row.quality]) >= 0.97
    )
    assert np.mean([row.toxic for row in held_out if row.is_toxic]) >= 0.97
