import random
from collections import Counter

import pytest

from answergauge.frames import create_small_dataframe
from answergauge.llm import queries
from answergauge.llm.weak_supervision import LabelModel, score_quality
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    tokenize_words,
)
from tests.support import assert_same_rows


def brute_force_signals(text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force_and_blank_texts_are_rejected(spark):
    rows = [
        (id_, make_random_text(id_, 5 * id_, vocabulary=5).replace("w0 ", "w0\n"))
        for id_ in range(30)
    ]
    rows += [
        (50, "a #b\n\n \na #b\na #b \n \na #b\r\n|<*>"),
        (51, "a b"),
        (52, "c a b c"),
        *make_edge_case_rows(),
    ]
    scored_docs = score_quality(documents(spark, rows))
    signals = scored_docs.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(signals, [(id_, *brute_force_signals(text)) for id_, text in rows])
    assert scored_docs.where(
        "is_good and n_words = 0 or not quality_probability between 0 and 1"
    ).isEmpty()


def test_accuracies_are_recovered_from_votes_alone(spark):
    rng = random.Random(1)
    accuracy_on_good = [0.98, 0.95, 0.9, 0.7, 0.6]
    accuracy_on_bad = [0.9, 0.6, 0.8, 0.85, 0.5]

    def simulate_votes(is_good):
        label = 1 if is_good else -1
        votes = [
            label if rng.random() < accuracy else -label
            for accuracy in (accuracy_on_good if is_good else accuracy_on_bad)
        ]
        return [vote * (rng.random() < 0.8) for vote in votes]

    votes_df = create_small_dataframe(
        spark,
        [[simulate_votes(rng.random() < 0.7)] for _ in range(30_000)],
        "votes array<int>",
    )
    model = LabelModel.fit(votes_df, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)

    cases = create_small_dataframe(
        spark, [[[1, 0, 0, -1, -1]], [[-1, 0, 0, 1, 1]]], "votes array<int>"
    )
    reliable_positive_prob, reliable_negative_prob = (
        row[0] for row in cases.select(model.probability(cases.votes)).collect()
    )
    assert reliable_negative_prob < 0.5 < reliable_positive_prob


def test_predictions_match_unseen_ground_truth_labels(spark, medium_dir):
    labelled = queries.quality_verdicts(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    rows = labelled.where("n_words >= 50").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.99 * len(rows)
    assert any(row.kept and -1 in row.votes for row in rows)
    assert labelled.where("kept and base_failed").isEmpty()


def test_clean_corpus_has_low_rejection_rate(spark, medium_dir):
    good_labels = spark.read.parquet(f"{medium_dir}/labels.parquet").where(
        "quality = 1"
    )
    scored_docs = score_quality(
        queries.read_documents(spark, medium_dir).join(good_labels, "doc_id")
    )
    assert scored_docs.where("not is_good").count() <= 0.01 * scored_docs.count()


def test_empty_input_returns_no_scores(spark):
    assert score_quality(documents(spark, [])).collect() == []
