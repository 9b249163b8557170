import math
import random

import pytest

from answergauge.llm import frequencies
from answergauge.llm.passages import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
    tokenize_words,
)
from tests.support import assert_same_rows, index_by_key


def brute_force(rows, window):
    def make_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ranked_docs = [
        (id_, math.inf if id_ is None else id_, tokenize_words(text))
        for id_, text in rows
    ]
    min_rank_by_passage = {}
    for _, rank, words in ranked_docs:
        for passage in make_ngrams(words):
            min_rank_by_passage[passage] = min(
                rank, min_rank_by_passage.get(passage, rank)
            )
    for id_, rank, words in ranked_docs:
        keep_mask = [True] * len(words)
        for start, passage in enumerate(make_ngrams(words)):
            if min_rank_by_passage[passage] < rank:
                keep_mask[start : start + window] = [False] * window
        yield id_, len(words), keep_mask.count(False), " ".join(
            word for word, keep in zip(words, keep_mask) if keep
        )


def corpus():
    """Generate rows with a shared passage in varied contexts, edited copies of it, and small-vocabulary texts."""
    rng = random.Random(3)
    passage = make_random_text(0, 90)
    texts = [
        f"{make_random_text(seed, rng.randrange(70))} {passage} {make_random_text(-seed, rng.randrange(70))}"
        for seed in range(10, 50)
    ]
    texts += [replace_random_words(passage, seed, 1) for seed in range(15)]
    texts += [make_random_text(seed, 150, vocabulary=2) for seed in range(15)]
    texts += [" ".join(passage.split()[5 : 5 + n_words]) for n_words in (49, 50, 51)]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("window", "seed", "bucket_size"),
    [(50, 16, 512), (50, 4, 8), (7, 2, 40), (1, 1, 512)],
)
def test_removals_match_brute_force(spark, monkeypatch, window, seed, bucket_size):
    monkeypatch.setattr(frequencies, "BLOCK_BYTES", 50_000)
    rows = corpus() + make_edge_case_rows(long_words=60_000)
    cleaned = remove_repeated_passages(
        documents(spark, rows), window, seed, bucket_size
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(tokenize_words(row.text)))
        for row in cleaned
    ]
    assert_same_rows(actual, brute_force(rows, window))


def test_preserves_whitespace_and_merges_adjacent_spans(spark):
    rows = [
        (1, "a b c"),
        (2, "d e f"),
        (3, " x\n\na  b\tc d e f\ny  z a b c"),
        (4, "A b c"),
    ]
    cleaned = index_by_key(
        remove_repeated_passages(documents(spark, rows), window=3), "doc_id"
    )
    assert [cleaned[id_].text for id_, _ in rows] == [
        "a b c",
        "d e f",
        " x\n\ny  z ",
        "A b c",
    ]
    assert [tuple(span) for span in cleaned[3].removed] == [(1, 7), (9, 12)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
