import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from answergauge.llm import key_weights, queries
from answergauge.llm.context_tree import score_texts
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    tokenize_words,
)
from tests.support import assert_same_rows


def bits_with_context(text, depth):
    """Yield ``(bit prefix within the byte, context, bit)``. The context is the preceding bytes, most recent first."""
    data = b"\n" * depth + " ".join(tokenize_words(text, lower=True)).encode() + b"\n"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index, bit in enumerate(bits):
            yield bits[:bit_index], data[offset - depth : offset][::-1], int(bit)


def log_weighted(counts: Counter, depth: int, level: int = 0) -> float:
    """Compute the textbook context tree weighting log probability from one bit prefix's (context, bit) counts."""
    zeros, ones = (
        sum(n for (_, bit), n in counts.items() if bit == value) for value in (0, 1)
    )
    log_kt = (
        math.lgamma(zeros + 0.5)
        + math.lgamma(ones + 0.5)
        - math.lgamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    if level == depth:
        return log_kt
    children = defaultdict(Counter)
    for (context, bit), n in counts.items():
        children[context[level]][context, bit] = n
    log_children = sum(
        log_weighted(child, depth, level + 1) for child in children.values()
    )
    return max(log_kt, log_children) + math.log(
        (1 + math.exp(-abs(log_kt - log_children))) / 2
    )


def brute_force(rows, is_held_out, depth):
    training_texts = [text for id_, text in rows if not is_held_out(id_)]
    bit_counts = defaultdict(Counter)
    for prefix, context, bit in (
        entry for text in training_texts for entry in bits_with_context(text, depth)
    ):
        bit_counts[prefix][context, bit] += 1
    train_log_probs = {
        prefix: log_weighted(counts, depth) for prefix, counts in bit_counts.items()
    }
    unigrams = Counter(
        token
        for text in training_texts
        for token in [*tokenize_words(text, lower=True), None]
    )

    for id_, text in rows:
        score = sum(
            n
            * (
                log_weighted(bit_counts[prefix] + Counter([(context, bit)]), depth)
                - train_log_probs.get(prefix, 0)
            )
            for (prefix, context, bit), n in Counter(
                bits_with_context(text, depth)
            ).items()
        )
        freqs = [unigrams[token] for token in [*tokenize_words(text, lower=True), None]]
        baseline = sum(
            math.log10((n + 0.1) / (unigrams.total() + 0.1 * (len(unigrams) + 1)))
            for n in freqs
        )
        yield id_, is_held_out(id_), len(freqs), sum(
            map(bool, freqs)
        ), unigrams.total(), baseline, score / math.log(10)


@pytest.mark.parametrize(("depth", "head_keys"), [(4, 20), (2, 1 << 20)])
def test_scores_match_weighted_probability_ratio(spark, monkeypatch, depth, head_keys):
    monkeypatch.setattr(key_weights, "HEAD_KEYS", head_keys)
    rows = [(id_, make_random_text(id_, 12, vocabulary=6)) for id_ in range(12)]
    rows += [(id_, text and text[:40]) for id_, text in make_edge_case_rows()]
    scores = score_texts(documents(spark, rows), F.col("doc_id") % 3 == 0, depth)
    expected = brute_force(rows, lambda id_: id_ is None or id_ % 3 == 0, depth)
    assert_same_rows(scores.drop("n_bytes", "bits_per_byte"), expected)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    rows = make_edge_case_rows()
    scores = score_texts(documents(spark, rows), F.lit(True)).select(
        "doc_id", "n_bytes", "bits_per_byte"
    )
    assert_same_rows(
        scores,
        [
            (id_, len(" ".join(tokenize_words(text)).encode()) + 1, 8.0)
            for id_, text in rows
        ],
    )


def test_held_out_bits_per_byte_is_close_to_training(spark, medium_dir):
    scores = queries.language_model_scores(spark, medium_dir)
    median_bpb = dict(
        scores.groupBy("held_out").agg(F.median("bits_per_byte")).collect()
    )
    assert median_bpb[False] < median_bpb[True] < 1.1 * median_bpb[False] < 3


def test_empty_input_produces_no_scores(spark):
    assert score_texts(documents(spark, [])).collect() == []
