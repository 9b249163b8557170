"""Score texts with a byte-level context tree weighting model (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary *decisions*, each identified by the bits before it. Every decision has a
tree that branches on the preceding bytes, most recent first. A node holds the Krichevsky-Trofimov (KT)
estimate of the training bits seen in its context, and averages it with the product of its children. This
is a Bayesian mixture over all prunings of the tree, so no depth has to be chosen per context. A bit is
scored with the trained mixture's prediction; scoring does not update the model.

The model depends only on byte n-gram counts. An n-gram is a byte and the ``depth`` bytes before it, packed
into one integer with the predicted byte most significant. Spark counts the n-grams and shards the subtrees
by the last two context bytes. The top two levels have at most 65,536 nodes and are computed once and shared.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answergauge.llm.arrays import Ragged, concat_ranges, text_bytes
from answergauge.llm.documents import doc_id, text
from answergauge.llm.key_weights import (
    KeyExtractor,
    Weights,
    count_keys,
    with_weight_totals,
)
from answergauge.llm.tables import materialize
from answergauge.llm.words import Words, split_words

SUBTREE_DEPTH = 2
MAX_DEPTH = 6
SHARD_GRAMS = 1 << 18
WORD_SMOOTHING = 0.1

# Terminates each text and pads its initial context. It cannot occur in whitespace-normalised text.
END_OF_TEXT = "\n"


class _Nodes(NamedTuple):
    """Nodes at one depth, with their zero and one counts, weighted log probabilities and mixture weights."""

    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    def predict(
        self, node: np.ndarray, bit: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of a bit at a node, given its probability from the levels below."""
        kt_estimate = (self.counts[bit, node] + 0.5) / (
            self.counts[0, node] + self.counts[1, node] + 1
        )
        return (
            self.own_share[node] * kt_estimate + (1 - self.own_share[node]) * child_prob
        )


def score_texts(
    docs: DataFrame, held_out: Column | None = None, depth: int = 4
) -> DataFrame:
    """Train on the rows where ``held_out`` is false (all rows by default) and score every row.

    A text is modelled as its words, with A-Z lower-cased, joined by single spaces and followed by an
    end-of-text marker; a null or blank text is just the marker. Duplicate rows count once per occurrence, a
    null ``held_out`` is treated as true, and without training rows a byte costs eight bits. Returns
    ``doc_id``, ``held_out`` and

    - ``score``, the log10 probability of the text, with ``n_bytes`` and ``bits_per_byte``;
    - ``base_score``, the log10 probability under a smoothed unigram baseline, with ``n_tokens`` (words plus
      the marker), ``n_known`` (those seen in training) and ``train_tokens``. Words are compared by 64-bit hash.

    A task holds a subtree, which has at most 256 ** (depth - 1) n-grams regardless of corpus size.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between {SUBTREE_DEPTH} and {MAX_DEPTH}")
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(True))
    )
    corpus = docs.select(doc_id(), is_held_out.alias("held_out"), text())
    baseline, train_tokens = _compute_word_scores(corpus)
    return with_weight_totals(
        corpus, baseline, _compute_code_lengths(corpus, depth)
    ).selectExpr(
        "doc_id",
        "held_out",
        "bigint(n_tokens) as n_tokens",
        "bigint(n_known) as n_known",
        f"{train_tokens}L as train_tokens",
        "base_score",
        "-bits * log10(2) as score",
        "bigint(n_bytes) as n_bytes",
        "bits / n_bytes as bits_per_byte",
    )


def _count_training_keys(corpus: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count each ``key`` in the whole corpus (``frequency``) and in the training rows (``trained``)."""
    return materialize(
        count_keys(corpus, extract_keys, "not held_out").withColumnRenamed(
            "marked", "trained"
        )
    )


def _compute_word_scores(corpus: DataFrame) -> tuple[Weights, int]:
    counts = _count_training_keys(corpus, _extract_token_keys)
    n_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(trained), 0)", "count_if(trained > 0)"
    ).first()
    prob = (F.col("trained") + WORD_SMOOTHING) / (
        n_tokens + WORD_SMOOTHING * (vocab_size + 1)
    )
    weights = {
        "n_tokens": F.lit(1.0),
        "n_known": F.signum("trained"),
        "base_score": F.log10(prob),
    }
    return (
        Weights(_extract_token_keys, counts.withColumns(weights), tuple(weights)),
        n_tokens,
    )


def _compute_code_lengths(corpus: DataFrame, depth: int) -> Weights:
    """Compute the code length in bits of each n-gram in the corpus under the trained model."""
    extract_ngrams = partial(_extract_byte_ngrams, depth=depth)
    ngrams = _count_training_keys(corpus, extract_ngrams)
    subtree = F.shiftright("key", 8 * (depth - SUBTREE_DEPTH)) % 256**SUBTREE_DEPTH
    n_shards = (
        ngrams.count() // SHARD_GRAMS
        + corpus.sparkSession.sparkContext.defaultParallelism
    )
    shards = ngrams.withColumn(
        "shard", F.pmod(F.xxhash64(subtree), F.lit(n_shards))
    ).groupBy("shard")

    def compute_roots(shard: pa.Table) -> pa.Table:
        return _compute_subtree_roots(shard, depth)

    def add_code_lengths(shard: pa.Table) -> pa.Table:
        return shard.select(["key", "frequency"]).append_column(
            "bits", pa.array(_bits(shard, depth, top_levels))
        )

    roots = shards.applyInArrow(
        compute_roots, "parent long, zeros double, ones double, log_weighted double"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("zeros", "ones", "log_weighted")]
    top_levels = _compute_top_levels(roots.groupBy("parent").agg(*sum_exprs).toArrow())
    code_lengths = materialize(
        shards.applyInArrow(add_code_lengths, "key long, frequency long, bits double")
    )
    return Weights(
        extract_ngrams,
        code_lengths.withColumn("n_bytes", F.lit(1.0)),
        ("n_bytes", "bits"),
    )


def _extract_token_keys(texts: pa.Array) -> Ragged:
    words = Words.of(pc.ascii_lower(texts)).hashes()
    return Ragged(
        np.insert(words.values.view(np.int64), words.offsets[1:], 0), words.lengths + 1
    )


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> Ragged:
    normalised = pc.binary_join(split_words(pc.ascii_lower(texts)), " ").fill_null("")
    padded = text_bytes(
        pc.binary_join_element_wise(END_OF_TEXT * depth, normalised, END_OF_TEXT, "")
    )
    windows = np.ndarray(
        len(padded.values), "<i8", np.pad(padded.values, (0, 7)), strides=1
    )
    incomplete_idx = concat_ranges(
        padded.offsets[1:] - depth, np.full(len(texts), depth)
    )
    return Ragged(
        np.delete(windows & (256 ** (depth + 1) - 1), incomplete_idx),
        padded.lengths - depth,
    )


def _compute_weighted_nodes(
    counts: np.ndarray, log_children: np.ndarray | None
) -> _Nodes:
    """Mix each node's KT estimate with its children's probability. ``log_children`` is None for leaves."""
    log_kt = (
        _log_gamma(counts + 0.5).sum(axis=0)
        - _log_gamma(counts.sum(axis=0) + 1)
        - 2 * math.lgamma(0.5)
    )
    if log_children is None:
        return _Nodes(counts, log_kt, np.ones_like(log_kt))
    log_sum = np.logaddexp(log_kt, log_children)
    return _Nodes(counts, log_sum - math.log(2), np.exp(log_kt - log_sum))


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[inverse]


def _weight_subtrees_bottom_up(
    shard: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, _Nodes, np.ndarray, np.ndarray, np.ndarray]]:
    """Weight the subtrees bottom-up, once per bit position in a byte.

    Yields the subtree roots' keys and nodes, then each n-gram's root index, bit and bit probability. A node's
    key is its decision followed by its context, so dropping the last byte gives the parent's key.
    """
    ngrams = shard["key"].to_numpy()
    train_counts = shard["trained"].to_numpy()
    byte = ngrams >> 8 * depth
    context = ngrams & (256**depth - 1)
    for shift in range(8):
        decision, bit = (byte | 256) >> (shift + 1), byte >> shift & 1
        keys, node = np.unique(decision << 8 * depth | context, return_inverse=True)
        nodes = _compute_weighted_nodes(
            np.array(
                [np.bincount(node, train_counts * (bit == value)) for value in (0, 1)]
            ),
            None,
        )
        prob = nodes.predict(node, bit, 0)
        for _ in range(depth - SUBTREE_DEPTH):
            keys, parent = np.unique(keys >> 8, return_inverse=True)
            counts = np.array(
                [np.bincount(parent, bit_counts) for bit_counts in nodes.counts]
            )
            nodes, node = (
                _compute_weighted_nodes(
                    counts, np.bincount(parent, nodes.log_weighted)
                ),
                parent[node],
            )
            prob = nodes.predict(node, bit, prob)
        yield keys, nodes, node, bit, prob


def _compute_subtree_roots(shard: pa.Table, depth: int) -> pa.Table:
    return pa.concat_tables(
        pa.table(
            [keys >> 8, *roots.counts, roots.log_weighted],
            ["parent", "zeros", "ones", "log_weighted"],
        )
        for keys, roots, *_ in _weight_subtrees_bottom_up(shard, depth)
    )


def _compute_top_levels(sums: pa.Table) -> tuple[_Nodes, _Nodes]:
    """Compute the nodes at depths 1 and 0, indexed by key."""
    dense = np.zeros((3, 256 * 256))
    dense[:, sums["parent"].to_numpy()] = [
        sums[name].to_numpy() for name in ("zeros", "ones", "log_weighted")
    ]
    level1 = _compute_weighted_nodes(dense[:2], dense[2])
    return level1, _compute_weighted_nodes(
        level1.counts.reshape(2, 256, 256).sum(-1),
        level1.log_weighted.reshape(256, 256).sum(-1),
    )


def _bits(shard: pa.Table, depth: int, top_levels: tuple[_Nodes, _Nodes]) -> np.ndarray:
    bits = np.zeros(len(shard))
    for keys, _, root, bit, prob in _weight_subtrees_bottom_up(shard, depth):
        node = keys[root]
        for level in top_levels:
            node = node >> 8
            prob = level.predict(node, bit, prob)
        bits -= np.log2(prob)
    return bits
