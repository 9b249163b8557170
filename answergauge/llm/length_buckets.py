"""Batch documents by length to minimize padding.

Each sequence is padded to the upper boundary of its bucket. Dynamic programming over the corpus's exact
length histogram finds the boundaries that minimize total padding. Within a bucket, sequences are
shuffled and split into batches that fill a token budget.
"""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.frames import create_small_dataframe
from answergauge.llm.arrays import Batches, to_list_array, iter_text_slices
from answergauge.llm.documents import doc_id, sanitize_text
from answergauge.llm.tables import materialize
from answergauge.llm.tokens import TOKENIZED_BYTES, Tokenizer
from answergauge.operators.ranking import with_position


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    n_buckets: int = 16,
    max_length: int = 8192,
    batch_tokens: int = 65536,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of every document to a batch. Returns one row per sequence.

    Every document gets an end token, so a null or empty one is a sequence of length 1. Documents longer than
    ``max_length`` are split into several sequences, which also bounds the histogram. Duplicate rows are batched
    once per occurrence, and the plan does not depend on how the input is partitioned.

    - ``doc_id``, ``doc_offset``, ``n_tokens``: the token span within the document;
    - ``bucket``, ``padded_length``: the bucket index, shortest first, and its upper boundary;
    - ``batch_id``, ``slot``: the zero-based batch index across all buckets, and the row within that batch. A batch
      has at most ``batch_tokens`` tokens including padding, and only a bucket's last batch can be partial.
    """
    _check_limits(n_buckets, max_length, batch_tokens)

    def count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for chunk in iter_text_slices(batches, TOKENIZED_BYTES):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "length": encode(chunk["text"]).lengths}
            )

    lengths = docs.select(doc_id(), sanitize_text()).mapInArrow(
        count_tokens, "doc_id long, length long"
    )
    return _assign_batch_slots(
        materialize(_split_into_sequences(lengths, max_length), "row"),
        n_buckets,
        batch_tokens,
        seed,
    ).drop("row")


def padded_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    n_buckets: int = 16,
    max_length: int = 8192,
    batch_tokens: int = 65536,
    seed: int = 0,
) -> DataFrame:
    """Build the padded training batches of :func:`plan_batches`, one row each, with the same edge-case handling.

    Returns ``batch_id``, ``bucket``, the ``input_ids`` matrix padded to the bucket boundary with the end token id,
    and per-sequence ``lengths`` (before padding), ``doc_ids`` and ``doc_offsets``. Slots are assigned without
    shuffling the token ids, and no aggregation group exceeds ``batch_tokens``.
    """
    _check_limits(n_buckets, max_length, batch_tokens)

    def tokenize(batches: Batches) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for chunk in iter_text_slices(batches, TOKENIZED_BYTES):
            tokens = encode(chunk["text"])
            ids = to_list_array(tokens.values.astype(np.int32), tokens.lengths)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "length": tokens.lengths, "ids": ids}
            )

    tokenized = docs.select(doc_id(), sanitize_text()).mapInArrow(
        tokenize, "doc_id long, length long, ids array<int>"
    )
    spans = _split_into_sequences(
        tokenized, max_length, f"slice(ids, int(doc_offset) + 1, {max_length}) as ids"
    )
    sequences = materialize(spans.withColumn("content", F.xxhash64("ids")), "row")
    assigned_df = _assign_batch_slots(
        sequences.drop("ids"), n_buckets, batch_tokens, seed
    ).join(sequences.select("row", "ids"), "row")
    members = F.expr(
        "sort_array(collect_list(struct(slot, doc_id, doc_offset, n_tokens, ids))) as members"
    )
    padding = f"array_repeat({tokenizer.end_id}, int(padded_length) - size(ids))"
    return (
        assigned_df.groupBy("batch_id", "bucket", "padded_length")
        .agg(members)
        .selectExpr(
            "batch_id",
            "bucket",
            f"transform(members.ids, ids -> concat(ids, {padding})) as input_ids",
            "members.n_tokens as lengths",
            "members.doc_id as doc_ids",
            "members.doc_offset as doc_offsets",
        )
    )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` ascending boundaries that minimize padding for a length histogram.

    With one more bucket, the padded token cost of the ``j`` shortest lengths is the minimum over ``i`` of
    ``cost[i] + lengths[j] * (count[j] - count[i])``. Each ``i`` defines a line in ``lengths[j]``, so maintaining
    their lower envelope (the convex hull trick) takes linear time per bucket. The arithmetic is exact.
    """
    lengths = [0, *sorted(histogram)]
    count = list(accumulate(histogram.get(length, 0) for length in lengths))
    cost = [length * n for length, n in zip(lengths, count)]
    backpointers = []
    for _ in range(min(n_buckets, len(histogram)) - 1):
        envelope, best_splits = deque([0]), [0]
        for j, length in enumerate(lengths[1:], 1):
            while len(envelope) > 1:
                first, second = envelope[0], envelope[1]
                if cost[second] - cost[first] > length * (count[second] - count[first]):
                    break
                envelope.popleft()
            best_splits.append(envelope[0])
            while len(envelope) > 1:
                a, b = envelope[-2], envelope[-1]
                if (cost[b] - cost[a]) * (count[j] - count[b]) < (cost[j] - cost[b]) * (
                    count[b] - count[a]
                ):
                    break
                envelope.pop()
            envelope.append(j)
        cost = [
            cost[i] + lengths[j] * (count[j] - count[i])
            for j, i in enumerate(best_splits)
        ]
        backpointers.append(best_splits)
    ends = accumulate(
        reversed(backpointers),
        lambda j, best_splits: best_splits[j],
        initial=len(histogram),
    )
    return sorted(lengths[j] for j in ends if j)


def _check_limits(n_buckets: int, max_length: int, batch_tokens: int) -> None:
    if n_buckets < 1 or not 0 < max_length <= batch_tokens:
        raise ValueError(
            "n_buckets must be positive, and max_length between 1 and batch_tokens"
        )


def _split_into_sequences(
    lengths: DataFrame, max_length: int, *extra_exprs: str
) -> DataFrame:
    """Split each document's ``length`` into sequences. ``extra_exprs`` are SQL expressions for extra columns."""
    starts = lengths.selectExpr(
        "*", f"explode(sequence(0, length - 1, {max_length})) as doc_offset"
    )
    return starts.selectExpr(
        "doc_id",
        "doc_offset",
        f"least(length - doc_offset, {max_length}) as n_tokens",
        *extra_exprs,
    )


def _assign_batch_slots(
    sequences: DataFrame, n_buckets: int, batch_tokens: int, seed: int
) -> DataFrame:
    """Assign a bucket, batch and slot to each ``row`` of materialized sequences. Their columns break ties, in order."""
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    layout = create_small_dataframe(
        sequences.sparkSession,
        list(
            _compute_bucket_layout(
                histogram, find_optimal_boundaries(histogram, n_buckets), batch_tokens
            )
        ),
        "n_tokens long, bucket int, padded_length long, batch_size long, first_position long, first_batch long",
    )
    key_cols = ["doc_id", "doc_offset", "n_tokens"]
    sort_keys = ["bucket", F.xxhash64(F.lit(seed), *key_cols), *sequences.columns]
    return with_position(
        sequences.join(F.broadcast(layout), "n_tokens"), sort_keys
    ).selectExpr(
        *key_cols,
        "bucket",
        "padded_length",
        "first_batch + (position - first_position) div batch_size as batch_id",
        "(position - first_position) % batch_size as slot",
        "row",
    )


def _compute_bucket_layout(
    histogram: Mapping[int, int], boundaries: list[int], batch_tokens: int
) -> Iterator[tuple[int, ...]]:
    """Yield each length with its bucket's index, boundary, batch size, first sequence position and first batch id."""
    first_position, first_batch, prev_boundary = 1, 0, 0
    for bucket, boundary in enumerate(boundaries):
        lengths = [length for length in histogram if prev_boundary < length <= boundary]
        batch_size = batch_tokens // boundary
        for length in lengths:
            yield length, bucket, boundary, batch_size, first_position, first_batch
        n_sequences = sum(histogram[length] for length in lengths)
        first_position += n_sequences
        first_batch += -(-n_sequences // batch_size)
        prev_boundary = boundary
