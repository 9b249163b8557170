from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from answergauge.llm.length_buckets import (
    find_optimal_boundaries,
    padded_batches,
    plan_batches,
)
from answergauge.llm.tokens import load_tokenizer
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text
from tests.support import assert_same_rows


def padded_tokens(histogram, boundaries):
    return sum(
        n * min(edge for edge in boundaries if edge >= length)
        for length, n in histogram.items()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 10**12), min_size=1, max_size=11
    ),
    st.integers(1, 6),
)
def test_optimal_boundaries_minimise_padding(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(n_buckets - 1, len(shorter)))
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets
    assert padded_tokens(histogram, boundaries) == min(
        padded_tokens(histogram, (*edges, longest)) for edges in candidates
    )


def test_batches_cover_all_tokens_within_budget(spark):
    tokenizer = load_tokenizer()
    rows = [
        (id_, make_random_text(id_, id_ % 150)) for id_ in range(500)
    ] + make_edge_case_rows()
    plans = [
        plan_batches(documents(spark, rows, n), tokenizer, 5, 200, 1000).collect()
        for n in (1, 6)
    ]
    assert_same_rows(*plans)

    lengths = tokenizer.encoder()(
        pa.array([text or "" for _, text in rows])
    ).lengths.tolist()
    expected_chunks = [
        (id_, offset, min(200, n - offset))
        for (id_, _), n in zip(rows, lengths)
        for offset in range(0, n, 200)
    ]
    assert_same_rows([row[:3] for row in plans[0]], expected_chunks)
    histogram = Counter(row.n_tokens for row in plans[0])
    assert sum(row.padded_length for row in plans[0]) == padded_tokens(
        histogram, find_optimal_boundaries(histogram, 5)
    )

    slots_by_batch = defaultdict(list)
    for row in plans[0]:
        assert row.n_tokens <= row.padded_length
        slots_by_batch[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    for (batch_id, padded_length), slots in slots_by_batch.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * padded_length <= 1000
        )
        assert (
            len(slots) == 1000 // padded_length
            or (batch_id + 1, padded_length) not in slots_by_batch
        )


def test_padded_batches_match_plan_and_preserve_token_ids(spark):
    tokenizer, rows = load_tokenizer(), [
        (id_, make_random_text(id_, id_ % 150)) for id_ in range(200)
    ] + make_edge_case_rows(20_000)
    rows += [(7, word) for word in ("the", "and", "for", "you")]
    batches, repartitioned_batches = (
        padded_batches(documents(spark, rows, n), tokenizer, 5, 200, 1000).collect()
        for n in (1, 6)
    )
    assert_same_rows(batches, repartitioned_batches)

    assignments, chunks = [], []
    for batch in batches:
        for slot, (ids, n, id_, offset) in enumerate(
            zip(batch.input_ids, batch.lengths, batch.doc_ids, batch.doc_offsets)
        ):
            assert set(ids[n:]) <= {tokenizer.end_id}
            assignments.append(
                (id_, offset, n, batch.bucket, len(ids), batch.batch_id, slot)
            )
            chunks.append((id_, offset, ids[:n]))
    assert_same_rows(
        plan_batches(documents(spark, rows), tokenizer, 5, 200, 1000), assignments
    )
    encoded = (
        tokenizer.encoder()(pa.array([text or "" for _, text in rows]))
        .to_arrow()
        .to_pylist()
    )
    expected = [
        (id_, offset, ids[offset : offset + 200])
        for (id_, _), ids in zip(rows, encoded)
        for offset in range(0, len(ids), 200)
    ]
    assert_same_rows(chunks, expected)


def test_empty_input_returns_no_batches(spark):
    assert plan_batches(documents(spark, []), load_tokenizer()).collect() == []
    assert padded_batches(documents(spark, []), load_tokenizer()).collect() == []
