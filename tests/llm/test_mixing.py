import random
from collections import defaultdict
from itertools import cycle

import pytest

from answergauge.llm import mixing
from answergauge.llm.mixing import (
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    plan_mix,
)
from answergauge.llm.queries import MIX_CONFIG
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    tokenize_words,
)
from tests.support import assert_same_rows


def brute_force_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle((5, 2, 1)),
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2.0 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def test_flight_phase_preserves_totals_and_expectations_and_landing_error_is_bounded():
    rng = random.Random(0)
    sizes = sorted(
        [0, 0, 7, 7, 7, *(rng.randrange(500) for _ in range(15))], reverse=True
    )
    inclusion_probs, n_trials, prob_sums = (
        [rng.random() for _ in sizes],
        3000,
        [0.0] * len(sizes),
    )
    for _ in range(n_trials):
        flight_probs = run_flight_phase(sizes, inclusion_probs, rng)
        assert sum(0 < prob < 1 for prob in flight_probs) <= 2
        assert sum(flight_probs) == pytest.approx(sum(inclusion_probs))
        assert sum(map(float.__mul__, flight_probs, sizes)) == pytest.approx(
            sum(map(float.__mul__, inclusion_probs, sizes))
        )
        sample_mask = run_landing_phase(sizes, flight_probs)
        size_error = sum(
            size * (selected - prob)
            for size, selected, prob in zip(sizes, sample_mask, inclusion_probs)
        )
        assert set(sample_mask) <= {0, 1} and abs(size_error) <= max(sizes) / 2
        prob_sums = list(map(float.__add__, prob_sums, flight_probs))
    assert [total / n_trials for total in prob_sums] == pytest.approx(
        inclusion_probs, abs=0.035
    )


def test_source_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 16)
    rng = random.Random(4)
    sources = ["web"] * 9 + ["Books", "code", "code", "", "￿", "🙂", None]
    rows = [
        (id_, make_random_text(id_, rng.randrange(90)), rng.choice(sources))
        for id_ in range(900)
    ]
    rows += [
        (id_, text, "odd") for id_, text in make_edge_case_rows(long_words=3000)
    ] + [(5000, " ", "blank")]
    plans = [
        plan_mix(documents(spark, rows, n_partitions), **MIX_CONFIG).collect()
        for n_partitions in (1, 6)
    ]
    assert_same_rows(*plans)

    source_by_id = {id_: source for id_, _, source in rows}
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(tokenize_words(text))
    targets = brute_force_targets(sizes)
    expected = [
        (id_, len(tokenize_words(text)), sizes[source], targets[source])
        for id_, text, source in rows
    ]
    assert_same_rows([row[:4] for row in plans[0]], expected)
    for source, target in targets.items():
        source_rows = [row for row in plans[0] if source_by_id[row.doc_id] == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - len(source_rows) * target / max(sizes[source], 1)
            )
            < 2
        )
        assert all(
            row.copies in (0, 1, 2) and row.taken == row.copies * row.size
            for row in source_rows
        )


def test_per_source_weights_upsample_and_downsample_rows(spark):
    rows = [
        (id_, "five words in this text", ["a", "b", None][id_ % 3]) for id_ in range(60)
    ]
    docs = documents(spark, rows)
    mixed = mix_sources(docs, {"a": 5, None: 1}, budget=1, max_epochs=3)
    assert mixed.columns == docs.columns
    assert dict(mixed.groupBy("source").count().collect()) == {"a": 50, None: 10}


def test_empty_input_returns_empty_mix_plan(spark):
    assert plan_mix(documents(spark, []), **MIX_CONFIG).collect() == []
