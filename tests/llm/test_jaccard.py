import random
from collections import Counter
from itertools import combinations

import pytest

from answergauge.frames import create_small_dataframe
from answergauge.llm import frequencies, jaccard
from answergauge.llm.components import connected_components
from answergauge.llm.jaccard import SimilarityJoin
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
    tokenize_words,
)
from tests.support import assert_same_rows


def make_shingles(text, width):
    words = tokenize_words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(shingle_sets, percent):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def find_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    return components


def make_near_duplicates():
    """Generate near-duplicates using edits, truncations and chained edits, so many pairs are near the threshold."""
    rng, texts = random.Random(5), []
    for cluster in range(12):
        texts.append(make_random_text(cluster, rng.choice([8, 60, 150])))
        for member in range(14):
            parent = texts[-1 - rng.randrange(member + 1)]
            texts.append(
                replace_random_words(parent, rng.random(), rng.randrange(3)).rsplit(
                    " ", rng.random() < 0.3
                )[0]
            )
    texts += [
        f"{make_random_text(seed, 40)} {make_random_text(-7, 30)}"
        for seed in range(100, 120)
    ]
    texts += [make_random_text(seed, 25, vocabulary=2) for seed in range(200, 240)]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "fragments"), [(4, 85, 8), (5, 80, 3), (2, 50, 1)]
)
def test_components_and_links_match_brute_force(
    spark, monkeypatch, width, percent, fragments
):
    monkeypatch.setattr(frequencies, "BLOCK_BYTES", 100_000)
    monkeypatch.setattr(jaccard, "TILE_SIDE", 4)
    rows = make_near_duplicates() + make_edge_case_rows()
    join = SimilarityJoin(documents(spark, rows), width, percent, fragments)

    shingle_sets = [make_shingles(text, width) for _, text in rows]
    edges = find_similar_pairs(shingle_sets, percent)
    expected = []
    for node, component in enumerate(find_components(len(rows), edges)):
        root = min(
            component,
            key=lambda member: (rows[member][0] is None, rows[member][0] or 0, member),
        )
        expected.append(
            (rows[node][0], len(shingle_sets[node]), rows[root][0], node == root)
        )
    assert_same_rows(join.components().drop("row_key"), expected)

    distinct = [make_shingles(text, width) for text in {text or "" for _, text in rows}]
    overlaps = [
        (len(distinct[i] & distinct[j]), len(distinct[i] | distinct[j]))
        for i, j in find_similar_pairs(distinct, percent)
    ]
    assert_same_rows(join.links().select("overlap", "union_size"), overlaps)
    degrees = Counter(node for edge in edges for node in edge)
    assert_same_rows(
        join.link_counts(),
        [
            (id_, len(shingle_sets[node]), degrees[node])
            for node, (id_, _) in enumerate(rows)
        ],
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("a", 17)),
        (3, make_text("b", 21)),
        (4, make_text("b", 17)),
    ]
    components = SimilarityJoin(
        documents(spark, rows), width=1, percent=85
    ).components()
    assert dict(components.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_large_near_duplicate_cluster_is_connected_with_linear_comparisons(
    spark, monkeypatch
):
    pair_counts = []
    original_similar = SimilarityJoin._similar

    def similar_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_similar(join, pairs)

    monkeypatch.setattr(SimilarityJoin, "_similar", similar_spy)
    base_text = make_random_text(1, 300)
    rows = [
        (0, base_text),
        *((id_, f"{base_text} signed{id_}") for id_ in range(1, 2000)),
    ]
    assert SimilarityJoin(documents(spark, rows)).components().where(
        "component_id = 0"
    ).count() == len(rows)
    assert sum(pair_counts) < 2 * len(rows)


def test_components_of_path_and_star_graphs_span_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    path = random.Random(2).sample(range(400), 400)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 999))]
    roots = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a long, b long").repartition(7)
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 400), 0) | dict.fromkeys(
        range(501, 1000), 500
    )


def test_empty_input_returns_no_components(spark):
    assert SimilarityJoin(documents(spark, [])).components().collect() == []
