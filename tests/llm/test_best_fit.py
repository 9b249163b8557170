import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from answergauge.llm.best_fit import best_fit, read_packed, write_packed
from answergauge.llm.tokens import load_tokenizer
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def coders(tokenizer):
    return tokenizer.encoder(), tokenizer.encoding()


@settings(deadline=None, database=None, max_examples=500)
@given(texts=st.lists(st.text(" \n\t ab'sé1.漢", max_size=40), min_size=1, max_size=5))
def test_chunked_encoding_matches_full_text_encoding(tokenizer, coders, texts):
    encode, encoding = coders
    expected = [[*encoding.encode_ordinary(text), tokenizer.end_id] for text in texts]
    assert encode(pa.array(texts)).to_arrow().to_pylist() == expected


def test_very_long_word_round_trips(coders):
    encode, encoding = coders
    text = "é" * 25_000 + " " * 25_000
    assert encoding.decode(encode(pa.array([text])).values[:-1].tolist()) == text


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_best_fit_matches_linear_scan(capacity):
    rng = random.Random(capacity)
    sizes = sorted((rng.randint(1, capacity) for _ in range(400)), reverse=True)
    remaining_capacity = []
    for size, bin_index in zip(sizes, best_fit(sizes, capacity)):
        tightest_fit = min(
            (remaining for remaining in remaining_capacity if remaining >= size),
            default=None,
        )
        if tightest_fit is None:
            assert bin_index == len(remaining_capacity)
            remaining_capacity.append(capacity)
        else:
            assert remaining_capacity[bin_index] == tightest_fit
        remaining_capacity[bin_index] -= size


def test_packed_files_round_trip_all_tokens(spark, tmp_path, tokenizer, coders):
    rows = [
        (id_, make_random_text(id_, id_)) for id_ in range(90)
    ] + make_edge_case_rows()
    seq_len = 128
    output_dir = str(tmp_path / "packed ids")
    manifest = write_packed(
        documents(spark, rows), output_dir, tokenizer, seq_len, shard_bytes=400_000
    ).collect()

    actual_segments = Counter()
    for packed in read_packed(spark, output_dir).collect():
        bounds = [*packed.cu_seqlens, seq_len]
        assert packed.position_ids == [
            position
            for start, stop in pairwise(bounds)
            for position in range(stop - start)
        ]
        assert set(packed.input_ids[packed.cu_seqlens[-1] :]) <= {tokenizer.end_id}
        segments = [
            tuple(packed.input_ids[start:stop])
            for start, stop in pairwise(packed.cu_seqlens)
        ]
        actual_segments.update(
            zip(packed.doc_ids, packed.doc_offsets, segments, strict=True)
        )

    tokens = (
        coders[0](pa.array([text or "" for _, text in rows])).to_arrow().to_pylist()
    )
    assert [coders[1].decode(ids[:-1]) for ids in tokens] == [
        text or "" for _, text in rows
    ]
    assert actual_segments == Counter(
        (id_, start, tuple(ids[start : start + seq_len]))
        for (id_, _), ids in zip(rows, tokens)
        for start in range(0, len(ids), seq_len)
    )

    assert len(manifest) > 1
    assert sum(shard.n_tokens for shard in manifest) > 0.99 * seq_len * sum(
        shard.n_sequences for shard in manifest
    )
    with np.load(f"{output_dir}/{manifest[0].file}") as arrays:
        assert (
            arrays["input_ids"].shape
            == arrays["position_ids"].shape
            == (manifest[0].n_sequences, seq_len)
        )
        assert arrays["input_ids"].dtype == np.uint16


def test_packing_does_not_depend_on_partitioning(spark, tmp_path, tokenizer):
    rows = [(id_ % 40, make_random_text(id_, id_ % 9)) for id_ in range(60)]
    results = []
    for partitions in (1, 5):
        write_packed(
            documents(spark, rows, partitions),
            f"{tmp_path}/{partitions}",
            tokenizer,
            32,
            shard_bytes=1000,
        )
        results.append(sorted(read_packed(spark, f"{tmp_path}/{partitions}").collect()))
    assert results[0] == results[1]


def test_shard_skewed_by_duplicate_rows_is_split_across_files(
    spark, configure, tmp_path, tokenizer
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    docs = documents(spark, [(None, "the same")] * 1000)
    assert (
        write_packed(docs, str(tmp_path), tokenizer, 30, shard_bytes=500).count() == 10
    )
    assert sorted(
        packed.row for packed in read_packed(spark, str(tmp_path)).collect()
    ) == list(range(100))


def test_empty_input_produces_no_sequences(spark, tmp_path, tokenizer):
    assert write_packed(documents(spark, []), str(tmp_path), tokenizer).collect() == []
    assert read_packed(spark, str(tmp_path)).collect() == []
