import hashlib
from collections import defaultdict

import pytest

from answergauge.llm.hash_index import BucketDirectory, HashIndex
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    tokenize_words,
)
from tests.support import assert_same_rows


def brute_force(rows):
    groups = defaultdict(list)
    for id_, text in rows:
        groups["".join(tokenize_words(text))].append((id_, text))
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        for rank, (id_, _) in enumerate(members):
            yield id_, members[0][0], len(members), rank == 0, hashlib.sha256(
                normalized_text.encode()
            ).hexdigest()


def copies(ids):
    return [
        (id_, make_random_text(id_ % 37, 20).replace(" ", " " * (id_ % 3), 2))
        for id_ in ids
    ]


@pytest.mark.parametrize("key_bits", [63, 4])
def test_groups_match_brute_force_even_when_keys_collide(spark, key_bits):
    rows = copies(range(150)) + make_edge_case_rows()
    index = HashIndex(spark, bucket_bytes=1500, key_bits=key_bits)
    assert_same_rows(
        index.insert(documents(spark, rows)).drop("row_key"), brute_force(rows)
    )
    assert len(index.pages()) > 4


def test_directory_doubles_only_when_splitting_single_slot_bucket():
    directory = BucketDirectory([1])
    assert directory.split(0b1) == (0b10, 0b11)
    directory.split(0b11)
    assert directory.slots.tolist() == [0b10, 0b10, 0b110, 0b111]
    directory.split(0b10)
    assert (
        directory.slots.tolist()
        == [0b100, 0b101, 0b110, 0b111]
        == BucketDirectory([4, 5, 6, 7]).slots.tolist()
    )


def test_insert_deduplicates_across_batches_and_rewrites_only_affected_buckets(
    spark, tmp_path
):
    def open_index():
        return HashIndex(spark, str(tmp_path), bucket_bytes=800)

    first_batch = copies(range(100))
    second_batch = [*copies([200, 201]), (202, make_random_text(99, 160))]
    open_index().insert(documents(spark, first_batch))
    pages_before = open_index().pages()
    result_df = open_index().insert(documents(spark, second_batch)).drop("row_key")
    assert_same_rows(
        result_df,
        [row for row in brute_force(first_batch + second_batch) if row[0] >= 200],
    )

    pages_after = open_index().pages()
    assert len(pages_after) > len(pages_before)
    assert 1 <= len(pages_before.items() - pages_after.items()) <= 3


def test_empty_input_produces_no_groups(spark):
    assert HashIndex(spark).insert(documents(spark, [])).collect() == []
