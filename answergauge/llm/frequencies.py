"""Provide each task with corpus-wide frequency counts for the fingerprints of its texts.

Distinct texts are hash-partitioned into blocks. Each block sends its distinct fingerprints, packed into
one row per hash range, to the task that aggregates that range, and receives counts only for those that
occur more than once. A fingerprint present in every text therefore costs one entry per block.

Only 32 bits of each fingerprint are shuffled along with its range, so collisions may inflate a count.
Counts are never underestimated, and all blocks get the same count for the same fingerprint, which is
sufficient to order fingerprints by frequency and to filter out singletons.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from answergauge.llm.arrays import Batches, Ragged, to_list_array, find_run_boundaries
from answergauge.llm.words import mix_hashes

BLOCK_BYTES = 3 << 20
BLOCKS_PER_RANGE = 2

# SQL expression for a row's estimated size. The fixed overhead limits the row count in blocks of short texts.
ROW_BYTES_SQL = "octet_length(text) + 64"

CountLookup = Callable[[np.ndarray], np.ndarray]


def map_with_counts(
    texts: DataFrame,
    n_bytes: int,
    fingerprint_fn: Callable[[pa.Array], Ragged],
    map_fn: Callable[[pa.RecordBatch, CountLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each block of rows, with a lookup of corpus-wide counts for ``fingerprint_fn`` output.

    ``texts`` must have a ``text`` column and a binary ``key`` column; ``n_bytes`` is its approximate total size.
    Rows are deduplicated by key, so rows that share a key must be identical.
    """
    n_blocks = n_bytes // BLOCK_BYTES + 1
    n_ranges = n_blocks // BLOCKS_PER_RANGE + 1
    partitioned_df = (
        texts.mapInArrow(_deduplicate_batches, texts.schema)
        .withColumn("block", F.pmod(F.xxhash64("key"), F.lit(n_blocks)))
        .repartition("block")
        .dropDuplicates(["block", "key"])
    )

    def group_by_block() -> GroupedData:
        """Group by block, re-aliasing columns to avoid self-join ambiguity. Spark still shuffles the rows only once."""
        return partitioned_df.select(
            *[F.col(name).alias(name) for name in partitioned_df.columns]
        ).groupBy("block")

    def request_counts(block: pa.Table) -> pa.Table:
        fingerprints = fingerprint_fn(block["text"].combine_chunks()).values
        return _build_count_requests(
            block["block"][0].as_py(), _to_range_keys(fingerprints, n_ranges)
        )

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        repeated_keys = pd.Index(Ragged.of(responses["keys"]).values)
        counts = np.append(Ragged.of(responses["counts"]).values, 1)
        batch = pa.concat_batches(block.to_batches())
        return map_fn(
            batch,
            lambda hashes: counts[
                repeated_keys.get_indexer(_to_range_keys(hashes, n_ranges))
            ],
        )

    requests_df = group_by_block().applyInArrow(
        request_counts,
        "hash_range long, block long, keys array<int>, counts array<int>",
    )
    responses_df = requests_df.groupBy("hash_range").applyInArrow(
        _resolve_count_requests, "block long, keys array<long>, counts array<long>"
    )
    return (
        group_by_block()
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _deduplicate_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(
            batch["key"].dictionary_encode().indices.to_numpy(), return_index=True
        )
        yield batch.take(first_indices)


def _to_range_keys(fingerprints: np.ndarray, n_ranges: int) -> np.ndarray:
    """Build 64-bit keys from the hash range (high 32 bits) and the fingerprint's low 32 bits.

    Fingerprints are rehashed so that MinHash values are also distributed evenly across ranges.
    """
    range_ids = (mix_hashes(fingerprints) >> 32) * np.uint64(n_ranges) >> 32
    return (range_ids << 32 | fingerprints & 0xFFFFFFFF).view(np.int64)


def _build_count_requests(block: int, keys: np.ndarray) -> pa.Table:
    keys, counts = np.unique(keys, return_counts=True)
    bounds = find_run_boundaries(keys >> 32)
    lengths = np.diff(bounds)
    return pa.table(
        {
            "hash_range": keys[bounds[:-1]] >> 32,
            "block": np.full(len(lengths), block),
            "keys": to_list_array(keys.astype(np.int32), lengths),
            "counts": to_list_array(counts.astype(np.int32), lengths),
        }
    )


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    requested_keys = Ragged.of(questions["keys"])
    codes, _ = pd.factorize(requested_keys.values)
    totals = np.bincount(codes, Ragged.of(questions["counts"]).values).astype(np.int64)[
        codes
    ]
    repeated_keys = requested_keys.where(totals > 1)
    keys = (
        repeated_keys.values.view(np.uint32).astype(np.int64)
        | questions["hash_range"][0].as_py() << 32
    )
    responses = {
        "block": questions["block"],
        "keys": to_list_array(keys, repeated_keys.lengths),
        "counts": to_list_array(totals[totals > 1], repeated_keys.lengths),
    }
    return pa.table(responses).filter(repeated_keys.lengths > 0)
