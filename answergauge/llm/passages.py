"""Deduplicate passages using super-k-mer partitioning (Li et al., VLDB 2013).

The *minimizer* of a word window is the smallest hash among its n-grams of ``seed`` words. Equal windows
have equal minimizers, and adjacent windows usually do. Consecutive windows that share a minimizer are shuffled
to its bucket as a single packed string, a super-k-mer. Each bucket sorts its windows by their words, which
gives exact counts and the first document containing each. Hashes only determine where a window is compared.

A super-k-mer whose minimizer occurs once in the corpus cannot contain a duplicate window and is not shuffled.
A hot minimizer is salted across several buckets. Each of those deduplicates locally and forwards its first
occurrence of every window to the next pass, which partitions by the window itself.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.frames import union_by_name
from answergauge.llm.arrays import (
    Batches,
    Ragged,
    to_list_array,
    concat_ranges,
    find_run_boundaries,
    text_bytes,
    iter_text_slices,
    rebatch_by_key,
)
from answergauge.llm.documents import MAX_DOC_ID, digest, doc_id, text
from answergauge.llm.frequencies import ROW_BYTES_SQL, CountLookup, map_with_counts
from answergauge.llm.tables import materialize, total
from answergauge.llm.words import Words, is_space, window_hashes, drop_cross_row_windows

# ``packed`` occurs at each of ``starts`` in the document ``key``; its ``route`` is salted across ``splits`` buckets.
# A row with null ``packed`` marks a removal: delete ``length`` words from each start.
_SUPER_KMER_SCHEMA = "key binary, rank long, starts array<long>, length long, packed string, route long, splits long"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, seed: int = 16, bucket_size: int = 512
) -> DataFrame:
    """Remove every span of ``window`` words that also appears in a document with a smaller id.

    Returns, per row, ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed`` and the ``removed``
    ranges of word positions. Words are removed with their trailing whitespace; other formatting is preserved.
    Words are compared without normalization, and windows are matched against the original input. Duplicates
    within a text or among rows with the same id are kept; null ids rank last. Null text becomes an empty string.

    ``seed`` and ``bucket_size`` (in packed strings) only affect performance.
    """
    if window < 1 or seed < 1 or bucket_size < 2:
        raise ValueError("window and seed must be positive, and bucket_size at least 2")
    seed = min(seed, window)
    rows = docs.select(doc_id(), text()).withColumn(
        "rank", F.coalesce("doc_id", F.lit(MAX_DOC_ID))
    )
    rows = rows.withColumn("key", digest(F.concat_ws(" ", "rank", "text")))
    super_kmers = map_with_counts(
        rows.select("key", "rank", "text"),
        total(rows, ROW_BYTES_SQL),
        lambda texts: extract_super_kmers(Words.of(texts), window, seed)[0],
        partial(
            _build_packed_super_kmers, window=window, seed=seed, bucket_size=bucket_size
        ),
        _SUPER_KMER_SCHEMA,
    )
    removals = union_by_name(
        _find_duplicates_by_bucket(super_kmers, window, bucket_size)
    ).selectExpr("key", "explode(starts) as start", "length")
    spans = removals.groupBy("key").agg(
        F.expr("sort_array(collect_list(struct(start, length))) as spans")
    )
    docs_with_spans = rows.join(materialize(spans), "key", "left").select(
        "doc_id", "text", "spans"
    )
    return docs_with_spans.mapInArrow(
        lambda batches: map(_remove_spans, iter_text_slices(batches)), _RESULT_SCHEMA
    )


def extract_super_kmers(
    words: Words, window: int, seed: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return the minimizers, start positions and word counts of each text's super-k-mers."""
    seed_hashes = window_hashes(words.hashes(), seed)
    seeds_per_window = window - seed + 1
    rolling_min, covered = seed_hashes.values, 1
    while covered < seeds_per_window:
        step = min(covered, seeds_per_window - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    minimizers = drop_cross_row_windows(rolling_min, seed_hashes, seeds_per_window)

    # Periodic text has a single minimizer throughout, so split runs at the maximum length for non-periodic text.
    run_lengths = np.diff(find_run_boundaries(minimizers.rows, minimizers.values))
    is_first = concat_ranges(0, run_lengths) % seeds_per_window == 0
    n_windows = np.diff(np.flatnonzero(is_first), append=len(is_first))
    return (
        minimizers.where(is_first),
        concat_ranges(0, minimizers.lengths)[is_first],
        n_windows + window - 1,
    )


def _build_packed_super_kmers(
    block: pa.RecordBatch, count: CountLookup, window: int, seed: int, bucket_size: int
) -> pa.Table:
    words = Words.of(block["text"])
    minimizers, starts, lengths = extract_super_kmers(words, window, seed)
    counts = count(minimizers.values)
    is_candidate = counts > 1
    rows = minimizers.rows[is_candidate]
    starts = starts[is_candidate]
    lengths = lengths[is_candidate]
    return pa.table(
        {
            "key": block["key"].take(rows),
            "rank": block["rank"].take(rows),
            "starts": to_list_array(starts, np.ones_like(starts)),
            "length": lengths,
            "packed": _join_word_spans(
                words, words.ids.offsets[rows] + starts, lengths
            ),
            "route": minimizers.values[is_candidate].view(np.int64),
            "splits": -(-counts[is_candidate] // bucket_size),
        }
    )


def _join_word_spans(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pc.binary_join(
        to_list_array(
            words.vocabulary.take(words.ids.values[concat_ranges(starts, lengths)]),
            lengths,
        ),
        " ",
    )


def _find_duplicates_by_bucket(
    super_kmers: DataFrame, window: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield each pass's removals until no candidates remain. Each pass divides ``splits`` by ``bucket_size``."""

    def find_duplicates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for buckets in rebatch_by_key(batches, "bucket"):
            yield from _find_duplicate_windows(buckets, window)

    while True:
        bucketed = super_kmers.selectExpr(
            "*",
            "xxhash64(route, pmod(xxhash64(key, starts, splits), splits)) as bucket",
        )
        result_df = materialize(
            bucketed.repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(find_duplicates, _SUPER_KMER_SCHEMA)
        )
        yield result_df.where("splits is null")
        super_kmers = result_df.where("splits is not null")
        if super_kmers.isEmpty():
            return
        super_kmers = super_kmers.withColumns(
            {
                "route": F.xxhash64("packed"),
                "splits": F.ceil(F.col("splits") / bucket_size),
            }
        )


def _find_duplicate_windows(
    super_kmers: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows in complete buckets. Yields removals, then the first occurrences in salted buckets."""
    words = Words.of(super_kmers["packed"])
    windows = drop_cross_row_windows(
        np.arange(len(words.ids.values)), words.ids, window
    )
    row = windows.rows
    window_offsets = concat_ranges(0, windows.lengths)
    word_ids = np.ascontiguousarray(
        sliding_window_view(words.ids.values, window)[windows.values]
    )
    distinct, window_ids = np.unique(
        word_ids.view(f"V{window * word_ids.itemsize}").ravel(), return_inverse=True
    )

    rank = super_kmers["rank"].to_numpy()[row]
    min_rank = np.full(len(distinct), MAX_DOC_ID)
    np.minimum.at(min_rank, window_ids, rank)
    is_duplicate = rank > min_rank[window_ids]

    def get_starts(indices: np.ndarray) -> Ragged:
        starts = Ragged.of(super_kmers["starts"]).take(row[indices])
        return Ragged(
            starts.values + window_offsets[indices][starts.rows], starts.lengths
        )

    def build_batch(
        indices: np.ndarray, starts: pa.Array, lengths: np.ndarray, is_removal: bool
    ) -> pa.RecordBatch:
        source = super_kmers.select(["key", "rank", "splits"]).take(row[indices])
        nulls = pa.nulls(len(indices), pa.int64())
        packed = (
            nulls.cast(pa.string())
            if is_removal
            else _join_word_spans(words, windows.values[indices], lengths)
        )
        columns = {
            "starts": starts,
            "length": lengths,
            "packed": packed,
            "route": nulls,
        }
        splits = nulls if is_removal else source["splits"]
        return pa.record_batch(
            {"key": source["key"], "rank": source["rank"], **columns, "splits": splits}
        )

    bounds = find_run_boundaries(row, is_duplicate)
    is_duplicate_run = is_duplicate[bounds[:-1]]
    run_starts = bounds[:-1][is_duplicate_run]
    yield build_batch(
        run_starts,
        get_starts(run_starts).to_arrow(),
        np.diff(bounds)[is_duplicate_run] + window - 1,
        is_removal=True,
    )

    doc_index = super_kmers["key"].dictionary_encode().indices.to_numpy()[row]
    candidates = np.flatnonzero(
        ~is_duplicate & (super_kmers["splits"].to_numpy()[row] > 1)
    )
    candidates = candidates[np.lexsort((doc_index[candidates], window_ids[candidates]))]
    bounds = find_run_boundaries(window_ids[candidates], doc_index[candidates])
    starts = get_starts(candidates)
    run_starts = candidates[bounds[:-1]]
    merged_starts = to_list_array(starts.values, np.diff(starts.offsets[bounds]))
    yield build_batch(
        run_starts, merged_starts, np.full(len(run_starts), window), is_removal=False
    )


def _remove_spans(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each text's sorted spans and remove the words they cover."""
    data = text_bytes(rows["text"])
    space_mask = is_space(data.values)
    can_start_word = np.append(True, space_mask)
    can_start_word[data.offsets] = True
    words = Ragged(np.arange(len(space_mask)), data.lengths).where(
        can_start_word[:-1] & ~space_mask
    )

    spans = rows["spans"].flatten()
    row = pc.list_parent_indices(rows["spans"]).to_numpy()
    starts = spans.field("start").to_numpy()
    # Leave a gap in the positions after each text so that a single running maximum works across all texts.
    base = words.offsets[row] + row
    stops = (
        np.maximum.accumulate(base + starts + spans.field("length").to_numpy()) - base
    )
    bounds = find_run_boundaries(np.cumsum(base + starts > np.roll(base + stops, 1)))
    row = row[bounds[:-1]]
    starts = starts[bounds[:-1]]
    stops = stops[bounds[1:] - 1]
    span_lengths = Ragged(stops - starts, np.bincount(row, minlength=len(rows)))

    word_starts = np.append(words.values, len(space_mask))
    byte_starts = word_starts[words.offsets[row] + starts]
    n_bytes = (
        np.minimum(word_starts[words.offsets[row] + stops], data.offsets[row + 1])
        - byte_starts
    )
    remaining_bytes = Ragged(
        np.delete(data.values, concat_ranges(byte_starts, n_bytes)),
        data.lengths - span_lengths.sums(n_bytes),
    )
    buffers = pa.py_buffer(remaining_bytes.offsets.astype(np.int32)), pa.py_buffer(
        remaining_bytes.values
    )
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "text": pa.StringArray.from_buffers(len(rows), *buffers),
            "n_words": words.lengths,
            "n_removed": span_lengths.sums(span_lengths.values),
            "removed": to_list_array(
                pa.StructArray.from_arrays([starts, stops], ["start", "stop"]),
                span_lengths.lengths,
            ),
        }
    )
