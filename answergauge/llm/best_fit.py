"""Pack tokenised documents into fixed-length training sequences (Ding et al., ICML 2024).

Only documents longer than a sequence are split, into full sequences and a remainder. The segments are
hash-partitioned into shards of bounded size. Each task packs its shard using best-fit decreasing: longest
segment first, each into the fullest sequence that can still fit it. A segment tree over the remaining
capacities finds that sequence in O(log seq_length).

Each shard is one ``.npz`` file containing:

- ``input_ids``: the token id matrix, one row per sequence, padded with the EOS token;
- ``position_ids``: a matrix of the same shape that resets to 0 at the start of each segment and of the padding;
- ``n_segments``: the number of segments in each row;
- ``cu_seqlens``: each row's cumulative segment lengths with a leading 0, concatenated across rows;
- ``doc_ids``, ``has_doc_id``, ``doc_offsets``: each segment's source document and starting token offset within it.
"""

import os
import uuid
import zipfile
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answergauge.llm.arrays import (
    Batches,
    Ragged,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
    iter_text_slices,
)
from answergauge.llm.documents import doc_id, sanitize_text
from answergauge.llm.shared_files import create, open_input
from answergauge.llm.tables import total, write_table
from answergauge.llm.tokens import TOKENIZED_BYTES, Tokenizer

_MANIFEST_SCHEMA = (
    "shard long, first_row long, file string, n_sequences long, n_tokens long"
)
_SEQUENCE_SCHEMA = (
    "shard long, row long, input_ids array<int>, position_ids array<int>, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)
_TOKENS_PER_BATCH = 1 << 19

# Only duplicate rows can skew a shard. A shard above this multiple of its target size is split into several files.
_CROWDED = 4


class CapacityTree:
    """Segment tree indexing open sequences by remaining capacity. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._sequences: dict[int, list[int]] = {}

    def add(self, sequence_id: int, remaining: int) -> None:
        """Insert a sequence with the given remaining capacity."""
        self._sequences.setdefault(remaining, []).append(sequence_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``size`` and return its id and remaining capacity, or ``None`` if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._first_leaf
        sequence_id = self._sequences[remaining].pop()
        if not self._sequences[remaining]:
            self._set_leaf(remaining, 0)
        return sequence_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._first_leaf + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node = node // 2


def best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return the best-fit sequence id for each size, in input order. Sizes must be between 1 and ``capacity``."""
    tree = CapacityTree(capacity)
    assignments = []
    n_sequences = 0
    for size in sizes:
        sequence_id, remaining = tree.take_tightest(size) or (n_sequences, capacity)
        n_sequences += sequence_id == n_sequences
        if remaining > size:
            tree.add(sequence_id, remaining - size)
        assignments.append(sequence_id)
    return assignments


def write_packed(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    seq_length: int = 2048,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Pack all documents into shard files in ``path``, a new directory on shared storage, and return the manifest.

    Each document ends with the EOS token, so a null or empty document yields only that token. No tokens are
    dropped, and duplicate rows are preserved. Each shard holds about ``shard_bytes`` of text. Ties are
    broken by content, so the arrays do not depend on how the input is partitioned.

    Each task attempt writes a uniquely named file. The manifest, which Spark commits last, lists only the
    valid files, so task failures and retries are safe.
    """
    if seq_length < 1:
        raise ValueError("length must be positive")
    path = _to_absolute_path(path)
    sanitized_docs = docs.select(doc_id(), sanitize_text())
    n_shards = total(docs, "coalesce(octet_length(text), 0) + 16") // shard_bytes + 1

    def tokenize_and_split(batches: Batches) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in iter_text_slices(batches, TOKENIZED_BYTES):
            yield _split_into_segments(
                batch["doc_id"], encode(batch["text"]), seq_length
            )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_row = 0
        for segments in _buffer_batches(batches, _CROWDED * shard_bytes):
            shard = segments["shard"][0].as_py()
            arrays = _build_packed_arrays(segments, seq_length, tokenizer)
            entry = {
                "shard": shard,
                "first_row": first_row,
                "file": f"shards/{shard:08d}-{uuid.uuid4().hex}.npz",
            }
            _save_arrays(f"{path}/{entry['file']}", arrays)
            stats = {
                "n_sequences": len(arrays["input_ids"]),
                "n_tokens": segments["size"].to_numpy().sum(),
            }
            yield pa.RecordBatch.from_pylist([entry | stats])
            first_row += stats["n_sequences"]

    segments = sanitized_docs.mapInArrow(
        tokenize_and_split, "doc_id long, doc_offset long, size long, ids binary"
    )
    shards = segments.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "doc_offset", "ids"), F.lit(n_shards))
    )
    write_table(
        shards.groupBy("shard").applyInArrow(pack_shard, _MANIFEST_SCHEMA),
        f"{path}/manifest",
    )
    return _read_manifest(docs.sparkSession, path)


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """Read the packed sequences, one per row, with ``shard``, ``row`` and that row's slice of each array."""
    path = _to_absolute_path(path)

    def load_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_input(f"{path}/{entry['file']}") as stream, np.load(
                stream
            ) as arrays:
                yield from _sequences(entry["shard"], entry["first_row"], dict(arrays))

    manifest = _read_manifest(spark, path)
    n_shards = manifest.selectExpr("coalesce(max(shard), 0) + 1").first()[0]
    return manifest.repartitionById(n_shards, F.col("shard").cast("int")).mapInArrow(
        load_shards, _SEQUENCE_SCHEMA
    )


def _to_absolute_path(path: str) -> str:
    return path if ":/" in path else os.path.abspath(path)


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def _split_into_segments(
    doc_ids: pa.Array, tokens: Ragged, seq_length: int
) -> pa.RecordBatch:
    segment_counts = -(-tokens.lengths // seq_length)
    offsets = Ragged(concat_ranges(0, segment_counts) * seq_length, segment_counts)
    sizes = np.minimum(tokens.lengths[offsets.rows] - offsets.values, seq_length)
    byte_offsets = (lengths_to_offsets(sizes) * tokens.values.itemsize).astype(np.int32)
    ids = pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, *map(pa.py_buffer, (byte_offsets, tokens.values))],
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(offsets.rows),
            "doc_offset": offsets.values,
            "size": sizes,
            "ids": ids,
        }
    )


def _buffer_batches(batches: Batches, max_bytes: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(b.nbytes for b in buffer) > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_packed_arrays(
    segments: pa.Table, seq_length: int, tokenizer: Tokenizer
) -> dict[str, np.ndarray]:
    segments = segments.sort_by(
        [
            ("size", "descending"),
            *((c, "ascending") for c in ("doc_id", "doc_offset", "ids")),
        ]
    )
    sequence_ids = np.array(best_fit(segments["size"].to_pylist(), seq_length))
    segments = segments.take(np.argsort(sequence_ids, kind="stable"))
    sizes = Ragged(segments["size"].to_numpy(), np.bincount(sequence_ids))
    token_counts = sizes.sums(sizes.values)

    input_ids = np.full(
        (len(token_counts), seq_length), tokenizer.end_id, tokenizer.dtype
    )
    tokens = text_bytes(segments["ids"].combine_chunks()).values.view(tokenizer.dtype)
    input_ids[np.arange(seq_length) < token_counts[:, None]] = tokens
    positions = np.arange(seq_length, dtype=np.min_scalar_type(seq_length))
    span_lengths = np.insert(sizes.values, sizes.offsets[1:], seq_length - token_counts)
    segment_ends = (
        np.cumsum(sizes.values) - lengths_to_offsets(token_counts)[sizes.rows]
    )
    return {
        "input_ids": input_ids,
        "position_ids": np.concatenate(
            [positions[:size] for size in span_lengths]
        ).reshape(input_ids.shape),
        "n_segments": sizes.lengths,
        "cu_seqlens": np.insert(segment_ends, sizes.offsets[:-1], 0).astype(np.int32),
        "doc_ids": segments["doc_id"].fill_null(0).to_numpy(),
        "has_doc_id": segments["doc_id"].is_valid().to_numpy(),
        "doc_offsets": segments["doc_offset"].to_numpy(),
    }


def _save_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write an ``.npz`` file. ``input_ids`` is left uncompressed for fast loading; the other arrays compress well."""
    with create(path) as stream, zipfile.ZipFile(stream, "w") as archive:
        for name, array in arrays.items():
            member = zipfile.ZipInfo(f"{name}.npy")
            member.compress_type = (
                zipfile.ZIP_STORED if name == "input_ids" else zipfile.ZIP_DEFLATED
            )
            with archive.open(member, "w", force_zip64=True) as target:
                np.save(target, array)


def _sequences(
    shard: int, first_row: int, arrays: Mapping[str, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    n_segments = arrays["n_segments"]
    n_rows, seq_length = arrays["input_ids"].shape
    segment_columns = {
        "cu_seqlens": to_list_array(arrays["cu_seqlens"], n_segments + 1),
        "doc_ids": to_list_array(
            pa.array(arrays["doc_ids"], mask=~arrays["has_doc_id"]), n_segments
        ),
        "doc_offsets": to_list_array(arrays["doc_offsets"], n_segments),
    }
    for rows in np.array_split(
        np.arange(n_rows), min(n_rows, n_rows * seq_length // _TOKENS_PER_BATCH + 1)
    ):
        token_lists = {
            name: to_list_array(
                arrays[name][rows].astype(np.int32).ravel(),
                np.full(len(rows), seq_length),
            )
            for name in ("input_ids", "position_ids")
        }
        segment_lists = {
            name: column.take(rows) for name, column in segment_columns.items()
        }
        yield pa.record_batch(
            {
                "shard": np.full(len(rows), shard),
                "row": first_row + rows,
                **token_lists,
                **segment_lists,
            }
        )
