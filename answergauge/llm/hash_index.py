"""Exact deduplication with an extendible hash index on shared storage (Fagin et al., 1979).

The leading bits of a text's key select a *directory* slot, which points to a *bucket*: a key range stored
in one Parquet page. An overfull bucket splits on its next bit, and the directory doubles if the bucket is
already at the global depth. Other buckets and their pages are unchanged, so the index grows incrementally.

Each bucket is merged by the single task that owns its key range. Hash collisions are resolved by chaining,
and duplicates are confirmed by comparing bytes, so correctness does not depend on the hash.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answergauge.frames import create_small_dataframe
from answergauge.llm.arrays import Batches, lengths_to_offsets, iter_text_slices
from answergauge.llm.documents import doc_id, row_key, apply_row_decisions, text
from answergauge.llm.tables import salted_join, materialize, total, write_table
from answergauge.sources.store import Store

WHITE_SPACE = b" \t\n\v\f\r"

# Caps the broadcast directory at 16 MB. A bucket at this depth overflows instead of splitting.
MAX_DEPTH = 22
ENTRY_OVERHEAD = 64

_ENTRY_DDL = "bucket int, key long, content binary, group_size long, keep_length long, keep_id long"
_PAGE_DDL = f"{_ENTRY_DDL}, link int, chain_length int"
_ENTRY_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("key", pa.int64()), ("content", pa.binary())]
    + [(name, pa.int64()) for name in ("group_size", "keep_length", "keep_id")]
)
_PAGE_SCHEMA = pa.schema(
    [*_ENTRY_SCHEMA, ("link", pa.int32()), ("chain_length", pa.int32())]
)


def without_white_space(content: bytes) -> bytes:
    """Remove ASCII whitespace from UTF-8 text."""
    return content.translate(None, WHITE_SPACE)


class BucketDirectory:
    """Maps key prefixes to buckets. A bucket id is a 1 bit followed by the prefix that its keys share."""

    def __init__(self, buckets: list[int]):
        self.depth = max(buckets).bit_length() - 1
        self.slots = np.empty(1 << self.depth, np.int32)
        for bucket in buckets:
            self.slots[self.span(bucket, self.depth)] = bucket

    @staticmethod
    def span(bucket: int, depth: int) -> slice:
        """Return the range of ``depth``-bit key prefixes that belong to a bucket."""
        spare_bits = depth - (bucket.bit_length() - 1)
        return slice(
            (bucket << spare_bits) - (1 << depth),
            (bucket + 1 << spare_bits) - (1 << depth),
        )

    def split(self, bucket: int) -> tuple[int, int]:
        """Split a bucket in two, doubling the directory if the bucket had only one slot."""
        if bucket.bit_length() - 1 == self.depth:
            self.slots, self.depth = np.repeat(self.slots, 2), self.depth + 1
        children = 2 * bucket, 2 * bucket + 1
        for child in children:
            self.slots[self.span(child, self.depth)] = child
        return children


@dataclass(frozen=True)
class _KeyEncoder:
    """Normalises texts for comparison and hashes the resulting bytes into keys."""

    normalise: Callable[[bytes], bytes]
    bits: int

    def apply(self, texts: pa.Array) -> tuple[list[bytes], list[str], list[int]]:
        """Return the normalised bytes, SHA-256 digests and keys of ``texts``."""
        contents = [
            self.normalise(content) for content in texts.cast(pa.binary()).to_pylist()
        ]
        digests = [hashlib.sha256(content).hexdigest() for content in contents]
        return (
            contents,
            digests,
            [int(digest[:16], 16) >> 64 - self.bits for digest in digests],
        )


class HashIndex:
    """Persistent index of the distinct texts in all batches inserted under ``root``.

    If ``root`` is omitted, a new index is created in the shared folder. Texts are duplicates if ``normalise``
    maps them to the same bytes. Reopen an index with the ``normalise`` and ``key_bits`` it was created with.
    Buckets split when they would exceed ``bucket_bytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        normalise: Callable[[bytes], bytes] = without_white_space,
        bucket_bytes: int = 32 << 20,
        key_bits: int = 63,
    ):
        self._spark = spark
        self._store = Store(spark, root)
        if (
            not 0 < key_bits < 64
            or self._store.notes.setdefault("key_bits", key_bits) != key_bits
        ):
            raise ValueError(
                "key_bits must be between 1 and 63, and stay the same for an index"
            )
        self._keying = _KeyEncoder(normalise, key_bits)
        self._bucket_bytes = bucket_bytes

    def pages(self) -> dict[int, str]:
        """Map each bucket to the folder of the insert that wrote its page, or an empty string if it has no page."""
        buckets_by_folder = self._store.notes.get("pages", {"": [1]})
        return {
            bucket: folder
            for folder, buckets in buckets_by_folder.items()
            for bucket in buckets
        }

    def insert(self, docs: DataFrame) -> DataFrame:
        """Insert a batch and deduplicate it against the whole index. A failed insert leaves the index unchanged.

        Among duplicates, the longest original text is kept, with ties broken by smallest id. For each row,
        returns ``doc_id``, ``keep_id`` (the id of the retained row), ``group_size``, ``kept`` (whether this
        row is retained), ``text_sha256`` of the normalised text, and ``row_key``. Null and blank texts are
        all duplicates of each other. If rows in the batch tie on length and id, exactly one is kept.
        """
        keyed_docs = docs.select(doc_id(), row_key(docs), text())
        probe_schema = "doc_id long, row_key binary, length long, key long, n_bytes long, text_sha256 string"
        probes = materialize(
            keyed_docs.mapInArrow(
                partial(_build_probes, keying=self._keying), probe_schema
            ),
            "row",
        )

        pages = self.pages()
        directory = BucketDirectory(list(pages))
        affected_buckets = set(
            directory.slots[self._loads(probes, directory.depth) > 0].tolist()
        )
        existing = self._read(
            {bucket: pages.pop(bucket) for bucket in affected_buckets}
        )
        bucket_sizes = self._split_overfull(
            directory, affected_buckets, probes, existing
        )

        folder = self._store.unused_folder("pages")
        self._write_pages(keyed_docs, existing, directory, len(bucket_sizes), folder)
        new_pages = {
            bucket: folder if size else "" for bucket, size in bucket_sizes.items()
        }
        decisions = _build_dedup_decisions(
            self._look_up(keyed_docs, probes, self._read(new_pages))
        )

        by_folder = groupby(
            sorted((pages | new_pages).items(), key=itemgetter(1)), key=itemgetter(1)
        )
        self._store.notes["pages"] = {
            name: [bucket for bucket, _ in group] for name, group in by_folder
        }
        self._store.publish()
        return decisions

    def _read(self, pages: dict[int, str]) -> DataFrame:
        paths = [
            f"{self._store.root}/{folder}/page={bucket}"
            for bucket, folder in pages.items()
            if folder
        ]
        return (
            self._spark.read.schema(_PAGE_DDL).parquet(*paths)
            if paths
            else create_small_dataframe(self._spark, [], _PAGE_DDL)
        )

    def _loads(self, entry_sizes: DataFrame, depth: int) -> np.ndarray:
        """Return the total bytes for each ``depth``-bit key prefix."""
        prefix = F.shiftright("key", self._keying.bits - depth).alias("prefix")
        sums = (
            entry_sizes.groupBy(prefix).agg(F.sum("n_bytes").alias("n_bytes")).toArrow()
        )
        prefix_sizes = np.zeros(1 << depth, np.int64)
        prefix_sizes[sums["prefix"].to_numpy()] = sums["n_bytes"].to_numpy()
        return prefix_sizes

    def _split_overfull(
        self,
        directory: BucketDirectory,
        affected_buckets: set[int],
        probes: DataFrame,
        existing: DataFrame,
    ) -> dict[int, int]:
        """Split buckets until the batch fits, before any text is shuffled. Return the bytes per resulting bucket."""
        existing_sizes = existing.selectExpr(
            "key", f"octet_length(content) + {ENTRY_OVERHEAD} as n_bytes"
        )
        entry_sizes = probes.select("key", "n_bytes").union(existing_sizes)
        # Allow three more bits than uniformly distributed keys would need.
        extra_bits = (
            total(entry_sizes, "n_bytes")
            // max(len(affected_buckets), 1)
            // self._bucket_bytes
        ).bit_length()
        depth_limit = min(
            directory.depth + extra_bits + 3, MAX_DEPTH, self._keying.bits
        )
        offsets = lengths_to_offsets(self._loads(entry_sizes.distinct(), depth_limit))

        bucket_sizes, pending = {}, list(affected_buckets)
        while pending:
            bucket = pending.pop()
            span = directory.span(bucket, depth_limit)
            size = int(offsets[span.stop] - offsets[span.start])
            if size > self._bucket_bytes and span.stop - span.start > 1:
                pending += directory.split(bucket)
            else:
                bucket_sizes[bucket] = size
        return bucket_sizes

    def _write_pages(
        self,
        docs: DataFrame,
        existing: DataFrame,
        directory: BucketDirectory,
        n_partitions: int,
        folder: str,
    ) -> None:
        slots = self._spark.sparkContext.broadcast(directory.slots)
        keying = self._keying
        shift = self._keying.bits - directory.depth

        def assign_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.set_column(
                    0, "bucket", pa.array(slots.value[batch["key"].to_numpy() >> shift])
                )

        new = docs.select("doc_id", "text").mapInArrow(
            lambda batches: assign_buckets(_preaggregate_entries(batches, keying)),
            _ENTRY_DDL,
        )
        entries = new.union(
            existing.select(new.columns).mapInArrow(assign_buckets, _ENTRY_DDL)
        )
        partitioned = entries.repartitionById(
            max(n_partitions, 1), "bucket"
        ).sortWithinPartitions("key")
        merged = partitioned.mapInArrow(_build_collision_chains, _PAGE_DDL).withColumn(
            "page", F.col("bucket")
        )
        write_table(merged, f"{self._store.root}/{folder}", partition_by="page")

    def _look_up(
        self, docs: DataFrame, probes: DataFrame, entries: DataFrame
    ) -> DataFrame:
        """Join each probe to its index entry.

        The merge tasks have already compared the bytes of every row, so a key with one entry is joined on the
        key alone. Rows whose key has collisions are joined on both key and content.
        """
        entry_cols = ["link", "group_size", "keep_length", "keep_id"]
        matches = salted_join(
            probes,
            entries.where("chain_length = 1").select("key", *entry_cols),
            "key",
            "row",
        )
        collisions = entries.where("chain_length > 1").select(
            "key", "content", *entry_cols
        )
        if not collisions.isEmpty():
            schema = "row_key binary, key long, content binary"
            contents = docs.mapInArrow(
                partial(_extract_contents, keying=self._keying), schema
            )
            resolved = (
                contents.join(materialize(collisions), ["key", "content"])
                .select("row_key", *entry_cols)
                .distinct()
            )
            matches = matches.unionByName(
                salted_join(probes, resolved, "row_key", "row")
            )
        return materialize(matches)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return apply_row_decisions(
        docs, HashIndex(docs.sparkSession).insert(docs).where("kept")
    )


def _build_dedup_decisions(matches: DataFrame) -> DataFrame:
    candidates = matches.where("doc_id <=> keep_id and length = keep_length")
    retained = candidates.groupBy("key", "link").agg(
        F.expr("min(struct(row_key, row)).row as row")
    )
    return matches.join(
        retained.selectExpr("row", "true as kept"), "row", "left"
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "kept is not null as kept",
        "text_sha256",
        "row_key",
    )


def _build_probes(batches: Batches, keying: _KeyEncoder) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_slices(batches):
        contents, digests, keys = keying.apply(chunk["text"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "row_key": chunk["row_key"],
                "length": pc.utf8_length(chunk["text"]).cast(pa.int64()),
                "key": keys,
                "n_bytes": [len(content) + ENTRY_OVERHEAD for content in contents],
                "text_sha256": digests,
            }
        )


def _extract_contents(
    batches: Batches, keying: _KeyEncoder
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_slices(batches):
        contents, _, keys = keying.apply(chunk["text"])
        yield pa.record_batch(
            {"row_key": chunk["row_key"], "key": keys, "content": contents}
        )


def _preaggregate_entries(
    batches: Batches, keying: _KeyEncoder
) -> Iterator[pa.RecordBatch]:
    """Emit one entry per distinct text in each batch, so duplicates are merged before the shuffle."""
    for batch in batches:
        entries = {}
        for chunk in iter_text_slices([batch]):
            contents, _, keys = keying.apply(chunk["text"])
            lengths = pc.utf8_length(chunk["text"]).to_pylist()
            ids = chunk["doc_id"].to_pylist()
            for key, content, length, id_ in zip(keys, contents, lengths, ids):
                entry = {
                    "key": key,
                    "content": content,
                    "group_size": 1,
                    "keep_length": length,
                    "keep_id": id_,
                }
                _upsert_entry(entries, entry)
        yield pa.RecordBatch.from_pylist(list(entries.values()), _ENTRY_SCHEMA)


def _build_collision_chains(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge a partition's key-sorted entries into chains, holding only one batch and the current chain in memory."""
    chain, key = {}, None
    for batch in batches:
        completed = []
        for entry in batch.to_pylist():
            if entry["key"] != key:
                completed += _number_chain_entries(chain)
                chain, key = {}, entry["key"]
            _upsert_entry(chain, entry)
        yield pa.RecordBatch.from_pylist(completed, _PAGE_SCHEMA)
    yield pa.RecordBatch.from_pylist(_number_chain_entries(chain), _PAGE_SCHEMA)


def _number_chain_entries(chain: dict[bytes, dict]) -> list[dict]:
    return [
        chain[content] | {"link": idx, "chain_length": len(chain)}
        for idx, content in enumerate(sorted(chain))
    ]


def _upsert_entry(entries: dict[bytes, dict], entry: dict) -> None:
    """Insert an entry, or merge it with the existing entry that has the same content."""
    if (existing := entries.setdefault(entry["content"], entry)) is not entry:
        preferred = min(existing, entry, key=_dedup_sort_key)
        entries[entry["content"]] = preferred | {
            "group_size": existing["group_size"] + entry["group_size"]
        }


def _dedup_sort_key(entry: dict) -> tuple:
    return -entry["keep_length"], entry["keep_id"] is None, entry["keep_id"] or 0
