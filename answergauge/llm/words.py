"""Word splitting, dictionary encoding and hashing for a slice of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from answergauge.llm.arrays import (
    Ragged,
    list_lengths,
    concat_ranges,
    find_run_boundaries,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers of the SplitMix64 generator.
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Words:
    """Each text's words, encoded as indices into a vocabulary of the slice's distinct words."""

    vocabulary: pa.Array
    ids: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        word_lists = split_words(texts)
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            Ragged(encoded.indices.to_numpy(), list_lengths(word_lists)),
        )

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word that is stable across slices."""
        return Ragged(hash_strings(self.vocabulary)[self.ids.values], self.ids.lengths)


def is_space(byte: np.ndarray) -> np.ndarray:
    """Return whether each byte is ASCII whitespace."""
    return (byte == 0x20) | (byte >= 0x09) & (byte <= 0x0D)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, returning null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH3 hash of each string."""
    as_bytes = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def window_hashes(word_hashes: Ragged, width: int) -> Ragged:
    """Combine word hashes into one hash per sliding window of ``width`` words in each text."""
    n_windows = max(len(word_hashes.values) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        hashes += word_hashes.values[shift : shift + n_windows]
        hashes *= _ROLLING_HASH_MULTIPLIER
    return drop_cross_row_windows(mix_hashes(hashes), word_hashes, width)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so that the high bits depend on all input bits."""
    return (hashes ^ hashes >> 32) * _MIX_MULTIPLIER


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct shingle fingerprints of each text in ascending order."""
    word_hashes = Words.of(pc.ascii_lower(texts)).hashes()
    padding = np.where(
        word_hashes.lengths > 0, np.maximum(width - word_hashes.lengths, 0), 0
    )
    padded = Ragged(
        np.insert(word_hashes.values, np.repeat(word_hashes.offsets[1:], padding), 0),
        word_hashes.lengths + padding,
    )
    shingles = window_hashes(padded, width)
    for start, stop in pairwise(shingles.offsets.tolist()):
        shingles.values[start:stop].sort()
    is_first_occurrence = np.zeros(len(shingles.values), bool)
    is_first_occurrence[find_run_boundaries(shingles.rows, shingles.values)[:-1]] = True
    return shingles.where(is_first_occurrence)


def drop_cross_row_windows(
    window_values: np.ndarray, items: Ragged, width: int
) -> Ragged:
    """Given one value per sliding window of ``width`` items, drop those whose window crosses a row boundary."""
    counts = np.maximum(items.lengths - width + 1, 0)
    return Ragged(window_values[concat_ranges(items.offsets[:-1], counts)], counts)
