"""Tokenization with a published byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from answergauge.errors import ConfigurationError
from answergauge.llm.arrays import Ragged, to_list_array, lengths_to_offsets, text_bytes
from answergauge.llm.words import is_space

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The split pattern that the vocabularies were built with.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging takes quadratic time, so longer runs without a space are encoded in chunks. Decoding is still lossless.
MAX_RUN_LENGTH = 10_000
TOKENIZED_BYTES = 12 << 20


class Tokenizer:
    """A vocabulary in tiktoken's rank format, plus an end-of-document id. Small enough to serialize with each task."""

    def __init__(self, ranks: bytes):
        self._ranks = ranks
        self.end_id = max(map(int, ranks.split()[1::2])) + 1
        self.dtype = np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        """Build the underlying tiktoken encoding, with no special tokens."""
        fields = self._ranks.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "corpus",
            pat_str=PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encoder(self) -> Callable[[pa.Array], Ragged]:
        """Return a function that encodes each text as token ids followed by ``end_id``. Create one per task.

        Tokens never cross from a visible character into whitespace, or from a letter into a non-letter.
        Texts are split into runs at these boundaries, and each distinct run is encoded once.
        """
        encoding = self.encoding()
        token_byte_lengths = np.array(
            [len(token) for token in encoding.decode_tokens_bytes(range(self.end_id))]
        )

        def encode(texts: pa.Array) -> Ragged:
            runs, run_offsets = _split_runs(texts)
            ids = _encode_runs(
                runs.dictionary, encoding, token_byte_lengths, self.dtype
            ).take(runs.indices)
            token_offsets = ids.offsets.to_numpy()[run_offsets].astype(np.int64)
            return Ragged(
                np.insert(ids.flatten().to_numpy(), token_offsets[1:], self.end_id),
                np.diff(token_offsets) + 1,
            )

        return encode


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tiktoken rank file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ConfigurationError(
                f"give the path of a vocabulary or set {TOKENIZER_DIR_ENV_VAR}"
            )
        path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY)
    return Tokenizer(Path(path).read_bytes())


def _split_runs(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded runs of all texts and each text's offset into them."""
    data = text_bytes(texts)
    byte = data.values
    is_letter = (byte | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(byte) + 1, bool)
    is_boundary[1:-1] = _is_visible_char_end(byte)[:-1] & is_space(
        byte[1:]
    ) | is_letter[:-1] & ~is_letter[1:] & (byte[1:] < 0x80)
    is_boundary[data.offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    runs = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data.values)
    )
    return runs.dictionary_encode(), np.searchsorted(boundaries, data.offsets)


def _is_visible_char_end(byte: np.ndarray) -> np.ndarray:
    """Flag bytes that end a character from ``!`` to ``~`` or from U+00C0 to U+07FF, none of which is whitespace."""
    is_visible_end = byte - ord("!") <= ord("~") - ord("!")
    is_visible_end[1:] |= byte[:-1] - 0xC3 <= 0xDF - 0xC3
    return is_visible_end


def _encode_runs(
    runs: pa.Array,
    encoding: tiktoken.Encoding,
    token_byte_lengths: np.ndarray,
    dtype: np.dtype,
) -> pa.ListArray:
    """Return the token ids of each run.

    Runs that start with whitespace and end with a visible character can be batched into one call,
    because tokens never merge across them.
    """
    data = text_bytes(runs)
    is_batchable = (
        is_space(data.values[data.offsets[:-1]])
        & _is_visible_char_end(data.values)[data.offsets[1:] - 1]
    )
    is_batchable &= data.lengths <= MAX_RUN_LENGTH

    batch = text_bytes(runs.filter(is_batchable))
    ids = np.array(encoding.encode_ordinary(batch.values.tobytes().decode()), dtype)
    batched_ids = to_list_array(
        ids,
        np.diff(
            np.searchsorted(lengths_to_offsets(token_byte_lengths[ids]), batch.offsets)
        ),
    )
    unbatched_ids = [
        [
            id_
            for start in range(0, len(run), MAX_RUN_LENGTH)
            for id_ in encoding.encode_ordinary(run[start : start + MAX_RUN_LENGTH])
        ]
        for run in runs.filter(~is_batchable).to_pylist()
    ]
    indices = (
        np.where(
            is_batchable,
            np.cumsum(is_batchable),
            len(batched_ids) + np.cumsum(~is_batchable),
        )
        - 1
    )
    return pa.concat_arrays(
        [batched_ids, pa.array(unbatched_ids, batched_ids.type)]
    ).take(indices)
