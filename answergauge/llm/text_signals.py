"""Surface-level text statistics used as inputs to the quality rules."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from answergauge.llm.arrays import text_bytes, iter_text_slices
from answergauge.llm.documents import doc_id, text
from answergauge.llm.words import Words, drop_cross_row_windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3

# Signals that count the words matching a pattern.
WORD_PATTERNS = {
    "n_lettered_words": r"\pL",
    "n_plain_words": r"^\pP?\pL[\pL\pM'’-]*[.,;:!?]?[\"')»”]?$",
    "n_short_words": r"^\pL{1,3}$",
    "n_capital_words": r"^\PL*\p{Lu}{2,}\P{Ll}*$",
    "n_noisy_words": r"[!?#*$%&|<>~^]{2}",
    "n_sentence_ends": r"[\pL\pN)\"'][.!?]$",
}
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_echo_words",
    "top_word_count",
    *WORD_PATTERNS,
)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``SIGNALS`` for each row. All signals are 0 for null or blank text.

    - ``word_chars``: code points in words; ``n_symbols``: characters in ``SYMBOLS``;
    - ``n_lines``: non-blank lines; ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence;
    - ``n_echo_words``: words equal to the previous word; ``top_word_count``: count of the most frequent word.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *SIGNALS))
    return docs.select(doc_id(), text()).mapInArrow(
        lambda batches: map(_compute_batch_signals, iter_text_slices(batches)), schema
    )


def _compute_batch_signals(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(rows["text"])
    data = text_bytes(rows["text"])

    def sum_over_words(vocabulary_values: pa.Array) -> np.ndarray:
        return words.ids.sums(
            vocabulary_values.to_numpy(zero_copy_only=False)[words.ids.values]
        )

    signals = {
        "doc_id": rows["doc_id"],
        "n_words": words.ids.lengths,
        "word_chars": sum_over_words(pc.utf8_length(words.vocabulary)),
        "n_symbols": data.where(
            np.isin(np.arange(256), list(SYMBOLS))[data.values]
        ).lengths,
        **_line_counts(rows["text"]),
        **_repetition_counts(words),
        **{
            name: sum_over_words(pc.match_substring_regex(words.vocabulary, pattern))
            for name, pattern in WORD_PATTERNS.items()
        },
    }
    return pa.record_batch(signals).select(["doc_id", *SIGNALS])


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    row_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Index(row_indices << 32 | line_ids).duplicated()
    return {
        "n_lines": np.bincount(row_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(row_indices[is_duplicate], minlength=len(texts)),
    }


def _repetition_counts(words: Words) -> dict[str, np.ndarray]:
    """Count repetitions without hashing, by factorizing words per text and extending n-gram ids one word at a time."""
    ids = words.ids
    word_ids, unique_keys = pd.factorize(ids.rows << 32 | ids.values)
    top_word_count = np.zeros(len(ids.lengths), np.int64)
    np.maximum.at(top_word_count, unique_keys >> 32, np.bincount(word_ids))

    starts = drop_cross_row_windows(np.arange(len(word_ids)), ids, REPEAT_WIDTH).values
    ngram_ids = word_ids[starts]
    for shift in range(1, REPEAT_WIDTH):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(unique_keys) + word_ids[starts + shift]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        ngram_ids = ngram_ids[is_repeated]
        starts = starts[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WIDTH)] = True
    return {
        "n_repeat_words": ids.sums(is_covered),
        "n_echo_words": ids.sums(np.diff(word_ids, prepend=-1) == 0),
        "top_word_count": top_word_count,
    }
