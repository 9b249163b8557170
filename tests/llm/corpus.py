"""Small test corpora. All texts are synthetic, including the garbled and abusive ones."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answergauge.frames import create_small_dataframe

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "row",
    "row_key",
    "key",
    "size",
    "copies",
    "place",
    "kept",
    "bucket",
    "held_out",
    "toxic",
    "a.b`c",
)

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokenize_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def make_random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_rows(long_words: int = 200_000) -> list[tuple]:
    """Build edge cases: null and duplicate ids, null, blank and long texts, ties, duplicate rows, unusual characters."""
    shared_text = make_random_text(-1, 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (9005, "ONE"),
        (9006, "Ünïcode ÉCOLE 漢字 🙂\x00 \x1c <|endoftext|>"),
        (9007, shared_text),
        (9007, shared_text),
        (9007, make_random_text(-2, 60)),
        (9008, f"\n {shared_text.replace(' ', '\t', 5)}\r\n"),
        (None, shared_text),
        (None, make_random_text(-3, 55)),
        (None, None),
        (-(2**63), "again " * 120),
        (9009, "again " * long_words),
        (9010, "x" * 30_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(id, text[, source])`` rows, with extra columns to expose name collisions."""
    df = create_small_dataframe(
        spark,
        [(*row, None)[:3] for row in rows],
        "doc_id long, text string, source string",
    )
    return df.repartition(num_partitions).select(
        "*", *[F.lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES]
    )
