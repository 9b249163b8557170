"""Count keys across a corpus and sum per-key weights for each text.

The weight table grows with the corpus, so only the most frequent keys (the head, at most ``HEAD_KEYS``) are
broadcast and summed map-side. The remaining keys (the tail) are joined, which keeps hot keys out of the join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.llm.arrays import Batches, Ragged, iter_text_slices
from answergauge.llm.tables import materialize

HEAD_KEYS = 1 << 19
MAX_BUFFERED_COUNTS = 1 << 20

# Maps each text to one or more 64-bit keys.
KeyExtractor = Callable[[pa.Array], Ragged]


@dataclass(frozen=True)
class Weights:
    """A materialized ``table`` with one row per corpus key: ``key``, ``frequency`` and double weight ``columns``."""

    keys_of: KeyExtractor
    table: DataFrame
    columns: tuple[str, ...]


def count_keys(
    df: DataFrame, extract_keys: KeyExtractor, mark_condition: str
) -> DataFrame:
    """Count each ``key`` across all texts (``frequency``) and in rows matching ``mark_condition`` (``marked``)."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for flag, mask in (
                (1, batch["is_marked"]),
                (0, pc.invert(batch["is_marked"])),
            ):
                for chunk in iter_text_slices([batch.filter(mask)]):
                    keys, counts = np.unique(
                        extract_keys(chunk["text"]).values, return_counts=True
                    )
                    buffer.append(
                        pa.table(
                            {"key": keys, "frequency": counts, "marked": counts * flag}
                        )
                    )
                    if sum(map(len, buffer)) > MAX_BUFFERED_COUNTS:
                        yield from _merge_counts(buffer)
                        buffer = []
        if buffer:
            yield from _merge_counts(buffer)

    marked_df = df.selectExpr("text", f"{mark_condition} as is_marked")
    counts = marked_df.mapInArrow(
        count_partition, "key long, frequency long, marked long"
    )
    return counts.groupBy("key").agg(
        F.expr("sum(frequency) as frequency"), F.expr("sum(marked) as marked")
    )


def with_weight_totals(df: DataFrame, *weights: Weights) -> DataFrame:
    """Replace ``text`` with the sum of each weight column over the text's keys."""
    sc = df.sparkSession.sparkContext
    heads = [
        (spec.keys_of, spec.columns, sc.broadcast(_collect_top_weights(spec)))
        for spec in weights
    ]
    tail_cols = [f"tail_{i}" for i in range(len(weights))]

    def sum_head_weights(batches: Batches) -> Iterator[pa.RecordBatch]:
        indexes = [pd.Index(head.value["key"]) for _, _, head in heads]
        for chunk in iter_text_slices(batches):
            result = chunk.drop_columns("text")
            for (extract_keys, columns, head), index, tail_col in zip(
                heads, indexes, tail_cols
            ):
                keys = extract_keys(chunk["text"])
                positions = index.get_indexer(keys.values)
                for name in columns:
                    totals = np.add.reduceat(
                        head.value[name][positions], keys.offsets[:-1]
                    )
                    result = result.append_column(name, pa.array(totals))
                result = result.append_column(
                    tail_col, keys.where(positions < 0).to_arrow()
                )
            yield result

    schema = [df.drop("text").schema.toDDL()]
    for spec, tail_col in zip(weights, tail_cols):
        schema += [
            *(f"{name} double" for name in spec.columns),
            f"{tail_col} array<long>",
        ]
    result = head_totals = materialize(
        df.mapInArrow(sum_head_weights, ", ".join(schema)), "row"
    )
    for spec, tail_col in zip(weights, tail_cols):
        tail_df = head_totals.select("row", F.explode(tail_col).alias("key")).join(
            spec.table, "key"
        )
        tail_totals = tail_df.groupBy("row").agg(
            F.struct(*[F.sum(name).alias(name) for name in spec.columns]).alias("rest")
        )
        total_exprs = {
            name: F.expr(f"{name} + coalesce(rest.{name}, 0)") for name in spec.columns
        }
        result = (
            result.join(tail_totals, "row", "left")
            .withColumns(total_exprs)
            .drop("rest", tail_col)
        )
    return result.drop("row")


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    aggregations = [("frequency", "sum"), ("marked", "sum")]
    merged = (
        pa.concat_tables(counts)
        .group_by("key", use_threads=False)
        .aggregate(aggregations)
    )
    return (
        merged.select(["key", "frequency_sum", "marked_sum"])
        .rename_columns(counts[0].column_names)
        .to_batches()
    )


def _collect_top_weights(weights: Weights) -> dict[str, np.ndarray]:
    """Collect the most frequent keys and their weights. Each weight array ends with a 0 sentinel for missing keys."""
    frequency_bin = F.floor(F.log2("frequency") * 4)
    n_keys, cutoff_bin = 0, -1
    for bin_id, count in sorted(
        weights.table.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        n_keys += count
        if n_keys > HEAD_KEYS:
            cutoff_bin = bin_id
            break
    head = (
        weights.table.where(frequency_bin > cutoff_bin)
        .select("key", *weights.columns)
        .toArrow()
    )
    return {"key": head["key"].to_numpy()} | {
        name: np.append(head[name].to_numpy(), 0) for name in weights.columns
    }
