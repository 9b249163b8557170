"""Mix sources to target weights using balanced sampling (the cube method of Deville and Tillé, 2004).

A source's target divided by its size gives the expected number of copies of each document. The integer part
is guaranteed; the fractional part is an inclusion probability. In the *flight phase*, those probabilities follow
a random walk in the null space of two constraints: the source's expected word and document counts. Every
step ends on a face of the unit cube, selecting or rejecting a document without changing either total or any
expectation. Blocks of a source are processed independently, and their undecided documents are pooled for the
next round. The *landing phase* rounds the last two or so per source to the vertex closest to the word total.
"""

import random
from collections.abc import Mapping, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.frames import create_small_dataframe, union_by_name
from answergauge.llm.documents import doc_id, row_key, apply_row_decisions, text
from answergauge.llm.tables import salted_join, materialize, total
from answergauge.llm.words import WORD_PATTERN
from answergauge.operators.ranking import with_position

BLOCK_ROWS = 1024

_N_CONSTRAINTS = 2
_ROUNDING_TOLERANCE = 1e-12
_SAMPLING_UNIT_SCHEMA = (
    "position long, source_no long, doc_id long, row_key binary, size long, source_size long, target double, "
    "certain long, chance double"
)

SourceWeights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document so the mix has ``budget`` times the corpus's word count.

    ``weights`` is either a mapping from ``source`` values to weights (0 for unlisted sources) or a sequence
    that is cycled over the sources in name order. Null counts as a source and sorts last. Targets are capped
    at ``max_epochs`` times the source size; the excess is redistributed to the other sources by weight.

    Returns, per row, ``doc_id``, its ``size`` in words, ``source_size``, ``target``, the words ``taken``, the
    number of ``copies`` and ``row_key``. Each source is within half a document of its target. Null or blank
    texts have size 0, and a source with only such texts is skipped. Duplicate rows are sampled separately.
    The result depends on the rows and the ``seed``, not on their partitioning.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or budget < 0 or max_epochs < 1:
        raise ValueError(
            "there must be weights, none of them or the budget negative, and max_epochs at least 1"
        )
    size = F.regexp_count(text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    # Non-null join key that preserves the sort order of the sources.
    source_key = F.expr("coalesce('0' || source, '1') as source_key")
    doc_sizes = materialize(
        docs.select(doc_id(), row_key(docs), size, source_key), "row"
    )
    sources = doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(_with_weights(sources, weights), budget, max_epochs)

    # Process long documents first so that short ones are left for the landing phase.
    sort_keys = [
        "source_no",
        F.desc("size"),
        F.xxhash64(F.lit(seed), "doc_id"),
        "row_key",
        "row",
    ]
    epochs = "coalesce(try_divide(target, source_size), 0)"
    units = with_position(
        salted_join(doc_sizes, targets, "source_key", "row").drop("source_key"),
        sort_keys,
    ).drop("row")
    units = units.selectExpr(
        "*", f"floor({epochs}) as certain", f"{epochs} % 1 as chance"
    )
    sample = _draw_balanced_sample(units, doc_sizes.count(), seed).selectExpr(
        "*", "certain + bigint(chance) as copies"
    )
    return sample.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "copies",
        "row_key",
    )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` as many times as :func:`plan_mix` specifies."""
    return apply_row_decisions(
        docs, plan_mix(docs, weights, budget, max_epochs, seed), "copies"
    )


def run_flight_phase(
    sizes: Sequence[int], probs: Sequence[float], rng: random.Random
) -> list[float]:
    """Move all but at most two inclusion probabilities to 0 or 1, preserving their sum and size-weighted sum."""
    probs, active = list(probs), []
    for unit, prob in enumerate(probs):
        if 0 < prob < 1:
            active.append(unit)
        if len(active) > _N_CONSTRAINTS:
            direction = _null_vector(*(sizes[i] for i in active))
            components = [(i, coef) for i, coef in zip(active, direction) if coef]
            max_forward = min(((coef > 0) - probs[i]) / coef for i, coef in components)
            max_backward = min((probs[i] - (coef < 0)) / coef for i, coef in components)
            step = (
                max_forward
                if rng.random() * (max_forward + max_backward) < max_backward
                else -max_backward
            )
            for i, coef in components:
                updated = probs[i] + step * coef
                probs[i] = (
                    updated
                    if _ROUNDING_TOLERANCE < updated < 1 - _ROUNDING_TOLERANCE
                    else float(round(updated))
                )
            active = [i for i in active if 0 < probs[i] < 1]
    return probs


def run_landing_phase(sizes: Sequence[int], probs: Sequence[float]) -> list[float]:
    """Round the probabilities left by the flight phase, minimizing the error in word count, then document count."""
    undecided = [unit for unit, prob in enumerate(probs) if 0 < prob < 1]

    def compute_imbalance(vertex: tuple[float, ...]) -> tuple[float, float]:
        deltas = {
            unit: selected - probs[unit] for unit, selected in zip(undecided, vertex)
        }
        return abs(sum(sizes[unit] * delta for unit, delta in deltas.items())), abs(
            sum(deltas.values())
        )

    rounded = dict(
        zip(
            undecided,
            min(product((0.0, 1.0), repeat=len(undecided)), key=compute_imbalance),
        )
    )
    return [rounded.get(unit, prob) for unit, prob in enumerate(probs)]


def _null_vector(a: int, b: int, c: int) -> list[int]:
    """Return a direction that preserves the expected document and word counts for three documents of these sizes."""
    return [1, -1, 0] if a == b else [b - c, c - a, a - b]


def _with_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    indexed_df = with_position(sources, ["source_key"]).withColumnRenamed(
        "position", "source_no"
    )
    if isinstance(weights, Mapping):
        rows = [
            ("1" if name is None else f"0{name}", float(weight))
            for name, weight in weights.items()
        ]
        weights_df = create_small_dataframe(
            sources.sparkSession, rows, "source_key string, weight double"
        )
        return indexed_df.join(weights_df, "source_key", "left").fillna({"weight": 0.0})
    weight_array = F.lit([float(weight) for weight in weights])
    return indexed_df.withColumn(
        "weight", weight_array[(F.col("source_no") - 1) % len(weights)]
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no more sources reach their cap."""
    word_budget = budget * total(sources, "source_size")
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level)).drop(
                "weight"
            )
        level = next_level


def _draw_balanced_sample(units: DataFrame, n_units: int, seed: int) -> DataFrame:
    """Run the flight phase on growing blocks of consecutive positions, then the landing phase once one spans all."""
    decided_dfs, width = [], BLOCK_ROWS
    while width < n_units:
        flight_df = materialize(_run_flight_by_block(units, width, seed, lands=False))
        decided_dfs.append(flight_df.where("chance in (0, 1)"))
        units = flight_df.where("chance not in (0, 1)")
        width = width * BLOCK_ROWS // _N_CONSTRAINTS
    return union_by_name(
        [*decided_dfs, _run_flight_by_block(units, width, seed, lands=True)]
    )


def _run_flight_by_block(
    units: DataFrame, width: int, seed: int, lands: bool
) -> DataFrame:
    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        rng = random.Random(f"{seed}:{width}:{block['position'][0]}")
        sizes = block["size"].to_pylist()
        probs = run_flight_phase(sizes, block["chance"].to_pylist(), rng)
        if lands:
            probs = run_landing_phase(sizes, probs)
        return block.drop_columns(["block", "chance"]).append_column(
            "chance", pa.array(probs, pa.float64())
        )

    blocks = units.selectExpr("*", f"(position - 1) div {width} as block").groupBy(
        "source_no", "block"
    )
    return blocks.applyInArrow(sample_block, _SAMPLING_UNIT_SCHEMA)
