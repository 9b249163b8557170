"""Exact Jaccard similarity join on word shingles using vertical partitioning (Rong et al., ICDE 2017).

Shingles are ordered by their 64-bit fingerprints, and the fingerprint space is split into equal fragments.
This divides each text's shingle set into one segment per fragment. The overlap of two sets is computed per
fragment, in whichever tasks join their segments, and the partial overlaps are summed per pair.

Only candidate pairs that can reach the threshold are verified. With each set sorted by ascending shingle
frequency, two similar sets must share a shingle early enough for their remaining shingles to reach the
required overlap (the prefix and positional filters of Xiao et al., WWW 2008). Boilerplate therefore
generates no candidates, and most texts are pruned by the shingles that are unique to them.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.llm.arrays import to_list_array, concat_ranges
from answergauge.llm.components import connected_components
from answergauge.llm.documents import (
    MAX_DOC_ID,
    digest,
    doc_id,
    row_key,
    apply_row_decisions,
    text,
)
from answergauge.llm.frequencies import ROW_BYTES_SQL, CountLookup, map_with_counts
from answergauge.llm.tables import salted_join, materialize, total
from answergauge.llm.words import shingle_sets

# Sets that share a shingle are paired in tiles with about this many sets per side.
TILE_SIDE = 512

_SHINGLE_SET_SCHEMA = "text_key binary, size long, n_shared long, prefix array<long>, segments array<array<long>>"
_LENGTH_FILTER_SQL = "size <= other.reach and other.size <= reach"


class SimilarityJoin:
    """Self-join that links documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    A set holds the distinct sequences of ``width`` consecutive words, with A-Z lower-cased. A shorter text
    is one shingle; a null or wordless text has an empty set and matches nothing, not even its duplicates.
    Identical texts, including duplicate rows, share one *node*, so exact duplicates are never compared.
    """

    def __init__(
        self, docs: DataFrame, width: int = 5, percent: int = 80, fragments: int = 8
    ):
        if width < 1 or fragments < 1 or not 0 < percent <= 100:
            raise ValueError(
                "width and fragments must be positive, and percent between 1 and 100"
            )
        self._percent = percent
        keyed_docs = docs.select(doc_id(), row_key(docs), text()).withColumn(
            "text_key", digest(F.col("text"))
        )
        self._rows = materialize(
            keyed_docs.selectExpr(
                "doc_id", "row_key", "text_key", f"{ROW_BYTES_SQL} as n_bytes"
            ),
            "row",
        )
        sets = map_with_counts(
            keyed_docs.selectExpr("text_key as key", "text"),
            total(self._rows, "n_bytes"),
            partial(shingle_sets, width=width),
            partial(
                _partition_shingle_sets,
                width=width,
                percent=percent,
                fragments=fragments,
            ),
            _SHINGLE_SET_SCHEMA,
        )
        self._sets = materialize(sets, "node")

    def members(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and the ``node`` that represents its text."""
        nodes = self._sets.selectExpr("text_key", "size as n_shingles", "node")
        return salted_join(self._rows, nodes, "text_key", "row").select(
            "doc_id", "n_shingles", "node"
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct texts: ``node`` < ``other_node``, ``overlap`` and ``union_size``.

        The output is quadratic in the number of mutually similar texts. :meth:`components` avoids listing all pairs.
        """
        singleton_postings = self._postings().withColumn("root", F.col("node"))
        return self._similar(_pairs_across_components(singleton_postings))

    def link_counts(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``n_links``, the number of other rows similar to it."""
        members = materialize(self.members(), "row")
        edges = materialize(self.links().select("node", "other_node"))
        sizes = members.where("n_shingles > 0").groupBy("node").count()
        symmetric_edges = edges.union(edges.select("other_node", "node"))
        neighbours = salted_join(
            symmetric_edges, sizes.toDF("other_node", "count"), "other_node", "node"
        )
        counts = (
            neighbours.select("node", "count")
            .union(sizes)
            .groupBy("node")
            .agg(F.expr("sum(count) - 1 as n_links"))
        )
        with_counts = salted_join(members, counts, "node", "row", "left").fillna(
            {"n_links": 0}
        )
        return with_counts.select("doc_id", "n_shingles", "n_links")

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles``, ``component_id``, ``is_first`` and ``row_key``.

        ``component_id`` is the smallest id in the connected component, and is null only if all its ids are
        null. ``is_first`` marks exactly one row per component, which has that id.

        Each set is first compared with the leader of each of its prefix shingles, which connects a group
        of near-duplicates in linear work. All candidate pairs that are still unconnected are then compared,
        so the components match those of the full join.
        """
        postings = self._postings()
        roots = connected_components(
            self._similar(_pairs_with_leaders(postings)).select("node", "other_node")
        )
        remaining_pairs = _pairs_across_components(_with_root(postings, roots))
        cross_edges = materialize(
            self._similar(remaining_pairs).select("node", "other_node")
        )
        if not cross_edges.isEmpty():
            roots = connected_components(roots.union(cross_edges))

        nodes = _with_root(self._sets.select("text_key", "size", "node"), roots)
        members = materialize(
            salted_join(self._rows, nodes, "text_key", "row").selectExpr(
                "row",
                "doc_id",
                "row_key",
                "size as n_shingles",
                "if(size = 0, ~row, root) as component",
            )
        )
        first_row = F.expr(
            f"min(struct(coalesce(doc_id, {MAX_DOC_ID}), row_key, row, doc_id)) as first"
        )
        return salted_join(
            members, members.groupBy("component").agg(first_row), "component", "row"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "first.doc_id as component_id",
            "row = first.row as is_first",
            "row_key",
        )

    def _postings(self) -> DataFrame:
        """Explode each set's prefix. ``reach`` is the maximum size of a match whose first shared shingle is this one."""
        entries = self._sets.selectExpr(
            "node", "size", "n_shared", "posexplode(prefix) as (place, shingle)"
        )
        return entries.selectExpr(
            "shingle",
            "node",
            "size",
            "size - n_shared as n_private",
            "size - n_shared + place as n_rarer",
            f"(n_shared - place) * {100 + self._percent} div {self._percent} - size as reach",
        )

    def _similar(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs whose summed partial overlaps meet the Jaccard threshold."""
        eligible = self._sets.where("size(segments) > 0")
        left_segments = eligible.selectExpr(
            "node", "size", "posexplode(segments) as (fragment, segment)"
        )
        right_sets = eligible.selectExpr(
            "node as other_node", "size as other_size", "segments"
        )
        right_segments = salted_join(
            materialize(pairs), right_sets, "other_node", "node"
        ).selectExpr(
            "node",
            "other_node",
            "other_size",
            "posexplode(segments) as (fragment, other_segment)",
        )
        return (
            right_segments.join(left_segments, ["node", "fragment"])
            .withColumn(
                "partial_overlap", F.size(F.array_intersect("segment", "other_segment"))
            )
            .groupBy("node", "other_node", "size", "other_size")
            .agg(F.sum("partial_overlap").alias("overlap"))
            .selectExpr(
                "node",
                "other_node",
                "overlap",
                "size + other_size - overlap as union_size",
            )
            .where(f"100 * overlap >= {self._percent} * union_size")
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row with the smallest id from each connected component of similar documents."""
    return apply_row_decisions(
        docs, SimilarityJoin(docs, width, percent).components().where("is_first")
    )


def _partition_shingle_sets(
    block: pa.RecordBatch, count: CountLookup, width: int, percent: int, fragments: int
) -> pa.Table:
    """Compute each set's size and, if it can match another, its prefix and segments, excluding singleton shingles."""
    sets = shingle_sets(block["text"], width)
    counts = count(sets.values)
    n_shared = sets.sums(counts > 1)
    min_overlap = np.maximum(-(-percent * sets.lengths // 100), 1)
    prefix_lengths = np.maximum(n_shared - min_overlap + 1, 0)
    can_match = prefix_lengths > 0

    keep_mask = (counts > 1) & can_match[sets.rows]
    shared = sets.where(keep_mask)
    shingles = shared.values.view(np.int64)
    rarest_first = shingles[np.lexsort((counts[keep_mask], shared.rows))]
    prefixes = rarest_first[concat_ranges(shared.offsets[:-1], prefix_lengths)]

    fragment = ((shared.values >> 32) * np.uint64(fragments) >> 32).view(np.int64)
    lengths = np.bincount(
        shared.rows * fragments + fragment, minlength=len(block) * fragments
    )
    segments = to_list_array(shingles, lengths[np.repeat(can_match, fragments)])
    return pa.table(
        {
            "text_key": block["key"],
            "size": sets.lengths,
            "n_shared": n_shared,
            "prefix": to_list_array(prefixes, prefix_lengths),
            "segments": to_list_array(segments, can_match * fragments),
        }
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _pairs_with_leaders(postings: DataFrame) -> DataFrame:
    """Pair each set with its shingles' leaders. A leader has the fewest rarer shingles, so it is the likely original."""
    leader = F.min(F.struct("n_rarer", "n_private", "node", "size", "reach")).alias(
        "other"
    )
    with_leader = salted_join(
        postings, postings.groupBy("shingle").agg(leader), "shingle", "node"
    )
    return (
        with_leader.where(f"node != other.node and {_LENGTH_FILTER_SQL}")
        .selectExpr("node", "other.node as other_node")
        .distinct()
    )


def _pairs_across_components(postings: DataFrame) -> DataFrame:
    """Return all candidate pairs with different roots, without generating pairs within a shingle's largest component."""
    postings = materialize(postings.select("shingle", "node", "root", "size", "reach"))
    component_stats = postings.groupBy("shingle", "root").agg(
        F.expr("count(*) as n"), F.expr("min(size) as size")
    )
    agg_exprs = (
        "max(struct(n, root)).root as main_root",
        "min(size) as least_size",
        f"ceil((sum(n) - max(n)) / {TILE_SIDE}) as tile_rows",
        f"ceil(sum(n) / {TILE_SIDE}) as tile_columns",
    )
    multi_component_shingles = (
        component_stats.groupBy("shingle")
        .agg(*map(F.expr, agg_exprs))
        .where("tile_rows > 0")
    )
    candidates = salted_join(
        postings, multi_component_shingles, "shingle", "node"
    ).where("reach >= least_size")
    left_tiles = candidates.where("root != main_root").selectExpr(
        *postings.columns,
        "pmod(hash(node), tile_rows) as tile_row",
        "explode(sequence(0, tile_columns - 1)) as tile_column",
    )
    right_tiles = candidates.selectExpr(
        "shingle",
        "struct(node, root, size, reach) as other",
        "explode(sequence(0, tile_rows - 1)) as tile_row",
        "pmod(hash(node), tile_columns) as tile_column",
    )
    return (
        left_tiles.join(right_tiles, ["shingle", "tile_row", "tile_column"])
        .where(f"root != other.root and {_LENGTH_FILTER_SQL}")
        .selectExpr(
            "least(node, other.node) as node",
            "greatest(node, other.node) as other_node",
        )
        .distinct()
    )
