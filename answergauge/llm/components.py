"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.llm.arrays import Batches, rebatch_by_key
from answergauge.llm.tables import salted_join, materialize

_EDGE_SCHEMA = "node long, root long"


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` (smallest node) of its component, given edges as two long columns.

    Roots have no row of their own. Each task contracts its local edges into stars, before and after
    repartitioning by node. Pointer jumping then moves every edge to its root's root, and this repeats until
    only disjoint stars remain. A hub is never a grouping key, since its edges are keyed by their other endpoints.
    """
    edges = edge_list.toDF("node", "root")
    while True:
        by_node = (
            edges.mapInArrow(_contract_to_stars, _EDGE_SCHEMA)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        edges = materialize(
            by_node.mapInArrow(
                lambda batches: _contract_to_stars(rebatch_by_key(batches, "node")),
                _EDGE_SCHEMA,
            )
        )
        if _is_star_forest(edges):
            return edges
        grandparents = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
        edges = salted_join(edges, grandparents, "root", "node", "left").selectExpr(
            "node", "coalesce(above, root) as root"
        )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) as (end, is_leaf)")
    violations = (
        endpoints.groupBy("end")
        .agg(F.expr("any(is_leaf) and count(*) > 1 as is_tangled"))
        .where("is_tangled")
    )
    return violations.count() == 0


def _contract_to_stars(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, endpoints = np.unique(
            [batch["node"].to_numpy(), batch["root"].to_numpy()], return_inverse=True
        )
        parent = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            endpoints = parent[endpoints]
        roots = nodes[parent]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
