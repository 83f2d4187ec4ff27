"""Connected components by randomised contraction.

Each iteration maps every node to the node with the lowest hash among itself and its neighbours,
then rewrites the edges between the merged nodes. An iteration is expected to remove a constant
fraction of the nodes, so even long chains need only a logarithmic number of iterations. No
neighbourhood is ever collected into one row or task. See Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from closequarters.operators.skew import lookup_join
from closequarters.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected edges ``src``, ``dst``, which may be of any sortable type.

    Returns ``node`` and ``component``, an arbitrary but deterministic representative node. Nodes
    without an edge to another node are omitted.
    """
    remaining = stage(_deduplicate_edges(edges), "edges")
    merges = []
    while not remaining.isEmpty():
        merge = stage(_label_by_min_neighbour(remaining, salt=len(merges)), "merges")
        merges.append(merge)
        contracted = _relabel(_relabel(remaining, "src", merge), "dst", merge)
        remaining = stage(_deduplicate_edges(contracted), "edges")
    labels = merges.pop() if merges else remaining.toDF("node", "component")
    for merge in reversed(merges):
        labels = stage(_relabel(merge, "component", labels), "labels")
    return labels


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` label for ``node_col``; an isolated node is its own component."""
    labels = connected_components(edges)
    return _relabel(df.withColumn("component", col(node_col)), "component", labels)


def with_grid_component(
    df: DataFrame, axes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``patch`` label for grid cells connected by edges or corners in each ``by`` group."""

    def shift_cell(offset: Sequence[int]) -> Column:
        return struct(
            *by, *[(col(axis) + n).alias(axis) for axis, n in zip(axes, offset)]
        )

    # Edges are undirected, so only half of the neighbour offsets are needed.
    origin = (0,) * len(axes)
    offsets = [
        delta
        for delta in itertools.product((-1, 0, 1), repeat=len(axes))
        if delta > origin
    ]
    cells = df.select(*by, *axes).distinct()
    neighbour = explode(array(*map(shift_cell, offsets)))
    candidates = cells.select(shift_cell(origin).alias("src"), neighbour.alias("dst"))
    edges = candidates.join(
        cells.select(shift_cell(origin).alias("dst")), "dst", "left_semi"
    )
    labelled = with_component(df.withColumn("cell", shift_cell(origin)), "cell", edges)
    return labelled.drop("cell").withColumnRenamed("component", "patch")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return ordered.filter("src != dst").distinct()


def _label_by_min_neighbour(edges: DataFrame, salt: int) -> DataFrame:
    min_node = least(
        *[
            struct(xxhash64(lit(salt), end), col(end).alias("id"))
            for end in ("src", "dst")
        ]
    )
    nodes = edges.select(
        explode(array("src", "dst")).alias("node"), min_node.alias("lesser")
    )
    return nodes.groupBy("node").agg(F.min("lesser")["id"].alias("component"))


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup_join(df, labels.toDF(node_col, "label"), [node_col])
    return labelled.withColumn(node_col, coalesce("label", node_col)).select(
        *df.columns
    )
