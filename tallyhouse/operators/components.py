"""Connected components by randomised contraction.

Each step merges every node into the node with the lowest hash among itself and its neighbours. This
shrinks any graph by a constant factor, so even a long chain needs only a logarithmic number of
steps (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize

# Two steps with the same hash seed collapse any star graph, the usual shape of a duplicate group.
_STEPS_PER_HASH = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` ID to every node in the undirected edge list (a, b).

    The ID is an arbitrary node of the component. Nodes that have only self-loops are excluded.
    """
    edges = materialize(_canonicalize_edges(edges))
    steps = []
    while not steps or not edges.isEmpty():
        merges = materialize(
            _find_merge_targets(edges, seed=len(steps) // _STEPS_PER_HASH)
        )
        steps.append(merges)
        relabelled = lookup(edges, merges.toDF("a", "new_a"), ["a"])
        relabelled = lookup(
            relabelled, merges.toDF("b", "new_b"), ["b"], keys_from=edges
        )
        edges = materialize(
            _canonicalize_edges(relabelled.selectExpr("new_a AS a", "new_b AS b"))
        )

    components = steps.pop().toDF("node", "component")
    for merges in reversed(steps):
        joined = lookup(
            merges, components.toDF("merged_into", "component"), ["merged_into"]
        )
        components = materialize(
            joined.selectExpr("node", "coalesce(component, merged_into) AS component")
        )
    return components


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_node = f"least(struct(xxhash64({seed}, a), a AS id), struct(xxhash64({seed}, b), b AS id))"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", f"{min_node} AS lower_end")
        .groupBy("node")
        .agg(expr("min(lower_end).id AS merged_into"))
    )
