"""Graph algorithms built from joins and aggregations on an edge table, without collecting adjacency lists."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from forgepulse.operators.joins import lookup_join
from forgepulse.sources.scratch import ScratchFolder, materialize

# Steps in the same query plan reuse the edge shuffles; lineage is truncated after this many steps.
_STEPS_PER_PLAN = 4


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return each ``node`` of an undirected graph with its ``component`` (minimum node id) and component ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is assigned to the node
    with the lowest hash among itself and its neighbours, and the resulting graph is contracted again.
    The graph shrinks geometrically, so even a long chain takes only a logarithmic number of steps.
    Groups keep their hashes, so a large group tends to have a low one and merges its neighbours in one step.
    """
    directions = [
        struct(col(a).alias("node"), col(b).alias("other"))
        for a, b in ((source, target), (target, source))
    ]
    with ScratchFolder(edges.sparkSession) as scratch:
        remaining_edges = scratch.table(
            edges.select(inline(array(*directions))).distinct()
        )
        contractions: list[DataFrame] = []
        while not contractions or not remaining_edges.isEmpty():
            groups = scratch.table(_assign_to_min_neighbour(remaining_edges))
            contractions.append(groups)
            contracted = _relabel(
                _relabel(remaining_edges, "node", groups), "other", groups
            )
            remaining_edges = scratch.table(
                contracted.filter(col("node") != col("other")).distinct()
            )
        membership = contractions.pop()
        for contraction in reversed(contractions):
            membership = _relabel(contraction, "group", membership)
        membership = materialize(membership)
    components = membership.groupBy("group").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(membership, components, "group").drop("group")


def _assign_to_min_neighbour(edges: DataFrame) -> DataFrame:
    node_hash = xxhash64("node")
    neighbour_hash = xxhash64("other")
    min_hash_node = when(neighbour_hash < node_hash, col("other")).otherwise(
        col("node")
    )
    return edges.groupBy("node").agg(
        min_by(min_hash_node, least(node_hash, neighbour_hash)).alias("group")
    )


def _relabel(df: DataFrame, column: str, groups: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their group ids, leaving unmapped nodes unchanged."""
    mapping = groups.select(col("node").alias(column), col("group").alias("_group"))
    return (
        lookup_join(df, mapping, column, "left")
        .withColumn(column, coalesce("_group", column))
        .drop("_group")
    )


def bipartite_pagerank(
    edges: DataFrame, left: str, right: str, iterations: int, damping: float
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of each right-side node, given distinct, undirected edges.

    Each side's scores depend only on the other side's scores from the previous iteration, so each
    iteration computes only the side that the final result depends on. This halves the work.
    """
    degree = count("*").alias("degree")
    with ScratchFolder(edges.sparkSession) as scratch:
        edges = scratch.table(edges.select(left, right))
        node_count = max(
            sum(edges.agg(count_distinct(left), count_distinct(right)).first()), 1
        )

        def propagate_scores(scores: DataFrame, source: str, target: str) -> DataFrame:
            contributions = scores.select(
                source, (col("score") / col("degree")).alias("share")
            )
            score = (1 - damping) / node_count + damping * F.sum("share")
            return (
                lookup_join(edges, contributions, source)
                .groupBy(target)
                .agg(degree, score.alias("score"))
            )

        start_side, other_side = (right, left) if iterations % 2 == 0 else (left, right)
        initial_scores = edges.groupBy(start_side).agg(
            degree, lit(1 / node_count).alias("score")
        )
        return _run_alternating_steps(
            propagate_scores,
            initial_scores,
            start_side,
            other_side,
            iterations,
            scratch,
        )


def bipartite_communities(
    edges: DataFrame, left: str, right: str, iterations: int
) -> DataFrame:
    """Run label propagation over edges with a ``weight`` and return the ``label`` of each right-side node.

    Right-side nodes are initialised with their own id. In each iteration the left side and then the right
    side adopt the label with the highest total weight among their neighbours. Ties go to the largest label.
    """
    with ScratchFolder(edges.sparkSession) as scratch:
        edges = scratch.table(edges.select(left, right, "weight"))

        def propagate_labels(labels: DataFrame, source: str, target: str) -> DataFrame:
            label_weights = (
                lookup_join(edges, labels, source)
                .groupBy(target, "label")
                .agg(F.sum("weight").alias("weight"))
            )
            return label_weights.groupBy(target).agg(
                F.max(struct("weight", "label"))["label"].alias("label")
            )

        initial_labels = edges.select(right).distinct().withColumn("label", col(right))
        return _run_alternating_steps(
            propagate_labels, initial_labels, right, left, 2 * iterations, scratch
        )


def _run_alternating_steps(
    step_fn: Callable[[DataFrame, str, str], DataFrame],
    state: DataFrame,
    source: str,
    target: str,
    num_steps: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Apply ``step_fn`` to the state repeatedly, swapping the source and target sides after each step."""
    for step in range(num_steps):
        if step and step % _STEPS_PER_PLAN == 0:
            state = scratch.table(state)
        state = step_fn(state, source, target)
        source, target = target, source
    return materialize(state)
