"""Iterative graph algorithms implemented with joins and aggregations."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.frames import union_by_name
from peerlake.operators.joins import find_skewed_keys, lookup, salted_lookup
from peerlake.sources.scratch import materialize

# Number of PageRank iterations materialized together, which share one shuffle of the edges.
STEPS_PER_JOB = 4


def first_of_each_link(links: DataFrame) -> DataFrame:
    """Pair each edge endpoint (`label`) with the lower-ranked endpoint (`first`) and its `rank`."""
    return links.selectExpr(
        "explode(array(a, b)) AS label",
        "if(rank_a < rank_b, a, b) AS first",
        "least(rank_a, rank_b) AS rank",
    )


def connected_components(
    nodes: DataFrame,
    links: DataFrame,
    get_candidates: Callable[[DataFrame], DataFrame] = first_of_each_link,
) -> DataFrame:
    """Add `component`, the id of a representative node of each node's connected component.

    `nodes` has a bigint `node` column, and `links` is an edge list with endpoints `a` and `b`.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration ranks the nodes by hash and merges every node into the
    lowest-ranked connected node from `get_candidates`, which considers its neighbors by default,
    until no edges remain. The graph shrinks by a constant factor regardless of topology, so long
    paths take logarithmically many iterations. Each ranking is used for two iterations, which fully
    contracts a star of any size.
    """
    merge_history = []
    links = materialize(links.where("a != b").select("a", "b"))
    while not links.isEmpty():
        ranks = {
            f"rank_{end}": F.xxhash64(F.lit(len(merge_history) // 2), end)
            for end in "ab"
        }
        candidates = get_candidates(links.withColumns(ranks)).groupBy("label")
        merges = materialize(candidates.agg(F.min_by("first", "rank").alias("merged")))
        merge_history.append(merges)
        skewed_keys = find_skewed_keys(
            links.select(F.explode(F.array("a", "b"))), "col"
        )
        links = materialize(
            _relabel(
                _relabel(links, merges, "a", skewed_keys), merges, "b", skewed_keys
            )
            .where("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
    labeled_nodes = nodes.withColumn("component", F.col("node"))
    if not merge_history:
        return labeled_nodes
    final_labels = merge_history.pop()
    for merges in reversed(merge_history):
        final_labels = materialize(_relabel(merges, final_labels, "merged"))
    return _relabel(labeled_nodes, final_labels, "component")


def _relabel(
    df: DataFrame, merges: DataFrame, column: str, skewed_keys: dict | None = None
) -> DataFrame:
    label_mapping = merges.select(
        F.col("label").alias(column), F.col("merged").alias("_moved")
    )
    joined = salted_lookup(df, label_mapping, column, "left", skewed_keys)
    return joined.withColumn(column, F.coalesce("_moved", column)).drop("_moved")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank `score` of each `node` after `iterations` steps from uniform scores.

    `edges` holds distinct (`source`, `target`) node pairs. Score that is not propagated along an
    edge, due to damping or dangling nodes, is redistributed uniformly, so the scores sum to 1.

    A final score is the sum of each iteration's uniform teleport mass, propagated along the edges
    for the remaining iterations. A unit mass per node can therefore be propagated without waiting
    for intermediate totals, and the steps are weighted by their teleport masses at the end.
    """
    source_weights = edges.groupBy("source").agg(
        (damping / F.count("*")).alias("share")
    )
    weighted_edges = materialize(
        lookup(edges, source_weights, "source").withColumnRenamed("source", "node")
    )
    node_mass = nodes.selectExpr("node", "1D AS amount", "0 AS step")
    materialized, pending = [node_mass], []
    for step in range(1, iterations + 1):
        by_target = lookup(weighted_edges, node_mass, "node").groupBy(
            F.col("target").alias("node")
        )
        node_mass = by_target.agg(
            F.expr("sum(amount * share) AS amount"), F.lit(step).alias("step")
        )
        pending.append(node_mass)
        if len(pending) == STEPS_PER_JOB or step == iterations:
            materialized.append(materialize(union_by_name(pending)))
            node_mass = materialized[-1].where(F.col("step") == step)
            pending = []

    all_steps = union_by_name(materialized)
    step_totals = dict(all_steps.groupBy("step").sum("amount").collect())
    teleport_masses = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            mass * step_totals.get(step, 0)
            for step, mass in enumerate(teleport_masses, 1)
        )
        teleport_masses.insert(0, (1 - propagated_mass) / step_totals.get(0, 1))
    contribution = F.col("amount") * F.get(F.lit(teleport_masses), "step")
    return all_steps.groupBy("node").agg(F.sum(contribution).alias("score"))
