"""Graph measures by joins and aggregations, which never gather a graph or a node's neighbours in one place.

A table may hold many separate graphs, told apart by the column `graph`. The iterations store their state in the
shared folder, so their plans stay short and a lost executor costs one step at most.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from routebeat.functions import named
from routebeat.operators.joins import lookup_join, shuffled_join
from routebeat.operators.unions import union_all
from routebeat.workspace import materialize

NODE_KEY = ["graph", "node"]
LINK_KEY = ["graph", "link"]
STEPS_PER_MATERIALIZATION = 5
# Ids compress so well that the size of their files doesn't tell whether they are few enough for a broadcast.
MAX_BROADCAST_ROWS = 100_000


def connected_components(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Each node that has an edge to another, with `component`: the smallest node that it is connected to.

    `edges` has the columns node and other, and those `within` that tell graphs apart; none may be null. Large-star
    and small-star steps alternate until every component is a star around its smallest node, which takes about as
    many steps as the logarithm of a chain's length (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014).
    """
    key = [*within, "node"]
    while True:
        ends = edges.filter("node != other").selectExpr(
            *within, "greatest(node, other)", "least(node, other)"
        )
        downward = materialize(ends.toDF(*key, "other").distinct())
        both_ways = downward.selectExpr(
            *within, "stack(2, node, other, other, node) AS (node, other)"
        )
        shape = named(
            smallest="least(node, min(other))",
            is_inner="count(*) > 1 AND min(other) < node",
        )
        nodes = materialize(both_ways.groupBy(*key).agg(*shape))
        if nodes.filter("is_inner").isEmpty():
            return nodes.selectExpr(*key, "smallest AS component")
        upward = downward.toDF(*within, "other", "node")
        large_star = lookup_join(upward, nodes, key).selectExpr(
            *within, "other AS node", "smallest AS other"
        )
        small_star = lookup_join(
            large_star, large_star.groupBy(*key).agg(*named(smallest="min(other)")), key
        )
        edges = small_star.selectExpr(
            *within, "if(other = smallest, node, other) AS node", "smallest AS other"
        )


def link_components(members: DataFrame) -> DataFrame:
    """Each node with its `component`, from rows of graph, link and node; a link connects all its nodes."""
    anchors = members.groupBy(*LINK_KEY).agg(*named(other="min(node)"))
    edges = materialize(
        lookup_join(members, anchors, LINK_KEY, spread_by="node")
        .select(*NODE_KEY, "other")
        .distinct()
    )
    labelled = (
        edges.select(*NODE_KEY)
        .distinct()
        .join(connected_components(edges, ["graph"]), NODE_KEY, "left")
    )
    return labelled.selectExpr(*NODE_KEY, "coalesce(component, node) AS component")


def link_distances(
    origins: DataFrame, holdings: DataFrame, links: DataFrame
) -> DataFrame:
    """Each node that one of the `origins` can reach, with `distance`: the least number of links on the way.

    A link connects all nodes of all its parts. `holdings` has graph, part and node, and `links` graph, link and
    part; both should be stored. The search is breadth-first. Links go both ways, so of the nodes found before,
    only those of the last two levels can come up again.
    """

    def across(
        table: DataFrame, reached: DataFrame, n_reached: int, target: str
    ) -> DataFrame:
        join = lookup_join if n_reached <= MAX_BROADCAST_ROWS else shuffled_join
        return (
            join(table, reached, reached.columns, "left_semi")
            .select("graph", target)
            .distinct()
        )

    n_links = links.count()
    levels = [materialize(origins.select(*NODE_KEY).distinct())]
    while n_nodes := levels[-1].count():
        boarded = across(
            links, across(holdings, levels[-1], n_nodes, "part"), n_links, "link"
        )
        parts = across(links, boarded, n_links, "part")
        n_parts = n_links
        if n_parts > MAX_BROADCAST_ROWS:
            # Most levels reach few of the parts, and counting them spares a shuffle of the holdings.
            parts = materialize(parts)
            n_parts = parts.count()
        known = union_all(levels[-2:]).hint("merge")
        levels.append(
            materialize(
                across(holdings, parts, n_parts, "node").join(
                    known, NODE_KEY, "left_anti"
                )
            )
        )
    return union_all(
        level.selectExpr(*NODE_KEY, f"{distance} AS distance")
        for distance, level in enumerate(levels)
    )


def _propagate_flows(nodes: DataFrame, moves: DataFrame, n_steps: int) -> DataFrame:
    """For each node, the `flows` that are there from step `first_step` on, if all start with 1 and pass it on.

    A move passes the `share` of the flow at `node_no` on to `target_no`. A step shuffles nothing but these amounts:
    their sums arrive where the next step's moves lie, and where the node's earlier flows are.
    """
    stored = nodes.selectExpr(
        "graph", "node_no", "0 AS first_step", "array(1D) AS flows"
    )
    found = [stored]
    for steps in itertools.batched(range(1, n_steps + 1), STEPS_PER_MATERIALIZATION):
        state = stored.selectExpr(
            "node_no", f"element_at(flows, -1) AS flow_{steps[0] - 1}"
        )
        walked = nodes.select("graph", "node_no")
        for step in steps:
            sent = moves.join(state.hint("merge"), "node_no").groupBy(
                *named(node_no="target_no")
            )
            state = sent.agg(
                *named(**{f"flow_{step}": f"sum(share * flow_{step - 1})"})
            )
            walked = walked.join(state.hint("merge"), "node_no", "left")
        flows = ", ".join(f"coalesce(flow_{step}, 0D)" for step in steps)
        columns = named(first_step=str(steps[0]), flows=f"array({flows})")
        stored = materialize(walked.select("graph", "node_no", *columns))
        found.append(stored)
    return union_all(found)


def page_rank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Each node's `out_weight` and weighted PageRank `score`; a node without edges sends to all nodes evenly.

    `edges` has the columns graph, node, target and weight, and no edge from a node to itself. Every node must occur
    in `node`, if need be in a row whose target is null.

    An iteration passes the scores along the edges, and then gives every node the same amount, namely what the
    graph's scores lack to 1. The final score is thus the sum of these even amounts, each passed along as often as
    iterations followed. So the edges are walked first, at one join per step and with no total per graph in
    between, and the even amounts are worked out at the end from each step's total flow.
    """
    edges = materialize(edges)
    weights = edges.groupBy(*NODE_KEY).agg(
        *named(out_weight="sum(if(target IS NULL, 0, weight))")
    )
    # Numbers stand in for the nodes' names, which would be most of every step's shuffle.
    nodes = materialize(
        weights.selectExpr("*", "monotonically_increasing_id() AS node_no")
    )
    shares = shuffled_join(
        edges.filter("target IS NOT NULL"), nodes, NODE_KEY
    ).selectExpr(
        "graph", "target", "node_no", f"{damping}D * weight / out_weight AS share"
    )
    targets = nodes.selectExpr("graph", "node AS target", "node_no AS target_no")
    moves = materialize(
        shuffled_join(shares, targets, ["graph", "target"]).select(
            "node_no", "target_no", "share"
        )
    )
    # Stating that nothing is null gives all steps the same scan of the moves, and so one shuffle to share.
    walks = _propagate_flows(
        nodes, moves.filter("node_no IS NOT NULL AND target_no IS NOT NULL"), iterations
    )
    # The even amounts, latest first, so that each stands at the number of steps that it has walked.
    evenly = f"""aggregate(sequence(0, {iterations}), cast(array() AS array<double>), (amounts, _) -> array_prepend(
        amounts,
        aggregate(transform(amounts, (amount, at) -> amount * totals[at + 1]), 1D, (rest, held) -> rest - held)
            / totals[0]))"""
    graphs = (
        walks.selectExpr("graph", "first_step", "posexplode(flows) AS (at, flow)")
        .groupBy("graph", *named(step="first_step + at"))
        .agg(*named(total="sum(flow)"))
        .groupBy("graph")
        .agg(*named(totals="sort_array(collect_list(struct(step, total))).total"))
        .select("graph", *named(evenly=evenly))
    )
    score = "aggregate(transform(flows, (flow, at) -> flow * evenly[first_step + at]), 0D, (sum, part) -> sum + part)"
    weighted = shuffled_join(walks, graphs, ["graph"], spread_by="node_no").selectExpr(
        "node_no", f"{score} AS score"
    )
    scores = weighted.groupBy("node_no").agg(*named(score="sum(score)"))
    return nodes.join(scores.hint("merge"), "node_no").drop("node_no")
