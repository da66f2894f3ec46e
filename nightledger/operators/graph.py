"""Connected components, shortest paths and personalised PageRank for large graphs.

Edges are represented as *memberships*, rows of (member, token), where all members that share a token
are neighbours. A token with n members therefore takes n rows instead of n^2 pairs.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame

from nightledger.operators import graph_tasks
from nightledger.operators.frames import aggregate, union_all
from nightledger.operators.skew import skew_aware_join, rows_per_task, filter_by_keys
from nightledger.storage.scratch import checkpointed, materialize_to_parquet

# Membership rows are narrow, so a block may hold this multiple of the per-key skew threshold.
_BLOCK_FACTOR = 64


def find_shared_memberships(memberships: DataFrame) -> DataFrame:
    """Return the distinct memberships of multi-member tokens, with each token's smallest member as ``anchor``."""
    tokens = aggregate(
        memberships, ["token"], "min(member) AS anchor", "max(member) AS last"
    )
    return checkpointed(
        skew_aware_join(
            memberships, tokens.where("anchor != last").drop("last"), "token"
        ).distinct()
    )


def connected_components(shared_memberships: DataFrame) -> DataFrame:
    """Return one (member, component, route) row per endpoint of the (member, anchor) edges.

    Node IDs must be strings or bigints. Each iteration assigns random priorities and contracts every
    node into the lowest-priority node it reaches, considering at least all of its own edges. The graph
    shrinks by at least a constant factor, so the iteration count is logarithmic in component size
    regardless of diameter. ``route`` identifies the member's clusters from the last iteration to the
    first; sorting by it keeps neighbours together.
    """
    edges = shared_memberships.where("member != anchor").selectExpr(
        "member AS a", "anchor AS b"
    )
    leader_mappings = []
    node_type = dict(edges.dtypes)["a"]
    candidate_schema = (
        f"node {node_type}, priority bigint, leader {node_type}, place bigint"
    )
    for seed in itertools.count():
        ranked_edges = edges.selectExpr(
            f"xxhash64({seed}, a) AS a_priority",
            "a",
            f"xxhash64({seed}, b) AS b_priority",
            "b",
        )
        candidates = ranked_edges.mapInArrow(
            graph_tasks.local_leaders, candidate_schema
        )
        best_candidates = aggregate(
            candidates, ["node"], "min(struct(priority, leader, place)) AS best"
        )
        leader_mapping = best_candidates.selectExpr(
            "node", "best.leader", "array(best.place, xxhash64(node)) AS route"
        )
        leader_mappings.append(checkpointed(leader_mapping))
        # Write to Parquet because a checkpoint retains Spark's size estimate, which each iteration would cube.
        edges = materialize_to_parquet(_contract_edges(edges, leader_mappings[-1]))
        if edges.isEmpty():
            break
    labels = leader_mappings.pop()
    for previous_mapping in reversed(leader_mappings):
        parent_labels = labels.selectExpr(
            "node AS leader", "leader AS final", "route AS above"
        )
        labels = skew_aware_join(
            previous_mapping, parent_labels, "leader", "left"
        ).selectExpr(
            "node",
            "coalesce(final, leader) AS leader",
            "coalesce(concat(above, route), route) AS route",
        )
    return labels.selectExpr("node AS member", "leader AS component", "route")


def _contract_edges(edges: DataFrame, leader_mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skew_aware_join(
            edges,
            leader_mapping.selectExpr(
                f"node AS {endpoint}", f"leader AS {endpoint}_leader"
            ),
            endpoint,
        )
    cross_cluster_edges = edges.where("a_leader != b_leader")
    return cross_cluster_edges.selectExpr(
        "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
    ).distinct()


def find_nearest_seeds(shared_memberships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return (member, hops, seed) for each ``member`` in ``seeds`` and every member reachable from one.

    Ties are broken by the smallest seed. A component within the skew threshold is searched in a single
    task, regardless of its diameter. Larger components are partitioned into blocks of neighbouring
    nodes and need one iteration per block that a path crosses.
    """
    seed_members = seeds.select("member").distinct()
    members = connected_components(shared_memberships).join(
        seed_members.selectExpr("member", "true AS is_seed"), "member", "left"
    )
    labeled_df = checkpointed(
        skew_aware_join(shared_memberships.drop("anchor"), members, "member")
    )
    components = aggregate(
        labeled_df, ["component"], "count(*) AS size", "bool_or(is_seed) AS seeded"
    ).where("seeded")
    size_flags = components.selectExpr(
        "component", f"size <= {rows_per_task(shared_memberships)} AS fits"
    )
    reachable_df = checkpointed(skew_aware_join(labeled_df, size_flags, "component"))
    small_components = reachable_df.where("fits").groupBy("component")
    local_distances = small_components.applyInArrow(
        graph_tasks.search_component, "member string, hops int, seed string"
    )
    return union_all(
        [
            seed_members.selectExpr("member", "0 AS hops", "member AS seed"),
            local_distances.where("hops > 0"),
            _search_by_blocks(reachable_df.where("NOT fits")),
        ]
    )


def _search_by_blocks(memberships: DataFrame) -> DataFrame:
    """Find the nearest seeds block by block, for components too large for a single task.

    Members and tokens are both nodes, so one hop is two steps. Each iteration fully searches the blocks
    in which a node's distance improved, then merges the results into one distance table.
    """
    seed_nodes = memberships.where("is_seed").selectExpr(
        "concat('m', member) AS node", "0 AS steps", "member AS seed"
    )
    distances = seed_nodes.distinct().selectExpr("*", "true AS is_new")
    if num_edges := memberships.count():
        num_blocks = (
            num_edges
            // min(
                _BLOCK_FACTOR * rows_per_task(memberships), graph_tasks.EDGES_PER_CHUNK
            )
            + 1
        )
        partitioned_df = memberships.repartitionByRange(
            num_blocks, "component", "route", "token"
        )
        endpoint_exprs = ("concat('m', member) AS a", "concat('t', token) AS b")
        edges = materialize_to_parquet(
            partitioned_df.selectExpr(
                "spark_partition_id() AS block", *endpoint_exprs
            ).hint("rebalance")
        )
        nodes = materialize_to_parquet(
            edges.selectExpr("block", "explode(array(a, b)) AS node").distinct()
        )
        while not (frontier := distances.where("is_new")).isEmpty():
            block_frontier = checkpointed(skew_aware_join(nodes, frontier, "node"))
            active_blocks = (
                filter_by_keys(edges, block_frontier, "block")
                .groupBy("block")
                .cogroup(block_frontier.groupBy("block"))
            )
            block_distances = active_blocks.applyInArrow(
                graph_tasks.search_block, "node string, steps int, seed string"
            )
            candidates = union_all(
                [
                    distances.drop("is_new"),
                    block_distances.selectExpr("*", "true AS is_new"),
                ]
            )
            min_distances = aggregate(
                candidates, ["node"], "min(struct(steps, seed, is_new)) AS best"
            )
            distances = materialize_to_parquet(min_distances.select("node", "best.*"))
    members = distances.where("startswith(node, 'm') AND steps > 0")
    return members.selectExpr(
        "substr(node, 2) AS member", "int(steps div 2) AS hops", "seed"
    )


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Run personalised PageRank on a bipartite graph for exactly ``num_iterations`` iterations (at least one).

    ``edges`` has two columns of node IDs, one per side; duplicate edges count once. ``seeds`` lists nodes
    on the first side, which split an initial score of 1 equally. Returns (side, node, score) for all nodes.

    Each side's scores depend only on the other side's scores from the previous iteration. Each pass over
    the edges therefore runs in one direction and carries two consecutive iterations, halving the work. The
    passes form a single query plan, so the edges are shuffled once per side rather than once per iteration.
    """
    sides = edges.columns
    edges = materialize_to_parquet(edges.distinct())
    seed_nodes = materialize_to_parquet(
        seeds.toDF(sides[0]).distinct().selectExpr("*", "true AS is_seed")
    )
    first_side = checkpointed(
        aggregate(edges, sides[:1], "count(*) AS degree").join(
            seed_nodes, sides[0], "left"
        )
    )
    seed_weight = f"if(is_seed, 1D / {max(first_side.where('is_seed').count(), 1)}, 0D)"

    def propagate_scores(scores: DataFrame, src: str, dst: str) -> DataFrame:
        contributions = scores.selectExpr(
            src, "score / degree AS share", "next_score / degree AS next_share"
        )
        agg_exprs = (
            "count(*) AS degree",
            "sum(share) AS score",
            "sum(next_share) AS next_score",
        )
        nodes = aggregate(skew_aware_join(edges, contributions, src), [dst], *agg_exprs)
        nodes = (
            nodes.join(seed_nodes, dst, "left")
            if dst == sides[0]
            else nodes.selectExpr("*", "false AS is_seed")
        )
        damped_exprs = (
            f"{1 - damping}D * {seed_weight} + {damping}D * {name} AS {name}"
            for name in ("score", "next_score")
        )
        return nodes.selectExpr(dst, "degree", *damped_exprs)

    scores = first_side.selectExpr(
        "*", f"{seed_weight} AS score", f"{1 - damping}D * {seed_weight} AS next_score"
    )
    src, dst = sides
    for _ in range(num_iterations - 1):
        scores, src, dst = propagate_scores(scores, src, dst), dst, src
    scores = checkpointed(scores)
    return union_all(
        [
            scores.selectExpr(
                f"'{src}' AS side", f"{src} AS node", "next_score AS score"
            ),
            propagate_scores(scores, src, dst).selectExpr(
                f"'{dst}' AS side", f"{dst} AS node", "score"
            ),
        ]
    )
