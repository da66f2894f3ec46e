"""Executor-side Arrow functions for the graph operators. Each processes a bounded number of edges at a time."""

from __future__ import annotations

import heapq
import itertools
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator

import pyarrow as pa

EDGES_PER_CHUNK = 200_000


def local_leaders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-priority node reachable within each chunk of (a_priority, a, b_priority, b) edges.

    ``place`` is the node's depth-first traversal index, so nodes with adjacent values are usually close in the graph.
    """
    edges = (edge for batch in batches for edge in zip(*batch.to_pydict().values()))
    for chunk in itertools.batched(edges, EDGES_PER_CHUNK):
        neighbours = _build_adjacency_list((edge[:2], edge[2:]) for edge in chunk)
        leader_by_node = {}
        for leader in sorted(neighbours):
            stack = [leader]
            while stack:
                if (node := stack.pop()) not in leader_by_node:
                    leader_by_node[node] = leader
                    stack += neighbours[node]
        (_, nodes), (priorities, leaders) = zip(*leader_by_node), zip(
            *leader_by_node.values()
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "priority": priorities,
                "leader": leaders,
                "place": range(len(nodes)),
            }
        )


def search_block(edges: pa.Table, reached: pa.Table) -> pa.Table:
    """Run multi-source Dijkstra over the (a, b) ``edges``, starting from the distances in ``reached``.

    Returns (node, steps, seed) for each reachable node. Ties are broken by the smallest seed.
    """
    neighbours = _build_adjacency_list(
        zip(edges["a"].to_pylist(), edges["b"].to_pylist())
    )
    visited = {}
    heap = sorted(zip(*reached.select(["steps", "seed", "node"]).to_pydict().values()))
    while heap:
        steps, seed, node = heapq.heappop(heap)
        if node not in visited:
            visited[node] = {"node": node, "steps": steps, "seed": seed}
            for neighbour in neighbours[node]:
                heapq.heappush(heap, (steps + 1, seed, neighbour))
    schema = pa.schema({"node": pa.string(), "steps": pa.int32(), "seed": pa.string()})
    return pa.Table.from_pylist(list(visited.values()), schema)


def _build_adjacency_list(edges: Iterable[tuple]) -> dict[Hashable, list]:
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    return neighbours


def search_component(memberships: pa.Table) -> pa.Table:
    """Run a breadth-first search from the seeds of one component, given as (member, token, is_seed) rows."""
    tokens_by_member, members_by_token, frontier = (
        defaultdict(list),
        defaultdict(list),
        {},
    )
    for member, token, is_seed in zip(
        *memberships.select(["member", "token", "is_seed"]).to_pydict().values()
    ):
        tokens_by_member[member].append(token)
        members_by_token[token].append(member)
        if is_seed:
            frontier[member] = member
    visited: dict[str, dict] = {}
    hops = 0
    while frontier:
        visited |= {
            member: {"member": member, "hops": hops, "seed": seed}
            for member, seed in frontier.items()
        }
        sorted_frontier, frontier = (
            sorted((seed, member) for member, seed in frontier.items()),
            {},
        )
        for seed, member in sorted_frontier:
            for token in tokens_by_member[member]:
                for neighbour in members_by_token.pop(token, ()):
                    if neighbour not in visited:
                        frontier.setdefault(neighbour, seed)
        hops += 1
    schema = pa.schema({"member": pa.string(), "hops": pa.int32(), "seed": pa.string()})
    return pa.Table.from_pylist(list(visited.values()), schema)
