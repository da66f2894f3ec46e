"""Plan transfers between shards by solving a minimum-cost flow problem."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple


class Transfer(NamedTuple):
    origin: int
    target: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Return the transfers that bring every shard within its capacity while moving the fewest bytes.

    Ties are broken by the fewest bytes moved between ``zones``, such as racks or regions. A shard without
    a capacity is drained. Bytes flow from the old shards to the new ones at cost 0 if they stay in place,
    cost 1 through their zone's hub, and an additional cost of 1 to reach another zone's hub.
    """
    total_bytes = sum(sizes.values())
    shards = sorted({*sizes, *capacities})
    if total_bytes > sum(capacities.values()):
        raise ValueError(
            f"{total_bytes} bytes do not fit a capacity of {sum(capacities.values())}"
        )
    network = _FlowNetwork()
    outbound_arcs = defaultdict(dict)
    inbound_arcs = defaultdict(dict)
    for shard in shards:
        hub = ("hub", (zones or {}).get(shard))
        network.connect("source", shard, sizes.get(shard, 0))
        network.connect(shard, "sink", capacities.get(shard, 0))
        outbound_arcs[hub][shard] = network.connect(shard, hub, total_bytes, cost=1)
        inbound_arcs[hub][shard] = network.connect(hub, shard, total_bytes)
    for hub in outbound_arcs:
        network.connect(hub, "core", total_bytes, cost=1)
        network.connect("core", hub, total_bytes)
    network.fill("source", "sink")

    transfers = []
    cross_zone_surplus = deque()
    cross_zone_capacity = deque()
    for hub in outbound_arcs:
        surplus, capacity = (
            deque((shard, arc.flow) for shard, arc in arcs[hub].items() if arc.flow)
            for arcs in (outbound_arcs, inbound_arcs)
        )
        transfers += _match_surplus_to_capacity(surplus, capacity)
        cross_zone_surplus += surplus
        cross_zone_capacity += capacity
    return [
        *transfers,
        *_match_surplus_to_capacity(cross_zone_surplus, cross_zone_capacity),
    ]


def _match_surplus_to_capacity(
    surplus: deque[tuple[int, int]], capacity: deque[tuple[int, int]]
) -> Iterator[Transfer]:
    """Greedily match two queues of (shard, bytes), consuming them until one is empty."""
    while surplus and capacity:
        (origin, supply), (target, demand) = surplus.popleft(), capacity.popleft()
        yield Transfer(origin, target, min(supply, demand))
        if supply > demand:
            surplus.appendleft((origin, supply - demand))
        elif demand > supply:
            capacity.appendleft((target, demand - supply))


@dataclass(eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    back: _Arc | None = None

    @property
    def flow(self) -> int:
        return self.back.room


class _FlowNetwork:
    """Minimum-cost maximum flow by successive shortest paths, augmenting all equally short paths in one phase."""

    def __init__(self) -> None:
        self._arcs: dict[Hashable, list[_Arc]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> _Arc:
        arc = _Arc(head, capacity, cost)
        arc.back = _Arc(tail, 0, -cost, arc)
        self._arcs[tail].append(arc)
        self._arcs[head].append(arc.back)
        return arc

    def fill(self, source: Hashable, sink: Hashable) -> None:
        while sink in (distances := self._distances(source)):
            admissible_arcs = {
                node: deque(
                    arc
                    for arc in self._arcs[node]
                    if distances.get(arc.head) == (cost + arc.cost, hops + 1)
                )
                for node, (cost, hops) in distances.items()
            }
            self._push(
                source,
                sink,
                sum(arc.room for arc in self._arcs[source]),
                admissible_arcs,
            )

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, hops) to each node reachable in the residual graph (Bellman-Ford)."""
        distances, updated = {source: (0, 0)}, {source}
        while updated:
            frontier, updated = updated, set()
            for node in frontier:
                cost, hops = distances[node]
                for arc in self._arcs[node]:
                    new_distance = (cost + arc.cost, hops + 1)
                    if arc.room and (
                        arc.head not in distances or new_distance < distances[arc.head]
                    ):
                        distances[arc.head] = new_distance
                        updated.add(arc.head)
        return distances

    def _push(
        self,
        node: Hashable,
        sink: Hashable,
        flow_limit: int,
        admissible_arcs: dict[Hashable, deque[_Arc]],
    ) -> int:
        """Push up to ``flow_limit`` along ``admissible_arcs``, pruning blocked arcs, and return the flow pushed."""
        if node == sink:
            return flow_limit
        remaining = flow_limit
        arcs = admissible_arcs[node]
        while remaining and arcs:
            pushed = self._push(
                arcs[0].head, sink, min(remaining, arcs[0].room), admissible_arcs
            )
            arcs[0].room -= pushed
            arcs[0].back.room += pushed
            if remaining := remaining - pushed:
                arcs.popleft()
        return flow_limit - remaining
