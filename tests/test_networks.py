"""Tests that compare the graph jobs with pure-Python reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from nightledger.operators.frames import create_local_df
from nightledger.operators.graph import (
    connected_components,
    find_nearest_seeds,
    find_shared_memberships,
    personalized_pagerank,
)
from nightledger.operators.skew import SKEW_THRESHOLD_SETTING
from nightledger.queries import fraud, fraud_sql
from nightledger.schemas import TEXT, build_schema
from tests.support import assert_same_rows, database_of, new_session

pytestmark = pytest.mark.usefixtures("side_by_side")

MEMBERSHIPS_SQL = """
SELECT client_id, token FROM (
    SELECT client_id,
           unnest(['own ' || client_id, 'passport ' || nullif(passport_num, ''), 'phone ' || nullif(phone, '')])
    FROM clients_hist
    UNION SELECT client, 'account ' || nullif(account, '')
    FROM accounts_hist SEMI JOIN clients_hist ON client = client_id
) held(client_id, token) WHERE client_id IS NOT NULL AND token IS NOT NULL"""
BLACKLISTED_CLIENTS_SQL = "SELECT client_id FROM clients_hist JOIN fact_blacklist USING (passport_num) WHERE passport_num <> ''"


def compute_distances(source: str, memberships: list[tuple]) -> dict[str, int]:
    distances, frontier = {}, {source}
    while frontier:
        distances |= dict.fromkeys(frontier, len(set(distances.values())))
        tokens = {token for member, token in memberships if member in frontier}
        frontier = {
            member for member, token in memberships if token in tokens
        } - distances.keys()
    return distances


def nearest(seeds: set[str], memberships: list[tuple]) -> list[tuple]:
    candidates_by_member = defaultdict(list)
    for seed in seeds:
        for member, hops in compute_distances(seed, memberships).items():
            candidates_by_member[member].append((hops, seed))
    return [
        (member, *min(candidates))
        for member, candidates in candidates_by_member.items()
    ]


@pytest.mark.parametrize("night", ["sample", "unruly"])
def test_linked_client_groups_match_bfs(nights, night):
    spark, capture_dir = nights[night]
    memberships = database_of(capture_dir).sql(MEMBERSHIPS_SQL).fetchall()
    groups = {
        client: compute_distances(client, memberships)
        for client in {client for client, _ in memberships}
    }
    assert max(map(len, groups.values())) > 2
    expected = [(client, min(group), len(group)) for client, group in groups.items()]
    assert_same_rows(fraud.linked_client_groups(spark, capture_dir), expected)


@pytest.mark.parametrize("night", ["sample", "unruly"])
def test_blacklist_link_distance_matches_bfs(nights, night):
    spark, capture_dir = nights[night]
    database = database_of(capture_dir)
    blacklisted_clients = {
        client for (client,) in database.sql(BLACKLISTED_CLIENTS_SQL).fetchall()
    } - {None}
    expected = nearest(blacklisted_clients, database.sql(MEMBERSHIPS_SQL).fetchall())
    assert_same_rows(fraud.blacklist_link_distance(spark, capture_dir), expected)


def test_long_chain_across_partitions_is_one_component(spark):
    session = new_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    chain_edges = [
        (f"m{i + offset:03}", f"t{i}") for i in range(150) for offset in (0, 1)
    ]
    star_edges = [(f"c{i}", "office") for i in range(300)]
    shared_df = find_shared_memberships(
        create_local_df(
            session, chain_edges + star_edges, build_schema(member=TEXT, token=TEXT)
        )
    )
    assert_same_rows(
        connected_components(shared_df).groupBy("component").count().select("count"),
        [(151,), (300,)],
    )


@pytest.mark.parametrize("rows_per_task", ["1000", "2"])
def test_single_task_and_blockwise_searches_match_brute_force(spark, rows_per_task):
    spark = new_session(spark, {SKEW_THRESHOLD_SETTING: rows_per_task})
    rng = random.Random(0)
    memberships = [
        (f"m{rng.randrange(90)}", f"t{rng.randrange(60)}") for _ in range(150)
    ]
    seeds = {"alone", *(f"m{i}" for i in range(12))}
    shared_df = find_shared_memberships(
        create_local_df(spark, memberships, build_schema(member=TEXT, token=TEXT))
    )
    result_df = find_nearest_seeds(
        shared_df,
        create_local_df(spark, [(seed,) for seed in seeds], build_schema(member=TEXT)),
    )
    assert max(hops for _, hops, _ in nearest(seeds, memberships)) > 2
    assert_same_rows(result_df, nearest(seeds, memberships))


def test_long_chain_in_large_component_needs_far_fewer_jobs_than_hops(spark):
    session = new_session(spark, {SKEW_THRESHOLD_SETTING: "8"})
    members = [f"m{i}" for i in random.Random(0).sample(range(10**6), 1001)]
    chain_edges = [
        (members[i + offset], f"t{i}") for i in range(1000) for offset in (0, 1)
    ]
    shared_df = find_shared_memberships(
        create_local_df(session, chain_edges, build_schema(member=TEXT, token=TEXT))
    )
    session.sparkContext.setJobGroup("long chain", "")
    result_df = find_nearest_seeds(
        shared_df, create_local_df(session, [(members[0],)], build_schema(member=TEXT))
    )
    assert (
        len(session.sparkContext.statusTracker().getJobIdsForGroup("long chain")) < 200
    )
    assert_same_rows(
        result_df, [(member, hops, members[0]) for hops, member in enumerate(members)]
    )


def test_risk_propagation_matches_reference_pagerank(spark, sample):
    database = database_of(sample)
    adjacency = defaultdict(set)
    for card, terminal in database.sql(
        "SELECT card_num, terminal FROM fact_transactions"
    ).fetchall():
        if card is not None and terminal is not None:
            adjacency["card", card].add(("terminal", terminal))
            adjacency["terminal", terminal].add(("card", card))
    seeds = (
        set(
            database.sql(
                f"SELECT 'card', card_num FROM ({fraud_sql.ALL_AMOUNT_GUESSING_HITS})"
            ).fetchall()
        )
        & adjacency.keys()
    )
    scores = personalization = {
        node: (node in seeds) / len(seeds) for node in adjacency
    }
    for _ in range(10):
        scores = {
            node: 0.15 * personalization[node]
            + 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }
    risks = fraud.fraud_risk_propagation(spark, sample).collect()
    assert len(risks) == len(scores)
    assert {
        (node_type, node): risk for node_type, node, risk in risks
    } == pytest.approx(scores, rel=1e-9)


def test_pagerank_scores_are_zero_without_matching_seeds(spark):
    edges_df = create_local_df(
        spark,
        [("x", "x"), ("x", "x"), ("y", "x")],
        build_schema(card=TEXT, terminal=TEXT),
    )
    scores_df = personalized_pagerank(
        edges_df,
        create_local_df(spark, [("elsewhere",), (None,)], build_schema(card=TEXT)),
        3,
        0.85,
    )
    assert_same_rows(
        scores_df, [("card", "x", 0.0), ("card", "y", 0.0), ("terminal", "x", 0.0)]
    )
