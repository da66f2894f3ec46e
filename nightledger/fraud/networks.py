"""Graph analysis for fraud detection: linked client groups and risk propagation through terminals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nightledger.fraud.rules import Rule, Screening
from nightledger.operators.frames import aggregate, union_all
from nightledger.operators.graph import (
    connected_components,
    find_nearest_seeds,
    find_shared_memberships,
    personalized_pagerank,
)
from nightledger.operators.skew import skew_aware_join, filter_by_keys


def group_linked_clients(clients: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each client with its connected component's ``group_id`` (minimum client ID) and ``group_size``."""
    members = connected_components(_links(clients, accounts))
    groups = aggregate(
        members, ["component"], "min(member) AS group_id", "count(*) AS group_size"
    )
    linked_clients = skew_aware_join(members, groups, "component")
    return (
        _get_client_nodes(clients)
        .join(linked_clients, "member", "left")
        .selectExpr(
            "member AS client_id",
            "coalesce(group_id, member) AS group_id",
            "coalesce(group_size, 1L) AS group_size",
        )
    )


def compute_blacklist_distance(
    clients: DataFrame, accounts: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Return clients who ever held a blacklisted passport or are linked to one who did, with the minimum hop count."""
    blacklisted_clients = filter_by_keys(
        clients, blacklist.where("passport_num != ''"), "passport_num"
    )
    distances = find_nearest_seeds(
        _links(clients, accounts), _get_client_nodes(blacklisted_clients)
    )
    return distances.selectExpr("member AS client_id", "hops", "seed AS nearest_listed")


def propagate_risk(
    transactions: DataFrame,
    screening: Screening,
    num_iter: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score cards and terminals by personalized PageRank, seeded with amount-guessing cards. Scores sum to 1."""
    edges = transactions.selectExpr("card_num AS card", "terminal").where(
        "card IS NOT NULL AND terminal IS NOT NULL"
    )
    seed_cards = screening.hits(transactions, [Rule.AMOUNT_GUESSING]).select("card_num")
    scores = personalized_pagerank(edges, seed_cards, num_iter, damping)
    return scores.selectExpr("side AS node_kind", "node AS node_id", "score AS risk")


def _get_client_nodes(clients: DataFrame) -> DataFrame:
    return (
        clients.where("client_id IS NOT NULL")
        .selectExpr("client_id AS member")
        .distinct()
    )


def _links(clients: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the links between clients who have ever had a passport, phone or account in common."""
    personal_ids = clients.selectExpr(
        "client_id AS member",
        "stack(2, 'passport', passport_num, 'phone', phone) AS (kind, value)",
    )
    account_ids = accounts.selectExpr(
        "client AS member", "'account' AS kind", "account AS value"
    )
    all_ids = union_all(
        [
            personal_ids,
            filter_by_keys(account_ids, _get_client_nodes(clients), "member"),
        ]
    )
    tokens = all_ids.where("member IS NOT NULL AND value != ''").selectExpr(
        "member", "concat(kind, ':', value) AS token"
    )
    return find_shared_memberships(tokens)
