"""Connected components and community detection on the transfer graph, with fraud metrics."""

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.operators.views import filter_money_flows
from tallyhouse.plans.components import (
    connected_components,
    relabel,
    with_component_totals,
)
from tallyhouse.plans.ordered import Timelines, number_rows, running_sum
from tallyhouse.plans.relations import aggregate, broadcast_if_small, skew_join
from tallyhouse.plans.workspace import (
    run_concurrently,
    counted,
    materialize,
    measured,
    store,
)

_CARD_PAIR = [
    "least(from_card_id, to_card_id) AS a",
    "greatest(from_card_id, to_card_id) AS b",
]


def _count_cases_per_card(ledger: DataFrame, cases: DataFrame) -> DataFrame:
    """Count the ledger rows with a fraud case (``cased``) per sending card (``node``)."""
    rows_with_cases = ledger.join(
        cases.selectExpr("transaction_id AS id").distinct(), "id"
    )
    return aggregate(rows_with_cases, ["from_card_id AS node"], "count(*) AS cased")


def mutual_transfer_groups(ledger: DataFrame, cases: DataFrame) -> DataFrame:
    """Find connected components of cards linked by two-way transfers, with size and case counts."""
    pairs = aggregate(
        filter_money_flows(ledger),
        _CARD_PAIR,
        "min(from_card_id) <> max(from_card_id) AS mutual",
    )
    members = connected_components(pairs.filter("mutual"), "a", "b")
    groups = with_component_totals(
        materialize(members.join(_count_cases_per_card(ledger, cases), "node", "left")),
        "min(node) AS group_id",
        "count(*) AS group_size",
        "count(cased) AS cards_with_cases",
    )
    return groups.selectExpr(
        "node AS card_id", "group_id", "group_size", "cards_with_cases"
    )


def find_communities(ledger: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every card (``node``) that sends or receives a transfer.

    Each card starts in its own community. Communities merge level by level until no pairwise merge
    would increase modularity, i.e. no two share more transfers than expected by chance. Hubs such
    as merchants and employers therefore do not link unrelated cards. The nodes at each level are
    the previous level's communities.
    """
    edges = store(
        aggregate(filter_money_flows(ledger), _CARD_PAIR, "count(*) AS transfers")
    )
    nodes = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    members = nodes.selectExpr("node", "node AS component")
    while (merges := _find_community_merges(edges)) is not None:
        relabeled_edges = relabel(relabel(edges, merges, "a"), merges, "b")
        edge_key = ["least(a, b) AS a", "greatest(a, b) AS b"]
        members, edges = run_concurrently(
            ledger.sparkSession,
            partial(store, relabel(members, merges, "component")),
            partial(
                store,
                aggregate(relabeled_edges, edge_key, "sum(transfers) AS transfers"),
            ),
        )
    return members


def _find_community_merges(edges: DataFrame) -> DataFrame | None:
    """Return new labels for the communities that merge at this level, or ``None`` if none do.

    Among neighbours with a positive modularity gain, each community selects the one with the
    highest affinity: edge weight divided by the geometric mean of the two weighted degrees
    (``traffic``). It merges only if that target has a higher degree and it is not a merge target
    itself. Candidates are added in order of affinity, provided each still increases modularity.
    """
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", "transfers")
    degrees, totals = measured(
        aggregate(symmetric_edges, ["a"], "double(sum(transfers)) AS traffic"),
        "coalesce(sum(traffic), 0) AS traffic",
        "count(*) AS communities",
    )
    degrees = broadcast_if_small(degrees, totals["communities"])
    total_degree = f"{totals['traffic']!r}D"
    neighbours = (
        symmetric_edges.filter("a <> b")
        .join(degrees, "a")
        .join(degrees.selectExpr("a AS b", "traffic AS their_traffic"), "b")
        .filter(f"transfers * {total_degree} > traffic * their_traffic")
        .selectExpr("*", "-transfers / sqrt(traffic * their_traffic) AS distance")
    )
    nearest_expr = "min(struct(distance, b, transfers, traffic, their_traffic)) AS pick"
    nearest_neighbours = aggregate(neighbours, ["a"], nearest_expr).select(
        "a", "pick.*"
    )
    target_has_higher_degree = (
        "IF(traffic = their_traffic, a < b, traffic < their_traffic)"
    )
    candidates, count = counted(nearest_neighbours.filter(target_has_higher_degree))
    if not count:
        return None
    targets = broadcast_if_small(candidates.selectExpr("b AS a").distinct(), count)
    per_target = Timelines.of(
        candidates.join(targets, "a", "left_anti"), ["b"], ["distance", "a"]
    )
    improves_modularity = (
        f"transfers * {total_degree} > traffic * (their_traffic + joined - traffic)"
    )
    merges = per_target.running(joined=running_sum("traffic")).rows.filter(
        improves_modularity
    )
    return broadcast_if_small(
        materialize(merges.selectExpr("a AS node", "b AS component")), count
    )


def transfer_communities(ledger: DataFrame, cases: DataFrame) -> DataFrame:
    """Return each card's community, with the community's ``fraud_share`` and rank by that share.

    ``fraud_share`` is the fraction of the community's ledger rows that have a fraud case. It can be
    high by chance in a small community, so ``ring_score`` is the lower bound of its 95% Wilson
    interval. A community's id is its smallest card id.
    """
    case_flags = cases.selectExpr("transaction_id AS id", "true AS has_case").distinct()
    activity = aggregate(
        ledger.join(case_flags, "id", "left"),
        ["from_card_id AS node"],
        "count(*) AS sent",
        "count(has_case) AS cased",
    )
    members = find_communities(ledger)
    communities = aggregate(
        members.join(activity, "node", "left").fillna(0),
        ["component"],
        "min(node) AS community_id",
        "count(*) AS community_size",
        "sum(sent) AS transaction_count",
        "sum(cased) AS transactions_with_cases",
        "sum(cased) / greatest(sum(sent), 1) AS fraud_share",
    )
    positives, z = "transactions_with_cases", "1.96D"
    numerator = f"{positives} + {z} * {z} / 2 - {z} * sqrt({positives} * (1 - fraud_share) + {z} * {z} / 4)"
    scored = communities.selectExpr(
        "*",
        f"greatest({numerator}, 0) / (transaction_count + {z} * {z}) AS ring_score",
        "-fraud_share AS by_share",
        f"-{positives} AS by_cases",
    )
    ranked, _ = number_rows(
        scored, ["by_share", "by_cases", "community_id"], "fraud_rank"
    )
    return skew_join(members, ranked, "component").selectExpr(
        "node AS card_id", "* EXCEPT (node, component, by_share, by_cases)"
    )
