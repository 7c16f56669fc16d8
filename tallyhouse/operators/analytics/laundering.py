"""Anti-money-laundering checks: structuring, pass-through and round-trip transfers."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tallyhouse.functions.clock import MICROS_PER_HOUR, to_micros
from tallyhouse.operators.analytics import onward
from tallyhouse.operators.views import (
    IS_SUCCESSFUL_TRANSFER,
    filter_money_flows,
    with_owner,
)
from tallyhouse.plans.ordered import SliceBoundaries, Timelines, running_sum
from tallyhouse.plans.relations import aggregate, skew_join, union_by_name
from tallyhouse.plans.scans import PartitionScan, select_records
from tallyhouse.plans.workspace import materialize
from tallyhouse.policy import DEFAULT_POLICY, Policy

# Pass-through cells span this many look-ahead windows, so few transfers are replicated across cells.
_WINDOWS_PER_CELL = 4
_CELL = ("card_id", "period", "band")
_TURN = ("at", "role", "id")
_IN_SLICE = f"PARTITION BY {', '.join(_CELL)}, slice"
_IS_OUTGOING = f"role = {onward.OUTGOING}"

# A card pair's transfers within a frame are split into time buckets of about this many rows.
TRANSFERS_PER_PART = 64


def detect_structuring(
    ledger: DataFrame,
    cards: DataFrame,
    min_amount: int = 15_000_000,
    within_hours: int = 24,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find transfers below the large-amount threshold whose rolling total per owner reaches it.

    Each transfer is added to its owner's running totals when made and subtracted when it leaves
    the sliding window, so the cost does not depend on the number of transfers per window.
    """
    in_amount_range = f"amount >= {min_amount} AND amount < {policy.large_amount}"
    transfers = with_owner(
        ledger.filter(f"{IS_SUCCESSFUL_TRANSFER} AND {in_amount_range}"),
        cards,
        "from_card_id",
    )
    events = transfers.filter("user_id IS NOT NULL").selectExpr(
        "id",
        "user_id",
        f"""stack(2, created_at, false, amount,
                     created_at + INTERVAL {within_hours} HOURS, true, -amount
        ) AS (at, leaves, change)""",
    )
    windows = Timelines.of(
        materialize(events), ["user_id"], ["at", "leaves", "id"]
    ).running(
        piece_count=running_sum("IF(leaves, -1, 1)"),
        window_amount=running_sum("change"),
    )
    return windows.rows.filter(
        f"NOT leaves AND window_amount >= {policy.large_amount}"
    ).selectExpr(
        "id AS transaction_id",
        "user_id",
        "at AS created_at",
        "piece_count",
        "window_amount",
    )


def pass_through_transfers(ledger: DataFrame, within_hours: int = 1) -> DataFrame:
    """Match each incoming transfer to the card's next outgoing one for 90% to 100% of its amount.

    To avoid a self-join, transfers are bucketed into cells by card, period and amount band, and
    each cell is scanned once. Bands are slightly narrower than the matching range, so an incoming
    transfer probes two or three of them and checks only one bound in each.
    """
    window = within_hours * MICROS_PER_HOUR
    period = _WINDOWS_PER_CELL * window
    band_expr = "CAST(floor(log(1.11D, {})) AS INT)".format
    flows = filter_money_flows(ledger).selectExpr(
        "*", f"{to_micros('created_at')} AS at"
    )
    outgoing = flows.selectExpr(
        "from_card_id AS card_id",
        f"explode(sequence((at - {window}) div {period}, at div {period})) AS period",
        f"{band_expr('amount')} AS band",
        "at",
        f"{onward.OUTGOING} AS role",
        "id",
        "amount",
    )
    probes = flows.selectExpr(
        "*",
        f"explode(sequence({band_expr('amount * 0.8999D')}, {band_expr('amount')})) AS band",
    ).selectExpr(
        "to_card_id AS card_id",
        f"at div {period} AS period",
        "band",
        "at",
        f"IF(band = {band_expr('amount')}, {onward.AT_MOST}, {onward.AT_LEAST}) AS role",
        "id",
        "amount",
    )
    rows = union_by_name(outgoing, probes)
    boundaries = SliceBoundaries.sample(rows, _CELL, _TURN)
    rows = boundaries.assign(rows, _CELL, _TURN)
    if boundaries.count:
        split_outgoing = rows.filter(f"{boundaries.cuts(_CELL)} AND {_IS_OUTGOING}")
        results = materialize(
            _sweep(rows, window, _collect_slice_bounds(split_outgoing))
        )
        results = union_by_name(
            results,
            _sweep(
                union_by_name(split_outgoing, select_records(results, "sent_on")),
                window,
                {},
            ),
        )
    else:
        results = _sweep(rows, window, {})
    earliest = aggregate(
        select_records(results, "match"),
        ["in_transaction_id", "card_id", "in_amount"],
        "min(struct(out_at, out_transaction_id, out_amount)) AS first",
    )
    return earliest.selectExpr(
        "* EXCEPT (first)", "first.out_transaction_id", "first.out_amount"
    )


def _collect_slice_bounds(split_outgoing: DataFrame) -> dict[tuple, list[tuple]]:
    """Collect the min and max amount of each slice, keyed by split cell.

    The result is small enough for the driver: only two amounts per slice.
    """
    per_slice = aggregate(
        split_outgoing, [*_CELL, "slice"], "min(amount)", "max(amount)"
    )
    extremes = defaultdict(list)
    for row in sorted(per_slice.collect(), reverse=True):
        extremes[row[: len(_CELL)]].append(row[len(_CELL) :])
    return extremes


def _sweep(
    rows: DataFrame, window: int, extremes: dict[tuple, list[tuple]]
) -> DataFrame:
    """Scan each slice for matches, skipping unsplit cells that lack probes or outgoing rows."""
    has_both = f"min({_IS_OUTGOING}) OVER ({_IN_SLICE}) < max({_IS_OUTGOING}) OVER ({_IN_SLICE})"
    latest_first = (
        rows.selectExpr(*_CELL, "slice", *_TURN, "amount", f"{has_both} AS has_both")
        .filter("has_both OR slice > 0")
        .drop("has_both")
        .sortWithinPartitions(*_CELL, "slice", *map(desc, _TURN))
    )
    return PartitionScan(onward.first_matches, onward.RECORD_SCHEMAS, window, extremes)(
        latest_first
    )


def round_trip_transfers(ledger: DataFrame, within_hours: int = 24) -> DataFrame:
    """Find sequences of three transfers that form a three-card cycle within the time window.

    Time is split into overlapping frames, each two windows long. Cycles are first found among a
    frame's distinct card pairs, and only pairs on a cycle are joined back to their transfers.
    High-volume pairs are bucketed by time, so each hop joins only the buckets in its time range.
    """
    window = within_hours * MICROS_PER_HOUR
    framed_transfers = (
        filter_money_flows(ledger)
        .selectExpr("*", f"{to_micros('created_at')} AS at")
        .selectExpr(
            "*", f"explode(array(at div {window}, at div {window} - 1)) AS frame"
        )
    )
    cycles = _find_triangles(framed_transfers).selectExpr(
        "frame", "stack(3, x, y, z, y, z, x, z, x, y) AS (pair1, pair2, pair3)"
    )
    # Each hop also prunes candidates using the time bounds of the remaining pairs.
    conditions = (
        f"at1 div {window} = frame AND at1 < pair2.last_at AND pair3.first_at <= at1 + {window}",
        f"at2 > at1 AND at2 < at1 + {window} AND at2 < pair3.last_at",
        f"at3 > at2 AND at3 <= at1 + {window}",
    )
    join_keys = ["frame", "from_card_id", "to_card_id"]
    bucket_expr = "({0} - pair.first_at) div pair.part_length".format
    pairs = cycles.selectExpr("frame", "pair1 AS pair").distinct().select("*", "pair.*")
    cycle_transfers = materialize(
        framed_transfers.join(pairs, join_keys).selectExpr(
            *join_keys, f"{bucket_expr('at')} AS part", "id", "at", "amount"
        )
    )
    time_ranges = (
        ("NULL", "NULL"),
        ("at1", f"at1 + {window}"),
        ("at2", f"at1 + {window}"),
    )
    for hop, (condition, (since, until)) in enumerate(
        zip(conditions, time_ranges), start=1
    ):
        transfers = cycle_transfers.selectExpr(
            *join_keys,
            "part",
            *(f"{column} AS {column}{hop}" for column in ("id", "at", "amount")),
        )
        first_bucket = bucket_expr(f"greatest({since}, pair.first_at)")
        last_bucket = bucket_expr(f"least({until}, pair.last_at)")
        buckets = f"explode(sequence({first_bucket}, greatest({first_bucket}, {last_bucket}))) AS part"
        cycles = (
            cycles.selectExpr("*", f"pair{hop} AS pair")
            .selectExpr("*", "pair.from_card_id", "pair.to_card_id", buckets)
            .join(transfers, [*join_keys, "part"])
            .filter(condition)
            .drop("pair", "part", "from_card_id", "to_card_id")
        )
    return cycles.selectExpr(
        "id1 AS first_id",
        "id2 AS second_id",
        "id3 AS third_id",
        "pair1.from_card_id AS card_id",
        "least(amount1, amount2, amount3) AS smallest_amount",
    )


def _find_triangles(framed_transfers: DataFrame) -> DataFrame:
    """Return each frame's distinct directed triangles as card pairs ``x``, ``y`` and ``z``.

    Each triangle is enumerated from its lowest-degree node, which avoids pairing up all the
    neighbours of a high-degree card.
    """
    edges = aggregate(
        framed_transfers,
        ["frame", "from_card_id", "to_card_id"],
        "min(at) AS first_at",
        "max(at) AS last_at",
        f"(max(at) - min(at)) div ceil(count(*) / {TRANSFERS_PER_PART}) + 1 AS part_length",
    ).selectExpr(
        "struct(frame, from_card_id AS card_id) AS source",
        "struct(frame, to_card_id AS card_id) AS target",
        "struct(from_card_id, to_card_id, first_at, last_at, part_length) AS pair",
    )
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, sends)"
    )
    candidate_nodes = aggregate(
        endpoints, ["node"], "count(*) AS degree", "count_if(sends) AS sent"
    ).filter("sent BETWEEN 1 AND degree - 1")
    for endpoint in ("source", "target"):
        degrees = candidate_nodes.selectExpr(
            f"node AS {endpoint}", f"degree AS {endpoint}_degree"
        )
        edges = skew_join(edges, degrees, endpoint, "inner")
    is_ascending = "IF(source_degree = target_degree, source < target, source_degree < target_degree)"
    edges = materialize(
        edges.selectExpr("source", "target", "pair", f"{is_ascending} AS rises")
    )
    in_edges = edges.filter("NOT rises").selectExpr(
        "target AS pivot", "source AS target", "pair AS x"
    )
    out_edges = edges.filter("rises").selectExpr(
        "source AS pivot", "target AS source", "pair AS y"
    )
    two_hop_paths = in_edges.join(out_edges, "pivot").filter("source <> target")
    triangles = two_hop_paths.join(edges, ["source", "target"])
    return materialize(triangles.selectExpr("pivot.frame", "x", "y", "pair AS z"))
