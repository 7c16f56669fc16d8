"""Split operations into legs, one per affected account.

An *operation* is a screened request with ``requested_at``, ``seq``, ``action``, ``amount``,
``reason`` (set if it is already rejected) and up to two card structs as produced by ``with_card``:
``card``, whose state the outcome reports, and ``other``, a transfer's receiver or the deceased's
card in an estate. An *account* is either all cards of one owner, because savings sweeps and
estates make them interdependent, or a single card that has no owner.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import timestamp_literal, to_micros
from tallyhouse.functions.money import percent_of
from tallyhouse.operators.rules.accounts import IS_OPEN_SAVINGS
from tallyhouse.operators.settlement import account as kinds
from tallyhouse.operators.settlement.screening import IS_RECEIVER_OPEN
from tallyhouse.operators.views import with_card
from tallyhouse.plans.ordered import (
    SliceBoundaries,
    Timelines,
    number_rows,
    running_sum,
)
from tallyhouse.plans.relations import aggregate, skew_join, union_by_name
from tallyhouse.plans.workspace import ScratchTable, counted
from tallyhouse.policy import Policy

ACCOUNT = ("account", "owned")
ADDRESS = (*ACCOUNT, "slice")
_ORDER = ("at", "position")

_CARD_COLUMNS = (
    "coalesce(card.user_id, card.id) AS account",
    "card.user_id IS NOT NULL AS owned",
    "card.id AS card_id",
    "card.balance AS balance",
    "card.is_blocked AS blocked",
    "card.limit_amount AS limit_amount",
)


@dataclass(frozen=True)
class Batch:
    """Operations with their 1-based ``position`` in settlement order, plus batch metadata.

    ``actions`` covers only operations not yet rejected. An empty batch has ``end < start``.
    """

    operations: DataFrame
    size: int
    start: datetime
    end: datetime
    actions: frozenset[str]

    @classmethod
    def of(
        cls, operations: DataFrame, order: Sequence[str] = ("requested_at", "seq")
    ) -> Batch:
        """Number and materialize the operations. ``order`` must begin with ``requested_at``."""
        numbered, size = number_rows(operations, order, "position")
        start, end, actions = numbered.selectExpr(
            "min(requested_at)",
            "max(requested_at)",
            "collect_set(action) FILTER (WHERE reason IS NULL)",
        ).first()
        return cls(
            numbered,
            size,
            start or datetime.max,
            end or datetime.min,
            frozenset(actions),
        )


@dataclass(frozen=True)
class Legs:
    """Input rows for the per-account scans, and whether any account was split into slices."""

    pile: ScratchTable
    size: int
    is_cut: bool


def build_legs(
    batch: Batch, cards: DataFrame, ledger: DataFrame | None, policy: Policy
) -> Legs:
    """Build the batch's legs, along with its velocity history and the senders' savings cards."""
    legs = _build_request_legs(batch.operations)
    if ledger is not None:
        legs = union_by_name(legs, _get_velocity_history(batch, cards, ledger, policy))
    boundaries = SliceBoundaries.sample(legs, ACCOUNT, _ORDER)
    legs = boundaries.assign(legs, ACCOUNT, _ORDER)
    legs = boundaries.assign(legs, ("peer_account", "peer_owned"), _ORDER, "peer_slice")
    scratch_table = ScratchTable(
        cards.sparkSession, f"{kinds.LEG_SCHEMA}, rank long, wakes boolean"
    )
    legs, leg_count = counted(legs, keep=scratch_table.add)
    if "transfer" in batch.actions:
        scratch_table.add(_rank_savings_cards(cards, legs, boundaries, policy))
    return Legs(scratch_table, leg_count, is_cut=boundaries.count > 0)


def _build_request_legs(operations: DataFrame) -> DataFrame:
    is_valid_heir = "card IS NOT NULL AND card.user_id IS DISTINCT FROM other.user_id"
    is_linked = f"""reason IS NULL AND CASE action WHEN 'transfer' THEN {IS_RECEIVER_OPEN}
                                                WHEN 'estate' THEN {is_valid_heir} ELSE false END"""
    card_leg_kind = f"""CASE WHEN card IS NULL THEN NULL
                       WHEN reason IS NOT NULL THEN {kinds.ENQUIRE}
                       WHEN action = 'transfer' THEN {kinds.SEND}
                       WHEN action = 'withdrawal' THEN {kinds.WITHDRAW}
                       WHEN action = 'deposit' THEN {kinds.DEPOSIT}
                       WHEN action = 'loan' THEN {kinds.LEND}
                       WHEN action = 'cashback' THEN {kinds.REWARD}
                       WHEN action = 'block' THEN {kinds.BLOCK}
                       WHEN linked THEN {kinds.INHERIT}
                       ELSE {kinds.ENQUIRE} END"""
    other_leg_kind = f"""CASE WHEN reason IS NULL AND action = 'estate' THEN {kinds.BEQUEATH}
                        WHEN linked THEN {kinds.RECEIVE} END"""
    legs = operations.selectExpr("*", f"{is_linked} AS linked").selectExpr(
        f"{to_micros('requested_at')} AS at",
        "position",
        "coalesce(amount, 0) AS amount",
        f"""inline(array(
            struct({card_leg_kind} AS kind, card, IF(linked, other, NULL) AS peer),
            struct({other_leg_kind} AS kind, other AS card, IF(linked, card, NULL) AS peer)))""",
    )
    return legs.filter("kind IS NOT NULL").selectExpr(
        "* EXCEPT (card, peer)",
        *_CARD_COLUMNS,
        "coalesce(peer.user_id, peer.id) AS peer_account",
        "peer.user_id IS NOT NULL AS peer_owned",
    )


def _get_velocity_history(
    batch: Batch, cards: DataFrame, ledger: DataFrame, policy: Policy
) -> DataFrame:
    """Return the ledger rows that count towards a request's velocity.

    Setting the sign bit of the id sorts them before any request with the same timestamp.
    """
    window_start = (
        f"{timestamp_literal(batch.start)} - INTERVAL {policy.velocity_seconds} SECONDS"
    )
    history = ledger.filter(
        f"created_at BETWEEN {window_start} AND {timestamp_literal(batch.end)}"
    )
    matched = with_card(history, cards, "from_card_id").filter("card IS NOT NULL")
    return matched.selectExpr(
        f"{to_micros('created_at')} AS at",
        "id | shiftleft(1L, 63) AS position",
        f"{kinds.USED} AS kind",
        *_CARD_COLUMNS,
    )


def _rank_savings_cards(
    cards: DataFrame, legs: DataFrame, boundaries: SliceBoundaries, policy: Policy
) -> DataFrame:
    """Return the owner's open savings cards, ranked by age, for each slice that sends a transfer."""
    savings = cards.filter(IS_OPEN_SAVINGS).selectExpr(
        "user_id AS account",
        f"{kinds.SAVINGS} AS kind",
        f"{to_micros('created_at')} AS rank",
        "id AS card_id",
        "coalesce(balance, 0) AS balance",
        "is_blocked AS blocked",
        "limit_amount",
    )
    sending = legs.filter(f"kind = {kinds.SEND} AND owned")
    queues = Timelines.of(savings, ["account"], ["rank", "card_id"])
    slice_specs = ((boundaries, ["account", "true"]), (queues.fences, ["account"]))
    if is_skewed := " OR ".join(
        bounds.cuts(keys) for bounds, keys in slice_specs if bounds.count
    ):
        skewed_queues = queues.transform(lambda df: df.filter(is_skewed))
        pruned = _within_reach(
            skewed_queues, legs.filter(is_skewed), sending.filter(is_skewed), policy
        )
        savings = union_by_name(savings.filter(f"NOT ({is_skewed})"), pruned)
    return skew_join(
        savings, sending.selectExpr(*ADDRESS).distinct(), "account", "inner"
    )


def _within_reach(
    queues: Timelines, legs: DataFrame, sending: DataFrame, policy: Policy
) -> DataFrame:
    """Keep only savings cards that could receive a sweep, so a skewed account's slices stay small.

    A savings card that no request touches is blocked only once sweeps have used up its limit.
    Sweeps therefore stop where the cumulative headroom on such cards exceeds the owner's maximum
    total sweep.
    """
    sweep_amount = percent_of("amount", policy.savings_percent)
    sweep_totals = aggregate(
        sending, ["account"], f"sum(CAST({sweep_amount} AS DECIMAL(20))) AS sweepable"
    )
    referenced_cards = aggregate(legs, ["card_id"], "true AS busy")
    headroom_expr = """CASE WHEN busy THEN 0 WHEN limit_amount IS NULL THEN sweepable + 1
                   ELSE greatest(CAST(limit_amount AS DECIMAL(20)) - balance, 0) END AS room"""

    def with_headroom(savings: DataFrame) -> DataFrame:
        joined = skew_join(savings, sweep_totals, "account", "inner")
        return joined.join(referenced_cards, "card_id", "left").selectExpr(
            "*", headroom_expr
        )

    cumulative = (
        queues.transform(with_headroom).running(room_so_far=running_sum("room")).rows
    )
    reachable = cumulative.filter("room_so_far - room <= sweepable")
    return reachable.drop("sweepable", "busy", "room", "room_so_far")
