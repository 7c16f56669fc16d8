"""Parallel settlement by fixed-point iteration, equivalent to sequential processing.

Whether a transfer succeeds depends on earlier activity on both of its accounts. All accounts are
scanned in parallel, each assuming that its counterparties accept. An account that does not accept
emits a changed *offer*, and only the accounts that receive one are rescanned. A leg depends only
on earlier requests, so every pass corrects at least the earliest incorrect offer, and once no
offer changes the result matches sequential settlement exactly. The number of passes depends on
the longest chain of cascading rejections, not on the batch size, and the passes shrink quickly.
If convergence stalls, each *stretch* (a range of consecutive requests) whose offers still change
is also scanned in lockstep across accounts, which resolves any chain within it. Accounts in a
stretch share a scan only if they are in the same connected component. *Quiet* accounts, which
cannot reject a request or be blocked, are skipped in these scans and in the first, largest pass.

A skewed account with too many legs for one task, such as the collection card, is split into
slices that are scanned in parallel. The carryover from earlier slices is another estimate that
each pass corrects, for all slices at once, using running sums over their effects. If it does not
converge, as for a card whose balance stays near zero, the slices are effectively sequential
anyway, so adjacent ones are merged.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallyhouse.functions.clock import MICROS_PER_SECOND
from tallyhouse.operators.rules.accounts import update_cards
from tallyhouse.operators.settlement import account, stretches
from tallyhouse.operators.settlement.legs import (
    ACCOUNT,
    ADDRESS,
    Batch,
    Legs,
    build_legs,
)
from tallyhouse.operators.settlement.quiet import mark_quiet
from tallyhouse.plans.components import connected_components, relabel
from tallyhouse.plans.ordered import DEFAULT_SLICE_ROWS
from tallyhouse.plans.relations import (
    aggregate,
    broadcast_if_small,
    skew_join,
    union_by_name,
)
from tallyhouse.plans.scans import PartitionScan, select_records, estimate_scan_tasks
from tallyhouse.plans.workspace import counted, materialize, store
from tallyhouse.policy import DEFAULT_POLICY, Policy

logger = logging.getLogger(__name__)

STRETCH_SETTING = "spark.tallyhouse.stretchRequests"
DEFAULT_STRETCH_REQUESTS = 100_000

# Convergence has stalled if the number of corrections has not halved over this many passes.
PATIENCE = 4
_SLICES_JOINED = 8
_USUAL_LEGS_PER_ACCOUNT = 20


@dataclass(frozen=True)
class Settlement:
    """The result of settling a batch.

    Attributes:
        outcomes: The operations with ``accepted``, their final ``reason``, the amount ``moved``,
            and the resulting ``card_balance`` and ``card_blocked``.
        cards: The full cards table after settlement.
        owners: Every ``user_id`` whose cards were updated, with the ``overshoot`` (peak total
            balance minus closing total balance) and whether an estate ``closed`` the account.
    """

    outcomes: DataFrame
    cards: DataFrame
    owners: DataFrame


def settle(
    batch: Batch,
    cards: DataFrame,
    ledger: DataFrame | None,
    policy: Policy = DEFAULT_POLICY,
) -> Settlement:
    """Settle a batch with sequential semantics, applying the limit, velocity and savings rules.

    Ledger rows count towards the velocity rule. ``ledger`` may be None if the batch has no money
    requests.
    """
    legs = build_legs(batch, cards, ledger, policy)
    needs_iteration = legs.is_cut or batch.actions & {"transfer", "estate"}
    window_micros = policy.velocity_seconds * MICROS_PER_SECOND
    params = account.Terms(
        policy.velocity_count - 1, window_micros, policy.savings_percent
    )
    rows = (
        _SettlementPasses(legs, params).agreed()
        if needs_iteration
        else legs.pile.read()
    )
    final_scan = PartitionScan(account.walk, account.RECORD_SCHEMAS, params, True)
    scan_output = materialize(final_scan(_in_walking_order(rows, legs.size)))
    effects = select_records(scan_output, "effect")
    owners = aggregate(
        effects.filter("card_id IS NULL AND owned"),
        ["account AS user_id"],
        "max(peak) - max_by(balance, slice) AS overshoot",
        "max(closed_in) AS last_closed_in",
        "count(closed_in) > 0 AS closed",
    )
    updates = aggregate(
        effects.filter("card_id IS NOT NULL"),
        ["card_id"],
        "max_by(balance, slice) AS card_balance",
        "bool_or(marked) AS card_blocked",
        "max(IF(owned, account, NULL)) AS user_id",
        "max(closed_in) AS closed_in",
    )
    if "estate" in batch.actions:
        cards, updates = _close_accounts(cards, updates, owners)
    return Settlement(
        _build_outcomes(batch.operations, select_records(scan_output, "verdict")),
        update_cards(cards, updates),
        owners.drop("last_closed_in"),
    )


def _repartition_by_account(
    rows: DataFrame, size: int, per: Sequence[str] = ADDRESS
) -> DataFrame:
    """Repartition by account or account group. ``size`` is the estimated row count."""
    # Partition by a hash because Spark drops a shuffle on the key columns after a join on them.
    # If AQE then converts that join to a broadcast, an account's rows would span several tasks.
    hashed = rows.selectExpr("*", f"xxhash64({', '.join(per)}) AS lane")
    return hashed.repartition(estimate_scan_tasks(rows.sparkSession, size), "lane")


def _sort_for_scan(
    partitioned: DataFrame, *extra: str, per: Sequence[str] = ADDRESS
) -> DataFrame:
    """Sort each partition into scan order and select the leg columns followed by ``extra``.

    Initialization rows have a null timestamp, so they sort first. In a request between one owner's
    cards the credit sorts first, because the savings sweep must see any block the credit causes.
    """
    kind_order = expr("IF(at IS NULL, kind, -kind)")
    ordered = partitioned.sortWithinPartitions(
        *per, "at", "position", kind_order, "rank", "card_id"
    )
    return ordered.selectExpr(*account.Row._fields, *extra)


def _in_walking_order(
    rows: DataFrame, size: int, *extra: str, per: Sequence[str] = ADDRESS
) -> DataFrame:
    return _sort_for_scan(_repartition_by_account(rows, size, per), *extra, per=per)


class _SettlementPasses:
    """State of the fixed-point iteration: the legs plus the current offers and carryover."""

    def __init__(self, legs: Legs, params: account.Terms) -> None:
        self._legs, self._terms = legs, params
        self._walk = PartitionScan(account.walk, account.RECORD_SCHEMAS, params, False)
        self._ranks = count()
        self._carried: DataFrame | None = None
        self._spans: dict[int, int] = {}

    def agreed(self) -> DataFrame:
        """Run passes until convergence and return the input rows for the final scan."""
        offer_history = []
        stale_history = []
        use_lockstep = False
        flagged = mark_quiet(
            _repartition_by_account(self._rows(), self._legs.size), self._terms
        )
        active_rows = _sort_for_scan(flagged.filter("NOT quiet"))
        for pass_no in count(1):
            updates, offer_count, effect_count = self._record(self._walk(active_rows))
            stale_count = self._carry_on(updates) if effect_count else 0
            logger.info(
                "settlement pass %d: %d offers, %d openings",
                pass_no,
                offer_count,
                stale_count,
            )
            if not offer_count + stale_count:
                return self._rows().filter("wakes IS NOT FALSE")
            offer_history.append(offer_count)
            stale_history.append(stale_count)
            use_lockstep = use_lockstep or _is_stalled(offer_history)
            if use_lockstep and offer_count:
                lockstep_offers, lockstep_count, _ = self._leap(updates, offer_count)
                # These offers are speculative, so the accounts that made them are rescanned too.
                speculative = lockstep_offers.withColumn("wakes", lit(True))
                updates = union_by_name(updates, speculative)
                offer_count = offer_count + 2 * lockstep_count
            if _is_stalled(stale_history) and self._join_slices():
                active_rows = _in_walking_order(self._rows(), self._legs.size)
                stale_history = []
            else:
                active_rows = self._woken(updates, offer_count, stale_count)

    def _rows(self) -> DataFrame:
        rows = self._readdressed(self._legs.pile.read().filter("kind IS NOT NULL"))
        return (
            rows
            if self._carried is None
            else union_by_name(rows, _build_opening_rows(self._carried))
        )

    def _record(self, scan_output: DataFrame) -> tuple[DataFrame, int, int]:
        """Append a scan's offers to the stored legs, ranked to supersede all earlier offers.

        Return the appended rows, the offer count and the effect count for split accounts. If there
        are no effects, no opening state can have changed.
        """
        effect_metrics = Observation()
        observed = scan_output.observe(effect_metrics, F.count("effect").alias("count"))
        ranked = observed.selectExpr(
            "offer.*", f"{next(self._ranks)}L AS rank", "effect"
        )
        updates, offer_count = counted(ranked, "wakes", keep=self._legs.pile.add)
        return updates, offer_count, effect_metrics.get["count"]

    def _carry_on(self, updates: DataFrame) -> int:
        carryover = _carry(select_records(updates, "effect"), self._carried)
        self._carried, stale_count = counted(carryover, "wakes")
        return stale_count

    def _woken(
        self, updates: DataFrame, offer_count: int, stale_count: int
    ) -> DataFrame:
        rescan_count = offer_count + stale_count
        updates = self._readdressed(updates)
        legs_per_rescan = (
            DEFAULT_SLICE_ROWS if self._legs.is_cut else _USUAL_LEGS_PER_ACCOUNT
        )
        size = min(self._legs.size, rescan_count * legs_per_rescan)
        if stale_count:
            updates = union_by_name(updates, self._carried.drop("effect"))
        to_rescan = broadcast_if_small(updates.filter("wakes"), rescan_count)
        return _in_walking_order(
            self._rows().join(to_rescan, list(ADDRESS), "left_semi"), size
        )

    def _leap(self, updates: DataFrame, offer_count: int) -> tuple[DataFrame, int, int]:
        """Run a lockstep scan over the stretches whose offers changed in the latest pass."""
        rows, size = self._rows(), self._legs.size
        length = int(
            rows.sparkSession.conf.get(STRETCH_SETTING, str(DEFAULT_STRETCH_REQUESTS))
        )
        changed_stretches = (
            updates.filter("wakes")
            .selectExpr(f"position div {length} AS stretch")
            .distinct()
        )
        tagged = rows.join(
            broadcast_if_small(changed_stretches, offer_count),
            expr(f"position div {length} = stretch"),
            "left",
        )
        stretch_rows = tagged.filter("stretch IS NOT NULL")
        affected_rows = tagged.join(
            stretch_rows.select(*ADDRESS).distinct(), list(ADDRESS), "left_semi"
        )
        restate_scan = PartitionScan(stretches.restate, stretches.RECORDS, self._terms)
        active_rows = mark_quiet(
            _repartition_by_account(affected_rows, size), self._terms
        ).filter("NOT quiet")
        restated = select_records(
            restate_scan(_sort_for_scan(active_rows, "stretch")), "restated"
        )
        grouped = _with_components(
            union_by_name(restated, stretch_rows.filter("at IS NULL"))
        )
        lockstep_scan = PartitionScan(
            stretches.walk_in_step, account.RECORD_SCHEMAS, self._terms
        )
        group_keys = ("stretch", "component")
        return self._record(
            lockstep_scan(_in_walking_order(grouped, size, *group_keys, per=group_keys))
        )

    def _join_slices(self) -> bool:
        """Merge adjacent slices of accounts with many stale slices. Return whether any merged."""
        stale_slice_counts = aggregate(
            self._carried.filter("wakes"),
            ["account"],
            "count(DISTINCT slice) AS slices",
        )
        unconverged_accounts = stale_slice_counts.filter(
            f"slices >= {_SLICES_JOINED}"
        ).collect()
        for account_id, _ in unconverged_accounts:
            self._spans[account_id] = self._spans.get(account_id, 1) * _SLICES_JOINED
            self._carried = None
        return bool(unconverged_accounts)

    def _readdressed(self, rows: DataFrame) -> DataFrame:
        if not self._spans:
            return rows
        span_entries = ", ".join(
            f"{account_id}L, {span}L" for account_id, span in self._spans.items()
        )
        first_slice_expr = (
            f"int(slice - pmod(slice - 1, coalesce(map({span_entries})[account], 1)))"
        )
        return rows.selectExpr(
            "* EXCEPT (slice)", f"IF(slice = 0, 0, {first_slice_expr}) AS slice"
        )


def _with_components(rows: DataFrame) -> DataFrame:
    """Add a connected ``component`` id, shared by accounts linked by requests within a stretch.

    A request creates no edge if only one of its legs is in ``rows``.
    """
    nodes = store(
        rows.selectExpr("*", f"xxhash64(stretch, {', '.join(ADDRESS)}) AS component")
    )
    edges = aggregate(
        nodes.filter("at IS NOT NULL AND peer_account IS NOT NULL"),
        ["position"],
        "min(component) AS a",
        "max(component) AS b",
    )
    return relabel(
        nodes, connected_components(edges.filter("a <> b"), "a", "b"), "component"
    )


def _is_stalled(corrections: list[int]) -> bool:
    return (
        len(corrections) > PATIENCE and 2 * corrections[-1] > corrections[-1 - PATIENCE]
    )


def _carry(effects: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Compute the latest ``effect`` and the carryover for each card and slice of a split account.

    The carryover consists of a ``state`` and an ``amount``, a running sum over earlier slices that
    resets whenever an estate closes the account. ``wakes`` flags stale slices, whose decisions
    could change with the new carryover and which must be rescanned.
    """
    card_keys = ", ".join([*ACCOUNT, "card_id"])
    new_effects = effects.selectExpr(
        *ADDRESS,
        "card_id",
        "struct(change, lowest, highest, marked, closed_in, recent) AS effect",
        "true AS is_fresh",
    )
    all_effects = (
        new_effects.selectExpr("*", "NULL AS state")
        if previous is None
        else union_by_name(new_effects, previous)
    )
    latest_effects = aggregate(
        all_effects.repartition(*ACCOUNT, "card_id"),
        [*ACCOUNT, "card_id", "slice"],
        "max_by(effect, is_fresh IS TRUE) AS effect",
        "first(state, true) AS assumed",
    )
    closure_window = f"PARTITION BY {card_keys}, effect.closed_in ORDER BY slice ROWS UNBOUNDED PRECEDING"
    slice_window = f"PARTITION BY {card_keys} ORDER BY slice"
    over_preceding = (
        f"OVER ({slice_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    # Card rows propagate the closure that their balance is measured from. Account rows are
    # authoritative only for a closure in their own slice.
    closure_expr = (
        "IF(card_id IS NOT NULL OR effect.closed_in = slice, effect.closed_in, NULL)"
    )
    running_totals = latest_effects.selectExpr(
        "*", f"sum(effect.change) OVER ({closure_window}) AS so_far"
    )
    clamped_expr = f"bigint(greatest(least(so_far, {2**63 - 1}L), {-(2**63)}L))"
    carryover = running_totals.selectExpr(
        "* EXCEPT (so_far)",
        f"lag({clamped_expr}, 1, 0L) OVER ({slice_window}) AS amount",
        f"""struct((bool_or(effect.marked) {over_preceding}) IS TRUE AS blocked,
                   max({closure_expr}) {over_preceding} AS closed_in,
                   last(effect.recent, true) {over_preceding} AS recent) AS state""",
    )
    default_state = "struct(false AS blocked, NULL AS closed_in, NULL AS recent)"
    return carryover.selectExpr(
        "* EXCEPT (assumed)",
        f"""state <> coalesce(assumed, {default_state})
            OR amount NOT BETWEEN effect.lowest AND effect.highest AS wakes""",
    )


def _build_opening_rows(carryover: DataFrame) -> DataFrame:
    """Convert the output of :func:`_carry` to initialization rows for a scan."""
    balances = carryover.filter(
        "amount <> 0 OR state.blocked OR state.closed_in IS NOT NULL"
    )
    recent_uses = carryover.selectExpr(
        *ADDRESS, "card_id", "explode(state.recent) AS rank"
    )
    return union_by_name(
        balances.selectExpr(
            *ADDRESS,
            "card_id",
            f"{account.CARRIED} AS kind",
            "amount",
            "state.blocked",
            "state.closed_in",
        ),
        recent_uses.selectExpr("*", f"{account.CARRIED_USE} AS kind", "rank AS amount"),
    )


def _close_accounts(
    cards: DataFrame, updates: DataFrame, owners: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Zero out and block all cards of deceased owners, and drop updates that predate closure."""
    closures = owners.filter("closed").selectExpr("user_id", "last_closed_in")
    updated_cards = skew_join(cards, closures, "user_id").selectExpr(
        "* EXCEPT (balance, is_blocked, last_closed_in)",
        "IF(last_closed_in IS NULL, balance, 0) AS balance",
        "is_blocked OR last_closed_in IS NOT NULL AS is_blocked",
    )
    return updated_cards, skew_join(updates, closures, "user_id").filter(
        "closed_in <=> last_closed_in"
    )


def _build_outcomes(operations: DataFrame, verdicts: DataFrame) -> DataFrame:
    fields = [column for column in verdicts.columns if column != "position"]
    merged = aggregate(
        verdicts, ["position"], *(f"max({field}) AS {field}" for field in fields)
    )
    return operations.join(merged, "position", "left").selectExpr(
        "* EXCEPT (card, other, reason, willing, agreed, moved)",
        "(willing AND agreed) IS TRUE AS accepted",
        """CASE WHEN reason IS NOT NULL THEN reason
                WHEN NOT willing THEN CASE action WHEN 'estate' THEN 'no_wealth'
                                                  WHEN 'cashback' THEN 'not_eligible'
                                                  ELSE 'blocked_or_insufficient' END
                WHEN NOT agreed THEN IF(action = 'estate', 'invalid_heir', 'receiver_unavailable')
           END AS reason""",
        "IF(willing AND agreed, moved, 0) AS moved",
    )
