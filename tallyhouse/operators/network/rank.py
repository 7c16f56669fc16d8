"""PageRank on the transfer graph, weighted by amount.

Cards are hash-partitioned into *blocks*. In each iteration, blocks exchange plain arrays whose
*slots* are in a precomputed order known to both sides, so no card ids are shuffled. A slot holds
the summed contributions to one receiver. A high-degree sender instead fills one slot per block,
which the receiving block distributes. This avoids task skew from both high in-degree cards
(merchants) and high out-degree cards (payroll).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.operators.views import filter_money_flows
from tallyhouse.plans.relations import aggregate, skew_join, union_by_name
from tallyhouse.plans.scans import estimate_scan_tasks, ship_module
from tallyhouse.plans.workspace import counted, measured, store

_STEPS_PER_CHECK = 4
_BUSY_SENDER_EDGES = 50_000
_EDGES_PER_BLOCK = 500_000

_BLOCK = (
    "block int, cards array<long>, peers array<int>, first_slots array<int>,"
    " out_card array<int>, out_slot array<int>, out_share array<double>,"
    " in_card array<int>, in_slot array<int>, in_share array<double>"
)
_PARCEL = "block int, source int, amounts array<double>, gain double"

# Sentinel source id for the message that carries a block's own visits to its next iteration.
_VISITS = -1


def card_flow_rank(
    ledger: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute each card's PageRank score to within a relative error of ``tolerance``.

    Teleportation is uniform, so the scores are proportional to the solution of
    ``visits = 1 + damping * (incoming visits)``. If the next iteration would add at most
    ``tolerance`` to every card, all remaining iterations add at most that *fraction* of any card's
    visits, so the stopping criterion guarantees the error bound. Dangling nodes (cards that send
    nothing, such as merchants) propagate nothing and do not delay convergence.

    Edges are partitioned once, and each iteration shuffles at most one value per edge and card.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    edges, edge_count = counted(
        aggregate(
            filter_money_flows(ledger),
            ["from_card_id AS sender", "to_card_id AS receiver"],
            "sum(CAST(amount AS DOUBLE)) AS amount",
        ),
        keep=store,
    )
    block_count = max(
        estimate_scan_tasks(ledger.sparkSession, edge_count),
        edge_count // _EDGES_PER_BLOCK,
    )
    ship_module(_pack_block_links)
    packed = (
        _build_block_links(edges, damping, block_count)
        .groupBy("block")
        .applyInArrow(_pack_block_links, _BLOCK)
    )
    blocks = packed.repartition(block_count, "block").persist()
    # Materialize the cache first; joins can only reuse its partitioning once it is populated.
    blocks.count()

    def run_iteration(messages: DataFrame) -> DataFrame:
        inbox_expr = (
            "sort_array(collect_list(struct(source, amounts))).amounts AS inbox"
        )
        inboxes = aggregate(
            messages.repartition(block_count, "block"), ["block"], inbox_expr
        )
        return blocks.join(inboxes.hint("shuffle_hash"), "block").mapInArrow(
            _propagate_rank, _PARCEL
        )

    messages, max_delta = blocks.mapInArrow(_propagate_rank, _PARCEL), 1.0
    while max_delta > tolerance:
        for _ in range(_STEPS_PER_CHECK):
            messages = run_iteration(messages)
        messages, metrics = measured(messages, "coalesce(max(gain), 0) AS largest_gain")
        max_delta = metrics["largest_gain"]
    visits = run_iteration(messages).filter(f"source = {_VISITS}").hint("shuffle_hash")
    scores, metrics = measured(
        blocks.join(visits, "block").selectExpr("inline(arrays_zip(cards, amounts))"),
        "coalesce(sum(amounts), 1) AS all_visits",
        keep=store,
    )
    blocks.unpersist()
    return scores.selectExpr(
        "cards AS card_id", f"amounts / {metrics['all_visits']!r}D AS score"
    )


def _build_block_links(edges: DataFrame, damping: float, block_count: int) -> DataFrame:
    """Build card-to-slot and slot-to-card links, weighted by ``share``, in each card's ``block``.

    For a given block and ``peer``, a slot is identified by ``busy`` and ``key``.
    """
    is_high_degree = f"count(*) > {_BUSY_SENDER_EDGES} AS busy"
    senders = aggregate(edges, ["sender"], "sum(amount) AS sent", is_high_degree)
    links = skew_join(edges, senders, "sender", "inner").selectExpr(
        "busy",
        "IF(busy, sender, receiver) AS key",
        "IF(busy, receiver, sender) AS card",
        f"{damping}D * amount / sent AS share",
    )
    key_block, card_block = (
        f"int(pmod(xxhash64({column}), {block_count}))" for column in ("key", "card")
    )
    slots = links.selectExpr("busy", "key", f"{card_block} AS peer").distinct()
    return union_by_name(
        links.selectExpr(
            "*", f"{card_block} AS block", f"{key_block} AS peer", "NOT busy AS sends"
        ),
        slots.selectExpr(
            "*", f"{key_block} AS block", "key AS card", "1D AS share", "busy AS sends"
        ),
    )


def _pack_block_links(links: pa.Table) -> pa.Table:
    """Pack one block's links into a single row, encoding cards and slots as array indices."""
    slot_columns = ("peer", "busy", "key")
    links = links.sort_by([(name, "ascending") for name in slot_columns])
    columns = {name: links[name].to_numpy() for name in links.column_names}
    cards, card_indices = np.unique(columns["card"], return_inverse=True)
    arrays = {"cards": cards.astype(np.int64)}
    for direction, mask in (("out", columns["sends"]), ("in", ~columns["sends"])):
        slot_keys = np.column_stack([columns[name][mask] for name in slot_columns])
        slots = np.zeros(len(slot_keys), np.int32)
        slots[1:] = (slot_keys[1:] != slot_keys[:-1]).any(axis=1).cumsum()
        if direction == "out":
            peers, first_indices = np.unique(columns["peer"][mask], return_index=True)
            arrays |= {"peers": peers, "first_slots": slots[first_indices]}
        arrays[f"{direction}_card"] = card_indices[mask].astype(np.int32)
        arrays[f"{direction}_slot"] = slots
        arrays[f"{direction}_share"] = columns["share"][mask]
    list_arrays = {
        name: pa.ListArray.from_arrays([0, len(arr)], arr)
        for name, arr in arrays.items()
    }
    return pa.table({"block": columns["block"][:1], **list_arrays})


def _propagate_rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add incoming contributions to each block's visits and propagate that delta (initially 1)."""
    for batch in batches:
        for row in zip(*batch.columns):
            fields = dict(zip(batch.column_names, row))
            block = fields.pop("block").as_py()
            inbox = fields.pop("inbox", None)
            arrays = {name: values.values.to_numpy() for name, values in fields.items()}
            visits = delta = np.ones(len(arrays["cards"]))
            if inbox is not None:
                visits, slots = np.split(
                    inbox.values.flatten().to_numpy(), [len(visits)]
                )
                incoming = arrays["in_share"] * slots[arrays["in_slot"]]
                delta = np.bincount(arrays["in_card"], incoming, len(visits))
                visits = visits + delta
            sender_deltas = delta[arrays["out_card"]]
            outgoing = np.bincount(
                arrays["out_slot"], arrays["out_share"] * sender_deltas
            )
            offsets = [
                0,
                *(len(visits) + arrays["first_slots"]).tolist(),
                len(visits) + len(outgoing),
            ]
            peers = arrays["peers"].tolist()
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array([block, *peers], pa.int32()),
                    "source": pa.array([_VISITS] + [block] * len(peers), pa.int32()),
                    "amounts": pa.ListArray.from_arrays(
                        offsets, np.concatenate([visits, outgoing])
                    ),
                    "gain": [float(sender_deltas.max(initial=0))] * (len(peers) + 1),
                }
            )
