"""Trace suspect funds through transfers in chronological order."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.clock import to_micros
from tallyhouse.operators.views import filter_money_flows
from tallyhouse.plans.ordered import SliceBoundaries
from tallyhouse.plans.relations import (
    aggregate,
    broadcast_if_small,
    skew_join,
    union_by_name,
)
from tallyhouse.plans.scans import PartitionScan, select_records
from tallyhouse.plans.workspace import ScratchTable, counted, store

_ARRIVAL = "card_id long, at long"


def trace_suspect_funds(ledger: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the first tainted transfer and the tainted transfer count for each receiving card.

    A transfer is tainted if it has a blocked fraud case, or its sender received tainted funds
    strictly earlier, so only each card's earliest arrival time matters. Transfers are bucketed into
    time ranges once. Each iteration scans, in parallel, the ranges where a tainted transfer would
    produce a new or earlier arrival, following chains of any length within each range. The number
    of iterations is bounded by the number of ranges, and each carries forward only its new arrivals
    and the remaining candidate transfers.
    """
    blocked_ids = cases.filter("status = 'blocked'").selectExpr("transaction_id AS id")
    flows = filter_money_flows(ledger).selectExpr(
        "* EXCEPT (amount)", f"{to_micros('created_at')} AS at"
    )
    seeds = store(
        flows.join(broadcast_if_small(*counted(blocked_ids)), "id", "left_semi")
    )
    scan = PartitionScan(_spread, {"arrival": _ARRIVAL})
    all_arrivals = ScratchTable(flows.sparkSession, _ARRIVAL)
    arrivals = all_arrivals.add(seeds.selectExpr("to_card_id AS card_id", "at"))
    candidates = _with_period(flows)
    while True:
        candidates = store(_filter_candidate_transfers(candidates, arrivals))
        (active_periods,) = (
            candidates.filter("tainted").selectExpr("collect_set(period)").first()
        )
        if not active_periods:
            break
        sorted_transfers = (
            candidates.filter(col("period").isin(active_periods))
            .repartition("period")
            .sortWithinPartitions("at")
            .select("at", "from_card_id", "to_card_id", "tainted")
        )
        arrivals = all_arrivals.add(select_records(scan(sorted_transfers), "arrival"))
    senders = store(
        aggregate(
            all_arrivals.read(), ["card_id AS from_card_id"], "min(at) AS reached"
        )
    )
    propagates_taint = f"reached < {to_micros('created_at')}"
    tainted = union_by_name(
        skew_join(flows, senders, "from_card_id", "inner").filter(propagates_taint),
        skew_join(seeds, senders, "from_card_id").filter(
            f"({propagates_taint}) IS NOT TRUE"
        ),
    )
    receiver_stats = aggregate(
        tainted,
        ["to_card_id"],
        "min(struct(created_at, id)) AS first",
        "count(*) AS transfers",
    )
    return receiver_stats.selectExpr(
        "to_card_id AS card_id",
        "first.created_at AS reached_at",
        "first.id AS via_transaction_id",
        "transfers AS tainted_received",
    )


def _filter_candidate_transfers(transfers: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Keep transfers that could taint a card earlier, and derive ``tainted`` from the arrivals.

    A candidate precedes its receiver's arrival, and follows either its sender's arrival or another
    candidate transfer to its sender. Arrival times only decrease, so all other transfers can be
    pruned permanently.
    """
    incoming = union_by_name(
        arrivals.selectExpr("*", "at AS reached"),
        transfers.selectExpr("to_card_id AS card_id", "at"),
    )
    card_times = store(
        aggregate(
            incoming, ["card_id"], "min(reached) AS reached", "min(at) AS soonest"
        )
    )
    receivers = card_times.filter("reached IS NOT NULL").selectExpr(
        "card_id AS to_card_id", "reached"
    )
    senders = card_times.withColumnRenamed("card_id", "from_card_id")
    before_arrival = skew_join(transfers, receivers, "to_card_id").filter(
        "reached IS NULL OR at < reached"
    )
    candidates = skew_join(
        before_arrival.drop("reached"), senders, "from_card_id", "inner"
    ).filter("soonest < at")
    return candidates.selectExpr(
        "period", "at", "from_card_id", "to_card_id", "reached < at AS tainted"
    )


def _with_period(transfers: DataFrame) -> DataFrame:
    """Bucket transfers into balanced time ranges (``period``), at most one per shuffle partition."""
    constant_key, order_by = ["0"], ["at", "id"]
    boundaries = SliceBoundaries.sample(transfers, constant_key, order_by)
    num_periods = transfers.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return boundaries.assign(transfers, constant_key, order_by).selectExpr(
        "* EXCEPT (slice)",
        f"slice * {num_periods}L div {boundaries.count + 1} AS period",
    )


def _spread(transfers: Iterable[tuple]) -> Iterator[tuple[str, tuple]]:
    """Yield each card's first tainted arrival within one range of time-ordered transfers."""
    arrival_times: dict[int, int] = {}
    for timestamp, sender, receiver, is_tainted in transfers:
        if receiver not in arrival_times and (
            is_tainted or arrival_times.get(sender, timestamp) < timestamp
        ):
            arrival_times[receiver] = timestamp
            yield "arrival", (receiver, timestamp)
