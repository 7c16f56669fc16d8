"""Approximate aggregates using mergeable sketches: one ledger scan, shuffling only sketches."""

import math

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import day_of, month_of
from tallyhouse.operators.views import IS_SUCCESSFUL
from tallyhouse.plans.relations import aggregate

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A KLL sketch of this size has a rank error below 0.02%. Unlike percentile_approx, it stores
# amounts as integers, so every estimate is a value present in the data.
_QUANTILE_SKETCH_SIZE = 20_000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def approx_active_cards(
    ledger: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct sending cards over each trailing window, for every day with activity."""
    daily_sketches = aggregate(
        ledger.filter("from_card_id IS NOT NULL"),
        [f"{day_of('created_at')} AS day"],
        f"hll_sketch_agg(from_card_id, {_REGISTER_BITS}) AS sketch",
    )
    window_counts = aggregate(
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(window_days) - 1})) AS days_ago"
        ),
        ["date_add(day, days_ago) AS operation_date"],
        *(
            f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE days_ago < {days}))"
            f" AS cards_{days}d"
            for days in window_days
        ),
        "min(days_ago) AS last_traffic",
    )
    return window_counts.filter("last_traffic = 0").drop("last_traffic")


def approx_amount_percentiles(ledger: DataFrame) -> DataFrame:
    """Estimate percentiles of successful transaction amounts per month and transaction type."""
    quantiles = ", ".join(f"{quantile}D" for quantile in _PERCENTILES.values())
    sketch = f"kll_sketch_agg_bigint(amount, {_QUANTILE_SKETCH_SIZE})"
    monthly_stats = aggregate(
        ledger.filter(f"{IS_SUCCESSFUL} AND amount IS NOT NULL"),
        [f"{month_of('created_at')} AS month_start", "transaction_type"],
        "count(*) AS transaction_count",
        f"kll_sketch_get_quantile_bigint({sketch}, array({quantiles})) AS amounts",
    )
    percentile_exprs = (
        f"amounts[{index}] AS {name}" for index, name in enumerate(_PERCENTILES)
    )
    return monthly_stats.selectExpr("* EXCEPT (amounts)", *percentile_exprs)


def approx_busiest_cards(ledger: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the heavy-hitter cards on the sender and receiver sides.

    Returns every card with at least ``min_share`` of a side's rows, and none with less than half
    of that. The frequent-items sketch is sized for an error below a quarter of ``min_share``, and
    the cutoff is midway between the two bounds.
    """
    cutoff = 0.75 * min_share
    unpivoted = ledger.selectExpr(
        "stack(2, 'sender', from_card_id, 'receiver', to_card_id) AS (side, card_id)"
    )
    top_k = aggregate(
        unpivoted.filter("card_id IS NOT NULL"),
        ["side"],
        f"approx_top_k(card_id, {math.ceil(2 / min_share)}, {math.ceil(20 / min_share)}) AS busiest",
        "count(*) AS side_total",
    )
    card_counts = top_k.selectExpr(
        "side", "inline(busiest) AS (card_id, estimated_count)", "side_total"
    )
    return card_counts.filter(f"estimated_count >= {cutoff}D * side_total")
