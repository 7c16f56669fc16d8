"""Sketch and sample estimates match the exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from tallyhouse import Bank
from tallyhouse.operators.analytics.audit import audit_sample
from tallyhouse.queries import analytics, investigations
from tests.support.tables import to_multiset, collect_by_key, read_bank, collect_records


def read_ledger(bank_path: str) -> list[dict]:
    return read_bank(bank_path)["card_transactions"]


def test_active_card_estimates_are_within_five_percent(spark, any_bank):
    cards_by_day = defaultdict(set)
    for row in read_ledger(any_bank):
        if row["from_card_id"] is not None:
            cards_by_day[row["created_at"].date()].add(row["from_card_id"])
    result_df = analytics.approx_active_cards(spark, any_bank)
    estimates = collect_by_key(result_df, *result_df.columns)
    assert estimates.keys() == cards_by_day.keys()
    for day, window_estimates in estimates.items():
        for window_days, estimate in zip((1, 7, 30), window_estimates):
            exact = len(
                set().union(
                    *(
                        cards_by_day.get(day - timedelta(n), ())
                        for n in range(window_days)
                    )
                )
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, any_bank):
    amounts_by_group = defaultdict(list)
    for row in read_ledger(any_bank):
        if row["status"] == "success" and row["amount"] is not None:
            month = row["created_at"].date().replace(day=1)
            amounts_by_group[month, row["transaction_type"]].append(row["amount"])
    results = collect_records(analytics.approx_amount_percentiles(spark, any_bank))
    assert len(results) == len(amounts_by_group)
    for row in results:
        amounts = sorted(amounts_by_group[row["month_start"], row["transaction_type"]])
        size = len(amounts)
        tolerance = 0.0005 * len(amounts) + 1
        assert row["transaction_count"] == size
        for column, quantile in dict(p50=0.5, p90=0.9, p99=0.99, p999=0.999).items():
            min_rank = bisect_left(amounts, row[column]) + 1
            max_rank = bisect_right(amounts, row[column])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def test_busiest_cards_include_heavy_hitters_and_exclude_infrequent_cards(
    spark, any_bank
):
    result_df = analytics.approx_busiest_cards(spark, any_bank)
    for side, column in dict(sender="from_card_id", receiver="to_card_id").items():
        counts = Counter(
            row[column] for row in read_ledger(any_bank) if row[column] is not None
        )
        total = counts.total()
        estimates = collect_by_key(
            result_df.filter(f"side = '{side}'"),
            "card_id",
            "estimated_count",
            "side_total",
        )
        assert estimates.keys() >= {
            card_id for card_id, count in counts.items() if count >= 0.002 * total
        }
        for card_id, (estimate, side_total) in estimates.items():
            assert side_total == total
            assert abs(estimate - counts[card_id]) <= 0.001 * total <= counts[card_id]


def test_audit_sample_includes_all_high_risk_rows_and_one_percent_of_others(
    spark, any_bank
):
    ledger = read_ledger(any_bank)
    high_risk_ids = {
        row["id"]
        for row in ledger
        if row["is_flagged"] or (row["amount"] or 0) >= 1.5e8
    }
    weights = collect_by_key(
        investigations.audit_sample(spark, any_bank), "transaction_id", "weight"
    )
    assert {
        transaction_id for transaction_id, weight in weights.items() if weight == 1
    } == high_risk_ids
    low_risk_count = len(ledger) - len(high_risk_ids)
    assert abs(Counter(weights.values())[100] - low_risk_count / 100) <= 5 * math.sqrt(
        low_risk_count * 0.0099
    )


def test_audit_sample_is_stable_across_repartitioning_and_appends(spark, sample_bank):
    ledger_df = Bank.open(spark, sample_bank).ledger
    subset_sample_df = audit_sample(
        ledger_df.filter("id < 20000").repartition(5), seed=42
    )
    assert to_multiset(subset_sample_df) == to_multiset(
        audit_sample(ledger_df, seed=42).filter("transaction_id < 20000")
    )
    assert to_multiset(subset_sample_df) != to_multiset(
        audit_sample(ledger_df.filter("id < 20000"), seed=43)
    )
