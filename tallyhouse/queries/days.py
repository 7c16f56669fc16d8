"""Banking day queries: single-day runs, consecutive runs and control total reconciliation."""

import logging
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.clock import timestamp_literal
from tallyhouse.jobs import days
from tallyhouse.plans.relations import aggregate, union_by_name
from tallyhouse.plans.workspace import new_scratch_path
from tallyhouse.queries.defaults import DEFAULT_AS_OF
from tallyhouse.sources.bank import Bank

logger = logging.getLogger(__name__)

_DAY_END = DEFAULT_AS_OF + timedelta(days=1)
_DEFAULT_CUTOFFS = (datetime(2024, 2, 1), datetime(2024, 2, 2))


def bank_day_run(
    spark: SparkSession, folder: str, as_of: datetime = _DAY_END
) -> DataFrame:
    """Run the banking day ending at ``as_of`` and return each card's closing state and activity."""
    return _get_closing_card_states(
        days.bank_day_run(spark, folder, new_scratch_path(spark, "day"), as_of)
    )


def consecutive_bank_days(
    spark: SparkSession, folder: str, cutoffs: tuple[datetime, ...] = _DEFAULT_CUTOFFS
) -> DataFrame:
    """Run one banking day per cutoff, in sequence, and return each card's daily closing state.

    Each day receives the stored requests made from the previous cutoff (inclusive) to its own
    (exclusive). The last day receives all remaining requests.
    """
    initial_bank = Bank.open(spark, folder)
    input_path = folder
    daily_dfs = []
    for cutoff, (start, end) in zip(cutoffs, pairwise([None, *cutoffs[:-1], None])):
        feeds_path = new_scratch_path(spark, "feeds")
        output_path = new_scratch_path(spark, "day")
        for feed in ("money_requests", "service_requests"):
            requests_df = initial_bank[feed].filter(
                f"requested_at >= {timestamp_literal(start)}" if start else "true"
            )
            requests_df = requests_df.filter(
                f"requested_at < {timestamp_literal(end)}" if end else "true"
            )
            requests_df.write.parquet(f"{feeds_path}/{feed}.parquet")
        bank = days.full_bank_day(
            spark, input_path, output_path, cutoff, feeds=feeds_path
        )
        business_date_expr = (
            f"DATE '{(cutoff - timedelta.resolution).date()}' AS business_date"
        )
        daily_dfs.append(
            _get_closing_card_states(bank).selectExpr(business_date_expr, "*")
        )
        input_path = output_path
    return union_by_name(*daily_dfs)


def day_control_totals(
    spark: SparkSession, folder: str, as_of: datetime = _DAY_END
) -> DataFrame:
    """Run and reconcile a banking day, and return balances, movements and difference per owner."""
    output_path = new_scratch_path(spark, "day")
    try:
        days.controlled_bank_day(spark, folder, output_path, as_of)
    except days.ReconciliationError as exc:
        logger.error("the day was not published: %s", exc)
    return Bank.open(spark, f"{output_path}/{days.CONTROLS}")["control_totals"]


def _get_closing_card_states(bank: Bank) -> DataFrame:
    """Return each card's closing state with the latest run's transaction count and cashback."""
    events_df = union_by_name(
        bank.added("money_outcomes").select("card_id", "transaction_id"),
        bank.added("payment_outcomes").select("card_id", "transaction_id"),
        bank.added("cashback_outcomes").select("card_id", "credit"),
        bank.added("service_outcomes")
        .filter("action = 'cashback'")
        .select("card_id", "credit"),
    )
    daily_totals_df = aggregate(
        events_df,
        ["card_id"],
        "count(transaction_id) AS new_transactions",
        "sum(credit) AS cashback",
    )
    closing_state_df = bank.cards.selectExpr("id AS card_id", "balance", "is_blocked")
    return closing_state_df.join(daily_totals_df, "card_id", "left").fillna(0)
