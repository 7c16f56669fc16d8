"""End-to-end daily batch jobs and the reconciliation checks that gate publishing."""

from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from tallyhouse.jobs.money import close_day
from tallyhouse.jobs.services import pay_cashback
from tallyhouse.operators.controls import control_totals
from tallyhouse.operators.services.replay import replay_pending
from tallyhouse.operators.settlement.requests import settle_money_requests
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.run import Run

# Subdirectory of the ``controlled_bank_day`` output that holds the ``control_totals`` snapshot.
CONTROLS = "controls"

_OWNERS_NAMED = 20


class ReconciliationError(RuntimeError):
    """Raised when owners' balance changes do not reconcile with the day's records."""


def bank_day_run(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
    feeds: str | None = None,
) -> Bank:
    """Run the daily batch: settlement, cashback, scheduled payments and the daily report."""
    return _run_daily_money_steps(
        Run(spark, source, output, feeds), as_of, policy, visible=True
    )


def full_bank_day(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
    feeds: str | None = None,
) -> Bank:
    """Run the daily batch, processing money and back-office requests in one ordered sequence.

    The next day's run uses this output as its source, with its own ``feeds``.
    """
    run = Run(spark, source, output, feeds)
    run.step(
        "replay_all_requests",
        partial(replay_pending, policy=policy),
        as_of,
        visible=False,
    )
    pay_cashback(run, policy, as_of, alone=False)
    return close_day(run, as_of, policy)


def controlled_bank_day(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
    feeds: str | None = None,
) -> Bank:
    """Run the daily batch and publish it only if every owner's balance reconciles.

    Control totals are always published to ``<output>/controls``. On a mismatch, this raises
    :class:`ReconciliationError` and the source remains the current snapshot.
    """
    run = Run(spark, source, output, feeds)
    closing = _run_daily_money_steps(run, as_of, policy, visible=False)
    _reconcile(Bank.open(spark, source), closing, f"{output}/{CONTROLS}", as_of)
    return run.step("release", lambda _: Changes(), as_of)


def reconcile_snapshots(
    spark: SparkSession, source: str, closing: str, output: str
) -> Bank:
    """Publish control totals for a day's opening and closing snapshots, and fail on a mismatch."""
    before = Bank.open(spark, source)
    after = Bank.open(spark, closing)
    return _reconcile(before, after, output, (source, closing))


def _run_daily_money_steps(
    run: Run, as_of: datetime, policy: Policy, visible: bool
) -> Bank:
    def settle(bank: Bank) -> Changes:
        return settle_money_requests(bank, bank.pending("money_requests"), policy)

    run.step("settle_calls", settle, as_of, visible=False)
    pay_cashback(run, policy, as_of, alone=False)
    return close_day(run, as_of, policy, visible)


def _reconcile(opening: Bank, closing: Bank, output: str, occasion: object) -> Bank:
    def compute_totals(_: Bank) -> Changes:
        return Changes(replace={"control_totals": control_totals(opening, closing)})

    controls = Run(closing.spark, None, output).step(
        "reconcile", compute_totals, occasion
    )
    mismatches = (
        controls["control_totals"]
        .filter("difference <> 0")
        .select("user_id", "difference")
    )
    if sample_rows := mismatches.orderBy("user_id").take(_OWNERS_NAMED):
        raise ReconciliationError(
            f"{mismatches.count()} owners differ, among them {dict(sample_rows)}; all are in {output}"
        )
    return controls
