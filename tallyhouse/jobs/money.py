"""Jobs that settle transfers, ATM requests and scheduled payments."""

from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from tallyhouse.operators.reports import file_reports
from tallyhouse.operators.settlement import requests
from tallyhouse.operators.settlement.screening import (
    IS_ATM_REQUEST,
    IS_TRANSFER_REQUEST,
)
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.run import Run


def daily_close(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> Bank:
    """Collect due payments, then write the daily report, which includes them."""
    return close_day(Run(spark, source, output), as_of, policy)


def close_day(run: Run, as_of: datetime, policy: Policy, visible: bool = True) -> Bank:
    """Execute the :func:`daily_close` steps within an existing run."""
    _run_payment_collection(run, as_of, policy, visible=False)
    build_report = partial(file_reports, as_of=as_of, report_types=["daily"])
    return run.step("daily_report", build_report, as_of, visible)


def _run_payment_collection(
    run: Run, as_of: datetime, policy: Policy, visible: bool
) -> Bank:
    def collect_payments(bank: Bank) -> Changes:
        return requests.collect_payments(bank, as_of, policy)

    return run.step("collect_payments", collect_payments, as_of, visible)


def process_scheduled_payments(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> Bank:
    """Collect due payments and mark each completed or failed. A failure does not block the rest."""
    return _run_payment_collection(
        Run(spark, source, output), as_of, policy, visible=True
    )


def settle_transfers(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    verify_codes: bool = False,
    feeds: str | None = None,
) -> Bank:
    """Settle pending transfers with sequential semantics, optionally verifying one-time codes."""

    def settle(bank: Bank) -> Changes:
        transfers = bank.pending("money_requests", IS_TRANSFER_REQUEST)
        return requests.settle_money_requests(bank, transfers, policy, verify_codes)

    return Run(spark, source, output, feeds).step("settle_transfers", settle)


def settle_atm(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    feeds: str | None = None,
) -> Bank:
    """Settle pending ATM withdrawals and deposits in order."""

    def settle(bank: Bank) -> Changes:
        return requests.settle_money_requests(
            bank, bank.pending("money_requests", IS_ATM_REQUEST), policy
        )

    return Run(spark, source, output, feeds).step("settle_atm", settle)


def post_transfers(
    spark: SparkSession, source: str, output: str, feeds: str | None = None
) -> Bank:
    """Post pending transfers as pre-approved, skipping validation and rules."""

    def post(bank: Bank) -> Changes:
        return requests.post_transfers(
            bank, bank.pending("money_requests", IS_TRANSFER_REQUEST)
        )

    return Run(spark, source, output, feeds).step("post_transfers", post)
