"""Jobs that process back-office requests."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.services import (
    blocks,
    cashback,
    estates,
    loans,
    replay,
    statuses,
)
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.run import Run


def _process_service_requests(
    run: Run, request_type: str, handler: Callable[[Bank, DataFrame], Changes]
) -> Bank:
    def process_pending(bank: Bank) -> Changes:
        return handler(
            bank, bank.pending("service_requests", f"request_type = '{request_type}'")
        )

    return run.step(f"serve_{request_type}", process_pending)


def emergency_block(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    feeds: str | None = None,
) -> Bank:
    """Block reported cards and record a block event and a log entry for each request."""
    handler = partial(blocks.emergency_block, policy=policy)
    return _process_service_requests(
        Run(spark, source, output, feeds), "block", handler
    )


def issue_loans(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    feeds: str | None = None,
) -> Bank:
    """Disburse loans and schedule their repayments."""
    handler = partial(loans.issue_loans, policy=policy)
    return _process_service_requests(Run(spark, source, output, feeds), "loan", handler)


def apply_cashback(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    feeds: str | None = None,
) -> Bank:
    """Pay cashback claims, at most once per transaction."""
    handler = partial(cashback.apply_cashback, policy=policy)
    return _process_service_requests(
        Run(spark, source, output, feeds), "cashback", handler
    )


def cashback_run(
    spark: SparkSession, source: str, output: str, policy: Policy = DEFAULT_POLICY
) -> Bank:
    """Pay standard cashback exactly once for each successful, unflagged transaction."""
    return pay_cashback(Run(spark, source, output), policy)


def pay_cashback(
    run: Run, policy: Policy, idempotency_key: object = "", alone: bool = True
) -> Bank:
    """Execute the :func:`cashback_run` steps within an existing run.

    As part of a larger job (``alone=False``), outcomes are recorded only for cashback that is paid.
    """
    evaluate = partial(cashback.judge_cashback_run, policy=policy, paid_only=not alone)
    run.step("judge_cashback", evaluate, idempotency_key, visible=False)
    pay = partial(cashback.pay_cashback_run, policy=policy)
    return run.step("pay_cashback", pay, idempotency_key, visible=alone)


def settle_estates(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    feeds: str | None = None,
) -> Bank:
    """Transfer each deceased customer's funds to an heir and close the accounts."""
    handler = partial(estates.settle_estates, policy=policy)
    return _process_service_requests(
        Run(spark, source, output, feeds), "estate", handler
    )


def apply_status_updates(
    spark: SparkSession, source: str, output: str, feeds: str | None = None
) -> Bank:
    """Update transaction statuses in the ledger and log each update."""
    return _process_service_requests(
        Run(spark, source, output, feeds), "status", statuses.apply_status_updates
    )


def replay_all_requests(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    feeds: str | None = None,
) -> Bank:
    """Apply money and back-office requests together in chronological order."""
    replay_requests = partial(replay.replay_pending, policy=policy)
    return Run(spark, source, output, feeds).step(
        "replay_all_requests", replay_requests
    )
