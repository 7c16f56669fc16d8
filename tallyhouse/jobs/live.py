"""Structured Streaming job that processes files as they arrive in a landing directory."""

from functools import partial

from pyspark.sql import SparkSession

from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.run import Run
from tallyhouse.streaming import alerts, reports, requests
from tallyhouse.streaming.feeds import process_available, read_feed

_POLICY_STREAMS = {
    "large_alerts": (alerts.large_alerts, "card_transactions"),
    "velocity_alerts": (alerts.velocity_alerts, "card_transactions"),
    "anomaly_alerts": (alerts.anomaly_alerts, "card_transactions"),
    "settlement": (requests.settlement, "money_requests"),
    "ledger_intake": (requests.ledger_intake, "card_transactions"),
    "account_upkeep": (requests.account_upkeep, "card_changes"),
}

# Maps each stream name to its builder function and input feeds.
STREAMS = _POLICY_STREAMS | {
    "daily_summary": (reports.daily_summary, "card_transactions"),
    "rolling_report": (reports.rolling_report, "card_transactions"),
    "fraud_monitor": (reports.fraud_monitor, "card_transactions", "fraud_cases"),
    "request_intake": (requests.request_intake, "money_requests"),
}


def follow_feed(
    spark: SparkSession,
    stream: str,
    inbox: str,
    output: str,
    source: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    policy: Policy = DEFAULT_POLICY,
    verify_codes: bool = False,
) -> Bank:
    """Run a streaming query over the inbox directory, resuming from the last checkpoint.

    Stops after processing all available files unless ``every`` sets a trigger interval. Streams
    that look up cards or customers require a bank snapshot as ``source``.
    """
    build_writer, *tables = STREAMS[stream]
    if stream in _POLICY_STREAMS:
        build_writer = partial(build_writer, policy=policy)
    if stream == "settlement":
        build_writer = partial(build_writer, verify_codes=verify_codes)
    run = Run(spark, source, output)
    feeds = (
        read_feed(spark, f"{inbox}/{table}", table, files_per_batch) for table in tables
    )
    writer = build_writer(*feeds, run)
    if every:
        writer.trigger(processingTime=every).start().awaitTermination()
    else:
        process_available(writer)
    return run.bank
