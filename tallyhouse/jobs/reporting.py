"""Jobs that generate, publish and restate reports."""

from datetime import datetime

from pyspark.sql import SparkSession

from tallyhouse.operators import reports
from tallyhouse.operators.services import statuses
from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.run import Run


def period_reports(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: datetime,
    report_types: tuple[str, ...] = tuple(reports.REPORT_PERIODS),
) -> Bank:
    """Append daily, weekly or monthly turnover reports to ``reports``, once per ``as_of``."""

    def build_reports(bank: Bank) -> Changes:
        return reports.file_reports(bank, as_of, report_types)

    idempotency_key = f"{as_of} {sorted(report_types)}"
    return Run(spark, source, output).step(
        "period_reports", build_reports, idempotency_key
    )


def publish_reports(
    spark: SparkSession, source: str, output: str, as_of: datetime
) -> Bank:
    """Publish the ten standard reports atomically and register each as a temporary view.

    Every run is a full refresh from the source. The previous reports stay visible until it commits.
    """
    standard_reports = reports.build_standard_reports(Bank.open(spark, source), as_of)
    snapshot = Run(spark, None, output).publish(Changes(replace=standard_reports))
    snapshot.create_views()
    return snapshot


def restate_daily_summary(
    spark: SparkSession, source: str, output: str, feeds: str | None = None
) -> Bank:
    """Store the ledger's ``daily_summary``, then restate the days with pending status changes."""

    def summarize(bank: Bank) -> Changes:
        return Changes(replace={"daily_summary": reports.daily_summary(bank.ledger)})

    def restate(bank: Bank) -> Changes:
        requests = bank.pending("service_requests", "request_type = 'status'")
        return statuses.restate_daily_summary(bank, requests)

    run = Run(spark, source, output, feeds)
    run.step("store_daily_summary", summarize)
    return run.step("restate_daily_summary", restate)
