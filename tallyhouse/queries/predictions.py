"""ML model queries, each trained on historical data and applied to later data."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import churn, forecast, fraud_flags, payment_failures, segments
from tallyhouse.plans.workspace import new_scratch_path
from tallyhouse.queries.defaults import DEFAULT_AS_OF, DEFAULT_SEED
from tallyhouse.sources.bank import Bank

_MONTH_START = DEFAULT_AS_OF.replace(day=1, hour=0)


def fraud_flag_model(
    spark: SparkSession, folder: str, cutoff: datetime = _MONTH_START
) -> DataFrame:
    """Predict the fraud flag probability for each transaction at or after the cutoff."""
    bank = Bank.open(spark, folder)
    model_path = new_scratch_path(spark, "fraud-model")
    return fraud_flags.score_transactions(bank.ledger, bank.cards, cutoff, model_path)


def payment_failure_model(
    spark: SparkSession, folder: str, cutoff: datetime = _MONTH_START
) -> DataFrame:
    """Predict the failure probability for each payment due at or after the cutoff."""
    bank = Bank.open(spark, folder)
    model_path = new_scratch_path(spark, "payment-model")
    return payment_failures.score_payments(
        bank.payments, bank.cards, cutoff, model_path
    )


def churn_model(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = DEFAULT_AS_OF - timedelta(days=60),
) -> DataFrame:
    """Predict each recently active customer's churn probability (60 days without card use)."""
    bank = Bank.open(spark, folder)
    model_path = new_scratch_path(spark, "churn-model")
    return churn.score_churn(bank.users, bank.cards, bank.ledger, cutoff, model_path)


def customer_segments(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster customers into five segments by holdings and card usage."""
    bank = Bank.open(spark, folder)
    return segments.customer_segments(bank.users, bank.cards, bank.ledger, seed=seed)


def turnover_forecast(
    spark: SparkSession,
    folder: str,
    first_day: date = DEFAULT_AS_OF.date() - timedelta(days=14),
) -> DataFrame:
    """Return a two-week forecast of daily transfers, withdrawals and deposits, with actuals."""
    return forecast.turnover_forecast(Bank.open(spark, folder).ledger, first_day)
