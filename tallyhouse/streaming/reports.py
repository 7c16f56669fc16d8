"""Incrementally updated streaming reports. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators import reports
from tallyhouse.operators.analytics import turnover
from tallyhouse.plans.relations import union_by_name, upsert
from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.run import Run
from tallyhouse.streaming.feeds import build_snapshot_writer


def daily_summary(transactions: DataFrame, run: Run) -> DataStreamWriter:
    """Upsert each batch's updated daily totals into ``daily_summary``. State is one row per day."""

    def upsert_batch(bank: Bank, daily_df: DataFrame) -> Changes:
        if "daily_summary" in bank:
            daily_df = upsert(bank["daily_summary"], daily_df, "operation_date")
        return Changes(replace={"daily_summary": daily_df})

    updates_df = reports.daily_summary(transactions)
    return build_snapshot_writer(
        updates_df, run, "daily_summary", upsert_batch
    ).outputMode("update")


def rolling_report(
    transactions: DataFrame, run: Run, length_hours: int = 24
) -> DataStreamWriter:
    """Maintain ``rolling_report`` for every window that starts on the hour.

    The stream aggregates by hour, and windows are rolled up from those totals; a sliding window
    aggregation would duplicate every transaction once per window.
    """

    def upsert_batch(bank: Bank, hourly_df: DataFrame) -> Changes:
        if "hourly_totals" in bank:
            hourly_df = upsert(bank["hourly_totals"], hourly_df, "hour_start")
        rolling_df = turnover.rolling_report(hourly_df, length_hours)
        return Changes(
            replace={"hourly_totals": hourly_df, "rolling_report": rolling_df}
        )

    updates_df = turnover.hourly_totals(transactions)
    return build_snapshot_writer(
        updates_df, run, "rolling_report", upsert_batch
    ).outputMode("update")


def fraud_monitor(
    transactions: DataFrame, cases: DataFrame, run: Run
) -> DataStreamWriter:
    """Append to ``fraudulent_activities`` once both a flagged transaction and its case arrive.

    Either side can arrive arbitrarily late, so both are stored in tables and each batch is joined
    to the other side's history.
    """
    flagged_df = reports.flagged_transactions(transactions)
    findings_df = reports.case_findings(cases)

    def join_batch(bank: Bank, batch_df: DataFrame) -> Changes:
        new_flags_df = batch_df.filter("is_flag").select(*flagged_df.columns)
        new_cases_df = batch_df.filter("is_flag IS NULL").select(*findings_df.columns)
        join_pairs = [(new_flags_df, new_cases_df)]
        if "flags_seen" in bank:
            join_pairs += [
                (new_flags_df, bank["cases_seen"]),
                (bank["flags_seen"], new_cases_df),
            ]
        matched_df = union_by_name(
            *(
                flags_df.join(cases_df, "transaction_id")
                for flags_df, cases_df in join_pairs
            )
        )
        return Changes(
            append={
                "fraudulent_activities": reports.with_sender_details(
                    matched_df, bank.cards, bank.users
                ),
                "flags_seen": new_flags_df,
                "cases_seen": new_cases_df,
            }
        )

    combined_df = union_by_name(
        flagged_df.selectExpr("*", "true AS is_flag"), findings_df
    )
    return build_snapshot_writer(combined_df, run, "fraud_monitor", join_batch)
