"""Update transaction statuses in the ledger and record each update in the audit log."""

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import day_of
from tallyhouse.operators.reports import daily_summary
from tallyhouse.plans.ordered import Timelines
from tallyhouse.plans.relations import (
    aggregate,
    broadcast_if_small,
    skew_join,
    prefilter_by_keys,
    upsert,
)
from tallyhouse.plans.workspace import counted, materialize
from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.schemas import LEDGER

# Audit message for a status update. Evaluates to null if either status is null.
AUDIT_MESSAGE = "concat('Transaction status changed: ', old_status, '->', new_status)"


def compute_status_updates(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each request's outcome, with the ``old_status`` it replaced and an ``is_final`` flag."""
    updates, update_count = counted(
        requests.select("seq", "requested_at", "transaction_id", "new_status")
    )
    stored_statuses = ledger.selectExpr(
        "id AS transaction_id",
        "struct(status AS value) AS stored",
        f"{day_of('created_at')} AS day",
    )
    stored_statuses = prefilter_by_keys(
        stored_statuses, updates.select("transaction_id"), update_count
    )
    timelines = Timelines.of(
        updates, ["transaction_id"], ["requested_at", "seq"]
    ).neighbours(
        "lag(struct(new_status AS value)) OVER ({window}) AS previous",
        "lead(seq) OVER ({window}) IS NULL AS is_final",
        before=1,
        after=1,
    )
    return skew_join(timelines.rows, stored_statuses, "transaction_id").selectExpr(
        "* EXCEPT (previous, stored)",
        "'status' AS action",
        "stored IS NOT NULL AS accepted",
        "IF(stored IS NULL, 'unknown_transaction', NULL) AS reason",
        "IF(stored IS NULL, NULL, coalesce(previous, stored).value) AS old_status",
    )


def get_final_statuses(requests: DataFrame) -> DataFrame:
    """Return the latest status update per transaction ``id``, with a broadcast hint if small."""
    latest_expr = "max(struct(requested_at, seq, new_status)) AS last_write"
    return broadcast_if_small(
        *counted(aggregate(requests, ["transaction_id AS id"], latest_expr))
    )


def with_final_statuses(ledger: DataFrame, final: DataFrame) -> DataFrame:
    """Apply the final statuses to the ledger. A null status also overwrites the stored value."""
    return ledger.join(final, "id", "left").selectExpr(
        "* EXCEPT (status, last_write)",
        "IF(last_write IS NULL, status, last_write.new_status) AS status",
    )


def apply_status_updates(bank: Bank, requests: DataFrame) -> Changes:
    """Apply status updates in ``(requested_at, seq)`` order and log each one, including no-ops.

    Only the days that contain affected transactions are rewritten.
    """
    outcomes = materialize(compute_status_updates(requests, bank.ledger))
    affected = outcomes.selectExpr("collect_set(day) AS days").first()
    accepted = outcomes.filter("accepted")
    audit_logs = accepted.selectExpr(
        "transaction_id", f"{AUDIT_MESSAGE} AS message", "requested_at AS created_at"
    )
    update_statuses = partial(with_final_statuses, final=get_final_statuses(accepted))
    records = Changes(append={"audit_logs": audit_logs, "service_outcomes": outcomes})
    return bank.rewrite_days(affected["days"], update_statuses) + records


def restate_daily_summary(bank: Bank, requests: DataFrame) -> Changes:
    """Recompute the stored ``daily_summary`` for the days affected by status requests.

    ``restated_days`` lists those days with their volume before and after.
    """
    date_expr = f"{day_of('created_at')} AS operation_date"
    final_statuses = get_final_statuses(requests)
    days, day_count = counted(
        aggregate(
            bank.ledger.join(final_statuses, "id", "left_semi"),
            [date_expr],
            "count(*) AS updates",
        )
    )
    affected_dates = {row.operation_date.isoformat() for row in days.collect()}
    pruned_ledger = bank.read(LEDGER, bank.ledger_paths(affected_dates.__contains__))
    affected_rows = pruned_ledger.selectExpr("*", date_expr).join(
        broadcast_if_small(days, day_count), "operation_date", "left_semi"
    )
    new_summary = materialize(
        daily_summary(with_final_statuses(affected_rows, final_statuses))
    )
    old_volumes = bank["daily_summary"].selectExpr(
        "operation_date", "successful_volume AS old_volume"
    )
    comparison = (
        new_summary.join(days, "operation_date")
        .join(old_volumes, "operation_date", "left")
        .selectExpr(
            "operation_date",
            "updates AS updated_transactions",
            "coalesce(old_volume, 0) AS old_volume",
            "successful_volume AS new_volume",
        )
    )
    merged_summary = upsert(bank["daily_summary"], new_summary, "operation_date")
    return Changes(
        replace={"daily_summary": merged_summary, "restated_days": comparison}
    )
