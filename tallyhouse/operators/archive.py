"""Move old, settled ledger rows and their fraud cases and audit logs to the archive tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import day_of, timestamp_literal
from tallyhouse.functions.money import total
from tallyhouse.operators.reports import REPORT_PERIODS
from tallyhouse.operators.rules.tails import last_rows
from tallyhouse.plans.relations import aggregate, skew_join, union_by_name
from tallyhouse.plans.workspace import store
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.schemas import ARCHIVE_TABLES, LEDGER

_IS_ARCHIVED = "verdict = 'archived'"
_CHILD_TABLE_COUNT_COLUMNS = {"fraud_cases": "case_count", "audit_logs": "log_count"}
_SHORTEST_MONTH = timedelta(days=28)


def archive_old_rows(
    bank: Bank, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> Changes:
    """Archive rows that neither the period reports nor the fraud rules need after ``as_of``.

    ``archive_report`` counts rows per day and verdict. Recent ledger partitions are not rewritten.
    """
    cutoff = f"{timestamp_literal(as_of)} - INTERVAL {REPORT_PERIODS['monthly']}"
    max_partition_date = (as_of - _SHORTEST_MONTH).date().isoformat()
    paths = bank.ledger_paths(lambda day: day <= max_partition_date)
    cases = bank.or_empty("fraud_cases")
    classified = store(_with_verdicts(bank.read(LEDGER, paths), cases, cutoff, policy))
    to_archive = classified.filter(_IS_ARCHIVED)
    changes = Changes(
        rewrite={LEDGER: (paths, classified.filter(f"NOT {_IS_ARCHIVED}"))},
        append={ARCHIVE_TABLES[LEDGER]: to_archive},
    )
    archived_ids = to_archive.selectExpr("id AS transaction_id")
    for table in _CHILD_TABLE_COUNT_COLUMNS:
        retained, archived = (
            skew_join(bank.or_empty(table), archived_ids, "transaction_id", how)
            for how in ("left_anti", "left_semi")
        )
        changes += Changes(
            replace={table: retained}, append={ARCHIVE_TABLES[table]: archived}
        )
    recent_rows = bank.read(LEDGER, sorted({*bank.paths(LEDGER)} - {*paths}))
    all_rows = union_by_name(
        classified, recent_rows.selectExpr("*", "'recent' AS verdict")
    )
    return changes + Changes(
        replace={"archive_report": _build_archive_report(all_rows, bank)}
    )


def whole_history(bank: Bank) -> Changes:
    """Restore archived files to the live tables. Only metadata changes; no rows are copied."""
    paths = {
        table: bank.paths(archive) + bank.paths(table)
        for table, archive in ARCHIVE_TABLES.items()
    }
    return Changes(adopt=paths | {archive: [] for archive in ARCHIVE_TABLES.values()})


def history_totals(bank: Bank) -> dict[str, tuple]:
    """Return each table's row count and total amount across live and archived data."""
    table_dfs = (
        bank.or_empty(name).selectExpr(
            f"'{table}' AS name", f"{'amount' if table == LEDGER else '0L'} AS amount"
        )
        for table, archive in ARCHIVE_TABLES.items()
        for name in (table, archive)
    )
    totals = aggregate(
        union_by_name(*table_dfs),
        ["name"],
        "count(*)",
        "sum(CAST(amount AS DECIMAL(28)))",
    )
    return {row.name: row[1:] for row in totals.collect()}


def _with_verdicts(
    ledger: DataFrame, cases: DataFrame, cutoff: str, policy: Policy
) -> DataFrame:
    open_cases = cases.filter("status = 'pending'").selectExpr(
        "transaction_id AS id", "1 AS open"
    )
    history_ids = last_rows(
        ledger.filter(f"created_at < {cutoff}"), cutoff, policy
    ).select("id")
    retained = aggregate(
        union_by_name(open_cases, history_ids),
        ["id"],
        "count(open) > 0 AS has_open_case",
    )
    return ledger.join(retained, "id", "left").selectExpr(
        "* EXCEPT (has_open_case)",
        f"""CASE WHEN created_at >= {cutoff} THEN 'recent'
                 WHEN status = 'pending' THEN 'unsettled'
                 WHEN has_open_case THEN 'open_case'
                 WHEN NOT has_open_case THEN 'card_history'
                 ELSE 'archived' END AS verdict""",
    )


def _build_archive_report(classified: DataFrame, bank: Bank) -> DataFrame:
    for table, column in _CHILD_TABLE_COUNT_COLUMNS.items():
        counts = aggregate(
            bank.or_empty(table), ["transaction_id AS id"], f"count(*) AS {column}"
        )
        classified = classified.join(counts, "id", "left")
    return aggregate(
        classified,
        [f"{day_of('created_at')} AS operation_date", "verdict"],
        "count(*) AS transaction_count",
        f"{total('amount')} AS total_amount",
        *(
            f"{total(column)} AS {column}"
            for column in _CHILD_TABLE_COUNT_COLUMNS.values()
        ),
    )
