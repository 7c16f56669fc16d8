"""Jobs read and rewrite only the daily ledger partitions they need, and old partitions are archived."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyhouse import Bank
from tallyhouse.jobs import archiving, loading, money, reporting, services, upkeep
from tallyhouse.operators.reports import period_reports
from tallyhouse.queries.defaults import DEFAULT_AS_OF
from tallyhouse.sources.schemas import ARCHIVE_TABLES, LEDGER
from tests.support.tables import (
    at,
    to_multiset,
    call,
    card,
    entry,
    collect_by_key,
    service,
    user,
)

_DAYS_BACK = range(0, 64, 2)


@pytest.fixture
def long_history(make_bank) -> str:
    """Build a bank where one card transacts every other day (id = age in days), plus one large transaction."""
    regular_entries = [
        entry(days_ago, 1, 10, at(-600, days=-days_ago)) for days_ago in _DAYS_BACK
    ]
    regular_entries[-1]["status"] = "pending"
    cases = [(60, "pending"), (58, "blocked"), (58, "blocked"), (999, "blocked")]
    return make_bank(
        bank_users=[user(1), user(2)],
        cards=[card(1, 500), card(2)],
        card_transactions=[
            *regular_entries,
            entry(101, None, 200_000_000, at(-1, days=-31)),
        ],
        fraud_cases=[
            dict(transaction_id=n, reason="review", status=status)
            for n, status in cases
        ],
        audit_logs=[dict(transaction_id=n, message="seen") for n in (0, 56, None)],
        money_requests=[call(1, 1, 2, 101)],
        service_requests=[service(1, "status", transaction_id=40, new_status="failed")],
    )


@pytest.mark.parametrize(
    "lay_out", [loading.load_bank_snapshot, upkeep.ledger_rules_backfill]
)
def test_settlement_and_daily_report_prune_old_partitions(
    spark, long_history, new_folder, lay_out
):
    partitioned_dir = new_folder()
    settled_dir = new_folder()
    old_partitions = lay_out(spark, long_history, partitioned_dir).ledger_paths(
        lambda day: day < "2024-01-30"
    )
    assert len(old_partitions) == len(_DAYS_BACK)
    # Deliberately corrupt the old partitions so that reading any of them fails the test.
    for path in old_partitions:
        for file in Path(urlparse(path).path).glob("*.parquet"):
            file.write_bytes(b"corrupted")
    bank = money.settle_transfers(spark, partitioned_dir, settled_dir)
    assert to_multiset(bank.added(LEDGER), "amount", "is_flagged") == {(101, True): 1}
    reports_df = reporting.period_reports(
        spark, settled_dir, new_folder(), DEFAULT_AS_OF, ("daily",)
    )["reports"]
    assert to_multiset(reports_df) == {("daily", 111, 2, 1, DEFAULT_AS_OF): 1}


def test_status_or_flag_update_rewrites_only_affected_partition(
    spark, long_history, new_folder
):
    loaded_dir = new_folder()
    original_paths = {
        *loading.load_bank_snapshot(spark, long_history, loaded_dir).paths(LEDGER)
    }
    for job, transaction_id in (
        (services.apply_status_updates, 40),
        (upkeep.ledger_rules_backfill, 101),
    ):
        bank = job(spark, loaded_dir, new_folder())
        assert len(original_paths - {*bank.paths(LEDGER)}) == 1
        assert to_multiset(bank.added(LEDGER), "id") == {(transaction_id,): 1}
        assert to_multiset(
            bank.ledger.filter("is_flagged OR status = 'failed'"), "id"
        ) == {(transaction_id,): 1}


def test_archiving_keeps_required_rows_live_and_restores_losslessly(
    spark, long_history, new_folder
):
    source_bank = Bank.open(spark, long_history)
    first_output = new_folder()
    second_output = new_folder()
    bank = archiving.archive_ledger(spark, long_history, first_output, DEFAULT_AS_OF)
    assert to_multiset(bank[ARCHIVE_TABLES[LEDGER]], "id") == {
        (n,): 1 for n in (52, 54, 56, 58, 101)
    }
    assert len(bank.paths(ARCHIVE_TABLES[LEDGER])) == 5
    assert to_multiset(bank[ARCHIVE_TABLES["fraud_cases"]], "transaction_id") == {
        (58,): 2
    }
    assert to_multiset(bank["audit_logs"], "transaction_id") == {(0,): 1, (None,): 1}
    assert to_multiset(period_reports(bank.ledger, DEFAULT_AS_OF)) == to_multiset(
        period_reports(source_bank.ledger, DEFAULT_AS_OF)
    )

    bank = archiving.archive_ledger(spark, first_output, second_output, at(days=2))
    assert collect_by_key(bank[ARCHIVE_TABLES[LEDGER]], "id", "amount").keys() == {
        50,
        52,
        54,
        56,
        58,
        101,
    }
    restored_bank = archiving.restore_history(spark, second_output, new_folder())
    assert all(
        to_multiset(restored_bank[table]) == to_multiset(source_bank[table])
        for table in ARCHIVE_TABLES
    )
