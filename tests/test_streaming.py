"""Streams produce the same tables as their batch counterparts despite late data and restarts."""

from collections import Counter, defaultdict
from functools import partial
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import Bank
from tallyhouse.jobs import services, upkeep
from tallyhouse.jobs.live import follow_feed
from tallyhouse.operators.rules import fraud
from tallyhouse.queries import reports, rules, streams
from tallyhouse.streaming import requests as live_requests
from tests.support.stops import stop_after_commit, stop_before_commit
from tests.support.tables import (
    assert_matches_sql,
    at,
    to_multiset,
    call,
    card,
    entry,
    collect_by_key,
    read_bank,
    run_sql,
    service,
    user,
    write_table,
)
from tests.support.teller import ReferenceBank


@pytest.fixture
def deliver(spark, new_folder):
    """Feed batches to a stream, restarting it for each and injecting two crashes in the second."""

    def run_stream(
        stream_name: str, source: str | None, *batches: dict[str, list[dict]]
    ) -> Bank:
        input_dir = new_folder()
        process_pending = partial(
            follow_feed, spark, stream_name, input_dir, new_folder(), source
        )
        for batch_index, batch in enumerate(batches):
            for table, rows in batch.items():
                write_table(
                    Path(input_dir, table, f"{batch_index}.parquet"), table, rows
                )
            for injected_failure in (
                [stop_before_commit(after=0), stop_after_commit()]
                if batch_index == 1
                else []
            ):
                with injected_failure, pytest.raises(
                    StreamingQueryException, match="on purpose"
                ):
                    process_pending()
            bank = process_pending()
        return bank

    return run_stream


def make_ledger_batches(*batches: list[dict]) -> list[dict]:
    return [dict(card_transactions=rows) for rows in batches]


@pytest.mark.parametrize(
    ("stream", "sql"),
    [
        ("large_alerts", streams.LARGE_ALERTS_SQL),
        ("daily_summary", reports.DAILY_SUMMARY_SQL),
        ("rolling_report", streams.ROLLING_REPORT_SQL),
        ("velocity_alerts", rules.VELOCITY_CHECK_SQL),
        ("anomaly_alerts", rules.FLAG_ANOMALIES_SQL),
    ],
    ids=lambda value: value if "\n" not in value else "",
)
def test_ledger_streams_include_slightly_and_very_late_rows(
    odd_bank, deliver, stream, sql
):
    def assign_batch(row: dict) -> int:
        if row["created_at"] < at(days=-9):
            return 3 if row["id"] % 9 == 0 else 0
        return 2 if row["id"] % 3 == 0 else 1

    ledger = read_bank(odd_bank)["card_transactions"]
    batches = (
        [row for row in ledger if assign_batch(row) == batch_index]
        for batch_index in range(5)
    )
    actual = deliver(stream, odd_bank, *make_ledger_batches(*batches))[stream]
    assert_matches_sql(
        actual.select(run_sql(odd_bank, sql).column_names), odd_bank, sql
    )


def test_late_row_retracts_anomaly_and_history_never_expires(make_bank, deliver):
    batches = make_ledger_batches(
        [entry(1, 1, 10, at(days=-300)), entry(2, 2, 10, at(days=-300))],
        [entry(3, 1, 101, at(days=-100))],
        [entry(4, 2, 101, at(0))],
        [entry(5, 1, 90, at(days=-200))],
    )
    alerts = deliver("anomaly_alerts", make_bank(), *batches)["anomaly_alerts"]
    assert collect_by_key(alerts, "transaction_id", "recent_mean") == {4: 10}


def test_cases_and_transactions_join_regardless_of_arrival_order(odd_bank, deliver):
    tables = read_bank(odd_bank)
    feeds = ("card_transactions", "fraud_cases")
    batches = [{feed: tables[feed][n::3] for feed in feeds} for n in range(3)]
    matches = deliver("fraud_monitor", odd_bank, *batches)["fraudulent_activities"]
    assert_matches_sql(matches, odd_bank, reports.FRAUDULENT_ACTIVITIES_SQL)


def test_intake_deduplicates_redelivered_requests(odd_bank, deliver):
    requests = read_bank(odd_bank)["money_requests"]
    batches = (
        dict(money_requests=rows) for rows in (requests[100:], requests[::2], requests)
    )
    bank = deliver("request_intake", None, *batches)
    validation_results = run_sql(odd_bank, streams.REQUEST_INTAKE_SQL).to_pylist()
    valid_seqs = {row["seq"] for row in validation_results if row["verdict"] == "valid"}
    rejected = [row for row in validation_results if row["seq"] not in valid_seqs]
    assert to_multiset(bank["money_requests"]) == {
        row: 1 for row in to_multiset(requests) if row[0] in valid_seqs
    }
    quarantined = bank["quarantined_money_requests"]
    assert to_multiset(quarantined, "seq", "verdict") == to_multiset(
        rejected, "seq", "verdict"
    )


def test_streaming_card_changes_match_batch_merge(spark, odd_bank, deliver, new_folder):
    changes = sorted(
        read_bank(odd_bank)["card_changes"], key=itemgetter("changed_at", "seq")
    )
    batches = (
        dict(card_changes=rows) for rows in (changes[:70], changes[60:150], changes)
    )
    streamed = deliver("account_upkeep", odd_bank, *batches)
    merged = upkeep.merge_card_changes(spark, odd_bank, new_folder())
    for table in ("cards", "bank_users", "vip_users"):
        assert to_multiset(streamed[table]) == to_multiset(merged[table])


def test_settlement_carries_balances_and_velocity_across_batches(make_bank, deliver):
    bank_dir = make_bank(
        cards=[card(1, 100), card(2)], card_transactions=[entry(1, 1, 5, at(20))]
    )
    first, second, third, fourth = (
        call(seq, sender, 3 - sender, 10, requested_at=at(15 * seq))
        for seq, sender in enumerate([1, 2, 1, 1], start=1)
    )
    batches = ([first], [first, second], [first], [third, fourth])
    bank = deliver(
        "settlement", bank_dir, *(dict(money_requests=rows) for rows in batches)
    )
    assert collect_by_key(bank["money_outcomes"], "seq", "accepted") == {
        1: True,
        2: True,
        3: True,
        4: False,
    }
    assert collect_by_key(bank.cards, "id", "balance", "is_blocked") == {
        1: (90, True),
        2: (10, False),
    }
    assert collect_by_key(bank.ledger, "id", "from_card_id") == {1: 1, 2: 1, 3: 2, 4: 1}


def test_streaming_transfers_match_sequential_reference(spark, any_bank):
    reference = ReferenceBank(any_bank)
    transfers = reference.requests("money_requests", op_type="transfer")
    accepted = [
        request for request in transfers if reference.transfer(request)["accepted"]
    ]
    sent_counts = Counter(request["from_card_id"] for request in accepted)
    received_counts = Counter(request["to_card_id"] for request in accepted)
    actual = streams.stream_transfer_settlement(spark, any_bank)
    assert collect_by_key(actual, *actual.columns) == {
        card_id: (
            row["balance"],
            row["is_blocked"],
            sent_counts[card_id],
            received_counts[card_id],
        )
        for card_id, row in reference.cards.items()
    }


def test_streaming_atm_requests_match_sequential_reference(spark, any_bank):
    reference = ReferenceBank(any_bank)
    atm_requests = [
        row
        for row in reference.requests("money_requests")
        if row["op_type"] != "transfer"
    ]
    counts = Counter(
        (row["from_card_id"], reference.atm(row)["accepted"]) for row in atm_requests
    )
    actual = streams.stream_atm_settlement(spark, any_bank)
    assert collect_by_key(actual, *actual.columns) == {
        card_id: (
            row["balance"],
            row["is_blocked"],
            counts[card_id, True],
            counts[card_id, False],
        )
        for card_id, row in reference.cards.items()
        if counts[card_id, True] + counts[card_id, False]
    }


def test_streaming_settlement_final_state_matches_sequential_reference(
    odd_bank, deliver, monkeypatch
):
    monkeypatch.setattr(live_requests, "BATCHES_BETWEEN_MERGES", 2)
    reference = ReferenceBank(odd_bank)
    requests = reference.requests("money_requests")
    for request in requests:
        reference.money(request)
    batches = ([], requests[:60], requests[50:150], requests)
    bank = deliver(
        "settlement", odd_bank, *(dict(money_requests=rows) for rows in batches)
    )
    reference.assert_same_as(bank)
    assert "late_arrivals" not in bank


def test_batch_writes_only_changed_rows_and_later_estate_conserves_money(
    spark, make_bank, deliver, new_folder
):
    bank_dir = make_bank(
        bank_users=[user(n, total_balance=500) for n in (1, 2, 3)],
        cards=[card(n, 500) for n in (1, 2, 3)],
        service_requests=[service(9, "estate", user_id=1, card_id=3)],
    )
    batches = (dict(money_requests=[call(seq, 1, 2, 200)]) for seq in (2, 1))
    bank = deliver("settlement", bank_dir, *batches)
    for table in ("cards", "bank_users"):
        assert (to_multiset(bank.patch(table), "id"), bank.added(table).count()) == (
            {(1,): 1, (2,): 1},
            0,
        )
    assert to_multiset(bank["late_arrivals"]) == {
        ("money_requests", 1, at(hours=1), at(hours=2)): 1
    }
    stream_output_dir = bank.manifest.patches["cards"][0].split("/tables/")[0]
    settled_bank = services.settle_estates(spark, stream_output_dir, new_folder())
    assert collect_by_key(settled_bank.cards, "id", "balance") == {1: 0, 2: 900, 3: 600}


def test_very_late_row_reprocesses_history_of_its_own_card_only(
    make_bank, deliver, monkeypatch
):
    evaluated_counts = []
    original_find_hits = fraud.find_hits

    def spy_find_hits(df, *args):
        evaluated_counts.append(to_multiset(df, "from_card_id"))
        return original_find_hits(df, *args)

    monkeypatch.setattr(fraud, "find_hits", spy_find_hits)
    history = [
        entry(100 * card_id + n, card_id, 10, at(days=-10 * n))
        for card_id in (1, 2)
        for n in range(30)
    ]
    new_rows = [entry(1, 1, 500, at(days=-205)), entry(2, 2, 500, at(1))]
    alerts = deliver(
        "anomaly_alerts", make_bank(), *make_ledger_batches(history, new_rows)
    )["anomaly_alerts"]
    assert evaluated_counts[-1] == {(1,): 31, (2,): 12}
    assert to_multiset(alerts, "transaction_id") == {(1,): 1, (2,): 1}


def test_very_late_row_does_not_rewrite_alert_files_of_other_cards(make_bank, deliver):
    def make_history_with_anomaly(card_id: int) -> list[dict]:
        amounts_and_days = [(10, -90), (500, -80), (10, 0)]
        return [
            entry(10 * card_id + n, card_id, amount, at(days=day))
            for n, (amount, day) in enumerate(amounts_and_days)
        ]

    batches = make_ledger_batches(
        make_history_with_anomaly(1),
        make_history_with_anomaly(2),
        [entry(1, 2, 400, at(days=-85))],
    )
    alerts = deliver("anomaly_alerts", make_bank(), *batches)["anomaly_alerts"]
    files = collect_by_key(
        alerts.selectExpr("*", "input_file_name() AS file"), "transaction_id", "file"
    )
    assert files.keys() == {1, 11} and "/anomaly_alerts/00000001-" in files[11]


def test_streaming_pipeline_matches_sequential_reference(spark, odd_bank):
    reference = ReferenceBank(odd_bank)
    counts = defaultdict(Counter)
    owner_by_card = {
        card_id: row["user_id"] for card_id, row in reference.cards.items()
    }
    cases = reference.tables["fraud_cases"]
    for request in reference.requests("money_requests"):
        previous_case_count = len(cases)
        outcome = reference.money(request, verify_code=True)
        counts[owner_by_card.get(request["from_card_id"])]["codes"] += (
            outcome["reason"] == "invalid_otp"
        )
        for case in cases[previous_case_count:]:
            case["transaction_id"] = reference.next_id
    for row in reference.cards.values():
        counts[row["user_id"]]["blocked"] += row["is_blocked"]
    cases_per_transaction = Counter(case["transaction_id"] for case in cases)
    for row in filter(itemgetter("is_flagged"), reference.ledger.values()):
        counts[owner_by_card.get(row["from_card_id"])].update(
            flagged=1, reported=cases_per_transaction[row["id"]]
        )
    for case in cases:
        counts[case["user_id"]]["cases"] += 1
    get_metrics = itemgetter("blocked", "codes", "flagged", "cases", "reported")
    actual = streams.stream_live_bank(spark, odd_bank)
    assert collect_by_key(actual, *actual.columns) == {
        user_id: (row["total_balance"], row["is_vip"], *get_metrics(counts[user_id]))
        for user_id, row in reference.users.items()
    }


def test_in_order_ledger_ingestion_matches_backfill(
    spark, odd_bank, make_bank, deliver, new_folder
):
    tables = read_bank(odd_bank)
    ledger = sorted(tables.pop("card_transactions"), key=itemgetter("created_at", "id"))
    batches = make_ledger_batches(ledger[:300], ledger[250:700], [], ledger[700:] * 2)
    streamed = deliver("ledger_intake", make_bank(**tables), *batches)
    backfilled = upkeep.ledger_rules_backfill(spark, odd_bank, new_folder())
    for table in ("card_transactions", "cards", "fraud_cases", "audit_logs"):
        assert to_multiset(streamed[table]) == to_multiset(backfilled[table])
