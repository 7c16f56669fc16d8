"""Synthetic bank data has the specified ranges and distributions and is deterministic per seed."""

import math

import pandas as pd

from tallyhouse.jobs import days
from tallyhouse.jobs import loading as loading_jobs
from tallyhouse.queries import loading
from tallyhouse.queries.defaults import DEFAULT_AS_OF
from tallyhouse.sources.schemas import STORED_SCHEMAS
from tests.support.tables import at, to_multiset, card, read_bank, collect_records


def assert_proportions(values: pd.Series, proportions: dict) -> None:
    counts = values.value_counts()
    assert set(counts.index) == set(proportions)
    for value, proportion in proportions.items():
        expected = len(values) * proportion
        assert abs(counts[value] - expected) <= 5 * math.sqrt(
            expected * (1 - proportion)
        )


def assert_equal_proportions(values: pd.Series, *categories: object) -> None:
    assert_proportions(values, dict.fromkeys(categories, 1 / len(categories)))


def assert_uniform(values: pd.Series, low: object, high: object) -> None:
    assert values.between(low, high).all()
    assert_equal_proportions(
        ((values - low) / (high - low) * 5).astype(int).clip(upper=4), *range(5)
    )


def test_generated_users(spark, sample_bank):
    users = pd.DataFrame(collect_records(loading.generate_bank(spark, sample_bank)))
    assert sorted(users["id"]) == list(
        range(1, len(read_bank(sample_bank)["bank_users"]) + 1)
    )
    assert users.notna().all(axis=None) and users["email"].is_unique
    assert users["phone_number"].str.fullmatch("998[0-9]{9}").all()
    assert_uniform(users["created_at"], at(days=-730), at(days=-31))
    assert_uniform(users["last_active_at"], users["created_at"], DEFAULT_AS_OF)
    assert_equal_proportions(users["status"], "active", "blocked", "inactive")
    assert_equal_proportions(users["card_count"], 1, 2)
    assert (users["payment_count"] == users["card_count"]).all()
    assert (users["is_vip"] == (users["total_balance"] >= 900_000_000)).all()


def test_generated_cards(spark, sample_bank):
    cards = pd.DataFrame(collect_records(loading.generate_cards(spark, sample_bank)))
    assert (
        cards.notna().all(axis=None)
        and cards["id"].is_unique
        and cards["card_number"].is_unique
    )
    assert cards["card_number"].str.fullmatch("[0-9]{16}").all()
    assert_equal_proportions(cards["user_id"].value_counts(), 1, 2)
    assert_uniform(cards["balance"], 100_000, 500_000_000)
    assert_uniform(cards["created_at"], at(days=-365), DEFAULT_AS_OF)
    assert_equal_proportions(cards["card_type"], "debit", "credit", "savings")
    is_over_limit = cards["balance"] > cards["limit_amount"]
    assert cards["is_blocked"][is_over_limit].all()
    assert_proportions(cards["is_blocked"][~is_over_limit], {True: 0.1, False: 0.9})


def test_generated_payments(spark, odd_bank):
    generated_df = loading.generate_payments(spark, odd_bank, per_card=20)
    card_owner_pairs = to_multiset(read_bank(odd_bank)["cards"], "id", "user_id")
    assert to_multiset(generated_df, "card_id", "user_id") == dict.fromkeys(
        card_owner_pairs, 20
    )
    payments = pd.DataFrame(collect_records(generated_df))
    assert payments["id"].is_unique
    assert_uniform(payments["amount"], 5_000, 500_000)
    assert_uniform(payments["payment_date"], at(days=-10), at(days=10))
    assert_equal_proportions(payments["status"], "pending", "completed")
    lead_time_days = (payments["payment_date"] - payments["created_at"]) / pd.Timedelta(
        days=1
    )
    assert_equal_proportions(lead_time_days, 1, 2, 3, 4, 5)


def test_generated_requests(spark, sample_bank):
    requests = pd.DataFrame(
        collect_records(loading.generate_requests(spark, sample_bank))
    )
    unblocked_ids = sorted(
        row["id"] for row in read_bank(sample_bank)["cards"] if not row["is_blocked"]
    )
    assert len(requests) == 2 * len(unblocked_ids) and requests["seq"].is_unique
    assert_proportions(
        requests["op_type"], dict(transfer=5 / 6, deposit=1 / 12, withdrawal=1 / 12)
    )
    assert_uniform(requests["requested_at"], DEFAULT_AS_OF, at(days=1))
    is_transfer = requests["op_type"] == "transfer"
    transfers = requests[is_transfer]
    atm_requests = requests[~is_transfer]
    assert_uniform(transfers["amount"], 1_000, 500_000)
    assert_uniform(atm_requests["amount"], 10_000, 1_000_000)
    assert atm_requests["to_card_id"].isna().all()
    assert (transfers["from_card_id"] != transfers["to_card_id"]).all()
    for column in ("from_card_id", "to_card_id"):
        assert_uniform(
            transfers[column].map(unblocked_ids.index), 0, len(unblocked_ids)
        )


def test_generates_no_transfers_with_fewer_than_two_cards(spark, empty_bank, make_bank):
    assert loading.generate_requests(spark, empty_bank).count() == 0
    single_card_requests_df = loading.generate_requests(
        spark, make_bank(cards=[card(5)])
    )
    assert to_multiset(single_card_requests_df, "from_card_id", "to_card_id") == {
        (5, None): 2
    }


def test_generated_rows_depend_on_seed_not_partitioning(spark, odd_bank, request):
    baseline = to_multiset(loading.generate_cards(spark, odd_bank))
    request.getfixturevalue("as_if_large")
    assert to_multiset(loading.generate_cards(spark, odd_bank)) == baseline
    assert to_multiset(loading.generate_cards(spark, odd_bank, seed=7)) != baseline


def test_generated_bank_is_consistent_and_supports_daily_run(spark, new_folder):
    bank_path = new_folder()
    bank = loading_jobs.generate_bank(spark, bank_path, 600, 1, DEFAULT_AS_OF)
    assert bank.manifest.tables.keys() == STORED_SCHEMAS.keys()
    user_balances_df = bank.cards.groupBy("user_id").sum("balance")
    assert to_multiset(user_balances_df) == to_multiset(
        bank.users, "id", "total_balance"
    )
    assert (
        to_multiset(bank["vip_users"], "user_id")
        == to_multiset(bank.users.where("is_vip"), "id")
        != {}
    )
    assert bank["audit_logs"].count() == 600
    requests_path = new_folder()
    requests_df = loading_jobs.generate_requests(
        spark, bank_path, requests_path, 1, DEFAULT_AS_OF
    )["money_requests"]
    closing_snapshot = days.bank_day_run(spark, requests_path, new_folder(), at(days=1))
    assert (
        closing_snapshot["money_outcomes"].count(),
        closing_snapshot["reports"].count(),
    ) == (requests_df.count(), 1)
