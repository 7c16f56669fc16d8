"""Jobs publish whole snapshots, survive a stop, and never apply anything twice."""

from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from tallyhouse import Bank, Changes, Run, cli
from tallyhouse.jobs import days, live, loading, money, reporting, services, upkeep
from tallyhouse.operators import reports
from tallyhouse.queries.defaults import DEFAULT_AS_OF
from tallyhouse.queries.rules import LEDGER_RULES_BACKFILL_SQL
from tallyhouse.sources import jdbc
from tallyhouse.sources.schemas import (
    STORED_SCHEMAS,
    SchemaError,
    quarantine_table_name,
)
from tests.support.stops import Stopped, stop_before_commit
from tests.support.tables import (
    at,
    to_multiset,
    make_due_payment,
    call,
    card,
    change,
    entry,
    collect_by_key,
    read_bank,
    collect_records,
    run_sql,
    service,
    user,
    write_table,
)
from tests.support.teller import ReferenceBank


@pytest.fixture
def small_bank(make_bank) -> str:
    """One request of every kind, each of which changes something. The address is made up."""
    return make_bank(
        bank_users=[user(1), user(2), user(3, total_balance=900_000_000)],
        cards=[card(1), card(2, 10_000), card(3, 500, limit_amount=100)],
        card_transactions=[
            entry(1, 2, 1_000, at(-9000)),
            entry(2, 2, 1_000, at(-8990)),
            entry(3, 2, 200_000_000, at(-8980), is_flagged=None),
        ],
        scheduled_payments=[make_due_payment(1, 2, 300), make_due_payment(2, 3, 900)],
        money_requests=[
            call(1, 2, 1, 700),
            call(2, 2, None, 400, op_type="withdrawal"),
        ],
        service_requests=[
            service(1, "loan", user_id=2, card_id=2, amount=50),
            service(2, "cashback", transaction_id=1, pct=2),
            service(3, "status", transaction_id=2, new_status="failed"),
            service(4, "estate", user_id=3, card_id=1),
            service(5, "block", user_id=2, card_id=2),
        ],
        card_changes=[
            dict(seq=1, changed_at=DEFAULT_AS_OF, card_id=9, is_delete=False, user_id=1)
        ],
        signups=[
            dict(
                signup_id=1,
                submitted_at=DEFAULT_AS_OF,
                email="a@bank.example",
                new_cards=[{}],
            )
        ],
    )


def collect_tables(bank: Bank) -> dict:
    return {
        table: to_multiset(bank[table])
        for table in [*STORED_SCHEMAS, "reports"]
        if table in bank
    }


def daily_close(*arguments) -> Bank:
    return money.daily_close(*arguments, DEFAULT_AS_OF)


REPEATABLE_JOBS = (
    services.replay_all_requests,
    daily_close,
    money.settle_transfers,
    money.settle_atm,
    money.post_transfers,
    services.emergency_block,
    services.issue_loans,
    services.apply_cashback,
    services.cashback_run,
    services.settle_estates,
    services.apply_status_updates,
    upkeep.ledger_rules_backfill,
    upkeep.merge_card_changes,
    upkeep.promote_vips,
    upkeep.block_over_limit,
    upkeep.onboard_customers,
)


def test_a_job_on_its_own_output_changes_nothing(
    spark, small_bank, new_folder, for_each
):
    exported = collect_tables(Bank.open(spark, small_bank))

    def run_twice(job):
        first = new_folder()
        once = collect_tables(job(spark, small_bank, first))
        assert once != exported
        assert collect_tables(job(spark, first, new_folder())) == once

    for_each(**{job.__name__: partial(run_twice, job) for job in REPEATABLE_JOBS})


def test_a_compacted_bank_stands_alone_and_remembers_its_requests(
    spark, small_bank, new_folder
):
    posted, compacted = new_folder(), new_folder()
    before = collect_tables(money.post_transfers(spark, small_bank, posted))
    bank = loading.compact_bank(spark, posted, compacted)
    assert all(
        len(paths) == 1 and compacted in paths[0]
        for paths in bank.manifest.tables.values()
    )
    assert (
        collect_tables(money.post_transfers(spark, compacted, new_folder())) == before
    )


def test_the_recent_ledger_spans_exported_and_written_files(
    spark, odd_bank, new_folder
):
    bank = money.post_transfers(spark, odd_bank, new_folder())
    for day in (DEFAULT_AS_OF.date(), at(days=1).date()):
        assert to_multiset(bank.ledger_since(day)) == to_multiset(
            bank.ledger.filter(f"date(created_at) >= '{day}'")
        )


def test_a_banking_day_survives_a_stop_at_every_stage(spark, small_bank, new_folder):
    output, closing = new_folder(), at(days=1)
    before = read_bank(small_bank)
    for commits in (0, 1, 1, 1, 1):
        with stop_before_commit(after=commits), pytest.raises(Stopped):
            days.bank_day_run(spark, small_bank, output, closing)
        with pytest.raises(FileNotFoundError):
            Bank.open(spark, output)
    days.bank_day_run(spark, small_bank, output, closing)
    with stop_before_commit(after=0):
        days.bank_day_run(spark, small_bank, output, closing)

    teller = ReferenceBank(small_bank)
    for request in teller.requests("money_requests"):
        teller.money(request)
    teller.cashback_run()
    teller.collect(closing)
    bank = Bank.open(spark, output)
    teller.assert_same_as(bank)
    assert to_multiset(bank["reports"]) == {("daily", 1_400, 3, 0, closing): 1}
    assert read_bank(small_bank) == before


def test_a_failed_write_publishes_no_table(spark, small_bank, new_folder):
    output = new_folder()
    run = Run(spark, small_bank, output)
    run.publish(Changes())
    broken = run.bank.users.selectExpr("bigint(raise_error('disk full')) AS id")
    with pytest.raises(Exception, match="disk full"):
        run.publish(
            Changes(replace={"cards": run.bank.cards.limit(0), "bank_users": broken})
        )
    assert Bank.open(spark, output).cards.count() == 3


def test_an_output_folder_belongs_to_one_run(spark, small_bank, empty_bank, new_folder):
    output = new_folder()
    run = Run(spark, small_bank, output)
    rival = Run(spark, small_bank, output)
    run.publish(Changes())
    with pytest.raises(FileExistsError):
        rival.publish(Changes())
    with pytest.raises(ValueError, match="already holds"):
        Run(spark, empty_bank, output)
    with pytest.raises(ValueError, match="never writes into its source"):
        Run(spark, small_bank, small_bank)


def test_the_backfill_writes_what_its_hits_call_for(spark, odd_bank, new_folder):
    bank = upkeep.ledger_rules_backfill(spark, odd_bank, new_folder())
    stored = read_bank(odd_bank)
    senders = {row["id"]: row["from_card_id"] for row in stored["card_transactions"]}
    blocked = {row["id"]: row["is_blocked"] for row in stored["cards"]}
    cases = stored["fraud_cases"]
    logs = stored["audit_logs"]
    for hit in run_sql(odd_bank, LEDGER_RULES_BACKFILL_SQL).to_pylist():
        sender = senders[hit["transaction_id"]]
        cases += [hit | dict(status="pending")] * (
            hit["large_hit"] and sender in blocked
        )
        cases += [hit | dict(status="blocked")] * hit["velocity_hit"]
        logs += [hit] * hit["anomaly_hit"]
        if hit["velocity_hit"] and sender in blocked:
            blocked[sender] = True
    case = ("transaction_id", "user_id", "status")
    assert to_multiset(bank["fraud_cases"], *case) == to_multiset(cases, *case)
    assert to_multiset(bank["audit_logs"], "transaction_id") == to_multiset(
        logs, "transaction_id"
    )
    assert collect_by_key(bank.cards, "id", "is_blocked") == blocked


def test_onboarding_uses_ids_that_nothing_points_to_yet(spark, odd_bank, new_folder):
    before = Bank.open(spark, odd_bank)
    bank = upkeep.onboard_customers(spark, odd_bank, new_folder())
    outcomes = collect_records(bank["signup_outcomes"])
    accepted = [row for row in outcomes if row["reason"] is None]
    new_users = bank.users.exceptAll(before.users)
    assert to_multiset(new_users, "id", "email", "is_vip") == to_multiset(
        accepted, "user_id", "email", "is_vip"
    )
    owners = list(collect_by_key(bank.cards, "id", "user_id").values())
    assert all(owners.count(row["user_id"]) == row["total_cards"] for row in accepted)
    logs, vips = (
        bank[name].count() - before[name].count()
        for name in ("audit_logs", "vip_users")
    )
    assert (logs, vips) == (len(accepted), sum(row["is_vip"] for row in accepted))
    assert bank["quarantined_signups"].count() == len(outcomes) - len(accepted)


def test_card_ids_stay_unique_when_a_feed_inserts_cards_between_onboardings(
    spark, make_bank, new_folder
):
    def signup(number):
        made_up = dict(email=f"{number}@bank.example", new_cards=[{}])
        return dict(
            signups=[dict(signup_id=number, submitted_at=DEFAULT_AS_OF) | made_up]
        )

    first = new_folder()
    second = new_folder()
    inbox = new_folder()
    upkeep.onboard_customers(spark, make_bank(cards=[card(1)], **signup(1)), first)
    write_table(
        Path(inbox, "card_changes", "0.parquet"),
        "card_changes",
        [change(1, 3, user_id=1)],
    )
    live.follow_feed(spark, "account_upkeep", inbox, second, first)
    bank = upkeep.onboard_customers(
        spark, second, new_folder(), feeds=make_bank(**signup(2))
    )
    assert collect_by_key(bank.cards, "id", "user_id") == {1: 1, 2: 2, 3: 1, 4: 3}


def test_a_pointer_to_the_end_of_the_id_range_does_not_use_it_up(spark, make_bank):
    logs = [dict(transaction_id=2**63 - 1), dict(transaction_id=70)]
    bank = Bank.open(
        spark,
        make_bank(card_transactions=[entry(5, 1, 1, DEFAULT_AS_OF)], audit_logs=logs),
    )
    assert bank.last_id("card_transactions") == 70


def test_a_load_keeps_every_row_unchanged(spark, odd_bank, new_folder):
    bank = loading.load_bank_snapshot(spark, odd_bank, new_folder())
    stored = read_bank(odd_bank)
    for table in STORED_SCHEMAS:
        set_aside = bank[quarantine_table_name(table)].drop("verdict")
        assert to_multiset(bank[table]) + to_multiset(set_aside) == to_multiset(
            stored[table]
        )


@pytest.mark.parametrize(
    "balance", [None, pa.array(["12"] * 3)], ids=["missing", "mistyped"]
)
def test_a_load_stops_on_a_bad_column(spark, small_bank, new_folder, balance):
    path = f"{small_bank}/cards.parquet"
    output = new_folder()
    cards = pq.read_table(path).drop_columns("balance")
    pq.write_table(
        cards if balance is None else cards.append_column("balance", balance), path
    )
    with pytest.raises(SchemaError, match="cards: balance should be bigint"):
        loading.load_bank_snapshot(spark, small_bank, output)
    assert not Path(output).exists()


def test_published_reports_are_replaced_as_a_set(spark, small_bank, new_folder):
    output = new_folder()
    reporting.publish_reports(spark, small_bank, output, DEFAULT_AS_OF)
    with stop_before_commit(after=0), pytest.raises(Stopped):
        reporting.publish_reports(spark, small_bank, output, at(days=1))
    assert Bank.open(spark, output)["upcoming_payments"].count() == 2
    assert spark.sql("SELECT * FROM upcoming_payments").count() == 2
    reporting.publish_reports(spark, small_bank, output, at(days=1))
    assert spark.sql("SELECT * FROM upcoming_payments").count() == 0


def test_period_reports_keep_earlier_ones_and_skip_unknown_types(
    spark, small_bank, new_folder
):
    first, later = new_folder(), at(days=9)
    reporting.period_reports(
        spark, small_bank, first, DEFAULT_AS_OF, ("daily", "yearly")
    )
    bank = reporting.period_reports(spark, first, new_folder(), later, ("weekly",))
    assert set(to_multiset(bank["reports"])) == {
        ("daily", 200_002_000, 3, 0, DEFAULT_AS_OF),
        ("weekly", 0, 0, None, later),
    }
    assert reports.period_reports(bank.ledger, DEFAULT_AS_OF, ["yearly"]).count() == 0


def test_a_restated_summary_equals_a_full_recomputation(spark, odd_bank, new_folder):
    first = new_folder()
    updated = services.apply_status_updates(spark, odd_bank, new_folder())
    expected = to_multiset(reports.daily_summary(updated.ledger))
    for source, output in ((odd_bank, first), (first, new_folder())):
        restated = reporting.restate_daily_summary(spark, source, output)
        assert to_multiset(restated["daily_summary"]) == expected


def test_the_command_line_passes_on_clock_and_policy(spark, small_bank, new_folder):
    output = new_folder()
    folders = ["--source", small_bank, "--output", output]
    cli.main(
        [
            "daily-close",
            *folders,
            "--as-of",
            DEFAULT_AS_OF.isoformat(),
            "--collection-card-id",
            "3",
        ]
    )
    assert collect_by_key(Bank.open(spark, output).cards, "id", "balance") == {
        1: 0,
        2: 9_700,
        3: 800,
    }


def test_a_database_is_read_in_key_ranges(spark, small_bank, new_folder, monkeypatch):
    stand_in = Bank.open(spark, small_bank)
    requested = {}
    stand_in.create_views()
    stand_in.users.selectExpr("int(id) AS ID", "* EXCEPT (id)").createOrReplaceTempView(
        "people"
    )

    def load(_, query=None, dbtable=None, **options):
        requested[dbtable] = options
        return spark.sql(query or f"SELECT * FROM {dbtable}")

    monkeypatch.setattr(DataFrameReader, "load", load)
    names = {"bank_users": "people"}
    bank = jdbc.import_database(
        spark, {"url": "jdbc:made-up"}, new_folder(), names, partitions=4
    )
    assert collect_tables(bank) == collect_tables(stand_in)
    ranges = dict(partitionColumn="id", lowerBound=1, upperBound=3, numPartitions=4)
    assert ranges.items() <= requested["people"].items()
