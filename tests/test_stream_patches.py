"""Small micro-batches patch the card and user tables; large ones rewrite them in full."""

from tallyhouse.sources.run import Run
from tallyhouse.streaming import requests
from tallyhouse.streaming.feeds import process_available, read_feed
from tests.support.tables import at, call, card, collect_by_key, user


def test_large_batch_compacts_earlier_patches(
    spark, make_bank, new_folder, monkeypatch
):
    monkeypatch.setattr(requests, "LARGEST_PATCHED_BATCH", 1)
    bank_dir = make_bank(
        bank_users=[user(n) for n in (1, 2, 3)],
        cards=[card(1, 100), card(2), card(3)],
        money_requests=[
            call(1, 1, 2, 50, requested_at=at(1)),
            *(call(n, 2, 3, 10, requested_at=at(n)) for n in (2, 3)),
        ],
    )
    run = Run(spark, bank_dir, new_folder())
    input_dir = new_folder()
    for batch_filter, patched_tables in (
        ("seq = 1", {"cards", "bank_users"}),
        ("seq > 1", set()),
    ):
        run.bank["money_requests"].filter(batch_filter).write.mode("append").parquet(
            input_dir
        )
        process_available(
            requests.settlement(read_feed(spark, input_dir, "money_requests"), run)
        )
        assert set(run.bank.manifest.patches) == patched_tables
    assert collect_by_key(run.bank.cards, "id", "balance") == {1: 50, 2: 30, 3: 20}
    assert collect_by_key(run.bank.users, "id", "total_balance") == {
        1: 50,
        2: 30,
        3: 20,
    }
