"""Later tracing passes scan only the transfers that can still change the result."""

from tallyhouse.operators.network import tracing
from tallyhouse.plans.scans import PartitionScan
from tallyhouse.queries import investigations
from tests.support.tables import at, entry, collect_by_key, collect_records


def test_unreachable_transfers_are_pruned_before_partition_scan(
    spark, as_if_large, make_bank, monkeypatch
):
    chain = [entry(n, n, 5, at(n), to_card_id=n + 1) for n in range(30)]
    unreachable = [
        entry(100 + n, 100 + n, 5, at(n), to_card_id=200 + n) for n in range(30)
    ]
    cases = [
        dict(transaction_id=n, reason="velocity", status="blocked") for n in (0, 0, 3)
    ]
    bank_dir = make_bank(card_transactions=chain + unreachable, fraud_cases=cases)
    scanned_card_ids = set()

    class RecordingScan(PartitionScan):
        def __call__(self, df):
            scanned_card_ids.update(row["from_card_id"] for row in collect_records(df))
            return super().__call__(df)

    monkeypatch.setattr(tracing, "PartitionScan", RecordingScan)
    traced = investigations.trace_suspect_funds(spark, bank_dir)
    actual = collect_by_key(traced, "card_id", "via_transaction_id", "tainted_received")
    assert actual == {n + 1: (n, 1) for n in range(30)}
    assert scanned_card_ids == set(range(1, 30)) - {3}
