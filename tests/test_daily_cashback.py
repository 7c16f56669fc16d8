"""Daily cashback skips paid transactions without aggregating audit logs or sorting to join cards."""

from tallyhouse.operators.services.cashback import PAID_MESSAGE, judge_cashback_run
from tallyhouse.sources.bank import Bank
from tests.support.tables import at, card, entry, collect_by_key


def test_excludes_paid_transactions_with_single_sort_merge_join(
    spark, make_bank, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    bank_path = make_bank(
        cards=[card(1, 10)],
        card_transactions=[entry(n, 1, 100 * n, at(n)) for n in (1, 2, 3)],
        audit_logs=[dict(transaction_id=n, message=PAID_MESSAGE) for n in (2, 2, None)],
    )
    changes = judge_cashback_run(Bank.open(spark, bank_path), paid_only=True)
    outcomes_df = changes.replace["cashback_outcomes"]
    outcomes_df.explain()
    plan = capsys.readouterr().out
    assert collect_by_key(outcomes_df, "seq", "credit", "card_balance") == {
        1: (1, 11),
        3: (3, 14),
    }
    assert "Aggregate" not in plan
    assert plan.count("SortMergeJoin") == 1
