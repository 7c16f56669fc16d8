"""Control totals that reconcile a banking day's balance changes against its records."""

from pyspark.sql import DataFrame

from tallyhouse.functions.money import total
from tallyhouse.plans.relations import aggregate, union_by_name
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.schemas import LEDGER

_MOVEMENT_COLUMNS = (
    "deposits",
    "withdrawals",
    "transfers_in",
    "transfers_out",
    "cashback",
)


def control_totals(opening: Bank, closing: Bank) -> DataFrame:
    """Return each owner's opening and closing balances, movements and unreconciled ``difference``.

    Movements come from the ledger rows and cashback outcomes added during the day. Savings sweeps
    are excluded because they stay within one owner. Cards without an owner are grouped in one row.
    """
    # Files that are new in the closing snapshot may contain existing rows that were only rewritten.
    rewritten = opening.added(LEDGER, since=closing)
    new_rows = closing.added(LEDGER, since=opening).join(rewritten, "id", "left_anti")
    postings = new_rows.selectExpr(
        """stack(2, from_card_id, CASE transaction_type WHEN 'deposit' THEN 'deposits'
                                                        WHEN 'withdrawal' THEN 'withdrawals'
                                                        WHEN 'transfer' THEN 'transfers_out' END,
                    to_card_id, IF(transaction_type = 'transfer', 'transfers_in', NULL)
        ) AS (id, movement)""",
        "amount",
    )
    cashback_credits = closing.added("cashback_outcomes", since=opening).selectExpr(
        "card_id AS id", "'cashback' AS movement", "credit AS amount"
    )
    movements = aggregate(
        union_by_name(postings, cashback_credits),
        ["id"],
        *(
            f"{total('amount', f'movement = {name!r}')} AS {name}"
            for name in _MOVEMENT_COLUMNS
        ),
    )
    per_card = union_by_name(
        opening.cards.selectExpr("user_id", "balance AS opening_balance"),
        closing.cards.withColumnRenamed("balance", "closing_balance").join(
            movements, "id", "left"
        ),
    )
    measures = ("opening_balance", *_MOVEMENT_COLUMNS, "closing_balance")
    per_owner = aggregate(
        per_card, ["user_id"], *(f"{total(name)} AS {name}" for name in measures)
    )
    return per_owner.selectExpr(
        "*",
        """closing_balance - opening_balance + (withdrawals - deposits)
           + (transfers_out - transfers_in) - cashback AS difference""",
    )
