"""Common views over the bank's tables, shared by the operators."""

from pyspark.sql import DataFrame

from tallyhouse.functions.money import total
from tallyhouse.plans.relations import aggregate, skew_join

IS_SUCCESSFUL = "status = 'success'"
IS_SUCCESSFUL_TRANSFER = f"{IS_SUCCESSFUL} AND transaction_type = 'transfer'"
IS_UNPAID = "status IN ('pending', 'failed')"


def aggregate_holdings(cards: DataFrame) -> DataFrame:
    """Compute ``total_cards``, ``blocked_cards`` and ``live_balance`` (sum of balances) per owner."""
    return aggregate(
        cards,
        ["user_id"],
        "count(*) AS total_cards",
        "count_if(is_blocked) AS blocked_cards",
        f"{total('balance')} AS live_balance",
    )


def users_with_holdings(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Join users to :func:`aggregate_holdings` on ``user_id``, with zeros for those without cards."""
    joined = users.withColumnRenamed("id", "user_id").join(
        aggregate_holdings(cards), "user_id", "left"
    )
    return joined.fillna(0, ["total_cards", "blocked_cards", "live_balance"])


def with_owner(
    df: DataFrame, cards: DataFrame, join_key: str = "card_id", how: str = "left"
) -> DataFrame:
    """Add ``user_id``, the owner of the card in ``join_key``. An inner join drops unknown cards."""
    return skew_join(
        df, cards.selectExpr(f"id AS {join_key}", "user_id"), join_key, how
    )


def with_card(
    df: DataFrame, cards: DataFrame, join_key: str = "card_id", output_col: str = "card"
) -> DataFrame:
    """Add the card in ``join_key`` as a struct, null if unknown. A null balance defaults to 0."""
    card_struct = (
        "struct(id, user_id, coalesce(balance, 0) AS balance, is_blocked, limit_amount)"
    )
    return skew_join(
        df,
        cards.selectExpr(f"id AS {join_key}", f"{card_struct} AS {output_col}"),
        join_key,
    )


def filter_money_flows(ledger: DataFrame) -> DataFrame:
    """Return successful transfers of a positive amount between two different cards, known or not."""
    transfers = ledger.filter(
        f"{IS_SUCCESSFUL_TRANSFER} AND amount > 0 AND from_card_id <> to_card_id"
    )
    return transfers.selectExpr(
        "id", "from_card_id", "to_card_id", "amount", "created_at"
    )
