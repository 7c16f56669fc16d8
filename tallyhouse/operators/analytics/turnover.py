"""Card statements and turnover aggregates computed from the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.clock import hour_of, month_of
from tallyhouse.functions.money import total
from tallyhouse.operators.views import IS_SUCCESSFUL
from tallyhouse.plans.ordered import Timelines, running_last, running_sum
from tallyhouse.plans.relations import aggregate, union_by_name


def card_statements(ledger: DataFrame, cards: DataFrame) -> DataFrame:
    """Return a debit or credit line per known card and successful transaction, with a running net.

    The net starts at 0. It is not the balance, which can also change without a ledger row.
    """
    postings = ledger.filter(f"{IS_SUCCESSFUL} AND amount IS NOT NULL").selectExpr(
        "id AS transaction_id",
        "created_at",
        """stack(2,
            IF(transaction_type IN ('transfer', 'withdrawal'), from_card_id, NULL), false, -amount,
            CASE transaction_type WHEN 'transfer' THEN to_card_id
                                  WHEN 'deposit' THEN from_card_id END, true, amount
        ) AS (card_id, is_credit, signed_amount)""",
    )
    # Mark each known card with a header row that sorts first, avoiding a join and a second shuffle.
    header_rows = cards.selectExpr("id AS card_id", "true AS is_heading")
    entries = union_by_name(postings.filter("card_id IS NOT NULL"), header_rows)
    per_card = Timelines.of(
        entries, ["card_id"], ["created_at", "transaction_id", "is_credit"]
    )
    statement_lines = per_card.running(
        running_net=running_sum("signed_amount"), card_known=running_last("is_heading")
    )
    return statement_lines.rows.filter("card_known AND is_heading IS NULL").selectExpr(
        "card_id",
        "transaction_id",
        "IF(is_credit, 'credit', 'debit') AS side",
        "created_at",
        "signed_amount",
        "running_net",
    )


def turnover_rollup(ledger: DataFrame, cards: DataFrame) -> DataFrame:
    """Roll up turnover by month, card type and transaction type. ``depth`` 0 is the grand total."""
    per_card = aggregate(
        ledger,
        [
            "from_card_id",
            f"{month_of('created_at')} AS month_start",
            "transaction_type",
        ],
        "count(*) AS transaction_count",
        f"{total('amount', IS_SUCCESSFUL)} AS successful_volume",
        "count_if(is_flagged) AS flagged_count",
    )
    dimensions = ["month_start", "card_type", "transaction_type"]
    measures = ["transaction_count", "successful_volume", "flagged_count"]
    card_types = cards.selectExpr("id AS from_card_id", "card_type")
    with_card_type = per_card.join(card_types, "from_card_id", "left")
    rolled_up = with_card_type.rollup(*dimensions).agg(
        expr(f"{len(dimensions)} - bit_count(grouping_id()) AS depth"),
        expr("count(DISTINCT from_card_id) AS sending_cards"),
        *(expr(f"sum({name}) AS {name}") for name in measures),
    )
    # A rollup of empty input returns no rows, but the grand total row must always be present.
    grand_total = ledger.sparkSession.range(1).selectExpr("0 AS depth")
    return aggregate(
        union_by_name(rolled_up, grand_total),
        ["depth", *dimensions],
        *(f"{total(name)} AS {name}" for name in [*measures, "sending_cards"]),
    )


def hourly_totals(ledger: DataFrame) -> DataFrame:
    """Return the amount, count and flagged count per clock hour, across all statuses and types."""
    return aggregate(
        ledger,
        [f"{hour_of('created_at')} AS hour_start"],
        f"{total('amount')} AS total_amount",
        "count(*) AS total_transactions",
        "count_if(is_flagged) AS flagged_transactions",
    )


def rolling_report(hourly: DataFrame, window_hours: int = 24) -> DataFrame:
    """Sum :func:`hourly_totals` over windows that slide by one hour, omitting empty windows."""
    exploded = hourly.selectExpr(
        "*", f"explode(sequence(0, {window_hours - 1})) AS hours_in"
    )
    start = "hour_start - INTERVAL 1 HOUR * hours_in"
    return aggregate(
        exploded,
        [
            f"{start} AS period_start",
            f"{start} + INTERVAL {window_hours} HOURS AS period_end",
        ],
        *(f"sum({name}) AS {name}" for name in hourly.columns if name != "hour_start"),
    )
