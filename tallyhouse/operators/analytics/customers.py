"""Customer-level analytics. The ledger is pre-aggregated by card before any join."""

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import month_of
from tallyhouse.functions.money import total
from tallyhouse.functions.text import PHONE_DIGITS, clean_email, clean_phone
from tallyhouse.operators.views import (
    IS_SUCCESSFUL,
    IS_SUCCESSFUL_TRANSFER,
    IS_UNPAID,
    filter_money_flows,
    users_with_holdings,
    with_owner,
)
from tallyhouse.plans.components import connected_components, with_component_totals
from tallyhouse.plans.ordered import number_rows
from tallyhouse.plans.relations import (
    aggregate,
    skew_join,
    union_by_name,
    top_n_per_group,
)
from tallyhouse.policy import DEFAULT_POLICY, Policy


def customer_profile(
    users: DataFrame,
    cards: DataFrame,
    ledger: DataFrame,
    payments: DataFrame,
    cases: DataFrame,
    block_events: DataFrame,
) -> DataFrame:
    """Summarize balance, turnover, debt, cases and blocks per customer, in one scan per table."""
    legs = ledger.selectExpr(
        f"""stack(2, from_card_id, true,
                     IF({IS_SUCCESSFUL_TRANSFER}, to_card_id, NULL), false) AS (id, outgoing)""",
        f"IF({IS_SUCCESSFUL_TRANSFER}, amount, NULL) AS moved",
        "created_at",
    )
    card_activity = aggregate(
        legs.filter("id IS NOT NULL"),
        ["id"],
        f"{total('moved', 'outgoing')} AS sent",
        f"{total('moved', 'NOT outgoing')} AS received",
        "max(IF(outgoing, created_at, NULL)) AS last_used_at",
    )
    per_card = cards.selectExpr("id", "user_id", "balance").join(
        card_activity, "id", "left"
    )
    facts = union_by_name(
        users.selectExpr("id AS user_id", "true AS is_user"),
        per_card,
        payments.filter(IS_UNPAID).selectExpr("user_id", "amount AS debt"),
        cases.selectExpr("user_id", "true AS is_case"),
        block_events.selectExpr("user_id", "true AS is_block"),
    )
    profiles = aggregate(
        facts,
        ["user_id"],
        "count(id) AS total_cards",
        f"{total('balance')} AS live_balance",
        f"{total('sent')} AS sent_volume",
        f"{total('received')} AS received_volume",
        "max(last_used_at) AS last_transaction_at",
        f"{total('debt')} AS open_debt",
        "count(is_case) AS case_count",
        "count(is_block) AS block_count",
        "bool_or(is_user) AS is_user",
    )
    return profiles.filter("is_user").drop("is_user")


def balance_cache_drift(
    users: DataFrame,
    cards: DataFrame,
    vip_users: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find customers whose cached balance or VIP flag disagrees with their cards or VIP records."""
    vip_lookup = vip_users.selectExpr("user_id", "true AS listed")
    comparison = (
        users_with_holdings(users, cards)
        .join(vip_lookup, "user_id", "left")
        .selectExpr(
            "user_id",
            "total_balance AS cached_balance",
            "live_balance",
            "total_balance - live_balance AS difference",
            f"""IF(is_vip, listed IS NULL,
                   listed IS NOT NULL OR live_balance >= {policy.vip_total}) AS vip_mismatch""",
        )
    )
    return comparison.filter("difference IS DISTINCT FROM 0 OR vip_mismatch")


def retention_cohorts(
    users: DataFrame, cards: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute the share of each monthly signup cohort with a successful transaction, by month."""
    cohorts = users.selectExpr(
        "id AS user_id", f"{month_of('created_at')} AS cohort_month"
    )
    card_months = ledger.filter(IS_SUCCESSFUL).selectExpr(
        "from_card_id AS card_id", f"{month_of('created_at')} AS activity_month"
    )
    owner_months = (
        with_owner(card_months.distinct(), cards, how="inner")
        .drop("card_id")
        .distinct()
    )
    active_counts = aggregate(
        owner_months.join(cohorts, "user_id"),
        ["cohort_month", "activity_month"],
        "count(*) AS active_users",
    )
    cohort_sizes = aggregate(cohorts, ["cohort_month"], "count(*) AS cohort_size")
    return active_counts.join(cohort_sizes, "cohort_month").selectExpr(
        "*", "active_users / cohort_size AS active_share"
    )


def deposit_concentration(
    users: DataFrame, cards: DataFrame, num_bands: int = 100
) -> DataFrame:
    """Summarize customer balances by quantile band, highest first, with a cumulative total."""
    balances = users_with_holdings(users, cards).selectExpr(
        "user_id", "live_balance AS holding", "-live_balance AS richest_first"
    )
    ranked, user_count = number_rows(balances, ["richest_first", "user_id"], "place")
    per_band = aggregate(
        ranked,
        [
            f"CAST(1 + {num_bands} * (place - 1) div {max(user_count, 1)} AS INT) AS band"
        ],
        """struct(count(*) AS user_count, min(holding) AS lowest_holding,
                  max(holding) AS highest_holding, sum(holding) AS band_total) AS figures""",
    )
    # Each band contributes to its own cumulative total and that of every later band.
    exploded = per_band.selectExpr(
        "*", f"explode(sequence(band, {num_bands})) AS up_to"
    )
    cumulative = aggregate(
        exploded,
        ["up_to"],
        "max(IF(band = up_to, figures, NULL)) AS figures",
        "sum(figures.band_total) AS cumulative_total",
    )
    return cumulative.filter("figures IS NOT NULL").selectExpr(
        "up_to AS band", "figures.*", "cumulative_total"
    )


def top_counterparties(ledger: DataFrame, cards: DataFrame, n: int = 3) -> DataFrame:
    """Return each customer's top ``n`` recipients by amount sent, excluding self-transfers."""
    card_pairs = aggregate(
        filter_money_flows(ledger),
        ["from_card_id", "to_card_id"],
        "count(*) AS n",
        "sum(amount) AS sent",
    )
    between_owners = (
        card_pairs.join(
            cards.selectExpr("id AS from_card_id", "user_id"), "from_card_id"
        )
        .join(
            cards.selectExpr("id AS to_card_id", "user_id AS counterparty_id"),
            "to_card_id",
        )
        .filter("user_id <> counterparty_id")
    )
    owner_pairs = aggregate(
        between_owners,
        ["user_id", "counterparty_id"],
        "sum(n) AS transfer_count",
        "sum(sent) AS total_amount",
    )
    ranked = top_n_per_group(
        owner_pairs, n, per="user_id", by="total_amount DESC, counterparty_id"
    )
    return ranked.selectExpr("user_id", "rank_no", "* EXCEPT (user_id, rank_no)")


def duplicate_customers(users: DataFrame) -> DataFrame:
    """Assign one ``person_id`` to users transitively linked by a full phone number or email.

    Each record gets an edge only to the lowest id with the same contact, avoiding all-pairs edges.
    """
    contacts = users.selectExpr(
        "id",
        f"""explode(array(concat('phone ', {clean_phone("phone_number")}),
                          concat('email ', nullif({clean_email("email")}, '')))) AS contact""",
    ).filter(
        f"startswith(contact, 'email ') OR length(contact) = length('phone ') + {PHONE_DIGITS}"
    )
    per_contact = aggregate(
        contacts, ["contact"], "min(id) AS first_id", "count(*) AS holders"
    )
    edges = skew_join(contacts, per_contact.filter("holders > 1"), "contact", "inner")
    components = with_component_totals(
        connected_components(edges.filter("id <> first_id"), "id", "first_id"),
        "min(node) AS person_id",
        "count(*) AS record_count",
    )
    return (
        users.selectExpr("id AS node")
        .join(components, "node", "left")
        .selectExpr(
            "node AS user_id",
            "coalesce(person_id, node) AS person_id",
            "coalesce(record_count, 1) AS record_count",
        )
    )
