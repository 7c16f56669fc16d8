"""Create customers and cards from signup applications."""

from pyspark.sql import DataFrame

from tallyhouse.functions.text import clean_email, clean_phone
from tallyhouse.operators.rules.accounts import (
    block_over_limit,
    is_over_limit,
    build_vip_records,
    build_welcome_logs,
)
from tallyhouse.plans.ordered import number_rows
from tallyhouse.plans.relations import aggregate, skew_join, union_by_name
from tallyhouse.plans.workspace import run_concurrently
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.schemas import quarantine_table_name


def normalize_phones(
    df: DataFrame, input_col: str = "raw_phone", output_col: str = "phone_number"
) -> DataFrame:
    """Add a column with the normalized form of the phone numbers in ``input_col``."""
    return df.selectExpr("*", f"{clean_phone(input_col)} AS {output_col}")


def review_signups(signups: DataFrame, users: DataFrame) -> DataFrame:
    """Normalize and validate signups, setting ``reason`` on rejected rows.

    Emails must be unique: an existing customer takes precedence, then the earliest applicant.
    """
    cleaned = normalize_phones(signups).selectExpr(
        "* EXCEPT (email)",
        "email AS raw_email",
        f"{clean_email('email')} AS email",
        "struct(submitted_at, signup_id) AS turn",
    )
    all_emails = union_by_name(
        cleaned.select("email", "turn"),
        users.selectExpr(f"{clean_email('email')} AS email"),
    )
    first_signups = aggregate(
        all_emails, ["email"], "IF(bool_or(turn IS NULL), NULL, min(turn)) AS winner"
    )
    return skew_join(
        cleaned, first_signups.filter("winner IS NOT NULL"), "email"
    ).selectExpr(
        "* EXCEPT (turn, winner)",
        """CASE WHEN email IS NULL OR email = '' THEN 'missing_email'
                WHEN turn IS DISTINCT FROM winner THEN 'duplicate_email' END AS reason""",
    )


def onboard_customers(
    bank: Bank, signups: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Changes:
    """Open accounts for accepted signups, applying the welcome, limit, total and VIP rules."""
    validated = review_signups(signups, bank.users)
    (numbered, signup_count), last_user_id, last_card_id = run_concurrently(
        bank.spark,
        lambda: number_rows(validated, ["submitted_at", "signup_id"], "signup_no"),
        lambda: bank.last_id("bank_users"),
        lambda: bank.last_id("cards"),
    )
    total_balance = (
        "aggregate(opened, 0L, (total, card) -> total + coalesce(card.balance, 0))"
    )
    exceeds_limit = is_over_limit("card.balance", "card.limit_amount")
    outcomes = numbered.selectExpr(
        "*",
        f"IF(reason IS NULL, {last_user_id}L + signup_no, NULL) AS user_id",
        "IF(reason IS NULL, coalesce(array_compact(new_cards), array()), NULL) AS opened",
    ).selectExpr(
        "*",
        "array_size(opened) AS total_cards",
        f"array_size(filter(opened, card -> {exceeds_limit})) AS blocked_cards",
        f"{total_balance} AS total_balance",
        f"{total_balance} >= {policy.vip_total} AS is_vip",
    )
    accepted = outcomes.filter("reason IS NULL")
    users = accepted.selectExpr(
        "*",
        "user_id AS id",
        "submitted_at AS created_at",
        "submitted_at AS last_active_at",
        "'active' AS status",
    )
    cards, card_count = number_rows(
        accepted.selectExpr(
            "user_id", "submitted_at", "posexplode(opened) AS (entry, card)"
        ),
        ["user_id", "entry"],
        "card_no",
    )
    cards = cards.selectExpr(
        f"{last_card_id}L + card_no AS id",
        "user_id",
        "card.*",
        "false AS is_blocked",
        "submitted_at AS created_at",
    )
    rejected = numbered.filter("reason IS NOT NULL").selectExpr(
        "* EXCEPT (email)", "raw_email AS email", "reason AS verdict"
    )
    return Changes(
        append={
            "bank_users": users,
            "cards": block_over_limit(cards),
            "audit_logs": build_welcome_logs(users),
            "vip_users": build_vip_records(users.filter("is_vip")),
            "signup_outcomes": outcomes,
            quarantine_table_name("signups"): rejected,
        },
        last_ids={
            "bank_users": last_user_id + signup_count,
            "cards": last_card_id + card_count,
        },
    )
