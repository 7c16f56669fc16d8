"""Generate synthetic customers, cards, payments and requests for a test bank of any size.

Every value is hashed from the seed and the row key, so the same seed produces the same rows
regardless of partitioning. Names, email addresses, phone and card numbers cannot match real ones.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.clock import timestamp_literal
from tallyhouse.functions.draws import DeterministicRandom
from tallyhouse.functions.text import COUNTRY_CODE
from tallyhouse.operators.reports import active_cards
from tallyhouse.operators.rules import accounts
from tallyhouse.operators.views import users_with_holdings
from tallyhouse.plans.ordered import number_rows
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Changes

# Ranges and choices for generated values. Ranges are inclusive.
USER_STATUSES = ("active", "blocked", "inactive")
REGISTERED_DAYS_AGO = (31, 730)
CARDS_PER_USER = (1, 2)
CARD_TYPES = ("debit", "credit", "savings")
CARD_BALANCE_RANGE = (100_000, 500_000_000)
CARD_LIMIT = 150_000_000
CARD_MAX_AGE_DAYS = 365
BLOCKED_FRACTION = 0.1
PAYMENT_AMOUNT_RANGE = (5_000, 500_000)
PAYMENT_STATUSES = ("pending", "completed")
PAYMENT_DUE_WITHIN_DAYS = 10
PAYMENT_NOTICE_DAYS = (1, 5)
TRANSFER_AMOUNT_RANGE = (1_000, 500_000)
ATM_AMOUNT_RANGE = (10_000, 1_000_000)
ATM_TYPES = ("deposit", "withdrawal")
TRANSFER_FRACTION = 5 / 6

_SYLLABLES = (
    "bar",
    "cel",
    "dun",
    "fae",
    "gil",
    "hov",
    "jor",
    "kes",
    "lum",
    "nor",
    "pax",
    "tir",
)

# A multiplier coprime with 10 permutes the serial numbers without collisions.
_CARD_NUMBER_STRIDE = 381_966_011_250_107


def generate_users(
    spark: SparkSession, count: int, seed: int, as_of: datetime
) -> DataFrame:
    """Generate users with ids starting at 1, unique email addresses and zero balances."""
    rng = DeterministicRandom(seed, "id")
    now = timestamp_literal(as_of)

    def random_name(label: str) -> str:
        return f"concat({', '.join(rng.choice(f'{label} {n}', _SYLLABLES) for n in range(3))})"

    latest, earliest = (f"{now} - INTERVAL {days} DAYS" for days in REGISTERED_DAYS_AGO)
    subscriber_number = rng.between("phone", 0, 9_999_999)
    users = spark.range(1, count + 1).selectExpr(
        "id",
        f"initcap(concat({random_name('given')}, ' ', {random_name('family')})) AS name",
        f"concat('{COUNTRY_CODE}', lpad({subscriber_number}, 9, '0')) AS phone_number",
        f"concat({random_name('given')}, '.', id, '@bank.example') AS email",
        f"{rng.moment('registered', earliest, latest)} AS created_at",
    )
    return users.selectExpr(
        "*",
        f"{rng.moment('last active', 'created_at', now)} AS last_active_at",
        f"{rng.choice('status', USER_STATUSES)} AS status",
        "false AS is_vip",
        "0L AS total_balance",
    )


def generate_cards(
    users: DataFrame, seed: int, as_of: datetime, last_id: int = 0
) -> DataFrame:
    """Generate one or two cards per user, with ids after ``last_id``, and apply the limit rule."""
    card_count = DeterministicRandom(seed, "id").between("cards", *CARDS_PER_USER)
    slots = users.selectExpr(
        "id AS user_id", f"explode(sequence(1, {card_count})) AS slot"
    )
    numbered, _ = number_rows(slots, ["user_id", "slot"], "card_no")
    rng = DeterministicRandom(seed, "user_id, slot")
    now = timestamp_literal(as_of)
    serial = f"CAST({last_id}L + card_no AS DECIMAL(20))"
    earliest = f"{now} - INTERVAL {CARD_MAX_AGE_DAYS} DAYS"
    cards = numbered.selectExpr(
        f"{last_id}L + card_no AS id",
        "user_id",
        f"lpad({serial} * {_CARD_NUMBER_STRIDE} % {10**15}, 16, '0') AS card_number",
        f"{rng.between('balance', *CARD_BALANCE_RANGE)} AS balance",
        f"{rng.chance('blocked', BLOCKED_FRACTION)} AS is_blocked",
        f"{rng.moment('issued', earliest, now)} AS created_at",
        f"{rng.choice('type', CARD_TYPES)} AS card_type",
        f"{CARD_LIMIT}L AS limit_amount",
    )
    return accounts.block_over_limit(cards).selectExpr(*cards.columns)


def generate_payments(
    cards: DataFrame, per_card: int, seed: int, as_of: datetime, last_id: int = 0
) -> DataFrame:
    """Generate ``per_card`` scheduled payments for every card, with ids after ``last_id``."""
    if per_card < 1:
        raise ValueError("per_card must be at least 1")
    numbered, _ = number_rows(
        cards.selectExpr("id AS card_id", "user_id"), ["card_id"], "card_no"
    )
    rng = DeterministicRandom(seed, "card_id, slot")
    now = timestamp_literal(as_of)
    margin = f"INTERVAL {PAYMENT_DUE_WITHIN_DAYS} DAYS"
    due_at = rng.moment("due", f"{now} - {margin}", f"{now} + {margin}")
    return numbered.selectExpr(
        "*", f"explode(sequence(1, {per_card})) AS slot"
    ).selectExpr(
        f"{last_id}L + (card_no - 1) * {per_card} + slot AS id",
        "user_id",
        "card_id",
        f"{rng.between('amount', *PAYMENT_AMOUNT_RANGE)} AS amount",
        f"{due_at} AS payment_date",
        f"{rng.choice('status', PAYMENT_STATUSES)} AS status",
        f"{due_at} - INTERVAL 1 DAY * {rng.between('notice', *PAYMENT_NOTICE_DAYS)} AS created_at",
    )


def generate_requests(
    cards: DataFrame, per_card: int, seed: int, as_of: datetime
) -> DataFrame:
    """Generate a day of transfer and ATM requests after ``as_of``, ``per_card`` per unblocked card.

    Cards are sampled uniformly, and a transfer's sender and receiver always differ. If there is
    only one card, all requests are ATM requests.
    """
    eligible_cards, card_count = number_rows(active_cards(cards), ["id"], "card_no")
    rng = DeterministicRandom(seed, "id")
    now = timestamp_literal(as_of)
    is_transfer = rng.chance("transfer", TRANSFER_FRACTION if card_count > 1 else 0)
    sender = rng.between("sender", 1, card_count)
    receiver_offset = rng.between("receiver", 0, max(card_count - 2, 0))
    requests = cards.sparkSession.range(1, card_count * per_card + 1).selectExpr(
        "id AS seq",
        f"{rng.moment('requested', now, f'{now} + INTERVAL 1 DAY')} AS requested_at",
        f"IF({is_transfer}, 'transfer', {rng.choice('type', ATM_TYPES)}) AS op_type",
        f"{sender} AS from_no",
        f"IF({is_transfer}, ({sender} + {receiver_offset}) % {card_count} + 1, NULL) AS to_no",
        f"""IF({is_transfer}, {rng.between("amount", *TRANSFER_AMOUNT_RANGE)},
                              {rng.between("amount", *ATM_AMOUNT_RANGE)}) AS amount""",
    )
    for side in ("from", "to"):
        card_lookup = eligible_cards.selectExpr(
            f"card_no AS {side}_no", f"id AS {side}_card_id"
        )
        requests = requests.join(card_lookup, f"{side}_no", "left").drop(f"{side}_no")
    return requests


def generate_bank(
    spark: SparkSession,
    user_count: int,
    seed: int,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> Changes:
    """Generate a new bank with the welcome, limit, total balance and VIP rules already applied."""
    base_users = generate_users(spark, user_count, seed, as_of)
    cards = generate_cards(base_users, seed, as_of)
    users = users_with_holdings(base_users, cards).selectExpr(
        "* EXCEPT (total_balance, is_vip)",
        "user_id AS id",
        "live_balance AS total_balance",
        f"live_balance >= {policy.vip_total} AS is_vip",
    )
    return Changes(
        replace={
            "bank_users": users,
            "cards": cards,
            "scheduled_payments": generate_payments(cards, 1, seed, as_of),
            "audit_logs": accounts.build_welcome_logs(base_users),
            "vip_users": accounts.build_vip_records(users.filter("is_vip")),
        },
        adopt={"card_transactions": [], "fraud_cases": [], "blocked_users": []},
    )
