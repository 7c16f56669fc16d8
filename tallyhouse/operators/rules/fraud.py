"""The three fraud detection rules, applied to transactions of every status and type.

* A **large amount** is flagged and opens a pending case for the sender.
* A **velocity** hit (too many transactions in a short window) blocks the card and opens a case.
* An **anomaly** (an amount far above the card's recent mean) is flagged and logged.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import day_of
from tallyhouse.functions.money import truncated_mean
from tallyhouse.operators.rules.accounts import block_cards
from tallyhouse.operators.rules.tails import keep_latest_tails
from tallyhouse.plans.ordered import Timelines
from tallyhouse.plans.relations import broadcast_if_small, skew_join, union_by_name
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes

LARGE = "large"
VELOCITY = "velocity"
ANOMALY = "anomaly"
ALL_RULES = (LARGE, VELOCITY, ANOMALY)

# Text written to fraud cases and audit logs. Reruns match on it to avoid writing duplicates.
LARGE_REASON = "rule: large amount"
VELOCITY_REASON = "rule: card used too often"
ANOMALY_MESSAGE = "rule: amount far above the recent mean"

HITS = "rule_hits"
ANY_HIT = "large_hit OR velocity_hit OR anomaly_hit"
FLAGGING_HIT = "large_hit OR anomaly_hit"


def is_large(policy: Policy = DEFAULT_POLICY) -> str:
    """Return the SQL predicate for the large-amount rule."""
    return f"(amount IS NOT NULL AND amount >= {policy.large_amount})"


def judge(
    ledger: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    rules: tuple[str, ...] = ALL_RULES,
) -> DataFrame:
    """Add ``large_hit``, ``velocity_hit``, ``anomaly_hit`` and ``recent_mean`` to ledger rows.

    A card's history is its preceding rows ordered by ``(created_at, id)``. Rules omitted from
    ``rules`` are not evaluated and never hit. Velocity and anomaly share one shuffle and sort.
    """
    if unknown_rules := set(rules) - set(ALL_RULES):
        raise ValueError(
            f"unknown rules {sorted(unknown_rules)}; choose from {ALL_RULES}"
        )
    burst_start = "CAST(NULL AS TIMESTAMP_NTZ)"
    recent_mean = "CAST(NULL AS BIGINT)"
    lookback_rows = 0
    if VELOCITY in rules:
        lookback_rows = policy.velocity_count - 1
        burst_start = f"lag(created_at, {lookback_rows}) OVER ({{window}})"
    if ANOMALY in rules:
        lookback_rows = max(lookback_rows, policy.anomaly_history)
        frame = f"ROWS BETWEEN {policy.anomaly_history} PRECEDING AND 1 PRECEDING"
        recent_mean = truncated_mean("amount", f"OVER ({{window}} {frame})")
    history_exprs = (
        f"IF(from_card_id IS NULL, NULL, {burst_start}) AS burst_start",
        f"IF(from_card_id IS NULL, NULL, {recent_mean}) AS recent_mean",
    )
    if lookback_rows:
        card_timelines = Timelines.of(ledger, ["from_card_id"], ["created_at", "id"])
        enriched = card_timelines.neighbours(*history_exprs, before=lookback_rows).rows
    else:
        enriched = ledger.selectExpr("*", *history_exprs)
    # Dividing the amount is equivalent to multiplying the mean, and cannot overflow.
    is_anomalous = (
        f"recent_mean > 0 AND (amount - 1) div {policy.anomaly_factor} >= recent_mean"
    )
    in_velocity_window = (
        f"burst_start >= created_at - INTERVAL {policy.velocity_seconds} SECONDS"
    )
    return enriched.selectExpr(
        "* EXCEPT (burst_start)",
        f"{is_large(policy) if LARGE in rules else 'false'} AS large_hit",
        f"({in_velocity_window}) IS TRUE AS velocity_hit",
        f"(amount > 0 AND {is_anomalous}) IS TRUE AS anomaly_hit",
    )


def get_rule_hits(
    evaluated: DataFrame, cards: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the evaluated rows that triggered a rule, with the card's owner and ``card_known``."""
    hits = evaluated.filter(ANY_HIT).selectExpr(
        "id AS transaction_id",
        "from_card_id AS card_id",
        "amount",
        "created_at",
        "recent_mean",
        "large_hit",
        "velocity_hit",
        "anomaly_hit",
        *extra_cols,
    )
    owners = cards.selectExpr("id AS card_id", "user_id", "true AS card_known")
    return skew_join(hits, owners, "card_id")


def find_hits(
    ledger: DataFrame,
    cards: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    rules: tuple[str, ...] = ALL_RULES,
) -> DataFrame:
    """Return :func:`get_rule_hits` for a full ledger, ignoring existing flags, cases and blocks."""
    transactions = ledger.selectExpr("id", "from_card_id", "amount", "created_at")
    return get_rule_hits(judge(transactions, policy, rules), cards)


def build_fraud_cases(hits: DataFrame) -> DataFrame:
    """Build a pending case per large amount from a known card and a blocked case per velocity hit."""
    candidate_cases = hits.selectExpr(
        "transaction_id",
        "user_id",
        f"""stack(2, large_hit AND card_known, '{LARGE_REASON}', 'pending',
                     velocity_hit, '{VELOCITY_REASON}', 'blocked') AS (opens, reason, status)""",
    )
    return candidate_cases.filter("opens").drop("opens")


def build_anomaly_logs(hits: DataFrame) -> DataFrame:
    """Build one audit log row per anomaly."""
    return hits.filter("anomaly_hit").selectExpr(
        "transaction_id", f"'{ANOMALY_MESSAGE}' AS message", "created_at"
    )


def evaluate_ledger(
    bank: Bank, policy: Policy = DEFAULT_POLICY, rules: tuple[str, ...] = ALL_RULES
) -> Changes:
    """Write transactions that trigger a rule to ``rule_hits`` and maintain the tails table."""
    transactions = bank.ledger.select(
        "id", "from_card_id", "amount", "created_at", "is_flagged"
    )
    hits = get_rule_hits(judge(transactions, policy, rules), bank.cards, "is_flagged")
    return Changes(replace={HITS: hits}) + keep_latest_tails(bank, policy)


def act_on_hits(bank: Bank, rules: tuple[str, ...] = ALL_RULES) -> Changes:
    """Idempotently apply the flags, fraud cases, card blocks and audit logs for ``rule_hits``."""
    hits = bank[HITS]
    replace, append = {}, {}
    if LARGE in rules or VELOCITY in rules:
        existing_cases = bank.or_empty("fraud_cases").filter(
            f"reason IN {LARGE_REASON, VELOCITY_REASON}"
        )
        append["fraud_cases"] = _exclude_existing(
            build_fraud_cases(hits), existing_cases, ["transaction_id", "reason"]
        )
    if VELOCITY in rules:
        replace["cards"] = block_cards(bank.cards, hits.filter("velocity_hit"))
    if ANOMALY in rules:
        existing_logs = bank.or_empty("audit_logs").filter(
            f"message = '{ANOMALY_MESSAGE}'"
        )
        append["audit_logs"] = _exclude_existing(
            build_anomaly_logs(hits), existing_logs, ["transaction_id"]
        )
    return Changes(replace, append) + _flag_transactions(
        bank, hits.filter(FLAGGING_HIT)
    )


def _flag_transactions(bank: Bank, hits: DataFrame) -> Changes:
    """Flag the transactions in ``hits``, rewriting only the daily partitions with unflagged hits."""
    unflagged = hits.filter("is_flagged IS NOT TRUE")
    row_count, days = unflagged.selectExpr(
        "count(*)", f"collect_set({day_of('created_at')})"
    ).first()
    ids_to_flag = broadcast_if_small(
        unflagged.selectExpr("transaction_id AS id", "true AS due"), row_count
    )

    def apply_flags(rows: DataFrame) -> DataFrame:
        flag_expr = "coalesce(due, is_flagged) AS is_flagged"
        return rows.join(ids_to_flag, "id", "left").selectExpr(
            "* EXCEPT (is_flagged)", flag_expr
        )

    return bank.rewrite_days(days, apply_flags)


def _exclude_existing(
    rows: DataFrame, existing: DataFrame, join_keys: list[str]
) -> DataFrame:
    return rows.join(existing.select(*join_keys).distinct(), join_keys, "left_anti")


def evaluate_new_rows(
    new_rows: DataFrame, history: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run :func:`judge` on rows not yet in the ledger. ``history`` must cover the rules' lookback."""
    past_transactions = history.selectExpr("id", "from_card_id", "amount", "created_at")
    combined = union_by_name(
        new_rows.selectExpr("*", "true AS is_new"), past_transactions
    )
    return judge(combined, policy).filter("is_new").drop("is_new")
