"""Checks and extracts for auditors."""

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import month_of
from tallyhouse.functions.draws import DeterministicRandom
from tallyhouse.operators.rules import fraud
from tallyhouse.operators.views import IS_SUCCESSFUL
from tallyhouse.plans.ordered import Timelines, running_last, running_sum
from tallyhouse.plans.relations import (
    aggregate,
    broadcast_if_small,
    skew_join,
    union_by_name,
)
from tallyhouse.plans.workspace import counted, materialize
from tallyhouse.policy import DEFAULT_POLICY, Policy


def audit_sample(
    ledger: DataFrame, seed: int, one_in: int = 100, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all flagged or large transactions and a sample of the rest, with sampling weights.

    Sampling depends only on the row's id and the seed, so it is stable when rows are reordered
    or added.
    """
    always_included = f"is_flagged OR {fraud.is_large(policy)}"
    is_sampled = f"{DeterministicRandom(seed, 'id').between('audit', 1, one_in)} = 1"
    return ledger.filter(f"{always_included} OR {is_sampled}").selectExpr(
        "id AS transaction_id",
        "amount",
        f"IF({always_included}, 1L, {one_in}L) AS weight",
    )


def fraud_rule_scorecard(
    ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each fraud rule's monthly precision and recall against the stored flags.

    Pass a different policy to backtest threshold changes without writing any data.
    """
    rule_hits = fraud.judge(ledger, policy)
    rule_counts_sql = ", ".join(
        f"""struct('{rule}' AS rule, count_if({rule}_hit) AS hits,
                   count_if({rule}_hit AND is_flagged) AS flagged_hits)"""
        for rule in fraud.ALL_RULES
    )
    monthly_counts = aggregate(
        rule_hits,
        [f"{month_of('created_at')} AS month_start"],
        f"array({rule_counts_sql}) AS rules",
        "count_if(is_flagged) AS flagged",
    )
    return monthly_counts.selectExpr(
        "month_start", "inline(rules)", "flagged"
    ).selectExpr(
        "*",
        "flagged_hits / nullif(hits, 0) AS hit_precision",
        "flagged_hits / nullif(flagged, 0) AS flag_recall",
    )


def _filter_flagged_or_with_case(ledger: DataFrame, cases: DataFrame) -> DataFrame:
    """Filter the ledger to rows that are ``flagged`` or have a case, to keep later joins small."""
    ids_with_case = broadcast_if_small(
        *counted(cases.select("transaction_id").distinct())
    )
    transactions = ledger.selectExpr(
        "id AS transaction_id",
        "from_card_id",
        "amount",
        "is_flagged IS TRUE AS flagged",
    )
    unflagged = transactions.filter("NOT flagged").join(
        ids_with_case, "transaction_id", "left_semi"
    )
    return transactions.filter("flagged").unionByName(unflagged)


def fraud_case_gaps(
    ledger: DataFrame, cases: DataFrame, cards: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the flags and cases missing from the investigators' report, with a reason for each."""
    case_counts = aggregate(cases, ["transaction_id"], "count(*) AS case_count")
    suspicious = _filter_flagged_or_with_case(ledger, cases).join(
        case_counts, "transaction_id", "full"
    )
    owned_cards = cards.join(users.selectExpr("id AS user_id"), "user_id", "left_semi")
    senders = owned_cards.selectExpr("id AS from_card_id", "true AS sender_known")
    gaps = suspicious.join(senders, "from_card_id", "left").selectExpr(
        "transaction_id",
        """CASE WHEN flagged IS NULL THEN 'unknown_transaction'
                WHEN NOT flagged THEN 'case_without_flag'
                WHEN case_count IS NULL THEN 'flag_without_case'
                WHEN sender_known IS NULL THEN 'unknown_sender' END AS gap""",
        "coalesce(case_count, 0) AS case_count",
        "amount",
    )
    return gaps.filter("gap IS NOT NULL")


def transaction_audit_trail(
    ledger: DataFrame, cases: DataFrame, logs: DataFrame
) -> DataFrame:
    """Collect distinct case reasons and all log messages per flagged or investigated transaction.

    Duplicate log entries are collapsed into counts before the shuffle and expanded in the result.
    """
    reasons = aggregate(
        cases, ["transaction_id"], "sort_array(collect_set(reason)) AS case_reasons"
    )
    transactions, row_count = counted(_filter_flagged_or_with_case(ledger, cases))
    suspicious = transactions.join(reasons, "transaction_id", "left")
    transaction_ids = broadcast_if_small(
        transactions.select("transaction_id"), row_count
    )
    valid_logs = logs.filter("transaction_id IS NOT NULL AND message IS NOT NULL")
    entries = aggregate(
        skew_join(valid_logs, transaction_ids, "transaction_id", "left_semi"),
        ["transaction_id", "created_at", "message"],
        "CAST(count(*) AS INT) AS repeats",
    )
    entry = "struct(created_at IS NULL AS undated, created_at, message, repeats)"
    trails = aggregate(
        entries, ["transaction_id"], f"sort_array(collect_list({entry})) AS entries"
    )
    messages = "flatten(transform(entries, entry -> array_repeat(entry.message, entry.repeats)))"
    return suspicious.join(trails, "transaction_id", "left").selectExpr(
        "transaction_id",
        "amount",
        "coalesce(case_reasons, array()) AS case_reasons",
        f"coalesce({messages}, array()) AS log_messages",
    )


def find_duplicate_postings(ledger: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Find successful transactions that duplicate one posted up to ``within_seconds`` earlier.

    ``original_id`` identifies the first transaction in each run of duplicates.
    """
    dedup_keys = ["from_card_id", "to_card_id", "transaction_type", "amount"]
    posted = ledger.filter(
        f"{IS_SUCCESSFUL} AND from_card_id IS NOT NULL AND amount IS NOT NULL"
    )
    is_duplicate = f"lag(created_at) OVER ({{window}}) >= created_at - INTERVAL {within_seconds} SECONDS"
    runs = (
        Timelines.of(
            posted.selectExpr(*dedup_keys, "created_at", "id"),
            dedup_keys,
            ["created_at", "id"],
        )
        .neighbours(
            f"IF({is_duplicate}, lag(id) OVER ({{window}}), NULL) AS previous_id",
            before=1,
        )
        .running(original_id=running_last("IF(previous_id IS NULL, id, NULL)"))
    )
    return runs.rows.filter("previous_id IS NOT NULL").selectExpr(
        "id AS transaction_id",
        "previous_id",
        "original_id",
        "from_card_id AS card_id",
        "amount",
    )


def activity_after_block(
    ledger: DataFrame, cards: DataFrame, block_events: DataFrame
) -> DataFrame:
    """Return debits made at or after a customer's first block.

    Each row includes the latest block time and the number of blocks as of the debit.
    """
    blocks = block_events.selectExpr("user_id", "blocked_at AS created_at").distinct()
    first_blocks = aggregate(blocks, ["user_id"], "min(created_at) AS first_block")
    owners = cards.selectExpr("id AS from_card_id", "user_id")
    blocked_user_cards = skew_join(owners, first_blocks, "user_id", "inner")
    outgoing = ledger.filter(
        f"{IS_SUCCESSFUL} AND transaction_type IN ('transfer', 'withdrawal')"
    )
    debits = (
        outgoing.join(blocked_user_cards, "from_card_id")
        .filter("created_at >= first_block")
        .selectExpr("id AS transaction_id", "user_id", "amount", "created_at")
    )
    # Blocks have a null transaction id, so they sort before debits with the same timestamp.
    is_block = "transaction_id IS NULL"
    events = materialize(union_by_name(debits, blocks))
    timelines = Timelines.of(
        events, ["user_id"], ["created_at", "transaction_id"]
    ).running(
        blocked_at=running_last(f"IF({is_block}, created_at, NULL)"),
        earlier_blocks=running_sum(f"IF({is_block}, 1, 0)"),
    )
    return timelines.rows.filter(f"NOT {is_block}")
