"""Batch queries for account rules, fraud rules and the card change feed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import upkeep
from tallyhouse.operators import card_feed
from tallyhouse.operators.analytics import audit
from tallyhouse.operators.rules import accounts, fraud
from tallyhouse.operators.views import with_owner
from tallyhouse.plans.workspace import new_scratch_path
from tallyhouse.sources.bank import Bank


def _get_rule_hits(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    bank = upkeep.ledger_rules_backfill(
        spark, folder, new_scratch_path(spark, rule), rules=(rule,)
    )
    return bank[fraud.HITS]


_JUDGED_LEDGER = """
SELECT ledger.*, cards.user_id, cards.id IS NOT NULL AS card_known,
       coalesce(amount >= 150000000, false) AS large_hit,
       from_card_id IS NOT NULL AND coalesce(
           ledger.created_at - lag(ledger.created_at, 2) OVER history <= INTERVAL 300 SECONDS, false
       ) AS velocity_hit,
       sum(amount) OVER last_ten // nullif(count(amount) OVER last_ten, 0) AS mean
FROM card_transactions AS ledger LEFT JOIN cards ON cards.id = from_card_id
WINDOW history AS (PARTITION BY from_card_id ORDER BY ledger.created_at, ledger.id),
       last_ten AS (history ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
"""
_IS_ANOMALY = (
    "coalesce(from_card_id IS NOT NULL AND mean > 0 AND amount > 10 * mean, false)"
)


def ledger_rules_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Run all three fraud rules and return every ledger row with its hits and updated flag."""
    bank = upkeep.ledger_rules_backfill(spark, folder, new_scratch_path(spark, "rules"))
    hit_cols = ["large_hit", "velocity_hit", "anomaly_hit"]
    hits = bank[fraud.HITS].selectExpr("transaction_id AS id", *hit_cols)
    ledger_with_hits = bank.ledger.join(hits, "id", "left").fillna(False, hit_cols)
    return with_owner(ledger_with_hits, bank.cards, "from_card_id").selectExpr(
        "id AS transaction_id", "user_id", *hit_cols, "is_flagged"
    )


LEDGER_RULES_BACKFILL_SQL = f"""
SELECT id AS transaction_id, user_id, large_hit, velocity_hit, {_IS_ANOMALY} AS anomaly_hit,
       if(large_hit OR anomaly_hit, true, is_flagged) AS is_flagged
FROM ({_JUDGED_LEDGER})
"""


def flag_large(spark: SparkSession, folder: str) -> DataFrame:
    """Flag large transactions and return each with the fraud case opened for its sender."""
    return _get_rule_hits(spark, folder, fraud.LARGE).selectExpr(
        "transaction_id",
        "card_id AS from_card_id",
        "amount",
        "user_id",
        "IF(card_known, 'pending', NULL) AS case_status",
    )


FLAG_LARGE_SQL = f"""
SELECT id AS transaction_id, from_card_id, amount, user_id,
       if(card_known, 'pending', NULL) AS case_status
FROM ({_JUDGED_LEDGER}) WHERE large_hit
"""


def velocity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Block cards used three times within five minutes and return the fraud case for each hit."""
    return _get_rule_hits(spark, folder, fraud.VELOCITY).selectExpr(
        "transaction_id", "card_id", "created_at", "user_id", "'blocked' AS case_status"
    )


VELOCITY_CHECK_SQL = f"""
SELECT id AS transaction_id, from_card_id AS card_id, created_at, user_id, 'blocked' AS case_status
FROM ({_JUDGED_LEDGER}) WHERE velocity_hit
"""


def flag_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag and log amounts over ten times the card's rolling mean; return each with that mean."""
    hits = _get_rule_hits(spark, folder, fraud.ANOMALY)
    return hits.selectExpr("transaction_id", "card_id", "amount", "recent_mean")


FLAG_ANOMALIES_SQL = f"""
SELECT id AS transaction_id, from_card_id AS card_id, amount, mean::BIGINT AS recent_mean
FROM ({_JUDGED_LEDGER}) WHERE {_IS_ANOMALY}
"""


def fraud_rule_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fraud rule's monthly precision and recall against the stored flags."""
    return audit.fraud_rule_scorecard(Bank.open(spark, folder).ledger)


FRAUD_RULE_SCORECARD_SQL = f"""
WITH verdicts AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start, is_flagged,
           unnest(['large', 'velocity', 'anomaly']) AS rule,
           unnest([large_hit, velocity_hit, {_IS_ANOMALY}]) AS hit
    FROM ({_JUDGED_LEDGER})
)
SELECT month_start, rule, count(*) FILTER (hit) AS hits,
       count(*) FILTER (hit AND is_flagged) AS flagged_hits,
       count(*) FILTER (is_flagged) AS flagged,
       flagged_hits / nullif(hits, 0) AS hit_precision,
       flagged_hits / nullif(flagged, 0) AS flag_recall
FROM verdicts GROUP BY month_start, rule
"""


def block_over_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each card's block status after applying the balance limit rule."""
    updated_cards = accounts.block_over_limit(Bank.open(spark, folder).cards)
    return updated_cards.selectExpr("id AS card_id", "is_blocked", "newly_blocked")


BLOCK_OVER_LIMIT_SQL = """
SELECT id AS card_id, if(balance > limit_amount, true, cards.is_blocked) AS is_blocked,
       if(balance > limit_amount, NOT cards.is_blocked, false) AS newly_blocked
FROM cards
"""


def promote_vips(spark: SparkSession, folder: str) -> DataFrame:
    """Promote customers with a qualifying total balance to VIP.

    Return every customer's VIP flag and whether a VIP record was inserted.
    """
    bank = upkeep.promote_vips(spark, folder, new_scratch_path(spark, "vips"))
    new_vips = bank["vip_users"].join(
        Bank.open(spark, folder)["vip_users"], "user_id", "left_anti"
    )
    vip_flags = bank.users.selectExpr("id AS user_id", "is_vip").join(
        new_vips, "user_id", "left"
    )
    return vip_flags.selectExpr("user_id", "is_vip", "reason IS NOT NULL AS new_record")


PROMOTE_VIPS_SQL = """
SELECT id AS user_id, if(total_balance >= 900000000, true, is_vip) AS is_vip,
       if(total_balance >= 900000000, id NOT IN (SELECT vip.user_id FROM vip_users AS vip), false)
           AS new_record
FROM bank_users
"""


def welcome_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the welcome message for every customer."""
    return accounts.build_welcome_logs(Bank.open(spark, folder).users).drop(
        "created_at"
    )


WELCOME_LOGS_SQL = f"""
SELECT id AS user_id, '{accounts.WELCOME_MESSAGE}' || name AS message FROM bank_users
"""


def sweep_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Sweep 5% of each transfer to the sender's oldest unblocked savings card; return all cards."""
    bank = Bank.open(spark, folder)
    return accounts.sweep_savings(bank.ledger, bank.cards)


SWEEP_SAVINGS_SQL = """
WITH targets AS (
    SELECT user_id, first(id ORDER BY created_at, id) AS target_id
    FROM cards WHERE card_type = 'savings' AND NOT is_blocked GROUP BY ALL
), sweeps AS (
    SELECT from_card_id, target_id, amount // 20 AS share
    FROM card_transactions JOIN cards ON cards.id = from_card_id JOIN targets USING (user_id)
    WHERE status = 'success' AND transaction_type = 'transfer' AND amount > 0
), moved AS (
    SELECT id AS card_id, coalesce(balance, 0) AS opening,
           (SELECT coalesce(sum(share), 0)::BIGINT FROM sweeps WHERE from_card_id = id)
               AS swept_out,
           (SELECT coalesce(sum(share), 0)::BIGINT FROM sweeps WHERE target_id = id) AS swept_in
    FROM cards
)
SELECT card_id, swept_out, swept_in, opening + swept_in - swept_out AS balance FROM moved
"""


def merge_card_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into the cards table and return the updated cards."""
    return upkeep.merge_card_changes(
        spark, folder, new_scratch_path(spark, "cards")
    ).cards


MERGE_CARD_CHANGES_SQL = """
WITH lives AS (
    SELECT *, count(*) FILTER (is_delete) OVER (PARTITION BY card_id ORDER BY changed_at, seq)
                  AS deletes
    FROM (SELECT DISTINCT * FROM card_changes)
)
SELECT card_id AS id, user_id, card_number, balance,
       bool_or(coalesce(NOT is_delete AND (is_blocked OR balance > limit_amount), false))
           OVER (PARTITION BY card_id, deletes)
           OR deletes = 0 AND card_id IN (SELECT id FROM cards WHERE is_blocked) AS is_blocked,
       created_at, card_type, limit_amount
FROM lives
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY changed_at DESC, seq DESC) = 1
    AND NOT is_delete
UNION ALL BY NAME
SELECT * FROM cards WHERE id NOT IN (SELECT card_id FROM card_changes)
"""


def refresh_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute total balances for customers whose cards changed; return every customer's total."""
    bank = upkeep.refresh_totals(spark, folder, new_scratch_path(spark, "totals"))
    totals = bank.users.selectExpr("id AS user_id", "total_balance")
    return totals.join(bank["refreshed_totals"], "user_id", "left").selectExpr(
        "user_id", "total_balance", "new_total IS NOT NULL AS refreshed"
    )


REFRESH_TOTALS_SQL = f"""
WITH affected AS (
    SELECT user_id AS id, true AS hit FROM cards
    WHERE cards.id IN (SELECT card_id FROM card_changes)
    UNION SELECT user_id, true FROM card_changes WHERE NOT is_delete
), live AS (
    SELECT user_id AS id, sum(balance)::BIGINT AS held FROM ({MERGE_CARD_CHANGES_SQL})
    GROUP BY user_id
)
SELECT id AS user_id, if(hit, coalesce(held, 0), total_balance) AS total_balance,
       hit IS NOT NULL AS refreshed
FROM bank_users LEFT JOIN affected USING (id) LEFT JOIN live USING (id)
"""


def card_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 history of each card's owner, limit and block status."""
    bank = Bank.open(spark, folder)
    return card_feed.card_version_history(bank.cards, bank.pending("card_changes"))


CARD_VERSION_HISTORY_SQL = """
WITH entries AS (
    SELECT id AS card_id, 0 AS source, created_at AS valid_from, 0 AS seq, user_id, limit_amount,
           is_blocked, [user_id, limit_amount, is_blocked::BIGINT]::VARCHAR AS state
    FROM cards
    UNION
    SELECT card_id, 1, changed_at, seq, user_id, limit_amount, is_blocked,
           if(is_delete, 'absent', [user_id, limit_amount, is_blocked::BIGINT]::VARCHAR)
    FROM card_changes
), starts AS (
    SELECT * FROM entries
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY card_id ORDER BY source, valid_from, seq)
)
SELECT card_id, count(*) FILTER (state <> 'absent') OVER history AS version_no,
       user_id, limit_amount, is_blocked, valid_from, lead(valid_from) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY card_id ORDER BY source, valid_from, seq)
QUALIFY state <> 'absent'
"""


def request_card_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the card's owner and state as of each money request, for dispute resolution."""
    bank = Bank.open(spark, folder)
    requests = bank["money_requests"].dropDuplicates(["seq"])
    return card_feed.request_card_state(
        requests, bank.cards, bank.pending("card_changes")
    )


REQUEST_CARD_STATE_SQL = """
SELECT request.seq, change.seq AS change_seq,
       CASE WHEN coalesce(change.is_delete, cards.id IS NULL) THEN 'missing'
            WHEN if(change.seq IS NULL, cards.is_blocked, change.is_blocked) THEN 'blocked'
            ELSE 'open' END AS card_state,
       CASE WHEN change.seq IS NULL THEN cards.user_id
            WHEN NOT change.is_delete THEN change.user_id END AS user_id,
       CASE WHEN change.seq IS NULL THEN cards.balance
            WHEN NOT change.is_delete THEN change.balance END AS balance
FROM money_requests AS request
LEFT JOIN cards ON cards.id = from_card_id
LEFT JOIN card_changes AS change ON card_id = from_card_id AND changed_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request.seq ORDER BY changed_at DESC, change.seq DESC) = 1
"""
