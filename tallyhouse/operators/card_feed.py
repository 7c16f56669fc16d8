"""Card CDC feed: inserts, full-row updates and deletes, ordered by ``(changed_at, seq)``.

All functions expect deduplicated changes.
"""

from pyspark.sql import DataFrame

from tallyhouse.operators.rules.accounts import is_over_limit, write_cards
from tallyhouse.plans.ordered import Timelines, running_last, running_sum
from tallyhouse.plans.relations import aggregate, union_by_name
from tallyhouse.plans.workspace import run_concurrently, materialize, measured
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes

_CHANGE_ORDER_COLUMNS = ("changed_at", "seq")
_UPSERT_COLUMNS = (
    "user_id",
    "card_number",
    "balance",
    "created_at",
    "card_type",
    "limit_amount",
)


def merged_cards(cards: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all upserts and deletes to the cards.

    A block persists through later updates and is cleared only by a delete. A card therefore ends
    up blocked if any blocking change follows its last delete, so one aggregation per card is
    enough and the changes need not be replayed in order.
    """
    order_key = f"struct({', '.join(_CHANGE_ORDER_COLUMNS)})"
    is_blocking_change = f"NOT is_delete AND (is_blocked OR {is_over_limit()})"
    net_changes = aggregate(
        changes,
        ["card_id AS id"],
        f"max(struct({', '.join([*_CHANGE_ORDER_COLUMNS, 'is_delete', *_UPSERT_COLUMNS])})) AS change",
        f"max(IF(is_delete, {order_key}, NULL)) AS last_delete",
        f"max(IF({is_blocking_change}, {order_key}, NULL)) AS last_block",
    )
    is_blocked = """IF(last_delete IS NULL, is_blocked OR last_block IS NOT NULL,
                    last_block > last_delete) IS TRUE"""
    remaining_cards = cards.join(net_changes, "id", "full").filter(
        "change.is_delete IS NOT TRUE"
    )
    return remaining_cards.selectExpr(
        "id",
        *(
            f"IF(change IS NULL, {column}, change.{column}) AS {column}"
            for column in _UPSERT_COLUMNS
        ),
        f"{is_blocked} AS is_blocked",
    )


def _build_card_timeline(
    cards: DataFrame, changes: DataFrame, *columns: str
) -> DataFrame:
    """Union stored card rows with their changes. Stored rows have null timestamps and sort first."""
    return union_by_name(
        cards.selectExpr("id AS card_id", "false AS is_delete", *columns),
        changes.selectExpr("card_id", "is_delete", *columns, *_CHANGE_ORDER_COLUMNS),
    )


def _filter_changed_cards(cards: DataFrame, changes: DataFrame) -> DataFrame:
    return cards.join(changes.selectExpr("card_id AS id").distinct(), "id", "left_semi")


def get_affected_owners(cards: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the users who owned a changed card at any point. May contain duplicates."""
    entries = _build_card_timeline(
        _filter_changed_cards(cards, changes), changes, "user_id"
    )
    return entries.filter("NOT is_delete").select("user_id")


def compute_owner_overshoots(cards: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each affected owner's peak total balance after any change minus their final total."""
    entries = materialize(
        _build_card_timeline(
            _filter_changed_cards(cards, changes), changes, "user_id", "balance"
        )
    )
    state_expr = "IF(is_delete, NULL, struct(user_id, coalesce(balance, 0) AS balance))"
    transitions = Timelines.of(entries, ["card_id"], _CHANGE_ORDER_COLUMNS).neighbours(
        f"{state_expr} AS after",
        f"lag({state_expr}) OVER ({{window}}) AS before",
        before=1,
    )
    # Emit one net delta if the owner is unchanged, so a partial update never counts as a peak.
    same_owner = "before.user_id = after.user_id"
    deltas = transitions.rows.filter("seq IS NOT NULL").selectExpr(
        *_CHANGE_ORDER_COLUMNS,
        f"""stack(2, after.user_id, after.balance - IF({same_owner}, before.balance, 0),
                     IF({same_owner}, NULL, before.user_id), -before.balance) AS (user_id, move)""",
    )
    per_owner = Timelines.of(
        materialize(deltas.filter("user_id IS NOT NULL")),
        ["user_id"],
        _CHANGE_ORDER_COLUMNS,
    )
    cumulative_deltas = per_owner.running(gain=running_sum("move")).rows
    return aggregate(
        cumulative_deltas, ["user_id"], "max(gain) - sum(move) AS overshoot"
    )


def apply_card_changes(
    bank: Bank, changes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Changes:
    """Merge changes, refresh owner totals and apply VIP promotion, including intermediate peaks."""
    changes, max_ids = measured(
        changes, "max(card_id) AS cards", "max(user_id) AS bank_users"
    )
    cards, owner_overshoots = run_concurrently(
        bank.spark,
        lambda: materialize(merged_cards(bank.cards, changes)),
        lambda: compute_owner_overshoots(bank.cards, changes),
    )
    # The feed supplies its own ids, so invalidate any cached max id that it exceeds.
    cached_ids = bank.manifest.last_ids
    stale_tables = [
        table for table in max_ids if (max_ids[table] or 0) > cached_ids.get(table, 0)
    ]
    tracking_updates = Changes(
        append={"applied_card_changes": changes}, last_ids=dict.fromkeys(stale_tables)
    )
    return write_cards(bank, cards, owner_overshoots, policy) + tracking_updates


def card_version_history(cards: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each card's owner, limit and block status."""
    entries = _build_card_timeline(
        cards, changes, "user_id", "limit_amount", "is_blocked", "created_at"
    )
    states = entries.selectExpr(
        "card_id",
        *_CHANGE_ORDER_COLUMNS,
        "coalesce(changed_at, created_at) AS valid_from",
        "IF(is_delete, NULL, struct(user_id, limit_amount, is_blocked)) AS state",
    )
    versions = (
        Timelines.of(materialize(states), ["card_id"], _CHANGE_ORDER_COLUMNS)
        .neighbours("lag(state) OVER ({window}) AS previous_state", before=1)
        .transform(lambda df: df.filter("state IS DISTINCT FROM previous_state"))
        .neighbours("lead(changed_at) OVER ({window}) AS valid_to", after=1)
        .transform(lambda df: df.filter("state IS NOT NULL"))
        .running(version_no=running_sum("1"))
    )
    return versions.rows.selectExpr(
        "card_id", "version_no", "state.*", "valid_from", "valid_to"
    )


def request_card_state(
    requests: DataFrame, cards: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the owner, balance and state of each money request's card at the time of the request.

    This is an as-of join: requests and card entries share a timeline per card, with entries first
    on timestamp ties, and each request is matched to the latest preceding entry.
    """
    entries = _build_card_timeline(
        cards, changes, "is_blocked", "user_id", "balance"
    ).selectExpr(
        "card_id",
        "changed_at AS at",
        "false AS is_request",
        "seq",
        "struct(seq AS change_seq, is_delete, is_blocked, user_id, balance) AS entry",
    )
    request_events = requests.selectExpr(
        "from_card_id AS card_id", "requested_at AS at", "true AS is_request", "seq"
    )
    events = materialize(union_by_name(entries, request_events))
    per_card = Timelines.of(events, ["card_id"], ["at", "is_request", "seq"])
    requests_with_state = per_card.running(state=running_last("entry")).rows.filter(
        "is_request"
    )
    return requests_with_state.selectExpr(
        "seq",
        "state.change_seq",
        """CASE WHEN state.is_delete IS NOT FALSE THEN 'missing'
                WHEN state.is_blocked THEN 'blocked' ELSE 'open' END AS card_state""",
        "IF(state.is_delete, NULL, state.user_id) AS user_id",
        "IF(state.is_delete, NULL, state.balance) AS balance",
    )
