"""Streaming jobs that apply money requests, ledger rows and card changes to the bank's tables."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.clock import day_of
from tallyhouse.operators.card_feed import apply_card_changes
from tallyhouse.operators.rules.accounts import block_cards
from tallyhouse.operators.rules.tails import get_lookback_history, keep_tails
from tallyhouse.operators.settlement.posting import post_to_ledger
from tallyhouse.operators.settlement.requests import settle_money_requests
from tallyhouse.operators.settlement.screening import validate_request_fields
from tallyhouse.plans.relations import prefilter_by_keys, union_by_name
from tallyhouse.plans.workspace import materialize, measured
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.run import Run
from tallyhouse.sources.schemas import LEDGER, quarantine_table_name
from tallyhouse.streaming.feeds import build_snapshot_writer

logger = logging.getLogger(__name__)

# Fully rewrite cards and customers after this many batches; in between, write only changed rows.
BATCHES_BETWEEN_MERGES = 16

# Larger batches also force a full rewrite: their patch would make every later read shuffle the table.
LARGEST_PATCHED_BATCH = 100_000


def request_intake(requests: DataFrame, run: Run) -> DataStreamWriter:
    """Deduplicate requests and append them to ``money_requests``, quarantining malformed ones.

    A request may be redelivered at any time. The target and quarantine tables serve as the
    deduplication state.
    """
    target_table = "money_requests"
    quarantine_table = quarantine_table_name("money_requests")

    def ingest_batch(bank: Bank, batch_df: DataFrame) -> Changes:
        # A lower bound on seq lets the scan skip files that hold only older requests.
        (min_seq,) = batch_df.selectExpr("coalesce(min(seq), 0)").first()
        existing_df = union_by_name(
            bank.or_empty(target_table), bank.or_empty(quarantine_table)
        ).filter(f"seq >= {min_seq}L")
        validated_df = materialize(
            validate_request_fields(
                batch_df.distinct().join(existing_df, "seq", "left_anti")
            )
        )
        is_valid = "verdict = 'valid'"
        return Changes(
            append={
                target_table: validated_df.filter(is_valid),
                quarantine_table: validated_df.filter(f"NOT {is_valid}"),
            }
        )

    return build_snapshot_writer(requests, run, "request_intake", ingest_batch)


def settlement(
    requests: DataFrame,
    run: Run,
    policy: Policy = DEFAULT_POLICY,
    verify_codes: bool = False,
) -> DataStreamWriter:
    """Settle money requests that arrive in ``(requested_at, seq)`` order, applying all rules.

    Each micro-batch has the same effect as the batch job: cards, totals, VIPs, ledger rows with
    their flags, cases, logs and outcomes are committed together.
    """

    def settle_batch(bank: Bank, batch_df: DataFrame) -> Changes:
        pending_df, size, watermark_changes = _get_pending_requests(
            bank, "money_requests", batch_df, "requested_at"
        )
        settlement_changes = settle_money_requests(
            bank, pending_df, policy, verify_codes
        )
        return _convert_to_patches(bank, settlement_changes, size) + watermark_changes

    return build_snapshot_writer(requests, run, "settlement", settle_batch)


def ledger_intake(
    transactions: DataFrame, run: Run, policy: Policy = DEFAULT_POLICY
) -> DataStreamWriter:
    """Deduplicate and append externally settled ledger rows, applying the fraud rules.

    Flags, cases, blocks and logs are written to the bank's own tables. Each row is evaluated once,
    on arrival; use the alert streams or a backfill to see what late data would have changed.
    """

    def post_batch(bank: Bank, batch_df: DataFrame) -> Changes:
        size, min_day = batch_df.selectExpr(
            "count(*)", f"min({day_of('created_at')})"
        ).first()
        if not size:
            return Changes()
        new_df = materialize(
            batch_df.distinct().join(bank.ledger_since(min_day), "id", "left_anti")
        )
        history_df = prefilter_by_keys(
            get_lookback_history(bank, min_day, policy),
            new_df.select("from_card_id"),
            size,
        )
        ledger_changes = post_to_ledger(new_df, history_df, bank.cards, policy)
        velocity_hits_df = (
            ledger_changes.append[LEDGER]
            .filter("velocity_hit")
            .selectExpr("from_card_id AS card_id")
        )
        block_changes = Changes(
            {"cards": block_cards(bank.cards, velocity_hits_df)},
            last_ids={LEDGER: None},
        )
        return _convert_to_patches(
            bank, ledger_changes + block_changes, size
        ) + keep_tails(bank, min_day, policy)

    return build_snapshot_writer(transactions, run, "ledger_intake", post_batch)


def account_upkeep(
    changes: DataFrame, run: Run, policy: Policy = DEFAULT_POLICY
) -> DataStreamWriter:
    """Apply card changes that arrive in ``(changed_at, seq)`` order to cards, totals and VIPs."""

    def apply_batch(bank: Bank, batch_df: DataFrame) -> Changes:
        pending_df, size, watermark_changes = _get_pending_requests(
            bank, "card_changes", batch_df, "changed_at"
        )
        account_changes = apply_card_changes(bank, pending_df, policy)
        current_cards_df = account_changes.replace["cards"].selectExpr(
            "*", "false AS is_deleted"
        )
        changed_cards_df = (
            pending_df.selectExpr("card_id AS id")
            .distinct()
            .join(current_cards_df, "id", "left")
        )
        patch = changed_cards_df.fillna({"is_deleted": True})
        return (
            _convert_to_patches(bank, account_changes, size, cards=patch)
            + watermark_changes
        )

    return build_snapshot_writer(changes, run, "account_upkeep", apply_batch)


def _get_pending_requests(
    bank: Bank, feed: str, batch_df: DataFrame, event_time_col: str
) -> tuple[DataFrame, int, Changes]:
    """Return a batch's unprocessed rows, their count, and the feed's watermark changes.

    The changes advance the high watermark and record any late rows in ``late_arrivals``.
    """
    watermark_key = f"{feed}_reached"
    watermark = (
        f"TIMESTAMP_NTZ '{bank.manifest.marks.get(watermark_key, datetime.min)}'"
    )
    is_late = f"{event_time_col} < {watermark}"
    pending_df, metrics = measured(
        bank.pending(feed, rows=batch_df),
        "count(*) AS size",
        f"count_if({is_late}) AS late",
        f"string(greatest(max({event_time_col}), {watermark})) AS reached",
    )
    changes = Changes(marks={watermark_key: metrics["reached"]})
    if metrics["late"]:
        logger.warning(
            "%d rows of %s are applied after later ones", metrics["late"], feed
        )
        late_df = pending_df.filter(is_late).selectExpr(
            f"'{feed}' AS feed",
            "seq",
            f"{event_time_col} AS at",
            f"{watermark} AS arrived_after",
        )
        changes += Changes(append={"late_arrivals": late_df})
    return pending_df, metrics["size"], changes


def _convert_to_patches(
    bank: Bank, changes: Changes, size: int, **patch: DataFrame
) -> Changes:
    """Convert full rewrites of cards and customers to patches, unless a merge is due.

    ``size`` is the batch's row count. A table without an explicit patch gets one built from the
    rows that the rules marked as changed.
    """
    patch_count = len(bank.manifest.patches.get("cards", ()))
    if patch_count >= BATCHES_BETWEEN_MERGES or size > LARGEST_PATCHED_BATCH:
        return changes
    for table, flag_col in (("cards", "written"), ("bank_users", "refreshed")):
        if table in changes.replace and table not in patch:
            changed_df = changes.replace[table].filter(flag_col)
            patch[table] = changed_df.selectExpr("*", "false AS is_deleted")
    full_rewrites = {
        table: df for table, df in changes.replace.items() if table not in patch
    }
    return replace(changes, replace=full_rewrites, patch=patch)
