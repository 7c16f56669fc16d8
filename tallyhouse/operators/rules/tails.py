"""Store each card's latest ledger rows so new rows can be evaluated without reading old partitions.

The tails table has a cutoff at the start of a day. It holds each card's last few rows before the
cutoff and all rows since, and grows with every ledger append until it is pruned again.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import day_of
from tallyhouse.plans.relations import top_n_per_group
from tallyhouse.plans.workspace import run_concurrently
from tallyhouse.policy import Policy
from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.schemas import LEDGER, TAILS

_DAYS_BETWEEN_CUTS = 7


def get_lookback_history(bank: Bank, day: date, policy: Policy) -> DataFrame:
    """Return the history needed to evaluate new rows from ``day`` onward.

    Uses the tails table if it covers ``day``, and falls back to the full ledger otherwise.
    """
    cutoff_date = _get_tails_cutoff_date(bank, policy)
    return bank[TAILS] if cutoff_date and cutoff_date <= day else bank.ledger


def keep_tails(bank: Bank, day: date, policy: Policy) -> Changes:
    """Rebuild the tails with ``day`` as the cutoff, unless the current cutoff is shortly before it."""
    cutoff_date = _get_tails_cutoff_date(bank, policy)
    if cutoff_date and 0 <= (day - cutoff_date).days < _DAYS_BETWEEN_CUTS:
        return Changes()
    tails = last_rows(
        get_lookback_history(bank, day, policy), f"TIMESTAMP_NTZ '{day}'", policy
    )
    metadata = {"tails_cut": day.isoformat(), "tails_depth": str(policy.history_depth)}
    return Changes(replace={TAILS: tails}, marks=metadata)


def keep_latest_tails(bank: Bank, policy: Policy) -> Changes:
    """Prepare the ledger for new requests.

    Records its last id and calls :func:`keep_tails` for the day before its latest transaction.
    """
    (last_day,), last_id = run_concurrently(
        bank.spark,
        bank.ledger.selectExpr(f"max({day_of('created_at')})").first,
        lambda: bank.last_id(LEDGER),
    )
    id_update = Changes(last_ids={LEDGER: last_id})
    return (
        id_update + keep_tails(bank, last_day - timedelta(days=1), policy)
        if last_day
        else id_update
    )


def last_rows(ledger: DataFrame, moment: str, policy: Policy) -> DataFrame:
    """Return each card's last ``policy.history_depth`` rows before ``moment`` and all rows since."""
    transactions = ledger.filter("from_card_id IS NOT NULL")
    # Each row at or after the cutoff gets its own group, so the top-N filter never drops it.
    partition_by = f"from_card_id, IF(created_at >= {moment}, id, NULL)"
    projected = transactions.select("id", "from_card_id", "amount", "created_at")
    return top_n_per_group(
        projected, policy.history_depth, partition_by, "created_at DESC, id DESC"
    ).drop("rank_no")


def _get_tails_cutoff_date(bank: Bank, policy: Policy) -> date | None:
    metadata = bank.manifest.marks
    is_usable = (
        TAILS in bank and int(metadata.get("tails_depth", 0)) >= policy.history_depth
    )
    return date.fromisoformat(metadata["tails_cut"]) if is_usable else None
