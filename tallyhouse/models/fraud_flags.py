"""Predict the probability that a transaction is flagged, based on historical fraud flags."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import timestamp_literal
from tallyhouse.models.scoring import BinaryClassifier, log_scale
from tallyhouse.plans.relations import aggregate, skew_join
from tallyhouse.plans.workspace import materialize

_LOG_AMOUNT = log_scale("amount")

SCORER = BinaryClassifier(
    label="is_flagged",
    features=(
        _LOG_AMOUNT,
        *(f"amount >= {10**power}" for power in (6, 7, 8)),
        *(
            f"greatest({_LOG_AMOUNT} - usual_size - {margin}, 0)"
            for margin in (0, 2, 4)
        ),
        "hour(created_at) < 6",
        "transaction_type = 'withdrawal'",
        "transaction_type = 'deposit'",
        "status = 'success'",
        "is_blocked",
        "issued_at > created_at - INTERVAL 14 DAYS",
        "usual_size IS NULL",
    ),
    regularization=1e-4,
)


def score_transactions(
    ledger: DataFrame, cards: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on transactions before ``cutoff``, save the model, and score those at or after it.

    To avoid leakage, each card's baseline amount uses only rows before the cutoff, and no feature
    is derived from a fraud flag.
    """
    before_cutoff = f"created_at < {timestamp_literal(cutoff)}"
    baselines = aggregate(
        ledger.filter(f"{before_cutoff} AND amount > 0"),
        ["from_card_id"],
        f"avg({_LOG_AMOUNT}) AS usual_size",
    )
    card_attributes = cards.selectExpr(
        "id AS from_card_id", "is_blocked", "created_at AS issued_at"
    )
    card_profiles = materialize(card_attributes.join(baselines, "from_card_id", "left"))
    enriched = skew_join(ledger, card_profiles, "from_card_id")
    SCORER.train(enriched.filter(before_cutoff), model_path)
    scored = SCORER.score(enriched.filter(f"NOT {before_cutoff}"), model_path)
    return scored.selectExpr("id AS transaction_id", "score", "is_flagged")
