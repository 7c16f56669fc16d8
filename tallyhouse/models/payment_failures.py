"""Predict the probability that a scheduled payment fails, based on historical outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import timestamp_literal
from tallyhouse.models.scoring import BinaryClassifier, log_scale
from tallyhouse.plans.relations import aggregate, skew_join
from tallyhouse.plans.workspace import materialize

SCORER = BinaryClassifier(
    label="failed",
    features=(
        log_scale("amount"),
        log_scale("balance"),
        "balance <= 0",
        "balance IS NULL",
        "balance < amount",
        "is_blocked",
        "created_at IS NULL",
        "ln((other_failures + 0.5) / (other_bills - other_failures + 3))",
    ),
    regularization=1e-4,
)


def score_payments(
    payments: DataFrame, cards: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on payments due before ``cutoff``, save the model, and score those due at or after it.

    Per-card payment and failure counts are leave-one-out over the training set to avoid target
    leakage.
    """
    before_cutoff = f"payment_date < {timestamp_literal(cutoff)}"
    is_training_row = f"{before_cutoff} AND failed IS NOT NULL"
    labelled = payments.selectExpr(
        "*",
        "CASE status WHEN 'failed' THEN true WHEN 'completed' THEN false END AS failed",
    )
    card_history = aggregate(
        labelled.filter(is_training_row),
        ["card_id"],
        "count(*) AS bills",
        "count_if(failed) AS failures",
    )
    card_attributes = cards.selectExpr("id AS card_id", "balance", "is_blocked")
    card_profiles = materialize(card_attributes.join(card_history, "card_id", "left"))
    enriched = skew_join(labelled, card_profiles, "card_id").selectExpr(
        "*",
        f"coalesce(bills - int({is_training_row}), 0) AS other_bills",
        f"coalesce(failures - int({is_training_row} AND failed), 0) AS other_failures",
    )
    SCORER.train(enriched.filter(is_training_row), model_path)
    scored = SCORER.score(enriched.filter(f"NOT {before_cutoff}"), model_path)
    return scored.selectExpr("id AS payment_id", "score", "failed")
