"""Churn prediction for recently active customers."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import timestamp_literal
from tallyhouse.models.scoring import BinaryClassifier, log_scale
from tallyhouse.operators.views import with_owner
from tallyhouse.plans.relations import aggregate
from tallyhouse.plans.workspace import materialize

SCORER = BinaryClassifier(
    label="churned",
    features=(
        log_scale("uses"),
        log_scale("uses_in_last_half"),
        log_scale("uses_in_last_quarter"),
        "uses_in_last_half / uses",
        "unsuccessful / uses",
        "idle_share",
        "sqrt(idle_share)",
        log_scale("cards_used"),
    ),
)


def score_churn(
    users: DataFrame,
    cards: DataFrame,
    ledger: DataFrame,
    cutoff: datetime,
    model_path: str,
    days: int = 60,
) -> DataFrame:
    """Score churn risk for customers who were active in the ``days`` before ``cutoff``.

    A customer is labelled ``churned`` if they have no activity in the ``days`` starting at the
    cutoff. Training uses a cutoff one period earlier, so all its labels are known by ``cutoff``.
    """
    period = timedelta(days=days)
    train_cutoff = timestamp_literal(cutoff - period)
    score_cutoff = timestamp_literal(cutoff)
    in_date_range = f"created_at >= {timestamp_literal(cutoff - 2 * period)} AND created_at < {timestamp_literal(cutoff + period)}"
    interval = f"INTERVAL {days} DAYS"
    windowed_activity = (
        ledger.filter(in_date_range)
        .selectExpr("*", f"explode(array({train_cutoff}, {score_cutoff})) AS cutoff")
        .filter(
            f"created_at >= cutoff - {interval} AND created_at < cutoff + {interval}"
        )
    )
    before_cutoff = "created_at < cutoff"
    relative_age = f"CAST(cutoff - created_at AS BIGINT) / {period.total_seconds()}D"
    count_conditions = {
        "uses": before_cutoff,
        "uses_in_last_half": f"{before_cutoff} AND {relative_age} <= 0.5",
        "uses_in_last_quarter": f"{before_cutoff} AND {relative_age} <= 0.25",
        "unsuccessful": f"{before_cutoff} AND status <> 'success'",
        "later_uses": f"NOT {before_cutoff}",
    }
    per_card = aggregate(
        windowed_activity,
        ["from_card_id AS card_id", "cutoff"],
        *(
            f"count_if({condition}) AS {name}"
            for name, condition in count_conditions.items()
        ),
        f"min(IF({before_cutoff}, {relative_age}, NULL)) AS idle_share",
    )
    per_user = aggregate(
        with_owner(per_card, cards, how="inner"),
        ["user_id", "cutoff"],
        *(f"sum({name}) AS {name}" for name in count_conditions),
        "min(idle_share) AS idle_share",
        "count(idle_share) AS cards_used",
    )
    active_users = per_user.filter("uses > 0").join(
        users.selectExpr("id AS user_id"), "user_id"
    )
    labelled = materialize(active_users.selectExpr("*", "later_uses = 0 AS churned"))
    SCORER.train(labelled.filter(f"cutoff = {train_cutoff}"), model_path)
    scored = SCORER.score(labelled.filter(f"cutoff = {score_cutoff}"), model_path)
    return scored.selectExpr("user_id", "score", "churned")
