"""Streaming fraud detection on incoming transactions.

A late-arriving row changes the history of later rows and can raise or retract their alerts. To
stay correct at any lateness, history-based rules store history in tables rather than per-card
streaming state, which a watermark would evict and a hot key would overload.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.clock import day_of
from tallyhouse.operators.rules import fraud
from tallyhouse.plans.relations import (
    aggregate,
    broadcast_if_small,
    skew_join,
    union_by_name,
    top_n_per_group,
)
from tallyhouse.plans.workspace import materialize, measured
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.run import Run
from tallyhouse.streaming.feeds import build_snapshot_writer

_TRANSACTION_COLUMNS = ("id", "from_card_id", "amount", "created_at")

# Rule-specific alert columns, in addition to transaction id, card id, amount and timestamp.
_ALERT_COLUMNS_BY_RULE = {
    fraud.LARGE: ("user_id", "'pending' AS case_status"),
    fraud.VELOCITY: ("user_id", "'blocked' AS case_status"),
    fraud.ANOMALY: ("recent_mean", f"'{fraud.ANOMALY_MESSAGE}' AS message"),
}


def large_alerts(
    transactions: DataFrame, run: Run, policy: Policy = DEFAULT_POLICY
) -> DataStreamWriter:
    """Append a pending case to ``large_alerts`` for each large transaction from a known card."""

    def open_cases(bank: Bank, batch_df: DataFrame) -> Changes:
        hits_df = fraud.find_hits(batch_df, bank.cards, policy, (fraud.LARGE,))
        return Changes(
            append={
                "large_alerts": _build_alerts(hits_df.filter("card_known"), fraud.LARGE)
            }
        )

    large_df = transactions.filter(fraud.is_large(policy)).selectExpr(
        *_TRANSACTION_COLUMNS
    )
    return build_snapshot_writer(large_df, run, "large_alerts", open_cases)


def velocity_alerts(
    transactions: DataFrame,
    run: Run,
    policy: Policy = DEFAULT_POLICY,
    usual_lateness_days: int = 7,
) -> DataStreamWriter:
    """Maintain a blocking case in ``velocity_alerts`` for each velocity rule violation."""
    return _build_alert_writer(
        transactions, run, fraud.VELOCITY, policy, usual_lateness_days
    )


def anomaly_alerts(
    transactions: DataFrame,
    run: Run,
    policy: Policy = DEFAULT_POLICY,
    usual_lateness_days: int = 7,
) -> DataStreamWriter:
    """Maintain a log row in ``anomaly_alerts`` for each amount far above its card's recent mean."""
    return _build_alert_writer(
        transactions, run, fraud.ANOMALY, policy, usual_lateness_days
    )


def _build_alerts(hits_df: DataFrame, rule: str) -> DataFrame:
    return hits_df.selectExpr(
        "transaction_id",
        "card_id",
        "amount",
        "created_at",
        *_ALERT_COLUMNS_BY_RULE[rule],
    )


def _build_alert_writer(
    transactions: DataFrame, run: Run, rule: str, policy: Policy, lateness_days: int
) -> DataStreamWriter:
    # Add a date column because Parquet data skipping works on DATE but not on TIMESTAMP_NTZ.
    outgoing_df = transactions.filter("from_card_id IS NOT NULL").selectExpr(
        *_TRANSACTION_COLUMNS, f"{day_of('created_at')} AS day"
    )
    reevaluate = partial(
        _reevaluate_rule,
        rule=rule,
        policy=policy,
        lateness=timedelta(days=lateness_days),
    )
    return build_snapshot_writer(outgoing_df, run, f"{rule}_alerts", reevaluate)


def _reevaluate_rule(
    bank: Bank, arrived: DataFrame, rule: str, policy: Policy, lateness: timedelta
) -> Changes:
    """Re-evaluate a rule for the cards in a micro-batch, starting from the horizon.

    The horizon is a cutoff date that lags the stream's event time by ``lateness``.
    ``<rule>_history`` stores every row seen, and ``<rule>_tails`` stores each card's last few rows
    before the horizon. A batch normally reads the tails plus the history since the horizon, and
    revises only the alerts for those days. A card with a row older than the horizon is recomputed
    from its full history; only the finalized alert paths containing that card are rewritten.
    """
    alerts_table = f"{rule}_alerts"
    history_table = f"{rule}_history"
    tails_table = f"{rule}_tails"
    cards_df, batch_stats = measured(
        aggregate(
            arrived, ["from_card_id"], "min(day) AS first_day", "max(day) AS last_day"
        ),
        "count(*) AS cards",
        "min(first_day) AS first_day",
        "percentile_approx(last_day, 0.5) AS usual_day",
    )
    cards_df = broadcast_if_small(
        cards_df.select("from_card_id", "first_day"), batch_stats["cards"]
    )

    horizon, needs_backfill = date.min, True
    rule_input_df, recent_df, old_alert_dfs, stale_paths = arrived, arrived, [], []
    if history_table in bank:
        history_df = bank[history_table]
        tails_df = bank[tails_table]
        horizon = tails_df.selectExpr("max(horizon)").first()[0] or date.min
        needs_backfill = (batch_stats["first_day"] or horizon) < horizon
        lookback_df = union_by_name(
            tails_df.drop("horizon"), history_df.filter(f"day >= DATE '{horizon}'")
        )
        is_late = f"first_day < DATE '{horizon}'"
        prior_dfs = [
            skew_join(
                lookback_df,
                cards_df.filter(f"NOT {is_late}"),
                "from_card_id",
                "left_semi",
            )
        ]
        stale_paths = bank.paths(alerts_table)[-1:]
        if needs_backfill:
            prior_dfs.append(
                skew_join(
                    history_df, cards_df.filter(is_late), "from_card_id", "left_semi"
                )
            )
            stale_paths += _get_finalized_paths(
                bank, alerts_table, cards_df.filter(is_late)
            )
        rule_input_df = materialize(union_by_name(*prior_dfs, arrived))
        recent_df = union_by_name(lookback_df, arrived)
        old_alert_dfs = [bank.read(alerts_table, stale_paths)]

    def filter_by_scope(df: DataFrame, in_scope: bool) -> DataFrame:
        joined_df = skew_join(df, cards_df.toDF("card_id", "first_day"), "card_id")
        scope_condition = (
            f"first_day < DATE '{horizon}' OR NOT {_before_day_expr(horizon)}"
        )
        filtered_df = joined_df.filter(
            f"(first_day IS NOT NULL AND ({scope_condition})) = {in_scope}"
        )
        return filtered_df.drop("first_day")

    new_alerts_df = _build_alerts(
        fraud.find_hits(rule_input_df, bank.cards, policy, (rule,)), rule
    )
    alerts_df = materialize(
        union_by_name(
            filter_by_scope(new_alerts_df, True),
            *(filter_by_scope(df, False) for df in old_alert_dfs),
        )
    )

    new_horizon = (
        max(horizon, batch_stats["usual_day"] - lateness)
        if batch_stats["cards"]
        else horizon
    )
    changes = Changes(
        rewrite={
            alerts_table: (stale_paths, alerts_df.filter(_before_day_expr(new_horizon)))
        }
    )
    if needs_backfill or new_horizon > horizon:
        changes += Changes(
            replace={tails_table: _build_card_tails(recent_df, new_horizon, policy)}
        )
    return changes + Changes(
        append={history_table: arrived},
        revise={alerts_table: alerts_df.filter(f"NOT {_before_day_expr(new_horizon)}")},
    )


def _get_finalized_paths(bank: Bank, table: str, cards_df: DataFrame) -> list[str]:
    """Return the paths with alerts for the given cards, excluding the last (provisional) path."""
    paths = bank.paths(table)[:-1]
    card_folders_df = bank.read(table, paths).selectExpr(
        "card_id AS from_card_id", "split_part(input_file_name(), '/', -2) AS folder"
    )
    matched_df = (
        skew_join(card_folders_df, cards_df, "from_card_id", "left_semi")
        .select("folder")
        .distinct()
    )
    folders = {row.folder for row in matched_df.collect()}
    return [path for path in paths if path.rpartition("/")[2] in folders]


def _before_day_expr(day: date) -> str:
    return f"{day_of('created_at')} < DATE '{day}'"


def _build_card_tails(
    history_df: DataFrame, horizon: date, policy: Policy
) -> DataFrame:
    older_df = history_df.filter(_before_day_expr(horizon))
    tails_df = top_n_per_group(
        older_df,
        policy.history_depth,
        per="from_card_id",
        by="created_at DESC, id DESC",
    )
    return tails_df.selectExpr("* EXCEPT (rank_no)", f"DATE '{horizon}' AS horizon")
