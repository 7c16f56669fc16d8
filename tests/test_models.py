"""Models perform better than chance on held-out rows, without label leakage."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tallyhouse.queries import predictions
from tests.support.tables import (
    at,
    to_multiset,
    entry,
    collect_by_key,
    read_bank,
    collect_records,
    run_sql,
)

YEAR_START = datetime(2024, 1, 1)


def area_under_curve(scored_pdf: pd.DataFrame, label: str) -> float:
    labeled_pdf = scored_pdf[scored_pdf[label].notna()]
    is_positive = labeled_pdf[label].astype(bool)
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    return (
        labeled_pdf["score"].rank()[is_positive].sum() - num_pos * (num_pos + 1) / 2
    ) / (num_pos * num_neg)


@pytest.mark.parametrize(
    ("model", "label", "least_area"),
    [
        (predictions.fraud_flag_model, "is_flagged", 0.75),
        (predictions.payment_failure_model, "failed", 0.7),
        (predictions.churn_model, "churned", 0.75),
    ],
)
def test_held_out_scores_meet_auc_and_calibration_thresholds(
    spark, sample_bank, model, label, least_area
):
    scored_pdf = pd.DataFrame(collect_records(model(spark, sample_bank)))
    assert scored_pdf["score"].between(0, 1).all()
    assert area_under_curve(scored_pdf, label) >= least_area
    assert (
        0.5
        <= scored_pdf["score"].mean() / scored_pdf[label].dropna().astype(bool).mean()
        <= 2
    )


def flip_later_flags(tables: dict) -> None:
    for row in tables["card_transactions"]:
        if row["created_at"] >= YEAR_START:
            row["is_flagged"] = not row["is_flagged"]


def fail_later_payments(tables: dict) -> None:
    for row in tables["scheduled_payments"]:
        if row["payment_date"] >= YEAR_START:
            row["status"] = "failed"


def forget_later_activity(tables: dict) -> None:
    ledger = tables["card_transactions"]
    ledger[:] = [row for row in ledger if row["created_at"] < at(days=-60)]
    for row in tables["bank_users"]:
        row.update(status="blocked", last_active_at=None, total_balance=1)


@pytest.mark.parametrize(
    ("model", "tamper"),
    [
        (predictions.fraud_flag_model, flip_later_flags),
        (predictions.payment_failure_model, fail_later_payments),
        (predictions.churn_model, forget_later_activity),
    ],
)
def test_scores_have_no_label_leakage(spark, odd_bank, make_bank, model, tamper):
    tables = read_bank(odd_bank)
    tamper(tables)
    baseline_df = model(spark, odd_bank)
    tampered_df = model(spark, make_bank(**tables))
    scores = collect_by_key(baseline_df, baseline_df.columns[0], "score")
    assert scores and all(0 <= score <= 1 for score in scores.values())
    assert collect_by_key(
        tampered_df, baseline_df.columns[0], "score"
    ) == pytest.approx(scores, abs=1e-9)


@pytest.mark.parametrize(
    ("model", "rows"),
    [
        (predictions.fraud_flag_model, 0),
        (predictions.payment_failure_model, 0),
        (predictions.churn_model, 0),
        (predictions.customer_segments, 0),
        (predictions.turnover_forecast, 42),
    ],
)
def test_models_handle_empty_bank(spark, empty_bank, model, rows):
    assert len(collect_records(model(spark, empty_bank))) == rows


@pytest.mark.parametrize("bank", ["sample_bank", "odd_bank"])
def test_segments_are_compact(spark, request, bank):
    bank_dir = request.getfixturevalue(bank)
    customers_pdf = pd.DataFrame(
        collect_records(predictions.customer_segments(spark, bank_dir))
    )
    feature_columns = ["holding", "transaction_count", "volume"]
    expected = run_sql(
        bank_dir,
        """WITH spent AS (SELECT user_id, amount FROM card_transactions JOIN cards
                          ON cards.id = from_card_id WHERE status = 'success' AND amount > 0)
           SELECT (SELECT greatest(sum(balance), 0) FROM cards WHERE user_id = owner.id)::BIGINT,
                  (SELECT count(*) FROM spent WHERE user_id = owner.id),
                  (SELECT coalesce(sum(amount), 0) FROM spent WHERE user_id = owner.id)::BIGINT
           FROM bank_users AS owner ORDER BY id""",
    )
    assert (
        customers_pdf.sort_values("user_id")[feature_columns].values
        == expected.to_pandas().values
    ).all()
    features = np.log1p(customers_pdf[feature_columns].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers_pdf["segment"]).mean()
    squared_distances = ((features.values[:, None, :] - centroids.values) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers_pdf["segment"]).mean() >= 0.9
    assert (
        squared_distances[customers_pdf.index, customers_pdf["segment"]].sum()
        <= 0.35 * (features.values**2).sum()
    )


def test_forecast_beats_mean_baseline_without_lookahead(spark, sample_bank, make_bank):
    forecast_start = date(2024, 1, 17)
    ledger = read_bank(sample_bank)["card_transactions"]
    history = [row for row in ledger if row["created_at"].date() < forecast_start]
    key_columns = ["operation_date", "transaction_type"]
    forecast_pdf, history_only_pdf = (
        pd.DataFrame(
            collect_records(
                predictions.turnover_forecast(spark, bank_dir).orderBy(*key_columns)
            )
        )
        for bank_dir in (sample_bank, make_bank(card_transactions=history))
    )
    actual_keys = pd.Series(
        (row["created_at"].date(), row["transaction_type"]) for row in ledger
    )
    counts = actual_keys.value_counts()
    assert list(forecast_pdf["actual_count"]) == [
        counts[tuple(key)] for key in forecast_pdf[key_columns].values
    ]
    history_days = (forecast_start - date(2023, 8, 1)).days
    daily_means = (
        pd.DataFrame(history)["transaction_type"].value_counts() / history_days
    )
    forecast_error = (
        (forecast_pdf["forecast_count"] - forecast_pdf["actual_count"]).abs().sum()
    )
    baseline_error = (
        (
            forecast_pdf["transaction_type"].map(daily_means)
            - forecast_pdf["actual_count"]
        )
        .abs()
        .sum()
    )
    assert len(forecast_pdf) == 42 and forecast_error <= 0.75 * baseline_error
    assert list(history_only_pdf["forecast_count"]) == pytest.approx(
        list(forecast_pdf["forecast_count"])
    )


def test_forecast_uses_oldest_day_of_history(spark, make_bank):
    history = [entry(n, 1, 5, at(days=-n)) for n in range(400)]
    first_day_spike = [entry(-n, 1, 5, at(days=-399)) for n in range(1, 900)]
    baseline_forecast, spike_forecast = (
        to_multiset(
            predictions.turnover_forecast(spark, make_bank(card_transactions=ledger))
        )
        for ledger in (history, history + first_day_spike)
    )
    assert baseline_forecast != spike_forecast
