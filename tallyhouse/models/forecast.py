"""Forecast of the daily number of transfers, withdrawals and deposits."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tallyhouse.functions.clock import day_of
from tallyhouse.models.scoring import log_scale, with_features
from tallyhouse.plans.relations import aggregate
from tallyhouse.plans.workspace import materialize, measured

OPERATION_TYPES = ("transfer", "withdrawal", "deposit")

# Per-type intercept, linear trend, day of week and, for transfers, day of month to capture paydays.
_CALENDAR_FEATURES = (
    *(f"transaction_type = '{name}'" for name in OPERATION_TYPES[1:]),
    "day_no",
    *(f"weekday(operation_date) = {day}" for day in range(1, 7)),
    *(
        f"transaction_type = 'transfer' AND day(operation_date) = {day}"
        for day in range(1, 32)
    ),
)


def turnover_forecast(ledger: DataFrame, start_date: date, days: int = 14) -> DataFrame:
    """Return forecast and actual counts per day and type, trained on all days before ``start_date``.

    Calendar effects are multiplicative, so the model is fitted to log-transformed daily counts.
    """
    start_literal = f"DATE '{start_date.isoformat()}'"
    day_offset = f"datediff({day_of('created_at')}, {start_literal})"
    counts, stats = measured(
        aggregate(
            ledger.filter(
                f"transaction_type IN {OPERATION_TYPES} AND {day_offset} < {days}"
            ),
            [f"{day_offset} AS day_no", "transaction_type"],
            "count(*) AS actual_count",
        ),
        "least(min(day_no), -1) AS first_day_no",
    )
    calendar = ledger.sparkSession.range(stats["first_day_no"], days, 1, 1).selectExpr(
        "int(id) AS day_no",
        f"date_add({start_literal}, int(id)) AS operation_date",
        f"explode(array{OPERATION_TYPES}) AS transaction_type",
    )
    daily = calendar.join(counts, ["day_no", "transaction_type"], "left").fillna(0)
    daily = materialize(with_features(daily, _CALENDAR_FEATURES))
    history = daily.filter("day_no < 0").selectExpr(
        "*", f"{log_scale('actual_count')} AS label"
    )
    model = LinearRegression(solver="normal", regParam=0.003, elasticNetParam=1.0).fit(
        history
    )
    return model.transform(daily.filter("day_no >= 0")).selectExpr(
        "operation_date",
        "transaction_type",
        "greatest(expm1(prediction), 0D) AS forecast_count",
        "actual_count",
    )
