"""Per-row ledger calculations stay exact without summing or scaling decimals."""

from datetime import datetime, timedelta

from tallyhouse.functions.clock import timestamp_literal, to_micros
from tallyhouse.functions.money import truncated_mean
from tests.support.tables import collect_by_key


def test_sliding_mean_of_extreme_amounts_is_exact_without_decimal_sums(spark, capsys):
    amounts = [2**63 - 1, 2**63 - 2, -(2**63), 1 - 2**63, -1, -2, 2**32, 2**32 - 1, 0]
    df = spark.createDataFrame(list(enumerate(amounts)), "id long, amount long")
    mean_expr = truncated_mean("amount", "OVER (ORDER BY id ROWS 1 PRECEDING)")
    means = df.selectExpr("id", f"{mean_expr} AS mean").filter("id > 0")
    means.explain()
    window_sums = enumerate(map(sum, zip(amounts, amounts[1:])), 1)
    assert collect_by_key(means, "id", "mean") == {
        n: (total + (total < 0)) // 2 for n, total in window_sums
    }
    assert "sum(cast(" not in (plan := capsys.readouterr().out.lower())
    assert "decimal" not in plan.partition("window")[2]


def test_microseconds_are_exact_in_every_year_without_decimals(spark):
    for timestamp in (datetime.min, datetime(2024, 3, 10, 2, 30, 0, 1), datetime.max):
        expected = (timestamp - datetime.min) // timedelta.resolution
        assert (
            spark.sql(f"SELECT {to_micros(timestamp_literal(timestamp))}").first()[0]
            == expected
        )
    assert "DECIMAL" not in to_micros("created_at")
