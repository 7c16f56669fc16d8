"""Every query that plain SQL can state returns exactly what that SQL does."""

import re
from functools import partial

from tallyhouse.queries import (
    analytics,
    investigations,
    loading,
    money,
    reports,
    rules,
    services,
    streams,
)
from tests.support.tables import assert_matches_sql, get_physical_plan

BATCH_CASES = [
    (query, getattr(module, f"{name.upper()}_SQL"))
    for module in (analytics, investigations, loading, money, reports, rules, services)
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
]

STREAMING_CASES = [
    (streams.stream_large_alerts, streams.LARGE_ALERTS_SQL),
    (streams.stream_velocity_alerts, rules.VELOCITY_CHECK_SQL),
    (streams.stream_anomaly_alerts, rules.FLAG_ANOMALIES_SQL),
    (streams.stream_daily_summary, reports.DAILY_SUMMARY_SQL),
    (streams.stream_rolling_report, streams.ROLLING_REPORT_SQL),
    (streams.stream_fraud_monitor, reports.FRAUDULENT_ACTIVITIES_SQL),
    (streams.stream_request_intake, streams.REQUEST_INTAKE_SQL),
    (streams.stream_account_upkeep, streams.ACCOUNT_UPKEEP_SQL),
]


def test_queries_equal_their_sql(spark, any_bank, for_each):
    def compare(query, sql):
        result = query(spark, any_bank)
        assert_matches_sql(result, any_bank, sql)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
        )

    for_each(
        **{
            query.__name__: partial(compare, query, sql)
            for query, sql in STREAMING_CASES + BATCH_CASES
        }
    )
