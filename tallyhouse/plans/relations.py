"""Join, union and aggregation helpers shared by the operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Broadcast threshold. For rows of a few numeric columns, this is some tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def aggregate(rows: DataFrame, by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Run ``groupBy(...).agg(...)`` with grouping keys and aggregates given as SQL expressions."""
    return rows.groupBy(*map(expr, by)).agg(*map(expr, agg_exprs))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def upsert(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing rows that match on ``key``."""
    return existing.join(updates, key, "left_anti").unionByName(updates)


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the threshold. Assumes narrow rows."""
    return rows.hint("broadcast") if row_count <= MAX_BROADCAST_ROWS else rows


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, key_count: int
) -> DataFrame:
    """Filter a large table to the keys in ``keys_df`` during its scan, using a broadcast semi join.

    This only reduces a later shuffle: with too many keys the table is returned unfiltered.
    """
    if key_count > MAX_BROADCAST_ROWS:
        return table
    return table.join(keys_df.hint("broadcast"), keys_df.columns, "left_semi")


def skew_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a table on the column ``key``.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle
    and nothing downstream relies on the join's partitioning. A plain join does not qualify when
    ``table`` was just grouped by the join key, or when the next step reuses that key. A null-safe
    condition is partitioned by different expressions, so this join can always be split. Null keys
    still never match.
    """
    lookup = table.withColumnRenamed(key, "_key").filter("_key IS NOT NULL")
    return rows.join(lookup, expr(f"{key} <=> _key"), how).drop("_key")


def top_n_per_group(rows: DataFrame, count: int, per: str, by: str) -> DataFrame:
    """Return the first ``count`` rows of each group, with their ``rank_no``.

    Spark applies the limit within each task before the shuffle, so this is safe for skewed groups.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {per} ORDER BY {by}) AS rank_no"
    return rows.selectExpr("*", rank_expr).filter(f"rank_no <= {count}")
