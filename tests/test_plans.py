"""Parallel execution primitives return the same results as their naive equivalents."""

import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyhouse.plans import ordered, relations
from tallyhouse.plans.components import connected_components
from tallyhouse.plans.ordered import Timelines, number_rows, running_last, running_sum
from tallyhouse.plans.relations import (
    aggregate,
    broadcast_if_small,
    skew_join,
    prefilter_by_keys,
    top_n_per_group,
)
from tallyhouse.plans.scans import PartitionScan, select_records
from tallyhouse.plans.workspace import (
    run_concurrently,
    scratch_scope,
    get_shared_folder,
    store,
)
from tests.support.tables import (
    to_multiset,
    collect_by_key,
    get_physical_plan,
    collect_records,
)

WINDOW_EXPRESSIONS = (
    "sum(value) OVER ({window} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS recent",
    "lead(id, 2) OVER ({window}) AS next_but_one",
)


@pytest.fixture
def skewed(spark):
    """Build a DataFrame with few distinct timestamps, where a hot key and null each hold a third of the rows."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key",
        "TIMESTAMP_NTZ '2024-03-10 02:30' + INTERVAL '0.000001' SECOND * pmod(hash(id), 4) AS at",
        "IF(id % 7 < 3, id % 11, NULL) AS value",
    )


def get_final_plan(df) -> str:
    df.collect()
    return get_physical_plan(df)


@pytest.mark.parametrize("slice_rows", [2, 100, 100_000])
def test_timelines_match_native_window_functions(skewed, configure, slice_rows):
    configure(ordered.SLICE_ROWS_SETTING, slice_rows)
    window = "PARTITION BY key ORDER BY at, id"
    expected_df = skewed.filter("id % 5 > 0").selectExpr(
        "*",
        *(expression.format(window=window) for expression in WINDOW_EXPRESSIONS),
        f"coalesce(sum(value) OVER ({window}), 0) AS total",
        f"last(value, true) OVER ({window}) AS seen",
    )
    timelines = (
        Timelines.of(skewed, ["key"], ["at", "id"])
        .transform(lambda rows: rows.filter("id % 5 > 0"))
        .neighbours(*WINDOW_EXPRESSIONS, before=5, after=2)
        .running(total=running_sum("value"), seen=running_last("value"))
    )
    assert (timelines.fences.count > 0) == (slice_rows < 1000)
    assert to_multiset(timelines.rows) == to_multiset(expected_df)


def test_hot_key_slice_size_is_bounded_with_tied_timestamps(skewed, configure):
    configure(ordered.SLICE_ROWS_SETTING, 32)
    slice_sizes_df = (
        Timelines.of(skewed, ["key"], ["at", "id"])
        .sliced.groupBy("key", "_slice")
        .count()
    )
    assert slice_sizes_df.selectExpr("max(count)").first()[0] < 8 * 32


def test_slice_size_grows_to_keep_boundary_count_near_target(
    skewed, configure, monkeypatch
):
    configure(ordered.SLICE_ROWS_SETTING, 2)
    monkeypatch.setattr(ordered, "TARGET_FENCES", 50)
    assert 25 < Timelines.of(skewed, ["key"], ["at", "id"]).fences.count < 100


def test_rows_are_numbered_across_partitions(skewed, as_if_large):
    numbered_df, row_count = number_rows(skewed, ["at", "id"], "number")
    rows = sorted(collect_records(numbered_df), key=lambda row: (row["at"], row["id"]))
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [row["number"] for row in rows] == list(range(1, row_count + 1))
    assert rows[0]["at"] == datetime(2024, 3, 10, 2, 30)


def test_join_to_aggregate_splits_skewed_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, nullif(id, 1)) AS key")
    joined_df = skew_join(df, aggregate(df, ["key"], "count(*) AS size"), "key")
    regrouped_df = aggregate(joined_df, ["key"], "max(size) AS size", "max(id) AS id")
    assert "skew=true" in get_final_plan(regrouped_df)
    assert collect_by_key(joined_df.filter("id < 3"), "key", "size") == {
        0: 10_000,
        None: None,
        2: 1,
    }


def test_broadcasts_only_when_row_count_is_within_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(10)
    lookup_df = spark.range(3)
    over_limit = relations.MAX_BROADCAST_ROWS + 1
    assert "Broadcast" in get_final_plan(
        df.join(broadcast_if_small(lookup_df, 3), "id")
    )
    assert "Broadcast" not in get_final_plan(
        df.join(broadcast_if_small(lookup_df, over_limit), "id")
    )
    assert (
        prefilter_by_keys(df, lookup_df, 3).count(),
        prefilter_by_keys(df, lookup_df, over_limit).count(),
    ) == (3, 10)


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_final_plan(
        top_n_per_group(skewed, 3, per="key", by="id")
    )


def echo(rows):
    for row in rows:
        yield "row", row


def test_partition_scan_preserves_nulls_and_int64_precision(spark):
    schema = "big long, flag boolean, times array<long>, nothing long"
    df = spark.range(0, 25_000, 1, 1).selectExpr(
        f"nullif(id, 3) + {2**62}", "nullif(id, 4) % 2 = 0", "array(id)", "bigint(NULL)"
    )
    assert to_multiset(
        select_records(PartitionScan(echo, {"row": schema})(df), "row")
    ) == to_multiset(df)


def test_connected_components_handles_long_chains_and_hubs_across_tasks(
    spark, as_if_large
):
    shuffled_nodes = random.Random(0).sample(range(5000, 5300), 300)
    expected_components = [list(range(1000)), shuffled_nodes, [7000, 7001]]
    edges = [pair for nodes in expected_components for pair in zip(nodes, nodes[1:])]
    edges += [(-1, leaf) for leaf in range(9000, 9500)]
    expected_components.append([-1, *range(9000, 9500)])
    edges_df = spark.createDataFrame(edges, "x long, y long")
    nodes_by_component = {}
    for row in collect_records(
        connected_components(edges_df, "x", "y", edges_per_chunk=50)
    ):
        nodes_by_component.setdefault(row["component"], []).append(row["node"])
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected_components)
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in store(spark.range(3)).inputFiles())


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = store(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = run_concurrently(
            spark, lambda: store(spark.range(1)), lambda: store(spark.range(2))
        )
        files = [
            Path(urlparse(uri).path) for df in scoped_dfs for uri in df.inputFiles()
        ]
        assert all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
    assert unscoped_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
