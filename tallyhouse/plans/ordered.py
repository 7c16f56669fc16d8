"""Ordered per-key computations that stay parallel under data skew.

A window partitioned by card puts all rows of the busiest card in a single task. This module samples
the data to find keys too large for one task, and picks boundary rows that split them into
consecutive *slices*. Windows run per key and slice. Cross-slice state (a running total, or a few
neighbouring rows) comes from one summary row per slice. Results are exact for any choice of
boundaries, and without skewed keys the plan is a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.text import quoted
from tallyhouse.plans.relations import aggregate, broadcast_if_small
from tallyhouse.plans.workspace import counted, materialize

SLICE_ROWS_SETTING = "spark.tallyhouse.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Approximate cap on the number of boundaries. Beyond it, slices exceed the configured size.
TARGET_FENCES = 20_000
_SAMPLES_PER_SLICE = 16

_EXACT_JSON = """map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"""


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted slice start points, each a JSON encoding of the key hash and ordering values."""

    places: tuple[str, ...] = ()
    key_hashes: tuple[int, ...] = ()

    @property
    def count(self) -> int:
        """The number of boundaries; 0 if no key is split."""
        return len(self.places)

    @classmethod
    def sample(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slice_rows: int = 0,
    ) -> SliceBoundaries:
        """Sample boundaries for keys that have more than about two slices' worth of rows."""
        configured_rows = int(
            rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        slice_rows = min(slice_rows or configured_rows, configured_rows)
        stride = max(1, slice_rows // _SAMPLES_PER_SLICE)
        samples_per_slice = slice_rows // stride
        sampled_rows = rows.filter(f"pmod({_hash_expr([*keys, *order])}, {stride}) = 0")
        sample, sample_size = counted(
            sampled_rows.selectExpr(f"{_sort_key_expr(keys, order)} AS place")
        )
        if sample_size < 2 * samples_per_slice:
            return cls()
        downsample_factor = math.ceil(sample_size / (TARGET_FENCES * samples_per_slice))
        samples_by_key = aggregate(
            sample.filter(f"pmod(hash(place), {downsample_factor}) = 0"),
            ["place._0 AS key"],
            "sort_array(collect_set(place)) AS places",
        )
        boundaries_expr = f"filter(places, (place, index) -> index > 0 AND index % {samples_per_slice} = 0)"
        skewed_keys = samples_by_key.filter(
            f"size(places) >= {2 * samples_per_slice}"
        ).selectExpr(
            "key",
            f"transform({boundaries_expr}, place -> to_json(place, {_EXACT_JSON}))",
        )
        boundaries_by_key = dict(sorted(skewed_keys.collect()))
        return cls(
            tuple(chain.from_iterable(boundaries_by_key.values())),
            tuple(boundaries_by_key),
        )

    def cuts(self, keys: Sequence[str]) -> str:
        """Return a SQL predicate that is true if a row's key is split into slices."""
        return f"{_hash_expr(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in self.key_hashes)})"

    def assign(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        name: str = "slice",
    ) -> DataFrame:
        """Add the slice number: 0 for an unsplit key, else positive and increasing in sort order."""
        if not self.count:
            return rows.selectExpr("*", f"0 AS {name}")
        sort_key = _sort_key_expr(keys, order)
        sort_key_type = rows.selectExpr(sort_key).schema[0].dataType.simpleString()
        search_df = rows.selectExpr(
            "*",
            f"CAST({sort_key} AS {sort_key_type}) AS _place",
            f"IF({self.cuts(keys)}, 0, NULL) AS _node",
        )
        # Binary search with one projection per level, because Spark has no codegen for lambdas.
        for level in reversed(range(self.count.bit_length())):
            level_json = quoted(
                f"[{','.join(self.places[(1 << level) - 1 :: 2 << level])}]"
            )
            boundary = f"get(from_json({level_json}, 'array<{sort_key_type}>', {_EXACT_JSON}), _node)"
            child_node = f"2 * _node + IF({boundary} <= _place, 1, 0) AS _node"
            search_df = search_df.selectExpr("* EXCEPT (_node)", child_node)
        # The generator blocks pushdown of slice predicates, which would double in size per level.
        slice_expr = f"explode(array(coalesce(_node + 1, 0))) AS {name}"
        return search_df.selectExpr("* EXCEPT (_place, _node)", slice_expr)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a key's rows up to and including the current one.

    ``fold`` aggregates in order, ``summary`` aggregates a whole unordered slice, and ``merge``
    combines the partial aggregates of the preceding slices and the current slice.
    """

    value: str
    fold: str
    summary: str
    merge: str


def running_sum(value: str) -> RunningAggregate:
    """Build a cumulative sum that is 0 before the first non-null value."""
    merge = "coalesce({earlier}, 0) + coalesce({own}, 0)"
    return RunningAggregate(value, "sum({value})", "sum({value})", merge)


def running_last(value: str) -> RunningAggregate:
    """Build an aggregate that forward-fills the latest non-null value."""
    summary = "max_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)"
    return RunningAggregate(
        value, "last({value}, true)", summary, "coalesce({own}, {earlier})"
    )


@dataclass(frozen=True)
class Timelines:
    """Rows grouped by ``keys`` (null is a valid key) and sorted ascending by ``order``.

    The ordering must be unique within each key. The rows are scanned more than once, so
    materialize them first if they are expensive to compute.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    fences: SliceBoundaries

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slice_rows: int = 0,
    ) -> Timelines:
        """Sample the rows and split skewed keys. Pass a smaller ``slice_rows`` for wide rows."""
        return cls.behind(
            SliceBoundaries.sample(rows, keys, order, slice_rows), rows, keys, order
        )

    @classmethod
    def behind(
        cls,
        boundaries: SliceBoundaries,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> Timelines:
        """Split the rows at boundaries already sampled from a cheaper form of the same data."""
        sliced = boundaries.assign(rows, keys, order, "_slice")
        return cls(sliced, tuple(keys), tuple(order), boundaries)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.sliced.drop("_slice")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timelines:
        """Filter the rows or add columns, preserving the slices and therefore the partitioning."""
        return replace(self, sliced=func(self.sliced))

    def running(self, **columns: RunningAggregate) -> Timelines:
        """Add running aggregates."""
        running_window = f"OVER ({self._window} ROWS UNBOUNDED PRECEDING)"
        rows = self._with_earlier_slices(columns) if self.fences.count else self.sliced
        merged_exprs = [
            spec.merge.format(
                own=f"{spec.fold.format(value=spec.value)} {running_window}",
                earlier=f"_earlier.{name}" if self.fences.count else "NULL",
            )
            + f" AS {name}"
            for name, spec in columns.items()
        ]
        return replace(
            self, sliced=rows.selectExpr("*", *merged_exprs).drop("_earlier")
        )

    def neighbours(self, *columns: str, before: int = 0, after: int = 0) -> Timelines:
        """Add window expressions over at most ``before`` preceding and ``after`` following rows.

        Each expression uses a ``{window}`` placeholder for the partitioning and ordering, as in
        ``lag(amount) OVER ({window}) AS previous_amount``.
        """
        window_exprs = [column.replace("{window}", self._window) for column in columns]
        if not self.fences.count:
            return replace(self, sliced=self.sliced.selectExpr("*", *window_exprs))
        padded = self.sliced.selectExpr("*", "false AS _borrowed")
        if before:
            padded = padded.unionByName(self._borrow(before, from_earlier=True))
        if after:
            padded = padded.unionByName(self._borrow(after, from_earlier=False))
        unpadded = (
            self._spread(padded).selectExpr("*", *window_exprs).filter("NOT _borrowed")
        )
        return replace(self, sliced=unpadded.drop("_borrowed"))

    @property
    def _key_list(self) -> str:
        return ", ".join(self.keys)

    @property
    def _window(self) -> str:
        return f"PARTITION BY {self._key_list}, _slice ORDER BY {', '.join(self.order)}"

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Repartition by key and slice, so that a window does not reuse a key-only partitioning."""
        return rows.repartition(*self.keys, "_slice")

    def _with_earlier_slices(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """Add ``_earlier``, a struct of each aggregate's value over the key's preceding slices."""
        summaries = aggregate(
            self.sliced.filter(self.fences.cuts(self.keys)),
            [*self.keys, "_slice"],
            *(
                f"{spec.summary.format(value=spec.value, position=_struct_expr(self.order))} AS {name}"
                for name, spec in columns.items()
            ),
        )
        preceding_window = (
            f"OVER (PARTITION BY {self._key_list} ORDER BY _slice"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        fields = ", ".join(
            f"{spec.fold.format(value=name)} {preceding_window} AS {name}"
            for name, spec in columns.items()
        )
        join_key = _struct_expr([*self.keys, "_slice"])
        prefix_aggs = summaries.selectExpr(
            f"{join_key} AS _address", f"struct({fields}) AS _earlier"
        )
        # A split key has one more slice than it has boundaries.
        prefix_aggs = broadcast_if_small(prefix_aggs, 2 * self.fences.count)
        joined = self.sliced.join(prefix_aggs, expr(f"{join_key} = _address"), "left")
        return self._spread(joined.drop("_address"))

    def _borrow(self, overlap: int, from_earlier: bool) -> DataFrame:
        """For each slice, copy the nearest ``overlap`` rows of the ``overlap`` adjacent slices."""
        row_direction, slice_direction = (
            ("DESC", "ASC") if from_earlier else ("ASC", "DESC")
        )
        ordering = ", ".join(f"{column} {row_direction}" for column in self.order)
        payload = ", ".join(
            column for column in self.sliced.columns if column != "_slice"
        )
        ranked = self.sliced.filter(self.fences.cuts(self.keys)).selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {self._key_list}, _slice ORDER BY {ordering})"
            " AS _distance",
        )
        boundary_rows = aggregate(
            ranked.filter(f"_distance <= {overlap}"),
            [*self.keys, "_slice"],
            f"collect_list(struct({payload})) AS _edge",
        )
        adjacent_window = (
            f"OVER (PARTITION BY {self._key_list} ORDER BY _slice {slice_direction}"
            f" ROWS BETWEEN {overlap} PRECEDING AND 1 PRECEDING)"
        )
        overlap_rows = boundary_rows.selectExpr(
            "_slice", f"flatten(collect_list(_edge) {adjacent_window}) AS _rows"
        )
        return overlap_rows.selectExpr("inline(_rows)", "_slice", "true AS _borrowed")


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str
) -> tuple[DataFrame, int]:
    """Number rows consecutively from 1 in ascending order, and return them with the row count.

    The rows are range-partitioned and counted per partition; only those counts are collected.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _id"
        )
    )
    partitions = aggregate(
        partitioned, ["_part"], "count(*) AS size", "min(_id) AS first_id"
    ).collect()
    partitions.sort()
    starts = list(accumulate((partition.size for partition in partitions), initial=1))
    offsets = [0] * (partitions[-1]["_part"] + 1 if partitions else 1)
    for partition, start in zip(partitions, starts):
        offsets[partition["_part"]] = start - partition.first_id
    row_number_expr = (
        f"_id + array({', '.join(f'{offset}L' for offset in offsets)})[_part] AS {name}"
    )
    return (
        partitioned.selectExpr("* EXCEPT (_part, _id)", row_number_expr),
        starts[-1] - 1,
    )


def _hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _sort_key_expr(keys: Sequence[str], order: Sequence[str]) -> str:
    return _struct_expr([_hash_expr(keys), *order])


def _struct_expr(columns: Sequence[str]) -> str:
    """Build a struct with positional field names, so it is comparable regardless of column names."""
    fields = ", ".join(f"'_{index}', {column}" for index, column in enumerate(columns))
    return f"named_struct({fields})"
