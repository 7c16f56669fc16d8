"""Stream a partition's sorted rows through a Python generator using Arrow."""

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 10_000
_MAX_ROWS_PER_TASK = 2_000_000


def ship_module(func: Callable) -> None:
    """Register a function's module for pickling by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])


class PartitionScan:
    """A transformation that passes each partition's rows, as tuples, to ``scan_func``.

    ``scan_func`` yields ``(record type, fields)``, and ``schemas`` maps each record type to its
    column DDL. The result has one struct column per record type, which :func:`select_records`
    flattens. Avoid array columns in the input: Spark's Arrow writer is many times slower on a
    mostly null array column.
    """

    def __init__(
        self, scan_func: Callable, schemas: dict[str, str], *args: object
    ) -> None:
        ship_module(scan_func)
        ship_module(_iter_rows)
        self._schema = StructType.fromDDL(
            ", ".join(f"{name} struct<{columns}>" for name, columns in schemas.items())
        )
        arrow_schema = to_arrow_schema(self._schema)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffers = {name: [] for name in arrow_schema.names}
            for name, fields in scan_func(_iter_rows(batches), *args):
                buffers[name].append(fields)
                if len(buffers[name]) == _BATCH_ROWS:
                    yield _to_record_batch(arrow_schema, name, buffers[name])
                    buffers[name] = []
            yield from (
                _to_record_batch(arrow_schema, name, buffer)
                for name, buffer in buffers.items()
                if buffer
            )

        self._scan = scan_partition

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(self._scan, self._schema)


def select_records(scan_df: DataFrame, record_type: str) -> DataFrame:
    """Select and flatten the records of one type from a :class:`PartitionScan` result."""
    return scan_df.where(f"{record_type} IS NOT NULL").selectExpr(f"{record_type}.*")


def estimate_scan_tasks(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to scan ``row_count`` rows.

    Adaptive query execution sizes tasks by bytes, which gives too few for narrow rows in Python.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        1,
        min(shuffle_partitions, row_count // _BATCH_ROWS),
        row_count // _MAX_ROWS_PER_TASK,
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(_column_to_list, batch.columns))


def _column_to_list(column: pa.Array) -> list:
    """Convert an Arrow column to a list. Using NumPy is many times faster than ``to_pylist``."""
    if column.null_count == len(column):
        return [None] * len(column)
    if pa.types.is_boolean(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if not pa.types.is_integer(column.type):
        return column.to_pylist()
    values = column.fill_null(0).to_numpy().astype(object)
    values[column.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()


def _to_record_batch(
    schema: pa.Schema, record_type: str, records: list[tuple]
) -> pa.RecordBatch:
    columns = [
        (
            pa.array(records, field.type)
            if field.name == record_type
            else pa.nulls(len(records), field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
