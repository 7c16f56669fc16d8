"""Helpers for writing small bank datasets to disk and comparing query results."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.queries.defaults import DEFAULT_AS_OF
from tallyhouse.sources.schemas import FEED_SCHEMAS, STORED_SCHEMAS

INPUT_SCHEMAS = STORED_SCHEMAS | FEED_SCHEMAS


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from ``DEFAULT_AS_OF``."""
    return DEFAULT_AS_OF + timedelta(seconds=seconds, **timedelta_kwargs)


def user(user_id: int, **fields: object) -> dict:
    defaults = dict(
        name=f"User {user_id}", status="active", is_vip=False, total_balance=0
    )
    return dict(id=user_id, created_at=at(days=-400)) | defaults | fields


def card(card_id: int, balance: int | None = 0, **fields: object) -> dict:
    """Build an unblocked debit card with no limit, owned by the user with the same ID."""
    defaults = dict(
        user_id=card_id, is_blocked=False, created_at=at(days=-300), card_type="debit"
    )
    return dict(id=card_id, balance=balance) | defaults | fields


def entry(
    entry_id: int, sender: int | None, amount: int | None, timestamp: datetime, **fields
) -> dict:
    """Build a ledger entry for a successful, unflagged transfer."""
    defaults = dict(status="success", transaction_type="transfer", is_flagged=False)
    return (
        dict(id=entry_id, from_card_id=sender, amount=amount, created_at=timestamp)
        | defaults
        | fields
    )


def call(
    seq: int, sender: int | None, receiver: int | None, amount: int | None, **fields
) -> dict:
    """Build a transfer request made ``seq`` hours after ``DEFAULT_AS_OF``."""
    defaults = dict(requested_at=at(hours=seq), op_type="transfer")
    return (
        dict(seq=seq, from_card_id=sender, to_card_id=receiver, amount=amount)
        | defaults
        | fields
    )


def service(seq: int, request_type: str, **fields: object) -> dict:
    """Build a back-office service request made ``seq`` hours after ``DEFAULT_AS_OF``."""
    return dict(seq=seq, requested_at=at(hours=seq), request_type=request_type) | fields


def make_due_payment(
    payment_id: int, card_id: int | None, amount: int | None, **fields: object
) -> dict:
    """Build a pending payment due at ``DEFAULT_AS_OF``."""
    defaults = dict(user_id=card_id, payment_date=DEFAULT_AS_OF, status="pending")
    return dict(id=payment_id, card_id=card_id, amount=amount) | defaults | fields


def change(seq: int, card_id: int, **fields: object) -> dict:
    """Build a card CDC event ``seq`` seconds after ``DEFAULT_AS_OF``.

    The event is an upsert if ``fields`` are given, otherwise a delete.
    """
    return (
        dict(seq=seq, changed_at=at(seq), card_id=card_id, is_delete=not fields)
        | fields
    )


def write_table(path: Path, table: str, records: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(INPUT_SCHEMAS[table])), path
    )


def write_bank(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and missing fields are null."""
    assert tables.keys() <= INPUT_SCHEMAS.keys()
    for table in INPUT_SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_bank(data_dir: str) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for table in INPUT_SCHEMAS
    }


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | Iterable[dict], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples of the given columns (all columns by default)."""
    rows = collect_records(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(_to_hashable(row.get(name)) for name in columns or row) for row in rows
    )


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each value of a unique key to one column's value, or to a tuple for several columns."""
    rows = collect_records(df)
    values_by_key = {row[key]: tuple(row[name] for name in columns) for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return (
        values_by_key
        if len(columns) > 1
        else {key_value: values[0] for key_value, values in values_by_key.items()}
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, types and rows (including duplicates) match the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert to_multiset(actual.to_pylist()) == to_multiset(expected.to_pylist())


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _to_hashable(value: object) -> object:
    return repr(value) if isinstance(value, list) else value
