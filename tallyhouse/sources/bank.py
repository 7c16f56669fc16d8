"""A consistent, read-only snapshot of the bank's tables, and the change set for the next one."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructField, StructType

from tallyhouse.plans.relations import union_by_name
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import (
    ARCHIVE_TABLES,
    FEED_SCHEMAS,
    LEDGER,
    LEDGER_PARTITION_COLUMN,
    FOREIGN_KEY_COLUMNS,
    OUTCOME_TABLES,
    SCHEMAS,
    STORED_SCHEMAS,
)

MANIFEST_FOLDER = "snapshots"

# Manifest file suffixes. Readers see visible manifests; staged ones only checkpoint a run.
VISIBLE, STAGED = ".json", ".stage"

# Ignore foreign keys near the int64 maximum so an orphaned one cannot exhaust the id range.
_ID_UPPER_BOUND = 2**63 - 2**48


@dataclass(frozen=True)
class Manifest:
    """Snapshot metadata. Unchanged data is referenced by path rather than copied.

    Attributes:
        tables: Parquet paths for each table.
        patches: Patch paths for each table updated by a stream. The latest patch is cumulative,
            and its rows override the base rows with the same ``id``.
        schemas: Schemas of tables that have no declared schema.
        last_ids: Highest allocated id for each table.
        marks: Key-value state passed to later jobs, such as a feed's high-water mark.
        source: Source folder of the run.
        steps: Logical time or batch id of each completed step in the run.
        version: Number of snapshots the run has published.
    """

    tables: dict[str, list[str]] = field(default_factory=dict)
    patches: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)
    source: str | None = None
    steps: dict[str, str] = field(default_factory=dict)
    version: int = 0

    @classmethod
    def newest(
        cls, spark: SparkSession, folder: str, suffixes: tuple[str, ...] = (VISIBLE,)
    ) -> Manifest | None:
        """Load the latest manifest published in a folder, or return None if there is none."""
        manifest_folder = Folder(spark, f"{folder}/{MANIFEST_FOLDER}")
        names = [name for name in manifest_folder.names() if name.endswith(suffixes)]
        return (
            cls(**json.loads(manifest_folder.read_text(names[-1]))) if names else None
        )


class Bank:
    """The tables of one snapshot, each read with its declared schema: ``bank["cards"]``."""

    def __init__(self, spark: SparkSession, manifest: Manifest) -> None:
        self.spark = spark
        self.manifest = manifest
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Bank:
        """Open a job's output folder, or an export with one ``<table>.parquet`` per table."""
        manifest = Manifest.newest(spark, folder)
        if manifest is None:
            export = Folder(spark, folder)
            files = {name.removesuffix(".parquet"): name for name in export.names()}
            tables = {
                name: [f"{export.uri}/{files[name]}"]
                for name in SCHEMAS
                if name in files
            }
            if not tables:
                raise FileNotFoundError(
                    f"{folder} holds neither a snapshot nor exported tables"
                )
            manifest = Manifest(tables)
        return cls(spark, manifest)

    def __contains__(self, table: str) -> bool:
        return table in self.manifest.tables

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self:
            raise KeyError(
                f"the bank has no table {table}, only {sorted(self.manifest.tables)}"
            )
        return self.or_empty(table)

    def or_empty(self, table: str) -> DataFrame:
        """Return a table with its patch applied, or an empty DataFrame if it does not exist yet."""
        if table not in self._opened:
            df = self.read(table, self.paths(table))
            if (patch_df := self.patch(table)) is not None:
                upserts_df = patch_df.filter("NOT is_deleted").drop("is_deleted")
                df = df.join(patch_df, "id", "left_anti").unionByName(upserts_df)
            self._opened[table] = df
        return self._opened[table]

    def paths(self, table: str) -> list[str]:
        """Return the Parquet paths of a table."""
        return self.manifest.tables.get(table, [])

    def read(self, table: str, paths: Collection[str]) -> DataFrame:
        """Read the given Parquet paths with the table's schema."""
        schema = SCHEMAS.get(table) or StructType.fromJson(self.manifest.schemas[table])
        if not paths:
            return conform_to_schema(
                self.spark.range(1).filter("false").select(), schema
            )
        return (
            self.spark.read.schema(schema).parquet(*paths).drop(LEDGER_PARTITION_COLUMN)
        )

    def patch(self, table: str) -> DataFrame | None:
        """Return the rows changed since the table's last full write, or None if it has no patch."""
        paths = self.manifest.patches.get(table)
        return (
            self.spark.read.schema(patch_schema(table)).parquet(paths[-1])
            if paths
            else None
        )

    def added(self, table: str, since: Bank | None = None) -> DataFrame:
        """Return the rows written after the ``since`` snapshot (default: the run's source)."""
        if since is None and self.manifest.source:
            since = Bank.open(self.spark, self.manifest.source)
        old_paths = set(since.paths(table)) if since else set()
        return self.read(
            table, [path for path in self.paths(table) if path not in old_paths]
        )

    def create_views(self) -> None:
        """Register every table as a temporary view in this session."""
        for table in self.manifest.tables:
            self[table].createOrReplaceTempView(table)

    @property
    def users(self) -> DataFrame:
        """One row per customer."""
        return self["bank_users"]

    @property
    def cards(self) -> DataFrame:
        """One row per card, which is also the account."""
        return self["cards"]

    @property
    def ledger(self) -> DataFrame:
        """One row per transfer, withdrawal or deposit."""
        return self["card_transactions"]

    @property
    def payments(self) -> DataFrame:
        """One row per bill or loan repayment."""
        return self["scheduled_payments"]

    def ledger_paths(self, day_filter: Callable[[str], bool]) -> list[str]:
        """Prune ledger paths by ISO partition date. Unpartitioned export paths are always kept."""
        path_parts = (
            (path, *path.partition(f"/{LEDGER_PARTITION_COLUMN}=")[1:])
            for path in self.paths(LEDGER)
        )
        return [
            path
            for path, is_partitioned, day in path_parts
            if not is_partitioned or day_filter(day)
        ]

    def ledger_since(self, start_day: date) -> DataFrame:
        """Return ledger rows on or after ``start_day``, pruning earlier partitions."""
        recent_df = self.read(
            LEDGER, self.ledger_paths(lambda day: day >= start_day.isoformat())
        )
        return recent_df.filter(f"created_at >= TIMESTAMP_NTZ '{start_day}'")

    def rewrite_days(
        self, days: Collection[date], transform: Callable[[DataFrame], DataFrame]
    ) -> Changes:
        """Update ledger statuses or flags, rewriting only the paths that may contain ``days``."""
        paths = self.ledger_paths({day.isoformat() for day in days}.__contains__)
        return Changes(
            rewrite=(
                {LEDGER: (paths, transform(self.read(LEDGER, paths)))} if days else {}
            )
        )

    def delivery(self, folder: str) -> Changes:
        """Return changes that register a folder's feeds, replacing feeds with the same names."""
        incoming = Bank.open(self.spark, folder)
        feed_paths = {
            feed: incoming.paths(feed) for feed in FEED_SCHEMAS if feed in incoming
        }
        feed_bank = Bank(self.spark, Manifest(feed_paths))
        last_ids = {
            table: max(self.last_id(table), feed_bank.last_id(table))
            for table in FOREIGN_KEY_COLUMNS
        }
        return Changes(adopt=feed_paths, last_ids=last_ids)

    def pending(
        self, feed: str, condition: str = "true", rows: DataFrame | None = None
    ) -> DataFrame:
        """Return a feed's unprocessed rows, deduplicated by key. Reads from ``rows`` if given."""
        key = FEED_SCHEMAS[feed].names[0]
        filtered_df = (self[feed] if rows is None else rows).filter(condition)
        deduplicated_df = filtered_df.dropDuplicates([key])
        if OUTCOME_TABLES[feed] not in self:
            return deduplicated_df
        # Push down a lower bound on the key so the scan can skip older outcome files.
        min_key = filtered_df.selectExpr(f"coalesce(min({key}), 0)").first()[0]
        outcomes_df = self[OUTCOME_TABLES[feed]].filter(f"{key} >= {min_key}L")
        return deduplicated_df.join(outcomes_df.select(key), key, "left_anti")

    def last_id(self, table: str) -> int:
        """Return the table's id high-water mark, above which new ids are allocated.

        Orphaned foreign keys count too, so a new row never matches unrelated cards, cases or
        cashback records. Snapshots store the value in the manifest, so only exports are scanned.
        """
        if table in self.manifest.last_ids:
            return self.manifest.last_ids[table]
        id_dfs = [
            self.or_empty(name).select("id")
            for name in {table, ARCHIVE_TABLES.get(table, table)}
        ]
        for name, schema in (STORED_SCHEMAS | FEED_SCHEMAS).items():
            foreign_keys = [
                column
                for column in FOREIGN_KEY_COLUMNS[table]
                if column in schema.names
            ]
            if foreign_keys and name in self:
                bounded_exprs = (
                    f"IF({column} < {_ID_UPPER_BOUND}, {column}, 0)"
                    for column in foreign_keys
                )
                id_dfs.append(
                    self[name].selectExpr(
                        f"greatest(0L, {', '.join(bounded_exprs)}) AS id"
                    )
                )
        return union_by_name(*id_dfs).selectExpr("greatest(0L, max(id))").first()[0]


@dataclass(frozen=True)
class Changes:
    """The change set produced by an operation. Nothing is written until a run publishes it.

    Attributes:
        replace: Rows that fully overwrite each table.
        append: Rows to append to each table.
        revise: Provisional rows that replace each table's previous provisional rows.
        adopt: Existing paths, already in the declared schema, to register as a table's content.
        rewrite: Paths to remove from each table, paired with their replacement rows.
        patch: Rows to upsert by ``id``, or to delete if ``is_deleted`` is set.
        last_ids: Highest id in use for each table with new ids, or None if unknown.
        marks: Key-value state to store in the manifest.
    """

    replace: dict[str, DataFrame] = field(default_factory=dict)
    append: dict[str, DataFrame] = field(default_factory=dict)
    revise: dict[str, DataFrame] = field(default_factory=dict)
    adopt: dict[str, list[str]] = field(default_factory=dict)
    rewrite: dict[str, tuple[list[str], DataFrame]] = field(default_factory=dict)
    patch: dict[str, DataFrame] = field(default_factory=dict)
    last_ids: dict[str, int | None] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)

    def __add__(self, other: Changes) -> Changes:
        if conflicts := {*self.replace, *self.rewrite} & {
            *other.replace,
            *other.rewrite,
        }:
            raise ValueError(f"two changes replace {sorted(conflicts)}")
        append = dict(self.append)
        for table, df in other.append.items():
            append[table] = union_by_name(append[table], df) if table in append else df
        return Changes(
            self.replace | other.replace,
            append,
            self.revise | other.revise,
            self.adopt | other.adopt,
            self.rewrite | other.rewrite,
            self.patch | other.patch,
            self.last_ids | other.last_ids,
            self.marks | other.marks,
        )


def patch_schema(table: str) -> StructType:
    """Return the table's schema plus the ``is_deleted`` tombstone column."""
    return StructType([*SCHEMAS[table], StructField("is_deleted", BooleanType())])


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match the schema, filling missing columns with nulls."""
    input_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({column.name if column.name in input_columns else 'NULL'}"
            f" AS {column.dataType.simpleString()}) AS {column.name}"
            for column in schema
        )
    )
