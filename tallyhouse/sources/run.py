"""Atomic commits of change sets as snapshots."""

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.clock import day_of
from tallyhouse.plans.relations import upsert
from tallyhouse.plans.workspace import run_concurrently, scratch_scope
from tallyhouse.sources.bank import (
    MANIFEST_FOLDER,
    STAGED,
    VISIBLE,
    Bank,
    Changes,
    Manifest,
    conform_to_schema,
    patch_schema,
)
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import (
    DAY_PARTITIONED_TABLES,
    LEDGER,
    LEDGER_PARTITION_COLUMN,
    SCHEMAS,
    TAILS,
)

logger = logging.getLogger(__name__)


class Run:
    """A resumable job run that reads a source folder and writes to its own output folder.

    Each step writes its tables to new Parquet folders and then publishes a manifest. No data is
    overwritten or deleted, so an interruption leaves the last snapshot intact and a restarted job
    resumes after its last completed step. ``source`` is an export, an earlier run's output, or
    None for an empty bank. ``feeds`` is a folder of new input feeds to process.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | None,
        output: str,
        feeds: str | None = None,
    ) -> None:
        self.spark = spark
        self.output = Folder(spark, output).uri
        source_uri = Folder(spark, source).uri if source else None
        if source_uri == self.output:
            raise ValueError(
                "a run never writes into its source; give it another output folder"
            )
        manifest = Manifest.newest(spark, self.output, (VISIBLE, STAGED))
        if manifest is None:
            source_manifest = (
                Bank.open(spark, source_uri).manifest if source_uri else Manifest()
            )
            manifest = replace(source_manifest, source=source_uri, steps={}, version=0)
        elif manifest.source != source_uri:
            raise ValueError(
                f"{output} already holds a run that started from {manifest.source}"
            )
        self.bank = Bank(spark, manifest)
        if feeds:
            feeds_uri = Folder(spark, feeds).uri
            if manifest.steps and manifest.steps.get("delivery") != feeds_uri:
                raise ValueError(f"{output} already holds a run with other feeds")
            self.step(
                "delivery",
                lambda bank: bank.delivery(feeds_uri),
                feeds_uri,
                visible=False,
            )

    def step(
        self,
        name: str,
        build_changes: Callable[[Bank], Changes],
        occasion: object = "",
        visible: bool = True,
    ) -> Bank:
        """Run and commit a step, unless its last commit had the same ``occasion``.

        ``occasion`` is an idempotency key, such as a logical time or batch id. If ``visible`` is
        False, the step is staged and readers only see its changes with the next visible step.
        """
        if self.bank.manifest.steps.get(name) != str(occasion):
            with scratch_scope(self.spark):
                self.publish(build_changes(self.bank), {name: str(occasion)}, visible)
        return self.bank

    def new_path(self, table: str) -> str:
        """Return a unique table path, invisible to readers until a manifest references it."""
        version = self.bank.manifest.version + 1
        return f"{self.output}/tables/{table}/{version:08d}-{uuid.uuid4().hex[:12]}"

    def publish(
        self,
        changes: Changes,
        steps: dict[str, str] | None = None,
        visible: bool = True,
    ) -> Bank:
        """Write all changed tables, then commit them atomically."""
        old_manifest = self.bank.manifest
        last_ids = old_manifest.last_ids | changes.last_ids
        new_manifest = replace(
            self._with_tables(changes),
            last_ids={
                table: last_id
                for table, last_id in last_ids.items()
                if last_id is not None
            },
            marks=old_manifest.marks | changes.marks,
            steps=old_manifest.steps | (steps or {}),
            version=old_manifest.version + 1,
        )
        Folder(self.spark, f"{self.output}/{MANIFEST_FOLDER}").publish_text(
            f"{new_manifest.version:08d}{VISIBLE if visible else STAGED}",
            json.dumps(asdict(new_manifest), indent=1),
        )
        logger.info(
            "committed version %d in %s: %s",
            new_manifest.version,
            self.output,
            steps or {},
        )
        self.bank = Bank(self.spark, new_manifest)
        return self.bank

    def _with_tables(self, changes: Changes) -> Manifest:
        """Write the changed rows and return a manifest that references the new paths."""
        old_manifest = self.bank.manifest
        get_paths = self.bank.paths
        replaced = changes.adopt | {table: [] for table in changes.replace}
        # Provisional rows are always in a table's last path.
        finalized = {table: get_paths(table)[:-1] for table in changes.revise}
        tables = old_manifest.tables | finalized | replaced
        for table, (stale_paths, _) in changes.rewrite.items():
            tables[table] = sorted({*get_paths(table)} - {*stale_paths})
        if LEDGER in replaced and TAILS not in replaced:
            tables.pop(TAILS, None)
        patches = {
            table: paths
            for table, paths in old_manifest.patches.items()
            if table not in replaced
        }
        schemas = dict(old_manifest.schemas)

        rewritten = {table: df for table, (_, df) in changes.rewrite.items()}
        change_groups = (
            changes.replace,
            rewritten,
            changes.append,
            changes.revise,
            changes.patch,
        )
        writes = [
            (group, table, df) for group in change_groups for table, df in group.items()
        ]
        written_paths = run_concurrently(
            self.spark,
            *(
                partial(
                    self._write_patch if group is changes.patch else self._write,
                    table,
                    df,
                )
                for group, table, df in writes
            ),
        )
        for (group, table, df), paths in zip(writes, written_paths):
            paths_by_table = patches if group is changes.patch else tables
            paths_by_table[table] = [*paths_by_table.get(table, []), *paths]
            # Appended ledger rows also extend each card's recent history in the tails table.
            if group is changes.append and table == LEDGER and TAILS in tables:
                tables[TAILS] = [*tables[TAILS], *paths]
            if table not in SCHEMAS:
                schemas[table] = df.schema.jsonValue()
        return replace(old_manifest, tables=tables, patches=patches, schemas=schemas)

    def _write(self, table: str, df: DataFrame) -> list[str]:
        path = self.new_path(table)
        if table in SCHEMAS:
            df = conform_to_schema(df, SCHEMAS[table])
        if table not in DAY_PARTITIONED_TABLES:
            df.write.parquet(path)
            return [path]
        repartition_by_day(df).write.partitionBy(LEDGER_PARTITION_COLUMN).parquet(path)
        return list_day_partitions(self.spark, path)

    def _write_patch(self, table: str, df: DataFrame) -> list[str]:
        path = self.new_path(table)
        old_patch_df = self.bank.patch(table)
        df = conform_to_schema(df, patch_schema(table))
        (df if old_patch_df is None else upsert(old_patch_df, df, "id")).write.parquet(
            path
        )
        return [path]


def repartition_by_day(ledger_df: DataFrame) -> DataFrame:
    """Add the day partition column and rebalance on it to avoid small or skewed output files."""
    dated_df = ledger_df.selectExpr(
        "*", f"{day_of('created_at')} AS {LEDGER_PARTITION_COLUMN}"
    )
    return dated_df.hint("rebalance", LEDGER_PARTITION_COLUMN)


def list_day_partitions(spark: SparkSession, path: str) -> list[str]:
    """Return the partition paths of a table partitioned by day."""
    names = Folder(spark, path).names()
    return [
        f"{path}/{name}"
        for name in names
        if name.startswith(f"{LEDGER_PARTITION_COLUMN}=")
    ]
