"""Jobs that populate a bank snapshot from an export or with synthetic data."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import generate
from tallyhouse.operators.quality import LOADED, with_verdicts
from tallyhouse.operators.rules.tails import keep_latest_tails
from tallyhouse.plans.relations import aggregate, union_by_name
from tallyhouse.plans.workspace import run_concurrently
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.files import Folder
from tallyhouse.sources.run import Run, repartition_by_day, list_day_partitions
from tallyhouse.sources.schemas import (
    LEDGER,
    LEDGER_PARTITION_COLUMN,
    SCHEMAS,
    STORED_SCHEMAS,
    validate_schema,
    quarantine_table_name,
)


def load_bank_snapshot(spark: SparkSession, source: str, output: str) -> Bank:
    """Load an export, quarantining rows with an orphaned foreign key or an invalid amount.

    Invalid rows go to ``quarantined_<table>`` with their ``verdict``. A missing column or a type
    mismatch fails the job before anything is written.
    """
    run = Run(spark, source, output)

    def validate_table(bank: Bank, table: str) -> None:
        if table not in bank:
            raise FileNotFoundError(f"{source} has no table {table}")
        for path in bank.manifest.tables[table]:
            validate_schema(
                table, spark.read.option("mergeSchema", "true").parquet(path).schema
            )

    def load_table(bank: Bank, table: str) -> Changes:
        """Write valid and invalid partitions in one pass and register each as a table."""
        path = run.new_path(table)
        validated_df = with_verdicts(bank, table).selectExpr(
            "*", f"verdict = '{LOADED}' AS sound"
        )
        if table == LEDGER:
            repartition_by_day(validated_df).write.partitionBy(
                "sound", "verdict", LEDGER_PARTITION_COLUMN
            ).parquet(path)
        else:
            validated_df.write.partitionBy("sound", "verdict").parquet(path)
        partitions = {
            table: f"sound=true/verdict={LOADED}",
            quarantine_table_name(table): "sound=false",
        }
        table_dir = Folder(spark, path)
        table_paths = {
            name: [f"{path}/{subdir}"]
            for name, subdir in partitions.items()
            if table_dir.has(subdir)
        }
        if table == LEDGER:
            table_paths[table] = list_day_partitions(
                spark, f"{path}/{partitions[table]}"
            )
        return Changes(adopt={name: table_paths.get(name, []) for name in partitions})

    def load_all_tables(bank: Bank) -> Changes:
        run_concurrently(
            spark, *(partial(validate_table, bank, table) for table in STORED_SCHEMAS)
        )
        changes = run_concurrently(
            spark, *(partial(load_table, bank, table) for table in STORED_SCHEMAS)
        )
        return sum(changes, Changes())

    run.step("load_bank_snapshot", load_all_tables, visible=False)
    return run.step("keep_tails", lambda bank: keep_latest_tails(bank, DEFAULT_POLICY))


def load_counts(bank: Bank) -> DataFrame:
    """Count the loaded and quarantined rows by table and verdict."""
    verdict_dfs = []
    for table in STORED_SCHEMAS:
        name_expr = f"'{table}' AS table_name"
        verdict_dfs.append(bank[table].selectExpr(name_expr, f"'{LOADED}' AS verdict"))
        verdict_dfs.append(
            bank[quarantine_table_name(table)].selectExpr(name_expr, "verdict")
        )
    return aggregate(
        union_by_name(*verdict_dfs), ["table_name", "verdict"], "count(*) AS row_count"
    )


def compact_bank(spark: SparkSession, source: str, output: str) -> Bank:
    """Compact a bank's stored tables, feeds and records into a self-contained snapshot.

    A snapshot references files in its sources and gains a directory with every append. Compaction
    leaves one directory per table (one per day for the ledger) and no dependency on the sources.
    """

    def copy_tables(_: Bank) -> Changes:
        bank = Bank.open(spark, source)
        tables = {table: bank[table] for table in SCHEMAS if table in bank}
        return Changes(
            replace=tables, last_ids=bank.manifest.last_ids, marks=bank.manifest.marks
        )

    return Run(spark, None, output).step("compact_bank", copy_tables, source)


def generate_bank(
    spark: SparkSession,
    output: str,
    user_count: int,
    seed: int,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> Bank:
    """Populate an empty bank with synthetic users, cards and scheduled payments."""

    def populate(_: Bank) -> Changes:
        return generate.generate_bank(spark, user_count, seed, as_of, policy)

    return Run(spark, None, output).step(
        "generate_bank", populate, f"{as_of} {user_count} {seed}"
    )


def generate_cards(
    spark: SparkSession, source: str, output: str, seed: int, as_of: datetime
) -> Bank:
    """Generate synthetic cards for a test bank's users, overwriting any existing cards."""

    def populate(bank: Bank) -> Changes:
        cards = generate.generate_cards(bank.users, seed, as_of)
        return Changes(replace={"cards": cards}, last_ids={"cards": None})

    return Run(spark, source, output).step(
        "generate_cards", populate, f"{as_of} {seed}"
    )


def generate_payments(
    spark: SparkSession,
    source: str,
    output: str,
    seed: int,
    as_of: datetime,
    per_card: int = 1,
) -> Bank:
    """Generate synthetic scheduled payments for a test bank's cards, overwriting existing ones."""

    def populate(bank: Bank) -> Changes:
        payments = generate.generate_payments(bank.cards, per_card, seed, as_of)
        return Changes(
            {"scheduled_payments": payments}, last_ids={"scheduled_payments": None}
        )

    return Run(spark, source, output).step(
        "generate_payments", populate, f"{as_of} {seed} {per_card}"
    )


def generate_requests(
    spark: SparkSession,
    source: str,
    output: str,
    seed: int,
    as_of: datetime,
    per_card: int = 2,
) -> Bank:
    """Overwrite a test bank's request feed with one day of synthetic transfer and ATM requests."""

    def populate(bank: Bank) -> Changes:
        requests = generate.generate_requests(bank.cards, per_card, seed, as_of)
        last_seq = (
            bank.or_empty("money_outcomes")
            .selectExpr("coalesce(max(seq), 0)")
            .first()[0]
        )
        new_requests = requests.selectExpr(
            "* EXCEPT (seq)", f"seq + {last_seq}L AS seq"
        )
        return Changes(replace={"money_requests": new_requests})

    return Run(spark, source, output).step(
        "generate_requests", populate, f"{as_of} {seed} {per_card}"
    )
