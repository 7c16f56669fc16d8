"""Parallel JDBC ingestion of the bank's tables from a relational database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.run import Run
from tallyhouse.sources.schemas import STORED_SCHEMAS, SchemaError


def read_table(
    spark: SparkSession,
    table: str,
    options: Mapping[str, str],
    source_table: str | None = None,
    partitions: int = 16,
) -> DataFrame:
    """Read ``source_table`` (default: ``table``), range-partitioned on its first declared column.

    ``options`` are Spark JDBC options, including ``url``. Timestamps are read as TIMESTAMP_NTZ.
    """
    source_table = source_table or table
    key = STORED_SCHEMAS[table].names[0]

    def read_jdbc(**extra_options: object) -> DataFrame:
        return spark.read.load(
            format="jdbc", preferTimestampNTZ=True, **options, **extra_options
        )

    min_key, max_key = read_jdbc(
        query=f"SELECT MIN({key}) AS low, MAX({key}) AS high FROM {source_table}"
    ).first()
    df = read_jdbc(
        dbtable=source_table,
        partitionColumn=key,
        lowerBound=min_key or 0,
        upperBound=max_key or 0,
        numPartitions=partitions,
    )
    df = df.toDF(*(column.lower() for column in df.columns))
    if missing := [
        column for column in STORED_SCHEMAS[table].names if column not in df.columns
    ]:
        raise SchemaError(f"{source_table} lacks {', '.join(missing)}")
    return df


def import_database(
    spark: SparkSession,
    options: Mapping[str, str],
    output: str,
    source_tables: Mapping[str, str] | None = None,
    partitions: int = 16,
) -> Bank:
    """Import a database's eight stored tables as a snapshot, cast to the declared types.

    ``source_tables`` maps table names to their names in the database, where they differ. Tables are
    read over separate connections, so use a paused replica or a backup to get a consistent copy.
    """

    def load_tables(_: Bank) -> Changes:
        return Changes(
            replace={
                table: read_table(
                    spark, table, options, (source_tables or {}).get(table), partitions
                )
                for table in STORED_SCHEMAS
            }
        )

    return Run(spark, None, output).step("import_database", load_tables)
