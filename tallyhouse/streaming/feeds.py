"""Streaming feed readers and exactly-once micro-batch commits."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.workspace import new_scratch_path, scratch_scope, store
from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.files import Folder
from tallyhouse.sources.run import Run
from tallyhouse.sources.schemas import SCHEMAS

_ROWS_PER_REPLAY_FILE = 1_000_000


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of incoming Parquet files as a stream with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_feed(bank: Bank, table: str, num_batches: int = 3) -> DataFrame:
    """Replay a stored table as an unordered stream of about ``num_batches`` micro-batches.

    Intended for backfills and test runs. The rows are copied unchanged into a feed folder.
    """
    row_count = max(1, bank[table].count())
    path = new_scratch_path(bank.spark, f"{table}-feed")
    files_per_batch = math.ceil(row_count / num_batches / _ROWS_PER_REPLAY_FILE)
    rows_per_file = math.ceil(row_count / num_batches / files_per_batch)
    bank[table].write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    file_count = len(_list_parquet_files(Folder(bank.spark, path)))
    return read_feed(bank.spark, path, table, max(1, file_count // num_batches))


def replay_in_order(
    bank: Bank,
    table: str,
    order_by: Sequence[str],
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay a stored table through a streaming query in consecutive ``order_by`` ranges.

    Ranges are delivered and processed one at a time, so ordering does not depend on file
    modification times, which are unreliable on object stores.
    """
    spark, df = bank.spark, bank[table]
    files_per_batch = math.ceil(
        max(1, df.count()) / num_batches / _ROWS_PER_REPLAY_FILE
    )
    staging_folder, input_folder = (
        Folder(spark, new_scratch_path(spark, name)) for name in ("ranges", table)
    )
    # A unique tiebreaker lets heavily duplicated keys span several files.
    numbered_df = df.selectExpr("*", "monotonically_increasing_id() AS copy_no")
    partitioned_df = numbered_df.repartitionByRange(
        num_batches * files_per_batch, *order_by, "copy_no"
    )
    partitioned_df.drop("copy_no").write.parquet(staging_folder.uri)
    names = sorted(
        _list_parquet_files(staging_folder), key=lambda name: int(name.split("-")[1])
    )
    input_folder.create()
    writer = build_writer(read_feed(spark, input_folder.uri, table))
    for start in range(0, len(names), files_per_batch):
        for name in names[start : start + files_per_batch]:
            staging_folder.hand_over(name, input_folder)
        process_available(writer)


def _list_parquet_files(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.endswith(".parquet")]


def build_snapshot_writer(
    stream_df: DataFrame,
    run: Run,
    name: str,
    process_batch: Callable[[Bank, DataFrame], Changes],
) -> DataStreamWriter:
    """Build a stream writer that publishes one snapshot per micro-batch.

    The snapshot records the batch id, so a batch that Spark replays after a restart is skipped.
    Each batch is re-read in the run's own session, where adaptive execution can split skewed joins.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(run.spark):
            stored_df = store(batch_df, reader=run.spark)
            run.step(
                name, lambda bank: process_batch(bank, stored_df), occasion=batch_id
            )

    checkpoint_path = f"{run.output}/streams/{name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(commit_batch)


def process_available(writer: DataStreamWriter) -> None:
    """Process all available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
