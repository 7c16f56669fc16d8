"""Jobs that archive and restore old ledger rows."""

from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from tallyhouse.operators import archive
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.run import Run


def archive_ledger(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> Bank:
    """Archive finalized ledger rows older than a month, along with their fraud cases and logs.

    The archive is partitioned by day. Nothing is published unless the combined live and archived
    totals match the source.
    """

    def verify_totals(bank: Bank) -> Changes:
        before, after = map(archive.history_totals, (Bank.open(spark, source), bank))
        if before != after:
            raise RuntimeError(
                f"archiving would change the counts and amounts {before} to {after}"
            )
        return Changes()

    run = Run(spark, source, output)
    archive_rows = partial(archive.archive_old_rows, as_of=as_of, policy=policy)
    run.step("archive", archive_rows, as_of, visible=False)
    return run.step("verify_archive", verify_totals, as_of)


def restore_history(spark: SparkSession, source: str, output: str) -> Bank:
    """Publish live and archived rows as one snapshot for jobs that need the full history."""
    return Run(spark, source, output).step("restore_history", archive.whole_history)
