"""Command-line interface: ``tallyhouse <job> --source <dir> --output <dir> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import SparkSession

from tallyhouse.jobs import (
    archiving,
    days,
    live,
    loading,
    money,
    reporting,
    services,
    upkeep,
)
from tallyhouse.policy import Policy
from tallyhouse.sources.bank import Bank

JOBS: tuple[Callable[..., Bank], ...] = (
    days.bank_day_run,
    days.full_bank_day,
    days.controlled_bank_day,
    days.reconcile_snapshots,
    money.daily_close,
    money.settle_transfers,
    money.settle_atm,
    money.post_transfers,
    money.process_scheduled_payments,
    services.emergency_block,
    services.issue_loans,
    services.apply_cashback,
    services.cashback_run,
    services.settle_estates,
    services.apply_status_updates,
    services.replay_all_requests,
    upkeep.ledger_rules_backfill,
    upkeep.merge_card_changes,
    upkeep.refresh_totals,
    upkeep.promote_vips,
    upkeep.block_over_limit,
    upkeep.onboard_customers,
    reporting.period_reports,
    reporting.publish_reports,
    reporting.restate_daily_summary,
    loading.load_bank_snapshot,
    loading.compact_bank,
    archiving.archive_ledger,
    archiving.restore_history,
    loading.generate_bank,
    loading.generate_cards,
    loading.generate_payments,
    loading.generate_requests,
    live.follow_feed,
)

# The argparse settings for each job parameter.
_OPTIONS = {
    "source": dict(help="an export, or an earlier job's output"),
    "output": dict(
        help="where the snapshot goes; use it again to resume a stopped run"
    ),
    "feeds": dict(
        help="a folder of new requests, taken in place of those in the source"
    ),
    "closing": dict(help="the snapshot that the day made of the source"),
    "as_of": dict(
        type=datetime.fromisoformat, help="the clock, such as 2024-02-01T12:00"
    ),
    "verify_codes": dict(
        action="store_true", help="refuse large transfers with a wrong code"
    ),
    "rules": dict(nargs="+", help="any of large, velocity and anomaly"),
    "report_types": dict(nargs="+", help="any of daily, weekly and monthly"),
    "user_count": dict(type=int, help="how many customers to make up"),
    "per_card": dict(type=int, help="how many rows to make up for each card"),
    "seed": dict(type=int, help="the same seed gives the same rows"),
    "stream": dict(choices=sorted(live.STREAMS), help="the stream to run"),
    "inbox": dict(
        help="the folder in which <table>/ receives the feed's Parquet files"
    ),
    "every": dict(
        help="keep running, such as '1 minute'; otherwise stop when caught up"
    ),
    "files_per_batch": dict(type=int, help="the most files that one micro-batch takes"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(prog="tallyhouse")
    parser.add_argument("--web-ui", action="store_true", help="serve Spark's web page")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        for name, parameter in inspect.signature(job).parameters.items():
            if name == "policy":
                policy_group = subparser.add_argument_group("policy")
                for field in fields(Policy):
                    flag = f"--{_to_kebab_case(field.name)}"
                    help_text = f"default: {field.default}"
                    policy_group.add_argument(
                        flag, type=field.type, default=field.default, help=help_text
                    )
            elif name != "spark":
                required = parameter.default is parameter.empty
                kwargs = (
                    dict(required=True) if required else dict(default=parameter.default)
                )
                subparser.add_argument(
                    f"--{_to_kebab_case(name)}", **kwargs, **_OPTIONS[name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in a Spark session configured by ``spark-submit`` or the environment."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    if policy_args := {
        field.name: args.pop(field.name)
        for field in fields(Policy)
        if field.name in args
    }:
        args["policy"] = Policy(**policy_args)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tallyhouse {job.__name__}")
    spark = builder.config("spark.ui.enabled", args.pop("web_ui")).getOrCreate()
    job(spark, **args)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
