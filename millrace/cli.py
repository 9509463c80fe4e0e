"""Command-line interface for the retail sales feed: ``python -m millrace --help``."""

from __future__ import annotations

import inspect
import logging
import signal
import threading
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.quality import QualityError
from millrace.plans.catalog import all_jobs
from millrace.retail import BRONZE_CHECKS, SALES_FEED, daily_grouping
from millrace.session import build_session
from millrace.sources.files import ReadLimits
from millrace.sources.publish import publish_changes, publish_table
from millrace.sources.tables import read_table, write_table
from millrace.streaming.bronze import validate_bronze
from millrace.streaming.medallion import MedallionPipeline, Triggers

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.5


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a data quality check failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    if args.command is None:
        _list_jobs()
        return 0
    try:
        args.command(build_session(args.master, dict(args.conf)), args)
    except QualityError as error:
        log.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, args: Namespace) -> None:
    """keep bronze, silver and gold current until interrupted"""
    pipeline = _build_medallion(spark, args)
    if args.once:
        pipeline.run_once()
        return
    stop_event = threading.Event()
    with pipeline.running(Triggers(*args.triggers)) as queries:
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        while all(query.isActive for query in queries) and not stop_event.wait(
            _POLL_SECONDS
        ):
            pass


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """rebuild all layers from the landing folder"""
    _build_medallion(spark, args).full_refresh()


def _validate(spark: SparkSession, args: Namespace) -> None:
    """check bronze, and fail if any check does"""
    validate_bronze(spark, _build_medallion(spark, args).path("bronze"), BRONZE_CHECKS)


def _show(spark: SparkSession, args: Namespace) -> None:
    """print a layer's first rows and its row count"""
    _print_preview(getattr(_build_medallion(spark, args), args.layer)())


def _publish_table(spark: SparkSession, args: Namespace) -> None:
    """land a Parquet table of sales as create events"""
    sales_df = read_table(spark, args.table)
    publish_table(
        sales_df, args.position, _build_medallion(spark, args).landing_path, SALES_FEED
    )


def _publish_changes(spark: SparkSession, args: Namespace) -> None:
    """land a Parquet table of flat changes as events"""
    changes_df = read_table(spark, args.table)
    publish_changes(
        changes_df,
        _build_medallion(spark, args).landing_path,
        f"{args.base}/set_aside",
        SALES_FEED,
    )


def _job(spark: SparkSession, args: Namespace) -> None:
    """run a ready-made job on a folder of tables"""
    result_df = all_jobs()[args.name](spark, args.data_dir)
    _print_preview(write_table(result_df, args.output) if args.output else result_df)


def _list_jobs() -> None:
    for name, job in all_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _build_medallion(spark: SparkSession, args: Namespace) -> MedallionPipeline:
    return MedallionPipeline(
        spark,
        args.base,
        SALES_FEED.by_arrival() if args.merge == "arrival" else SALES_FEED,
        daily_grouping() if args.by == "day" else ["customer_id"],
        first_seen=args.merge == "first-seen",
        require_sequence=args.merge == "sequence",
        checks=BRONZE_CHECKS if args.gate or args.quarantine else (),
        quarantining=args.quarantine,
        running_gold=args.running_gold,
        landing=args.landing,
        existing=dict(args.existing),
        intake=ReadLimits(args.max_files, args.max_file_age),
    )


def _print_preview(df: DataFrame) -> None:
    df.show()
    print(f"{df.count()} rows")


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("millrace", description="Change data capture on PySpark.")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=_parse_setting, metavar="NAME=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    pipeline_parser = ArgumentParser(add_help=False)
    pipeline_parser.add_argument("base", help="the folder that holds all layers")
    pipeline_parser.add_argument(
        "--landing", help="the landing folder, if not BASE/landing"
    )
    pipeline_parser.add_argument(
        "--merge",
        choices=("auto", "sequence", "arrival", "first-seen"),
        default="auto",
        help="which change of a sale wins; auto goes by seq, and by arrival where there is none",
    )
    pipeline_parser.add_argument(
        "--by", choices=("customer", "day"), default="customer", help="gold's key"
    )
    pipeline_parser.add_argument(
        "--running-gold", action="store_true", help="never take a sale out of gold"
    )
    pipeline_parser.add_argument(
        "--gate", action="store_true", help="halt at a batch that fails its checks"
    )
    pipeline_parser.add_argument(
        "--quarantine", action="store_true", help="set failing rows aside instead"
    )
    pipeline_parser.add_argument(
        "--existing",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="LAYER=PATH",
        help="a Parquet table to take over as bronze, silver or gold",
    )
    pipeline_parser.add_argument(
        "--max-files", type=int, help="take a backlog in batches of so many files"
    )
    pipeline_parser.add_argument(
        "--max-file-age", default=ReadLimits().max_age, help="forget older ones, as 7d"
    )

    def add_command(
        name: str, command: Callable[..., None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run, pipeline_parser)
    run_parser.add_argument(
        "--once", action="store_true", help="process what has landed, then exit"
    )
    run_parser.add_argument(
        "--triggers",
        nargs=3,
        default=Triggers(),
        metavar="INTERVAL",
        help="one for each layer",
    )
    add_command("refresh", _refresh, pipeline_parser)
    add_command("validate", _validate, pipeline_parser)
    add_command("show", _show, pipeline_parser).add_argument(
        "layer", choices=Triggers._fields
    )
    table_parser = add_command("publish-table", _publish_table, pipeline_parser)
    table_parser.add_argument("table")
    table_parser.add_argument(
        "--position", default="as_of_seq", help="the column with the log position"
    )
    add_command("publish-changes", _publish_changes, pipeline_parser).add_argument(
        "table"
    )

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=None
    )
    job_parser = add_command("job", _job)
    job_parser.add_argument("name", choices=all_jobs(), metavar="name")
    job_parser.add_argument("data_dir", help="the folder of <table>.parquet inputs")
    job_parser.add_argument("--output", help="a new folder to write the result to")
    return parser
