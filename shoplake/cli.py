"""The command line: ``python -m shoplake <command>``. The work is done in ``commands``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from shoplake import commands
from shoplake.plans.live import STREAMED_TABLES
from shoplake.quality.gate import QualityGateError
from shoplake.quality.rules import Limits
from shoplake.queries import QUERIES
from shoplake.session import get_session
from shoplake.sources.lake import LAYER_BY_TABLE, LAYERS, Lake
from shoplake.sources.schemas import FEEDS

log = logging.getLogger("shoplake")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 1 if it failed, for a scheduler to act on."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    lake = Lake(spark or get_session(f"shoplake {args.command}"), args.lake)
    try:
        result = args.handler(lake, args)
        if result is not None:
            _output_result(result, args)
    except (QualityGateError, OSError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.sort:
        result = result.orderBy(args.sort, ascending=not args.descending)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoplake", description="A retail data lake on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def command(handler: Callable, rows: int = 50, **layout) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        purpose = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=purpose, description=purpose, **layout
        )
        subparser.set_defaults(handler=handler)
        _add_common_options(subparser, rows)
        return subparser

    run = command(commands.run)
    run.add_argument("--input", help="folder of the raw feeds; needed for bronze")
    run.add_argument("--table", choices=LAYER_BY_TABLE, metavar="TABLE")
    scope = run.add_mutually_exclusive_group()
    scope.add_argument("--layer", choices=LAYERS, action="append")
    scope.add_argument("--resume", action="store_true")
    for limit, default in Limits()._asdict().items():
        option = f"--{limit.replace('_', '-')}"
        run.add_argument(
            option, type=float, default=default, help="limit of the quality gate"
        )

    listing = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in QUERIES.items()
    )
    query = command(
        commands.query, epilog=listing, formatter_class=argparse.RawTextHelpFormatter
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="such as limit=100",
    )

    for serving in (run, query, command(commands.publish)):
        serving.add_argument("--jdbc-url", help="serving database for the gold tables")

    command(commands.sql).add_argument("statement")
    command(commands.tables)
    command(commands.preview, rows=10).add_argument(
        "table", choices=LAYER_BY_TABLE, metavar="TABLE"
    )
    profile = command(commands.profile)
    profile.add_argument("table", choices=LAYER_BY_TABLE, metavar="TABLE")
    profile.add_argument("--column", action="append", default=[])
    profile.add_argument("--bins", type=int, default=40)
    command(commands.customer_history, rows=10)
    command(commands.storage)
    command(commands.superseded)
    command(commands.history, rows=20)
    command(commands.backfill).add_argument(
        "--date", type=date.fromisoformat, action="append"
    )

    lines = command(commands.ingest_lines)
    lines.add_argument("feed", choices=FEEDS)
    lines.add_argument("--input", required=True, help="CSV file, or folder of them")

    for handler in (commands.merge_customers, commands.refresh_revenue):
        command(handler, rows=10).add_argument(
            "--input", required=True, help="folder of feeds"
        )

    deliver = command(commands.deliver)
    deliver.add_argument("name", help="applying the same name again doubles nothing")
    deliver.add_argument(
        "--input", required=True, help="folder of the delivery's feeds"
    )

    stream = command(commands.stream, rows=10)
    stream.add_argument("target", choices=STREAMED_TABLES)
    stream.add_argument(
        "--input", required=True, help="folder in which the feed's files arrive"
    )
    stream.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    stream.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )
    return parser


def _add_common_options(parser: argparse.ArgumentParser, rows: int) -> None:
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        metavar="DATE",
        help="the day from which ages and look-backs count; by default today in UTC",
    )
    parser.add_argument("--rows", type=int, default=rows, help="rows to show")
    parser.add_argument(
        "--sort", action="append", metavar="COLUMN", help="sort the result"
    )
    parser.add_argument(
        "--descending", action="store_true", help="sort from high to low"
    )
    parser.add_argument(
        "--output", help="write the result to this new Parquet folder instead"
    )
