"""Build a retail profitability warehouse, report on it, or run any single job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_number

from tillbook import registry
from tillbook.audits.warehouse import run_acceptance_checks
from tillbook.functions.calendar import TRADING_YEAR, Calendar
from tillbook.plans.bronze import bronze_table
from tillbook.plans.refresh import full_refresh, open_warehouse
from tillbook.reports.dashboard import Dashboard
from tillbook.reports.rankings import MEASURES, RANKING_ENTITIES, TOP_N
from tillbook.reports.scopes import Scope
from tillbook.session import build_session
from tillbook.sinks.stored import MissingTableError
from tillbook.sources.exports import Dialect
from tillbook.sources.schemas import SOURCE_SCHEMAS
from tillbook.streaming.sales import live_bronze

EXIT_CHECK_FAILED = 1
EXIT_CANNOT_RUN = 2


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (OSError, MissingTableError, PySparkException, ValueError) as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return EXIT_CANNOT_RUN


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild bronze, silver and the star schema from the six CSV exports."""
    calendar = Calendar(*options.calendar) if options.calendar else TRADING_YEAR
    full_refresh(
        _get_or_create_session(options),
        options.input_dir,
        options.output_dir,
        calendar,
        database=options.database,
        dialect=Dialect(options.multiline, options.date_format),
    )


def _report(options: argparse.Namespace) -> None:
    """Print the headline figures and the four rankings of a built warehouse."""
    dashboard = Dashboard(
        open_warehouse(
            _get_or_create_session(options), options.built_dir, options.database
        )
    )
    scope = Scope(options.stores, *options.dates)
    _show(dashboard.summary(scope), 1)
    _show(
        dashboard.rankings(scope, options.top),
        len(RANKING_ENTITIES) * len(MEASURES) * options.top,
    )


def _check(options: argparse.Namespace) -> int:
    """Run the acceptance checks on a built warehouse; the exit status is 1 if any fails."""
    spark = _get_or_create_session(options)
    sales = bronze_table(spark, options.built_dir, "retail_sales").read()
    checks = sorted(
        run_acceptance_checks(
            open_warehouse(spark, options.built_dir, options.database), sales
        ).collect()
    )
    for check in checks:
        outcome = "ok" if check.passed else f"FAILED ({check.n_failed:,})"
        print(f"{check.check_name:18}{check.table_name:13}{outcome}")
    return 0 if all(check.passed for check in checks) else EXIT_CHECK_FAILED


def _land(options: argparse.Namespace) -> None:
    """Append the CSV files that have landed since the last run to a bronze table, each exactly once."""
    live = live_bronze(
        _get_or_create_session(options),
        options.landing_dir,
        options.output_dir,
        options.source,
        options.chunked,
    )
    if options.every:
        live.follow(options.every).awaitTermination()
    else:
        live.catch_up()


def _run(options: argparse.Namespace) -> None:
    """Run one job over a folder of Parquet tables."""
    job = registry.jobs()[options.job]
    calendar = options.calendar and Calendar(*options.calendar)
    offered = {
        "output_dir": options.output_dir,
        "built_dir": options.built_dir,
        "calendar": calendar,
    }
    given = {name: value for name, value in offered.items() if value}
    if unused := given.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"{options.job} takes no {' and no '.join(sorted(unused))}")
    result = job(_get_or_create_session(options), options.data_dir, **given)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def _jobs(options: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in registry.jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _get_or_create_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(settings=dict(options.conf))


def _show(rows: DataFrame, n_rows: int) -> None:
    amounts = {
        name: format_number(name, 2) for name, kind in rows.dtypes if kind == "double"
    }
    rows.withColumns(amounts).show(n_rows, truncate=40)


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    commands = parser.add_subparsers(required=True)
    day_range = {"nargs": 2, "type": date.fromisoformat, "metavar": ("FIRST", "LAST")}

    calendar = argparse.ArgumentParser(add_help=False)
    calendar.add_argument(
        "--calendar", help="the days that reports cover (2016)", **day_range
    )
    database = argparse.ArgumentParser(add_help=False)
    database.add_argument(
        "--database", help="the catalog database that holds the table names"
    )

    def add(
        command: Callable, *positionals: str, parents: Sequence = ()
    ) -> argparse.ArgumentParser:
        text = command.__doc__
        sub = commands.add_parser(
            command.__name__.lstrip("_"), help=text, description=text, parents=parents
        )
        sub.set_defaults(command=command)
        for name in positionals:
            sub.add_argument(name)
        return sub

    refresh = add(_refresh, "input_dir", "output_dir", parents=[calendar, database])
    refresh.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )
    refresh.add_argument(
        "--date-format", metavar="PATTERN", help="how dates are written (yyyy-MM-dd)"
    )

    report = add(_report, "built_dir", parents=[database])
    report.add_argument(
        "--stores", nargs="+", type=int, default=(), help="store numbers (all)"
    )
    report.add_argument(
        "--dates",
        default=(),
        help="an inclusive range (the whole calendar)",
        **day_range,
    )
    report.add_argument(
        "--top", type=int, default=TOP_N, help="rows per ranking (%(default)s)"
    )

    add(_check, "built_dir", parents=[database])

    land = add(_land, "landing_dir", "output_dir")
    land.add_argument("--source", choices=SOURCE_SCHEMAS, default="retail_sales")
    land.add_argument(
        "--chunked",
        action="store_true",
        help="each file lands as a folder of numbered chunks",
    )
    land.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, e.g. '1 minute'",
    )

    run = add(_run, parents=[calendar])
    run.add_argument("job", choices=registry.jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output-dir",
        help="where a job that stores tables keeps them and resumes from",
    )
    run.add_argument(
        "--built-dir",
        help="the output of a refresh, for a job that reads or audits a warehouse",
    )
    run.add_argument(
        "--save",
        metavar="NEW_DIR",
        help="write the whole result as Parquet instead of showing it",
    )

    add(_jobs)
    return parser
