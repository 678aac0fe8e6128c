"""CLI commands: `build`, `check`, `ingest`, `compact`, `folders`, and one per job and report.

The exit code is 0 on success, 1 if the job or its data quality checks failed, and 2 if the
arguments or sources are invalid.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hourmart.functions.dates import month_range
from hourmart.operators.snapshot import DEFAULT_SNAPSHOT_MONTH
from hourmart.plans import ingest
from hourmart.plans.build import SEVERITIES, build, read_build_sources
from hourmart.quality.own_checks import read_custom_checks
from hourmart.quality.queries import quality_report
from hourmart.registry import QUERIES, Query
from hourmart.session import build_session
from hourmart.sources.entry_files import read_entry_files
from hourmart.storage.tables import FILE_BYTES, Warehouse

EXIT_CHECKS_FAILED = 1
EXIT_INVALID_INPUT = 2

OPTION_HELP = {
    "source": "folder with <table>.parquet for each source table, or catalog:<database>",
    "target": "folder of the published tables",
    "star": "read the star published in this folder instead of deriving it from the source",
    "star_only": "leave out the operational sources and the snapshot",
    "snapshot_month": "month as YYYYMM",
    "months": "months and ranges of months, such as 202301-202312,202406",
    "as_of": "run time to look back from, such as 2025-01-15T12:00",
    "by": "columns to group by, separated by commas",
    "checks_file": "JSON file of your own checks",
    "database": "also publish each table under its name in this catalog database",
    "file_bytes": "size that files should have",
    "interval": "keep running and look for new files this often, such as '1 minute'",
}


def parse_months(text: str) -> list[int]:
    ranges = (part.split("-", 1) for part in text.split(","))
    return [
        month
        for bounds in ranges
        for month in month_range(int(bounds[0]), int(bounds[-1]))
    ]


OPTION_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    Sequence[int]: parse_months,
    Sequence[str]: lambda text: text.split(","),
}


def main(argv: Sequence[str] | None = None) -> int:
    return _run_command(_build_parser().parse_args(argv))


def run_jobs(
    program: str, jobs: Iterable[Query], argv: Sequence[str] | None = None
) -> int:
    """Run a CLI that exposes only the given `jobs` as subcommands."""
    parser = argparse.ArgumentParser(prog=program)
    _add_job_commands(parser.add_subparsers(required=True, metavar="command"), jobs)
    return _run_command(parser.parse_args(argv))


def _run_command(arguments: argparse.Namespace) -> int:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hourmart").setLevel(logging.INFO)
    try:
        return arguments.command(build_session(), arguments)
    except (ValueError, FileNotFoundError, AnalysisException) as exc:
        print("hourmart:", str(exc).partition("\n")[0], file=sys.stderr)
        return EXIT_INVALID_INPUT


def _build(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Build and publish all models, validating each before its downstream models."""
    sources = read_build_sources(spark, arguments.source, arguments.star_only)
    warehouse = Warehouse(spark, arguments.target)
    results = build(
        sources,
        warehouse,
        arguments.snapshot_month,
        arguments.severity,
        arguments.run_id,
        checks=(
            read_custom_checks(arguments.checks_file) if arguments.checks_file else ()
        ),
        database=arguments.database,
    )
    for result in results:
        print(f"{result.status:8}{result.model.kind:6}{result.model.name}")
        for check, failures in result.own_failures.items():
            print(f"  {check.name} {check.status(failures)}: {failures}")
    return (
        EXIT_CHECKS_FAILED
        if any(result.blocks(arguments.severity) for result in results)
        else 0
    )


def _check(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run all declared data quality checks on the published models."""
    report_df = quality_report(
        spark, arguments.source, arguments.target, arguments.star_only
    )
    results = report_df.collect()
    failed_checks = sorted(check for check in results if not check.passed)
    for check in failed_checks:
        print(
            f"{check.model}.{check.column_name} fails {check.check_name}: {check.failures}"
        )
    print(f"{len(results) - len(failed_checks)} of {len(results)} checks passed")
    return EXIT_CHECKS_FAILED if failed_checks else 0


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Incrementally load new CSV extracts from a directory."""
    warehouse = Warehouse(spark, arguments.target)
    ingest.load_lines(warehouse, read_entry_files(spark, arguments.folder))
    ingest.loaded_lines(warehouse).groupBy("verdict").count().orderBy("verdict").show()
    return 0


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Compact a published table's monthly partitions that have too many small files."""
    Warehouse(spark, arguments.target).table(arguments.table).compact(
        arguments.file_bytes
    )
    return 0


def _folders(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """List a published table's active or unused data directories."""
    table = Warehouse(spark, arguments.target).table(arguments.table)
    print(*(table.unused_folders() if arguments.unused else table.folders()), sep="\n")
    return 0


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    kwargs = {
        option.name: getattr(arguments, option.name)
        for option in _get_query_options(arguments.query)
    }
    result_df: DataFrame = arguments.query(spark, **kwargs)
    if arguments.output:
        result_df.write.save(arguments.output, arguments.format, header=True)
    else:
        result_df.show(arguments.show, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hourmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    add_command = partial(_add_command, commands)

    build_parser = add_command("build", _build, command=_build)
    for subparser in build_parser, add_command("check", _check, command=_check):
        _add_option(subparser, "source", str)
        _add_option(subparser, "target", str)
        _add_option(subparser, "star_only", bool)
    _add_option(build_parser, "snapshot_month", int, DEFAULT_SNAPSHOT_MONTH)
    build_parser.add_argument("--severity", choices=SEVERITIES, default="error")
    build_parser.add_argument(
        "--run-id", help="give it again to resume a build that was stopped"
    )
    _add_option(build_parser, "checks_file", str, None)
    _add_option(build_parser, "database", str, None)

    ingest_parser = add_command("ingest", _ingest, command=_ingest)
    _add_option(ingest_parser, "folder", str)
    _add_option(ingest_parser, "target", str)

    folders_parser = add_command("folders", _folders, command=_folders)
    compact_parser = add_command("compact", _compact, command=_compact)
    for subparser in folders_parser, compact_parser:
        _add_option(subparser, "target", str)
        _add_option(subparser, "table", str)
    _add_option(folders_parser, "unused", bool)
    _add_option(compact_parser, "file_bytes", int, FILE_BYTES)

    _add_job_commands(commands, QUERIES.values())
    return parser


def _add_command(
    commands, name: str, described_by, **defaults
) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(described_by)
    subparser = commands.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    subparser.set_defaults(**defaults)
    return subparser


def _add_job_commands(commands, jobs: Iterable[Query]) -> None:
    for query in jobs:
        subparser = _add_command(
            commands, query.__name__, query, command=_run_query, query=query
        )
        for option in _get_query_options(query):
            _add_option(subparser, option.name, option.annotation, option.default)
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new folder instead"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "orc", "csv", "json"), default="parquet"
        )


def _get_query_options(query: Query) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the leading Spark session."""
    return list(inspect.signature(query).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    option_type: type,
    default=inspect.Parameter.empty,
) -> None:
    flag = f"--{name.replace('_', '-')}"
    help_text = OPTION_HELP.get(name)
    if option_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif default is inspect.Parameter.empty:
        parser.add_argument(
            flag, type=OPTION_PARSERS[option_type], required=True, help=help_text
        )
    else:
        parser.add_argument(
            flag,
            type=OPTION_PARSERS[option_type],
            default=default,
            help=help_text or f"default: {default}",
        )
