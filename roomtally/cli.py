"""The command line: publish the monthly reports, load exports as they land, or run any query."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from roomtally.jobs.reporting import monthly
from roomtally.registry import Query, all_queries, describe_query
from roomtally.sources.landing import stream_folder
from roomtally.streaming.export_ingest import ExportIngest

_ARG_PARSERS = {int: int, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster configuration comes from ``spark-submit``."""
    execute(parse_args(argv))


def execute(given: argparse.Namespace) -> None:
    """Run the command selected by the parsed arguments."""
    if given.command == "list":
        for name, query in given.queries.items():
            print(
                f"{name}({', '.join(_get_query_parameters(query))}): {describe_query(query)}"
            )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roomtally").setLevel(logging.INFO)
    with SparkSession.builder.appName(
        f"roomtally {given.command}"
    ).getOrCreate() as spark:
        given.action(spark, given)


def parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse and validate the arguments before a Spark session is started."""
    parser = argparse.ArgumentParser(prog="roomtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    _add_report_arguments(
        subparsers.add_parser("report", help="publish the reports of CSV exports")
    )
    _add_ingest_arguments(
        subparsers.add_parser("ingest", help="load new CSV exports, each file once")
    )
    return parse_args_with_queries(parser, subparsers, all_queries(), argv)


def parse_args_with_queries(
    parser: argparse.ArgumentParser,
    subparsers,
    queries: dict[str, Query],
    argv: Sequence[str] | None,
) -> argparse.Namespace:
    """Add the ``query`` and ``list`` subcommands for ``queries``, then parse ``argv``."""
    parser.set_defaults(queries=queries)
    _add_query_arguments(
        subparsers.add_parser("query", help="run a query on stored tables"), queries
    )
    subparsers.add_parser(
        "list", help="name all queries, their parameters and their purpose"
    )
    args = parser.parse_args(argv)
    if args.command == "query":
        try:
            args.settings = _parse_query_settings(queries[args.name], args.settings)
        except ValueError as error:
            parser.error(str(error))
    return args


def _add_report_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_report)
    parser.add_argument(
        "--clientid", required=True, help="name of the client's output folder"
    )
    parser.add_argument(
        "--base-path", required=True, nargs="+", help="CSV files or their folders"
    )
    parser.add_argument(
        "--export-path", help="where to write; without it, ten rows are shown"
    )
    parser.add_argument(
        "--last-month",
        type=int,
        choices=monthly.MONTHS,
        metavar="1-12",
        help=f"the report month; by default that of {monthly.DEFAULT_LAG_DAYS} days ago",
    )
    parser.add_argument(
        "--resume", action="store_true", help="finish a run that was stopped"
    )


def _report(spark: SparkSession, given: argparse.Namespace) -> None:
    monthly.run_from_exports(
        spark,
        given.clientid,
        given.base_path,
        given.export_path,
        given.last_month,
        given.resume,
    )


def _add_ingest_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_ingest)
    parser.add_argument(
        "landing", help="folder in which each client has a folder of CSV files"
    )
    parser.add_argument(
        "folder", help="where the loaded rooms and the checkpoint are kept"
    )
    parser.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    parser.add_argument(
        "--client-depth", type=int, default=1, help="folders in a client's name"
    )


def _ingest(spark: SparkSession, given: argparse.Namespace) -> None:
    job = ExportIngest(spark, given.folder, given.landing, given.client_depth)
    job.start(stream_folder(spark, given.landing), given.every).awaitTermination()


def _add_query_arguments(
    parser: argparse.ArgumentParser, queries: dict[str, Query]
) -> None:
    parser.set_defaults(action=_query)
    parser.add_argument(
        "name", choices=queries, metavar="name", help="see the command: list"
    )
    parser.add_argument(
        "data_dir", help="folder with chat_rooms.parquet and the other tables"
    )
    parser.add_argument(
        "settings", nargs="*", metavar="parameter=value", help="such as month=5"
    )
    parser.add_argument(
        "--save", help="new folder for the result; without it, rows are shown"
    )


def _query(spark: SparkSession, given: argparse.Namespace) -> None:
    result_df = given.queries[given.name](spark, given.data_dir, **given.settings)
    if given.save:
        result_df.write.parquet(given.save)
    else:
        result_df.show(truncate=False)


def _get_query_parameters(query: Query) -> dict[str, inspect.Parameter]:
    """Return a query's parameters, excluding the session and the data folder."""
    return dict(list(inspect.signature(query).parameters.items())[2:])


def _parse_query_settings(query: Query, settings: Sequence[str]) -> dict[str, object]:
    parameters = _get_query_parameters(query)
    query_kwargs = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in parameters:
            raise ValueError(f"{query.__name__} has no parameter {name!r}")
        query_kwargs[name] = _ARG_PARSERS.get(parameters[name].annotation, str)(
            raw_value
        )
    return query_kwargs
