"""Load a shop's data, build and test its warehouse, and report on it."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.learning import queries as learning
from tillwise.models import queries as models
from tillwise.plans import queries as plans
from tillwise.plans.export_load import LoadRejected, load_exports
from tillwise.plans.outcomes import ChecksFailed
from tillwise.plans.publishing import publish
from tillwise.plans.refresh import Refresh, open_sources
from tillwise.quality import queries as quality
from tillwise.reports import queries as reports
from tillwise.session import build_session
from tillwise.shop import Warehouse
from tillwise.sources.database import Database
from tillwise.sources.parquet import MissingTable
from tillwise.streaming import queries as streaming

log = logging.getLogger(__name__)

QUERY_GROUPS = {
    "Warehouse jobs": plans,
    "Relations": models,
    "Checks": quality,
    "Reports": reports,
    "Learned models": learning,
    "Live tables": streaming,
}


def get_queries_by_name(
    groups: Sequence[str] = tuple(QUERY_GROUPS),
) -> dict[str, Callable[..., DataFrame]]:
    """Return the (spark, folder) query functions available to the `run` command, keyed by name."""
    return {
        name: member
        for module in map(QUERY_GROUPS.get, groups)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    return load_exports(spark, options.csv_folder, options.target, options.strict)


def _start_refresh(spark: SparkSession, options: Namespace) -> Refresh:
    source = options.source or Database.from_environment()
    sources = open_sources(spark, source, options.funnel_steps, options.default_funnel)
    warehouse = Warehouse(spark, options.warehouse, options.partition_by_month)
    return Refresh(sources, warehouse, options.resume, options.catalog_database)


def _snapshot(spark: SparkSession, options: Namespace) -> DataFrame:
    return _start_refresh(spark, options).snapshot()


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    refresh = _start_refresh(spark, options)
    return (
        refresh.run_gated(options.strict)
        if options.gated
        else refresh.run(options.strict)
    )


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    query_kwargs = {"target": options.target} if options.target else {}
    return get_queries_by_name()[options.query](spark, options.folder, **query_kwargs)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    publish(Warehouse(spark, options.warehouse))
    return spark.sql(options.statement)


def _add_env_argument(
    parser: ArgumentParser,
    flag: str,
    env_var: str,
    help_text: str,
    required: bool = False,
) -> None:
    default = os.environ.get(env_var)
    parser.add_argument(
        flag,
        default=default,
        required=required and not default,
        help=f"{help_text} (${env_var})",
    )


def _build_parser() -> ArgumentParser:
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print otherwise"
    )

    warehouse_parser = ArgumentParser(add_help=False, parents=[output_parser])
    _add_env_argument(
        warehouse_parser,
        "--warehouse",
        "TILLWISE_WAREHOUSE",
        "the warehouse's folder",
        required=True,
    )

    source_parser = ArgumentParser(add_help=False, parents=[warehouse_parser])
    _add_env_argument(
        source_parser,
        "--source",
        "TILLWISE_SOURCE",
        "a folder of Parquet tables; else $TILLWISE_DB_URL is read",
    )
    source_parser.add_argument(
        "--resume",
        action="store_true",
        help="finish the last refresh instead of starting anew",
    )

    parser = ArgumentParser(prog="tillwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    load = subparsers.add_parser(
        "load", parents=[output_parser], help="load a CSV export into typed tables"
    )
    load.add_argument("csv_folder")
    load.add_argument("target")
    load.add_argument(
        "--strict",
        action="store_true",
        help="store no table if a record, file or table is amiss",
    )
    load.set_defaults(job=_load)

    snapshot = subparsers.add_parser(
        "snapshot",
        parents=[source_parser],
        help="copy the source tables into the warehouse",
    )
    snapshot.set_defaults(
        job=_snapshot,
        funnel_steps=None,
        default_funnel=False,
        partition_by_month=False,
        catalog_database=None,
    )

    refresh = subparsers.add_parser(
        "refresh",
        parents=[source_parser],
        help="snapshot, build and test the warehouse",
    )
    _add_env_argument(
        refresh,
        "--funnel-steps",
        "TILLWISE_FUNNEL_STEPS",
        "the funnel lookup as a CSV file",
    )
    refresh.add_argument(
        "--default-funnel",
        action="store_true",
        help="use the lookup of a conventional shop",
    )
    refresh.add_argument("--strict", action="store_true", help="fail if a check fails")
    refresh.add_argument(
        "--gated", action="store_true", help="skip marts whose inputs fail their tests"
    )
    refresh.add_argument(
        "--partition-by-month", action="store_true", help="partition the facts by month"
    )
    refresh.add_argument(
        "--catalog-database",
        help="also enter all tables and views in this database of the catalog",
    )
    refresh.set_defaults(job=_refresh)

    run = subparsers.add_parser(
        "run", parents=[output_parser], help="run a report, check, model or job by name"
    )
    run.add_argument("query", metavar="NAME", help="see `tillwise list`")
    _add_env_argument(
        run,
        "--folder",
        "TILLWISE_WAREHOUSE",
        "a warehouse or a folder of source tables",
        required=True,
    )
    run.add_argument(
        "--target", help="where a job keeps what it stores; scratch space by default"
    )
    run.set_defaults(job=_run)

    sql = subparsers.add_parser(
        "sql", parents=[warehouse_parser], help="query the warehouse's views and marts"
    )
    sql.add_argument("statement")
    sql.set_defaults(job=_sql)

    subparsers.add_parser("list", help="list what `run` can run")
    return parser


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command in ("snapshot", "refresh") and not (
        options.source or os.environ.get("TILLWISE_DB_URL")
    ):
        parser.error("give --source, or set TILLWISE_SOURCE or TILLWISE_DB_URL")
    if options.command == "run":
        if options.query not in get_queries_by_name():
            parser.error(f"unknown name {options.query}; see `tillwise list`")
        if (
            options.target
            and "target"
            not in inspect.signature(get_queries_by_name()[options.query]).parameters
        ):
            parser.error(
                f"{options.query} stores nothing; use --output to keep its result"
            )
    return options


def _print_queries() -> None:
    for group in QUERY_GROUPS:
        print(group)
        for name, query in get_queries_by_name([group]).items():
            print(f"  {name:35}{inspect.getdoc(query).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> int:
    options = _parse_args(argv)
    if options.command == "list":
        _print_queries()
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    try:
        result = options.job(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (ChecksFailed, LoadRejected, MissingTable) as error:
        log.error("%s", error)
        return 1
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=60)
    return 0
