"""Command-line interface: ``python -m tallyhouse <job> --<argument> <value> ...``.

Each job is a function that takes a SparkSession and simple arguments. Its CLI options are generated
from its signature and its help text from its docstring.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import plans
from tallyhouse.plans.catalogue.people import load_people_directory
from tallyhouse.plans.catalogue.published import publish_catalogue
from tallyhouse.plans.catalogue.store import (
    check_catalogue,
    delete_old_shows,
    load_catalogue,
)
from tallyhouse.plans.catalogue.streams import stream_titles
from tallyhouse.plans.finance.corrections import apply_change, compact_table
from tallyhouse.plans.finance.loads import load_finance_warehouse
from tallyhouse.plans.finance.restatements import (
    audit_corrections,
    restate_daily_totals,
)
from tallyhouse.plans.finance.streams import stream_daily_totals
from tallyhouse.plans.finance.sync import sync_table
from tallyhouse.plans.measurements.convert import load_measurements
from tallyhouse.plans.retail.lines import load_shop_files
from tallyhouse.plans.staff.routines import publish_payroll_report
from tallyhouse.plans.staff.upkeep import propagate_new_staff, purge_retired_staff
from tallyhouse.plans.toll.daily import consolidate_deliveries
from tallyhouse.plans.toll.jobs import deliver_tolls, stream_tolls
from tallyhouse.plans.warehouse.gold import (
    load_star_schema,
    publish_dashboard_views,
    refresh_report_tables,
)
from tallyhouse.plans.warehouse.product_dimension import load_product_dimension
from tallyhouse.plans.warehouse.report_views import publish_report_views
from tallyhouse.plans.warehouse.silver import cleanse_sales_lines
from tallyhouse.session import build_session
from tallyhouse.sources.reloads import list_old_loads


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each ``plans`` subpackage's ``queries`` module, keyed by name."""
    queries = {}
    for subpackage in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{subpackage.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def list_queries() -> str:
    """List the named queries."""
    lines = []
    for name, function in sorted(discover_queries().items()):
        lines.append(f"{name:32}{_get_docstring_summary(function)}")
        lines += (
            f"{'':34}--param {p.name}={p.default}"
            for p in _get_query_parameters(function).values()
        )
    return "\n".join(lines)


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    param: Sequence[str] = (),
) -> DataFrame:
    """Run a named query on a directory of Parquet tables.

    Args:
        name: the query name, as printed by ``list-queries``.
        output: a new directory to write the result to as Parquet.
        param: a query parameter as name=value, e.g. "k=20" or "as_of=2025-06-30".
    """
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"there is no query named {name!r}; see list-queries")
    result_df = queries[name](
        spark, data_dir, **_parse_query_arguments(queries[name], param)
    )
    if output is None:
        return result_df
    result_df.write.parquet(output)
    return spark.read.parquet(output)


def _get_query_parameters(function: Callable) -> dict[str, inspect.Parameter]:
    """Return a query's parameters, excluding the session and data directory."""
    return dict(list(inspect.signature(function).parameters.items())[2:])


def _parse_query_arguments(
    function: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    parameters = _get_query_parameters(function)
    kwargs = {}
    for assignment in assignments:
        name, separator, raw_value = assignment.partition("=")
        if name not in parameters or not separator:
            expected = (
                ", ".join(f"{param_name}=..." for param_name in parameters)
                or "no parameters"
            )
            raise ValueError(
                f"{function.__name__} takes {expected}, not {assignment!r}"
            )
        param_type = parameters[name].annotation
        kwargs[name] = (
            date.fromisoformat(raw_value)
            if param_type is date
            else param_type(raw_value)
        )
    return kwargs


JOBS = (
    list_queries,
    query,
    load_star_schema,
    list_old_loads,
    publish_dashboard_views,
    publish_report_views,
    refresh_report_tables,
    cleanse_sales_lines,
    load_product_dimension,
    load_finance_warehouse,
    sync_table,
    apply_change,
    compact_table,
    restate_daily_totals,
    audit_corrections,
    stream_daily_totals,
    load_shop_files,
    load_catalogue,
    delete_old_shows,
    check_catalogue,
    publish_catalogue,
    load_people_directory,
    stream_titles,
    consolidate_deliveries,
    stream_tolls,
    deliver_tolls,
    load_measurements,
    purge_retired_staff,
    propagate_new_staff,
    publish_payroll_report,
)


def build_parser(program: str, jobs: Sequence[Callable]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name != "spark":
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    if parameter.annotation == Sequence[str]:
        parser.add_argument(flag, action="append", default=[], help="may be repeated")
        return
    param_type = parameter.annotation if parameter.annotation in (int, float) else str
    if parameter.default is parameter.empty:
        parser.add_argument(flag, type=param_type, required=True)
    else:
        default = parameter.default
        parser.add_argument(
            flag, type=param_type, default=default, help="default: %(default)s"
        )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def main(
    argv: Sequence[str] | None = None,
    program: str = "tallyhouse",
    jobs: Sequence[Callable] = JOBS,
) -> None:
    """Run one job to completion and print its report or the first rows of its result."""
    options = vars(build_parser(program, jobs).parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if "spark" in inspect.signature(job).parameters:
        options["spark"] = build_session()
    result = job(**options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show()
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)
