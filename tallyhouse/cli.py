"""The command line: run a day, look after the stored warehouse and query it, or run one job over raw tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from importlib import import_module
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import FEEDS
from tallyhouse.plans.backfill import replay_load_days
from tallyhouse.plans.daily import Site, build_and_test
from tallyhouse.plans.maintenance import (
    RETENTION_PERIOD,
    TARGET_FILE_BYTES,
    run_maintenance,
)
from tallyhouse.plans.repair import repoint
from tallyhouse.plans.warehouse import FACTS
from tallyhouse.quality.expectations import evaluate_expectations, read_expectations
from tallyhouse.quality.monitoring import freshness
from tallyhouse.reports.extracts import MASK, BrandExtracts, brand_lines
from tallyhouse.session import get_session
from tallyhouse.sources.drift import detect_header_drift
from tallyhouse.sources.landing import read_delivery
from tallyhouse.streaming.history import CustomerHistory, ProductHistory
from tallyhouse.streaming.inventory import InventoryTotals
from tallyhouse.streaming.orders import CurrentOrders, LineVersions
from tallyhouse.streaming.sales import DailySales

log = logging.getLogger("tallyhouse")

_PACKAGES = (
    "sources",
    "models",
    "reports",
    "plans",
    "quality",
    "streaming",
    "analytics",
)

STREAMS = {
    "orders": CurrentOrders,
    "line-versions": LineVersions,
    "daily-sales": DailySales,
    "customer-history": CustomerHistory,
    "product-history": ProductHistory,
    "inventory-totals": InventoryTotals,
}


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The jobs that take a session and a data folder, by name."""
    modules = (import_module(f"tallyhouse.{package}.queries") for package in _PACKAGES)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(arguments: Sequence[str] | None = None) -> int:
    """Returns 1 if a test of severity 'error' or an expectation fails, 2 if a table or file is missing, else 0."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except FileNotFoundError as error:
        log.error("%s", error)
        return 2


def _daily(options: argparse.Namespace) -> int:
    """Land, load, build and test one delivery."""
    uploads = read_delivery(_get_spark_session(options), options.delivery)
    return int(_open_site(options).run_daily(uploads, options.label).failed)


def _build(options: argparse.Namespace) -> int:
    """Build and test the warehouse from the raw tables as they are."""
    site = _open_site(options)
    if options.adopt:
        site.raw.adopt(options.adopt)
    return int(build_and_test(site.warehouse, site.raw.tables(), options.label).failed)


def _backfill(options: argparse.Namespace) -> None:
    """Build a new warehouse load day by load day, as if it had run every day. Run it again to resume."""
    site = _open_site(options)
    if options.adopt:
        site.raw.adopt(options.adopt)
    replay_load_days(site.warehouse, site.raw.tables(), FEEDS)


def _sql(options: argparse.Namespace) -> None:
    """Query the models, reports and quality tables."""
    _write_or_show(_open_site(options).reader().sql(options.statement), options)


def _expect(options: argparse.Namespace) -> int:
    """Compare the results of your own SQL statements with the values you expect."""
    spark = _get_spark_session(options)
    results = evaluate_expectations(
        spark,
        _open_site(options).reader().sql,
        read_expectations(spark, options.checks),
    )
    _write_or_show(results.orderBy("status", "check_name"), options)
    return int(not results.filter("status = 'FAIL'").isEmpty())


def _quality(options: argparse.Namespace) -> None:
    """Store the rejects and the quality summary of the latest build, and show the trend."""
    _write_or_show(
        _open_site(options)
        .record_quality()
        .orderBy("build_number", "check_name", ascending=[False, True]),
        options,
    )


def _freshness(options: argparse.Namespace) -> None:
    """Show how long ago each raw table was loaded."""
    _write_or_show(
        freshness(_open_site(options).raw.tables(), datetime.now(UTC)), options
    )


def _repoint(options: argparse.Namespace) -> None:
    """Tie a stored fact to the versions of today's history."""
    _write_or_show(repoint(_open_site(options).warehouse, options.fact), options)


def _drift(options: argparse.Namespace) -> None:
    """List the columns by which the files of a delivery differ from the raw tables."""
    _write_or_show(
        detect_header_drift(
            read_delivery(_get_spark_session(options), options.delivery)
        ),
        options,
    )


def _stream(options: argparse.Namespace) -> None:
    """Keep a result current from the loads into the raw tables, without waiting for a build."""
    zone = _open_site(options).raw
    job = STREAMS[options.name](zone.spark, f"{options.site}/streams/{options.name}")
    job.follow_loads(zone, options.every).awaitTermination()
    _write_or_show(job.read(), options)


def _compact(options: argparse.Namespace) -> None:
    """Combine the warehouse's small files, and print the expired files that can be deleted."""
    for path in run_maintenance(
        _open_site(options).warehouse,
        options.target_mb << 20,
        timedelta(days=options.keep_days),
    ):
        print(path)


def _partition(options: argparse.Namespace) -> None:
    """Start the site's raw tables from existing ones, written anew with one folder per load date."""
    _open_site(options).raw.adopt(options.data, move=True)


def _extracts(options: argparse.Namespace) -> None:
    """Publish each brand's masked order lines, and print the superseded files that can be deleted."""
    lines = brand_lines(_open_site(options).models(), options.mask)
    for path in BrandExtracts(_get_spark_session(options), options.folder).publish(
        lines
    ):
        print(path)


def _job(options: argparse.Namespace) -> int:
    """Run one job over a folder of raw tables, which is only read."""
    job = discover_jobs()[options.name]
    failed = Event()
    alarm = (
        {"on_failure": failed.set}
        if "on_failure" in inspect.signature(job).parameters
        else {}
    )
    _write_or_show(job(_get_spark_session(options), options.data, **alarm), options)
    return int(failed.is_set())


def _list(options: argparse.Namespace) -> None:
    """Describe the jobs."""
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    """A session that is running already keeps its settings."""
    return SparkSession.getActiveSession() or get_session(options.master)


def _open_site(options: argparse.Namespace) -> Site:
    return Site(_get_spark_session(options), options.site)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    def argument(name: str, **details: object) -> argparse.ArgumentParser:
        holder = argparse.ArgumentParser(add_help=False)
        holder.add_argument(name, **details)
        return holder

    site = argument(
        "site",
        help="the folder that holds the landed files, the raw tables and the warehouse",
    )
    delivery = argument("delivery", help="a folder of <entity>_<anything>.csv files")
    data = argument(
        "data", help="a folder with raw_<entity>.parquet and delivery_lines.parquet"
    )
    label = argument(
        "--label", help="names the build; give the same label again to resume it"
    )
    adopt = argument(
        "--adopt",
        metavar="DATA",
        help="start missing raw tables from raw_<entity>.parquet in here",
    )
    result = argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    result.add_argument(
        "--show", type=int, default=50, help="otherwise, how many rows to print"
    )
    stream = argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '5 minutes'",
    )
    sizes = argument(
        "--target-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="the size that files should have",
    )
    sizes.add_argument(
        "--keep-days",
        type=float,
        default=RETENTION_PERIOD.days,
        help="how long superseded files are needed",
    )
    extracts = argument("folder", help="holds one table per brand")
    extracts.add_argument(
        "--mask", default=MASK, help="what stands in for names and emails"
    )

    arguments_of = {
        _daily: [site, delivery, label],
        _build: [site, adopt, label],
        _backfill: [site, adopt],
        _sql: [site, argument("statement"), result],
        _expect: [
            site,
            argument(
                "checks",
                help="a CSV file of requirement, check_name, expected, statement",
            ),
            result,
        ],
        _quality: [site, result],
        _freshness: [site, result],
        _repoint: [site, argument("fact", choices=FACTS), result],
        _drift: [delivery, result],
        _stream: [site, stream, result],
        _compact: [site, sizes],
        _partition: [site, data],
        _extracts: [site, extracts],
        _job: [argument("name", choices=discover_jobs(), metavar="name"), data, result],
        _list: [],
    }
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master", help="such as 'local[*]'; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for command, parents in arguments_of.items():
        name, purpose = command.__name__.removeprefix("_"), command.__doc__
        commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        ).set_defaults(command=command)
    return parser
