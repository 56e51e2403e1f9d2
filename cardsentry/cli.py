"""The command line: one sub-command per job, for a shell, ``spark-submit`` or a scheduler."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardsentry import schemas, tables
from cardsentry.errors import CardSentryError
from cardsentry.functions.draws import DEFAULT_SEED
from cardsentry.operators.access import EVERYONE, ROLES
from cardsentry.operators.logistic import Scorecard
from cardsentry.operators.synthetic import N_CUSTOMERS, synth_customers
from cardsentry.plans import governance
from cardsentry.plans.backfill import backfill_month
from cardsentry.plans.deliveries import apply_deliveries
from cardsentry.plans.erasures import ERASED_CUSTOMERS
from cardsentry.plans.layers import compact_tables, load_mart_model
from cardsentry.plans.refresh import FullRefresh, Site
from cardsentry.plans.seeding import seed_source_folder
from cardsentry.plans.serving import MART_REPORTS, published_measures, published_rows
from cardsentry.queries import (
    features,
    loading,
    maintenance,
    metrics,
    models,
    quality,
    reporting,
    streams,
    synthetic,
)
from cardsentry.session import build_session
from cardsentry.sources import raw_zone
from cardsentry.sources.inputs import read_validated, read_validated_per_file
from cardsentry.sources.receipts import RECEIPTS
from cardsentry.sources.small import MAX_REPORT_ROWS, collect_bounded
from cardsentry.sources.warehouse import Table
from cardsentry.streaming import baseline, bursts, decisions, layers, monitor, velocity
from cardsentry.streaming.feed import MAX_BATCH_BYTES, Feed

log = logging.getLogger("cardsentry")

QUERY_MODULES = (
    loading,
    quality,
    features,
    models,
    metrics,
    reporting,
    maintenance,
    streams,
    synthetic,
)

STREAM_JOBS = {
    "landing": lambda feed, site, args: layers.land_deliveries(feed, site.raw),
    "layers": lambda feed, site, args: layers.update_layers(
        feed, site.warehouse, args.scorecard
    ),
    "decisions": lambda feed, site, args: decisions.decide_on_arrival(
        feed,
        site.warehouse,
        site.raw.history(),
        args.scorecard or load_mart_model(site.warehouse),
        args.hold_latest,
    ),
    "velocity": lambda feed, site, args: velocity.track_velocity(feed, site.warehouse),
    "baselines": lambda feed, site, args: baseline.track_baselines(
        feed, site.warehouse
    ),
    "bursts": lambda feed, site, args: bursts.track_bursts(feed, site.warehouse),
    "monitor": lambda feed, site, args: monitor.monitor_hourly(feed, site.warehouse),
}

ALL_TABLES = (
    *tables.LAYERS,
    tables.EXPIRED_FIRST_COPIES,
    RECEIPTS,
    ERASED_CUSTOMERS,
    decisions.ARRIVALS,
    decisions.PENDING_ROWS,
    decisions.DECIDED_IDS,
    decisions.DECISIONS,
    velocity.EVENT_VELOCITY,
    velocity.ACTIVE_DAYS,
    baseline.BASELINE_EVENTS,
    baseline.CUSTOMER_BASELINES,
    bursts.BURST_EVENTS,
    bursts.CUSTOMER_RUNS,
    monitor.HOURLY_MONITOR,
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the query modules, by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a source folder of test data."""
    seed_source_folder(
        synth_customers(spark, args.customers, args.seed), args.source, args.seed
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild every layer from the source files."""
    FullRefresh(Site(spark, args.site), args.source, args.scorecard).run(args.run_id)


def deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land new deliveries and merge them into the stored layers."""
    site = Site(spark, args.site)
    schema = read_validated(spark, args.deliveries, schemas.DELIVERIES).schema
    deliveries = read_validated_per_file(spark.read, args.deliveries, schema)
    site.raw.land_deliveries(deliveries)
    apply_deliveries(site.warehouse, deliveries)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the delivery files that appear in a folder."""
    feed = Feed.of_files(
        spark, args.deliveries, schemas.DELIVERIES, args.every, args.max_batch_bytes
    )
    STREAM_JOBS[args.job](feed, Site(spark, args.site), args).awaitTermination()


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild one month of the mart from the raw zone."""
    site = Site(spark, args.site)
    backfill_month(site.warehouse, site.raw.read(raw_zone.TRANSACTIONS), args.month)


def measures(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the published mart's fraud rate, precision and recall for a role and filter, as JSON lines."""
    found = published_measures(
        spark,
        Site(spark, args.site).warehouse.root.path,
        args.role,
        args.where,
        args.by,
    )
    for line in collect_bounded(found, MAX_REPORT_ROWS, "groups"):
        print(json.dumps(line.asDict(), default=str))


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on the published mart for a role and filter, and show it or write it as Parquet."""
    rows = published_rows(
        spark, Site(spark, args.site).warehouse.root.path, args.role, args.where
    )
    _write_or_show(MART_REPORTS[args.name](rows), args.output)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the mart's CSV export."""
    Site(spark, args.site).export_mart()


def disclose(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the data of the customers who asked for access."""
    site = Site(spark, args.site)
    requests = read_validated(spark, args.requests, schemas.PRIVACY_REQUESTS)
    held = (
        site.warehouse.read(table)
        for table in (tables.MART, tables.QUARANTINE, tables.STAGED_CUSTOMERS)
    )
    governance.export_subject_data(
        *held, governance.get_access_requesters(requests), site.export_dir
    )


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the customers who asked for it from every warehouse table and from the exports."""
    site = Site(spark, args.site)
    requests = read_validated(spark, args.requests, schemas.PRIVACY_REQUESTS)
    personal = [
        table
        for table in _list_complete_tables(site)
        if "customer_id" in table.schema.names
    ]
    governance.erase_customers(site.warehouse, requests, personal).show(truncate=False)
    governance.erase_from_subject_exports(site.warehouse, site.export_dir)
    site.export_mart()
    _warn_of_obsolete_folders(site)


def purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete the rows that have outlived their retention period, from the mart's export too."""
    site = Site(spark, args.site)
    governance.purge_expired(site.warehouse, args.today).show(truncate=False)
    site.export_mart()
    _warn_of_obsolete_folders(site)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the warehouse's versions, and drop the retired and replaced rows from its files."""
    site = Site(spark, args.site)
    compact_tables(site.warehouse, _list_complete_tables(site)).show(
        len(ALL_TABLES), truncate=False
    )
    _warn_of_obsolete_folders(site)


def obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that earlier runs wrote and nothing reads any more. No job may be writing to the site."""
    site = Site(spark, args.site)
    for path in site.obsolete(_list_complete_tables(site)):
        print(path)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on a source folder, and show its first rows or write them all as Parquet."""
    _write_or_show(get_query_registry()[args.name](spark, args.source), args.output)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all sub-commands. Each sets ``run`` to its function."""
    parser = argparse.ArgumentParser(prog="cardsentry", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    locations = {
        "source": "the folder of the input Parquet files",
        "site": "the folder of the raw zone, warehouse, models, reports and exports",
        "deliveries": "Parquet of delivered transactions",
        "requests": "Parquet of privacy requests",
    }

    def command(
        run: Callable, *needed: str, scores: bool = False
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for location in needed:
            added.add_argument(f"--{location}", required=True, help=locations[location])
        if scores:
            added.add_argument(
                "--scorecard",
                type=_read_scorecard,
                help="JSON weights, instead of a fitted model",
            )
        return added

    generating = command(generate, "source")
    generating.add_argument("--customers", type=int, default=N_CUSTOMERS)
    generating.add_argument("--seed", type=int, default=DEFAULT_SEED)
    command(refresh, "source", "site", scores=True).add_argument(
        "--run-id", help="repeat it to resume a failed run"
    )
    command(deliver, "site", "deliveries")
    streaming = command(stream, "site", "deliveries", scores=True)
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument(
        "--every",
        help="keep polling, say every '5 minutes', instead of stopping when caught up",
    )
    streaming.add_argument("--max-batch-bytes", type=int, default=MAX_BATCH_BYTES)
    streaming.add_argument(
        "--hold-latest",
        action="store_true",
        help="decide a delivery only once the next begins",
    )
    command(backfill, "site").add_argument("--month", required=True, help="as yyyy_MM")
    measuring = command(measures, "site")
    reporting_on_site = command(report, "site")
    for reading in (measuring, reporting_on_site):
        reading.add_argument(
            "--role", default=EVERYONE.name, help=f"one of: {', '.join(ROLES)}"
        )
        reading.add_argument("--where", help="an SQL condition on the mart's columns")
    measuring.add_argument("--by", nargs="+", default=(), help="columns to group by")
    command(export, "site")
    command(disclose, "site", "requests")
    command(erase, "site", "requests")
    command(purge, "site").add_argument(
        "--today", type=date.fromisoformat, required=True
    )
    command(compact, "site")
    command(obsolete, "site")
    for naming, choices in (
        (reporting_on_site, MART_REPORTS),
        (command(query, "source"), get_query_registry()),
    ):
        naming.add_argument(
            "name", choices=choices, metavar="name", help="one of: %(choices)s"
        )
        naming.add_argument("--output", help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command; the exit status is 1 if its job reports a failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except CardSentryError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _warn_of_obsolete_folders(site: Site) -> None:
    if folders := site.obsolete(_list_complete_tables(site)):
        log.warning(
            "deleted rows stay on disk until you remove the %d folders that 'obsolete' lists",
            len(folders),
        )


def _read_scorecard(path: str) -> Scorecard:
    return Scorecard(**json.loads(Path(path).read_text()))


def _list_complete_tables(site: Site) -> list[Table]:
    return [table for table in ALL_TABLES if site.warehouse.is_complete(table)]
