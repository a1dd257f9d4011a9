"""Command-line interface for the Spark jobs. Exits with status 1 if data quality checks fail."""

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeward.functions.extent import Extent
from lakeward.operators.batches import as_deliveries
from lakeward.operators.checks import (
    ChecksFailedError,
    require_passed,
    run_folder,
    store_report,
)
from lakeward.plans.points.projecting import PointColumns, load_points
from lakeward.plans.shop.lake import REPORT_YEAR, load_lake
from lakeward.plans.shop.synthetic import DEMO_SIZES, generate_shop
from lakeward.plans.shop.tables import read_shop, write_shop
from lakeward.plans.star import audit, history
from lakeward.plans.star.load import StarWarehouse
from lakeward.plans.transactions.cleaning import EUR_PER_USD
from lakeward.plans.transactions.etl import MonthlyLoadConfig, load_with_counters
from lakeward.plans.transactions.incremental import FolderLoader, TransactionLedger
from lakeward.plans.zones.load import ZoneStore, load_gated, load_staged, load_unchecked
from lakeward.plans.zones.regions import rough_regions
from lakeward.plans.zones.settings import DEFAULTS, ZoneSettings
from lakeward.session import build_session
from lakeward.sources import datasets
from lakeward.sources.catalog import read_source, register_view
from lakeward.sources.files import FORMATS, store_parquet
from lakeward.sources.inventory import summarize_files
from lakeward.sources.versioned import VersionedTable, get_latest_commits
from lakeward.streaming import jobs
from lakeward.streaming.replay import read_inbox_stream

log = logging.getLogger(__name__)

ZONE_LOADERS = {"gated": load_gated, "staged": load_staged, "unchecked": load_unchecked}
STREAM_INPUTS = {
    "transactions": datasets.TRANSACTIONS,
    "ingest": datasets.TRANSACTIONS,
    "sales": datasets.ORDERS,
    "star": datasets.STAR_EXTRACT,
    "zones": datasets.ZONES,
    "points": datasets.POINTS,
}

# These streams require complete days or ordered rows, which a micro-batch size limit would break.
ORDERED_STREAMS = ("transactions", "star")

_SOURCE_HELP = "a table or view name, a SELECT query, or the path of a loaded table or of Parquet files"
_PUBLISH_HELP = "a name in the catalog that shows the loaded table from now on"
_REGIONS_HELP = f"{_SOURCE_HELP}; without it, rough boxes of five French regions"


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv``, which defaults to the process arguments."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.job == "stream"
        and options.batch_bytes
        and options.subject in ORDERED_STREAMS
    ):
        parser.error(
            f"--batch-bytes would cut the deliveries of {options.subject} apart"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakeward").setLevel(logging.INFO)
    spark = build_session(f"lakeward {options.job}")
    for name, source in options.view:
        register_view(spark, name, source)
    try:
        options.run(spark, options)
    except ChecksFailedError as exc:
        log.error("%s", exc)
        return 1
    return 0


def _generate_shop(spark: SparkSession, options: Namespace) -> None:
    """Write synthetic customers, products and orders to a new data directory."""
    shop = generate_shop(
        spark, options.customers, options.products, options.orders, options.seed
    )
    write_shop(shop, options.data_dir)


def _load_lake(spark: SparkSession, options: Namespace) -> None:
    """Load the shop tables into the lake, register them in the catalog and print reports."""
    shop = read_shop(spark, options.data_dir)
    for name, report in load_lake(
        shop, options.root, options.schema, options.year
    ).items():
        _show(name, report)


def _load_transactions(spark: SparkSession, options: Namespace) -> None:
    """Upsert monthly totals from the selected date partitions."""
    load_args = (options.pattern, options.format, options.rate, not options.single_line)
    config = MonthlyLoadConfig(options.raw, options.target, *load_args)
    _show("counters", load_with_counters(spark, config))
    _publish(VersionedTable(spark, options.target), options)


def _load_transactions_incremental(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load new date partitions into a ledger and update its monthly totals."""
    ledger = TransactionLedger(spark, options.target, options.rate)
    _publish(ledger.monthly, options)
    FolderLoader(ledger, options.raw, options.format, not options.single_line).run(
        options.pattern
    )


def _load_star(spark: SparkSession, options: Namespace) -> None:
    """Merge an extract into the dimension and fact tables, one batch at a time."""
    warehouse = StarWarehouse(spark, options.root, options.start_from)
    if options.publish:
        warehouse.publish(f"{options.publish}.")
    merge_report = history.load_batches(
        warehouse, _read_deliveries(spark, options.extract)
    )
    store_parquet(merge_report, run_folder(f"{options.root}/merges"))
    _show("merges", merge_report)


def _audit_star(spark: SparkSession, options: Namespace) -> None:
    """Run the main data quality checks on a stored star schema."""
    star = StarWarehouse(spark, options.root).read()
    report = audit.build_dashboard(read_source(spark, options.extract), star)
    checks = store_report(report, f"{options.root}/dashboards").checks
    _show("checks", checks)
    require_passed(checks, "star audit")


def _load_zones(spark: SparkSession, options: Namespace) -> None:
    """Enrich batches of zones and merge them into the zone table."""
    settings = ZoneSettings(
        metric_crs=options.crs,
        buffer_metres=options.buffer,
        tolerance_degrees=options.tolerance,
        extent=Extent(*options.extent),
        key_column=options.key_column,
        geometry_column=options.geometry_column,
        source_crs=options.source_crs,
    )
    store = ZoneStore(spark, options.root, options.table)
    regions = _read_regions(spark, options)
    _publish(store.zones, options)
    result = ZONE_LOADERS[options.mode](
        store, _read_deliveries(spark, options.zones), regions, settings
    )
    _show("deliveries", result.report)
    if not result.success:
        raise ChecksFailedError(
            f"not every delivery passed; the reports are in {store.reports}"
        )


def _load_points(spark: SparkSession, options: Namespace) -> None:
    """Reproject point readings and append them to a table."""
    crs_pair = (options.source_crs, options.target_crs)
    columns = PointColumns(options.keep, options.position, options.projected)
    load_points(spark, options.points, options.target, *crs_pair, columns)
    _publish(VersionedTable(spark, options.target), options)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates its target from Parquet directories moved into an inbox."""
    schema = STREAM_INPUTS[options.subject].schema
    stream_df = read_inbox_stream(spark, options.inbox, schema, options.batch_bytes)
    table = VersionedTable(spark, options.target)
    match options.subject:
        case "transactions":
            writer = jobs.clean_transactions(
                stream_df, TransactionLedger(spark, options.target)
            )
        case "ingest":
            writer = jobs.track_ingest_metrics(stream_df, table)
        case "sales":
            writer = jobs.track_sales(
                stream_df, read_source(spark, options.products), table
            )
        case "star":
            writer = jobs.load_star(stream_df, StarWarehouse(spark, options.target))
        case "zones":
            writer = jobs.upsert_zones(stream_df, _read_regions(spark, options), table)
        case "points":
            writer = jobs.count_points(stream_df, _read_regions(spark, options), table)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _inspect_table(spark: SparkSession, options: Namespace) -> None:
    """Show a versioned table's latest commits, file summary and sample rows."""
    table = VersionedTable(spark, options.table)
    snapshot_id = options.snapshot_id
    df = (
        table.read(options.version)
        if snapshot_id is None
        else table.read_snapshot(snapshot_id)
    )
    _show("last commits", get_latest_commits(table))
    _show("files", summarize_files(df, table.snapshot().partition_by))
    df.show(5)


def _publish(table: VersionedTable, options: Namespace) -> None:
    if options.publish:
        table.publish_as(options.publish)


def _read_deliveries(spark: SparkSession, source: str) -> DataFrame:
    return as_deliveries(read_source(spark, source))


def _read_regions(spark: SparkSession, options: Namespace) -> DataFrame:
    return (
        read_source(spark, options.regions) if options.regions else rough_regions(spark)
    )


def _show(title: str, report: DataFrame) -> None:
    print(title)
    report.show(report.count(), truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("lakeward", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)

    def add_job(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> Callable:
        help_kwargs = {"help": handler.__doc__, "description": handler.__doc__}
        subparser = subparsers.add_parser(
            name, formatter_class=ArgumentDefaultsHelpFormatter, **help_kwargs
        )
        subparser.set_defaults(run=handler)
        view_kwargs = {
            "nargs": 2,
            "metavar": ("NAME", "SOURCE"),
            "action": "append",
            "default": [],
        }
        subparser.add_argument(
            "--view", **view_kwargs, help="a name under which queries can read a source"
        )
        return subparser.add_argument

    add_arg = add_job("generate-shop", _generate_shop)
    add_arg("data_dir", help="the folder to write the three tables to")
    for table, row_count in DEMO_SIZES.items():
        add_arg(f"--{table}", type=int, default=row_count, help="how many rows")
    add_arg("--seed", type=int, default=42, help="the same seed gives the same rows")

    add_arg = add_job("load-lake", _load_lake)
    add_arg("data_dir", help="the folder that holds the shop's three tables")
    add_arg("root", help="the folder of the lake")
    add_arg(
        "--schema", default="shop", help="the catalog schema to register the tables in"
    )
    add_arg(
        "--year", type=int, default=REPORT_YEAR, help="the year of the monthly report"
    )

    loaders = {
        "load-transactions": _load_transactions,
        "follow-transactions": _load_transactions_incremental,
    }
    for name, handler in loaders.items():
        add_arg = add_job(name, handler)
        add_arg("raw", help="the folder that holds the date=yyyy-MM-dd folders")
        add_arg("target", help="the folder of the result")
        add_arg("--pattern", default="date=*", help="which folders to read")
        add_arg(
            "--format",
            choices=FORMATS,
            default="parquet",
            help="the format of the raw files",
        )
        add_arg("--publish", metavar="NAME", help=_PUBLISH_HELP)
        add_arg(
            "--single-line",
            action="store_true",
            help="no CSV value spans lines: split big files",
        )
        add_arg("--rate", type=float, default=EUR_PER_USD, help="euros per dollar")

    add_arg = add_job("load-star", _load_star)
    add_arg("extract", help=_SOURCE_HELP)
    add_arg("root", help="the folder of the star")
    add_arg(
        "--publish",
        metavar="SCHEMA",
        help="a catalog schema to name the four tables in",
    )
    add_arg("--start-from", help="a data folder whose tables stand in for missing ones")

    add_arg = add_job("audit-star", _audit_star)
    add_arg("extract", help=_SOURCE_HELP)
    add_arg("root", help="the folder of the star")

    add_arg = add_job("load-zones", _load_zones)
    add_arg("zones", help=_SOURCE_HELP)
    add_arg("root", help="the folder of the zone table and its side tables")
    add_arg("--regions", help=_REGIONS_HELP)
    add_arg(
        "--mode",
        choices=ZONE_LOADERS,
        default="gated",
        help="check before, after or not at all",
    )
    add_arg("--table", default="dest_geo", help="the name of the zone table")
    add_arg(
        "--crs", default=DEFAULTS.metric_crs, help="the metric system to measure in"
    )
    add_arg("--buffer", type=float, default=DEFAULTS.buffer_metres, help="in metres")
    add_arg(
        "--tolerance", type=float, default=DEFAULTS.tolerance_degrees, help="in degrees"
    )
    add_arg(
        "--extent",
        type=float,
        nargs=4,
        default=DEFAULTS.extent,
        help="west south east north",
    )
    add_arg("--publish", metavar="NAME", help=_PUBLISH_HELP)
    add_arg(
        "--key-column", default=DEFAULTS.key_column, help="the column of a zone's code"
    )
    add_arg(
        "--geometry-column",
        default=DEFAULTS.geometry_column,
        help="the column of its outline",
    )
    add_arg(
        "--source-crs",
        default=DEFAULTS.source_crs,
        help="the system that outlines are written in",
    )

    add_arg = add_job("load-points", _load_points)
    add_arg("points", help=_SOURCE_HELP)
    add_arg("target", help="the folder of the table to append to")
    add_arg(
        "--source-crs", default="EPSG:4326", help="the system of longitude and latitude"
    )
    add_arg("--target-crs", default="EPSG:3857", help="the system to project to")
    add_arg("--publish", metavar="NAME", help=_PUBLISH_HELP)
    default_cols = PointColumns()
    add_arg(
        "--keep", nargs="*", default=default_cols.kept, help="the columns to carry over"
    )
    add_arg(
        "--position",
        nargs=2,
        default=default_cols.position,
        help="the columns to read, east first",
    )
    add_arg(
        "--projected",
        nargs=2,
        default=default_cols.projected,
        help="the columns to write, east first",
    )

    add_arg = add_job("stream", _run_stream)
    add_arg(
        "subject",
        choices=STREAM_INPUTS,
        help="what arrives; 'ingest' only counts transactions",
    )
    add_arg("inbox", help="the folder to watch")
    add_arg("target", help="the folder of the result and of the stream's checkpoint")
    add_arg(
        "--every",
        help="an interval such as '1 minute'; without it, stop once all is read",
    )
    add_arg(
        "--batch-bytes",
        type=int,
        help="the size of a micro-batch; not for transactions or star",
    )
    add_arg("--products", default="shop.products", help=f"for sales: {_SOURCE_HELP}")
    add_arg("--regions", help=f"for zones and points: {_REGIONS_HELP}")

    add_arg = add_job("inspect", _inspect_table)
    add_arg("table", help="the folder of the table")
    add_arg("--version", type=int, help="an earlier version to look at")
    add_arg("--snapshot-id", type=int, help="the same, named by the id of its commit")
    return parser
