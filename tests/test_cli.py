"""End-to-end tests for each CLI command, using tables that persist between invocations."""

import pytest

from lakeward.cli import main
from lakeward.operators.stacking import create_local_dataframe
from lakeward.sources.datasets import POINTS, STAR_EXTRACT, TRANSACTIONS
from lakeward.sources.files import write_date_partitions, write_files
from lakeward.sources.versioned import VersionedTable
from tests.support.compare import assert_rows, collect_dicts, collect_sorted_tuples
from tests.support.tables import box, polygon_wkt


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_load_lake_ingests_generated_shop_data(spark, run, tmp_path):
    assert run("generate-shop", tmp_path / "data", "--orders", 30) == 0
    assert (
        run("load-lake", tmp_path / "data", tmp_path / "lake", "--schema", "demo") == 0
    )
    joined_df = spark.sql(
        """
        SELECT * FROM demo.orders
        JOIN demo.customers USING (customer_id) JOIN demo.products USING (product_id)"""
    )
    assert joined_df.dropna().count() == 30


def test_incremental_transaction_load_matches_full_load(
    spark, run, tmp_path, awkward_dir
):
    raw_dir = tmp_path / "raw"
    full_load_dir = tmp_path / "once"
    ledger_dir = tmp_path / "ledger"
    write_date_partitions(TRANSACTIONS.read(spark, awkward_dir), str(raw_dir), "csv")
    assert run("load-transactions", raw_dir, full_load_dir, "--format", "csv") == 0
    for pattern in ("date=2023-*", "date=*", "date=*"):
        assert (
            run(
                "follow-transactions",
                raw_dir,
                ledger_dir,
                "--format",
                "csv",
                "--pattern",
                pattern,
            )
            == 0
        )
    incremental_table = VersionedTable(spark, ledger_dir / "monthly")
    assert_rows(
        incremental_table.read(),
        collect_dicts(VersionedTable(spark, full_load_dir).read()),
    )
    assert incremental_table.snapshot().version == 2


def test_loads_and_audits_new_star_schema_from_flat_table(spark, run, tmp_path):
    columns = [column.split()[0] for column in STAR_EXTRACT.schema.split(",")[2:]]

    def build_query(value):
        return "SELECT " + ", ".join(f"'{value}' AS {name}" for name in columns)

    assert run("load-star", build_query("a"), tmp_path, "--publish", "sales") == 0
    assert spark.table("sales.dest1").first().source11 == "a"
    assert len(list(tmp_path.glob("merges/*/_SUCCESS"))) == 1
    assert run("audit-star", build_query("a"), tmp_path) == 0
    assert (
        run("audit-star", f"{build_query('a')} UNION {build_query('b')}", tmp_path) == 1
    )


def test_load_zones_uses_configured_crs_and_extent(spark, run, tmp_path):
    zones_sql = f"""
        SELECT 'Z' AS code_zone, 'Quay' AS nom_zone, 'port' AS type_zone, 5 AS population,
               '{polygon_wkt(box(3, 0, 3.01, 0.01))}' AS geom_wkt"""
    options = ("--mode", "staged", "--table", "quays", "--crs", "EPSG:32631")
    assert (
        run("load-zones", zones_sql, tmp_path, *options, "--extent", 0, -5, 6, 5) == 0
    )
    (zone,) = VersionedTable(spark, tmp_path / "quays").read().collect()
    assert (zone.crs_calcul, round(zone.aire_km2, 2)) == ("EPSG:32631", 1.23)


def test_load_zones_supports_custom_columns_and_source_crs(spark, run, tmp_path):
    square = polygon_wkt(box(700_000, 6_600_000, 700_100, 6_600_100))
    zones_sql = f"""
        SELECT *, 'Field' AS nom_zone, 'farm' AS type_zone, 0 AS population
        FROM VALUES (7, '{square}'), (8, 'POLYGON ((1 2))') AS plots(plot, outline)"""
    options = (
        "--key-column",
        "plot",
        "--geometry-column",
        "outline",
        "--source-crs",
        "EPSG:2154",
    )
    assert run("load-zones", zones_sql, tmp_path, "--mode", "unchecked", *options) == 0
    (zone,) = VersionedTable(spark, tmp_path / "dest_geo").read().collect()
    assert (zone.code_zone, zone.aire_m2, zone.bbox_minx) == ("7", 10_000, 700_000)
    assert (
        VersionedTable(spark, tmp_path / "dest_geo_quarantine").read().first().code_zone
        == "8"
    )


def test_load_points_supports_custom_columns_and_chained_loads(spark, run, tmp_path):
    lambert_dir = tmp_path / "metres"
    wgs84_dir = tmp_path / "degrees"
    forward_args = (
        "--position",
        "lon",
        "lat",
        "--projected",
        "e",
        "n",
        "--target-crs",
        "EPSG:2154",
    )
    assert (
        run(
            "load-points",
            "SELECT 7 no, 3 lon, 46.5 lat",
            lambert_dir,
            "--keep",
            "no",
            *forward_args,
        )
        == 0
    )
    inverse_args = (
        "--position",
        "e",
        "n",
        "--source-crs",
        "EPSG:2154",
        "--target-crs",
        "EPSG:4326",
    )
    assert (
        run(
            "load-points",
            "sites",
            wgs84_dir,
            "--view",
            "sites",
            lambert_dir,
            *inverse_args,
            "--keep",
        )
        == 0
    )
    assert VersionedTable(spark, lambert_dir).read().columns == ["no", "e", "n"]
    assert collect_sorted_tuples(VersionedTable(spark, wgs84_dir).read()) == [
        pytest.approx((3, 46.5))
    ]


def test_stream_processes_available_files_and_stops(spark, run, tmp_path):
    source = tmp_path / "inbox"
    target = tmp_path / "counts"
    for i, coords in enumerate([(2.35, 48.85), (-4.0, 48.2)]):
        write_files(
            create_local_dataframe(spark, [(1, "a", *coords)], POINTS.schema),
            f"{source}/{i}",
        )
    assert run("stream", "points", source, target, "--batch-bytes", 1) == 0
    assert VersionedTable(spark, target).snapshot().version == 2
    assert collect_sorted_tuples(VersionedTable(spark, target).read()) == [
        (0, "11", 1),
        (None, None, 1),
    ]


def test_load_points_appends_and_inspect_reports_row_count(
    spark, run, tmp_path, awkward_dir, capsys
):
    for _ in range(2):
        assert run("load-points", POINTS.path(awkward_dir), tmp_path) == 0
    assert run("inspect", tmp_path, "--version", 1) == 0
    assert f"|{2 * POINTS.read(spark, awkward_dir).count()} " in capsys.readouterr().out
