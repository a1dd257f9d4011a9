import uuid
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError

from lakeward.operators.stacking import create_local_dataframe
from lakeward.sources import files
from tests.support.compare import collect_sorted_tuples
from tests.support.settings import session_settings
from tests.support.tables import EDGE_CASE_STRINGS

SCHEMA = "id int, year int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, SCHEMA)


def test_reads_external_csv_and_validates_header(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_bytes('"sujet","détail"\r\n"a, b","say ""é"""\r\n,""\r\n'.encode())
    assert collect_sorted_tuples(files.read_files(spark, str(path), "csv")) == [
        ("a, b", 'say "é"'),
        (None, ""),
    ]
    with pytest.raises(Py4JJavaError, match="header"):
        files.read_files(
            spark, str(path), "csv", "topic string, detail string"
        ).collect()


def test_csv_export_writes_header_per_file_and_quotes_all_strings(spark, tmp_path):
    df = spark.range(3, numPartitions=3).selectExpr(
        "id", """array('a"b', '', NULL)[id] AS s"""
    )
    files.write_quoted_csv(df, str(tmp_path / "notes"))
    contents = [path.read_text() for path in sorted(tmp_path.glob("notes/part-*"))]
    assert contents == [f'"id","s"\n{line}\n' for line in ('0,"a""b"', '1,""', "2,")]


@pytest.mark.parametrize("file_format", files.FORMATS)
def test_edge_case_strings_round_trip_in_every_format(spark, tmp_path, file_format):
    schema = "id int, note string"
    path = str(tmp_path / "notes")
    files.write_files(
        create_local_dataframe(spark, enumerate(EDGE_CASE_STRINGS), schema),
        path,
        file_format,
    )
    result_df = files.read_files(spark, path, file_format, schema)
    assert sorted(result_df.collect()) == list(enumerate(EDGE_CASE_STRINGS))


@pytest.mark.parametrize("file_format", files.FORMATS)
def test_schema_inference_preserves_values(spark, tmp_path, file_format):
    dst_gap_timestamp = datetime(2024, 3, 31, 2, 30, 0, 1)
    values = [(dst_gap_timestamp, country) for country in ("004", "4", "250")]
    schema = "paid timestamp_ntz, country string"
    path = str(tmp_path / "payments")
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        files.write_files(
            create_local_dataframe(spark, values, schema), path, file_format
        )
        assert collect_sorted_tuples(
            files.read_with_schema_check(spark, path, file_format, schema)
        ) == sorted(values)


def test_csv_file_is_split_across_tasks_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "date=2024-01-01").mkdir()
    (tmp_path / "date=2024-01-01/all.csv").write_text(
        "\n".join(["id", *map(str, range(9000))])
    )
    read_args = (
        spark,
        str(tmp_path),
        ["date=2024-01-01"],
        "id int, file_date date",
        "csv",
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = files.read_folders(*read_args, multi_line=False)
        rows = df.selectExpr("id", "spark_partition_id() AS task").collect()
    assert sorted(row.id for row in rows) == list(range(9000))
    assert len({row.task for row in rows}) > 3


def test_rejects_unexpected_columns_and_unknown_formats(spark, rows):
    with pytest.raises(ValueError, match="expected columns"):
        files.conform_to_schema(rows(), "id int, month int")
    with pytest.raises(ValueError, match="unknown file format"):
        files.read_files(spark, "anywhere", "xlsx")


@pytest.mark.parametrize("file_format", files.FORMATS)
def test_reads_only_matching_partitions_and_preserves_file_date(
    spark, tmp_path, file_format
):
    schema = "id int, file_date date"
    root = str(tmp_path)
    records = [(1, date(2024, 1, 31)), (2, date(2024, 2, 1))]
    files.write_date_partitions(
        create_local_dataframe(spark, records, schema), root, file_format
    )
    for pattern, expected in [("date=2024-01-*", records[:1]), ("date=1999-*", [])]:
        partitions = files.list_date_partitions(spark, root, pattern)
        assert (
            collect_sorted_tuples(
                files.read_folders(spark, root, partitions, schema, file_format)
            )
            == expected
        )


def test_partition_overwrite_leaves_other_partitions_untouched(spark, tmp_path, rows):
    path = tmp_path / "table"
    files.write_files(
        rows((1, 2023), (2, 2024), (3, None)), str(path), partition_by=["year"]
    )
    untouched_files = set(path.glob("year=2023/*"))
    for _ in range(2):
        files.overwrite_partitions(rows((9, 2024)), str(path), ["year"])
    assert collect_sorted_tuples(spark.read.parquet(str(path))) == [
        (1, 2023),
        (3, None),
        (9, 2024),
    ]
    assert set(path.glob("year=2023/*")) == untouched_files
