"""Tests for bronze ingestion. All rows and malformed lines are synthetic."""

import csv
import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shoplake.bronze.quarantine import parse_lines, ingest_lines, quarantine_path
from shoplake.plans import jobs
from shoplake.sources.feeds import read_csv, write_csv
from shoplake.sources.lake import Lake
from shoplake.sources.lines import read_numbered_lines
from shoplake.sources.schemas import AUDIT_COLUMNS, FEEDS, ORDERS
from shoplake.streaming.feeds import start_feed_stream
from tests.support import (
    assert_matches_sql_definition,
    assert_matches_sql,
    collect_by_key,
    create_raw_df,
    collect_rows,
    write_feeds,
)

LONG_STRING = "x" * 9000
EDGE_CASE_STRINGS = (
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "#1",
    "жук 🙂",
    "NULL",
    " ",
    LONG_STRING,
)
MULTILINE_STRINGS = ("two\nlines", "dos\r\nline", "\n")


def _create_orders_df(spark, promo_codes):
    rows = (
        {"order_id": f"#{i}", "promo_code": code} for i, code in enumerate(promo_codes)
    )
    return create_raw_df(spark, ORDERS, *rows)


def _create_numbered_lines_df(spark, texts):
    lines = [(i, "feed.csv", i + 2, text) for i, text in enumerate(texts)]
    schema = "line_id bigint, file_name string, line_no int, line_text string"
    return spark.createDataFrame(lines, schema)


@pytest.mark.parametrize(
    "values",
    [EDGE_CASE_STRINGS, EDGE_CASE_STRINGS + MULTILINE_STRINGS],
    ids=["plain", "breaks"],
)
def test_csv_round_trip_preserves_values(spark, tmp_path, values):
    path = str(tmp_path / "orders.csv")
    write_csv(_create_orders_df(spark, (*values, "")), path)
    actual_df = read_csv(spark, path, ORDERS)
    assert collect_by_key(actual_df, "order_id") == collect_by_key(
        _create_orders_df(spark, (*values, None)), "order_id"
    )


@pytest.mark.parametrize("field", ["plain", '27" tv', '"two\nlines"'])
def test_large_csv_file_is_split_across_partitions(spark, settings, tmp_path, field):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "8192",
            "spark.sql.shuffle.partitions": "12",
        }
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = tmp_path / "orders.csv"
    lines = (f'{i},"a,""b""",{field}' + "," * 14 for i in range(3000))
    path.write_text("\n".join([",".join(ORDERS.columns), *lines]))
    df = read_csv(spark, str(path), ORDERS)
    rows = collect_rows(df.selectExpr("*", "spark_partition_id() AS task"))
    assert len({row["task"] for row in rows}) > 8
    assert sorted(int(row["order_id"]) for row in rows) == list(range(3000))
    values = {(row["customer_id"], row["order_date"]) for row in rows}
    assert values == {('a,"b"', field.strip('"'))}


def test_quoted_values_are_preserved_across_input_splits(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "2048"})
    rng = random.Random(3)
    path = tmp_path / "orders.csv"
    tokens = ("a", ",", '"', "\n", "\n", "\r\n", "\r", " ")
    values = ("".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(3000))
    rows = [(str(i), next(values), next(values), next(values)) for i in range(1000)]
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([ORDERS.columns, *rows])
    assert sorted(
        row[:4] for row in read_csv(spark, str(path), ORDERS).collect()
    ) == sorted(rows)


@pytest.mark.parametrize("cut_off", [False, True])
def test_malformed_csv_loses_no_rows_in_batch_or_streaming(spark, tmp_path, cut_off):
    second_line = '2,"b' if cut_off else "2,b"
    text = f'header\n1,a\r\n{second_line}\r\n   \n3,c\r4,"d,"\n\n5,27" tv\r\n6,7"\n'
    expected = [
        ("1", "a"),
        ("2", "b"),
        ("3", "c"),
        ("4", "d,"),
        ("5", '27" tv'),
        ("6", '7"'),
    ]
    input_dir, streamed_rows = tmp_path / "inbox", []
    input_dir.mkdir()
    (input_dir / "orders [1].csv").write_bytes(text.encode())
    target = SimpleNamespace(
        feed=ORDERS,
        folder=str(tmp_path),
        apply=lambda batch_df, _: streamed_rows.extend(batch_df.collect()),
    )
    start_feed_stream(spark, str(input_dir), target, "csv").awaitTermination()
    for rows in (read_csv(spark, str(input_dir), ORDERS).collect(), streamed_rows):
        assert sorted(row[:2] for row in rows) == expected


def test_oversized_partition_values_are_preserved(spark, tmp_path):
    categories = ("ж/" * 750, "ж/" * 751, "~", "short", None)
    folder = write_feeds(
        tmp_path, products=[{"category": value} for value in categories]
    )
    bronze_df = jobs.bronze_ingest_feed(spark, folder, "products").select(
        *FEEDS["products"].columns
    )
    assert_matches_sql(bronze_df, folder, "FROM raw_products")


def test_reingesting_feed_overwrites_only_its_table(spark, tmp_path):
    write_csv(_create_orders_df(spark, EDGE_CASE_STRINGS), str(tmp_path / "orders.csv"))
    root = tmp_path / "lake"
    first_rows = collect_rows(
        jobs.bronze_ingest_feed(spark, str(tmp_path), "orders", str(root))
    )
    second_rows = collect_rows(
        jobs.bronze_ingest_feed(spark, str(tmp_path), "orders", str(root))
    )

    assert len(first_rows) == len(second_rows) == len(EDGE_CASE_STRINGS)
    assert list(second_rows[0]) == [*ORDERS.columns, *AUDIT_COLUMNS]
    assert [folder.name for folder in (root / "bronze").iterdir()] == ["orders"]
    (batch_id,) = {row["_batch_id"] for row in second_rows}
    assert len(batch_id) == 8 and batch_id != first_rows[0]["_batch_id"]
    for row in second_rows:
        source = Path(urlparse(row["_source_file"]).path)
        assert source.is_file() and source.parent == tmp_path / "orders.csv"
        assert (
            str(datetime.fromisoformat(row["_ingested_at"]).date())
            == row["_ingestion_date"]
        )


def test_missing_feed_error_includes_feed_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Feed 'payments' is missing"):
        jobs.bronze_ingest_feed(spark, str(tmp_path), "payments")


@pytest.mark.parametrize("table", ["customers", "products", "inventory"])
def test_partitioning_preserves_values(spark, awkward_shop, table):
    bronze_df = jobs.bronze_ingest_feed(spark, awkward_shop, table).select(
        *FEEDS[table].columns
    )
    assert_matches_sql(bronze_df, awkward_shop, f"FROM raw_{table}")


@pytest.mark.parametrize("warehouse", ["WH_EAST", "007", "", "7"])
def test_warehouse_read_prunes_other_partitions(
    spark, awkward_shop, tmp_path, warehouse
):
    inventory_df = jobs.bronze_partition_read(
        spark, awkward_shop, warehouse, str(tmp_path)
    )
    other_files = list(tmp_path.glob("bronze/inventory/warehouse_id=WH_WEST/*.parquet"))
    assert other_files
    for file in other_files:
        file.write_bytes(b"made-up damage")
    expected_sql = f"FROM raw_inventory WHERE warehouse_id = '{warehouse}'"
    assert_matches_sql(inventory_df, awkward_shop, expected_sql)


def test_line_classification_matches_sql_definition(spark, shop):
    outcomes_df = jobs.bronze_quarantine_bad_lines(spark, shop)
    assert_matches_sql_definition(outcomes_df, shop, "bronze_quarantine_bad_lines")


def test_parse_lines_matches_stdlib_csv_reader(spark):
    rng = random.Random(5)
    quoted_fields = ('""', '""""', '" , "', '"a""b"', '"a,""b"""', '"\\"')
    fields, field_counts = ("", " ", "a", "#", "\\", "\t", *quoted_fields, "ж"), (
        16,
        17,
        17,
        18,
    )
    lines = [
        ",".join(rng.choices(fields, k=rng.choice(field_counts))) for _ in range(3000)
    ]
    lines += [line[: -rng.randrange(1, 6)] for line in lines]
    parsed = collect_by_key(
        parse_lines(_create_numbered_lines_df(spark, lines), ORDERS), "line_id"
    )
    for line_id, line in enumerate(lines):
        values = [value or None for value in next(csv.reader([line]))]
        if len(values) == len(ORDERS.columns):
            assert [parsed[line_id][name] for name in ORDERS.columns] == values, line
            assert parsed[line_id]["_corrupt_record"] is None
        else:
            assert parsed[line_id]["_corrupt_record"] == line


def test_parse_lines_handles_very_long_lines(spark):
    commas = "," * 100_000
    texts = [commas, f'"{commas}"' + "," * 16, "," * 16 + '"' + '""' * 50_000]
    parsed = collect_by_key(
        parse_lines(_create_numbered_lines_df(spark, texts), ORDERS), "line_id"
    )
    assert [parsed[line_id]["_corrupt_record"] for line_id in range(3)] == [
        commas,
        None,
        None,
    ]
    assert (parsed[1]["order_id"], parsed[2]["updated_at"]) == (commas, '"' * 50_000)


def test_malformed_lines_are_quarantined_with_file_and_line_number(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "2048"})
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name in ("a.csv", "b.csv"):
        lines = (
            f"{name}:{i}" + "," * (3 if i % 100 == 0 else 16) for i in range(2, 501)
        )
        (input_dir / name).write_text("\n".join(["header", *lines, "", "  "]))
    lake = Lake(spark, str(tmp_path / "lake"))
    outcomes_df = ingest_lines(lake, read_numbered_lines(spark, str(input_dir)), ORDERS)

    assert len(collect_by_key(outcomes_df, "line_id")) == 998
    assert lake.count("orders") == 988
    quarantined = collect_rows(spark.read.parquet(quarantine_path(lake, ORDERS)))
    assert len(quarantined) == 10
    for row in quarantined:
        assert row["_corrupt_record"] == f"{row['file_name']}:{row['line_no']},,,"
