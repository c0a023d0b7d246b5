"""Test table storage, reports and scratch space."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest

from factorloom import Landing
from factorloom.sources.location import Location
from factorloom.sources.schemas import DAILY_PRICES_SCHEMA
from factorloom.sources.scratch import (
    checkpoint,
    materialise_and_clean_up,
    write_scratch_table,
    get_scratch_folder,
)
from factorloom.sources.tables import (
    MAX_PARTS,
    CsvTable,
    KeyedTable,
    VersionPointer,
    Table,
)
from tests.comparison import assert_rows_equal
from tests.faults import stopped_before_commit
from tests.landing import create_dataframe

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "table"))


def test_reader_keeps_its_version_when_table_is_replaced(spark, folder):
    table = Table(folder)
    assert not table.exists()
    table.replace(create_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 1)]), note="first")
    original_df = table.read()
    table.replace(original_df.selectExpr("key", "value + 1 AS value"), note="second")
    assert_rows_equal(original_df, [("a", 1)])
    assert_rows_equal(table.read(), [("a", 2)])
    assert table.notes() == {"note": "second"}


def test_failed_or_uncommitted_upsert_leaves_table_unchanged(spark, folder):
    table = KeyedTable(folder, ["key"])
    table.upsert(create_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "'a' AS key", "int(if(id = 7, raise_error('lost'), id)) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    with stopped_before_commit("_latest"):
        table.upsert(create_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 2)]))
    assert_rows_equal(table.read(), [("a", 1)])


@pytest.mark.parametrize("untouched", [1, 100])
def test_upserts_replace_all_rows_per_key_across_compactions(spark, folder, untouched):
    rng, expected = Random(0), [
        *[("untouched", 0)] * untouched,
        ("a", 0),
        ("a", 0),
        (None, 0),
    ]
    initial_df = create_dataframe(spark, KEY_VALUE_SCHEMA, expected)
    table = KeyedTable(folder, ["key"], lambda: initial_df)
    for step in range(1, MAX_PARTS + 3):
        updates = [
            (key, step)
            for key in rng.choices(["a", "b", "c", "d", "e", "f", None], k=step % 4)
        ]
        table.upsert(create_dataframe(spark, KEY_VALUE_SCHEMA, updates))
        expected = [row for row in expected if row[0] not in dict(updates)] + updates
    assert_rows_equal(table.read(), expected)
    assert len(VersionPointer(folder).read()["parts"]) <= MAX_PARTS


def test_repeated_full_refreshes_leave_at_most_one_stale_part(spark, folder):
    table = KeyedTable(folder, ["key"])
    for day in range(4):
        table.upsert(
            create_dataframe(spark, KEY_VALUE_SCHEMA, [("a", day), ("b", day)])
        )
        assert len(VersionPointer(folder).read()["parts"]) <= 2
    assert_rows_equal(table.read(), [("a", 3), ("b", 3)])


@pytest.mark.parametrize("upserted_rows", [1, 50])
def test_newly_landed_rows_are_visible_after_upserts_of_any_size(
    spark, warehouse_with, upserted_rows
):
    prices = warehouse_with(
        daily_prices=[{"ticker": ticker} for ticker in "ABC"]
    ).prices
    for ticker in "ABA":
        prices.upsert(
            create_dataframe(
                spark,
                f"{DAILY_PRICES_SCHEMA}, origin string",
                [{"ticker": ticker}] * upserted_rows,
            )
        )
    stored_df = warehouse_with(daily_prices=[{"ticker": "LATE"}]).prices.read()
    assert_rows_equal(
        stored_df.groupBy("ticker").count(),
        [("A", upserted_rows), ("B", upserted_rows), ("C", 1), ("LATE", 1)],
    )


def test_upsert_writes_only_changed_rows(spark, folder):
    table = KeyedTable(
        folder,
        ["key"],
        lambda: spark.range(1000).selectExpr("string(id) AS key", "0 AS value"),
    )
    table.upsert(create_dataframe(spark, KEY_VALUE_SCHEMA, [("7", 1)]))
    assert_rows_equal(spark.read.parquet(f"{folder.path}/*/*.parquet"), [("7", 1)])
    assert table.read().count() == 1000


def test_csv_is_sorted_and_distinguishes_zero_from_null(spark, folder):
    rows = [
        ("2025-01-31", 'Smith, "Jones" & Søn', 0.0),
        ("2024-12-31", " two\nlines ", None),
    ]
    table = CsvTable(folder, ["day"])
    table.replace(create_dataframe(spark, "day date, name string, score double", rows))
    text = "".join(
        file.read_text(encoding="utf-8")
        for file in sorted(Path(folder.path).glob("*/*.csv"))
    )
    assert (
        text
        == 'day,name,score\n2024-12-31," two\nlines ",\n2025-01-31,"Smith, ""Jones"" & Søn",0.0\n'
    )
    assert_rows_equal(table.read(), rows)


@pytest.mark.parametrize(
    ("name", "is_split"), [('Smith, "Jones"', True), ('Smith,\n"Jones"', False)]
)
def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, tmp_path, name, is_split
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    escaped_name = name.replace('"', '""')
    (tmp_path / "names.csv").write_text(
        "key,value\n"
        + "".join(f'"{escaped_name}",{number}\n' for number in range(1000))
    )
    df = Location(session, str(tmp_path / "names.csv")).read_csv(KEY_VALUE_SCHEMA)
    assert (df.rdd.getNumPartitions() > 1) == is_split
    assert_rows_equal(df, [(name, number) for number in range(1000)])


def test_empty_report_has_header(spark, folder):
    folder.write_csv(create_dataframe(spark, KEY_VALUE_SCHEMA, []), ["key"])
    assert [file.read_text() for file in Path(folder.path).glob("*.csv")] == [
        "key,value\n"
    ]


def test_write_json_does_not_overwrite_existing_file(folder):
    (folder / "record.json").write_json({"number": 1})
    with pytest.raises(FileExistsError):
        (folder / "record.json").write_json({"number": 2})
    assert (folder / "record.json").read_json() == {"number": 1}


def test_registry_is_optional_and_can_be_read_from_csv(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    assert landing.read("identifier_registry").isEmpty()
    (tmp_path / "identifier_registry.csv").write_text(
        'ticker,cik,company,valid_from,valid_to,source_url,identifier_quality\nAAA,007,"A, Inc",2024-01-01,soon,,\n'
    )
    assert_rows_equal(
        landing.read("identifier_registry"),
        [("AAA", "007", "A, Inc", "2024-01-01", None, None, None)],
    )


def test_checkpoints_are_written_to_shared_scratch_folder(spark):
    entries_before = set(get_scratch_folder(spark).child_names())
    df = checkpoint(spark.range(10))
    assert set(get_scratch_folder(spark).child_names()) - entries_before
    assert df.count() == 10


def test_materialisation_removes_only_its_intermediate_tables(spark):
    def list_scratch_tables():
        return {
            name
            for name in get_scratch_folder(spark).child_names()
            if not name.startswith("rdd-")
        }

    input_df = write_scratch_table(spark.range(10))
    tables_before = list_scratch_tables()
    result_df = materialise_and_clean_up(
        lambda: write_scratch_table(
            materialise_and_clean_up(lambda: write_scratch_table(input_df))
        ).filter("id > 6")
    )
    assert (
        tables_before < list_scratch_tables()
        and len(list_scratch_tables() - tables_before) == 1
    )
    assert (input_df.count(), result_df.count()) == (10, 3)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
