"""Test folder and database tables, source schemas and raw till files."""

import csv
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import shops
from tests.comparison import query_rows, sorted_rows
from tests.shops import EDGE_CASE_TEXTS, create_df
from tillwise import Database, FolderTable, Shop
from tillwise.sources import folder_table, folders, till_files
from tillwise.sources.folder_table import KeyedTable, newest
from tillwise.sources.formats import CSV
from tillwise.sources.plain_folder import export
from tillwise.sources.schemas import conform_to_schema
from tillwise.sources.shop import read_table
from tillwise.workspace import (
    materialize,
    release_materialized,
    scratch_scope,
    get_checkpoint_folder,
    run_concurrently,
)


@pytest.fixture
def database(spark, tmp_path):
    """Create an in-memory Derby database in the Spark JVM, using dummy credentials."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return Database(
        {"url": url, "password": "made-up"}, connections=2, text_type="VARCHAR(100)"
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9).where(F.assert_true(F.col("id") < 8, "broken").isNull())
        )
    assert FolderTable(spark, str(tmp_path)).read().count() == 3
    table.replace(spark.range(5))
    assert (table.read().count(), table.read(as_of=1).count()) == (5, 3)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FolderTable(spark, str(tmp_path / "nothing")).read()


def test_reload_and_append_preserve_schema(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    table.replace(create_df(spark, [(1, "old")], id="bigint", name="string"))
    table.reload(create_df(spark, [("new",)], name="string"))
    table.append(create_df(spark, [(2,)], id="bigint"))
    assert sorted_rows(table.read()) == [(2, None), (None, "new")]
    with pytest.raises(ValueError, match="colour"):
        table.append(create_df(spark, [("red",)], colour="string"))


def test_upserts_are_idempotent_and_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder_table, "PARTS_PER_TIER", 2)
    schema = {"key": "string", "total": "bigint", "last": "bigint"}
    merge_funcs = {"total": F.sum, "last": newest}
    table = KeyedTable(
        spark, str(tmp_path), create_df(spark, [], **schema).schema, merge_funcs
    )
    for batch_no in (0, 1, 1, 2, 3, 3, 4):
        rows = [
            ("all", 1, None if batch_no == 4 else 9),
            (f"odd={batch_no % 2}", 1, -batch_no),
        ]
        table.upsert(create_df(spark, rows, **schema), batch_no)
    assert sorted_rows(table.read()) == [
        ("all", 5, None),
        ("odd=0", 3, -4),
        ("odd=1", 2, -3),
    ]
    assert len(table.locations()) == 2


def test_appends_compact_by_tier_and_cleanup_preserves_other_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder_table, "PARTS_PER_TIER", 3)
    for version in range(2):
        FolderTable(spark, str(tmp_path)).append(
            spark.range(version, version + 1), version
        )
    table = FolderTable(spark, str(tmp_path), sorted_by="id")
    for version in range(2, 13):
        table.append(spark.range(version, version + 1), version)
        table.tidy(version - 1)
    assert sorted_rows(table.read()) == sorted_rows(spark.range(13))
    assert sorted_rows(table.read(as_of=11)) == sorted_rows(spark.range(12))
    names = sorted(path.name[8:].rpartition("-")[0] for path in tmp_path.iterdir())
    assert names == ["00-full", "01-part", "09-part9", "10-part", "11-part", "12-part3"]


def test_export_overwrites_only_its_own_output(spark, tmp_path):
    def read_exported_ids() -> list[int]:
        lines = (path.read_text().splitlines() for path in tmp_path.rglob("*.csv"))
        return sorted(int(row["id"]) for text in lines for row in csv.DictReader(text))

    (tmp_path / "notes.md").write_text("mine")
    export(spark.range(0, 9, 1, 3), str(tmp_path), CSV)
    failing_df = spark.range(9).where(F.assert_true(F.col("id") < 8, "broken").isNull())
    with pytest.raises(Exception, match="broken"):
        export(failing_df, str(tmp_path), CSV)
    assert read_exported_ids() == list(range(9))
    assert export(spark.range(20, 22, 1, 1), str(tmp_path), CSV).count() == 2
    assert read_exported_ids() == [20, 21]
    assert (
        spark.read.csv(str(tmp_path), header=True, pathGlobFilter="*.csv").count() == 2
    )
    assert (tmp_path / "notes.md").read_text() == "mine"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "\r",
        "\n",
        "\n\n",
        "\x00",
        "a\x00b",
        "\ufeff",
        "x" * 100_000,
    ]
    rows = [(text, 0.1, other) for text in texts for other in texts] + [
        (None, None, None)
    ]
    rows += [("", float("inf"), ""), ("", -1e-300, "")]
    original = create_df(spark, rows, first="string", number="double", last="string")
    table = FolderTable(spark, str(tmp_path), CSV, original.schema)
    table.replace(original)
    assert sorted_rows(table.read()) == sorted_rows(original)


def test_scratch_tables_are_stored_in_checkpoint_folder(spark):
    assert all(
        get_checkpoint_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(unscoped_df))
        assert scoped_df.count() == 3
    assert not any(folders.exists(spark, path) for path in scoped_df.inputFiles())
    assert materialize(unscoped_df).count() == 3


def test_only_scratch_tables_can_be_released(spark, corner_shop):
    source = read_table(spark, corner_shop, "live_rules")
    copy = materialize(source)
    release_materialized(source, copy)
    assert source.count() == 3 and not any(
        folders.exists(spark, p) for p in copy.inputFiles()
    )


def test_schema_error_names_missing_column(spark):
    with pytest.raises(ValueError, match="contacts_master lacks the column customerid"):
        conform_to_schema(spark.range(1), "contacts_master")


def test_normalizes_column_names_and_preserves_string_customer_ids(spark):
    contacts = spark.range(1).selectExpr(
        "int(id) AS ` ID `", "'007' AS customerID", "1 AS extra"
    )
    conformed = conform_to_schema(contacts, "contacts_master")
    assert conformed.dtypes == [("id", "bigint"), ("customerid", "string")]


def test_jdbc_pushes_down_numeric_but_not_string_predicates(spark, database, capsys):
    table = database.table(spark, "categories")
    rows = [(1, "DELIVERY"), (2, "DELIVERY "), (3, "delivery"), (9, "TOYS")]
    table.replace(create_df(spark, rows, id="bigint", name="string"))
    filtered = table.read().where("name != 'DELIVERY' AND id < 9")
    assert sorted_rows(filtered) == rows[1:3]
    filtered.explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThan(id,9)" in plan and "numPartitions=2" in plan


def test_failed_computation_preserves_database_table(spark, database):
    table = database.table(spark, "numbers")
    table.replace(spark.range(3))
    table.append(spark.range(3, 5))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9).where(F.assert_true(F.col("id") < 8, "broken").isNull())
        )
    assert sorted_rows(table.read()) == [(number,) for number in range(5)]
    table.reload(spark.range(0))
    assert table.read().count() == 0
    assert "made-up" not in repr(table)


def test_chunked_and_split_till_files_drop_only_headers(spark, awkward_shop, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    raw = FolderTable(session, str(tmp_path), till_files.RAW_FILE_FORMAT)
    raw.replace(
        till_files.prepare_archive_for_write(
            read_table(session, awkward_shop, "till_exports"), 7
        )
    )
    lines = till_files.TillLines.read(session, *raw.locations())
    assert sorted_rows(lines.valid) == query_rows(
        awkward_shop, "FROM till_lines ORDER BY ALL"
    )
    invalid = query_rows(
        awkward_shop, "SELECT line_text FROM till_records WHERE NOT is_valid"
    )
    assert sorted_rows(lines.invalid, "line_text") == sorted(invalid)


def test_reads_till_file_with_bom_and_no_trailing_newline(spark, tmp_path):
    Path(tmp_path, "a.csv").write_text(
        f"\ufeffheader\n{shops.EDGE_CASE_TILL_LINES[6]}", "utf-8"
    )
    lines = till_files.TillLines.read(spark, str(tmp_path))
    assert sorted_rows(lines.valid) == [("T1", "007", -0.5, '"', "TOYS", " padded ")]
