"""Test the output that jobs write, including on reruns and after failures."""

import logging
import re
import shutil
from datetime import datetime

import pytest

from tests.comparison import sorted_rows
from tillwise import FolderTable, Thresholds
from tillwise.plans import (
    audits,
    exports,
    maintenance,
    till,
)
from tillwise.sources.shop import read_table
from tillwise.sources.till_files import HEADER

RUN_TIME = datetime(2025, 3, 2, 1, 30)
AUDIT_TIMESTAMP = "2025-03-02 01:30:00"


@pytest.fixture
def live_table(spark, corner_shop, tmp_path):
    table = FolderTable(spark, str(tmp_path / "rules"))
    table.replace(read_table(spark, corner_shop, "live_rules"))
    return table


def test_sale_changes_merge_is_idempotent(spark, awkward_shop, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    table.replace(read_table(spark, awkward_shop, "sales_master"))
    first = sorted_rows(maintenance.sale_changes_merge(spark, awkward_shop, table))
    assert (
        sorted_rows(maintenance.sale_changes_merge(spark, awkward_shop, table)) == first
    )


def test_resumes_only_from_complete_snapshot(spark, corner_shop, tmp_path):
    partial_file = tmp_path / "0000000001-full-0" / "part-0.csv"
    partial_file.parent.mkdir()
    # Simulate a snapshot that was truncated mid-line.
    partial_file.write_text(
        "customerid,product_id,category,order_id,line_count\n1,A,FO"
    )
    first = sorted_rows(
        exports.facts_snapshot_resume(spark, corner_shop, str(tmp_path))
    )
    assert len(first) == 9
    assert (
        sorted_rows(
            exports.facts_snapshot_resume(spark, "/no/such/source", str(tmp_path))
        )
        == first
    )


def test_exported_files_have_header_and_ascending_ids(spark, corner_shop, tmp_path):
    for _ in range(2):
        assert exports.rule_table_export(spark, corner_shop, str(tmp_path)).count() == 3
    (output_file,) = tmp_path.glob("*.csv")
    assert output_file.read_text().splitlines()[:2] == [
        "id,if_bought,then_also,created_at,updated_at",
        "3,B,A,,",
    ]


def test_rule_lines_are_written_as_text(spark, corner_shop, tmp_path):
    exports.rule_text_lines(spark, corner_shop, str(tmp_path))
    (output_file,) = tmp_path.glob("*.txt")
    assert output_file.read_text() == "[B],A\n[B],A\n[A, Z],B\n"


def test_dropped_and_invalid_lines_are_quarantined(spark, awkward_shop, tmp_path):
    counts = dict(
        sorted_rows(
            audits.line_drop_audit(spark, awkward_shop, str(tmp_path / "dropped"))
        )
    )
    quarantine = FolderTable(spark, str(tmp_path / "dropped")).read()
    assert quarantine.count() == sum(counts.values()) - counts["mined"]

    for _ in range(2):
        cleaned = till.csv_clean_to_facts(spark, awkward_shop, str(tmp_path))
    invalid = sorted_rows(spark.read.parquet(str(tmp_path / "invalid")), "line_text")
    assert invalid.count(("T2,C-7,1,P03,TOYS",)) == 1
    assert (
        spark.read.csv(str(tmp_path / "processed"), header=True).count()
        == cleaned.count()
    )


def test_validates_raw_folder_without_modifying_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    valid = ["T1,7,1,P01,TOYS,x"] * 99
    files = {
        "in box/a+b.csv": "\r\n".join(
            [" ,".join(HEADER), *valid, "", *valid, 'T1,7,1,"P,TOYS,x']
        ),
        "other.csv": "Drawer, Shift\n1,2\n",
    }
    folder = tmp_path / "raw files"
    (folder / "in box").mkdir(parents=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    report = till.csv_reject_report(session, "/no/such/source", raw_folder=str(folder))
    assert sorted_rows(report, "file_name", "position", "reason") == [
        ("in box/a+b.csv", 101, "blank"),
        ("in box/a+b.csv", 201, "bad_quoting"),
        ("other.csv", 1, "wrong_header"),
        ("other.csv", 2, "wrong_header"),
    ]
    assert sorted_rows(
        till.csv_header_check(session, "/no/such/source", str(folder))
    ) == [
        ("in box/a+b.csv", list(HEADER), True, 198, 2),
        ("other.csv", ["Drawer", "Shift"], False, 0, 1),
    ]
    assert all(
        (folder / name).read_bytes() == text.encode() for name, text in files.items()
    )


def test_large_archived_file_is_restored_in_chunks(spark, tmp_path, monkeypatch):
    # Synthetic till lines with non-contiguous line numbers that span 12 chunks.
    texts = [",".join(HEADER), *["T1,7,1,P01,TOYS,x", "T2,7,1,P02,TOYS,y", ""] * 15]
    archive = [("long file.csv", 1 + 250_000 * i, text) for i, text in enumerate(texts)]
    archive += [("other.csv", 1, "Drawer, Shift"), ("other.csv", 2_000_000, texts[1])]
    table = spark.createDataFrame(
        archive, "file_name string, line_no long, line_text string"
    )
    table.write.parquet(str(tmp_path / "till_exports.parquet"))
    chunk_sizes = []
    numbered_lines = till.numbered_lines

    def record_chunk_sizes(session, folder):
        line_counts = session.read.text(folder).groupBy("_metadata.file_path").count()
        chunk_sizes.extend(row["count"] for row in line_counts.collect())
        return numbered_lines(session, folder)

    monkeypatch.setattr(till, "numbered_lines", record_chunk_sizes)
    report = till.csv_reject_report(spark, str(tmp_path))
    assert sorted(sorted_rows(report, "file_name", "position", "reason")) == [
        *(("long file.csv", position, "blank") for position in range(4, 47, 3)),
        ("other.csv", 1, "wrong_header"),
        ("other.csv", 2, "wrong_header"),
    ]
    assert (max(chunk_sizes), sum(chunk_sizes)) == (4, len(archive))
