"""Tests for decoding xlsx files and reading them from folders. The corrupt files are synthetic."""

import datetime as dt
import os
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col
from tallyworks.plans.profit.sheets import scan_profit_workbooks
from tallyworks.plans.snapshots.rankings import scan_ranking_sheets
from tallyworks.plans.snapshots.versions import get_latest_reports, list_reports
from tallyworks.sources.workbooks import decode_workbooks
from tallyworks.sources.xlsx import read_sheets
from tests.made_up import (
    ERROR_CELL,
    SPREADSHEET_NS,
    RawCell,
    build_zip_archive,
    make_formula_cell,
    ranking,
    build_workbook,
    build_workbook_parts,
)


@pytest.mark.parametrize("shared", [True, False])
def test_preserves_cell_positions_and_exact_text(shared):
    rows = [
        [" a&b ", None, "007"],
        [],
        [ERROR_CELL, ""],
        [make_formula_cell(2.5), ERROR_CELL, 1, ""],
    ]
    content = build_workbook({"First": rows, "Wide": [[None] * 27 + ["x"]]}, shared)
    wide_sheet = ("Wide", [(1, [None] * 27 + ["x"])])
    first_sheet = ("First", [(1, [" a&b ", None, "007"]), (4, ["2.5", None, "1"])])
    assert read_sheets(content) == [first_sheet, wide_sheet]
    assert read_sheets(content, only="Wide") == [wide_sheet]
    assert read_sheets(content, only="wide") == []


def test_reads_uncommon_cell_types():
    rich_text_xml = (
        "<is><r><rPr><b/></rPr><t>bo</t></r><r><t>ld</t></r><rPh><t>hint</t></rPh></is>"
    )
    expected_by_cell = {
        RawCell('t="inlineStr"', rich_text_xml): "bold",
        RawCell('t="str"', "<f>A1</f><v>worked out</v>"): "worked out",
        RawCell('t="b"', "<v>1</v>"): "TRUE",
        RawCell('s="3"', ""): None,
        RawCell("", "<f>A1</f>"): None,
        RawCell("", "<v>1.50E+3</v>"): "1.50E+3",
        "a_x000D_b_x005F_x000D_": "a\rb_x000D_",
    }
    assert read_sheets(build_workbook({"S": [list(expected_by_cell)]})) == [
        ("S", [(1, list(expected_by_cell.values()))])
    ]


def test_handles_absolute_targets_namespace_prefixes_and_implicit_positions():
    parts = build_workbook_parts({"S": []})
    rels_path = "xl/_rels/workbook.xml.rels"
    parts[rels_path] = parts[rels_path].replace('Target="', 'Target="/xl/')
    parts["xl/worksheets/sheet1.xml"] = (
        f'<x:worksheet xmlns:x="{SPREADSHEET_NS}"><x:sheetData><x:row/>'
        "<x:row><x:c/><x:c><x:v>5</x:v></x:c></x:row></x:sheetData></x:worksheet>"
    )
    assert read_sheets(build_zip_archive(parts)) == [("S", [(2, [None, "5"])])]


def test_pickled_decoder_runs_without_package_installed(tmp_path):
    payload = cloudpickle.dumps((read_sheets, build_workbook({"S": [["x"]]})))
    script = "import pickle, sys; read, file = pickle.load(sys.stdin.buffer); print(read(file))"
    stdout = subprocess.check_output(
        [sys.executable, "-Ic", script], input=payload, cwd=tmp_path
    )
    assert stdout.strip() == b"[('S', [(1, ['x'])])]"


def test_corrupt_files_return_error_and_null_sheets(table):
    parts = build_workbook_parts({"Wanted": [["x"]], "Other": [["y"]]})
    target_path = "xl/worksheets/sheet2.xml"
    other_path = "xl/worksheets/sheet1.xml"
    corrupt_files = [
        b"",
        b"plain text",
        build_zip_archive(parts)[:-9],
        build_zip_archive({"readme.txt": "an archive, but no workbook"}),
        build_zip_archive(
            {name: text for name, text in parts.items() if name != other_path}
        ),
        build_zip_archive(parts | {target_path: parts[target_path][:-20]}),
        build_zip_archive(
            parts | {target_path: parts[target_path].replace("<v>0</v>", "<v>99</v>")}
        ),
        build_zip_archive(
            parts
            | {
                target_path: parts[target_path].replace(
                    '<row r="1"', f'<row r="{10**30}"'
                )
            }
        ),
    ]
    decoded_df = decode_workbooks(
        table("content binary", [(content,) for content in corrupt_files]), "Wanted"
    )
    assert [(bool(row.error), row.sheets) for row in decoded_df.collect()] == [
        (True, None)
    ] * 8


@pytest.mark.parametrize(("count", "cell_bytes"), [(5_000, 1), (100, 400_000)])
def test_decoder_memory_per_task_is_bounded(spark, monkeypatch, count, cell_bytes):
    # Stub reader: returns one row whose row number is the task's allocated Arrow memory in bytes.
    def fake_read_sheets(content, only):
        return [(content.decode(), [(pa.total_allocated_bytes(), ["x" * cell_bytes])])]

    monkeypatch.setattr("tallyworks.sources.xlsx.read_sheets", fake_read_sheets)
    content = col("id").cast("string").cast("binary")
    decoded_df = decode_workbooks(
        spark.range(count, numPartitions=1).withColumn("content", content)
    )
    rows = decoded_df.selectExpr(
        "id", "sheets[0].sheet", "sheets[0].rows[0].row_no"
    ).collect()
    assert [row[:2] for row in rows] == [(n, str(n)) for n in range(count)]
    allocated_bytes = [row[2] for row in rows]
    assert max(allocated_bytes) - min(allocated_bytes) < 1_000_000 + 25 * cell_bytes
