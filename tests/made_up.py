"""Synthetic test data, including deliberately dirty values and corrupt files."""

import datetime as dt
import io
import random
import zipfile
from math import inf, nan
from pathlib import Path
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.plans.snapshots.versions import REPORT_PREFIX
from tallyworks.sources.tables import SCHEMAS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

PROFIT_HEADER = ["sku", "quantity", "revenue", "profit", "month", "year", "country_id"]


class RawCell(NamedTuple):
    """A worksheet cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


ERROR_CELL = RawCell('t="e"', "<f>1/0</f><v>#DIV/0!</v>")


def make_formula_cell(cached_value: float) -> RawCell:
    return RawCell("", f"<f>A1*2</f><v>{cached_value}</v>")


def build_workbook(
    sheets: dict[str, list[list]], use_shared_strings: bool = True
) -> bytes:
    """Build an xlsx file with its sheet parts numbered in reverse order. ``None`` cells are omitted."""
    return build_zip_archive(build_workbook_parts(sheets, use_shared_strings))


def build_workbook_parts(
    sheets: dict[str, list[list]], use_shared_strings: bool = True
) -> dict[str, str]:
    shared_strings: list[str] = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            text_xml = f'<t xml:space="preserve">{escape(value)}</t>'
            shared_strings.append(f"<si>{text_xml}</si>")
            inline_cell = RawCell('t="inlineStr"', f"<is>{text_xml}</is>")
            value = (
                RawCell('t="s"', f"<v>{len(shared_strings) - 1}</v>")
                if use_shared_strings
                else inline_cell
            )
        elif not isinstance(value, RawCell):
            value = RawCell("", f"<v>{value}</v>")
        return f'<c r="{address}" {value.attributes}>{value.content}</c>'

    def render_row(row_number: int, values: list) -> str:
        cells = (
            render_cell(f"{_column_letters(i)}{row_number}", v)
            for i, v in enumerate(values)
            if v is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    parts = {}
    sheet_entries = []
    relationships = [_build_relationship("s", "sharedStrings", "sharedStrings.xml")]
    for index, (name, rows) in enumerate(sheets.items()):
        target = f"worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(rows, 1)
            if values
        )
        parts[f"xl/{target}"] = _build_xml_part(
            "worksheet", SPREADSHEET_NS, f"<sheetData>{rows_xml}</sheetData>"
        )
        sheet_entries.append(
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="r{index}"/>'
        )
        relationships.append(_build_relationship(f"r{index}", "worksheet", target))
    workbook_relationship = _build_relationship(
        "b", "officeDocument", "xl/workbook.xml"
    )
    return parts | {
        "_rels/.rels": _build_xml_part(
            "Relationships", PACKAGE_NS, workbook_relationship
        ),
        "xl/_rels/workbook.xml.rels": _build_xml_part(
            "Relationships", PACKAGE_NS, "".join(relationships)
        ),
        "xl/workbook.xml": _build_xml_part(
            "workbook", SPREADSHEET_NS, f"<sheets>{''.join(sheet_entries)}</sheets>"
        ),
        "xl/sharedStrings.xml": _build_xml_part(
            "sst", SPREADSHEET_NS, "".join(shared_strings)
        ),
    }


def build_zip_archive(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_report_name(version: str) -> str:
    return f"{REPORT_PREFIX}{version}.xlsx"


def ranking(*rows: list) -> bytes:
    return build_workbook({"Notes": [["about"]], "Shop Ranking": list(rows)})


def build_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            build_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables dominated by nulls, duplicates, boundary values and invalid data."""
    rng = random.Random(seed)
    return (
        _generate_profit_tables(rng)
        | _generate_claim_tables(rng)
        | _generate_employee_tables(rng)
        | _generate_model_tables(rng)
        | {"workbook_files": _generate_uploads(rng) + _generate_downloads(rng)}
    )


_SKUS = ["A", "B", "B", "007", "7", "é", "", "C", "D", "E", None, None]
_AMOUNTS = [
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    -40.5,
    0.25,
    12.5,
    99.0,
    600.0,
    1500.0,
    90000.0,
]
_QUANTITIES = [None, nan, inf, 0.0, -1.0, -2.5, 0.5, 1.0, 1.0, 2.0, 2.75, 3.0, 20.0]


def _sample_rows(rng: random.Random, count: int, *column_choices) -> list[tuple]:
    return [
        tuple(rng.choice(values) for values in column_choices) for _ in range(count)
    ]


def _with_unique_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prepend a unique ID to each row. IDs are unsorted, non-contiguous and may be negative."""
    ids = rng.sample(range(-5, 2 * len(rows)), len(rows))
    return [(row_id, *row) for row_id, row in zip(ids, rows)]


def _generate_profit_tables(rng: random.Random) -> dict[str, list[tuple]]:
    months = [
        (2024, 10),
        (2024, 12),
        (2025, 1),
        (2025, 2),
        (2025, 4),
        (2025, 5),
        (2025, 7),
    ]
    days = [dt.date(*month, day) for month in months for day in (1, 10, 11, 20, 21, 28)]
    boundary_times = (dt.time.min, dt.time.max)
    arrival_times = [
        dt.datetime.combine(day, time) for day in days for time in boundary_times
    ]
    measures = [_QUANTITIES, _AMOUNTS, _QUANTITIES, _AMOUNTS, _AMOUNTS]
    key_choices = [[None, 1, 1, 1, *range(1, 15)], [None, 1, 1, 2, 2, -3]]
    sales = _sample_rows(
        rng, 1500, *key_choices, [None, *days], *measures, arrival_times
    )
    period_choices = [
        [None, 0, 13, 12, *range(1, 13)],
        [None, 25, 20244, 2024, *[2025] * 6],
    ]
    sheet_rows = _sample_rows(
        rng,
        400,
        [*_SKUS, "a", "A "],
        _QUANTITIES,
        _AMOUNTS,
        _AMOUNTS,
        *period_choices,
        key_choices[1],
    )
    rate_keys = dict.fromkeys(_sample_rows(rng, 300, days, range(1, 15), [1, 2, -3]))
    rates = _sample_rows(rng, len(rate_keys), _QUANTITIES, [*_AMOUNTS, 300.0])
    levels = _sample_rows(rng, len(_SKUS), [None, 1, 2, 3, 4], [None, 1, 1, 2])
    return {
        "products": [
            (n, sku, *level) for n, (sku, level) in enumerate(zip(_SKUS, levels), 1)
        ],
        "sales_dashboard": sales + sales[:100],
        "profit_sheet": [
            (f"w{n % 23}", f"s{n % 3}", n, *row) for n, row in enumerate(sheet_rows)
        ],
        "stored_unit_profit": [(*key, *rate) for key, rate in zip(rate_keys, rates)],
    }


def _generate_claim_tables(rng: random.Random) -> dict[str, list[tuple]]:
    order_ids = [
        "A",
        "A ",
        "a",
        "007",
        "7",
        "A_1",
        "",
        "é",
        *(f"O{n}" for n in range(40)),
    ]
    timestamps = [
        None,
        dt.datetime(2025, 3, 9, 2, 30),
        dt.datetime(2024, 12, 31, 23, 59, 59),
    ]
    dates = [
        None,
        "",
        "soon",
        "2025-3-9",
        " 2025-04-01 ",
        "3/10/2025",
        "2025-02-30",
        "2024-2-29",
    ]
    dates += [
        "2025-05-06 7:8:9",
        "2025-05-06 24:00:00",
        "13/1/2025",
        "0000-01-01",
        "1500-03-01",
    ]
    amounts = [None, "", "nan", "12d", "$5", "1,250.00", "1e999"]
    amounts += [" -4.5 ", ".5", "5.", "1.2E+02", "-0"]
    claim_types = [
        None,
        "",
        "Damaged Item",
        "Damaged Item",
        "Missing Item",
        "missing item",
        "Other",
    ]
    reasons = [None, "", "null", " a, b ", 'said "no"\\', "one\ntwo\r\nthree\r"]
    reasons += ["📦", "long " * 8000]
    claims = _sample_rows(
        rng,
        250,
        [None, "unknown", *["A"] * 20, *order_ids],
        dates,
        [None, "Logistics", "Billing"],
        claim_types,
        amounts,
        [None, "", "Inflow", "inflow"],
        amounts,
        reasons,
    )
    orders = _sample_rows(
        rng, len(order_ids) - 1, [None, 0, 1, 1, 1, 2, -1], timestamps
    )
    return {
        "market_orders": [
            ("A", 1, timestamps[1]),
            *((key, *row) for key, row in zip(order_ids[1:], orders)),
        ],
        "claim_sheet": _with_unique_ids(
            rng, [*claims, *rng.choices(claims, k=120), (None,) * 8]
        ),
    }


def _generate_employee_tables(rng: random.Random) -> dict[str, list[tuple]]:
    ages = [None, 18, 24, 25, 33, 34, 35, 43, 44, 45, 53, 54, 70]
    attrition_flags = [None, "", "yes", "Yes ", "Yes", "Yes", "No", "No", "No"]
    ratings = [None, 1, 2, 3, 4, 4]
    employee_ids = [3, 3, 3, *range(-5, 620)]
    incomes = [None, 0, 9000, 9000, *range(100, 130)]
    departments = [None, "", "Ops", "ops"]
    employees = _sample_rows(
        rng,
        300,
        ages,
        attrition_flags,
        incomes,
        [None, 0, 1, 9],
        ratings,
        ratings,
        departments,
    )
    return {
        "general_data": _with_unique_ids(rng, employees),
        "employee_survey_data": _sample_rows(
            rng, 1200, employee_ids, ratings, ratings, [None, "", "fine"]
        ),
        "manager_survey_data": _sample_rows(rng, 1200, employee_ids, ratings, ratings),
    }


def _generate_model_tables(rng: random.Random) -> dict[str, list[tuple]]:
    prices = [
        None,
        nan,
        inf,
        *(float(price) for price in range(90_000, 400_000, 30_000)),
    ]
    areas = [None, 0, *range(500, 3000, 250)]
    years = [None, *range(2015, 2021)]
    tenures = [None, 0, 3, 11, 12, 30, 140]
    monthly_spends = [None, -5, 20, 50, 51, 80, 9000]
    houses = _sample_rows(rng, 203, areas, years, prices)
    subscribers = _sample_rows(rng, 301, tenures, monthly_spends)
    return {
        "houses": _with_unique_ids(rng, houses),
        "subscribers": _with_unique_ids(rng, subscribers),
    }


def _generate_uploads(rng: random.Random) -> list[tuple]:
    numeric_choices = [
        None,
        ERROR_CELL,
        "tbd",
        "",
        "3",
        "-1.5",
        0,
        2,
        4.25,
        "1E+3",
        900,
        make_formula_cell(7.5),
    ]
    choices_by_column = {
        "sku": [*_SKUS, 7, "A ", ERROR_CELL],
        "month": [None, 0, 2.5, "3", "4.0", *range(1, 13)],
        "year": [None, 25, "2025", 2024, 2025, 2025, 2025],
        "country_id": [None, 1e30, 1, 1, 2, 2, -3],
    }

    def generate_sheet() -> list[list]:
        header = rng.sample([*PROFIT_HEADER, "note", "profit", None], 10)
        rows = _sample_rows(
            rng, 8, *(choices_by_column.get(name, numeric_choices) for name in header)
        )
        return [header, *map(list, rows), [], [None] * 10 + ["aside"]]

    workbooks = [
        build_workbook(
            {"One": generate_sheet(), "Two & more": generate_sheet()}, n % 2 == 0
        )
        for n in range(12)
    ]
    workbooks += [
        b"",
        workbooks[0][:-30],
        build_workbook(
            {"Good": generate_sheet(), "Bad": [["SKU", *PROFIT_HEADER[1:]]]}
        ),
        build_workbook({"Good": generate_sheet(), "Blank": []}),
        build_workbook({"Late header": [[], *generate_sheet()]}),
    ]
    arrival_time = dt.datetime(2025, 5, 1)
    return [
        ("profit_uploads", f"upload {n}.xlsx", arrival_time, workbook)
        for n, workbook in enumerate(workbooks)
    ]


def _generate_downloads(rng: random.Random) -> list[tuple]:
    def generate_content() -> bytes:
        ranks = [1, 2, 3, "02", "-", 10**10]
        shops = ["North", "North ", "Süd", None]
        metric_values = [
            None,
            "-",
            ERROR_CELL,
            0,
            10.5,
            "20",
            35.25,
            make_formula_cell(80),
        ]
        rows = _sample_rows(
            rng, 6, ranks, shops, [None, "Coast"], metric_values, [None, 4]
        )
        valid_workbook = ranking(
            ["Title"], [], ["Rank", "Shop"], *map(list, rows), [None, "All", None, 9]
        )
        misnamed_sheet_workbook = build_workbook(
            {"Shop ranking": [[1, "North", None, 5]]}
        )
        return rng.choice(
            [
                b"",
                valid_workbook[:200],
                misnamed_sheet_workbook,
                ranking(),
                *[valid_workbook] * 8,
            ]
        )

    days = ["2025.03.08", "2025.03.09", "2025.03.10"]
    copy_suffixes = [
        "",
        " ()",
        " (0)",
        " (1)",
        "(1)",
        "\t (02)",
        " (9)",
        " (10)",
        " (4096)",
        " (9000)",
    ]
    times_of_day = [
        (0, 0, 10),
        (2, 30, 0),
        (2, 45, 0),
        (3, 30, 0),
        (17, 11, 20),
        (17, 11, 20, 1),
    ]
    times_of_day += [(17, 14, 0), (17, 18, 0), (17, 18, 1), (23, 59, 59)]
    timestamps = [
        dt.datetime(2025, 3, day, *time_parts)
        for day in (8, 9, 11)
        for time_parts in times_of_day
    ]
    report_names = [
        make_report_name(day + suffix) for day in days for suffix in copy_suffixes
    ]
    invalid_versions = ("2025.02.30", "2025-03-09", f"2025.03.09 ({10**18})")
    invalid_names = [make_report_name(version) for version in invalid_versions]
    invalid_names += [
        "notes.txt",
        f"Copy of {report_names[0]}",
        f"{report_names[0]}\n",
        report_names[0].upper(),
    ]
    files = [
        ("only strangers", name, timestamps[0], generate_content())
        for name in invalid_names
    ]
    for folder in ("east", "west", "late start", "south"):
        for index, name in enumerate(report_names):
            if rng.random() < 0.75 and (folder != "late start" or index > 5):
                arrival_time = rng.choice(
                    timestamps[index : index + rng.choice([1, 1, 2, 9])]
                )
                files.append((folder, name, arrival_time, generate_content()))
    return rng.sample(files, len(files))


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _build_xml_part(root_tag: str, namespace: str, content: str) -> str:
    return f'<{root_tag} xmlns="{namespace}" xmlns:r="{RELATIONSHIPS_NS}">{content}</{root_tag}>'


def _build_relationship(rel_id: str, rel_type: str, target: str) -> str:
    return f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
