"""Slow, simple pure-Python reference implementations that share no code with the workbook jobs."""

import datetime as dt
import html
import io
import re
import zipfile
from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import pyarrow.parquet as pq

from tallyworks.plans.snapshots.versions import REPORT_PREFIX
from tests.made_up import PROFIT_HEADER


@dataclass
class ReportFile:
    folder: str
    name: str
    landed: dt.datetime
    size: int
    version: tuple[dt.date, int] | None
    sheets: dict[str, dict[int, list]] | None

    @property
    def ranking(self) -> list[tuple[int, list]]:
        return list((self.sheets or {}).get("Shop Ranking", {}).items())

    @property
    def failure(self) -> str | None:
        if self.sheets is None:
            return "unreadable"
        return None if "Shop Ranking" in self.sheets else "no sheet"


@cache
def files(tables: str) -> list[ReportFile]:
    rows = (
        row.values()
        for row in pq.read_table(f"{tables}/workbook_files.parquet").to_pylist()
    )
    return [
        ReportFile(
            folder,
            name,
            modified_at,
            len(content),
            _version(name),
            _parse_sheets(content),
        )
        for folder, name, modified_at, content in rows
    ]


def group_reports_by_folder(tables: str) -> list[list[ReportFile]]:
    reports_by_folder = defaultdict(list)
    for file in files(tables):
        if file.version:
            reports_by_folder[file.folder].append(file)
    return list(reports_by_folder.values())


def get_latest_report(reports: list[ReportFile]) -> ReportFile | None:
    return max(
        sorted(reports, key=lambda f: f.name), key=lambda f: f.version, default=None
    )


def get_captured_reports(tables: str) -> list[ReportFile]:
    return [
        file
        for reports in group_reports_by_folder(tables)
        for file in reports
        if all(
            other.version < file.version
            for other in reports
            if (other.landed, other.name) < (file.landed, file.name)
        )
    ]


def expected_current_ranking(tables: str) -> list[tuple]:
    latest_reports = (
        get_latest_report([f for f in reports if f.ranking])
        for reports in group_reports_by_folder(tables)
    )
    return [
        (f.folder, f.name, *f.version, *row)
        for f in latest_reports
        if f
        for row in f.ranking
    ]


def polls(tables: str) -> list[tuple[str, str, ReportFile | None]]:
    result = []
    for reports in group_reports_by_folder(tables):
        for day in {file.landed.date() for file in reports}:
            poll_time = dt.datetime.combine(day, dt.time(17, 11))
            while poll_time.time() < dt.time(17, 19):
                visible_reports = [
                    f
                    for f in reports
                    if f.landed <= poll_time + dt.timedelta(seconds=20)
                ]
                result.append(
                    (
                        reports[0].folder,
                        format_timestamp(poll_time),
                        get_latest_report(visible_reports),
                    )
                )
                poll_time += dt.timedelta(seconds=80)
    return result


def expected_hourly_sales(tables: str) -> list[tuple]:
    def is_valid_row(cells: list) -> bool:
        return (
            bool(re.fullmatch("[0-9]+", cells[0] or ""))
            and number(cells[3]) is not None
        )

    result = []
    for key, shop_rows in _collect_shop_rows(tables, is_valid_row).items():
        gross_by_hour = {
            file.landed.replace(minute=0, second=0, microsecond=0): number(cells[3])
            for file, cells in shop_rows
        }
        previous_gross = 0.0
        for hour, gross in sorted(gross_by_hour.items()):
            result.append((*key, hour, gross, gross - previous_gross))
            previous_gross = gross
    return result


def expected_rank_changes(tables: str) -> list[tuple]:
    def is_valid_row(cells: list) -> bool:
        return bool(re.fullmatch("[0-9]{1,9}", cells[0] or ""))

    result = []
    for key, shop_rows in _collect_shop_rows(tables, is_valid_row).items():
        ranks = [int(cells[0]) for _, cells in shop_rows]
        num_changes = sum(a != b for a, b in pairwise(ranks))
        result.append((*key, len(ranks), ranks[0], ranks[-1], min(ranks), num_changes))
    return result


def expected_profit_rows(tables: str) -> tuple[list[tuple], list[str]]:
    """Return the typed rows of valid uploads and the file names of rejected uploads."""
    rows, rejected_files = [], []
    for file in files(tables):
        if file.folder != "profit_uploads":
            continue
        sheets = file.sheets
        if sheets is None or any(
            set(PROFIT_HEADER) - set(s.get(1, [])) for s in sheets.values()
        ):
            rejected_files.append(file.name)
            continue
        for name, sheet in sheets.items():
            for row_no, cells in sheet.items():
                sku, *raw_values = (
                    (cells + [None] * 99)[sheet[1].index(h)] for h in PROFIT_HEADER
                )
                values = [
                    sku,
                    *map(number, raw_values[:3]),
                    *map(_parse_integer, raw_values[3:]),
                ]
                if row_no > 1 and values != [None] * 7:
                    rows.append((file.name, name, row_no, *values))
    return rows, rejected_files


def format_timestamp(timestamp: dt.datetime) -> str:
    return timestamp.strftime("%Y-%m-%d %H:%M:%S")


def number(text: str | None) -> float | None:
    try:
        return float(text) if re.fullmatch("[-+.eE0-9]+", text or "") else None
    except ValueError:
        return None


def _parse_integer(text: str | None) -> int | None:
    value = number(text)
    return (
        int(value)
        if value is not None and value.is_integer() and abs(value) < 2**63
        else None
    )


def _collect_shop_rows(tables: str, is_valid_row) -> dict[tuple, list]:
    """Return each captured report's first valid row per (folder, day, shop), in copy order."""
    shop_rows = defaultdict(list)
    for file in sorted(get_captured_reports(tables), key=lambda f: f.version):
        rows = [cells + [None] * 4 for _, cells in reversed(file.ranking)]
        for shop, cells in {
            c[1]: c for c in rows if c[1] is not None and is_valid_row(c)
        }.items():
            shop_rows[file.folder, file.version[0], shop].append((file, cells))
    return shop_rows


def _version(name: str) -> tuple[dt.date, int] | None:
    if not (name.startswith(REPORT_PREFIX) and name.endswith(".xlsx")):
        return None
    version_text = name[len(REPORT_PREFIX) : -len(".xlsx")]
    copy_match = re.fullmatch(r"(\s*\((\d{0,18})\))?", version_text[10:], re.ASCII)
    try:
        return copy_match and (
            dt.datetime.strptime(version_text[:10], "%Y.%m.%d").date(),
            int(copy_match[2] or 0),
        )
    except ValueError:
        return None


def _parse_sheets(content: bytes) -> dict[str, dict[int, list]] | None:
    """Parse a workbook with regular expressions, which is sufficient for the test data."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    targets = dict(
        re.findall(' Id="(.*?)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )
    sheets = {}
    for name, rel_id in re.findall(
        '<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"]
    ):
        rows = sheets[html.unescape(name)] = {}
        cells = re.findall(
            r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{targets[rel_id]}"]
        )
        for letter, row_no, attrs, body in cells:
            value = _strip_xml(
                shared_strings[int(_strip_xml(body))] if '"s"' in attrs else body
            )
            if value and '"e"' not in attrs:
                row = rows.setdefault(int(row_no), [])
                row += [None] * (ord(letter) - ord("A") - len(row)) + [value]
    return sheets


def _strip_xml(xml: str) -> str:
    return html.unescape(re.sub("<f>.*?</f>|<.*?>", "", xml))
