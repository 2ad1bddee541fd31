"""DuckDB reference SQL for queries that only parse file names, as DuckDB cannot read workbooks."""

from tallyworks.plans.snapshots.versions import REPORT_PREFIX

SCAN_REPORT_FILES = rf"""
WITH named AS (
    SELECT *, regexp_extract(
        file_name,
        '^{REPORT_PREFIX}(\d\d\d\d\.\d\d\.\d\d)(?:[[:space:]]*\((\d{{0,18}})\))?\.xlsx$',
        ['day', 'number']) AS parts
    FROM workbook_files
)
SELECT folder, file_name, CAST(try_strptime(parts.day, '%Y.%m.%d') AS DATE) AS report_date,
       coalesce(TRY_CAST(parts.number AS BIGINT), 0) AS copy_no, modified_at
FROM named WHERE year(report_date) > 0
"""

LATEST_REPORT_FILE = f"""
SELECT DISTINCT ON (folder) folder, file_name, report_date, copy_no FROM ({SCAN_REPORT_FILES})
ORDER BY folder, report_date DESC, copy_no DESC, file_name
"""
