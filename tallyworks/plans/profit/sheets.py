"""Read and validate the manually maintained monthly profit sheets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, min_by

from tallyworks.functions.columns import as_column
from tallyworks.functions.dates import month_from_parts
from tallyworks.functions.labels import first_matching_label
from tallyworks.functions.numbers import finite, parse_decimal, parse_integer, unit_rate
from tallyworks.operators.checks import (
    check_references,
    check_unique_keys,
    find_duplicate_keys,
    raise_on_findings,
    with_copies,
)
from tallyworks.operators.joins import lookup_join
from tallyworks.sources.files import file_label, payload, spread
from tallyworks.sources.workbooks import (
    WorkbookScan,
    decode_workbooks,
    scan_sheets_with_headers,
)
from tallyworks.workspace import checkpoint_dataframe

# A row's source location and its business key. The key must be unique across all workbooks.
ROW_ADDRESS = ("workbook", "sheet", "row_no")
SHEET_KEY = ("sku", "month", "year", "country_id")

# Required sheet headers, mapped to their cell parsers.
SHEET_COLUMNS = {
    "sku": as_column,
    "quantity": parse_decimal,
    "revenue": parse_decimal,
    "profit": parse_decimal,
    "month": parse_integer,
    "year": parse_integer,
    "country_id": parse_integer,
}


@dataclass(frozen=True)
class CheckedSheet:
    """Validated sheet rows with their product and month. Invalid rows have a reject ``reason``."""

    rows: DataFrame

    def accepted(self) -> DataFrame:
        """Return the valid rows as monthly rates, one per product, country and ``date``."""
        return self.rows.filter(col("reason").isNull()).select(
            "product_id",
            "country_id",
            "date",
            "group_id",
            "brand_id",
            finite("quantity").alias("quantity"),
            finite(unit_rate("profit", "quantity")).alias("unit_profit"),
        )

    def rejected(self) -> DataFrame:
        """Return the invalid rows with their source location, key and first failed check."""
        invalid_df = self.rows.filter(col("reason").isNotNull())
        return invalid_df.select(*ROW_ADDRESS, *SHEET_KEY, "reason")

    def findings(self) -> dict[str, DataFrame]:
        """Return the validation failures that the sheet owners need to fix, by category."""
        duplicates_df = self.rows.filter(col("copies") > 1)
        unknown_sku_df = self.rows.filter(col("product_id").isNull())
        invalid_key_df = self.rows.filter(_has_invalid_key())
        return {
            "Repeated keys": duplicates_df.select(*SHEET_KEY, "copies").distinct(),
            "Unknown SKUs": unknown_sku_df.select("sku").distinct(),
            "Rows without a valid month or country": invalid_key_df.select(
                *ROW_ADDRESS, *SHEET_KEY
            ),
        }

    def revised_by(self, uploads: "CheckedSheet") -> "CheckedSheet":
        """Return a new sheet with valid uploaded rows upserted, replacing all rows with their key.

        A row's validity depends only on rows with the same key, so no revalidation is needed.
        """
        valid_uploads_df = uploads.rows.filter(col("reason").isNull())
        unchanged_df = lookup_join(
            self.rows, valid_uploads_df.select(*SHEET_KEY), SHEET_KEY, "left_anti"
        )
        return CheckedSheet(
            checkpoint_dataframe(
                unchanged_df.unionByName(valid_uploads_df, allowMissingColumns=True)
            )
        )


# Jobs that use the same sheet and product catalogue can reuse one validation result.
Sheet = DataFrame | CheckedSheet


def scan_profit_workbooks(files: DataFrame) -> WorkbookScan:
    """Parse all sheets of the uploaded files into one typed DataFrame and list rejected files.

    ``files`` is a DataFrame of files, such as the one returned by ``read_folder``.
    """
    uploads_df = spread(
        files.select(file_label(files).alias("workbook"), payload(files)), files
    )
    return scan_sheets_with_headers(
        checkpoint_dataframe(decode_workbooks(uploads_df)), SHEET_COLUMNS, ["workbook"]
    )


def select_product_columns(products: DataFrame) -> DataFrame:
    """Select the product columns, renamed to match the sheet and sales schemas."""
    return products.select(
        col("id").alias("product_id"),
        col("product_sku").alias("sku"),
        "group_id",
        "brand_id",
    )


def deduplicate_products_by_sku(products: DataFrame) -> DataFrame:
    """Return one product per SKU, keeping the one with the lowest id."""
    return (
        select_product_columns(products)
        .groupBy("sku")
        .agg(
            F.min("product_id").alias("product_id"),
            min_by("group_id", "product_id").alias("group_id"),
            min_by("brand_id", "product_id").alias("brand_id"),
        )
    )


def validate_sheet(sheet: Sheet, products: DataFrame) -> CheckedSheet:
    """Validate each row once. All rows with a duplicate key are rejected, as any could be wrong."""
    if isinstance(sheet, CheckedSheet):
        return sheet
    reason = first_matching_label(
        {
            "repeated key": col("copies") > 1,
            "unknown sku": col("product_id").isNull(),
            "bad month": col("date").isNull(),
            "no country": col("country_id").isNull(),
        }
    )
    joined_df = lookup_join(
        with_copies(sheet, SHEET_KEY), deduplicate_products_by_sku(products), ["sku"]
    )
    validated_df = joined_df.withColumn("date", sheet_month()).withColumn(
        "reason", reason
    )
    return CheckedSheet(checkpoint_dataframe(validated_df))


def duplicate_keys(sheet: DataFrame, strict: bool = False) -> DataFrame:
    """Return rows with a duplicate (SKU, month, year, country) key. If ``strict``, raise on any."""
    if strict:
        raise_on_findings({"Repeated keys": find_duplicate_keys(sheet, SHEET_KEY)})
    return check_unique_keys(sheet.select(*ROW_ADDRESS, *SHEET_KEY), SHEET_KEY)


def find_unknown_skus(
    sheet: DataFrame, products: DataFrame, strict: bool = False
) -> DataFrame:
    """Return SKUs missing from the catalogue, with usage counts. If ``strict``, raise on any."""
    sku_counts = sheet.groupBy("sku").agg(
        count("*").alias("sheet_rows"), count_distinct("workbook").alias("workbooks")
    )
    unknown_sku_df = check_references(
        sku_counts, select_product_columns(products), ["sku"]
    )
    if strict:
        raise_on_findings({"Unknown SKUs": unknown_sku_df})
    return unknown_sku_df


def validate_workbooks(sheet: DataFrame, products: DataFrame) -> DataFrame:
    """Validate each workbook independently, returning failed row counts and a ``passed`` flag."""
    key_counts = sheet.groupBy("workbook", *SHEET_KEY).agg(count("*").alias("copies"))
    failure_conditions = {
        "duplicate_rows": col("copies") > 1,
        "unknown_sku_rows": col("product_id").isNull(),
        "bad_key_rows": _has_invalid_key(),
    }
    failure_counts = (
        F.sum(col("copies") * failure_conditions[name].cast("int")).alias(name)
        for name in failure_conditions
    )
    return (
        lookup_join(key_counts, deduplicate_products_by_sku(products), ["sku"])
        .groupBy("workbook")
        .agg(F.sum("copies").alias("num_rows"), *failure_counts)
        .withColumn("passed", greatest(*failure_conditions) == 0)
    )


def join_products(sheet: DataFrame, products: DataFrame) -> DataFrame:
    """Left join sheet rows to all products with the same SKU and add the month and unit profit."""
    return lookup_join(sheet, select_product_columns(products), ["sku"]).select(
        *ROW_ADDRESS,
        "sku",
        "product_id",
        "group_id",
        "brand_id",
        sheet_month().alias("date"),
        unit_rate("profit", "quantity").alias("unit_profit"),
    )


def sheet_month() -> Column:
    """Return the first day of a sheet row's month, or null if its year or month is invalid."""
    return month_from_parts("year", "month")


def _has_invalid_key() -> Column:
    return sheet_month().isNull() | col("country_id").isNull()
