"""Read Excel workbooks into DataFrames, decoding files in parallel on the executors."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    format_string,
    get,
    inline,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyworks.sources import storage, xlsx
from tallyworks.sources.files import payload

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

HEADER_ROW = 1

# A task flushes its buffer of decoded files as soon as either limit is reached.
_MAX_BUFFERED_FILES = 128
_MAX_BUFFERED_BYTES = 4 << 20

_WORKBOOK_SCHEMA = (
    "error string, "
    "sheets array<struct<sheet: string, rows: array<struct<row_no: bigint, cells: array<string>>>>>"
)


@dataclass(frozen=True)
class WorkbookScan:
    """Rows parsed from valid files, plus one row with a ``reason`` for each rejected file."""

    rows: DataFrame
    refused: DataFrame


def decode_workbooks(files: DataFrame, only_sheet: str | None = None) -> DataFrame:
    """Replace each file's payload with its ``sheets`` of string cells, or an ``error`` on failure.

    Files referenced by URI are read by the task that decodes them, so their bytes are never
    shuffled. Decoded cells use far more memory than the compressed files, so each task buffers
    only a limited number of files.
    """
    payload_col = payload(files)
    passthrough_schema = files.drop("content", "uri").schema
    schema = StructType.fromDDL(_WORKBOOK_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def decode_file(content: bytes) -> pa.Array:
        try:
            return pa.array([(None, xlsx.read_sheets(content, only_sheet))], arrow_type)
        except MemoryError:
            raise
        except Exception as error:
            # A corrupt file can raise zip, XML, lookup or value errors; none should fail the task.
            return pa.array([(f"{type(error).__name__}: {error}", None)], arrow_type)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_content = storage.Storage().read if payload_col == "uri" else bytes
        for batch in batches:
            buffer, buffer_bytes = [], 0
            for num_decoded, value in enumerate(batch[payload_col], 1):
                buffer.append(decode_file(read_content(value.as_py() or b"")))
                buffer_bytes += buffer[-1].nbytes
                if (
                    len(buffer) == _MAX_BUFFERED_FILES
                    or buffer_bytes >= _MAX_BUFFERED_BYTES
                    or num_decoded == len(batch)
                ):
                    passthrough = batch.select(passthrough_schema.names).slice(
                        num_decoded - len(buffer), len(buffer)
                    )
                    columns = [
                        *passthrough.columns,
                        *pa.concat_arrays(buffer).flatten(),
                    ]
                    yield pa.RecordBatch.from_arrays(
                        columns, [*passthrough_schema.names, *schema.names]
                    )
                    buffer, buffer_bytes = [], 0

    unused_col = "content" if payload_col == "uri" else "uri"
    return files.drop(unused_col).mapInArrow(
        decode_batches, StructType([*passthrough_schema, *schema])
    )


def scan_sheets_with_headers(
    workbooks: DataFrame,
    parsers: Mapping[str, Callable[[Column], Column]],
    passthrough_cols: Sequence[str],
) -> WorkbookScan:
    """Flatten all sheets of decoded workbooks into one table, using row 1 as each sheet's header.

    ``parsers`` maps each required header to its cell parser, and ``passthrough_cols`` lists the
    file-level columns to retain. An entire file is rejected if it is unreadable or any sheet is
    missing a required header. Rows whose parsed values are all null are dropped. No shuffle is
    performed.
    """
    required_headers = array(*(lit(name) for name in parsers))

    def validate_headers(sheet: Column) -> Column:
        missing = array_except(required_headers, _header(sheet["rows"]))
        message = format_string(
            "sheet '%s' lacks %s", sheet["sheet"], array_join(missing, ", ")
        )
        return when(size(missing) > 0, message)

    validated = workbooks.withColumn(
        "reason",
        coalesce(
            concat(lit("unreadable: "), "error"),
            array_join(transform("sheets", validate_headers), "; "),
        ),
    )
    col_indices = array(
        *(array_position("_header", name).cast("int") - 1 for name in parsers)
    )
    parsed_cols = (
        parse(get("cells", col("_places")[index])).alias(name)
        for index, (name, parse) in enumerate(parsers.items())
    )
    parsed_df = (
        validated.where(col("reason") == "")
        .select(*passthrough_cols, inline("sheets"))
        .withColumn("_header", _header(col("rows")))
        .select(*passthrough_cols, "sheet", "rows", col_indices.alias("_places"))
        .select(*passthrough_cols, "sheet", "_places", inline("rows"))
        .where(col("row_no") > HEADER_ROW)
        .select(*passthrough_cols, "sheet", "row_no", *parsed_cols)
        .dropna(how="all", subset=list(parsers))
    )
    return WorkbookScan(
        parsed_df,
        validated.where(col("reason") != "").select(*passthrough_cols, "reason"),
    )


def _header(rows: Column) -> Column:
    first_row = get(rows, 0)
    return when(first_row["row_no"] == HEADER_ROW, first_row["cells"]).otherwise(
        array()
    )
