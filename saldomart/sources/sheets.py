"""Parse sheets exported as CSV, each with its own header.

Spark's CSV reader applies one header to all files. Instead, each sheet is read as a single text
row and split into records, which are matched to that sheet's header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.functions.names import normalized_name
from saldomart.sources.conform import conform_records
from saldomart.sources.datasets import Dataset

SHEET_SCHEMA = "file_id bigint, file_name string, content string"

_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def read_sheet_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 CSV file, or a folder of them, into one ``SHEET_SCHEMA`` row per file."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_name"),
        F.ltrim("value", F.lit("\N{BYTE ORDER MARK}")).alias("content"),
    )


def parse_sheet_records(sheets_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse sheets into cleaned records, with ``file_id`` and ``record_no`` as leading columns.

    Empty lines are skipped. Empty or missing cells become null, and extra cells are ignored.
    """
    header = _parse_csv_line(F.regexp_extract("content", _RECORD_PATTERN, 0))
    with_header_df = sheets_df.withColumn("names", F.transform(header, normalized_name))
    lines = F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 0)
    records_df = with_header_df.select(
        "file_id", "names", F.posexplode(lines).alias("record_no", "line")
    )
    # Nearly all the work is per record, so repartition first to parallelize large sheets.
    repartitioned_df = records_df.filter("record_no > 0").repartition(
        "file_id", "record_no"
    )
    parsed_df = repartitioned_df.withColumn("values", _parse_csv_line(F.col("line")))
    return conform_records(parsed_df, dataset, keep=["file_id", "record_no"])


def _parse_csv_line(line: Column) -> Column:
    cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL_PATTERN}),")
    )
    return F.transform(cells, _parse_cell)


def _parse_cell(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = cell.startswith('"') & cell.endswith('"')
    return F.when(cell.isin("", '""'), None).when(is_quoted, unquoted).otherwise(cell)
