"""Read raw extracts, API pages and sheets from the landing zone."""

from collections import Counter
from collections.abc import Iterable
from copy import copy
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.functions.calendar import month_start
from saldomart.functions.cleaning import clean_date
from saldomart.functions.names import normalize_name, quote_identifier, to_schema_ddl
from saldomart.installation import get_configured_start_date, get_column_mapping
from saldomart.sources import pages, sheets
from saldomart.sources.conform import conform_table
from saldomart.sources.datasets import Dataset, DatasetRole
from saldomart.storage import files

SERVICE_PAGES = "service_pages"
PLAN_SHEETS = "plan_sheets"

# Load order sort keys: the full extract (null run date) comes first, then by run and page.
LOAD_ORDER = {"run_date": "date", "page_id": "bigint", "row_no": "bigint"}

_FORMATS = ("parquet", "json", "csv")


def load_order_columns(staged_df: DataFrame) -> list[str]:
    """Return the columns that sort staged rows in load order, earliest first."""
    return [column for column in LOAD_ORDER if column in staged_df.columns]


def to_staging_rows(records_df: DataFrame) -> DataFrame:
    """Convert cleaned page records to staging rows, with their position in the page as ``row_no``."""
    return records_df.withColumn("row_no", F.col("record_no").cast("bigint")).drop(
        "record_no"
    )


class Landing:
    """Reader for the landing zone, where each source is a file or folder named ``<name>.<format>``.

    All sources support Parquet. Services also support ``json`` (one response page per file) and
    sheets support ``csv``. Ledgers are staged from ``start_date`` onward.
    """

    def __init__(
        self, spark: SparkSession, folder: str, start_date: date | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.start_date = start_date or get_configured_start_date(spark)
        self._footers: dict[Dataset, dict[str, str]] = {}

    def starting(self, start_date: date) -> "Landing":
        """Return a copy of this reader with a different start date."""
        landing = copy(self)
        landing.start_date = start_date
        return landing

    def locate(self, name: str) -> str:
        """Return the path of a source, or raise ``FileNotFoundError`` if it is missing."""
        for extension in _FORMATS:
            path = f"{self.folder}/{name}.{extension}"
            if files.exists(self.spark, path):
                return path
        raise FileNotFoundError(f"Source {name} is missing from {self.folder}.")

    def require(self, datasets: Iterable[Dataset]) -> None:
        """Validate that all datasets exist and that Parquet ledgers have a posting date column."""
        for dataset in datasets:
            if (
                self.locate(dataset.source).endswith(".parquet")
                and dataset.role is DatasetRole.LEDGER
            ):
                self.extract_types(dataset)

    def extract_types(self, dataset: Dataset) -> dict[str, str]:
        """Return a Parquet extract's declared columns, with the names and types used in its files."""
        return _match_columns(
            self._found_columns(dataset),
            dataset,
            get_column_mapping(self.spark, dataset),
        )

    def field_counts(self, dataset: Dataset) -> dict[str, int | None]:
        """Count the source columns mapped to each staging column.

        Counts are ``None`` for JSON pages and CSV sheets, where names vary by record or file.
        """
        if not self.locate(dataset.source).endswith(".parquet"):
            return dict.fromkeys(field.name for field in dataset.fields)
        column_mapping = get_column_mapping(self.spark, dataset)
        counts = Counter(
            column_mapping.get(normalize_name(name))
            for name in self._found_columns(dataset)
        )
        return {field.name: counts[field.name] for field in dataset.fields}

    def feeding(self, dataset: Dataset, staging_column: str) -> list[str]:
        """Return the columns of a Parquet extract that map to a staging column."""
        column_mapping = get_column_mapping(self.spark, dataset)
        source_types = self.extract_types(dataset)
        return [
            name
            for name in source_types
            if column_mapping.get(normalize_name(name)) == staging_column
        ]

    def raw(self, dataset: Dataset, extra: dict[str, str] | None = None) -> DataFrame:
        """Read a Parquet extract using the ``extract_types`` schema plus any ``extra`` columns."""
        schema = to_schema_ddl(self.extract_types(dataset) | (extra or {}))
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{dataset.source}.parquet"
        )

    def cleaned(self, dataset: Dataset, by_month: bool = False) -> DataFrame:
        """Return all rows of a dataset's full extract, conformed to its staging schema.

        ``by_month`` repartitions a ledger by posting month to match the staging layout.
        """
        path = self.locate(dataset.source)
        is_sheet = dataset.role is DatasetRole.SHEET
        by_month = by_month and dataset.role is DatasetRole.LEDGER
        if path.endswith(".parquet"):
            raw_df = self.raw(dataset)
            if by_month:
                # Shuffle before cleaning so that the cleaning work is balanced too.
                date_cols = (
                    F.expr(quote_identifier(name))
                    for name in self.feeding(dataset, "posting_date")
                )
                raw_df = _repartition_by_month(
                    raw_df,
                    clean_date(F.coalesce(*(col.cast("string") for col in date_cols))),
                )
            return conform_table(raw_df, dataset, keep=[] if is_sheet else ["row_no"])
        if path.endswith(".csv") and is_sheet:
            records_df = sheets.parse_sheet_records(
                sheets.read_sheet_files(self.spark, path), dataset
            )
            return records_df.select(*dataset.columns)
        if path.endswith(".json") and not is_sheet:
            pages_df = _require_readable_pages(
                pages.read_page_files(self.spark.read, path)
            )
            staged_df = to_staging_rows(
                pages.conform_page_records(
                    pages.explode_page_records(pages_df), dataset
                )
            )
            return (
                _repartition_by_month(staged_df, F.col("posting_date"))
                if by_month
                else staged_df
            )
        raise ValueError(
            f"{path} is not in a format that {dataset.source} can be read from."
        )

    def staged(
        self, dataset: Dataset, row_cap: int | None = None, by_month: bool = False
    ) -> DataFrame:
        """Return the rows to stage in a full load. Only ledgers are filtered by the start date.

        ``row_cap`` limits a service to its first rows in load order, for trial runs.
        """
        if row_cap is not None and row_cap <= 0:
            raise ValueError(f"The row cap must be positive, not {row_cap}.")
        df = self.cleaned(dataset, by_month)
        if dataset.role is DatasetRole.LEDGER:
            df = df.filter(F.col("posting_date") >= self.start_date)
        if row_cap is not None and dataset.role is not DatasetRole.SHEET:
            df = df.orderBy(*load_order_columns(df)).limit(row_cap)
        return df

    def service_pages(self) -> DataFrame:
        """Read the response pages of the incremental extraction runs."""
        path = self.locate(SERVICE_PAGES)
        if path.endswith(".json"):
            return pages.read_page_files(self.spark.read, path)
        return self.spark.read.schema(pages.PAGE_SCHEMA).parquet(path)

    def plan_sheets(self) -> DataFrame:
        """Read the draft budget sheets."""
        path = self.locate(PLAN_SHEETS)
        if path.endswith(".csv"):
            return sheets.read_sheet_files(self.spark, path)
        return self.spark.read.schema(sheets.SHEET_SCHEMA).parquet(path)

    def _found_columns(self, dataset: Dataset) -> dict[str, str]:
        if dataset not in self._footers:
            path = f"{self.folder}/{dataset.source}.parquet"
            self._footers[dataset] = _read_column_types(self.spark, path)
        return self._footers[dataset]


def _read_column_types(spark: SparkSession, path: str) -> dict[str, str]:
    """Return column types from the merged Parquet schema, or an empty dict if there are no files."""
    try:
        return dict(spark.read.parquet(path, mergeSchema=True).dtypes)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return {}


def _match_columns(
    source_types: dict[str, str], dataset: Dataset, column_mapping: dict[str, str]
) -> dict[str, str]:
    """Build the read schema: mapped columns in file order (leftmost has priority), then missing ones."""
    source_names = {normalize_name(column) for column in source_types}
    if (
        source_types
        and dataset.role is DatasetRole.LEDGER
        and "posting_date" not in map(column_mapping.get, source_names)
    ):
        raise ValueError(
            f"No column of {dataset.source} is a posting date: {list(source_types)}."
        )
    declared_types = dataset.extract_types.items()
    metadata_types = {
        name: dtype for name, dtype in declared_types if name not in column_mapping
    }
    mapped_types = {
        name: dtype
        for name, dtype in source_types.items()
        if normalize_name(name) in column_mapping
    }
    return (
        metadata_types
        | mapped_types
        | {name: dtype for name, dtype in declared_types if name not in source_names}
    )


def _repartition_by_month(ledger_df: DataFrame, date_col: Column) -> DataFrame:
    """Rebalance by month, letting Spark coalesce small partitions and split large ones."""
    return (
        ledger_df.withColumn("_month", month_start(date_col))
        .hint("rebalance", "_month")
        .drop("_month")
    )


def _require_readable_pages(pages_df: DataFrame) -> DataFrame:
    """Add an assertion that fails the load on an unreadable page, as full extracts have no retries."""
    message = F.format_string("Page %s of a full extract is unreadable.", "page_id")
    validated_df = pages.inspect_pages(pages_df).filter(
        F.assert_true("readable", message).isNull()
    )
    return validated_df.select(*pages_df.columns)
