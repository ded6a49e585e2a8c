"""Write a file stream to a warehouse, publishing one release per micro-batch.

Spark's checkpoint guarantees at-least-once delivery of every file. Each batch is published
atomically, and reprocessing a row leaves this package's tables unchanged. Together, these let a
stream be stopped at any point and resumed without data loss or double counting.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from saldomart.functions.names import to_schema_ddl
from saldomart.operators.rows import create_empty_df
from saldomart.sources.conform import conform_table
from saldomart.sources.datasets import Dataset
from saldomart.sources.landing import SERVICE_PAGES, Landing
from saldomart.sources.pages import PAGE_SCHEMA, read_page_files
from saldomart.storage import files, scratch
from saldomart.storage.warehouse import Draft, Release, Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limit for a stream.

    If ``every`` is set, e.g. to ``"5 minutes"``, the stream runs until stopped. Otherwise it
    processes the available files and terminates. Each batch reads up to ``batch_bytes``, but
    always at least one file.
    """

    every: str | None = None
    batch_bytes: int = 256 * 2**30


def read_ledger_stream(
    landing: Landing, ledger: Dataset, config: TriggerConfig
) -> DataFrame:
    """Stream a ledger's Parquet files, applying the same cleaning and filtering as staging.

    Columns are read by their declared names and by the spellings in the files present at startup.
    """
    path = _require_parquet(landing.locate(ledger.source))
    raw_df = _read_parquet_stream(
        landing.spark, path, to_schema_ddl(landing.extract_types(ledger)), config
    )
    cleaned_df = conform_table(raw_df, ledger, keep=["row_no"])
    return cleaned_df.filter(F.col("posting_date") >= landing.start_date)


def read_page_stream(
    spark: SparkSession, source: str, config: TriggerConfig
) -> DataFrame:
    """Stream the pages of all services from Parquet or JSON files."""
    path = Landing(spark, source).locate(SERVICE_PAGES)
    if path.endswith(".json"):
        return read_page_files(_create_stream_reader(spark, config), path)
    return _read_parquet_stream(spark, _require_parquet(path), PAGE_SCHEMA, config)


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Draft, DataFrame], None],
    config: TriggerConfig,
) -> Release:
    """Write each micro-batch of ``stream_df`` to a draft with ``process_batch`` and publish it."""
    last_batch_mark = f"{name}.last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        draft = warehouse.draft()
        with scratch.transient(warehouse.spark):
            process_batch(draft, batch_df)
        draft.marks[last_batch_mark] = batch_id
        draft.publish()

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    query = writer.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if last_batch_mark not in warehouse.current().marks:
        # No file has arrived yet, so commit an empty batch to create the tables.
        commit_batch(create_empty_df(warehouse.spark, dict(stream_df.dtypes)), None)
    return warehouse.current()


def _require_parquet(path: str) -> str:
    if not path.endswith(".parquet"):
        raise ValueError(f"{path} cannot be streamed, because it is not Parquet.")
    return path


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: str, config: TriggerConfig
) -> DataFrame:
    if not files.is_folder(spark, path):
        # Spark can only stream a single file if its path is a glob pattern.
        path = path.removesuffix("parquet") + "{parquet}"
    return _create_stream_reader(spark, config).schema(schema).parquet(path)


def _create_stream_reader(
    spark: SparkSession, config: TriggerConfig
) -> DataStreamReader:
    # The default maxFileAge would skip files more than a week older than the newest file.
    return spark.readStream.options(
        maxBytesPerTrigger=config.batch_bytes, maxFileAge="36500d"
    )
