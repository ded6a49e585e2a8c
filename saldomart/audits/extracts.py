"""Checks for pages, fields and values lost between landing and staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.functions.cleaning import clean_amount, clean_date, strip
from saldomart.functions.names import normalized_name, quote_identifier
from saldomart.installation import get_column_mapping
from saldomart.operators.joins import lookup
from saldomart.operators.rows import create_literal_df, stack_expr, union_all
from saldomart.plans.books import open_books
from saldomart.sources.datasets import AMOUNT, DATASETS, DATE, SERVICES
from saldomart.sources.landing import Landing
from saldomart.sources.pages import deduplicate_pages, explode_page_records
from saldomart.sources.runs import compute_run_status

_VALIDATED_TYPES = {DATE: "date", AMOUNT: "amount"}


def check_extract_runs(spark: SparkSession, source: str) -> DataFrame:
    """Check that all pages of every paginated request landed for each extraction run."""
    return compute_run_status(Landing(spark, source).service_pages())


def source_field_audit(spark: SparkSession, source: str) -> DataFrame:
    """List each source field name variant and its target column. Staging drops unmapped fields."""
    services = [dataset.source for dataset in SERVICES]
    pages = (
        Landing(spark, source).service_pages().filter(F.col("service").isin(services))
    )
    populated_fields = F.map_keys(
        F.map_filter("record", lambda _, value: strip(value) != "")
    )
    fields = (
        explode_page_records(deduplicate_pages(pages))
        .withColumn("filled", populated_fields)
        .withColumn("field_name", F.explode(F.array_distinct(F.map_keys("record"))))
    )
    field_stats = fields.groupBy("service", "field_name").agg(
        F.count("*").alias("record_count"),
        F.expr("count_if(array_contains(filled, field_name)) as filled_count"),
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
    )
    column_mapping = create_literal_df(
        spark,
        ["service", "normalized_name", "target_column"],
        [
            (dataset.source, *pair)
            for dataset in SERVICES
            for pair in get_column_mapping(spark, dataset).items()
        ],
    )
    normalized = field_stats.withColumn(
        "normalized_name", normalized_name(F.col("field_name"))
    )
    return lookup(normalized, column_mapping, ["service", "normalized_name"]).select(
        "service",
        "field_name",
        "normalized_name",
        "target_column",
        *field_stats.columns[2:],
    )


def check_column_fill(spark: SparkSession, source: str) -> DataFrame:
    """Count the non-null values in each staging column.

    An all-null column usually means that its source field was renamed. ``source`` may be a landing
    folder or a warehouse.
    """
    books = open_books(spark, source)
    return union_all(
        books.staged(dataset).selectExpr(
            f"'{dataset.table}' as table_name",
            stack_expr(
                [
                    f"'{column}', count(*), count({column})"
                    for column in dataset.columns
                ],
                "column_name, row_count, filled_rows",
            ),
        )
        for dataset in DATASETS
    )


def unreadable_values(spark: SparkSession, source: str) -> DataFrame:
    """Count the unparseable dates and amounts in a Parquet extract, which cleaning sets to null.

    Each raw column is checked independently, even if another one with the same target shadows it.
    """
    landing = Landing(spark, source)
    tables = []
    for dataset in DATASETS:
        value_structs = [
            F.struct(
                F.lit(dataset.source).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.expr(f"string({quote_identifier(column)})").alias("raw"),
                F.lit(_VALIDATED_TYPES[field.kind]).alias("value_kind"),
            )
            for field in dataset.fields
            if field.kind in _VALIDATED_TYPES
            for column in landing.feeding(dataset, field.name)
        ]
        if value_structs:
            tables.append(
                landing.raw(dataset).select(F.inline(F.array(*value_structs)))
            )

    raw = F.col("raw")
    is_date = F.col("value_kind") == "date"
    parse_failed = F.when(is_date, clean_date(raw).isNull()).otherwise(
        clean_amount(raw).isNull()
    )
    return (
        union_all(tables)
        .filter(parse_failed & (strip(raw) != ""))
        .groupBy(
            "table_name", "column_name", strip(raw).alias("raw_value"), "value_kind"
        )
        .agg(F.count("*").alias("row_count"))
    )
