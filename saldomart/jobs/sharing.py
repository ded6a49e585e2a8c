"""Expose the mart under stable catalog names for SQL-only sessions.

Each name is a catalog view over the files of one release. Spark resolves a view on every query, so
connected readers see each refresh without clearing a cache. The four reporting views are
materialized with the mart, so their joins, including those on skewed keys, run once per load
instead of once per reader.

The catalog cannot update multiple views atomically. Each view always returns a complete table, but
a query that joins two of them right after a load may mix the new release with the old one.
"""

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from saldomart.functions.names import quote_identifier
from saldomart.plans.books import PublishedBooks
from saldomart.plans.control_totals import count_and_total
from saldomart.plans.schema import MART_TABLES
from saldomart.plans.views import VIEWS, build_views
from saldomart.session import run_concurrently
from saldomart.storage import files
from saldomart.storage.warehouse import Draft, Release, Warehouse

log = logging.getLogger(__name__)

_SHARED_TABLES = (*MART_TABLES, *VIEWS)
_MARK_PREFIX = "shared_as."


def share_mart(warehouse: Warehouse, schema: str) -> Release:
    """Register the mart and its views as ``<schema>.<name>`` for all sessions using the catalog.

    The schema is recorded in the warehouse, so every job that changes the mart refreshes the views.
    Existing views with the same names are replaced. A conflicting table is renamed, not dropped.
    """
    spark, draft = warehouse.spark, warehouse.draft()
    views = build_views(PublishedBooks(draft))
    _create_schema(spark, schema)
    draft.marks[_MARK_PREFIX + schema] = files.qualify_path(spark, warehouse.root)
    return publish(draft, views)


def shared_schemas(release: Release) -> list[str]:
    """Return the schemas that expose this warehouse. A copied warehouse does not inherit them."""
    return [
        key.removeprefix(_MARK_PREFIX)
        for key, root in release.marks.items()
        if key.startswith(_MARK_PREFIX)
        and root == files.qualify_path(release.spark, release.root)
    ]


def publish(draft: Draft, views: dict[str, DataFrame] | None = None) -> Release:
    """Publish a draft whose mart has changed and, if it is shared, refresh its catalog views.

    Pass ``views`` to reuse reporting views that were already built over the draft.
    """
    if shared_schemas(draft):
        views = views or build_views(PublishedBooks(draft))
        run_concurrently(
            draft.spark, (partial(draft.replace, *view) for view in views.items())
        )
    release = draft.publish()
    refresh_shared_views(release)
    return release


def refresh_shared_views(release: Release) -> None:
    """Point the shared catalog views, if any, at the files of ``release``."""
    spark = release.spark
    for schema in shared_schemas(release):
        _create_schema(spark, schema)
        run_concurrently(
            spark,
            (
                partial(_create_or_update_view, release, schema, table.name)
                for table in _SHARED_TABLES
            ),
        )


def get_shared_view_totals(spark: SparkSession, schema: str) -> DataFrame:
    """Return the row count and control total of each shared view, using plain SQL."""
    queries = (
        f"select '{table.name}' as object_name, {', '.join(count_and_total(table.measure))} "
        f"from {quote_identifier(schema)}.{table.name}"
        for table in _SHARED_TABLES
    )
    return spark.sql(" union all ".join(queries))


def _create_schema(spark: SparkSession, schema: str) -> None:
    spark.sql(f"create schema if not exists {quote_identifier(schema)}")


def _create_or_update_view(release: Release, schema: str, name: str) -> None:
    spark = release.spark
    full_name = f"{quote_identifier(schema)}.{name}"
    catalog = spark.catalog
    if (
        catalog.tableExists(full_name)
        and catalog.getTable(full_name).tableType != "VIEW"
    ):
        backup_name = f"{full_name}_replaced_{uuid.uuid4().hex[:8]}"
        log.warning(
            "The table %s is in the way and is kept as %s.", full_name, backup_name
        )
        spark.sql(f"alter table {full_name} rename to {backup_name}")
    # CREATE OR REPLACE drops the view first, whereas ALTER keeps it available throughout.
    command = "alter" if catalog.tableExists(full_name) else "create"
    spark.sql(f"{command} view {full_name} as {_build_select_sql(release, name)}")


def _build_select_sql(release: Release, name: str) -> str:
    """Build the SELECT for a table produced by a single write, as all mart tables and views are."""
    table = release.tables[name]
    columns = ", ".join(
        f"cast({quote_identifier(column) if table.folders else 'null'} as {dtype}) as {quote_identifier(column)}"
        for column, dtype in table.columns.items()
    )
    if not table.folders:
        return f"select {columns} where false"
    (write_folder,) = {folder.partition("/")[0] for folder in table.folders}
    location = files.qualify_path(
        release.spark, f"{release.root}/{name}/{write_folder}"
    )
    return f"select {columns} from parquet.{quote_identifier(location)}"
