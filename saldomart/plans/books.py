"""The company's accounting data as DataFrames: the data access layer for all reports.

``Books`` derives everything from staged rows, so a report's query plan has only the steps it needs.
``PublishedBooks`` serves the same interface from a stored mart, where the results are precomputed.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.functions import calendar
from saldomart.installation import get_configured_start_date
from saldomart.operators.joins import HotKeys, hot_codes, lookup, salted_lookup
from saldomart.operators.member_ids import assign_member_ids
from saldomart.operators.repeats import build_duplicate_bitmap
from saldomart.operators.rows import union_all
from saldomart.plans import dimensions, entries, pnl_paths, schema
from saldomart.plans.pnl_paths import LEVELS
from saldomart.plans.schema import MartTable
from saldomart.session import enable_shuffled_hash_joins
from saldomart.sources.datasets import (
    COST_CENTERS,
    COST_PLAN,
    CUSTOMERS,
    GL_ENTRIES,
    PNL_LAYOUT,
    PROJECTS,
    SUBLEDGERS,
    VENDORS,
    Dataset,
)
from saldomart.sources.landing import Landing
from saldomart.storage.scratch import materialize
from saldomart.storage.warehouse import Release, Warehouse

START_DATE_KEY = "start_date"

# Joins labels on ``vendor_no`` and ``customer_no``, given a DataFrame and the column to salt by.
PartyLabels = Callable[[DataFrame, str], DataFrame]

_DIMENSION_SOURCES = {
    schema.DIM_GL_ACCOUNT: PNL_LAYOUT,
    schema.DIM_VENDOR: VENDORS,
    schema.DIM_CUSTOMER: CUSTOMERS,
    schema.DIM_PROJECT: PROJECTS,
    schema.DIM_COST_CENTER: COST_CENTERS,
}


def get_start_date(release: Release) -> date:
    """Return the start date the warehouse was loaded with, falling back to the configured one."""
    stored_date = release.marks.get(START_DATE_KEY)
    return (
        date.fromisoformat(stored_date)
        if stored_date
        else get_configured_start_date(release.spark)
    )


def open_books(spark: SparkSession, source: str, use_mart: bool = True) -> "Books":
    """Open the books in ``source``, either a warehouse or a landing folder of raw extracts.

    A warehouse is read from its mart if it has one, unless ``use_mart`` is false.
    """
    release = Warehouse(spark, source).current()
    return (
        open_release_books(release, use_mart)
        if release.number
        else LandedBooks(Landing(spark, source))
    )


def open_release_books(release: Release, use_mart: bool = True) -> "Books":
    """Open the books for a warehouse release."""
    if use_mart and all(table.name in release.tables for table in schema.MART_TABLES):
        return PublishedBooks(release)
    return StagedBooks(release)


class Books:
    """Entries, plan values and dimensions, derived lazily from the staged rows.

    The calendar begins on ``start_date``: earlier posting, due and plan dates are set to null.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_staged: dimensions.StagingReader,
        start_date: date,
    ):
        enable_shuffled_hash_joins(spark)
        self.spark = spark
        self.staged = cache(read_staged)
        self.start_date = start_date
        self._opened_at = datetime.now(UTC)
        self._dimensions: dict[MartTable, DataFrame] = {}
        self._account_path_ids: DataFrame | None = None
        self._hot_documents: dict[str, int] | None = None
        self._repeats: dict[Dataset, DataFrame] = {}

    def dimension(self, table: MartTable) -> DataFrame:
        """Return a dimension table. Spark skips computing member ids if they are not read."""
        if table not in self._dimensions:
            self._dimensions[table] = table.project(self._plan_dimension(table))
        return self._dimensions[table]

    def use_dimension(self, table: MartTable, stored_df: DataFrame) -> None:
        """Use a dimension's stored copy for all subsequent reads."""
        self._dimensions[table] = stored_df

    def member_details(self, table: MartTable) -> DataFrame:
        """Return the names and attributes of a dimension's members, for labelling rows.

        The result may omit ids and inferred members that have only a natural key, which avoids
        scanning the ledgers for projects and cost centers.
        """
        if table is schema.DIM_GL_ACCOUNT:
            return dimensions.build_accounts(self.staged)
        if table in schema.PARTY_DIMENSIONS.values():
            return self.dimension(table)
        master_df = dimensions.deduplicate_master(
            self.staged(_DIMENSION_SOURCES[table]), _DIMENSION_SOURCES[table]
        )
        return master_df.withColumnRenamed("description", "project_name")

    def member_numbers(self, tables: Sequence[MartTable], documents: bool) -> DataFrame:
        """Return the dimensions' natural keys as ``(dimension, number)``, with nulls and duplicates.

        If ``documents`` is set, the same scan samples the general ledger's ``document_no``.
        """
        masters = {table.name: _DIMENSION_SOURCES[table] for table in tables}
        return dimensions.member_numbers(self.staged, masters, documents)

    def find_repeats(self, ledger: Dataset) -> None:
        """Eagerly scan for duplicate entry numbers, so only duplicates need a shuffle later."""
        self._repeats[ledger] = build_duplicate_bitmap(self.staged(ledger), "entry_no")

    def gl_entries(self) -> DataFrame:
        """Return one row per general ledger entry, with date, account, document, text and amount."""
        return self._ledger_entries(GL_ENTRIES)

    def with_path(self, gl_df: DataFrame, how: str = "left") -> DataFrame:
        """Add the five P&L levels of each entry's account."""
        return lookup(gl_df, self.account_paths(), "gl_account_no", how)

    def pnl_entries(self) -> DataFrame:
        """Return the general ledger entries that map to a P&L line, with its levels."""
        return self.with_path(self.gl_entries(), "inner")

    def with_vendor(self, gl_df: DataFrame) -> DataFrame:
        """Add the ``vendor_no`` of each entry's document."""
        vendors_df = self.document_vendors()
        hot_documents = self.hot_documents()
        return salted_lookup(
            gl_df, vendors_df, "document_no", "source_entry_no", hot_documents
        )

    def with_members(
        self, gl_df: DataFrame, add_labels: PartyLabels | None = None
    ) -> DataFrame:
        """Add ``vendor_no``, ``customer_no``, ``project_no`` and ``cost_center_code``.

        ``add_labels`` is applied to the document bridge, to avoid shuffling the entries per party.
        """
        bridge_df = self.document_bridge(*SUBLEDGERS)
        if add_labels:
            key_columns = {
                f"{party}_no": F.col(f"{party}_row.{party}_no") for party in SUBLEDGERS
            }
            key_columns["document_hash"] = F.hash("document_no")
            bridge_df = add_labels(
                bridge_df.withColumns(key_columns), "document_hash"
            ).drop(*key_columns)
        return entries.attribute_entries(gl_df, bridge_df, self.hot_documents())

    def hot_documents(self) -> dict[str, int]:
        """Return the hot ``document_no`` keys, sampling the ledger if they are not yet known."""
        if self._hot_documents is None:
            documents_df = self._any_rows(GL_ENTRIES).select("document_no")
            self.use_hot_documents(hot_codes(documents_df))
        return self._hot_documents

    def use_hot_documents(self, hot_keys: HotKeys) -> None:
        """Reuse the hot documents from an existing hot key scan."""
        self._hot_documents = hot_keys["document_no"]

    def hot_members(self, party: str | None = None) -> HotKeys:
        """Return the hot dimension keys in a party's ledger, or by default the general ledger.

        General ledger entries inherit members from their documents, so a key also counts as hot
        if it is hot in a subledger or belongs to a hot document.
        """
        codes_by_party = {
            party_type: entries.select_direct_codes(
                self._any_rows(SUBLEDGERS[party_type]), f"{party_type}_no"
            )
            for party_type in ([party] if party else SUBLEDGERS)
        }
        if party:
            return hot_codes(codes_by_party[party])
        gl_codes_df = entries.select_direct_codes(
            self._any_rows(GL_ENTRIES), "document_no", "gl_account_no"
        )
        hot_keys = hot_codes(gl_codes_df, *codes_by_party.values())
        self.use_hot_documents(hot_keys)
        if hot_documents := hot_keys["document_no"]:
            bridge_df = self.document_bridge(*SUBLEDGERS).filter(
                F.col("document_no").isin(*hot_documents)
            )
            for document_no, column, code in entries.select_inherited_codes(
                bridge_df
            ).collect():
                hot_keys[column][code] = (
                    hot_keys[column].get(code, 0) + hot_documents[document_no]
                )
        return hot_keys

    def party_entries(self, party: str) -> DataFrame:
        """Return one row per entry of the ``vendor`` or ``customer`` ledger."""
        return self._ledger_entries(SUBLEDGERS[party]).withColumns(
            {
                schema.PARTY_FACTS[party].primary_key: F.col("source_entry_no"),
                "due_date": calendar.null_if_before_start("due_date", self.start_date),
                "project_no": F.col("global_dimension_2_code"),
                "cost_center_code": F.col("global_dimension_1_code"),
                "loaded_at": F.lit(self._opened_at),
            }
        )

    def subledger_entries(self) -> DataFrame:
        """Union both subledgers' entries, adding a ``ledger`` discriminator and ``party_no``."""
        return union_all(
            self.party_entries(party).selectExpr(
                "*", f"'{party}' ledger", f"{party}_no party_no"
            )
            for party in SUBLEDGERS
        )

    def plan_costs(self) -> DataFrame:
        """Return the plan rows that have an amount, with all five P&L levels."""
        plan_df = self.staged(COST_PLAN).filter("plan_amount is not null")
        dated_df = plan_df.withColumn(
            "plan_date", calendar.null_if_before_start("plan_date", self.start_date)
        )
        return pnl_paths.complete_plan_paths(dated_df, self.staged(PNL_LAYOUT))

    def document_bridge(self, *parties: str) -> DataFrame:
        """Return each document's highest-priority row from each of the parties' ledgers."""
        return entries.document_bridge(
            {party: self.staged(SUBLEDGERS[party]) for party in parties}
        )

    def document_vendors(self) -> DataFrame:
        """Return the ``vendor_no`` of each document in the vendor ledger."""
        return self.document_bridge("vendor").select(
            "document_no", "vendor_row.vendor_no"
        )

    def account_paths(self) -> DataFrame:
        """Return the accounts that map to a P&L line, with its levels."""
        return pnl_paths.account_paths(self.staged(PNL_LAYOUT))

    def with_path_id(self, df: DataFrame) -> DataFrame:
        """Add ``pnl_structure_id`` by joining on the five P&L levels."""
        return lookup(df, self.dimension(schema.DIM_PNL_STRUCTURE), LEVELS)

    def account_path_ids(self) -> DataFrame:
        """Return the ``pnl_structure_id`` of each account that has one.

        Spark overestimates the size of a join result; materializing it gives accurate statistics.
        """
        if self._account_path_ids is None:
            mapped_df = self.with_path_id(self.account_paths())
            self._account_path_ids = materialize(mapped_df.drop(*LEVELS))
        return self._account_path_ids

    def _any_rows(self, ledger: Dataset) -> DataFrame:
        """Return a ledger's rows in the form that is cheapest to sample."""
        return self.staged(ledger)

    def _ledger_entries(self, ledger: Dataset) -> DataFrame:
        deduplicated_df = entries.deduplicate_entries(
            self.staged(ledger), self._repeats.get(ledger)
        )
        posting_date = calendar.null_if_before_start("posting_date", self.start_date)
        return deduplicated_df.withColumns(
            {"posting_date": posting_date, "posting_year": F.year(posting_date)}
        )

    def _plan_dimension(self, table: MartTable) -> DataFrame:
        if table is schema.DIM_DATE:
            return dimensions.build_calendar(self.staged, self.start_date)
        if table is schema.DIM_PNL_STRUCTURE:
            return pnl_paths.assign_path_ids(
                self.staged(PNL_LAYOUT), self.staged(COST_PLAN)
            )
        if table is schema.DIM_GL_ACCOUNT:
            members_df = lookup(
                dimensions.build_accounts(self.staged),
                self.account_path_ids(),
                "gl_account_no",
            )
        else:
            members_df = dimensions.build_members(
                self.staged, _DIMENSION_SOURCES[table]
            )
            members_df = members_df.withColumnRenamed("description", "project_name")
        return assign_member_ids(members_df, table.natural_key, table.primary_key)


class LandedBooks(Books):
    """Books derived from the raw extracts in a landing folder."""

    def __init__(self, landing: Landing):
        super().__init__(landing.spark, landing.staged, landing.start_date)
        self.landing = landing

    def find_repeats(self, ledger: Dataset) -> None:
        # Only pre-scan Parquet: paginated extracts would be parsed again on each pass.
        if self.landing.locate(ledger.source).endswith(".parquet"):
            super().find_repeats(ledger)

    def _any_rows(self, ledger: Dataset) -> DataFrame:
        return self.landing.cleaned(ledger)


class StagedBooks(Books):
    """Books derived from the staging tables of a warehouse, ignoring its mart."""

    def __init__(self, release: Release):
        super().__init__(
            release.spark,
            lambda dataset: release.read(dataset.table),
            get_start_date(release),
        )
        self.release = release


class PublishedBooks(StagedBooks):
    """Books read from the mart of one release. A filter on ``posting_year`` prunes partitions."""

    def member_details(self, table: MartTable) -> DataFrame:
        return self.dimension(table)

    def find_repeats(self, ledger: Dataset) -> None:
        """Do nothing: stored facts are already deduplicated."""

    def gl_entries(self) -> DataFrame:
        return self._fact(schema.FACT_GL)

    def with_path(self, gl_df: DataFrame, how: str = "left") -> DataFrame:
        return lookup(
            gl_df, self.dimension(schema.DIM_PNL_STRUCTURE), "pnl_structure_id", how
        )

    def with_vendor(self, gl_df: DataFrame) -> DataFrame:
        return gl_df

    def with_members(
        self, gl_df: DataFrame, add_labels: PartyLabels | None = None
    ) -> DataFrame:
        return add_labels(gl_df, "source_entry_no") if add_labels else gl_df

    def hot_members(self, party: str | None = None) -> HotKeys:
        fact = schema.PARTY_FACTS[party] if party else schema.FACT_GL
        natural_keys = [table.natural_key for table in schema.MEMBER_DIMENSIONS]
        fact_df = self.release.read(fact.name)
        return hot_codes(
            fact_df.select(*(key for key in natural_keys if key in fact.columns))
        )

    def party_entries(self, party: str) -> DataFrame:
        return self._fact(schema.PARTY_FACTS[party])

    def plan_costs(self) -> DataFrame:
        return self.with_path(self._fact(schema.FACT_PLAN))

    def _plan_dimension(self, table: MartTable) -> DataFrame:
        return self.release.read(table.name)

    def _fact(self, table: MartTable) -> DataFrame:
        """Read a stored fact, adding dates and dropping member ids to match derived entries."""
        foreign_keys = table.foreign_keys
        date_keys = [
            column
            for column, target in foreign_keys.items()
            if target is schema.DIM_DATE
        ]
        dated_df = self.release.read(table.name).withColumns(
            {
                column.removesuffix("_id"): calendar.date_from_id(column)
                for column in date_keys
            }
        )
        return dated_df.drop(*(table.primary_key for table in schema.MEMBER_DIMENSIONS))


class RevisedBooks(StagedBooks):
    """Books for a release in which only the spreadsheets changed, not the ledger entries.

    Entries are read from the facts of ``before``, already deduplicated and joined to their
    documents, so assigning new ids avoids the shuffles of a full rebuild.
    """

    def __init__(self, release: Release, before: Release):
        super().__init__(release)
        self._before = PublishedBooks(before)

    def find_repeats(self, ledger: Dataset) -> None:
        """Do nothing: stored facts are already deduplicated."""

    def gl_entries(self) -> DataFrame:
        return self._before.gl_entries().drop(schema.DIM_PNL_STRUCTURE.primary_key)

    def with_members(
        self, gl_df: DataFrame, add_labels: PartyLabels | None = None
    ) -> DataFrame:
        return add_labels(gl_df, "source_entry_no") if add_labels else gl_df

    def hot_documents(self) -> dict[str, int]:
        """Return no hot keys, because entries are not joined to their documents again."""
        return {}

    def party_entries(self, party: str) -> DataFrame:
        return self._before.party_entries(party)
