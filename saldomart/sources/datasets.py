"""Staging schemas and source field mappings for the nine datasets."""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.sql import Column

from saldomart.functions import cleaning
from saldomart.functions.money import AMOUNT_TYPE


@dataclass(frozen=True)
class FieldType:
    """A staging data type, its parser for raw text, and its type in a Parquet extract."""

    data_type: str
    clean: Callable[[Column], Column]
    extract_type: str = "string"


TEXT = FieldType("string", cleaning.clean_text)
AMOUNT = FieldType(AMOUNT_TYPE, cleaning.clean_amount)
DATE = FieldType("date", cleaning.clean_date)
BOOLEAN = FieldType("boolean", cleaning.clean_flag)
OPTION = FieldType("boolean", cleaning.clean_option)
BIGINT = FieldType("bigint", cleaning.clean_integer, extract_type="bigint")
INT = FieldType("int", partial(cleaning.clean_integer, integer_type="int"))


@dataclass(frozen=True)
class Field:
    """A staging column.

    ``raw`` lists its usual column names in a Parquet extract, if they differ from ``name``.
    ``also`` lists additional aliases that any source may use.
    """

    name: str
    kind: FieldType = TEXT
    raw: tuple[str, ...] = ()
    also: tuple[str, ...] = ()

    @property
    def data_type(self) -> str:
        return self.kind.data_type

    @property
    def extract_columns(self) -> tuple[str, ...]:
        return self.raw or (self.name,)

    @property
    def spellings(self) -> tuple[str, ...]:
        """All normalized source names that map to this column."""
        return (*self.raw, self.name, *self.also)


@dataclass(frozen=True)
class DerivedField:
    """A staging column computed from the cleaned columns. Any source value for it is ignored."""

    name: str
    data_type: str
    expression: str


class DatasetRole(Enum):
    """How a dataset is loaded: ledgers by date window, master data and sheets always in full."""

    LEDGER = "ledger"
    MASTER = "master"
    SHEET = "sheet"


@dataclass(frozen=True, eq=False)
class Dataset:
    """A mapping from a raw table or service, named ``source``, to its staging table.

    ``key`` identifies a ledger entry or dimension member. ``measure`` is the amount column used in
    control totals.
    """

    source: str
    table: str
    role: DatasetRole
    key: str
    layout: tuple[Field | DerivedField, ...]
    measure: str | None = None

    @property
    def fields(self) -> list[Field]:
        """The columns read from the source, excluding derived columns."""
        return [column for column in self.layout if isinstance(column, Field)]

    @property
    def columns(self) -> dict[str, str]:
        """The data types of all business columns, keyed by name."""
        return {column.name: column.data_type for column in self.layout}

    @property
    def source_system(self) -> str:
        return "EXCEL" if self.role is DatasetRole.SHEET else "NAV"

    @property
    def extract_types(self) -> dict[str, str]:
        """The declared schema of the Parquet extract. Columns missing from a file are null."""
        row_number_schema = (
            {} if self.role is DatasetRole.SHEET else {"row_no": "bigint"}
        )
        return row_number_schema | {
            name: field.kind.extract_type
            for field in self.fields
            for name in field.extract_columns
        }


# The field names below come from the ERP services and the planning sheets.

GL_ENTRIES = Dataset(
    source="gl_entries",
    table="stg_gl_ledger_entries",
    role=DatasetRole.LEDGER,
    key="entry_no",
    measure="amount",
    layout=(
        Field("entry_no", BIGINT),
        Field("posting_date", DATE),
        Field("document_no"),
        Field("document_type"),
        Field("gl_account_no", raw=("g_l_account_no",)),
        Field("gl_account_name", raw=("g_l_account_name",)),
        Field("description"),
        Field("amount", AMOUNT),
        Field("job_no"),
        Field("global_dimension_1_code"),
        Field("global_dimension_2_code"),
        Field("dimension_set_id", BIGINT),
        Field("source_code"),
        Field("reason_code"),
        Field("gen_posting_type"),
        Field("gen_bus_posting_group"),
        Field("gen_prod_posting_group"),
        Field("external_document_no"),
        Field("user_id"),
        Field("reversed", BOOLEAN),
        Field("reversed_by_entry_no", BIGINT),
        Field("reversed_entry_no", BIGINT),
    ),
)

VENDOR_LEDGER = Dataset(
    source="vendor_ledger",
    table="stg_vendor_ledger_entries",
    role=DatasetRole.LEDGER,
    key="entry_no",
    measure="amount_lcy",
    layout=(
        Field("entry_no", BIGINT),
        Field("vendor_no"),
        Field("vendor_name"),
        Field("posting_date", DATE),
        Field("document_no"),
        Field("external_document_no"),
        Field("description"),
        Field("amount", AMOUNT),
        Field("amount_lcy", AMOUNT),
        Field("remaining_amount", AMOUNT),
        Field("remaining_amount_lcy", AMOUNT, raw=("remaining_amt_lcy",)),
        Field("global_dimension_1_code"),
        Field("global_dimension_2_code"),
        Field("dimension_set_id", BIGINT),
        Field("document_type"),
        Field("currency_code"),
        Field("due_date", DATE),
        Field("open", BOOLEAN),
    ),
)

CUSTOMER_LEDGER = Dataset(
    source="customer_ledger",
    table="stg_customer_ledger_entries",
    role=DatasetRole.LEDGER,
    key="entry_no",
    measure="amount_lcy",
    layout=(
        Field("entry_no", BIGINT),
        Field("customer_no"),
        Field("customer_name"),
        Field("posting_date", DATE),
        Field("document_no"),
        Field("external_document_no"),
        Field("description"),
        Field("amount", AMOUNT),
        Field("amount_lcy", AMOUNT),
        Field("remaining_amount", AMOUNT, raw=("remaining_amt",)),
        Field("remaining_amount_lcy", AMOUNT, raw=("remaining_amt_lcy",)),
        Field("sales_lcy", AMOUNT),
        Field("global_dimension_1_code"),
        Field("global_dimension_2_code"),
        Field("dimension_set_id", BIGINT),
        Field("document_type"),
        Field("currency_code"),
        Field("due_date", DATE),
        Field("open", BOOLEAN),
    ),
)

VENDORS = Dataset(
    source="vendor_master",
    table="stg_vendors",
    role=DatasetRole.MASTER,
    key="vendor_no",
    layout=(
        Field("vendor_no", raw=("no_",), also=("no", "number")),
        Field("vendor_name", raw=("name",)),
        Field("search_name"),
        Field("post_code"),
        Field("country_region_code"),
        Field("phone_no", also=("phone_no_",)),
        Field("blocked", OPTION),
    ),
)

CUSTOMERS = Dataset(
    source="customer_master",
    table="stg_customers",
    role=DatasetRole.MASTER,
    key="customer_no",
    layout=(
        Field("customer_no", raw=("no_",), also=("no", "number")),
        Field("customer_name", raw=("name",)),
        Field("phone_no", also=("phone_no_",)),
    ),
)

PROJECTS = Dataset(
    source="project_master",
    table="stg_projects",
    role=DatasetRole.MASTER,
    key="project_no",
    layout=(
        Field("project_no", raw=("no_",), also=("no",)),
        Field("description", also=("name",)),
        Field("status"),
        Field(
            "project_manager_resource_no", raw=("person_responsible", "project_manager")
        ),
        Field(
            "project_manager_name", also=("kvsresponsible_name", "kvs_responsible_name")
        ),
        Field("customer_no", raw=("bill_to_customer_no",)),
        Field("starting_date", DATE, also=("kvspsa_starting_date",)),
        Field("ending_date", DATE, also=("kvspsa_ending_date",)),
    ),
)

COST_CENTERS = Dataset(
    source="cost_centers",
    table="stg_cost_centers",
    role=DatasetRole.MASTER,
    key="cost_center_code",
    layout=(
        Field("cost_center_code", raw=("code",)),
        Field("cost_center_name", raw=("name", "name_2")),
        Field("line_type"),
        Field("totaling"),
        Field("sorting_order", INT),
        Field("net_change", AMOUNT),
        Field("balance_at_date", AMOUNT),
        Field("balance_to_allocate", AMOUNT),
        Field("cost_subtype"),
        Field("responsible_person"),
        Field("blocked", BOOLEAN),
        Field("new_page", BOOLEAN),
        Field("blank_line", BOOLEAN),
        Field("comment"),
        Field("cost_type_filter"),
        Field("date_filter"),
    ),
)

PNL_LAYOUT = Dataset(
    source="pnl_layout",
    table="stg_financial_statement_layout",
    role=DatasetRole.SHEET,
    key="gl_account_no",
    layout=(
        Field(
            "gl_account_no", raw=("sachkonto",), also=("sachkonten", "g_l_account_no")
        ),
        Field("gl_account_name", raw=("kontoname",), also=("name",)),
        Field("pnl_level_00", raw=("level_00",), also=("guv_level_00",)),
        Field("pnl_level_0", raw=("level_0",), also=("guv_level_0",)),
        Field("pnl_level_1", raw=("level_1",), also=("guv_level_1",)),
        Field("pnl_level_2", raw=("level_2",), also=("guv_level_2",)),
        Field("pnl_level_3", raw=("level_3",), also=("guv_level_3",)),
    ),
)

COST_PLAN = Dataset(
    source="cost_plan",
    table="stg_plan_values",
    role=DatasetRole.SHEET,
    key="vendor_no",
    measure="plan_amount",
    layout=(
        Field("pnl_level_1", raw=("level_1",), also=("guv_level_1",)),
        Field("pnl_level_2", raw=("level_2",), also=("guv_level_2",)),
        Field("pnl_level_3", raw=("level_3",), also=("guv_level_3",)),
        Field("vendor_no", raw=("kreditor_nr", "kreditor")),
        Field("vendor_name", raw=("kreditor_name",)),
        Field("frequency", raw=("frequenz",)),
        Field("plan_date", DATE, raw=("datum",)),
        DerivedField("plan_year", "int", "year(plan_date)"),
        DerivedField("plan_month", "int", "month(plan_date)"),
        Field("plan_amount", AMOUNT, raw=("betrag", "amount")),
    ),
)

LEDGERS = (GL_ENTRIES, VENDOR_LEDGER, CUSTOMER_LEDGER)
MASTERS = (VENDORS, CUSTOMERS, PROJECTS, COST_CENTERS)
SHEETS = (PNL_LAYOUT, COST_PLAN)
SERVICES = LEDGERS + MASTERS
DATASETS = SERVICES + SHEETS

# Subledgers by party type. The ``<party>_no`` and ``<party>_name`` columns identify the counterparty.
SUBLEDGERS = {"vendor": VENDOR_LEDGER, "customer": CUSTOMER_LEDGER}
