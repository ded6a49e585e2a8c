"""The star schema: seven dimensions and four facts, with their types and keys.

Facts store each member's natural key alongside its id, so reports can group by it without a join.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class MartTable:
    """A mart table definition. The first column is the primary key; ``natural_key`` is also unique.

    Both keys and the ``required`` columns must be non-null.
    """

    name: str
    definition: str
    natural_key: str | None = None
    required: tuple[str, ...] = ()
    measure: str | None = None
    partition_by: str | None = None

    @property
    def columns(self) -> dict[str, str]:
        """Column types by name."""
        tokens = self.definition.split()
        return {
            name: data_type.rstrip(",")
            for name, data_type in zip(tokens[::2], tokens[1::2])
        }

    @property
    def stored_columns(self) -> dict[str, str]:
        """Stored column types by name, including a fact's load timestamp and partition column."""
        audit_columns = {"loaded_at": "timestamp"} if self in FACTS else {}
        partition_columns = {self.partition_by: "int"} if self.partition_by else {}
        return self.columns | audit_columns | partition_columns

    @property
    def primary_key(self) -> str:
        return next(iter(self.columns))

    @property
    def unique_keys(self) -> list[str]:
        return [key for key in (self.primary_key, self.natural_key) if key]

    @property
    def foreign_keys(self) -> dict[str, "MartTable"]:
        """The referenced dimension for each column whose name ends in a dimension's primary key."""
        return {
            column: dimension
            for column in list(self.columns)[1:]
            for dimension in DIMENSIONS
            if column.endswith(dimension.primary_key)
        }

    def project(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df``, in schema order."""
        return df.selectExpr(*self.columns)


DIM_DATE = MartTable(
    "dim_date",
    """date_id int, date_value date, year int, quarter int, month int, month_name string,
    day int, year_month string""",
    natural_key="date_value",
    required=("year", "quarter", "month", "month_name", "day", "year_month"),
)
DIM_PNL_STRUCTURE = MartTable(
    "dim_pnl_structure",
    """pnl_structure_id bigint, pnl_level_00 string, pnl_level_0 string, pnl_level_1 string,
    pnl_level_2 string, pnl_level_3 string""",
)
DIM_GL_ACCOUNT = MartTable(
    "dim_gl_account",
    "gl_account_id bigint, gl_account_no string, gl_account_name string, pnl_structure_id bigint",
    natural_key="gl_account_no",
)
DIM_VENDOR = MartTable(
    "dim_vendor",
    """vendor_id bigint, vendor_no string, vendor_name string, search_name string,
    post_code string, country_region_code string, phone_no string, blocked boolean""",
    natural_key="vendor_no",
)
DIM_CUSTOMER = MartTable(
    "dim_customer",
    "customer_id bigint, customer_no string, customer_name string, phone_no string",
    natural_key="customer_no",
)
DIM_PROJECT = MartTable(
    "dim_project",
    """project_id bigint, project_no string, project_name string, status string,
    project_manager_resource_no string, project_manager_name string, customer_no string,
    starting_date date, ending_date date""",
    natural_key="project_no",
)
DIM_COST_CENTER = MartTable(
    "dim_cost_center",
    "cost_center_id bigint, cost_center_code string, cost_center_name string",
    natural_key="cost_center_code",
)

FACT_GL = MartTable(
    "fact_gl_entries",
    """gl_entry_id bigint, source_entry_no bigint, posting_date_id int, pnl_structure_id bigint,
    gl_account_id bigint, gl_account_no string, vendor_id bigint, vendor_no string,
    customer_id bigint, customer_no string, project_id bigint, project_no string,
    cost_center_id bigint, cost_center_code string, document_no string,
    external_document_no string, document_type string, description string, source_code string,
    amount decimal(18,2)""",
    natural_key="source_entry_no",
    measure="amount",
    partition_by="posting_year",
)
FACT_VENDOR = MartTable(
    "fact_vendor_ledger_entries",
    """vendor_ledger_entry_id bigint, source_entry_no bigint, posting_date_id int,
    due_date_id int, vendor_id bigint, vendor_no string, project_id bigint, project_no string,
    cost_center_id bigint, cost_center_code string, document_no string,
    external_document_no string, document_type string, description string, currency_code string,
    amount decimal(18,2), amount_lcy decimal(18,2), remaining_amount decimal(18,2),
    remaining_amount_lcy decimal(18,2), open boolean""",
    natural_key="source_entry_no",
    measure="amount_lcy",
    partition_by="posting_year",
)
FACT_CUSTOMER = MartTable(
    "fact_customer_ledger_entries",
    """customer_ledger_entry_id bigint, source_entry_no bigint, posting_date_id int,
    due_date_id int, customer_id bigint, customer_no string, project_id bigint,
    project_no string, cost_center_id bigint, cost_center_code string, document_no string,
    external_document_no string, document_type string, description string, currency_code string,
    amount decimal(18,2), amount_lcy decimal(18,2), remaining_amount decimal(18,2),
    remaining_amount_lcy decimal(18,2), sales_lcy decimal(18,2), open boolean""",
    natural_key="source_entry_no",
    measure="amount_lcy",
    partition_by="posting_year",
)
FACT_PLAN = MartTable(
    "fact_plan_costs",
    """plan_cost_id bigint, plan_date_id int, pnl_structure_id bigint, vendor_id bigint,
    vendor_no string, frequency string, plan_amount decimal(18,2)""",
    measure="plan_amount",
)

MEMBER_DIMENSIONS = (
    DIM_GL_ACCOUNT,
    DIM_VENDOR,
    DIM_CUSTOMER,
    DIM_PROJECT,
    DIM_COST_CENTER,
)
DIMENSIONS = (DIM_DATE, DIM_PNL_STRUCTURE, *MEMBER_DIMENSIONS)
FACTS = (FACT_GL, FACT_VENDOR, FACT_CUSTOMER, FACT_PLAN)
MART_TABLES = DIMENSIONS + FACTS

PARTY_DIMENSIONS = {"vendor": DIM_VENDOR, "customer": DIM_CUSTOMER}
PARTY_FACTS = {"vendor": FACT_VENDOR, "customer": FACT_CUSTOMER}
