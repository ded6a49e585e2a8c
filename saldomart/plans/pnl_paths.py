"""The profit-and-loss (P&L) hierarchy. A path consists of five nullable levels, from the top down.

The layout maps accounts to full paths, while a plan line has only the three lowest levels. If
several paths match, the first in ``path_sort_order`` is used. Path ids follow that order, so
reports can choose among paths without assigning ids first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldomart.operators.joins import lookup
from saldomart.operators.ordering import with_row_number
from saldomart.operators.rows import first_per_key, union_all

LEVELS = ("pnl_level_00", "pnl_level_0", "pnl_level_1", "pnl_level_2", "pnl_level_3")
PLAN_LINE_LEVELS = LEVELS[2:]
HAS_PATH = f"coalesce({', '.join(LEVELS)}) is not null"


def path_sort_order() -> list[Column]:
    """Return an ascending sort expression for each level, with nulls last."""
    return [F.asc_nulls_last(level) for level in LEVELS]


def get_layout_paths(layout_df: DataFrame) -> DataFrame:
    """Return the distinct paths in the layout, whether or not an account uses them."""
    return layout_df.filter(HAS_PATH).select(*LEVELS).distinct()


def assign_path_ids(layout_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Assign a ``pnl_structure_id`` to each layout path and each line found only in the plan."""
    plan_only_df = lookup(
        plan_df.select(*PLAN_LINE_LEVELS), layout_df, PLAN_LINE_LEVELS, "left_anti"
    )
    paths_df = (
        union_all([layout_df.select(*LEVELS), plan_only_df]).filter(HAS_PATH).distinct()
    )
    return with_row_number(paths_df, "pnl_structure_id", path_sort_order())


def account_paths(layout_df: DataFrame) -> DataFrame:
    """Return the path of each account that has one."""
    mapped_df = layout_df.filter(f"gl_account_no is not null and {HAS_PATH}")
    return first_per_key(
        mapped_df.select("gl_account_no", *LEVELS), ["gl_account_no"], path_sort_order()
    )


def complete_plan_paths(plan_df: DataFrame, layout_df: DataFrame) -> DataFrame:
    """Add the two upper levels to plan lines; they stay null for lines missing from the layout."""
    paths_df = layout_df.filter(HAS_PATH).select(*LEVELS)
    return lookup(
        plan_df,
        first_per_key(paths_df, PLAN_LINE_LEVELS, path_sort_order()),
        PLAN_LINE_LEVELS,
    )
