"""A range join whose cost scales with the number of matching pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldomart.operators.joins import lookup
from saldomart.operators.ordering import with_row_number
from saldomart.operators.rows import union_all

_CHUNK_SIZE = 4096


def range_join(ranges: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Join each distinct row of ``ranges`` to all ``values`` from ``low`` to ``high``, inclusive.

    ``column`` must be unique and non-null in ``values``. To avoid Spark's nested loop join, values
    and bounds are sorted and numbered together. Each range then becomes an interval of positions,
    which can be matched with an equi-join.
    """
    low_tag, value_tag, high_tag = range(3)
    bounds = ranges.distinct().selectExpr(
        "struct(*) as range",
        f"stack(2, {low_tag}, low, {high_tag}, high) as (role, point)",
    )
    points = values.selectExpr(
        "struct(*) item", f"{value_tag} role", f"`{column}` point", "1 is_value"
    )
    numbered = with_row_number(
        union_all([bounds, points]),
        "place",
        order_by=["point", "role", "range"],
        running={"position": "is_value"},
    )
    intervals = (
        numbered.filter("range is not null")
        .groupBy("range")
        .agg(
            F.expr(f"max(if(role = {low_tag}, position + 1, null)) as first"),
            F.expr(f"max(if(role = {high_tag}, position, null)) as last"),
        )
        .filter("first <= last")
    )
    # Split wide ranges into chunks and repartition before exploding to avoid skew.
    chunks = intervals.selectExpr(
        "range", "last", f"explode(sequence(first, last, {_CHUNK_SIZE})) first"
    )
    range_positions = chunks.repartition("range", "first").selectExpr(
        "range",
        f"explode(sequence(first, least(first + {_CHUNK_SIZE - 1}, last))) as position",
    )
    indexed_values = numbered.filter("item is not null").select("position", "item")
    return lookup(range_positions, indexed_values, "position", "inner").select(
        "range.*", "item.*"
    )
