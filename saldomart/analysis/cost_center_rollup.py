"""Cost rollups over the cost center hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.functions import money
from saldomart.functions.cleaning import strip
from saldomart.operators.graphs import transitive_closure
from saldomart.operators.joins import lookup
from saldomart.operators.ranges import range_join
from saldomart.plans import dimensions
from saldomart.plans.books import open_books
from saldomart.sources.datasets import COST_CENTERS
from saldomart.storage.scratch import checkpoint


def cost_center_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and total cost of the distinct leaf members of each totaling cost center."""
    books = open_books(spark, source)
    cost_centers = dimensions.build_members(books.staged, COST_CENTERS)
    chart = checkpoint(
        cost_centers.select("cost_center_code", "cost_center_name", "totaling")
    )

    entries = books.with_members(books.pnl_entries())
    member_costs = entries.groupBy(F.col("cost_center_code").alias("member")).agg(
        F.sum("amount").alias("amount")
    )
    leaf_costs = lookup(expand_totaling_members(chart), member_costs, "member")
    rollups = leaf_costs.groupBy("cost_center_code").agg(
        F.count("*").alias("member_count"),
        money.sum_amount("amount").alias("cost_amount"),
    )
    totals = chart.filter("totaling is not null").drop("totaling")
    return lookup(totals, rollups, "cost_center_code").fillna(
        0, ["member_count", "cost_amount"]
    )


def expand_totaling_members(chart: DataFrame) -> DataFrame:
    """Flatten the hierarchy to one row per totaling ``cost_center_code`` and leaf ``member``.

    A ``totaling`` expression such as ``1110|2110..2140`` lists individual codes and ranges. These
    may reference other totals; arbitrary nesting and cycles are supported.
    """
    terms = chart.select(
        F.col("cost_center_code").alias("start"),
        F.explode(F.split("totaling", r"\|")).alias("term"),
    )
    bounds = F.split(strip(F.col("term")), r"\.\.", 2)
    ranges = terms.select(
        "start", bounds[0].alias("low"), F.element_at(bounds, -1).alias("high")
    )
    codes = chart.selectExpr(
        "cost_center_code as end", "totaling is not null as is_total"
    )
    edges = checkpoint(range_join(ranges, codes, "end"))

    self_loops = edges.selectExpr("start", "start as end")
    closure = transitive_closure(
        edges.filter("is_total").select("start", "end").union(self_loops)
    )
    leaves = edges.filter("not is_total").selectExpr("start as end", "end as member")
    return (
        closure.join(leaves, "end")
        .selectExpr("start as cost_center_code", "member")
        .distinct()
    )
