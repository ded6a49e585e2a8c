"""Trace chains of reversals back to the original entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldomart.functions import money
from saldomart.operators.graphs import find_roots
from saldomart.operators.joins import lookup
from saldomart.plans.books import open_books
from saldomart.storage.scratch import checkpoint, materialize


def reversal_chains(spark: SparkSession, source: str) -> DataFrame:
    """Return each entry in a reversal chain with its root, depth, chain size and net chain amount.

    An entry reverses the one referenced by its ``reversed_entry_no``, provided that entry exists
    and has a lower entry number.
    """
    ledger = open_books(spark, source, use_mart=False).gl_entries()
    entries = checkpoint(
        ledger.selectExpr(
            "source_entry_no as node", "reversed_entry_no as parent", "amount"
        )
    )
    parents = entries.selectExpr("node as parent", "amount as parent_amount")
    # Most entries use 0 for "no parent". Filtering on the minimum keeps them out of the join.
    min_entry_no = F.lit(entries.agg(F.min("node")).first()[0])
    candidates = entries.filter("parent < node").filter(F.col("parent") >= min_entry_no)
    edges = materialize(lookup(candidates, parents, "parent", "inner"))

    reversals = edges.join(find_roots(edges), "node")
    roots = reversals.filter("depth = 1").selectExpr(
        "root", "root", "0", "parent_amount"
    )
    members = checkpoint(
        reversals.selectExpr(
            "node as entry_no", "root as root_entry_no", "depth", "amount"
        ).union(roots.distinct())
    )
    chain_totals = members.groupBy("root_entry_no").agg(
        F.count("*").alias("chain_size"),
        money.sum_amount("amount").alias("chain_amount"),
    )
    return lookup(members.drop("amount"), chain_totals, "root_entry_no")
