"""Entry points for the individual reporting views. Each also registers its view for Spark SQL.

As with every report, ``source`` is either a warehouse or a landing folder of raw extracts.
"""

from pyspark.sql import DataFrame, SparkSession

from saldomart.plans import views
from saldomart.plans.books import open_books


def v_gl_entries(spark: SparkSession, source: str) -> DataFrame:
    """Return all general ledger entries with calendar, account, P&L path, party and code columns."""
    return views.GL_VIEW.publish(open_books(spark, source))


def v_vendor_ledger_entries(spark: SparkSession, source: str) -> DataFrame:
    """Return all vendor entries with their due date and payment status."""
    return views.VENDOR_VIEW.publish(open_books(spark, source))


def v_customer_ledger_entries(spark: SparkSession, source: str) -> DataFrame:
    """Return all customer entries with posting and due date attributes and payment status.

    The registered view also includes ``loaded_at``.
    """
    return views.CUSTOMER_VIEW.publish(open_books(spark, source)).drop("loaded_at")


def v_plan_actual_vendor(spark: SparkSession, source: str) -> DataFrame:
    """Compare actual costs with the budget by month, P&L path and vendor."""
    return views.PLAN_ACTUAL_VIEW.publish(open_books(spark, source))
