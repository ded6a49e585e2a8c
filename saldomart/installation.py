"""Settings specific to an ERP installation, available to every job through the session config."""

import json
from datetime import date

from pyspark.sql import SparkSession

from saldomart.defaults import START_DATE
from saldomart.functions.names import normalize_name
from saldomart.sources.datasets import Dataset

START_DATE_SETTING = "spark.saldomart.startDate"
ALIASES_SETTING = "spark.saldomart.aliases"


def get_configured_start_date(spark: SparkSession) -> date:
    """Return the start date to use when neither the job arguments nor the warehouse provide one."""
    return date.fromisoformat(
        spark.conf.get(START_DATE_SETTING, START_DATE.isoformat())
    )


def get_column_mapping(spark: SparkSession, dataset: Dataset) -> dict[str, str]:
    """Map each normalized source field name to its staging column.

    Installation-specific aliases are configured as JSON, keyed by source:
    ``{"project_master": {"Site Start": "starting_date"}}``.
    """
    default_mapping = {
        name: field.name for field in dataset.fields for name in field.spellings
    }
    custom_aliases = json.loads(spark.conf.get(ALIASES_SETTING, "{}")).get(
        dataset.source, {}
    )
    if unknown := sorted(set(custom_aliases.values()) - set(default_mapping.values())):
        raise ValueError(
            f"{ALIASES_SETTING} names columns that {dataset.table} lacks: {unknown}."
        )
    return default_mapping | {
        normalize_name(name): column for name, column in custom_aliases.items()
    }
