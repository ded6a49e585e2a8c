"""Test publishing the mart to the catalog under stable names."""

import shutil

import pytest

from saldomart.jobs import mart, sharing
from saldomart.plans.schema import MART_TABLES
from saldomart.storage.warehouse import Warehouse


def test_share_mart_rejects_directory_without_mart(spark, tmp_path):
    with pytest.raises(LookupError):
        sharing.share_mart(Warehouse(spark, tmp_path), "nothing")
    assert not spark.catalog.databaseExists("nothing")
