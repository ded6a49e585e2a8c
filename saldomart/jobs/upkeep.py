"""Warehouse maintenance: compact files and find unreferenced data folders."""

from collections.abc import Iterable

from saldomart.jobs import sharing
from saldomart.storage import files
from saldomart.storage.warehouse import Release, Warehouse, parse_release_number


def compact(warehouse: Warehouse, tables: Iterable[str]) -> Release:
    """Compact tables into a few evenly sized files, leaving their rows and ``marks`` unchanged."""
    draft = warehouse.draft()
    original_marks = dict(draft.marks)
    for name in tables:
        df = draft.read(name)
        partition_by = draft.tables[name].partition_by
        rebalanced_df = (
            df.hint("rebalance", partition_by) if partition_by else df.hint("rebalance")
        )
        draft.replace(name, rebalanced_df, partition_by)
    draft.marks = original_marks
    release = draft.publish()
    sharing.refresh_shared_views(release)
    return release


def unused_folders(warehouse: Warehouse, keep_releases: int) -> list[str]:
    """List data folders not referenced by the latest ``keep_releases`` releases, for manual cleanup.

    Folders of a release that is still being written are excluded.
    """
    if keep_releases < 1:
        raise ValueError("At least the current release must be kept.")
    latest_number = warehouse.newest_number()
    retained_releases = [
        warehouse.release(number)
        for number in range(latest_number + 1)[-keep_releases:]
    ]
    referenced_folders = {
        (name, folder.partition("/")[0])
        for release in retained_releases
        for name, table in release.tables.items()
        for folder in table.folders
    }
    return [
        f"{warehouse.root}/{name}/{folder}"
        for name in retained_releases[-1].tables
        for folder in files.list_names(warehouse.spark, f"{warehouse.root}/{name}")
        if (name, folder) not in referenced_folders
        and parse_release_number(folder) <= latest_number
    ]
