"""Helpers for writing small landing folders in tests."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from saldomart.functions.names import to_schema_ddl
from saldomart.sources.datasets import DATASETS, SERVICES
from saldomart.sources.pages import PAGE_SCHEMA
from saldomart.sources.sheets import SHEET_SCHEMA

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_schema(ddl: str) -> pa.Schema:
    columns = (column.replace("`", "").split() for column in ddl.split(", "))
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])


_DDL_SCHEMAS = {
    dataset.source: to_schema_ddl(dataset.extract_types) for dataset in DATASETS
}
_DDL_SCHEMAS |= {"service_pages": PAGE_SCHEMA, "plan_sheets": SHEET_SCHEMA}
_DDL_SCHEMAS["gl_entries"] += ", system_created_at timestamp_ntz"
SCHEMAS = {name: _to_arrow_schema(ddl) for name, ddl in _DDL_SCHEMAS.items()}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write one raw table. Omitted columns are null; ``row_no`` defaults to the row's position."""
    numbered_rows = [{"row_no": row_no, **row} for row_no, row in enumerate(rows, 1)]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(numbered_rows, SCHEMAS[name]), path)


def write_landing(folder: Path, **tables: list[dict]) -> str:
    """Write all raw tables, leaving unspecified ones empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def body(records: list, continues: bool = False) -> str:
    next_link = {"@odata.nextLink": "next"} if continues else {}
    return json.dumps({"value": records, **next_link})


def make_run_pages(
    run_date: date, skip: str | None = None, **records: list[dict]
) -> list[dict]:
    """Build an extraction run with one page per service; skipping a service makes it incomplete."""
    return [
        {
            "page_id": run_date.toordinal() * 100 + index,
            "run_date": run_date,
            "service": dataset.source,
            "request_id": index,
            "page_no": 1,
            "body": body(records.get(dataset.source, [])),
        }
        for index, dataset in enumerate(SERVICES)
        if dataset.source != skip
    ]
