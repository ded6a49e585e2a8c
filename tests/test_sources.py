"""Test service pages, extract runs and CSV sheets. Malformed bodies and files are synthetic."""

import csv
import io
import json
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from saldomart.audits.extracts import (
    check_extract_runs,
    source_field_audit,
    unreadable_values,
)
from saldomart.functions.names import normalize_name
from saldomart.installation import ALIASES_SETTING
from saldomart.jobs import staging
from saldomart.jobs.ingest import read_gl_pages, read_plan_sheets, read_vendor_pages
from saldomart.jobs.staging import extract_top_rows
from saldomart.sources.datasets import (
    COST_PLAN,
    GL_ENTRIES,
    PNL_LAYOUT,
    PROJECTS,
    VENDORS,
)
from saldomart.sources.landing import Landing
from saldomart.sources.pages import inspect_pages, extract_service_records
from saldomart.sources.runs import classify_runs
from saldomart.storage.warehouse import Warehouse
from tests.comparing import assert_same_rows, query_expected_rows
from tests.landing import body, make_run_pages, write_landing

RUN_DATE = date(2026, 7, 5)


def make_pages(service, *bodies):
    return [
        {
            "page_id": n,
            "run_date": RUN_DATE,
            "service": service,
            "request_id": n,
            "page_no": 1,
            "body": text,
        }
        for n, text in enumerate(bodies, 1)
    ]


def test_readable_page_requires_single_valid_json_object(spark, tmp_path):
    valid = '{"value": [{"Amount": -346.5e+1, "Open": true, "No": null, "Name": "a\\"\\u00e9"}]}'
    readable = [
        valid,
        f" {valid}\n",
        "{}",
        '{"value": null}',
        '{"value": 3}',
        '{"value": {"a": 1}}',
    ]
    unreadable = [valid[:length] for length in range(len(valid))]
    unreadable += [
        None,
        "null",
        "7",
        "<html>",
        f"[{valid}]",
        f"{valid} x",
        valid * 2,
        valid + "}",
    ]
    unreadable += [
        "{'value': []}",
        '{"value": [{"a": NaN}]}',
        '{"value": [{"a": 01}]}',
        '{"a": 1,}',
    ]
    unreadable += [
        f'{valid},"@odata.nextLink":"next"',
        f'{valid},"closed":true}}',
        f"{valid}],[1",
    ]
    pages = make_pages("gl_entries", *readable, *unreadable)
    landing = write_landing(tmp_path, service_pages=pages + pages)
    target = str(tmp_path / "out")

    readable_pages = (
        inspect_pages(Landing(spark, landing).service_pages())
        .filter("readable")
        .collect()
    )
    assert {page.body for page in readable_pages} == set(readable)
    records_df = read_gl_pages(spark, landing, target).select("page_id", "amount")
    assert_same_rows(records_df, [(1, -3465), (2, -3465)])
    quarantined_df = (
        Warehouse(spark, target).current().read("unreadable_gl_entries_pages")
    )
    assert_same_rows(
        quarantined_df.select("page_id"),
        [(page["page_id"],) for page in pages[len(readable) :]],
    )


def test_json_encoded_strings_are_not_parsed_as_records(spark, tmp_path):
    non_records = ['{"Entry_No": 2}', "{oops", ["{}"]]
    bodies = [
        body(
            [*non_records, {"Entry_No": 1, "Description": '{"a": "[1]"}', "{odd}": 1}]
        ),
        body(json.dumps([{"Entry_No": 3}])),
        body(" " + json.dumps([{"Entry_No": 4}])),
        r'{"value": ["\u007b}"]}',
    ]
    landing = write_landing(tmp_path, service_pages=make_pages("gl_entries", *bodies))
    result_df = read_gl_pages(spark, landing).select(
        "record_no", "entry_no", "description"
    )
    assert_same_rows(result_df, [(4, 1, '{"a": "[1]"}')])
    counts_df = check_extract_runs(spark, landing).select(
        "readable_pages", "record_count"
    )
    assert_same_rows(counts_df, [(4, 1)])
    assert (
        source_field_audit(spark, landing).filter("field_name = '{odd}'").count() == 1
    )


def test_configured_field_aliases_are_applied(spark, configure, tmp_path):
    page = body([{"No": "P1", "Site's Start": "2026-01-02"}])
    landing = write_landing(tmp_path, service_pages=make_pages("project_master", page))
    pq.write_table(
        pa.table({"Site's Start": ["2026-01-02"]}), tmp_path / "project_master.parquet"
    )

    def read_starting_dates():
        source = Landing(spark, landing)
        dfs = (
            source.staged(PROJECTS),
            extract_service_records(source.service_pages(), PROJECTS),
        )
        return {df.first().starting_date for df in dfs}

    assert read_starting_dates() == {None}
    configure(
        {
            ALIASES_SETTING: json.dumps(
                {"project_master": {"Site's Start": "starting_date"}}
            )
        }
    )
    assert read_starting_dates() == {date(2026, 1, 2)}
    assert source_field_audit(spark, landing).filter("target_column is null").isEmpty()


def test_parquet_extract_column_names_and_types_are_normalized(spark, tmp_path):
    landing = write_landing(tmp_path)
    extracts = {
        "gl_entries": {
            "Entry No": ["7"],
            "Posting Date": [date(2026, 1, 2)],
            "AMOUNT": ["1,5"],
        },
        "vendor_master": {"No": ["V1"], "Name": ["Firm"]},
        "pnl_layout": {"Sachkonten": [4000], "GuV Level 1": ["IT"]},
    }
    for name, columns in extracts.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    entries_df = staging.stg_gl_ledger_entries(spark, landing).select(
        "entry_no", "posting_date"
    )
    layout_df = staging.stg_financial_statement_layout(spark, landing)
    assert_same_rows(entries_df, [(7, date(2026, 1, 2))])
    assert_same_rows(staging.stg_vendors(spark, landing).select("vendor_no"), [("V1",)])
    assert_same_rows(layout_df.select("gl_account_no", "pnl_level_1"), [("4000", "IT")])
    assert_same_rows(
        unreadable_values(spark, landing).select("column_name"), [("AMOUNT",)]
    )


def test_extract_uses_first_non_null_column_even_if_blank(spark, tmp_path):
    landing = write_landing(tmp_path)
    columns = {
        "Number": ["A", " ", None],
        "no_": ["B", "C", "D"],
        "Colour": ["x", "y", "z"],
    }
    pq.write_table(pa.table(columns), tmp_path / "vendor_master.parquet")
    vendors_df = Landing(spark, landing).cleaned(VENDORS).select("vendor_no")
    assert_same_rows(vendors_df, [("A",), (None,), ("D",)])
    counts = Landing(spark, landing).field_counts(VENDORS)
    assert (counts["vendor_no"], counts["vendor_name"]) == (2, 0)


@pytest.mark.parametrize("manager", ["KVSResponsible_Name", "KVS Responsible Name"])
def test_project_master_maps_add_on_fields(spark, tmp_path, manager):
    record = {
        manager: "Kim",
        "KVSPSA Starting Date": "2026-01-02",
        "KVSPSA_Ending_Date": "20260304",
    }
    path = write_landing(
        tmp_path, service_pages=make_run_pages(RUN_DATE, project_master=[record])
    )
    pq.write_table(pa.Table.from_pylist([record]), tmp_path / "project_master.parquet")
    landing = Landing(spark, path)
    for df in (
        landing.cleaned(PROJECTS),
        extract_service_records(landing.service_pages(), PROJECTS),
    ):
        result_df = df.select("project_manager_name", "starting_date", "ending_date")
        assert_same_rows(result_df, [("Kim", date(2026, 1, 2), date(2026, 3, 4))])


def test_ledger_without_date_column_fails_before_any_write(spark, tmp_path):
    landing = write_landing(tmp_path)
    target = tmp_path / "out"
    pq.write_table(
        pa.table({"Booked On": ["2026-01-02"]}), tmp_path / "vendor_ledger.parquet"
    )
    with pytest.raises(ValueError, match="vendor_ledger is a posting date"):
        staging.staging_load(spark, landing, str(target))
    assert not target.exists()


def test_unquoted_json_numbers_preserve_precision(spark, tmp_path):
    record = """{"Entry No": 9007199254740993.0, "amount" : 1234567890123456.78,
        "Document_No": 1.50, "Description": "\\": 2.50, \\\\", "Reversed": 1.0, "Job_No": true}"""
    landing = write_landing(
        tmp_path, service_pages=make_pages("gl_entries", f'{{"value": [{record}]}}')
    )
    row = read_gl_pages(spark, landing).first()
    assert (row.entry_no, row.amount) == (
        9007199254740993,
        Decimal("1234567890123456.78"),
    )
    assert (row.document_no, row.description) == ("1.50", '": 2.50, \\')
    assert (row.reversed, row.job_no) == (False, "true")


def test_each_record_uses_first_non_null_field(spark, tmp_path):
    records = [
        {"number": "A", "No": "B"},
        {"No": "B", "number": "A"},
        "no record",
        {"No.": None, "Vendor No": "C"},
        {"No": " ", "number": "hidden"},
    ]
    duplicate_key_body = '{"value": [{"No": null, "No": "D", "No": "E"}]}'
    landing = write_landing(
        tmp_path,
        service_pages=make_pages("vendor_master", body(records), duplicate_key_body),
    )
    result_df = read_vendor_pages(spark, landing).select(
        "page_id", "record_no", "vendor_no"
    )
    assert_same_rows(
        result_df, [(1, 1, "A"), (1, 2, "B"), (1, 4, "C"), (1, 5, None), (2, 1, "D")]
    )


def test_field_audit_reports_source_to_target_mapping(spark, tmp_path):
    record = {"Remaining Amt LCY": 1, "External Document No.": " ", "@odata.etag": None}
    landing = write_landing(
        tmp_path, service_pages=make_pages("vendor_ledger", body([record]))
    )
    audit_df = source_field_audit(spark, landing)
    assert_same_rows(
        audit_df.select("normalized_name", "target_column", "filled_count"),
        [
            ("remaining_amt_lcy", "remaining_amount_lcy", 1),
            ("external_document_no_", None, 0),
            ("odata_etag", None, 0),
        ],
    )


def test_extract_run_check_validates_pagination(spark, tmp_path):
    has_next = body([], continues=True)
    last = body([])
    failed = "<html>"
    requests = {
        "whole": [(1, has_next), (2, last)],
        "whole after a retry": [(1, failed), (1, has_next), (2, last), (3, failed)],
        "whole with an empty link": [(1, '{"@odata.nextLink": ""}')],
        "no last page": [(1, has_next), (2, has_next)],
        "hole": [(1, has_next), (3, last)],
        "hole and double": [(1, has_next), (1, has_next), (3, last)],
        "from zero": [(0, has_next), (2, last)],
        "ends twice": [(1, last), (2, last)],
        "only failures": [(1, failed)],
    }
    rows = [(name, *page) for name, pages in requests.items() for page in pages]
    pages = [
        {
            "page_id": n,
            "run_date": RUN_DATE,
            "service": name,
            "request_id": 1,
            "page_no": page_no,
            "body": text,
        }
        for n, (name, page_no, text) in enumerate(rows)
    ]
    status_df = check_extract_runs(spark, write_landing(tmp_path, service_pages=pages))
    expected = [(name, 0 if name.startswith("whole") else 1) for name in requests]
    assert_same_rows(status_df.select("service", "broken_requests"), expected)


def test_complete_run_requires_all_services(spark, tmp_path):
    next_date = date(2026, 7, 6)
    landing = write_landing(
        tmp_path,
        service_pages=make_run_pages(RUN_DATE)
        + make_run_pages(next_date, "cost_centers"),
    )
    runs = classify_runs(Landing(spark, landing).service_pages())
    assert (runs.complete, runs.refused) == ([RUN_DATE], [next_date])


def test_sheet_parsing_handles_quoting_and_ragged_rows(spark, tmp_path):
    content = (
        '\r\n"Kreditor Nr",Kreditor,Kreditor Nr.,"Kreditor\nName", Kreditor-Name ,Betrag\r\n'
        'V1,V2,x,x,"Smith, ""Jo""\r\n\r\nand sons",1.005,surplus\r\n'
        "\n"
        '"",V2,x,x,a\rb\n'
        " ,V2\n"
        ",,\n"
        ',"V3",,,""""'
    )
    contents = [content, "", "Betrag\n"]
    sheets = [
        {"file_id": n, "file_name": "f", "content": text}
        for n, text in enumerate(contents)
    ]
    result_df = read_plan_sheets(spark, write_landing(tmp_path, plan_sheets=sheets))
    assert_same_rows(
        result_df.select("record_no", "vendor_no", "vendor_name", "plan_amount"),
        [
            (1, "V1", 'Smith, "Jo"\r\n\r\nand sons', Decimal("1.01")),
            (2, "V2", "a\rb", None),
            (3, None, None, None),
            (4, None, None, None),
            (5, "V3", '"', None),
        ],
    )


def test_sheet_parsing_matches_csv_module(spark, company, tmp_path):
    plan, record_keys = [], []
    for sheet in pq.read_table(f"{company}/plan_sheets.parquet").to_pylist():
        header, *records = filter(
            None, csv.reader(io.StringIO(sheet["content"], newline=""))
        )
        for record_no, record in enumerate(records, 1):
            cells = [
                (normalize_name(name), cell)
                for name, cell in zip(header, record)
                if cell
            ]
            record_keys.append((sheet["file_id"], record_no))
            plan.append(
                {
                    field.extract_columns[0]: cell
                    for name, cell in reversed(cells)
                    for field in COST_PLAN.fields
                    if name in field.spellings
                }
            )
    _, cleaned = query_expected_rows(
        "stg_plan_values", write_landing(tmp_path, cost_plan=plan)
    )
    expected = [
        (*key, *row[:-1]) for key, row in zip(record_keys, cleaned, strict=True)
    ]
    assert_same_rows(read_plan_sheets(spark, company), expected)


def test_long_strings_are_not_truncated(spark, tmp_path):
    name = 'a "b", \\\n📎' * 50_000
    page = body([{"No": "V", "Name": "short"}] * 20_000 + [{"No": 1.5, "Name": name}])
    sheet = io.StringIO()
    csv.writer(sheet).writerows([["Kreditor Name"], [name, *"x" * 20_000]])
    landing = write_landing(
        tmp_path,
        service_pages=make_pages("vendor_master", page),
        plan_sheets=[{"file_id": 1, "content": sheet.getvalue()}],
    )
    assert (
        read_vendor_pages(spark, landing)
        .filter("vendor_no = '1.5'")
        .first()
        .vendor_name
        == name
    )
    assert read_plan_sheets(spark, landing).first().vendor_name == name


def test_reads_sources_from_csv_and_json_files(spark, tmp_path):
    (tmp_path / "pnl_layout.csv").write_text(
        "Sachkonten,GuV Level 1\n4000,IT\n", "utf-8-sig"
    )
    (tmp_path / "vendor_master.json").mkdir()
    for page_no, name in ((2, "earlier"), (10, "later")):
        page_path = tmp_path / "vendor_master.json" / f"page-{page_no}.json"
        page_path.write_text(
            json.dumps({"value": [{"No": "V1", "Name": name}]}, indent=2)
        )
    request_partition = "run_date=2026-07-05/service=gl_entries/request_id=4"
    partition_dir = tmp_path / "service_pages.json" / request_partition / "page_no=1"
    partition_dir.mkdir(parents=True)
    (partition_dir / "17.json").write_text("{}")

    landing = Landing(spark, str(tmp_path))
    assert_same_rows(
        landing.staged(PNL_LAYOUT).select("gl_account_no", "pnl_level_1"),
        [("4000", "IT")],
    )
    assert_same_rows(
        landing.staged(VENDORS, row_cap=1).select("vendor_name"), [("earlier",)]
    )
    assert_same_rows(
        landing.service_pages(), [(17, RUN_DATE, "gl_entries", 4, 1, "{}")]
    )
    with pytest.raises(FileNotFoundError, match="gl_entries"):
        landing.staged(GL_ENTRIES)

    (tmp_path / "vendor_master.json/page-11.json").write_text('{"value": [')
    with pytest.raises(Exception, match="Page 11 of a full extract is unreadable"):
        landing.staged(VENDORS).collect()
    (partition_dir / "latest.json").write_text("{}")
    with pytest.raises(Exception, match="latest.json lacks a page number"):
        landing.service_pages().collect()
    assert (
        landing.service_pages()
        .filter("service = 'vendor_master'")
        .rdd.getNumPartitions()
        == 0
    )


@pytest.mark.parametrize("cap", [0, -1])
def test_extract_top_rows_requires_positive_row_limit(spark, odd_company, cap):
    with pytest.raises(ValueError, match="positive"):
        extract_top_rows(spark, odd_company, cap)


def test_start_date_filter_applies_before_row_limit(spark, tmp_path):
    days = ["2023-12-31", "bad", "2024-01-01", "2025-01-01", "2024-06-01"]
    landing = write_landing(
        tmp_path, gl_entries=[{"posting_date": day} for day in days]
    )
    assert_same_rows(extract_top_rows(spark, landing, 2).select("row_no"), [(3,), (4,)])
