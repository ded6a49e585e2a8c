"""Generate synthetic company data covering the edge cases the source schemas allow.

Values are sampled from small pools with many nulls, blanks and inconsistent spellings, so
duplicates, ties and unknown codes occur throughout the data.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.landing import SCHEMAS, body, write_landing

_ACCOUNTS = [
    "21000",
    "21100",
    "12000",
    "30000",
    "30010",
    "40000",
    "40840.0",
    "50000",
    "60000",
    "9",
]
_COST_CENTERS = ["1100", "1110", "1120", "1199", "2110", "2199", "9000", "a1", "Z9"]
_NAMES = [
    "Alpha AG",
    "alpha  ag",
    "Beta",
    "Ärger KG",
    "商会",
    "😀 Ltd",
    "ﬁrm",
    'say "hi"\nthere',
]
_FLAGS = ["true", "TRUE", "Ja", "y", "1", "false", "Nein", "1.0"]
_AMOUNTS = [
    "0",
    "-0.004",
    "1.005",
    "-1.005",
    "+3",
    ".5",
    "7.",
    "1250e-2",
    "25000",
    "-50000.00",
]
_BAD_AMOUNTS = ["12,50", "12.50 EUR", "NaN", "inf", "1e16", "١٢", "1 000"]
_DATES = [
    "20250131",
    "2025-02",
    "01.02.2026",
    "31.12.2025",
    "3/15/2024",
    "2026-01-31T23:30:00+02:00",
]
_BAD_DATES = [
    "2023-12-31",
    "0001-01-01",
    "9999-12-31",
    "2025-02-30",
    "45000",
    "tbd",
    "2025-1-5",
]

_VALUE_POOLS = {
    "account_no sachkonto": _ACCOUNTS,
    "vendor_no kreditor_nr kreditor": [
        "V1",
        "V1",
        "V1",
        "V2",
        "V3",
        "v1",
        "V4",
        "V5",
        "V77",
    ],
    "customer_no": ["C1", "C1", "C2", "C3", "C77"],
    "job_no dimension_2_code": [None, None, None, "P1", "P2", "p1", "P77"],
    "dimension_1_code": [None, None, None, "1115", *_COST_CENTERS],
    "external_document_no": ["A-1", "a 1", "B2", "--", "ä1"],
    "document_no": ["HOT"] * 15 + [f"D{number}" for number in range(40)],
    "document_type": ["Invoice", "Invoice", "invoice", "Payment", "Credit Memo"],
    "open reversed blocked new_page blank_line": _FLAGS,
    "phone_no": ["+1 234-567", "1234567", "12345", "999 888 7", "9998887", "555000111"],
    "post_code currency_code region_code source_code reason_code": ["A", "B"],
    "code": _COST_CENTERS,
    "totaling": [
        None,
        None,
        "1100..1199",
        "1199 | 2199",
        "9000|1110",
        "2199..1100",
        "..|1..2..3|Z..b",
    ],
    "sorting_order": ["30", "30.9", "-2.9", "last", "3e9"],
    "level_00": ["EBITDA", "Below EBITDA"],
    "level_0": [
        "A. Revenue",
        "B. Project costs",
        "C. Personnel costs",
        "D. Operating costs",
    ],
    "level_1": [None, "IT", "Travel"],
    "level_2": [None, "Rent"],
    "level_3": [None, None, "Air"],
    "frequenz": ["monthly", "Once", "yearly"],
}
_MEMBER_NUMBERS = {
    "vendor_master": [f"V{number}" for number in range(1, 14)],
    "customer_master": ["C1", "C2", "C9"],
    "project_master": ["P1", "P2", "P9"],
}
_ROW_COUNTS = {
    "gl_entries": 400,
    "vendor_ledger": 150,
    "customer_ledger": 120,
    "vendor_master": 25,
    "customer_master": 8,
    "project_master": 8,
    "cost_centers": 16,
    "pnl_layout": 14,
    "cost_plan": 150,
}
_EXTRACT_DATE = date(2026, 6, 30)


def write_edge_case_landing(landing_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    tables = {
        name: [_random_row(rng, name, _EXTRACT_DATE) for _ in range(row_count)]
        for name, row_count in _ROW_COUNTS.items()
    }
    tables["vendor_ledger"] += [
        {**row, "entry_no": 1000 + i}
        for i, row in enumerate(tables["vendor_ledger"][:30])
    ]
    tables["pnl_layout"].append(
        {"sachkonto": "60000", "level_00": "A first", "level_3": "Own line"}
    )
    tables["cost_plan"] += [
        {
            "level_3": "Own line",
            "kreditor": vendor,
            "datum": f"2026-0{month}",
            "betrag": "2",
        }
        for vendor in ("V1", "V2", "V3", "V4", "V5")
        for month in (4, 5, 6, 7)
    ]
    for rows in tables.values():
        rows += [*rng.sample(rows, 3), {}]
    return write_landing(landing_dir, **tables, service_pages=_random_pages(rng))


def _random_row(rng: random.Random, table: str, as_of: date) -> dict:
    return {
        name: _random_value(rng, table, name, as_of)
        for name in SCHEMAS[table].names
        if name != "row_no"
    }


def _random_value(rng: random.Random, table: str, column: str, as_of: date):
    if rng.random() < 0.08:
        return None
    if column.endswith(("entry_no", "_set_id")):
        return rng.choice([rng.randrange(-3, 300)] * 9 + [rng.randrange(4) * 10**15])
    if column == "system_created_at":
        return datetime(2026, 7, 1, 23, 59) - timedelta(days=rng.randrange(120))
    text = "" if rng.random() < 0.04 else _random_text(rng, table, column, as_of)
    padding = ["", "", "", "", " ", "\t", "\xa0", "\r\n", "\N{IDEOGRAPHIC SPACE}"]
    return text and rng.choice(padding) + text + rng.choice(padding)


def _random_text(
    rng: random.Random, table: str, column: str, as_of: date
) -> str | None:
    if any(
        keyword in column
        for keyword in ("amount", "_amt", "sales", "betrag", "balance", "net_")
    ):
        well_formed = [f"{rng.uniform(-900, 900):.2f}", "100.00", "-100.00"]
        return rng.choice(
            rng.choice([well_formed, well_formed, _AMOUNTS, _AMOUNTS + _BAD_AMOUNTS])
        )
    if column.endswith(("_date", "datum")):
        days_ago = rng.choice(
            [rng.randrange(-30, 30), rng.randrange(120), rng.randrange(900)]
        )
        well_formed = [str(as_of - timedelta(days=days_ago))]
        return rng.choice(
            rng.choice([well_formed, well_formed, well_formed, _DATES + _BAD_DATES])
        )
    if column == "no_":
        return rng.choice(_MEMBER_NUMBERS[table])
    for suffixes, pool in _VALUE_POOLS.items():
        if column.endswith(tuple(suffixes.split())):
            return rng.choice(pool)
    return rng.choice(_NAMES)


def _random_pages(rng: random.Random) -> list[dict]:
    """Generate four runs with failed and duplicate pages. The third run is missing a page."""
    pages = []
    for day in (5, 10, 15, 20):
        run_date = date(2026, 7, day)
        for service in list(_ROW_COUNTS)[:7]:
            for page_no in (1, 2):
                metadata = {
                    "run_date": run_date,
                    "service": service,
                    "request_id": 1,
                    "page_no": page_no,
                }
                records = [
                    _random_record(rng, service, run_date)
                    for _ in range(_ROW_COUNTS[service] // 12 + 4)
                ]
                payload = body(records, continues=page_no == 1)
                if rng.random() < 0.3:
                    truncated = payload[: rng.randrange(len(payload))]
                    pages.append(
                        {
                            **metadata,
                            "body": rng.choice(
                                [None, "<html>", "[]", truncated, truncated]
                            ),
                        }
                    )
                if (day, service, page_no) != (15, "gl_entries", 2):
                    pages.append({**metadata, "body": payload})
    pages_with_ids = [
        {"page_id": page_id, **page} for page_id, page in enumerate(pages, 1)
    ]
    return pages_with_ids + rng.sample(pages_with_ids, 10)


def _random_record(rng: random.Random, service: str, as_of: date):
    if rng.random() < 0.05:
        return rng.choice([{}, None, 7, []])
    format_name = rng.choice(
        [str.title, lambda name: f" {name.replace('_', ' ')}".upper(), str]
    )
    row = _random_row(rng, service, as_of)
    row.pop("system_created_at", None)
    fields = [
        (format_name(name), value) for name, value in row.items() if rng.random() < 0.95
    ]
    fields += [
        ("@odata.etag", "W/1"),
        ("Name", rng.choice([None, "", "Twin", 12, True])),
    ]
    rng.shuffle(fields)
    return dict(fields)
