"""Fuzz test the readers against Python's parsers using randomly mutated text."""

import csv
import io
import json
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from saldomart.functions.cleaning import WHITE_SPACE, clean_amount, clean_date
from saldomart.operators.rows import create_literal_df
from saldomart.sources.datasets import COST_PLAN
from saldomart.sources.pages import inspect_pages, explode_page_records
from saldomart.sources.sheets import parse_sheet_records
from tests.comparing import assert_same_rows


def generate_mutations(seeds, alphabet, count):
    rng = random.Random(11)
    mutations = set()
    while len(mutations) < count:
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randint(0, 1) :]
            )
        mutations.add(text)
    return sorted(mutations)


def reference_clean_amount(raw):
    text = raw.strip(WHITE_SPACE)
    if (
        not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
        or abs(float(text)) > 1e17
    ):
        return None
    amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**16 else None


def reference_clean_date(raw):
    text = raw.strip(WHITE_SPACE)
    if iso_match := re.fullmatch(r"(?s)(\d{4})-(\d\d)(?:-(\d\d)(?:[T ].*)?)?", text):
        year, month, day = map(int, iso_match.groups("1"))
    elif compact_match := re.fullmatch(r"(\d{4})(\d\d)(\d\d)", text):
        year, month, day = map(int, compact_match.groups())
    elif delimited_match := re.fullmatch(r"(\d\d?)[./](\d\d?)[./](\d{4})", text):
        month, day, year = map(int, delimited_match.groups())
        if month > 12:
            month, day = day, month
    else:
        return None
    try:
        return date(year, month, day) if 1678 <= year <= 2261 else None
    except ValueError:
        return None


def test_clean_amount_matches_reference(spark):
    raw_values = generate_mutations(
        ["-12.505", "1250e-2", ".5", "0.000", "9" * 16], "0159.eE+-, \n\xa0", 8000
    )
    raw_df = create_literal_df(spark, ["raw"], [(raw,) for raw in raw_values])
    expected = [(raw, reference_clean_amount(raw)) for raw in raw_values]
    assert_same_rows(raw_df.select("raw", clean_amount(F.col("raw"))), expected)


def test_clean_date_matches_reference(spark):
    seeds = [
        "2024-02-29",
        "2024-02-29T1",
        "20241231",
        "2024-10",
        "12.31.2024",
        "13/1/2024",
    ]
    raw_values = generate_mutations(seeds, "01239-./T \n\xa0", 12_000)
    raw_df = create_literal_df(spark, ["raw"], [(raw,) for raw in raw_values])
    expected = [(raw, reference_clean_date(raw)) for raw in raw_values]
    assert_same_rows(raw_df.select("raw", clean_date(F.col("raw"))), expected)


def test_page_parsing_matches_json_module(spark):
    seed = '{"value": [{"a": -1.50e3, "b": "x: 2.0,\\"", "c": null}, {"d": 10}], "e": true}'
    bodies = generate_mutations([seed], '{}[]",:\\ 01.e-\n', 4000)
    readable_ids, expected_fields = [], []
    for page_id, body in enumerate(bodies):
        try:
            page = json.loads(body, parse_float=str, parse_int=str)
        except ValueError:
            continue
        if isinstance(page, dict):
            readable_ids.append((page_id,))
            for record_no, record in enumerate(page.get("value", []), 1):
                expected_fields += [
                    (page_id, record_no, *field) for field in record.items()
                ]

    pages_df = create_literal_df(
        spark, ["page_id", "body"], list(enumerate(bodies))
    ).withColumns(
        dict.fromkeys(["run_date", "service", "request_id", "page_no"], F.lit(1))
    )
    assert_same_rows(
        inspect_pages(pages_df).filter("readable").select("page_id"), readable_ids
    )
    result_df = explode_page_records(pages_df).select(
        "page_id", "record_no", F.explode("record")
    )
    assert_same_rows(result_df, expected_fields)


def test_sheet_parsing_round_trips_random_csv(spark):
    rng = random.Random(11)
    sheets, expected = [], []
    for file_id in range(200):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerow(["Level 1", "Level 2", "Level 3"])
        for record_no in range(1, 10):
            width = rng.randint(1, 4)
            cells = [
                "".join(rng.choices('a😀,"\n\r ', k=rng.randrange(5)))
                for _ in range(width)
            ]
            writer.writerows([[]] * rng.randrange(2) + [cells])
            levels = [cell.strip() or None for cell in [*cells, "", ""][:3]]
            expected.append((file_id, record_no, *levels))
        sheets.append((file_id, buffer.getvalue()))
    result_df = parse_sheet_records(
        create_literal_df(spark, ["file_id", "content"], sheets), COST_PLAN
    )
    assert_same_rows(result_df.select(result_df.columns[:5]), expected)
