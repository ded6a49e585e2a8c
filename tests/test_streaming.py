"""Test that streaming results match batch results regardless of batching, order or restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from saldomart import cli
from saldomart.storage.warehouse import Draft, Warehouse
from saldomart.streaming import ledger, pages
from saldomart.streaming.runner import TriggerConfig
from saldomart.streaming.tables import MAX_UNCOMPACTED_FOLDERS, filter_by_batch_ranges
from tests.comparing import assert_same_rows
from tests.landing import SCHEMAS, body, make_run_pages, write_table

STREAM_SOURCES = {
    "stream_gl_fact_load": ["gl_entries"],
    "stream_pnl_by_month": ["gl_entries"],
    "stream_budget_overruns": ["gl_entries"],
    "stream_document_match": ["gl_entries", "vendor_ledger"],
    "stream_page_ingest": ["service_pages"],
    "stream_open_items": ["service_pages"],
}
ONE_FILE_PER_BATCH = TriggerConfig(batch_bytes=1)


class StreamingLanding:
    """A landing zone with static tables and an input directory for each streaming table."""

    def __init__(
        self, base_dir: Path, streaming_tables: list[str], **static_tables: list[dict]
    ):
        self.source = base_dir / "landing"
        self.target = base_dir / "warehouse"
        for name in SCHEMAS:
            if name in streaming_tables:
                (self.source / f"{name}.parquet").mkdir(parents=True)
            else:
                write_table(
                    self.source / f"{name}.parquet", name, static_tables.get(name, [])
                )

    def land(self, name: str, rows: list[dict]) -> None:
        folder = self.source / f"{name}.parquet"
        write_table(folder / f"{len(list(folder.iterdir()))}.parquet", name, rows)

    def run(self, spark, job, **options):
        return job(
            spark, str(self.source), str(self.target), ONE_FILE_PER_BATCH, **options
        )


def make_cost_entry(row_no, entry_no, amount, day="2026-01-10"):
    posting_fields = {"posting_date": day, "g_l_account_no": "60", "document_no": "D"}
    return {"row_no": row_no, "entry_no": entry_no, "amount": amount, **posting_fields}


@pytest.fixture
def costs(tmp_path):
    return StreamingLanding(
        tmp_path,
        ["gl_entries"],
        pnl_layout=[{"sachkonto": "60", "level_1": "IT"}],
        vendor_ledger=[
            {"posting_date": "2026-01-10", "document_no": "D", "vendor_no": "V1"}
        ],
        cost_plan=[
            {"datum": "2026-01", "level_1": "IT", "kreditor": "V1", "betrag": "100"}
        ],
    )


@pytest.mark.parametrize("published", [False, True])
def test_crash_before_or_after_publish_recovers_exactly_once(
    spark, costs, monkeypatch, published
):
    original_publish = Draft.publish

    def fail_on_second_batch(draft):
        if draft.number == 1 or published:
            original_publish(draft)
        if draft.number == 2:
            raise OSError("power cut")

    costs.land("gl_entries", [make_cost_entry(1, 1, "10")])
    costs.land("gl_entries", [make_cost_entry(2, 2, "5")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Draft, "publish", fail_on_second_batch)
        costs.run(spark, ledger.stream_pnl_by_month)
    totals_df = costs.run(spark, ledger.stream_pnl_by_month)
    assert_same_rows(totals_df.select("entry_count", "result_amount"), [(2, -15)])


def test_restart_without_checkpoint_does_not_double_count(spark, costs, tmp_path):
    costs.land("gl_entries", [make_cost_entry(1, 1, "10")])
    expected_df = costs.run(spark, ledger.stream_pnl_by_month)
    ignore_checkpoints = shutil.ignore_patterns("_streams")
    costs.target = shutil.copytree(
        costs.target, tmp_path / "restored", ignore=ignore_checkpoints
    )
    assert_same_rows(costs.run(spark, ledger.stream_pnl_by_month), expected_df)


def test_overrun_alerts_are_inserted_updated_and_deleted(spark, costs, capsys):
    def run_and_collect_overruns():
        return [
            row.overrun_amount
            for row in costs.run(spark, ledger.stream_budget_overruns).collect()
        ]

    costs.land("gl_entries", [make_cost_entry(5, 1, "120")])
    assert run_and_collect_overruns() == [20]
    costs.land("gl_entries", [make_cost_entry(6, 2, "-15")])
    assert run_and_collect_overruns() == [5]
    statement = "select every(overrun_amount = 5) from live_budget_overruns"
    assert cli.main(["sql", str(costs.target), statement]) == 0
    assert "|true" in capsys.readouterr().out
    costs.land("gl_entries", [make_cost_entry(1, 1, "120", day="2025-03-01")])
    assert run_and_collect_overruns() == []


def test_new_entries_are_appended_without_rewriting(spark, costs):
    assert costs.run(spark, ledger.stream_gl_fact_load).isEmpty()
    costs.land("gl_entries", [make_cost_entry(1, 1, "10")])
    initial_files = costs.run(spark, ledger.stream_gl_fact_load).inputFiles()
    costs.land("gl_entries", [make_cost_entry(2, 2, "20"), make_cost_entry(3, 1, "99")])
    fact_df = costs.run(spark, ledger.stream_gl_fact_load)
    assert set(initial_files) < set(fact_df.inputFiles())
    assert_same_rows(fact_df.select("amount"), [(10,), (20,)])


def test_small_batches_do_not_rewrite_large_history(spark, costs):
    history_size = 50_000
    num_batches = 2 * MAX_UNCOMPACTED_FOLDERS
    costs.land(
        "gl_entries", [make_cost_entry(1000 + i, i, "1") for i in range(history_size)]
    )
    costs.run(spark, ledger.stream_pnl_by_month)
    for batch in range(num_batches):
        # Each batch updates one existing entry and inserts a new one.
        costs.land(
            "gl_entries",
            [
                make_cost_entry(batch, 3000 * batch, "2"),
                make_cost_entry(99, history_size + batch, "1"),
            ],
        )
    totals_df = costs.run(spark, ledger.stream_pnl_by_month).select(
        "entry_count", "result_amount"
    )
    assert_same_rows(
        totals_df, [(history_size + num_batches, -history_size - 2 * num_batches)]
    )

    written_files = costs.target.glob(f"{ledger.PNL_ENTRIES.name}/**/*.parquet")
    assert (
        sum(pq.read_metadata(file).num_rows for file in written_files)
        < history_size + 6 * num_batches
    )
    tables = Warehouse(spark, str(costs.target)).current().tables
    assert all(
        len(table.folders) <= MAX_UNCOMPACTED_FOLDERS for table in tables.values()
    )


def test_batch_key_range_filter_is_pushed_down(spark, tmp_path, capsys):
    spark.range(100_000).write.parquet(f"{tmp_path}/stored")
    batch_df = spark.createDataFrame([(7,), (90_000,), (None,)], "id long")
    filtered_df = filter_by_batch_ranges(
        spark.read.parquet(f"{tmp_path}/stored"), batch_df, "id"
    )
    assert_same_rows(filtered_df, [(7,), (90_000,)])
    filtered_df.explain("formatted")
    assert "LessThanOrEqual(id,7)" in capsys.readouterr().out


def test_stream_excludes_entries_before_start_date(spark, costs):
    costs.land(
        "gl_entries",
        [
            make_cost_entry(1, 1, "10", "2023-05-01"),
            make_cost_entry(2, 2, "5", "2022-12-31"),
        ],
    )
    totals_df = costs.run(
        spark, ledger.stream_pnl_by_month, start_date=date(2023, 1, 1)
    )
    assert_same_rows(totals_df.select("year_month"), [("2023-05",)])


def test_stale_open_item_version_is_ignored(spark, tmp_path):
    item = {
        "entry_no": 1,
        "vendor_no": "V1",
        "posting_date": "2026-06-01",
        "due_date": "2026-07-01",
    }

    def make_item_pages(day, remaining_amount):
        entry = {**item, "open": "true", "remaining_amt_lcy": remaining_amount}
        return make_run_pages(date(2026, 7, day), vendor_ledger=[entry])

    landing = StreamingLanding(
        tmp_path, ["service_pages"], vendor_ledger=[{**item, "open": "false"}]
    )
    landing.land("service_pages", make_item_pages(10, "-30"))
    assert_same_rows(landing.run(spark, pages.stream_open_items), [("V1", 1, -30, -30)])
    landing.land("service_pages", make_item_pages(5, "-80"))
    open_items_df = landing.run(spark, pages.stream_open_items, as_of=date(2026, 7, 1))
    assert_same_rows(open_items_df, [("V1", 1, -30, 0)])


def test_unreadable_pages_are_quarantined_once(spark, tmp_path):
    landing = StreamingLanding(tmp_path, ["service_pages"])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_scratch_files = set(checkpoint_dir.rglob("*.parquet"))
    # Synthetic gateway error response.
    error_page = {**make_run_pages(date(2026, 7, 5))[0], "body": "<html>timeout</html>"}
    landing.land("service_pages", [error_page, error_page])
    landing.land("service_pages", [error_page])
    assert landing.run(spark, pages.stream_page_ingest).isEmpty()
    quarantined_df = pages.UNREADABLE_PAGES.read(
        Warehouse(spark, str(landing.target)).current()
    )
    assert_same_rows(quarantined_df.select("page_id"), [(error_page["page_id"],)])
    written_tables = sorted(
        folder.parent.name for folder in landing.target.glob("*/write=*")
    )
    assert written_tables == [pages.SEEN_PAGES.name, pages.UNREADABLE_PAGES.name]
    assert set(checkpoint_dir.rglob("*.parquet")) == initial_scratch_files


def test_running_stream_ingests_new_json_pages(spark, tmp_path):
    request_dir = (
        tmp_path
        / "service_pages.json/run_date=2026-07-05/service=gl_entries/request_id=1"
    )
    (request_dir / "page_no=1").mkdir(parents=True)
    warehouse = Warehouse(spark)

    with ThreadPoolExecutor() as pool:
        trigger = TriggerConfig(every="100 milliseconds")
        future = pool.submit(
            pages.stream_page_ingest, spark, str(tmp_path), warehouse.root, trigger
        )
        wait_until(lambda: spark.streams.active or future.done())
        try:
            (tmp_path / "download").write_text(body([{"Entry_No": 1, "Amount": 2.5}]))
            (tmp_path / "download").rename(request_dir / "page_no=1" / "7.json")
            wait_until(lambda: warehouse.newest_number() or future.done())
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(future.result(), [(date(2026, 7, 5), "gl_entries", 1, 1, 2.5)])


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)
