"""Streaming results must match batch results regardless of arrival order or restarts."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from optionbook.crosscheck import get_job_sql, with_dependency_ctes
from optionbook.sections import SECTIONS
from optionbook.sources.folders import PortfolioFolders
from optionbook.streaming import edits, feeds
from optionbook.streaming.exports import apply_pending_documents
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    append_parquet_file,
    make_arrow_table,
    assert_same_rows,
    by,
    make_df,
    collect_rows,
    query_duckdb,
    crash_after,
    read_parquet_rows,
    utc,
    write_tables,
)

FEEDS = {
    feeds.equity_price_stream: "equity_quotes",
    feeds.quote_failure_stream: "equity_quotes",
    feeds.daily_close_stream: "minute_bars",
    feeds.option_quote_stream: "option_chain",
    feeds.buyback_alert_stream: "option_chain",
    edits.ledger_edit_stream: "row_edits",
}


@pytest.mark.parametrize("job", FEEDS, ids=lambda job: job.__name__)
def test_stream_matches_batch_with_late_duplicate_and_replayed_rows(
    spark, tmp_path, job
):
    tables = make_edge_case_tables(seed=3)
    output_dir = str(tmp_path / "out")
    shuffled_rows = tables.pop(FEEDS[job])
    midpoint = len(shuffled_rows) // 2
    data_dir = write_tables(
        tmp_path / "data", **tables, **{FEEDS[job]: shuffled_rows[:midpoint]}
    )
    job(spark, data_dir, output_dir)

    append_parquet_file(data_dir, FEEDS[job], shuffled_rows[midpoint // 2 :])
    os.utime(f"{data_dir}/{FEEDS[job]}.parquet/part-1.parquet", (1e9, 1e9))
    with crash_after("_staged"), pytest.raises(StreamingQueryException):
        job(spark, data_dir, output_dir)
    assert_same_rows(
        job(spark, data_dir, output_dir),
        query_duckdb(get_job_sql(job.__name__), data_dir),
    )


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "minute_bars.parquet").mkdir()
    assert collect_rows(feeds.daily_close_stream(spark, str(tmp_path))) == []


def test_edit_stream_quarantines_rejected_edits(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **make_edge_case_tables())
    edits.ledger_edit_stream(spark, data_dir, str(tmp_path / "out"))
    rejected = [
        row
        for row in query_duckdb(get_job_sql("rejected_edits"), data_dir)
        if row["edit_kind"] == "row"
    ]
    assert by(
        "edit_id", "reason", read_parquet_rows(tmp_path / "out" / "quarantine")
    ) == by("edit_ref", "reason", rejected)


def list_file_ids(folder):
    return {int(file.name.partition("~")[0]) for file in folder.glob("*/*")}


def test_pending_documents_are_applied_exactly_once_and_routed_by_status(
    spark, tmp_path
):
    tables = make_edge_case_tables()
    exports_dir = tmp_path / "exports"
    output_dir = tmp_path / "out"
    data_dir = write_tables(tmp_path / "data", **tables)
    files_df = make_df(spark, "price_exports", tables["price_exports"])
    files_df = files_df.selectExpr(
        "*", "'pending' AS folder", "export_id AS number", "body AS file_bytes"
    )
    PortfolioFolders(spark, str(exports_dir)).write(files_df)
    with crash_after("applied/batch=0"), pytest.raises(StreamingQueryException):
        apply_pending_documents(
            spark, data_dir, str(exports_dir), str(output_dir), files_per_batch=80
        )
    cells_df = apply_pending_documents(
        spark, data_dir, str(exports_dir), str(output_dir), files_per_batch=80
    )

    assert_same_rows(cells_df, query_duckdb(get_job_sql("exported_cells"), data_dir))
    statuses = by(
        "export_id",
        "status",
        query_duckdb(with_dependency_ctes("SELECT * FROM checked_documents"), data_dir),
    )
    errors = {
        export_id: status
        for export_id, status in statuses.items()
        if status not in ("ok", "temporary")
    }
    applied_ids = by(
        "export_id", "file_name", read_parquet_rows(output_dir / "applied")
    ).keys()
    assert (
        list_file_ids(exports_dir / "updated")
        == applied_ids
        == {export_id for export_id, status in statuses.items() if status == "ok"}
    )
    assert list_file_ids(exports_dir / "pending") == {
        export_id for export_id, status in statuses.items() if status == "temporary"
    }
    assert list_file_ids(exports_dir / "rejected") == errors.keys()
    assert (
        by("export_id", "reason", read_parquet_rows(output_dir / "quarantine"))
        == errors
    )


def test_polling_stream_processes_new_files_with_same_name(spark, tmp_path):
    positions = [
        {"row_id": n, "portfolio_id": 1, "row_pos": n, "symbol": "AB"[n]}
        for n in (0, 1)
    ]
    portfolios = [{"portfolio_id": 1, "snapshot_book": "book.xlsx"}]
    data_dir = write_tables(
        tmp_path / "data", snapshot_rows=positions, portfolios=portfolios
    )
    pending_dir = tmp_path / "exports" / "pending" / "1"
    pending_dir.mkdir(parents=True)
    job_args = (spark, data_dir, str(tmp_path / "exports"), str(tmp_path / "out"))

    def write_export_and_wait(hour, **prices):
        document = {section.key: {"prices": []} for section in SECTIONS}
        document["identity"] = {
            "wkb": "book.xlsx",
            "created": f"2026-06-19T{hour}:00:00",
        }
        document["equity"]["prices"] = [
            {"symbol": symbol, "price": price} for symbol, price in prices.items()
        ]
        (pending_dir / "book.json.tmp").write_text(json.dumps(document))
        (pending_dir / "book.json.tmp").replace(pending_dir / "book.json")
        deadline = time.monotonic() + 120
        while any(pending_dir.iterdir()):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(apply_pending_documents, *job_args, poll_seconds=1)
        try:
            write_export_and_wait(12, A=2)
            write_export_and_wait(11, A=1, B=1)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
        assert by("row_id", "price", stream_future.result()) == {0: 2.0, 1: 1.0}


def test_single_file_stream_ignores_nested_tables_with_same_name(spark, tmp_path):
    data_dir = tmp_path / "data [1]"
    for folder, ticker in [(data_dir, "OWN"), (data_dir / "backup", "FOREIGN")]:
        folder.mkdir()
        quotes = make_arrow_table("equity_quotes", [{"quote_id": 1, "ticker": ticker}])
        pq.write_table(quotes, folder / "equity_quotes.parquet")
    assert by(
        "ticker", "is_stale", feeds.equity_price_stream(spark, str(data_dir))
    ) == {"OWN": True}


def test_failure_stream_reads_only_affected_day_partitions(spark, tmp_path):
    def append_quote_and_run(day):
        append_parquet_file(
            tmp_path,
            "equity_quotes",
            [{"quote_id": day, "fetched_at": utc(f"2026-06-{day}T12:00")}],
        )
        return feeds.quote_failure_stream(spark, str(tmp_path), str(tmp_path / "out"))

    append_quote_and_run(15)
    # Deliberately corrupt the first day's partition so that any later read of it fails.
    (partition_file,) = (tmp_path / "out" / "seen").glob("day=*/*.parquet")
    partition_file.write_text("spoiled")
    assert [row["requests"] for row in collect_rows(append_quote_and_run(16))] == [1, 1]
