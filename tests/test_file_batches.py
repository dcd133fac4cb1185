"""Test that Python tasks process files in small Arrow batches, regardless of partition size."""

from threading import Barrier, Event

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from optionbook.session import FILE_BATCH_BYTES, session_setting, use_small_batches
from optionbook.sources import folders, xlsx
from optionbook.sources.storage import run_concurrently

FILES, MOST_BYTES = 120, 3 << 20


@pytest.fixture
def files(spark):
    """Return 12 MB of synthetic files in a single partition."""
    id_exprs = (
        "id AS file_id",
        "1L AS portfolio_id",
        "'live' AS folder",
        "id || '.xlsx' AS file_name",
    )
    return spark.range(0, FILES, 1, 1).selectExpr(
        *id_exprs, "binary(repeat(string(id % 10), 100000)) AS file_bytes"
    )


def enforce_batch_size_limit(monkeypatch, module):
    iter_rows, max_bytes = module._rows, MOST_BYTES

    def iter_rows_with_size_check(batches):
        for batch in batches:
            if batch.nbytes > max_bytes:
                raise MemoryError(f"A batch has {batch.nbytes} bytes")
            yield from iter_rows([batch])

    monkeypatch.setattr(module, "_rows", iter_rows_with_size_check)


def test_files_are_written_in_small_batches(spark, files, tmp_path, monkeypatch):
    enforce_batch_size_limit(monkeypatch, folders)
    written_files = folders.PortfolioFolders(spark, str(tmp_path)).write(files)
    assert tuple(written_files.agg(count("*"), F.sum("size")).first()) == (
        FILES,
        FILES * 100_000,
    )


def test_archived_workbooks_are_unzipped_in_small_batches(files, monkeypatch):
    enforce_batch_size_limit(monkeypatch, xlsx)
    workbooks = files.selectExpr(
        "*", "file_id AS book", "file_name AS label", "string(NULL) AS only_sheet"
    )
    assert xlsx.unzip_workbooks(workbooks).filter("role = 'error'").count() == FILES


def test_batch_size_is_restored_only_after_last_concurrent_context_exits(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    both_entered = Barrier(2, timeout=60)
    first_exited = Event()

    def exit_first():
        with use_small_batches(spark):
            both_entered.wait()
        first_exited.set()

    def exit_last():
        with use_small_batches(spark):
            both_entered.wait()
            first_exited.wait(60)
            return spark.conf.get(key)

    with session_setting(spark, key, 50_000_000):
        assert run_concurrently(spark, exit_first, exit_last)[1] == str(
            FILE_BATCH_BYTES
        )
        assert spark.conf.get(key) == "50000000"


def test_copies_are_read_back_in_small_batches(spark, files, tmp_path, monkeypatch):
    copies = folders.PortfolioFolders(spark, str(tmp_path)).write(files).coalesce(1)
    enforce_batch_size_limit(monkeypatch, xlsx)
    workbooks = folders.with_file_bytes(copies).selectExpr(
        "*", "file_id AS book", "uri AS label", "'Trades' AS only_sheet"
    )
    assert xlsx.unzip_workbooks(workbooks).filter("role = 'error'").count() == FILES
