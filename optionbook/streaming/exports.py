"""Streaming job that applies price documents from the pending folders to a persisted snapshot."""

from __future__ import annotations

import math
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from optionbook.operators import price_updates
from optionbook.operators.positions import explode_sections
from optionbook.operators.price_updates import PRICE_VERSION_TYPE, TARGET_COLUMNS
from optionbook.operators.updates import version_column_name, with_version_columns
from optionbook.sections import SECTIONS
from optionbook.sources import price_documents
from optionbook.sources.byte_ranges import SPLIT_BYTES
from optionbook.sources.folders import PortfolioFolders
from optionbook.sources.partitioned import BY_SHEET, RangePartitionedTable
from optionbook.sources.price_documents import (
    PENDING,
    REJECTED,
    UPDATED,
    read_document_files,
    select_rejected_documents,
)
from optionbook.sources.schemas import to_ddl
from optionbook.sources.storage import JobRun, run_concurrently
from optionbook.sources.tables import DataDir, read_for_update, read_table
from optionbook.streaming.runner import start

_MANIFEST_SCHEMA = {
    "file_id": "bigint",
    "portfolio_id": "bigint",
    "file_name": "string",
    "size": "bigint",
    "path": "string",
    "uri": "string",
}


def apply_pending_documents(
    spark: SparkSession,
    data_dir: DataDir,
    exports_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
    files_per_batch: int = 100_000,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Apply each complete document under ``exports_dir`` to a persisted snapshot, and return the updated cells.

    Each price cell in ``snapshot`` is versioned by its source document, so a late, older document only updates
    cells that no newer one has written. Applied files are recorded in ``applied`` and moved to the updated folder;
    invalid files are recorded in ``quarantine`` and moved to the rejected folder. Temporary files are ignored.
    Polling scans only the directories of known portfolios; other directories are scanned at each startup.
    """
    run = JobRun(
        spark,
        out_dir,
        "apply_pending_documents",
        data_dir=data_dir,
        exports_dir=exports_dir,
    )
    folders = PortfolioFolders(spark, exports_dir)

    def load_initial_snapshot() -> DataFrame:
        return with_version_columns(
            read_for_update(spark, data_dir, "snapshot_rows"),
            TARGET_COLUMNS,
            PRICE_VERSION_TYPE,
        )

    def process_batch(files: DataFrame, batch_id: int) -> None:
        portfolios = read_table(spark, data_dir, "portfolios")
        # After a restart, a file can appear in two manifests and will have been moved before the second is read.
        repartitioned_files = files.repartition(spark.sparkContext.defaultParallelism)
        documents, entries = read_document_files(
            repartitioned_files, portfolios, split_bytes, keep=True
        )
        if documents.isEmpty():
            return

        def apply_price_updates() -> DataFrame:
            partitions = snapshot.parts_of(documents.filter("status = 'ok'"))
            snapshot.update_cells(
                partitions,
                price_updates.build_price_patch(snapshot.read(partitions), entries),
                "row_id",
            )
            return price_documents.select_accepted_documents(documents)

        batch_dir = f"batch={batch_id}"
        run.tables(
            {
                f"applied/{batch_dir}": apply_price_updates,
                f"quarantine/{batch_dir}": select_rejected_documents(documents),
            }
        )
        folders.move(
            documents, when(col("status") == "ok", UPDATED).otherwise(REJECTED)
        )

    stage_files = partial(_stage_pending_files, run, folders, files_per_batch)
    open_snapshot = partial(
        RangePartitionedTable.open_or_store,
        spark,
        run.path("snapshot"),
        load_initial_snapshot,
        BY_SHEET,
    )
    run.create("receipts")
    snapshot, _ = run_concurrently(spark, open_snapshot, stage_files)
    manifests = (
        spark.readStream.schema(to_ddl(_MANIFEST_SCHEMA))
        .option("maxFilesPerTrigger", 1)
        .parquet(run.path("receipts/r*"))
    )
    query = start(manifests, run, process_batch, poll_seconds)
    try:
        while poll_seconds and not query.awaitTermination(poll_seconds):
            query.processAllAvailable()
            stage_files(read_table(spark, data_dir, "portfolios"))
        query.awaitTermination()
    finally:
        query.stop()

    cells = explode_sections(
        SECTIONS,
        lambda s: f"{s.target_column} AS price, {version_column_name(s.target_column)} AS stamp",
    )
    updated_cells = snapshot.read().select("row_id", cells).filter("stamp IS NOT NULL")
    return updated_cells.select(
        "row_id", "section_key", "price", "stamp.export_id", "stamp.created_at"
    )


def _stage_pending_files(
    run: JobRun,
    folders: PortfolioFolders,
    files_per_batch: int,
    portfolios: DataFrame | None = None,
) -> None:
    """Assign IDs to pending documents by arrival time, and write one manifest per batch.

    All documents from a workbook share a file name, so renaming each with its ID prevents it from being overwritten
    while it is being applied. The stream reads the manifests, so it never has to track individual files.
    """
    pending_files = folders.listing(PENDING, portfolios).filter(
        "endswith(file_name, '.json')"
    )
    if file_count := pending_files.count():
        staged_files = folders.move(pending_files, lit(PENDING)).select(
            *_MANIFEST_SCHEMA
        )
        run.publish(
            f"receipts/r{uuid.uuid4().hex}",
            staged_files.repartition(math.ceil(file_count / files_per_batch)),
        )
