"""Per-portfolio file storage, laid out as ``<root>/<folder>/<portfolio_id>/<file name>``.

A file name may have a numeric prefix, as in ``17~Trust.xlsm``. The prefix becomes the file ID and lets
files with the same name coexist; unprefixed files use a hash of their path. Characters that are unsafe
for file systems or Spark's file listing are percent-encoded.

Files are listed, read, written and moved on executors, and each operation is safe to retry after executor loss.
A file listing is a metadata-only DataFrame; use ``with_file_bytes`` to load contents for the rows that need them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    explode,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    split_part,
    struct,
    timestamp_micros,
    try_url_decode,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from optionbook.session import (
    FILE_BATCH_BYTES,
    register_pickle_by_value,
    use_small_batches,
)
from optionbook.sources.storage import Folder, checkpoint_df
from optionbook.sources.tables import DataDir, read_file_table, read_table
from optionbook.sources.task_files import resolve_filesystem, whole_file

register_pickle_by_value(__name__)

_UNSAFE_PATTERN = r'[%/\\:*?"<>|\[\]{}\x00-\x1f]|\A[._]|(?<=[0-9])~'
_EMPTY_NAME = "%"

FileListing = Iterator[tuple[str, arrow_fs.FileInfo]]


def _encode_name(name: str, unsafe_pattern: str) -> str:
    return (
        re.sub(
            unsafe_pattern,
            lambda match: "".join(f"%{byte:02X}" for byte in match[0].encode()),
            name,
        )
        or _EMPTY_NAME
    )


def _decode_name(name: Column) -> Column:
    decoded = try_url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name == _EMPTY_NAME, "").otherwise(coalesce(decoded, name))


def _parse_numeric_prefix(name: Column) -> Column:
    return regexp_substr(name, lit(r"\A-?[0-9]+(?=~)")).try_cast("bigint")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _entries(root: str, places: Iterator[tuple]) -> FileListing:
    """Yield the non-hidden entries of each directory. Missing directories are treated as empty."""
    file_system, base_path = resolve_filesystem(root)
    for (directory,) in places:
        for entry in file_system.get_file_info(
            arrow_fs.FileSelector(f"{base_path}/{directory}", allow_not_found=True)
        ):
            if not entry.base_name.startswith("."):
                yield f"{directory}/{entry.base_name}", entry


def _read_file_bytes(uri: str) -> bytes | None:
    file_system, path = resolve_filesystem(uri)
    try:
        with file_system.open_input_file(path) as file:
            return file.read()
    except FileNotFoundError:
        return None


def with_file_bytes(files_df: DataFrame) -> DataFrame:
    """Add ``file_bytes`` to a listing, with null for files that no longer exist. Archived files already have it."""

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, uri in enumerate(batch["uri"].to_pylist(), 1):
                contents.append(_read_file_bytes(uri))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= FILE_BATCH_BYTES or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    if "file_bytes" in files_df.columns:
        return files_df
    return files_df.mapInArrow(
        read_contents, StructType(list(files_df.schema)).add("file_bytes", "binary")
    )


class PortfolioFolders:
    """File storage for all portfolios under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Folder(spark, root)
        self._unsafe = _UNSAFE_PATTERN
        # A JVM started in an ASCII locale cannot open local files with non-ASCII names.
        if (
            self._root.uri.startswith("file:")
            and spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8"
        ):
            self._unsafe += r"|[^ -~]"

    def listing(
        self, folder: str | None = None, portfolios: DataFrame | None = None
    ) -> DataFrame:
        """List the files currently in ``folder``, or in all folders by default.

        If ``portfolios`` is given, tasks list their directories directly. Otherwise the directories must
        be discovered first, which limits parallelism to one task per folder.
        """
        top_dirs = [
            name
            for name in ([folder] if folder else self._root.names())
            if not self._root.has_file(name)
        ]
        dir_names = lit(top_dirs).cast("array<string>")
        parallelism = self._spark.sparkContext.defaultParallelism
        if portfolios is None:
            top_dirs_df = self._spark.range(
                0, len(top_dirs), 1, max(len(top_dirs), 1)
            ).select(dir_names[col("id")])
            dirs_df = self._in_tasks(top_dirs_df, _entries).filter("NOT is_file")
        else:
            dirs_df = portfolios.withColumn("top", explode(dir_names)).selectExpr(
                "concat(top, '/', portfolio_id) AS path"
            )
        files_df = self._described(
            self._in_tasks(dirs_df.select("path").repartition(parallelism), _entries)
        )
        return checkpoint_df(files_df.repartition(parallelism))

    def read(self, folder: str | None = None) -> DataFrame:
        return with_file_bytes(self.listing(folder))

    def write(self, files_df: DataFrame) -> DataFrame:
        """Write each row's ``file_bytes`` to ``<folder>/<portfolio_id>/<file_name>`` and return the files' listing.

        The optional ``number`` column is used as the file name prefix.
        """
        path_columns = [
            name
            for name in ("folder", "portfolio_id", "file_name", "number")
            if name in files_df.columns
        ]
        return self.write_pieces(
            files_df.select(
                struct(*path_columns), col("file_bytes").cast("binary"), lit(False)
            )
        )

    def write_pieces(self, chunks_df: DataFrame, separator: bytes = b"") -> DataFrame:
        """Stream consecutive (destination, bytes, is list item) rows to files without buffering whole files.

        A row with a non-null destination starts a new file, and ``separator`` is written between adjacent
        list items. A file becomes visible, replacing any existing one, only once it is complete.
        Returns a listing of the written files.
        """
        unsafe_pattern = self._unsafe

        def write_files(root: str, rows: Iterator[tuple]) -> FileListing:
            (file_system, base_path), row = resolve_filesystem(root), next(rows, None)
            while row:
                destination, content, prev_is_item = row
                prefix = (
                    ""
                    if destination.get("number") is None
                    else f"{destination['number']}~"
                )
                folder, name = (
                    _encode_name(destination[field], unsafe_pattern)
                    for field in ("folder", "file_name")
                )
                path = f"{folder}/{destination['portfolio_id']}/{prefix}{name}"
                with whole_file(f"{root}/{path}") as file:
                    file.write(content)
                    while (row := next(rows, None)) and row[0] is None:
                        file.write(
                            separator + row[1] if prev_is_item and row[2] else row[1]
                        )
                        prev_is_item = row[2]
                yield path, file_system.get_file_info(f"{base_path}/{path}")

        with use_small_batches(self._spark):
            return checkpoint_df(
                self._described(self._in_tasks(chunks_df, write_files))
            )

    def move(self, files_df: DataFrame, folder: Column) -> DataFrame:
        """Move the listed files to ``folder`` without overwriting, and return their listing at the destination.

        Unprefixed names are prefixed with the move timestamp in microseconds. Source files that no
        longer exist are skipped.
        """
        portfolio_id, name = (
            split_part("path", lit("/"), lit(index)) for index in (2, 3)
        )
        prefix = when(
            _parse_numeric_prefix(name).isNull(),
            unix_micros(current_timestamp()).cast("string"),
        )

        def move_files(root: str, rows: Iterator[tuple]) -> FileListing:
            file_system, base_path = resolve_filesystem(root)
            for row in rows:
                source, target = file_system.get_file_info(
                    [f"{base_path}/{path}" for path in row]
                )
                if source.is_file and not target.is_file:
                    file_system.create_dir(target.path.rpartition("/")[0])
                    file_system.move(source.path, target.path)
                yield row[1], target if target.is_file else source

        target_path = concat_ws("/", folder, portfolio_id, concat_ws("~", prefix, name))
        return checkpoint_df(
            self._described(
                self._in_tasks(files_df.select("path", target_path), move_files)
            )
        )

    def _in_tasks(
        self, rows: DataFrame, action: Callable[[str, Iterator[tuple]], FileListing]
    ) -> DataFrame:
        root = self._root.uri

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for results in batched(action(root, _rows(batches)), 1_000):
                entries = [
                    {
                        "path": path,
                        "is_file": info.is_file,
                        "micros": (info.mtime_ns or 0) // 1000,
                        "size": info.size or 0,
                    }
                    for path, info in results
                ]
                yield pa.RecordBatch.from_pylist(entries)

        renamed_df = rows.toDF(*(f"part_{index}" for index in range(len(rows.columns))))
        return renamed_df.mapInArrow(
            process_partition,
            "path string, is_file boolean, micros bigint, size bigint",
        )

    def _described(self, entries: DataFrame) -> DataFrame:
        """Derive the ``book_files`` metadata columns, plus ``size``, ``uri``, root-relative ``path`` and ``number``."""
        folder, portfolio_id, name = (
            split_part("path", lit("/"), lit(index)) for index in (1, 2, 3)
        )
        files_df = entries.filter("is_file").select(
            coalesce(_parse_numeric_prefix(name), xxhash64("path")).alias("file_id"),
            portfolio_id.try_cast("bigint").alias("portfolio_id"),
            _decode_name(folder).alias("folder"),
            _decode_name(regexp_replace(name, r"\A-?[0-9]+~", "")).alias("file_name"),
            timestamp_micros("micros").alias("saved_at"),
            "size",
            concat(lit(f"{self._root.uri}/"), "path").alias("uri"),
            "path",
            _parse_numeric_prefix(name).alias("number"),
        )
        return files_df.filter("portfolio_id IS NOT NULL")


def read_books(
    spark: SparkSession,
    data_dir: DataDir,
    books_dir: str | None,
    archive: str = "book_files",
) -> DataFrame:
    """List all saved files under ``books_dir``, or read the ``archive`` table if no directory is given."""
    return (
        PortfolioFolders(spark, books_dir).listing()
        if books_dir
        else read_file_table(spark, data_dir, archive)
    )


def read_portfolio_books(
    spark: SparkSession,
    data_dir: DataDir,
    books_dir: str | None,
    archive: str = "book_files",
) -> tuple[DataFrame, DataFrame]:
    """Like ``read_books``, but list only known portfolios' directories and also return the portfolios table."""
    portfolios_df = read_table(spark, data_dir, "portfolios")
    if books_dir:
        return (
            PortfolioFolders(spark, books_dir).listing(portfolios=portfolios_df),
            portfolios_df,
        )
    return read_file_table(spark, data_dir, archive), portfolios_df
