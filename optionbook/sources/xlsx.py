"""Unzip workbooks into rows of XML and zip modified XML back in. Parsing the XML content is left to Spark.

Each task locates parts through the archive's relationship files. Worksheets and the shared string table are
streamed in chunks split at element boundaries, so neither is ever fully loaded into memory.
"""

from __future__ import annotations

import codecs
import io
import posixpath
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from xml.etree.ElementTree import fromstring
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from optionbook.session import (
    FILE_BATCH_BYTES,
    register_pickle_by_value,
    use_small_batches,
)
from optionbook.sources.storage import checkpoint_to_parquet

register_pickle_by_value(__name__)

CHUNK_CHARACTERS = 1 << 20

_PART_SCHEMA = (
    "role string, sheet_name string, part string, chunk_no int, before int, xml string"
)
_ROW_START_PATTERN = re.compile(r"""<(?:\w+:)?row\b(?:[^>]*?\sr=["']([0-9]+))?""")
_STRING_START_PATTERN = re.compile(r"<(?:\w+:)?si\b()")


def _find_related_parts(archive: ZipFile, part: str, kind: str) -> dict[str, str]:
    """Map relationship IDs to target paths for the part's relationships of type ``kind``."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    relationships = (
        fromstring(archive.read(rels_path)) if rels_path in archive.namelist() else ()
    )
    return {
        rel.get("Id"): posixpath.normpath(
            posixpath.join(folder, rel.get("Target"))
        ).lstrip("/")
        for rel in relationships
        if rel.get("Type").endswith(f"/{kind}")
    }


def _find_sheet_parts(archive: ZipFile, workbook_part: str) -> dict[str, str]:
    parts = _find_related_parts(archive, workbook_part, "worksheet")
    sheets = fromstring(archive.read(workbook_part)).iterfind("{*}sheets/{*}sheet")
    sheet_rel_ids = (
        (sheet.get("name"), rel_id)
        for sheet in sheets
        for key, rel_id in sheet.items()
        if key.endswith("}id")
    )
    return {name: parts[rel_id] for name, rel_id in sheet_rel_ids if rel_id in parts}


def _open_part(archive: ZipFile, part: str) -> io.TextIOWrapper:
    """Open a part as a text stream. The format allows UTF-8, or UTF-16 with a byte-order mark."""
    stream = archive.open(part)
    is_utf16 = stream.peek(2).startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
    return io.TextIOWrapper(stream, "utf-16" if is_utf16 else "utf-8-sig", newline="")


def _set_utf8_declaration(xml: str) -> str:
    """Change a UTF-16 XML declaration to UTF-8, since modified parts are written as UTF-8."""
    return re.sub(r"(?i)\A(<\?xml[^>]*)utf-16(?:[lb]e)?", r"\1UTF-8", xml)


def _read_part(archive: ZipFile, part: str) -> str:
    with _open_part(archive, part) as stream:
        return _set_utf8_declaration(stream.read())


def _iter_chunks(
    archive: ZipFile, part: str, container_tag: str, item_pattern: re.Pattern
) -> Iterator[tuple[str, int, str]]:
    """Yield a part's ``head``, chunks of container ``items`` with the preceding item's number, and its ``tail``."""
    with _open_part(archive, part) as stream:

        def read_chunk() -> str:
            if not (chunk := stream.read(CHUNK_CHARACTERS)):
                raise ValueError(f"{part} has no complete {container_tag}")
            return chunk

        buffer, item_number = read_chunk(), 0
        while not (
            start_tag := re.search(
                rf"<((?:\w+:)?{container_tag})\b([^>]*?)(/?)>", buffer
            )
        ):
            buffer += read_chunk()
        yield "head", 0, f"{_set_utf8_declaration(buffer[: start_tag.start()])}<{start_tag[1]}{start_tag[2]}>"
        buffer = f"</{start_tag[1]}>" * bool(start_tag[3]) + buffer[start_tag.end() :]
        while (end := buffer.find(f"</{start_tag[1]}")) < 0:
            *complete_items, last_item = list(item_pattern.finditer(buffer)) or [None]
            if complete_items:
                yield "items", item_number, buffer[: last_item.start()]
                buffer = buffer[last_item.start() :]
            for item in complete_items:
                item_number = int(item[1] or item_number + 1)
            buffer += read_chunk()
        yield "items", item_number, buffer[:end]
        yield "tail", 0, buffer[end:] + stream.read()


def _iter_parts(
    content: bytes, only_sheet: str | None, with_strings: bool
) -> Iterator[tuple]:
    try:
        archive = ZipFile(io.BytesIO(content))
        (workbook_part,) = _find_related_parts(archive, "", "officeDocument").values()
        metadata_parts = [
            ("workbook", None, workbook_part),
            *(
                ("styles", None, p)
                for p in _find_related_parts(archive, workbook_part, "styles").values()
            ),
        ]
        for part in (
            _find_related_parts(archive, workbook_part, "sharedStrings").values()
            if with_strings
            else ()
        ):
            chunks = enumerate(
                _iter_chunks(archive, part, "sst", _STRING_START_PATTERN)
            )
            yield from (
                ("strings", None, part, n, offset, xml)
                for n, (role, offset, xml) in chunks
                if role == "items"
            )
        for sheet, part in _find_sheet_parts(archive, workbook_part).items():
            if only_sheet in (None, sheet):
                metadata_parts += [
                    ("table", sheet, table)
                    for table in _find_related_parts(archive, part, "table").values()
                ]
                for chunk_no, (role, offset, xml) in enumerate(
                    _iter_chunks(archive, part, "sheetData", _ROW_START_PATTERN)
                ):
                    yield (
                        "rows" if role == "items" else role
                    ), sheet, part, chunk_no, min(offset, 2**31 - 1), xml
        yield from (
            (role, sheet, part, 0, 0, _read_part(archive, part))
            for role, sheet, part in metadata_parts
        )
    except Exception as error:
        yield "error", None, None, 0, 0, f"{type(error).__name__}: {error}"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches, sized by the payload in each row's last field."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(dict(zip(schema.names, row)))
        buffer_size += len(row[-1])
        if buffer_size >= FILE_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def unzip_workbooks(workbooks: DataFrame, with_strings: bool = True) -> DataFrame:
    """Extract the parts of each ``book`` from its ``file_bytes``. All sheets are read unless ``only_sheet`` is set.

    A row's ``role`` is ``workbook``, ``styles``, ``strings``, or for a sheet ``table``, ``head``, ``rows`` or ``tail``.
    ``before`` is the number of the last string or row in the preceding chunks. A fully or partially unreadable
    workbook produces an ``error`` row with the message in ``xml``. Every row carries the workbook's ``label``.
    Files are read eagerly in small batches, and the result is checkpointed to Parquet.
    """
    schema = StructType(
        [*workbooks.select("book", "label").schema, *StructType.fromDDL(_PART_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def unzip_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_rows = (
            (*keys, *part)
            for *keys, data, sheet in _rows(batches)
            for part in _iter_parts(data, sheet, with_strings)
        )
        return _to_record_batches(part_rows, arrow_schema)

    with use_small_batches(workbooks.sparkSession):
        return checkpoint_to_parquet(
            workbooks.select("book", "label", "file_bytes", "only_sheet").mapInArrow(
                unzip_partition, schema
            )
        )


def _rewrite_archive(
    original: bytes, formulas_removed: bool, chunks: Iterator[tuple[str, str]]
) -> bytes:
    source = ZipFile(io.BytesIO(original))
    output = io.BytesIO()
    with ZipFile(output, "w", ZIP_DEFLATED) as archive:
        for name, part_chunks in groupby(chunks, itemgetter(0)):
            with io.TextIOWrapper(archive.open(name, "w"), "utf-8", newline="") as part:
                part.writelines(map(itemgetter(1), part_chunks))
        # Spreadsheet applications rebuild a missing calculation chain, but reject one that lists a removed formula.
        skipped_parts = {
            *archive.namelist(),
            *(
                n
                for n in source.namelist()
                if formulas_removed and "calcChain.xml" in n
            ),
        }
        for name in (name for name in source.namelist() if name not in skipped_parts):
            data = source.read(name)
            if formulas_removed and name.endswith((".rels", "[Content_Types].xml")):
                data = re.sub(
                    r"<[^<>]*calcChain\.xml[^<>]*/>", "", _read_part(source, name)
                )
            archive.writestr(name, data)
    return output.getvalue()


def zip_workbooks(workbooks: DataFrame, chunks: DataFrame) -> DataFrame:
    """Rebuild each ``book`` with the replacement parts in ``chunks``, and return its ``label`` and new ``file_bytes``.

    Each ``part`` is its chunks' ``xml`` in ``place`` order. ``lost_formulas`` flags workbooks with removed formulas.
    """
    schema = workbooks.select("label", "file_bytes").schema
    arrow_schema = to_arrow_schema(schema)

    def rebuild_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, rows in groupby(_rows(batches), itemgetter(0)):
            label, original, formulas_removed = next(rows)[1:4]
            yield label, _rewrite_archive(
                original, formulas_removed, (row[4:] for row in rows)
            )

    originals = workbooks.select("book", "label", "file_bytes", "lost_formulas")
    rows = spread(originals.unionByName(chunks, allowMissingColumns=True), "book")
    sorted_rows = rows.sortWithinPartitions("book", "part", "place").select(
        *originals.columns, "part", "xml"
    )
    return sorted_rows.mapInArrow(
        lambda batches: _to_record_batches(rebuild_workbooks(batches), arrow_schema),
        schema,
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores. XML compresses so well that size-based partitioning would create too few tasks."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, *keys)
