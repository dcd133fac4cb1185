"""Direct file access from tasks through Arrow file systems, because Spark's writers cannot set output file names."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs as arrow_fs

from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

_filesystem_cache: dict[str, tuple[arrow_fs.FileSystem, str]] = {}


def resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (not percent-encoded) to an Arrow file system and a path within it."""
    scheme, host, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{host}"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = arrow_fs.FileSystem.from_uri(root_uri)
    file_system, base_path = _filesystem_cache[root_uri]
    return file_system, base_path.rstrip("/") + path


@contextmanager
def whole_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and move it to ``uri`` on success, overwriting any existing file."""
    file_system, target_path = resolve_filesystem(uri)
    parent_dir = target_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as file:
        yield file
    file_system.move(temp_path, target_path)
