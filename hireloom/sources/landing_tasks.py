"""Executor-side functions for writing landing files and finding empty ones.

File names come from free-text search terms. On disk, percent-encoding is limited to characters that would
escape the folder or hide the file from Spark, as in ``ci%2Fcdengineer_gb.json``.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import batched

import pyarrow as pa
from pyarrow import fs

from hireloom.storage.task_files import resolve_filesystem

Batches = Iterator[pa.RecordBatch]

# Names over the file name length limit are split into nested path segments joined by this marker.
CONTINUATION_MARKER = "/="
_MAX_NAME_BYTES = 250

# Hadoop treats a colon as a URI scheme delimiter, and names with a leading dot or underscore as hidden.
_UNSAFE_NAME_PATTERN = re.compile(r"[/\x00%:]|^[._]")
_HIDDEN_PREFIXES = (".", "_")


def stored_path(file_path: str) -> str:
    """Return the encoded path of ``<run_id>/<file name>`` or ``<file name>``, relative to the landing folder."""
    run_folder, name = re.fullmatch(r"(-?[0-9]+/)?(.*)", file_path, re.DOTALL).groups(
        ""
    )
    name = _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)
    if len(name.encode()) > _MAX_NAME_BYTES:
        name = CONTINUATION_MARKER.join(
            map("".join, batched(name, _MAX_NAME_BYTES // 4))
        )
    return run_folder + name


def write_files(folder: str, batches: Batches) -> Batches:
    """Write each non-null ``content`` to its ``file_path``, and yield the batches without ``content``.

    Each file is written under a hidden temporary name and then renamed, so readers never see a
    partial file and task retries are idempotent.
    """
    filesystem, root = resolve_filesystem(folder)
    for batch in batches:
        created_folders = set()
        for file_path, content in zip(
            batch["file_path"].to_pylist(), batch["content"], strict=True
        ):
            if content.is_valid:
                target_path = f"{root}/{stored_path(file_path)}"
                if (parent := posixpath.dirname(target_path)) not in created_folders:
                    filesystem.create_dir(parent)
                    created_folders.add(parent)
                temp_path = f"{parent}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, target_path)
        yield batch.drop_columns("content")


def find_empty_files(
    folder: str, pattern: str, recursive: bool, batches: Batches
) -> Batches:
    """Expand each folder row into its non-hidden empty files and, unless ``recursive``, its subfolders.

    Rows have the columns ``stored_path, modified``; ``modified`` is null for folders.
    """
    filesystem, root = resolve_filesystem(folder)

    def scan_folder(subfolder: str) -> Iterator[dict]:
        for entry in _listing(filesystem, posixpath.join(root, subfolder)):
            path = posixpath.join(subfolder, entry.base_name)
            if entry.base_name.startswith(_HIDDEN_PREFIXES):
                continue
            if entry.type == fs.FileType.Directory:
                yield from scan_folder(path) if recursive else [{"stored_path": path}]
            elif entry.size == 0 and fnmatchcase(entry.base_name, pattern):
                yield {"stored_path": path, "modified": entry.mtime_ns // 1000}

    for batch in batches:
        yield batch.filter(batch["modified"].is_valid())
        subfolders = batch.filter(batch["modified"].is_null())[
            "stored_path"
        ].to_pylist()
        for chunk in batched(
            (entry for subfolder in subfolders for entry in scan_folder(subfolder)),
            10_000,
        ):
            yield pa.RecordBatch.from_pylist(list(chunk), batch.schema)


def _listing(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries. Local folders are listed lazily; for other stores Arrow only returns a full list."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(fs.FileSelector(folder))
