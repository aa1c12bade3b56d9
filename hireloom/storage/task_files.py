"""Executor-side file I/O for random access and explicit file names, which Spark's readers and writers lack.

Tasks use Arrow file systems, which read their credentials from the executor's environment.
"""

import re
import sys
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Serialize these functions with each task so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-qualified path to an Arrow file system and the path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(uri_path)}"
    )


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for random access. ``read_at(size, offset)`` fetches only the requested byte range."""
    filesystem, file_path = resolve_filesystem(path)
    return filesystem.open_input_file(file_path)


def create(path: str) -> pa.NativeFile:
    """Create a file in an existing folder and open it for sequential writing."""
    filesystem, file_path = resolve_filesystem(path)
    return filesystem.open_output_stream(
        file_path, compression=None, buffer_size=1 << 20
    )
