"""Helpers for processing Arrow columns with NumPy inside Spark tasks, in slices of bounded size."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# Maps an Arrow array of non-null UTF-8 byte strings to one result per element.
TextKernel = Callable[[pa.Array], pa.Array]

MEBIBYTE = 1 << 20

# Sending a batch to Python holds several off-heap copies of it; Spark's default size is 64 MiB. This limit is
# slightly below the largest slice size, because a batch includes the row that exceeds the limit.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000

_WINDOW = re.compile(rb"(?s).{1,262144}\S*")


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def to_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def map_texts(
    text: Column | str,
    make_kernel: Callable[[], TextKernel],
    result_type: str,
    slice_bytes: int,
) -> Column:
    """Apply a kernel to a text column in slices of about ``slice_bytes``, creating the kernel once per task.

    Sets the session's Arrow batch size to ``BATCH_BYTES`` unless it is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)

    @F.arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for texts in batches:
            for row_slice in iter_row_slices(flatten_texts(texts)[1], slice_bytes):
                yield kernel(texts[row_slice])
            # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()

    return apply_kernel(to_utf8(text))


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Split text at whitespace into chunks of about 256 KiB, to avoid holding all its words in memory."""
    return (match[0] for match in _WINDOW.finditer(text))


def iter_row_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most ``limit``; an oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and each text's offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_texts``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def join_texts(texts: pa.BinaryArray, group_offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate each group of consecutive texts delimited by ``group_offsets``."""
    _, offsets, data = texts.buffers()
    joined_offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)[
        group_offsets
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(group_offsets) - 1, [None, pa.py_buffer(joined_offsets), data]
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and each list's offsets into them."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def unflatten_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets; the inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def concatenate_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists delimited by ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
