"""File format for token ids, with streaming writes and random access by document.

File layout:

    token ids of all documents, in patched frame-of-reference (PFOR) blocks
    block index: the byte offset of each block, plus the end offset
    document table: all document ids, then the token offset of each document, plus the end offset
    footer with the counts

Apart from the blocks and the magic bytes, all values are little-endian 64-bit integers.
"""

import struct

import numpy as np
import pyarrow as pa

from hireloom.llm import patched_blocks
from hireloom.llm.batches import unflatten_lists, sizes_to_offsets, flatten_lists
from hireloom.llm.patched_blocks import BLOCK_SIZE

# Block count, document count, null doc_id count (those documents come first), magic bytes.
_FOOTER = struct.Struct("<3q8s")
_MAGIC = b"PFORIDS1"

# Encode and decode this many blocks at a time to keep the working arrays in the CPU cache.
_BLOCKS_PER_BATCH = 1024


class TokenFileWriter:
    """Streaming writer for a token file.

    Only the block index (8 bytes per block) and document table (16 bytes per document) accumulate in memory.
    """

    def __init__(
        self, file: pa.NativeFile, percentile: float = patched_blocks.PERCENTILE
    ):
        self._file, self._percentile = file, percentile
        self._unwritten = np.empty(0, np.int32)
        self._block_sizes = [np.empty(0, np.int64)]
        self._lengths = [np.empty(0, np.int64)]
        self.doc_ids = pa.chunked_array([], pa.int64())
        self.tokens = 0

    def add(self, doc_ids: pa.Int64Array, token_ids: pa.ListArray) -> None:
        values, offsets = flatten_lists(token_ids)
        self.doc_ids = pa.chunked_array(
            [*self.doc_ids.chunks, pa.concat_arrays([doc_ids])]
        )
        self._lengths.append(np.diff(offsets))
        self.tokens += len(values)
        values = np.concatenate([self._unwritten, values])
        aligned_length = len(values) // BLOCK_SIZE * BLOCK_SIZE
        self._write_blocks(values[:aligned_length])
        self._unwritten = values[aligned_length:].copy()

    def finish(self) -> None:
        self._write_blocks(self._unwritten)
        block_starts = sizes_to_offsets(np.concatenate(self._block_sizes))
        for table in (
            block_starts,
            self.doc_ids.fill_null(0).to_numpy(),
            sizes_to_offsets(np.concatenate(self._lengths)),
        ):
            self._file.write(table.astype("<i8").tobytes())
        self._file.write(
            _FOOTER.pack(
                len(block_starts) - 1,
                len(self.doc_ids),
                self.doc_ids.null_count,
                _MAGIC,
            )
        )

    def _write_blocks(self, values: np.ndarray) -> None:
        for start in range(0, len(values), _BLOCKS_PER_BATCH * BLOCK_SIZE):
            data, sizes = patched_blocks.encode(
                values[start : start + _BLOCKS_PER_BATCH * BLOCK_SIZE], self._percentile
            )
            self._file.write(data)
            self._block_sizes.append(sizes)


class TokenFile:
    """Token file reader. Exposes ``doc_ids`` and their token offsets (``starts``), and reads blocks on demand."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a finished token file")
        num_blocks, num_docs, num_null_ids, _ = _FOOTER.unpack(footer)
        table_bytes = 8 * (num_blocks + 2 * num_docs + 2)
        tables = np.frombuffer(
            file.read_at(table_bytes, footer_offset - table_bytes), "<i8"
        )
        self._block_starts, doc_ids, self.starts = np.split(
            tables, [num_blocks + 1, num_blocks + 1 + num_docs]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(num_docs) < num_null_ids)
        self._file = file

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``start`` (inclusive) to ``end`` (exclusive)."""
        first_block = start // BLOCK_SIZE
        end_block = -(-end // BLOCK_SIZE)
        decoded = [np.empty(0, np.uint32)]
        for block in range(first_block, end_block, _BLOCKS_PER_BATCH):
            offsets = self._block_starts[
                block : min(block + _BLOCKS_PER_BATCH, end_block) + 1
            ]
            data = np.frombuffer(
                self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
            )
            decoded.append(patched_blocks.decode(data, np.diff(offsets)))
        return np.concatenate(decoded).view(np.int32)[
            start - first_block * BLOCK_SIZE : end - first_block * BLOCK_SIZE
        ]

    def documents(self, rows: slice) -> pa.ListArray:
        """Read the token ids of a contiguous range of documents."""
        offsets = self.starts[rows.start : rows.stop + 1]
        return unflatten_lists(
            self.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
        )
