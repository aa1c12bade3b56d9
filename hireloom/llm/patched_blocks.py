"""Patched frame-of-reference (PFOR) compression of 32-bit integers (Zukowski, Héman, Nes and Boncz, 2006).

Each block of 256 values stores its minimum and each value's delta from it, bit-packed at a width that
fits most deltas. Larger deltas are exceptions, whose high bits are stored separately. Block layout:

    minimum (4 bytes), width, exception count, bytes per exception (1 byte each)
    the low ``width`` bits of all 256 deltas
    for each exception, its index in the block (1 byte) and its high bits
"""

import math

import numpy as np

from hireloom.llm import bits

BLOCK_SIZE = 256

# Fraction of a block's values that must fit within its bit width.
PERCENTILE = 0.9

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array, returning the encoded bytes and each block's size. The last block is padded."""
    values = values.astype(np.uint32, copy=False)
    pad_value = values[(len(values) - 1) // BLOCK_SIZE * BLOCK_SIZE :].min()
    blocks = np.pad(
        values, (0, -len(values) % BLOCK_SIZE), constant_values=pad_value
    ).reshape(-1, BLOCK_SIZE)
    header = np.empty(len(blocks), _HEADER)
    header["minimum"] = blocks.min(axis=1)
    deltas = blocks - header["minimum"][:, None]
    percentile_idx = math.ceil(percentile * BLOCK_SIZE) - 1
    header["width"] = _bit_length(
        np.partition(deltas, percentile_idx, axis=1)[:, percentile_idx]
    )
    shift = header["width"].astype(np.uint32)[:, None]
    high = deltas >> shift
    low = deltas - (high << shift)
    exceptions = np.flatnonzero(high != 0)
    header["exceptions"] = np.bincount(exceptions // BLOCK_SIZE, minlength=len(blocks))
    header["high_bytes"] = (_bit_length(high.max(axis=1)) + 7) // 8

    low_bytes, entry_bytes = _part_sizes(header)
    sizes = _HEADER.itemsize + low_bytes + header["exceptions"] * entry_bytes
    rows = np.zeros((len(blocks), sizes.max()), np.uint8)
    rows[:, : _HEADER.itemsize] = header.view(np.uint8).reshape(len(blocks), -1)
    for width, block_idx, columns in _group_by_width(header):
        rows[block_idx, columns] = bits.pack(low[block_idx].ravel(), width).reshape(
            len(block_idx), -1
        )
    entries = high.ravel()[exceptions].astype(np.int64) << 8 | exceptions % BLOCK_SIZE
    for byte_idx, entry_idx, offsets in _locate_exception_bytes(header, rows.shape[1]):
        rows.ravel()[offsets] = entries[entry_idx] >> 8 * byte_idx & 0xFF
    return rows[_valid_byte_mask(sizes)], sizes


def decode(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decode one or more consecutive blocks with the given byte sizes. The result includes padding."""
    rows = np.zeros((len(sizes), sizes.max()), np.uint8)
    rows[_valid_byte_mask(sizes)] = data
    header = rows[:, : _HEADER.itemsize].copy().view(_HEADER).ravel()
    blocks = np.zeros((len(sizes), BLOCK_SIZE), np.uint32)
    for width, block_idx, columns in _group_by_width(header):
        blocks[block_idx] = bits.unpack(
            rows[block_idx, columns].ravel(), width, len(block_idx) * BLOCK_SIZE
        ).reshape(-1, BLOCK_SIZE)
    entry_blocks = np.repeat(np.arange(len(sizes)), header["exceptions"])
    entries = np.zeros(len(entry_blocks), np.int64)
    for byte_idx, entry_idx, offsets in _locate_exception_bytes(header, rows.shape[1]):
        entries[entry_idx] |= rows.ravel()[offsets].astype(np.int64) << 8 * byte_idx
    blocks.ravel()[entry_blocks * BLOCK_SIZE + (entries & 0xFF)] |= (
        entries >> 8 << header["width"][entry_blocks]
    ).astype(np.uint32)
    blocks += header["minimum"][:, None]
    return blocks.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _valid_byte_mask(sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the non-padding bytes in a matrix with one block per row."""
    return np.arange(sizes.max(), dtype=np.int16) < sizes.astype(np.int16)[:, None]


def _part_sizes(header: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte sizes of the packed low bits and of one exception entry, for each block."""
    return (
        header["width"].astype(np.int64) * (BLOCK_SIZE // 8),
        header["high_bytes"].astype(np.int64) + 1,
    )


def _group_by_width(header: np.ndarray):
    """Yield each nonzero bit width, the indices of the blocks using it, and the column slice of their packed bits."""
    for width in np.unique(header["width"][header["width"] > 0]).tolist():
        columns = slice(
            _HEADER.itemsize, _HEADER.itemsize + bits.packed_size(BLOCK_SIZE, width)
        )
        yield width, np.flatnonzero(header["width"] == width), columns


def _locate_exception_bytes(header: np.ndarray, row_size: int):
    """Yield each byte index, the exception entries that contain that byte, and its offsets in the flattened rows."""
    (low_bytes, entry_bytes), counts = _part_sizes(header), header["exceptions"].astype(
        np.int64
    )
    list_starts = np.arange(len(header)) * row_size + _HEADER.itemsize + low_bytes
    sizes = np.repeat(entry_bytes, counts)
    starts = (
        np.repeat(list_starts - (np.cumsum(counts) - counts) * entry_bytes, counts)
        + np.arange(len(sizes)) * sizes
    )
    for byte_idx in range(sizes.max(initial=0)):
        entry_idx = np.flatnonzero(sizes > byte_idx)
        yield byte_idx, entry_idx, starts[entry_idx] + byte_idx
