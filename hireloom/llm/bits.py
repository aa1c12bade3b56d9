"""LSB-first bit packing of small unsigned integers. Each group of 32 values occupies ``width`` 32-bit words."""

import numpy as np

GROUP = 32


def packed_size(count: int, width: int) -> int:
    """Return the packed size of ``count`` values in bytes, including zero padding in the last group."""
    return -(-count // GROUP) * 4 * width


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack a flat array of integers below ``2 ** width`` into bytes."""
    lanes = (
        np.pad(values, (0, -len(values) % GROUP))
        .reshape(-1, GROUP)
        .T.astype("<u4", order="C")
    )
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane in range(GROUP if width else 0):
        word, shift = divmod(lane * width, 32)
        words[word] |= lanes[lane] << shift
        if shift + width > 32:
            words[word + 1] |= lanes[lane] >> (32 - shift)
    return words.T.ravel().view(np.uint8)


def unpack(packed: np.ndarray, width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` values from bytes produced by ``pack``."""
    if not width:
        return np.zeros(count, np.uint32)
    words = packed.view("<u4").reshape(-1, width).T.copy()
    lanes = np.empty((GROUP, words.shape[1]), np.uint32)
    for lane in range(GROUP):
        word, shift = divmod(lane * width, 32)
        lanes[lane] = words[word] >> shift
        if shift + width > 32:
            lanes[lane] |= words[word + 1] << (32 - shift)
    lanes &= (1 << width) - 1
    return lanes.T.ravel()[:count]
