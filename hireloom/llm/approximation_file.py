"""Vector-approximation file (VA-file; Weber, Schek and Blott, 1998) with maximum inner product search.

The file contains, in order: a header, the ids, each cell's min and max per dimension, every vector's
bit-packed cell indices, and the exact vectors. A search scans everything except the exact vectors,
which are read one page at a time for candidates that the score bounds cannot prune.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from hireloom.llm import bits

# Magic bytes, vector count, dimensions, bits per cell index, bytes per exact component and cell edge.
_HEADER = struct.Struct("<4sIIBB")
_MAGIC = b"VAF2"

_PAGE_BYTES = 4096
_BOUNDS_PER_BATCH = 1 << 20
_SCORE_RANGE = -(2**63), 2**63 - 1


def write(
    file: pa.NativeFile, ids: np.ndarray, vectors: np.ndarray, cell_bits: int
) -> None:
    """Write a matrix of integer vectors, quantizing each dimension into equal-frequency cells."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    count, dimensions = vectors.shape
    cells = np.empty(vectors.shape, np.uint8)
    dtype = np.min_scalar_type(min(vectors.min(), ~vectors.max())).newbyteorder("<")
    edges = np.empty((2, dimensions, 1 << cell_bits), dtype)
    for dimension, values in enumerate(vectors.T):
        sorted_values = np.sort(values)
        lows = sorted_values[np.arange(1 << cell_bits) * count >> cell_bits]
        highs = np.append(
            sorted_values[np.searchsorted(sorted_values, lows[1:]) - 1],
            sorted_values[-1],
        )
        edges[:, dimension] = lows, highs
        cells[:, dimension] = np.searchsorted(lows, values, side="right") - 1
    file.write(_HEADER.pack(_MAGIC, count, dimensions, cell_bits, dtype.itemsize))
    for section in (
        ids.astype("<i8"),
        edges,
        bits.pack(cells.ravel(), cell_bits),
        vectors.astype(dtype),
    ):
        file.write(section.tobytes())


class ApproximationFile:
    """Reader for a VA-file. Vectors are stored in ascending order of ``ids``."""

    def __init__(self, file: pa.NativeFile):
        magic, count, self.dimensions, cell_bits, component_bytes = _HEADER.unpack(
            file.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError("not a vector-approximation file")
        num_components = count * self.dimensions
        dtype = f"<i{component_bytes}"
        self.ids = np.frombuffer(file.read(8 * count), "<i8")
        edges = np.frombuffer(
            file.read(2 * component_bytes * self.dimensions << cell_bits), dtype
        )
        self._edges = edges.astype(np.float64).reshape(2, self.dimensions, -1)
        packed = np.frombuffer(
            file.read(bits.packed_size(num_components, cell_bits)), np.uint8
        )
        self._cells = bits.unpack(packed, cell_bits, num_components).reshape(count, -1)
        self._file, self._exact_offset = file, file.tell()
        self._exact = np.empty((count, self.dimensions), dtype)
        self._page_rows = max(_PAGE_BYTES // self._exact[0].nbytes, 1)
        self.pages_read = np.zeros(-(-count // self._page_rows), bool)

    def exact(self, rows: np.ndarray) -> np.ndarray:
        """Return the exact vectors at the given row indices. Pages are cached after the first read."""
        pages = rows // self._page_rows
        for page in set(pages[~self.pages_read[pages]].tolist()):
            target = self._exact[page * self._page_rows : (page + 1) * self._page_rows]
            offset = self._exact_offset + page * self._page_rows * self._exact[0].nbytes
            target.flat = np.frombuffer(
                self._file.read_at(target.nbytes, offset), target.dtype
            )
            self.pages_read[page] = True
        return self._exact[rows].astype(np.int64)

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the top ``k`` ids and scores for each query, skipping vectors with that query's excluded id."""
        queries = np.pad(
            queries, ((0, 0), (0, max(self.dimensions - queries.shape[1], 0)))
        )[:, : self.dimensions]
        may_overflow = (
            np.abs(queries.astype(np.float64)) @ np.abs(self._edges).max(axis=(0, 2))
            >= 2.0**62
        )
        for query_index, (lower, upper) in enumerate(self._score_bounds(queries)):
            query = queries[query_index]
            if may_overflow[query_index]:
                # Fall back to Python integers, which are slow but have arbitrary precision.
                query, (lower, upper) = query.astype(object), np.clip(
                    [lower, upper], *_SCORE_RANGE
                )
            if excluded_ids is not None:
                is_excluded = self.ids == excluded_ids[query_index]
                lower[is_excluded] = upper[is_excluded] = -np.inf
            threshold = np.partition(lower, -k)[-k] if k <= len(lower) else -np.inf
            candidates = np.flatnonzero((upper >= threshold) & (upper > -np.inf))
            candidates = candidates[np.argsort(-upper[candidates], kind="stable")]
            rows, scores = self._refine(query, candidates, upper, k)
            yield self.ids[rows], scores

    def _score_bounds(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield lower and upper bounds on every vector's score, based on its cells."""
        lows, highs = self._edges
        dimension_indices = np.arange(self.dimensions)
        midpoints = ((highs + lows) / 2)[dimension_indices, self._cells].T
        # Allow for floating-point error. At typical magnitudes, rounding the bounds to integers removes this margin.
        rounding_margin = (
            np.maximum(np.abs(lows), np.abs(highs)) * (self.dimensions + 2) * 2.0**-51
        )
        radii = ((highs - lows) / 2 + rounding_margin)[dimension_indices, self._cells].T
        batch_size = max(_BOUNDS_PER_BATCH // len(self.ids), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float64)
            estimate = batch @ midpoints
            max_error = np.abs(batch) @ radii
            yield from zip(
                np.ceil(estimate - max_error),
                np.floor(estimate + max_error),
                strict=True,
            )

    def _refine(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score candidates in growing batches, highest upper bound first, until none can enter the top ``k``."""
        rows = candidates[:0]
        scores = np.empty(0, np.int64)
        batch_size = 2 * k
        while len(candidates):
            if len(rows) == k and (int(upper_bounds[candidates[0]]), -candidates[0]) < (
                int(scores[-1]),
                -rows[-1],
            ):
                break
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            products = self.exact(batch) @ query
            if products.dtype == object:
                products = products.clip(*_SCORE_RANGE).astype(np.int64)
            rows = np.append(rows, batch)
            scores = np.append(scores, products)
            top_k = np.lexsort((rows, ~scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
        return rows, scores
