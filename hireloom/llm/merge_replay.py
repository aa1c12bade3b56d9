"""Vectorized byte-pair encoding that applies merges to a batch of words in the order they were learned.

Words are concatenated into a single doubly linked list of tokens. An inverted index maps each mergeable
token pair to its positions. Applying a merge visits only those positions, then indexes the pairs that the
new tokens form with their neighbours. This avoids scanning each word for its lowest-rank pair.
"""

import base64
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Sentinel for a missing token, neighbour or merge. As an index, it selects the extra last slot in ``apply_merges`` arrays.
_NONE = -1


@dataclass(frozen=True)
class Merges:
    """A BPE vocabulary: token bytes by rank, the rank of each byte, and the merge pair (``parts``) for each rank."""

    tokens: list[bytes | None]
    byte_ranks: np.ndarray
    parts: np.ndarray

    @classmethod
    def parse(cls, rank_file: bytes) -> "Merges":
        """Parse lines of a base64 token and its rank. As in any trained vocabulary, merges must build on lower ranks."""
        lines = filter(None, map(bytes.split, rank_file.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens = [None] * (max(ranks.values()) + 1)
        merge_pairs = np.full((len(tokens), 2), _NONE, np.int64)
        for token, rank in ranks.items():
            tokens[rank] = token
            if len(token) > 1:
                merge_pairs[rank] = _recover_merge_pair(token, ranks)
        return cls(
            tokens,
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            merge_pairs,
        )


class _PairIndex:
    """An inverted index from merge rank to the positions of its token pair. Entries may be stale."""

    def __init__(self, merge_pairs: np.ndarray):
        keys = merge_pairs[:, 0] << 32 | merge_pairs[:, 1]
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        self.positions: dict[int, list[np.ndarray]] = {}

    def add(
        self, positions: np.ndarray, left_tokens: np.ndarray, right_tokens: np.ndarray
    ) -> None:
        if not len(positions):
            return
        keys = left_tokens.astype(np.int64) << 32 | right_tokens
        sort_order = keys.argsort()
        keys = keys[sort_order]
        positions = positions[sort_order]
        bounds = np.concatenate(
            [[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]
        )
        unique_keys = keys[bounds[:-1]]
        slots = self._keys.searchsorted(unique_keys, side="right") - 1
        mergeable = np.flatnonzero(self._keys[slots] == unique_keys)
        runs = (
            self._ranks[slots[mergeable]].tolist(),
            bounds[mergeable].tolist(),
            bounds[mergeable + 1].tolist(),
        )
        for rank, start, end in zip(*runs, strict=True):
            self.positions.setdefault(rank, []).append(positions[start:end])


def apply_merges(
    merges: Merges, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the words at ``offsets`` in the byte array ``data``. Return the token IDs and each word's token offset."""
    tokens = np.append(merges.byte_ranks[data], np.int32(_NONE))
    next_pos = np.arange(1, len(tokens) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    next_pos[offsets - 1] = prev_pos[offsets] = _NONE
    index = _PairIndex(merges.parts)

    def index_pairs(positions: np.ndarray) -> None:
        positions = positions[next_pos[positions] != _NONE]
        index.add(positions, tokens[positions], tokens[next_pos[positions]])

    index_pairs(np.arange(len(data), dtype=np.int32))
    for rank, (left, right) in enumerate(merges.parts.tolist()):
        if rank not in index.positions:
            continue
        left_pos = np.concatenate(index.positions.pop(rank))
        left_pos = left_pos[
            (tokens[left_pos] == left) & (tokens[next_pos[left_pos]] == right)
        ]
        if not len(left_pos):
            continue
        if left == right:
            left_pos = _drop_overlaps(np.sort(left_pos), next_pos)
        right_pos = next_pos[left_pos]
        successors = next_pos[right_pos]
        tokens[left_pos], tokens[right_pos] = rank, _NONE
        next_pos[left_pos], prev_pos[successors] = successors, left_pos
        # Skip predecessors merged in this step, since they are already in ``left_pos``.
        predecessors = prev_pos[left_pos]
        index_pairs(
            np.concatenate([predecessors[tokens[predecessors] != rank], left_pos])
        )
    remaining = np.flatnonzero(tokens != _NONE)
    return tokens[remaining], np.searchsorted(remaining, offsets)


def _drop_overlaps(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical tokens, starting from the left, so that merges don't overlap."""
    indices = np.arange(len(positions))
    is_run_start = np.concatenate([[True], next_pos[positions[:-1]] != positions[1:]])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def _recover_merge_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Recover a token's merge pair, which rank files don't store, by encoding it with lower-rank merges only."""
    token_rank = ranks[token]
    subtokens = [bytes([byte]) for byte in token]
    while len(subtokens) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(subtokens)
        ]
        if min(pair_ranks) >= token_rank:
            raise ValueError(
                f"the token {token!r} can't be made from two tokens of lower rank"
            )
        merge_idx = pair_ranks.index(min(pair_ranks))
        subtokens[merge_idx : merge_idx + 2] = [
            subtokens[merge_idx] + subtokens[merge_idx + 1]
        ]
    return ranks[subtokens[0]], ranks[subtokens[1]]
