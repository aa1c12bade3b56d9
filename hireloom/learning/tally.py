"""Task-local vote aggregation that avoids exploding each posting into one row per candidate role."""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate limit on the number of vote entries and totals held in memory at once.
_MAX_BATCH_ELEMENTS = 1 << 18


class TermVoteIndex:
    """Rows of ``term, role, votes``, indexed by term."""

    def __init__(self, votes: pa.Table):
        terms, roles = (
            votes[name].combine_chunks().dictionary_encode()
            for name in ("term", "role")
        )
        self._terms = terms.dictionary
        self._roles = roles.dictionary
        order = np.argsort(terms.indices.to_numpy())
        self._candidates = roles.indices.to_numpy()[order]
        self._votes = votes["votes"].to_numpy()[order]
        # Reserve an extra, empty slot for out-of-vocabulary terms.
        self._starts = np.searchsorted(
            terms.indices.to_numpy()[order], np.arange(len(self._terms) + 2)
        )

    def winners(
        self, terms: pa.ListArray, extra_votes: pa.ListArray
    ) -> Iterator[pa.Array]:
        """Yield each posting's top role, summing its term votes and its ``role, votes`` entries in ``extra_votes``.

        Results are yielded in batches, in input order.
        """
        roles = pc.unique(
            pa.concat_arrays([self._roles, extra_votes.values.field("role")])
        ).sort()
        role_ids = pc.index_in(self._roles, roles).to_numpy()
        extra_role_ids = pc.index_in(extra_votes.values.field("role"), roles).to_numpy()
        extra_values = extra_votes.values.field("votes").to_numpy()
        extra_offsets = extra_votes.offsets.to_numpy()
        term_ids = (
            pc.index_in(terms.values, self._terms)
            .fill_null(len(self._terms))
            .to_numpy()
        )
        term_offsets = terms.offsets.to_numpy()
        sizes = np.diff(self._starts)[term_ids]
        vote_offsets = np.concatenate([[0], np.cumsum(sizes)])
        element_offsets = vote_offsets[term_offsets[:-1]] + len(roles) * np.arange(
            len(terms)
        )
        batch_starts = np.flatnonzero(
            np.diff(element_offsets // _MAX_BATCH_ELEMENTS, prepend=-1)
        )
        for start, end in pairwise([*batch_starts, len(terms)]):
            term_slice = slice(*term_offsets[[start, end]])
            extra_slice = slice(*extra_offsets[[start, end]])
            rows = np.repeat(
                self._starts[term_ids[term_slice]] - vote_offsets[term_slice],
                sizes[term_slice],
            )
            rows += np.arange(
                vote_offsets[term_slice.start], vote_offsets[term_slice.stop]
            )
            yield _select_top_roles(
                roles,
                np.diff(
                    [
                        vote_offsets[term_offsets[start : end + 1]],
                        extra_offsets[start : end + 1],
                    ]
                ),
                np.concatenate(
                    [role_ids[self._candidates[rows]], extra_role_ids[extra_slice]]
                ),
                np.concatenate([self._votes[rows], extra_values[extra_slice]]),
            )


def with_winners(
    votes: Broadcast, names: list[str], postings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the last two columns of each batch (terms and extra votes) with the top-voted role."""
    vote_index = TermVoteIndex(votes.value)
    for batch in postings:
        *passthrough_cols, terms, extra_votes = batch.columns
        yield pa.record_batch(
            [
                *passthrough_cols,
                pa.concat_arrays(vote_index.winners(terms, extra_votes)),
            ],
            names,
        )


def _select_top_roles(
    roles: pa.Array, counts: np.ndarray, role_ids: np.ndarray, votes: np.ndarray
) -> pa.Array:
    """Return each posting's top-voted role. ``counts[i, j]`` is the number of entries from source i for posting j.

    Ties resolve to the first role with a vote entry. Postings with no entries get null.
    """
    num_sources, num_postings = counts.shape
    totals = np.full((num_postings, max(len(roles), 1)), np.iinfo(np.int64).min)
    flat_indices = (
        np.repeat(
            np.tile(np.arange(num_postings) * len(roles), num_sources), counts.ravel()
        )
        + role_ids
    )
    totals.ravel()[flat_indices] = 0
    np.add.at(totals.ravel(), flat_indices, votes)
    return roles.take(pa.array(totals.argmax(axis=1), mask=~counts.any(axis=0)))
