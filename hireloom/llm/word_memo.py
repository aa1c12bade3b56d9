"""Word-level tokenization cache that avoids re-encoding repeated words within a task."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hireloom.llm.batches import flatten_texts, concatenate_lists, unflatten_texts

# The GPT-2 pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

MAX_CACHED_WORDS = 1 << 20


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into roughly word-sized chunks. Return the chunks and each text's offset into them.

    Splits occur only at guaranteed ``SPLIT_PATTERN`` boundaries: before the last character of a whitespace run,
    and between a letter and punctuation. Tokenizing the chunks therefore matches tokenizing the whole text.
    """
    data, text_offsets = flatten_texts(texts)
    raw = data.tobytes()

    def byte_mask(chars: bytes) -> np.ndarray:
        return np.frombuffer(
            raw.translate(bytes(byte in chars for byte in range(256))), bool
        )

    whitespace = string.whitespace.encode()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        byte_mask(whitespace)[:-1] & ~byte_mask(whitespace + _WHITESPACE_LEAD_BYTES)[1:]
    )
    # Don't split a text's trailing whitespace, regardless of how the next text starts.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= (
        byte_mask(string.ascii_letters.encode())[:-1]
        & byte_mask(string.punctuation.encode())[1:]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_texts(data, boundaries), np.searchsorted(boundaries, text_offsets)


class CachedWordEncoder:
    """Encodes texts by passing only uncached words to ``encode``, which must pre-tokenize with ``SPLIT_PATTERN``.

    The first ``capacity`` distinct words are cached, since frequent words tend to appear early. Any other word is
    encoded once per call, so the capacity never affects the output.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._encode = encode
        self._capacity = capacity
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        cache_size = len(self._words)
        # Probe the batch's distinct words with the cached words, rather than the reverse, to keep the hash table small.
        batch_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = cache_size + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words])[: self._capacity],
            ids[: self._capacity],
        )
        return concatenate_lists(
            ids.take(cache_indices[dict_encoded.indices]), text_offsets
        )
