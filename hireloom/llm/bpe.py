"""Byte-level BPE encoding and decoding with a vocabulary in tiktoken's rank format.

Merges are applied to a whole corpus rather than word by word. Each task treats its partition as a corpus
and deduplicates its words, so encoding needs no shuffle and frequent words cannot cause skew.
"""

from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.llm import batches
from hireloom.llm.merge_replay import Merges, apply_merges
from hireloom.llm.word_memo import SPLIT_PATTERN, CachedWordEncoder
from hireloom.storage.files import read_bytes

# Bytes of text whose uncached words are encoded in one pass. Each pass has a fixed cost per merge rule.
REPLAY_BYTES = 4 * batches.MEBIBYTE


@dataclass(frozen=True)
class BytePairEncoding:
    """BPE tokenizer backed by a broadcast of the ``Merges`` fields, whose size depends only on the vocabulary."""

    vocabulary: Broadcast
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN
    ) -> "BytePairEncoding":
        return cls(
            spark.sparkContext.broadcast(
                vars(Merges.parse(read_bytes(spark, rank_file)))
            ),
            pattern,
        )

    def encode(self, text: Column | str, replay_bytes: int = REPLAY_BYTES) -> Column:
        """Encode text as token ids, tokenizing each match of the pattern independently.

        Null or empty text produces an empty array. Special-token strings are encoded as ordinary text.
        """
        return batches.map_texts(
            text,
            partial(_build_encoder, self.vocabulary, self.pattern),
            "array<int>",
            replay_bytes,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, which may not be valid UTF-8.

        A null list decodes to empty bytes. A null or out-of-vocabulary id fails the job.
        """
        vocabulary = self.vocabulary

        @F.arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return _decode(vocabulary, id_lists)

        return decode_ids(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, ids, ids_sha256, decoded_sha256`` per row, keeping duplicates and ignoring other columns.

        The digests cover the ids, as little-endian unsigned 32-bit integers, and the decoded bytes.
        Everything runs in one UDF, so the text is transferred between Spark and Python only once.
        """
        vocabulary = self.vocabulary
        pattern = self.pattern

        def make_kernel() -> batches.TextKernel:
            return partial(_round_trip, vocabulary, _build_encoder(vocabulary, pattern))

        result_schema = "ids array<int>, ids_sha256 string, decoded_sha256 string"
        encoded = batches.map_texts("text", make_kernel, result_schema, REPLAY_BYTES)
        return docs.select("doc_id", encoded.alias("encoded")).select(
            "doc_id", "encoded.*"
        )


def _build_encoder(vocabulary: Broadcast, pattern: str) -> batches.TextKernel:
    encode_corpus = partial(_encode_corpus, vocabulary, pattern)
    return (
        CachedWordEncoder(encode_corpus) if pattern == SPLIT_PATTERN else encode_corpus
    )


def _decode(vocabulary: Broadcast, ids: pa.ListArray) -> pa.BinaryArray:
    tokens = pa.array(vocabulary.value["tokens"], pa.binary()).take(ids.flatten())
    if tokens.null_count:
        raise ValueError("an id is not in the vocabulary")
    return batches.join_texts(tokens, batches.flatten_lists(ids)[1])


def _round_trip(
    vocabulary: Broadcast, encode: batches.TextKernel, texts: pa.Array
) -> pa.StructArray:
    ids = encode(texts)
    values, offsets = batches.flatten_lists(ids)
    digests = _compute_digests(values.astype("<u4"), offsets), _compute_digests(
        *batches.flatten_texts(_decode(vocabulary, ids))
    )
    return pa.StructArray.from_arrays(
        [ids, *digests], ["ids", "ids_sha256", "decoded_sha256"]
    )


def _compute_digests(values: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.array(
        [sha256(values[start:end]).hexdigest() for start, end in pairwise(offsets)],
        pa.string(),
    )


def _encode_corpus(
    vocabulary: Broadcast, pattern: str, texts: pa.Array
) -> pa.ListArray:
    words, text_offsets = _split(texts, pattern)
    ids = batches.unflatten_lists(
        *apply_merges(
            Merges(**vocabulary.value), *batches.flatten_texts(words.dictionary)
        )
    )
    return batches.concatenate_lists(ids.take(words.indices), text_offsets)


def _split(texts: pa.Array, pattern: str) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Pre-tokenize texts, returning the dictionary-encoded pattern matches and each text's offsets into them."""
    find_all = regex.compile(pattern).findall
    words = []
    offsets = [0]
    for text in texts.to_numpy(zero_copy_only=False):
        words += find_all(text.decode(errors="replace"))
        offsets.append(len(words))
    return pa.array(words, pa.large_string()).dictionary_encode(), np.array(offsets)
