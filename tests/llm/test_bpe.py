import base64
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from hireloom.llm.batches import flatten_texts, unflatten_lists
from hireloom.llm.bpe import BytePairEncoding
from hireloom.llm.merge_replay import Merges, apply_merges
from hireloom.llm.word_memo import SPLIT_PATTERN, CachedWordEncoder, split_into_words
from tests.comparing import get_executed_plan, values
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    tiktoken_encoding,
    get_tokenizer_path,
)

VOCABULARIES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]

EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text("aelstA0 \n\t'.=-é\u00a0\u2003\u3000\x85\x1c東", max_size=40) | st.text(),
    max_size=30,
)


@cache
def merges_of(name):
    return Merges.parse(Path(get_tokenizer_path(name)).read_bytes())


@pytest.fixture(scope="module")
def encoding(spark):
    return BytePairEncoding.load(spark, get_tokenizer_path(VOCABULARIES[0]))


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=25, deadline=None, database=None)
@given(EDGE_CASE_TEXTS_STRATEGY)
def test_apply_merges_matches_per_word_tiktoken_encoding(name, words):
    ids = unflatten_lists(
        *apply_merges(merges_of(name), *flatten_texts(pa.array(words, pa.string())))
    )
    assert ids.to_pylist() == [
        tiktoken_encoding(name, r"(?s).+").encode_ordinary(word) for word in words
    ]


@settings(deadline=None, database=None)
@given(EDGE_CASE_TEXTS_STRATEGY)
@example(["a paragraph\n\n", "", "the next text"])
def test_splits_words_only_at_pattern_boundaries(texts):
    words, offsets = split_into_words(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:], strict=False):
        pieces = [
            regex.findall(SPLIT_PATTERN, word.decode())
            for word in words[start:end].to_pylist()
        ]
        assert sum(pieces, []) == regex.findall(SPLIT_PATTERN, text)


def test_full_cache_reencodes_uncached_words_without_changing_output():
    cache_misses = []

    def encode_as_bytes(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(list, words.to_pylist()), pa.list_(pa.int32()))

    encoder = CachedWordEncoder(encode_as_bytes, capacity=2)
    for _ in range(2):
        assert encoder(pa.array([b"a b c b", b""])).to_pylist() == [
            list(b"a b c b"),
            [],
        ]
    assert cache_misses == [b"a", b" b", b" c", b" c"]


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, encoding):
    result_df = encoding.round_trip(
        documents(spark, make_edge_case_rows(), clashing=["ids", "encoded"])
    )
    expected = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    assert result_df.select(
        "doc_id", "ids", encoding.decode("ids"), "decoded_sha256"
    ).collect() == [
        (
            doc_id,
            tiktoken_encoding().encode_ordinary(text),
            text.encode(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in expected
    ]
    assert "Exchange" not in get_executed_plan(result_df)


def test_encodes_with_custom_pattern_and_small_merge_batches(spark, encoding):
    pattern = r"\p{N}{1,3}|\P{N}+"
    ids_col = BytePairEncoding(encoding.vocabulary, pattern).encode(
        "text", replay_bytes=50
    )
    rows = make_edge_case_rows()[:9]
    expected = [
        tiktoken_encoding(pattern=pattern).encode_ordinary(text or "")
        for _, text in rows
    ]
    assert [
        row[0] for row in documents(spark, rows).coalesce(1).select(ids_col).collect()
    ] == expected


def test_handles_null_arrays_unknown_ids_and_empty_input(spark, encoding):
    ids_df = spark.createDataFrame([(None,), ([258],)], "ids array<int>").coalesce(1)
    assert values(ids_df.select(encoding.decode("ids"))) == [b"", b"he"]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.sql("SELECT array(1, NULL) AS ids").select(
            encoding.decode("ids")
        ).collect()
    assert encoding.round_trip(documents(spark, [])).isEmpty()


def test_rejects_invalid_bpe_vocabularies():
    byte_tokens = [bytes([byte]) for byte in range(256)]
    for tokens in byte_tokens[1:], [*byte_tokens, b"abc", b"ab"]:
        with pytest.raises(ValueError):
            Merges.parse(
                b"\n".join(
                    b"%s %d" % (base64.b64encode(token), rank)
                    for rank, token in enumerate(tokens)
                )
            )
