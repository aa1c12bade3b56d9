from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hireloom.llm import bits, patched_blocks
from hireloom.llm.batches import BATCH_BYTES_CONFIG_KEY
from hireloom.llm.token_file import TokenFile, TokenFileWriter
from hireloom.llm.token_store import TokenStore, make_tokenizer_factory
from hireloom.session import session_settings
from tests.comparing import assert_same_rows, values
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
)


@pytest.mark.parametrize("width", range(33))
def test_bit_packing_is_contiguous_and_round_trips(width):
    numbers = np.random.default_rng(width).integers(0, 2**width, 70, dtype=np.uint32)
    packed = bits.pack(numbers, width)
    assert int.from_bytes(packed, "little") == sum(
        int(number) << width * i for i, number in enumerate(numbers)
    )
    assert len(packed) == bits.packed_size(70, width)
    assert np.array_equal(bits.unpack(packed, width, 70), numbers)


@pytest.mark.parametrize("percentile", [0.001, 0.5, 0.9, 1])
@pytest.mark.parametrize("count", [1, 256, 257, 9000])
def test_blocks_round_trip(percentile, count):
    rng = np.random.default_rng(count)
    skewed = rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)
    for numbers in (
        skewed,
        np.sort(skewed),
        np.full(count, 2**32 - 1),
        rng.integers(0, 2**32, count),
    ):
        assert np.array_equal(
            patched_blocks.decode(*patched_blocks.encode(numbers, percentile))[:count],
            numbers,
        )


def test_patches_outlier_without_increasing_block_bit_width():
    numbers = 1000 + np.arange(256) % 4
    numbers[9] = 1000 + (0x1234 << 2) + 1
    data, sizes = patched_blocks.encode(numbers)
    assert bytes(data) == (1000).to_bytes(4, "little") + bytes(
        [2, 1, 2, *[0b11100100] * 64, 9, 0x34, 0x12]
    )
    assert list(sizes) == [len(data)]


def test_reads_only_blocks_of_requested_documents():
    sink = pa.BufferOutputStream()
    ids = [list(range(start, start + 700)) for start in range(10)]
    writer = TokenFileWriter(sink)
    for doc_id, token_ids in enumerate(ids):
        writer.add(pa.array([doc_id]), pa.array([token_ids], pa.list_(pa.int32())))
    writer.finish()
    file_bytes = sink.getvalue().to_pybytes()
    # Zero out the first blocks to verify that reading later documents does not depend on them.
    assert (
        TokenFile(pa.BufferReader(bytes(3000) + file_bytes[3000:]))
        .documents(slice(7, 9))
        .to_pylist()
        == ids[7:9]
    )
    with pytest.raises(ValueError, match="not a finished"):
        TokenFile(pa.BufferReader(file_bytes[:-1]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_stored_tokens_match_reference_tokenizer_in_doc_id_order(spark, tmp_path, name):
    rows = [
        *make_edge_case_rows(),
        *((seed * 7919 % 101 - 200, generate_text(seed, 30)) for seed in range(100)),
    ]
    docs_df = documents(spark, rows, clashing=["ids", "start", "task"])
    TokenStore.write(
        docs_df,
        str(tmp_path),
        make_tokenizer_factory(spark, get_tokenizer_path(name)),
        end_id=2,
        file_tokens=100,
    )
    store = TokenStore(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    stored_rows = values(store.read(), "start", "doc_id", "ids")
    start_offsets, doc_ids, ids = zip(*stored_rows, strict=True)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert_same_rows(zip(doc_ids, ids, strict=True), expected)
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(start_offsets) == list(accumulate(map(len, ids[:-1]), initial=0))
    assert store.files().count() > 1
    for doc_id_range in range(-200, -150), range(3, 11), range(50, 60):
        assert values(store.read(doc_id_range), "start", "doc_id", "ids") == [
            row for row in stored_rows if row[1] in doc_id_range
        ]


def test_handles_empty_input(spark, tmp_path):
    tokenizer_factory = make_tokenizer_factory(
        spark, get_tokenizer_path("byte_bpe_50k.json")
    )
    assert (
        TokenStore.write(
            documents(spark, []), str(tmp_path), tokenizer_factory, end_id=2
        )
        .read()
        .isEmpty()
    )


@pytest.mark.parametrize(("chosen", "rows_at_once"), [(None, 4), ("9m", 10)])
def test_writer_uses_small_batches_unless_batch_size_is_configured(
    spark, tmp_path, chosen, rows_at_once
):
    def encode_as_batch_size_mb(texts):
        return pa.array(
            [[texts.buffers()[2].size // 1_000_000]] * len(texts), pa.list_(pa.int32())
        )

    # Identical rows land in the same partition, so one task processes them all.
    docs_df = spark.range(20).selectExpr(
        "1 AS doc_id", "repeat(string(id div 20), 1000000) AS text"
    )
    with session_settings(spark, {BATCH_BYTES_CONFIG_KEY: chosen or "1m"}):
        if not chosen:
            spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
        store = TokenStore.write(
            docs_df, str(tmp_path), lambda: encode_as_batch_size_mb, end_id=2
        )
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) == chosen
    assert values(store.read(), "ids") == [[rows_at_once, 2]] * 20
