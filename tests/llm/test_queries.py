"""Test the corpus queries and pipeline against the sample tables."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from hireloom.llm import expected_sql, queries
from hireloom.llm.tables import CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from hireloom.storage.scratch import materialize
from tests.builders import add_parquet_file
from tests.comparing import assert_matches_sql, values
from tests.llm.corpus import documents, make_edge_case_rows, tiktoken_encoding


@pytest.mark.parametrize(
    ("query", "sql", "table"),
    [
        (queries.nearest_vectors, expected_sql.NEAREST_VECTORS, EMBEDDINGS),
        (queries.archived_pages, expected_sql.ARCHIVED_PAGES, PAGES),
    ],
    ids=["vectors", "pages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql, table):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir, [table])


def test_tokenization_queries_match_tiktoken(spark, sample_dir):
    expected_encoded = []
    expected_stored = []
    token_offset = 0
    for doc_id, text in values(DOCUMENTS.read(spark, sample_dir), "doc_id", "text"):
        ids = np.array(tiktoken_encoding().encode_ordinary(text), "<u4")
        expected_encoded.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
        expected_stored.append(
            (
                doc_id,
                token_offset,
                len(ids) + 1,
                zlib.crc32(ids.tobytes() + b"\2\0\0\0"),
            )
        )
        token_offset += len(ids) + 1
    assert values(queries.encoded_documents(spark, sample_dir)) == expected_encoded
    assert values(queries.stored_tokens(spark, sample_dir)) == expected_stored


def test_returns_one_sketch_per_document_and_one_example_per_reply(spark, sample_dir):
    sketches_df = queries.document_sketches(spark, sample_dir).filter(
        "distinct_shingles > 0"
    )
    assert values(sketches_df, "doc_id") == values(
        DOCUMENTS.read(spark, sample_dir), "doc_id"
    )
    replies_df = CONVERSATIONS.read(spark, sample_dir).filter("role = 'assistant'")
    assert values(queries.chat_examples(spark, sample_dir), "conv_id") == values(
        replies_df, "conv_id"
    )


def test_pipeline_stages_filter_deduplicate_mix_and_encode(spark, sample_dir):
    edge_case_df = documents(
        spark,
        [
            (doc_id if doc_id is None else -1 - doc_id, text)
            for doc_id, text in make_edge_case_rows()
        ],
    )
    docs_df = DOCUMENTS.read(spark, sample_dir).union(edge_case_df)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == DOCUMENTS.schema.names
        stage_outputs.append(docs_df := materialize(stage(spark, docs_df, sample_dir)))
    high_quality, non_toxic, deduplicated, mixed, encoded = (
        Counter(values(df, "doc_id")) for df in stage_outputs
    )
    labels = LABELS.read(spark, sample_dir).collect()
    assert (
        np.mean([(row.doc_id in high_quality) == row.quality for row in labels]) > 0.98
    )
    assert (
        np.mean(
            [
                (row.doc_id in non_toxic) != row.toxic
                for row in labels
                if row.doc_id in high_quality
            ]
        )
        > 0.98
    )
    assert high_quality > non_toxic > deduplicated
    assert (
        stage_outputs[2].select("text").distinct().count()
        == deduplicated.total()
        > 0.8 * non_toxic.total()
    )
    assert (
        mixed.keys() <= deduplicated.keys()
        and mixed.total() > 1.2 * deduplicated.total()
    )
    assert encoded == mixed


def test_pipeline_handles_empty_input(spark, tmp_path):
    add_parquet_file(tmp_path, DOCUMENTS, [])
    add_parquet_file(tmp_path, LABELS, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
