import math
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest

from hireloom.llm import approximation_file
from hireloom.llm.vector_search import VectorIndex, quantize_embedding
from tests.comparing import values
from tests.llm.corpus import with_extra_columns

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query, rows, k):
    scored = [
        (sum(a * b for a, b in zip_longest(query, vector, fillvalue=0)), vec_id)
        for vec_id, vector in rows
    ]
    scored = [
        (min(max(score, -(2**63)), 2**63 - 1), vec_id) for score, vec_id in scored
    ]
    return [
        (vec_id, score)
        for score, vec_id in sorted(scored, key=lambda pair: (-pair[0], pair[1]))[:k]
    ]


def opened(vectors, cell_bits):
    sink = pa.BufferOutputStream()
    approximation_file.write(sink, np.arange(len(vectors)), vectors, cell_bits)
    return approximation_file.ApproximationFile(pa.BufferReader(sink.getvalue()))


@pytest.mark.parametrize("cell_bits", [1, 4, 8])
@pytest.mark.parametrize("spread", [1, 300, 2**29, 2**31, 2**62])
def test_single_file_search_matches_brute_force_with_ties_and_overflow(
    cell_bits, spread
):
    vectors = np.random.default_rng(0).integers(-spread, spread + 1, (300, 7))
    vectors[100:200] = vectors[0] + np.random.default_rng(1).integers(0, 2, (100, 7))
    for query, (ids, scores) in zip(
        vectors[:20], opened(vectors, cell_bits).search(vectors[:20], 5), strict=True
    ):
        assert list(zip(ids, scores, strict=True)) == brute_force_top_k(
            query.tolist(), enumerate(vectors.tolist()), 5
        )


def test_min_int64_score_ranks_last():
    vectors = np.array([[-(2**63)], [5], [2**63 - 1]])
    [(ids, scores)] = opened(vectors, 2).search(np.array([[3]]), 3)
    assert (ids.tolist(), scores.tolist()) == ([2, 1, 0], [2**63 - 1, 15, -(2**63)])


def test_score_bounds_prune_most_pages_even_with_duplicate_vectors():
    vectors = np.random.default_rng(0).normal(0, 60, (30_000, 64)).astype(np.int64)
    for indexed_vectors in vectors, np.repeat(vectors[:1], 30_000, axis=0):
        index_file = opened(indexed_vectors, 6)
        list(index_file.search(vectors[:1], 5))
        assert 0 < index_file.pages_read.mean() < 0.25


def test_searches_multiple_files_and_query_blocks_with_edge_case_rows(spark, tmp_path):
    valid_rows = list(
        enumerate(np.random.default_rng(0).integers(-3, 4, (200, 6)).tolist())
    )
    valid_rows += [
        (200, []),
        (210, [9]),
        (220, [1] * 9),
        valid_rows[10],
        *((300 + n, [3] * 6) for n in range(100)),
    ]
    valid_rows += [(520, [2**31]), (530, [0, -(2**63), 2**63 - 1])]
    invalid_rows = [(None, [9] * 6), (500, None), (510, [9, None])]
    vectors_df = with_extra_columns(
        spark.createDataFrame(valid_rows + invalid_rows, SCHEMA),
        ["score", "rank", "query_id"],
    )
    VectorIndex.build(vectors_df, str(tmp_path), cell_bits=2, file_components=100)
    result_df = VectorIndex(spark, str(tmp_path)).search(
        vectors_df.filter("vec_id % 10 = 0"), 4, queries_per_block=12
    )
    assert values(result_df) == [
        (query_id, rank, *hit)
        for query_id, query in dict(valid_rows).items()
        if query_id % 10 == 0
        for rank, hit in enumerate(
            brute_force_top_k(
                query, [row for row in valid_rows if row[0] != query_id], 4
            ),
            start=1,
        )
    ]


def test_handles_fewer_rows_than_k_and_empty_input(spark, tmp_path):
    vectors_df = spark.createDataFrame([(1, [2]), (2, [-3])], SCHEMA)
    index = VectorIndex.build(vectors_df, str(tmp_path / "two"))
    assert values(index.search(vectors_df.limit(1), 5, exclude_own_id=False)) == [
        (1, 1, 1, 4),
        (1, 2, 2, -6),
    ]
    assert index.search(vectors_df.limit(0), 5).isEmpty()
    assert (
        VectorIndex.build(vectors_df.limit(0), str(tmp_path / "none"))
        .search(vectors_df, 5)
        .isEmpty()
    )


def test_quantization_floors_components_and_maps_non_finite_values_to_null(spark):
    embeddings_df = spark.createDataFrame(
        [([0.5, -0.001, math.nan, -math.inf, None],)], "embedding array<float>"
    )
    assert values(embeddings_df.select(quantize_embedding("embedding", 256))) == [
        [128, -1, None, None, None]
    ]
