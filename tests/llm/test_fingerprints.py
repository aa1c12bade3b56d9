import re

import pytest

from hireloom.llm.fingerprints import BottomKSketcher, to_hex
from tests.comparing import get_executed_plan, values
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def extract_shingles(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def compute_similarity_scores(spark, sketcher, pairs):
    pairs_df = spark.createDataFrame(pairs, "first string, second string")
    sketches_df = pairs_df.select(
        sketcher.sketch("first").alias("a"), sketcher.sketch("second").alias("b")
    )
    return sketches_df.select(
        sketcher.resemblance("a", "b"), sketcher.containment("a", "b")
    ).collect()


def test_distinct_counts_are_exact_below_k_and_approximate_otherwise(spark):
    docs_df = documents(
        spark, make_edge_case_rows(), clashing=["sketch", "distinct_shingles"]
    )
    for row, (doc_id, text) in zip(
        BottomKSketcher(k=256).fingerprint(docs_df).collect(),
        make_edge_case_rows(),
        strict=True,
    ):
        count = len(extract_shingles(text))
        assert row.doc_id == doc_id
        assert row.sketch == sorted(set(row.sketch)) and len(row.sketch) == min(
            count, 256
        )
        assert row.distinct_shingles == (
            count if count < 256 else pytest.approx(count, rel=0.2)
        )


@pytest.mark.parametrize(("words", "tolerance"), [(60, 1e-12), (3000, 0.12)])
def test_similarity_approximates_exact_jaccard_and_containment(spark, words, tolerance):
    text = generate_text(1, words)
    pairs = [
        (
            text,
            text[: len(text) * shared_quarters // 4]
            + " "
            + generate_text(2, words // 2),
        )
        for shared_quarters in range(5)
    ]
    for (first, second), (resemblance, containment) in zip(
        pairs,
        compute_similarity_scores(spark, BottomKSketcher(256), pairs),
        strict=True,
    ):
        a = extract_shingles(first)
        b = extract_shingles(second)
        assert resemblance == pytest.approx(len(a & b) / len(a | b), abs=tolerance)
        assert containment == pytest.approx(len(a & b) / len(a), abs=tolerance)


def test_similarity_of_empty_and_incomparable_texts(spark):
    pairs = [
        (None, ""),
        ("", "word"),
        ("word", None),
        ("A b", "a  B"),
        ("word", generate_text(1, 20_000)),
    ]
    assert compute_similarity_scores(spark, BottomKSketcher(8), pairs) == [
        (1, 1),
        (0, 1),
        (0, 0),
        (1, 1),
        (0, None),
    ]


def test_merged_partial_sketches_match_full_document_sketch(spark):
    words = generate_text(1, 1000).split()
    sketcher = BottomKSketcher(k=32)
    parts = [
        (None, " ".join(words[start : start + 104])) for start in range(0, 1000, 100)
    ]
    full_doc_df = documents(spark, [(None, " ".join(words))])
    (expected,) = values(sketcher.fingerprint(full_doc_df), "sketch")
    assert values(
        BottomKSketcher(k=32, part_shingles=7).fingerprint(full_doc_df), "sketch"
    ) == [expected]
    merged_df = sketcher.merge_groups(
        sketcher.fingerprint(documents(spark, [*parts, *parts, (1, "")])), ["doc_id"]
    )
    assert dict(merged_df.collect()) == {None: expected, 1: []}


def test_hex_encoding_has_fixed_width(spark):
    sketches_df = spark.createDataFrame([([-1, 10],), (None,)], "sketch array<bigint>")
    assert values(sketches_df.select(to_hex("sketch"))) == [
        "",
        "FFFFFFFFFFFFFFFF000000000000000A",
    ]


def test_handles_empty_input_and_avoids_python_udfs_and_shuffles(spark):
    assert BottomKSketcher().fingerprint(documents(spark, [])).isEmpty()
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    assert not re.search(
        "Python|Arrow|Exchange",
        get_executed_plan(BottomKSketcher().fingerprint(docs_df)),
    )
