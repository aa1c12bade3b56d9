"""The insults and their obfuscated spellings in these tests are synthetic."""

import math
import tracemalloc
from itertools import product
from zlib import crc32

import pytest

from hireloom.llm import queries
from hireloom.llm.labelled import evaluate_held_out
from hireloom.llm.lexicon import TermMatcher
from hireloom.llm.tables import LABELS
from hireloom.llm.toxicity import Lexicon
from hireloom.storage.table import Table
from tests.comparing import assert_same_rows, values
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

TERMS = ["dolt", "slime", "nitwit*", "waste of air"]


def score_texts(spark, lexicon, texts):
    return [
        row[0]
        for row in documents(spark, enumerate(texts))
        .select(lexicon.score("text"))
        .collect()
    ]


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("Dolt, dolt!! (DOLT)$$$", ["dolt"] * 3),
        ("d0l7 d01t 5l1m3 $lime sl!me", ["dolt"] * 2 + ["slime"] * 3),
        (
            "d\u043elt ｄｏｌｔ dö\u200blt \U0001d41dolt SLIM\u0395",
            ["dolt"] * 4 + ["slime"],
        ),
        ("!dolt what?!dolt dolt$$$ dolt!", ["dolt"] * 4),
        ("doltish adolt nitwits unnitwit", ["nitwit*"]),
        ("a w@ste\nof  air.", ["waste of air"]),
        ("slime mould, you slime; green SL1ME", ["slime"]),
        ("", []),
    ],
)
def test_matches_terms_in_normalized_text(text, found):
    matcher = TermMatcher(TERMS, exceptions=["slime mould", "green slime"])
    assert [
        TERMS[term_index]
        for term_index, _, _ in matcher.find(matcher.fold(text.encode())[0])
    ] == found


def test_normalizing_long_text_bounds_memory_and_preserves_matches():
    matcher = TermMatcher(TERMS)
    text = b"a w@ste\nof  air. " * 200_000
    tracemalloc.start()
    normalized_text, word_count = matcher.fold(text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 5 * len(text)
    assert (word_count, len(matcher.find(normalized_text))) == (800_000, 200_000)


def test_term_weights_are_normalized_per_hundred_words(spark):
    lexicon = Lexicon({"dolt": 2, "slime": 1}, bias=-3)
    texts = [
        None,
        "dolt",
        "dolt slime dolt",
        generate_text(0, 397) + " dolt slime dolt",
    ]
    assert score_texts(spark, lexicon, texts) == pytest.approx(
        [1 / (1 + math.exp(3 - total)) for total in (0, 2, 5, 1.25)]
    )


def test_filter_preserves_non_toxic_edge_case_rows(spark):
    docs_df = documents(
        spark, [*make_edge_case_rows(), (50, "you d0lt")], clashing=["score", "label"]
    )
    filtered_df = Lexicon({"dolt": 4}).keep_clean(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text").collect(), make_edge_case_rows()
    )


def test_learns_and_persists_terms_and_exceptions(spark, tmp_path):
    insertions = ["slime", "slime", "slime", "dolt", "slime mould", *[""] * 10]
    rows = [
        (
            100 + n,
            f"{generate_text(n, 30)} {insertions[n % 15]} {generate_text(-n, 30)}",
        )
        for n in range(300)
    ]
    labels_df = spark.createDataFrame(
        [(100 + n, 1, int(n % 15 < 4)) for n in range(300)], LABELS.schema
    )
    Lexicon.learn(documents(spark, rows), labels_df).save(Table(spark, str(tmp_path)))
    lexicon = Lexicon.load(Table(spark, str(tmp_path)))
    scores = score_texts(
        spark,
        lexicon,
        ["what a d0lt", "you $lime", "some slime mould", generate_text(1000, 50)],
    )
    assert [score >= 0.5 for score in scores] == [True, True, False, False]


def test_learns_every_term_in_large_vocabulary(spark):
    insults = [
        "".join(letters)
        for letters in product("bcdfghjkmnp", "bcdfghjkmn", "bcdfghjkmn")
    ]
    training_ids = (
        doc_id for doc_id in range(30_000) if crc32(str(doc_id).encode()) % 5
    )
    rows = list(zip(training_ids, insults * 5 + ["friend"] * 14_000, strict=False))
    labels_df = spark.createDataFrame(
        [(doc_id, 1, int(text != "friend")) for doc_id, text in rows], LABELS.schema
    )
    lexicon = Lexicon.learn(documents(spark, rows), labels_df)
    non_toxic_score, *toxic_scores = score_texts(spark, lexicon, ["friend", *insults])
    assert non_toxic_score < 0.5 <= min(toxic_scores)


@pytest.mark.parametrize(
    "labelled", [[], [(3, 1, 1)], [(doc_id, 1, doc_id % 2) for doc_id in range(4)]]
)
def test_predicts_non_toxic_with_insufficient_training_data(spark, labelled):
    lexicon = Lexicon.learn(
        documents(spark, make_edge_case_rows()),
        spark.createDataFrame(labelled, LABELS.schema),
    )
    assert max(score_texts(spark, lexicon, ["one", None])) < 0.5
    assert values(lexicon.keep_clean(documents(spark, []))) == []


def test_held_out_accuracy(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir)
    metrics = evaluate_held_out(
        scored_df, LABELS.read(spark, sample_dir), "toxic"
    ).first()
    assert (
        metrics.accuracy >= 0.95 and metrics.precision >= 0.9 and metrics.recall >= 0.7
    )
