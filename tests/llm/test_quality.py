"""The low-quality texts in these tests are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from hireloom.llm import queries
from hireloom.llm.labelled import (
    evaluate_held_out,
    sample_training_data,
    predict_labels,
)
from hireloom.llm.quality import QualityModel, TrainingConfig
from hireloom.llm.subwords import SubwordFeatures
from hireloom.llm.tables import LABELS
from hireloom.storage.table import Table
from tests.comparing import values
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

SMALL_TRAINING_CONFIG = TrainingConfig(
    buckets=1 << 14, min_steps=300, shard_bytes=20_000
)


def make_labelled_example(seed):
    words = generate_text(seed, 50).split()
    low_quality_text = {0: " | ".join(words), 1: " ".join([words[0]] * 50)}.get(
        seed % 6
    )
    return low_quality_text or " ".join(words), int(low_quality_text is None)


def test_features_include_word_and_ngrams_and_match_scoring_average():
    texts = pa.array(
        [
            b"abcd",
            b"\xff not utf-8",
            *((text or "").encode() for _, text in make_edge_case_rows()),
        ]
    )
    subwords = SubwordFeatures(texts, 1 << 20)
    bucket_weights = np.random.default_rng(0).normal(size=1 << 20)
    features = list(subwords.features())
    assert sorted(features[0][1]) == pytest.approx([0.5 / 10] * (1 + 4 + 3 + 2) + [0.5])
    assert subwords.average(bucket_weights) == pytest.approx(
        [bucket_weights[buckets] @ w for buckets, w in features], abs=1e-6
    )
    unbatched_scores = [
        SubwordFeatures(texts[i : i + 1], 1 << 20).average(bucket_weights)[0]
        for i in range(len(texts))
    ]
    assert subwords.average(bucket_weights) == pytest.approx(unbatched_scores)


def test_training_sample_is_bounded_and_excludes_held_out_labels(spark):
    docs_df = documents(
        spark,
        [*((n, str(n)) for n in range(60)), (0, "a repeat"), (None, "")],
        ["label", "ticket"],
    )
    label_rows = [
        *((n, 1, 0) for n in range(2, 100)),
        (0, 0, 0),
        (0, 1, 0),
        (1, None, 0),
        (1, 7, 0),
        (None, 1, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, LABELS.schema)
    expected = [
        (text, 1)
        for n in range(60)
        if n != 1 and zlib.crc32(text := str(n).encode()) % 5
    ]
    assert values(
        sample_training_data(docs_df, labels_df, "quality", 100), "text", "label"
    ) == sorted(expected)
    assert sample_training_data(docs_df, labels_df, "quality", 10).count() == 10


def test_sharded_model_is_accurate_reproducible_and_scores_edge_case_rows(
    spark, tmp_path
):
    rows = [(100 + seed, *make_labelled_example(seed)) for seed in range(300)]
    docs_df = documents(
        spark,
        [*make_edge_case_rows(), *(row[:2] for row in rows)],
        clashing=["score", "held_out", "shard"],
    )
    labels_df = spark.createDataFrame(
        [(0, 0, 0), *((doc_id, label, 0) for doc_id, _, label in rows)], LABELS.schema
    )
    QualityModel.train(docs_df, labels_df, SMALL_TRAINING_CONFIG).save(
        Table(spark, str(tmp_path))
    )
    model = QualityModel.load(Table(spark, str(tmp_path)))
    assert np.allclose(
        model.weights,
        QualityModel.train(
            docs_df.repartition(3), labels_df, SMALL_TRAINING_CONFIG
        ).weights,
        atol=1e-6,
    )
    scored_df = predict_labels(docs_df, model.score("text"), 0.3)
    assert evaluate_held_out(scored_df, labels_df, "quality").first().accuracy == 1
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == docs_df.count()
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id") == values(
        scored_df.filter("predicted = 1"), "doc_id"
    )


def test_scores_default_to_one_half_without_labels(spark):
    model = QualityModel.train(
        documents(spark, []),
        spark.createDataFrame([], LABELS.schema),
        SMALL_TRAINING_CONFIG,
    )
    assert set(
        values(documents(spark, make_edge_case_rows()).select(model.score("text")))
    ) == {0.5}
    assert model.keep_good(documents(spark, [])).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir)
    assert (
        evaluate_held_out(scored_df, LABELS.read(spark, sample_dir), "quality")
        .first()
        .accuracy
        >= 0.97
    )
