"""A quality classifier using averaged subword embeddings and a softmax, trained by stochastic gradient descent.

In each training pass, every shard of the labelled sample runs SGD from the current weights in its own
task, and the resulting weights are averaged. Scoring uses the full text and requires no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.llm import batches
from hireloom.llm.labelled import sample_training_data
from hireloom.llm.subwords import SubwordFeatures, run_sgd
from hireloom.storage.table import Table

# Minimum score to keep a document. Favours recall, since dropping a good document costs more than keeping a poor one.
THRESHOLD = 0.3

_NUM_CLASSES = 2
_SLICE_BYTES = 2 * batches.MEBIBYTE

# Model weights are split into this many chunks for transfer and averaging.
_NUM_WEIGHT_CHUNKS = 16
_WEIGHT_CHUNK_SCHEMA = "piece int, weights array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. ``max_rows`` caps the sample; per pass, each shard runs at least ``epochs`` and ``min_steps``."""

    max_rows: int = 10_000
    buckets: int = 1 << 18
    dimensions: int = 8
    passes: int = 2
    epochs: int = 2
    min_steps: int = 1500
    learning_rate: float = 8.0
    shard_bytes: int = 4 * batches.MEBIBYTE
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class QualityModel:
    """A classifier whose ``weights`` hold one embedding per hash bucket, followed by one output vector per class."""

    spark: SparkSession
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    ) -> "QualityModel":
        """Train a model to predict ``labels.quality`` from text alone. With no labels, it scores every text 0.5."""
        spark = docs.sparkSession
        rng = np.random.default_rng(config.seed)
        # Zero-initialize embeddings so that buckets unseen in training contribute no signal.
        weights = np.zeros(
            (config.buckets + _NUM_CLASSES, config.dimensions), np.float32
        )
        weights[-_NUM_CLASSES:] = np.linalg.qr(
            rng.normal(size=(config.dimensions, _NUM_CLASSES))
        )[0].T
        sample_df = sample_training_data(docs, labels, "quality", config.max_rows)
        sample_bytes = sample_df.select(F.sum(F.length("text") + 1)).first()[0] or 0
        num_shards = math.ceil(sample_bytes / config.shard_bytes)
        for pass_idx in range(config.passes if num_shards else 0):
            weights = _run_training_pass(
                sample_df, num_shards, weights, config, pass_idx
            )
        return cls(spark, weights)

    @classmethod
    def load(cls, table: Table) -> "QualityModel":
        return cls(
            table.spark,
            _assemble_weights(table.read(), table.current().labels["dimensions"]),
        )

    def save(self, table: Table) -> None:
        chunks_df = self.spark.createDataFrame(_split_weights(self.weights))
        table.replace(chunks_df, labels={"dimensions": self.weights.shape[1]})

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null or blank text is scored as one empty word."""
        embeddings, (negative_weights, positive_weights) = (
            self.weights[:-_NUM_CLASSES],
            self.weights[-_NUM_CLASSES:],
        )
        # Averaging is linear, so the output layer can be precomputed for each bucket.
        margins = self.spark.sparkContext.broadcast(
            embeddings @ (positive_weights - negative_weights)
        )

        def predict_proba(texts: pa.Array) -> pa.Array:
            margin = SubwordFeatures(texts, len(margins.value)).average(margins.value)
            return pa.array((1 + np.tanh(margin / 2)) / 2)

        return batches.map_texts(text, lambda: predict_proba, "double", _SLICE_BYTES)

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows whose text scores at least ``threshold``, preserving all columns and duplicates."""
        return docs.filter(self.score("text") >= threshold)


def _run_training_pass(
    sample: DataFrame,
    num_shards: int,
    weights: np.ndarray,
    config: TrainingConfig,
    pass_idx: int,
) -> np.ndarray:
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(weights)

    def fit_shard(shard: pa.Table) -> pa.Table:
        return _split_weights(
            _train_shard(shard, broadcast_weights.value.copy(), config, pass_idx)
        )

    sharded_df = sample.withColumn(
        "shard", F.pmod("ticket", F.lit(num_shards)).cast("int")
    ).repartitionById(num_shards, "shard")
    chunks_df = sharded_df.groupBy("shard").applyInArrow(
        fit_shard, _WEIGHT_CHUNK_SCHEMA
    )
    avg_weights = _assemble_weights(
        chunks_df.groupBy("piece").applyInArrow(_average_weights, _WEIGHT_CHUNK_SCHEMA),
        config.dimensions,
    )
    broadcast_weights.destroy()
    return avg_weights


def _train_shard(
    shard: pa.Table, weights: np.ndarray, config: TrainingConfig, pass_idx: int
) -> np.ndarray:
    """Run SGD on one shard. Sorting by the ``ticket`` hash fixes the step order, so task retries are deterministic."""
    shard = shard.sort_by("ticket")
    texts = shard["text"].combine_chunks()
    labels = shard["label"].to_pylist()
    slices = batches.iter_row_slices(batches.flatten_texts(texts)[1], _SLICE_BYTES)
    features = [
        doc_features
        for rows in slices
        for doc_features in SubwordFeatures(texts[rows], config.buckets).features()
    ]
    rng = np.random.default_rng([config.seed, pass_idx])
    epochs = max(config.epochs, math.ceil(config.min_steps / len(shard)))
    order = np.concatenate([rng.permutation(len(shard)) for _ in range(epochs)])
    learning_rates = config.learning_rate * (
        1 - (pass_idx + np.arange(len(order)) / len(order)) / config.passes
    )
    steps = (
        (features[row], labels[row], rate)
        for row, rate in zip(order, learning_rates.tolist(), strict=True)
    )
    run_sgd(weights[:-_NUM_CLASSES], weights[-_NUM_CLASSES:].T, steps)
    return weights


def _average_weights(copies: batches.Batches) -> batches.Batches:
    """Average one weight chunk across shards. Uses a running sum, since long texts produce many shards."""
    total, count = 0.0, 0
    for batch in copies:
        values, _ = batches.flatten_lists(batch["weights"])
        total += values.reshape(len(batch), -1).sum(axis=0, dtype=np.float64)
        count += len(batch)
    yield pa.record_batch(
        {"piece": batch["piece"][:1], "weights": [(total / count).astype(np.float32)]}
    )


def _split_weights(weights: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "piece": np.arange(_NUM_WEIGHT_CHUNKS, dtype=np.int32),
            "weights": np.array_split(weights.ravel(), _NUM_WEIGHT_CHUNKS),
        }
    )


def _assemble_weights(chunks: DataFrame, dimensions: int) -> np.ndarray:
    values, _ = batches.flatten_lists(
        chunks.toArrow().sort_by("piece")["weights"].combine_chunks()
    )
    return values.reshape(-1, dimensions)
