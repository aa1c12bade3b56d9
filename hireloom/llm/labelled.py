"""Train/holdout splitting, sampling and model evaluation for labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.llm.batches import to_utf8
from hireloom.storage.scratch import materialize

_FOLDS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Flag documents excluded from training: a deterministic 20% split, plus any with a null ID."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % _FOLDS == 0, F.lit(True))


def sample_training_data(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Materialize ``ticket, text, label`` for a hash-based sample of up to ``max_rows`` training documents.

    Labels other than 0 or 1 are ignored. Duplicates are resolved by taking each document's maximum label and
    minimum text. Text is returned as UTF-8 bytes, empty for null. Only the sampled IDs are broadcast.
    """
    sampled_df = (
        _deduplicate_labels(labels.filter(~is_held_out()), label_col)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("ticket", F.xxhash64("doc_id"))
        .orderBy("ticket")
        .limit(max_rows)
    )
    texts_df = docs.select("doc_id", to_utf8("text").alias("text")).join(
        F.broadcast(sampled_df), "doc_id"
    )
    return materialize(
        texts_df.groupBy("ticket", "label").agg(F.min("text").alias("text"))
    )


def predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Return ``doc_id, held_out, score, predicted`` for every row, predicting 1 when ``score >= threshold``."""
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def evaluate_held_out(
    predictions: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return one row of ``documents, accuracy, precision, recall`` for the labelled holdout rows of ``predict_labels``."""
    return (
        predictions.filter("held_out")
        .join(_deduplicate_labels(labels, label_col), "doc_id")
        .selectExpr(
            "count(*) AS documents",
            "avg(int(predicted = label)) AS accuracy",
            "avg(label) FILTER (WHERE predicted = 1) AS precision",
            "avg(predicted) FILTER (WHERE label = 1) AS recall",
        )
    )


def _deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    return (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
