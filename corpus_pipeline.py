"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a session, the previous stage's output, and the data directory. Both filters are trained
on the directory's own documents and labels, so their decisions don't depend on stage order.
"""

from pyspark.sql import DataFrame, SparkSession

from hireloom.llm import mixing, queries, simhash
from hireloom.llm.tables import DOCUMENTS
from hireloom.storage.scratch import materialize


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return queries.train_quality_model(spark, sf_dir).keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the lexicon flags as toxic."""
    return queries.learn_toxicity_lexicon(spark, sf_dir).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one per cluster of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their ``doc_id``."""
    return mixing.apply_mix(docs, queries.plan_training_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, and compute digests of the token ids and the decoded text."""
    return queries.compute_encoding_digests(docs)


STAGES = [
    ("quality", drop_poor),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, materializing each result in the shared scratch directory."""
    docs = DOCUMENTS.read_spread(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
