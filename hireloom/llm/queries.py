"""Entry points that run the corpus operators on a data directory with production settings."""

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.llm import chat, mixing, quality, simhash, toxicity, web_archives
from hireloom.llm.bpe import BytePairEncoding
from hireloom.llm.fingerprints import BottomKSketcher
from hireloom.llm.labelled import predict_labels
from hireloom.llm.tables import CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from hireloom.llm.token_store import TokenStore, make_tokenizer_factory
from hireloom.llm.vector_search import VectorIndex, quantize_embedding
from hireloom.storage.scratch import scratch_folder

VOCABULARY = "byte_bpe_50k"
END_ID = 2

# WARC records require a capture timestamp, which the pages table doesn't have.
CAPTURED_AT = datetime(2027, 1, 4)


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sketch and estimate its distinct shingle count."""
    return BottomKSketcher().fingerprint(DOCUMENTS.read_spread(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding self-matches."""
    vectors_df = EMBEDDINGS.read(spark, data_dir).select(
        "vec_id", quantize_embedding("embedding", 256).alias("vector")
    )
    index = VectorIndex.build(vectors_df, scratch_folder(spark, "vectors"))
    return index.search(vectors_df.filter("vec_id % 50 = 0"), k=5)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training example from every assistant reply."""
    return chat.build_prefix_examples(CONVERSATIONS.read(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages in ZIP packages, read them back and return metadata for each record."""
    packages = web_archives.write_pages(
        PAGES.read(spark, data_dir), scratch_folder(spark, "archives"), CAPTURED_AT
    )
    return web_archives.read_warc_records(web_archives.read_index(packages)).select(
        web_archives.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha1("payload"), F.substring_index("digest", ":", -1)).alias(
            "payload_digest"
        ),
        "record_type",
        web_archives.extract_page_id("refers_to").alias("refers_to"),
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through the tokenizer and return digests of the token IDs and decoded text."""
    return compute_encoding_digests(
        DOCUMENTS.read_spread(spark, data_dir), tokenizer_dir
    ).drop("ids")


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token IDs to compressed files, read them back and return metadata for each document."""
    tokenizer_factory = make_tokenizer_factory(
        spark, _vocabulary_file(tokenizer_dir, "json")
    )
    store = TokenStore.write(
        DOCUMENTS.read(spark, data_dir),
        scratch_folder(spark, "tokens"),
        tokenizer_factory,
        END_ID,
    )
    return store.read().select(
        "doc_id", "start", F.size("ids").cast("bigint").alias("n_tokens"), "ids_crc32"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of copies of each document in the training mix."""
    return plan_training_mix(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a lexicon from the labels, and score every document for toxicity."""
    score = learn_toxicity_lexicon(spark, data_dir).score("text")
    return predict_labels(
        DOCUMENTS.read_spread(spark, data_dir), score, toxicity.THRESHOLD
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by SimHash fingerprint."""
    return simhash.find_near_duplicates(DOCUMENTS.read_spread(spark, data_dir)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "component_size",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on the labels, and score every document for quality."""
    score = train_quality_model(spark, data_dir).score("text")
    return predict_labels(
        DOCUMENTS.read_spread(spark, data_dir), score, quality.THRESHOLD
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    return quality.QualityModel.train(
        DOCUMENTS.read(spark, data_dir), LABELS.read(spark, data_dir)
    )


def learn_toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    return toxicity.Lexicon.learn(
        DOCUMENTS.read(spark, data_dir), LABELS.read(spark, data_dir)
    )


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the total word count, with round-robin source weights 3, 1, 2 and up to 2 copies per document."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, (3, 1, 2)), volume=1.5, max_copies=2
    )


def compute_encoding_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id, n_tokens, ids_sha256, decoded_sha256, ids`` for every row."""
    encoding = BytePairEncoding.load(
        docs.sparkSession, _vocabulary_file(tokenizer_dir, "tiktoken")
    )
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoding.round_trip(docs).select(
        "doc_id", n_tokens, "ids_sha256", "decoded_sha256", "ids"
    )


def _vocabulary_file(tokenizer_dir: str | None, suffix: str) -> str:
    """Return the vocabulary file URI. Paths without a scheme are local, regardless of the cluster's default file system."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return f"{folder if ':/' in folder else 'file:' + os.path.abspath(folder)}/{VOCABULARY}.{suffix}"
