"""Role classification from posting text by weighted term voting.

The model is a ``term, role, votes`` table built from the full training vocabulary, without feature hashing.
A term is associated with a role if they co-occur significantly more often than by chance, and its vote is weighted by
how much it raises the role's probability. Common terms are associated with more roles as the training set grows,
so their votes are broadcast and summed locally in each partition. Only the votes of rare terms are shuffled.
"""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.text import WORD_PATTERN
from hireloom.learning.splits import TEST_FROM, time_split
from hireloom.learning.tally import with_winners
from hireloom.operators.lookup import Lookup, fits_broadcast
from hireloom.session import task_count
from hireloom.settings import BROADCAST_BYTES
from hireloom.storage.scratch import materialize
from hireloom.storage.table import Table

log = logging.getLogger(__name__)

# The z-score above which a term is considered associated with a role.
_SIGNIFICANCE_THRESHOLD = 3

# Pseudocount added to each term's document frequency to down-weight rare terms.
_SMOOTHING = 2

# Title words are far more predictive than description words, so title unigrams and bigrams are separate terms.
_TITLE_WEIGHT = 4
_TERMS_SQL = f"""array_distinct(concat(
    array(''),
    flatten(transform(array(regexp_extract_all(lower(coalesce(title, '')), r'{WORD_PATTERN}', 0)), words -> concat(
        transform(words, word -> 'title=' || word),
        transform(words, (word, index) -> concat_ws(' ', 'title=' || word, get(words, index + 1)))
    ))),
    regexp_extract_all(lower(coalesce(description, '')), r'{WORD_PATTERN}', 0)
))"""

# Maximum number of terms to broadcast when the full model is too large; the remaining terms are joined.
_MAX_COMMON_TERMS = 100_000

# In-memory overhead of a model row in bytes, excluding its strings.
_ROW_BYTES = 96


@dataclass(frozen=True)
class ClassifierReport:
    """All postings with their predicted roles, and the accuracy on the test split."""

    classified: DataFrame
    test_accuracy: float | None


def fit_role_model(postings: DataFrame, model: Table) -> None:
    """Learn ``role`` from ``title`` and ``description``, and save the vote weights with the term extraction SQL."""
    role_counts = materialize(
        postings.groupBy("role").agg(F.count("*").alias("with_role"))
    )
    total, most_common_role = role_counts.selectExpr(
        "sum(with_role)", "min_by(role, (-with_role, role))"
    ).first()
    pair_counts = (
        postings.select("role", F.explode(F.expr(_TERMS_SQL)).alias("term"))
        .groupBy("term", "role")
        .agg(F.count("*").alias("with_both"))
        .withColumn("with_term", F.sum("with_both").over(Window.partitionBy("term")))
    )
    prior = F.col("with_role") / (total or 1)
    doc_freq = F.col("with_term")
    in_title = F.col("term").contains("=")
    residual = F.col("with_both") - doc_freq * prior
    is_significant = (
        residual > _SIGNIFICANCE_THRESHOLD * F.sqrt(doc_freq * prior * (1 - prior))
    ) & (F.col("with_both") > 1)
    is_title_majority = in_title & (2 * F.col("with_both") >= doc_freq) & (residual > 0)
    # Every posting contains the empty term, so one with no other votes falls back to the most common role.
    is_default = (F.col("term") == "") & (F.col("role") == most_common_role)
    # Integer sums are order-independent, so identical texts always get the same role.
    votes = F.round(
        1e6
        * F.when(in_title, _TITLE_WEIGHT).otherwise(1)
        * residual
        / (doc_freq + _SMOOTHING)
    )
    selected = (
        Lookup(role_counts, ["role"])
        .join(pair_counts)
        .filter(is_significant | is_title_majority | is_default)
    )
    model.replace(
        selected.select("term", "role", votes.cast("bigint").alias("votes")),
        labels={"terms": _TERMS_SQL},
    )


def predict_roles(model: Table, postings: DataFrame) -> DataFrame:
    """Return ``postings`` with ``predicted_role`` in place of ``title`` and ``description``.

    ``id`` must be unique. The prediction is null for postings that receive no votes.
    """
    keep_cols = postings.drop("title", "description").columns
    spark = postings.sparkSession
    votes = model.read()
    terms_sql = model.current().labels["terms"]
    null_vote = F.lit(None).cast("struct<role: string, votes: bigint>")
    inputs = postings.select(
        *keep_cols,
        F.struct("title", "description").alias("_text"),
        null_vote.alias("_ballot"),
    )
    if not fits_broadcast(votes):
        posting_terms = postings.select(
            *keep_cols, F.explode(F.expr(terms_sql)).alias("term")
        )
        common_terms = F.broadcast(_select_common_terms(posting_terms, votes))
        rare_votes = votes.join(common_terms, "term", "left_anti").select(
            "term", F.struct("role", "votes").alias("_ballot")
        )
        rare_posting_terms = materialize(
            posting_terms.join(common_terms, "term", "left_anti")
        )
        posting_votes = Lookup(rare_votes, ["term"]).join(
            rare_posting_terms, "inner", spread_by="id"
        )
        inputs = inputs.unionByName(
            posting_votes.drop("term"), allowMissingColumns=True
        )
        votes = votes.join(common_terms, "term", "left_semi")
    all_terms = F.expr(
        f"flatten(zip_with(_texts.title, _texts.description, (title, description) -> {terms_sql}))"
    )
    grouped = (
        inputs.repartition(task_count(spark), *keep_cols)
        .groupBy(*keep_cols)
        .agg(
            F.collect_list("_text").alias("_texts"),
            F.collect_list("_ballot").alias("_ballots"),
        )
        .select(*keep_cols, all_terms.alias("_terms"), "_ballots")
    )
    broadcast_votes = spark.sparkContext.broadcast(votes.toArrow())
    schema = postings.select(
        *keep_cols, F.lit(None).cast("string").alias("predicted_role")
    ).schema
    return grouped.mapInArrow(
        partial(with_winners, broadcast_votes, schema.names), schema
    )


def classify_roles(
    raw: DataFrame, model_folder: str, test_from: date = TEST_FROM
) -> ClassifierReport:
    """Train on labelled postings before ``test_from``, save the model, and classify every posting."""
    split = F.when(F.isnull("job_title_short"), "unlabelled").otherwise(
        time_split(test_from)
    )
    postings = raw.select(
        "id",
        split.alias("split"),
        F.col("job_title_short").alias("role"),
        "title",
        "description",
    )
    model = Table(raw.sparkSession, model_folder)
    fit_role_model(postings.filter("split = 'train'"), model)
    classified = materialize(predict_roles(model, postings))
    accuracy = (
        classified.filter("split = 'test'")
        .selectExpr("avg(double(predicted_role = role))")
        .first()[0]
    )
    log.info("role classifier test accuracy: %s", accuracy)
    return ClassifierReport(classified, accuracy)


def _select_common_terms(posting_terms: DataFrame, votes: DataFrame) -> DataFrame:
    """Select the most frequent terms that fit within the broadcast limit together with their votes.

    The selection affects only the query plan, never the result.
    """
    row_bytes = _ROW_BYTES + F.octet_length("term")
    order = (F.desc("count"), "term")
    sizes = votes.groupBy("term").agg(
        F.sum(row_bytes + F.octet_length("role")).alias("bytes")
    )
    top_terms = (
        posting_terms.groupBy("term")
        .count()
        .orderBy(*order)
        .limit(_MAX_COMMON_TERMS)
        .join(sizes, "term", "left")
    )
    cumulative = top_terms.withColumn(
        "bytes", F.sum(F.coalesce("bytes", row_bytes)).over(Window.orderBy(*order))
    )
    return materialize(
        cumulative.filter(
            F.col("bytes") <= BROADCAST_BYTES.get(posting_terms.sparkSession)
        ).select("term")
    )
