"""Keyword extraction: the skills and phrases that distinguish each role's postings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.operators.lookup import Lookup
from hireloom.operators.ranking import top_k
from hireloom.storage.scratch import materialize

KEYWORDS_PER_ROLE = 20

# Matches sequences of Unicode letters and decimal digits.
_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def find_distinctive_terms(
    staged: DataFrame, terms_per_role: int = KEYWORDS_PER_ROLE
) -> DataFrame:
    """Return the unigrams and bigrams whose share of a role's descriptions most exceeds their overall share.

    Each term counts once per posting. Terms are pre-aggregated by role before the shuffle, so even the most
    frequent word has only one row per role. Shares are compared as exact fractions, with ties broken by term.
    """
    valid_postings = staged.filter("role IS NOT NULL AND description IS NOT NULL")
    role_counts = materialize(
        valid_postings.groupBy("role").agg(F.count("*").alias("role_postings"))
    )
    total_postings = role_counts.select(F.sum("role_postings")).first()[0] or 1
    # The last word has no successor, so its bigram reduces to the unigram.
    terms_expr = "array_union(words, transform(words, (word, at) -> concat_ws(' ', word, get(words, at + 1))))"
    term_counts = (
        valid_postings.select(
            "role",
            F.regexp_extract_all(F.lower("description"), F.lit(_WORD_PATTERN), 0).alias(
                "words"
            ),
        )
        .select("role", F.explode_outer(F.expr(terms_expr)).alias("term"))
        .filter("term IS NOT NULL")
        .groupBy("term", "role")
        .agg(F.count("*").alias("postings"))
        .withColumn("term_postings", F.sum("postings").over(Window.partitionBy("term")))
    )
    score_expr = f"postings::decimal(19) * {total_postings}L - term_postings::decimal(19) * role_postings"
    overrepresented = (
        Lookup(role_counts, ["role"])
        .join(term_counts, spread_by="term")
        .withColumn("lead", F.expr(score_expr))
        .filter("lead > 0")
    )
    return top_k(
        overrepresented, ["role"], [F.desc("lead"), "term"], terms_per_role, "term_rank"
    ).selectExpr(
        "role",
        "term_rank",
        "term",
        "postings",
        "postings / role_postings AS role_share",
        f"term_postings / {total_postings}L AS market_share",
    )
