"""Fuzzy matching of company name variants that refer to the same employer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import digest, tokenize
from hireloom.operators.components import with_cluster_totals
from hireloom.operators.spelling import one_edit_edges
from hireloom.storage.scratch import materialize

LEGAL_FORMS = ("ltd", "limited", "plc", "inc", "co")

# In shorter names, a one-character difference is more likely a different company than a typo.
MIN_FUZZY_KEY_LENGTH = 8


def match_key(name: Column | str) -> Column:
    """Normalize a name to lowercase words and strip a trailing legal suffix, unless it is the only word."""
    return F.regexp_replace(
        F.array_join(tokenize(name), " "), f" (?:{'|'.join(LEGAL_FORMS)})$", ""
    )


def name_clusters(postings: DataFrame) -> DataFrame:
    """Map each distinct name to its cluster's canonical (most frequent) name, variant count and posting count.

    Names are linked if their match keys are equal, or are long enough for fuzzy matching and one edit apart.
    Each connected component is one employer. A name without letters or digits forms a singleton cluster.
    """
    name_counts = materialize(
        postings.filter("company_name IS NOT NULL")
        .groupBy("company_name")
        .agg(F.count("*").alias("postings"))
        .withColumn("key", match_key("company_name"))
    )
    # A name with an empty key has no letters or digits, so the raw name can't collide with another name's key.
    node_id = digest(F.expr("if(key = '', company_name, key)"))
    clustered = with_cluster_totals(
        name_counts.select("company_name", "postings", node_id.alias("node")),
        one_edit_edges(
            name_counts.filter(F.length("key") >= MIN_FUZZY_KEY_LENGTH), "key"
        ),
        F.expr("min_by(company_name, (-postings, company_name)) AS most_used_name"),
        F.sum("postings").alias("cluster_postings"),
    )
    return clustered.selectExpr(
        "company_name",
        "coalesce(most_used_name, company_name) AS canonical_name",
        "cluster_size AS spellings",
        "coalesce(cluster_postings, postings) AS cluster_postings",
    )
