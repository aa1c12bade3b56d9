"""Detect reposts: postings that advertise the same vacancy under different ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.dates import month_start
from hireloom.functions.text import digest, row_hash
from hireloom.operators.components import edges_by_shared_key, with_cluster_totals
from hireloom.storage.scratch import materialize


def vacancies(postings: DataFrame) -> DataFrame:
    """Return each posting with its vacancy's minimum posting id, posting count and earliest posted date.

    Postings are linked if they share a description, or share a company, title and location. Each
    connected component is one vacancy. Empty strings never match.
    """
    aggregates = [
        F.min("id").alias("least_id"),
        F.min("job_posted_date").alias("first_posted"),
    ]
    return _with_vacancy_totals(
        postings, ["id", "job_posted_date"], *aggregates
    ).selectExpr(
        "id",
        "coalesce(least_id, id) AS vacancy_id",
        "cluster_size AS vacancy_postings",
        "coalesce(first_posted, job_posted_date) AS first_posted",
    )


def count_monthly_vacancies(postings: DataFrame) -> DataFrame:
    """Count new vacancies and reposts per role and month, excluding postings without a date."""
    first_id = F.expr(
        "min_by(id, (job_posted_date, id)) FILTER (WHERE job_posted_date IS NOT NULL) AS opener"
    )
    return (
        _with_vacancy_totals(
            postings, ["id", "job_title_short", "job_posted_date"], first_id
        )
        .filter("job_posted_date IS NOT NULL")
        .groupBy(
            F.col("job_title_short").alias("role"),
            month_start("job_posted_date").alias("month_start"),
        )
        .agg(
            F.count("*").alias("postings"), F.expr("count_if(id != opener) AS reposts")
        )
        .withColumn("new_vacancies", F.col("postings") - F.col("reposts"))
    )


def _with_vacancy_totals(
    postings: DataFrame, columns: list[str], *aggregates: Column
) -> DataFrame:
    # Identical descriptions share one graph node. The prefix byte separates id hashes from description hashes.
    node = F.when(
        F.expr("description != ''"), F.concat(F.lit(b"t"), digest("description"))
    ).otherwise(F.concat(F.lit(b"i"), digest("id")))
    heading_hash = F.when(
        F.expr("company_name != '' AND title != '' AND location != ''"),
        row_hash("company_name", "title", "location"),
    )
    # Materialize so the text is read and hashed once. Later steps process only a few dozen bytes per posting.
    hashed = materialize(
        postings.select(*columns, node.alias("node"), heading_hash.alias("heading"))
    )
    return with_cluster_totals(
        hashed.drop("heading"), edges_by_shared_key(hashed, "heading"), *aggregates
    )
