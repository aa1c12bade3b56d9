"""Incremental merges of the feed into existing tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.loading.checks import check_primary_key
from hireloom.models.dimensions import COMPANY_PREFIX
from hireloom.operators.numbering import with_surrogate_key
from hireloom.session import run_concurrently
from hireloom.sources.schemas import RAW_COLUMNS, RAW_POSTINGS
from hireloom.storage.table import Table


def records_without_id(feed: DataFrame) -> DataFrame:
    """Return the distinct records with a null id, tagged with a quarantine ``reason``."""
    return feed.filter("id IS NULL").distinct().withColumn("reason", F.lit("null_id"))


def merged_postings(postings: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the most recently loaded row per id, with its merge ``action`` relative to ``postings``.

    Existing and incoming rows are deduplicated in one aggregation, so there is one shuffle and no join.
    Ties on load date go to the existing row, then to the incoming row that arrived first.
    """
    row = F.struct(*(name for name in RAW_COLUMNS if name != "id"), "is_stored")
    existing = postings.select(
        *RAW_COLUMNS, F.lit(True).alias("is_stored"), F.lit(0).alias("record_id")
    )
    incoming = feed.filter("id IS NOT NULL").select(
        *RAW_COLUMNS, F.lit(False), "record_id"
    )
    latest = (
        existing.union(incoming)
        .groupBy("id")
        .agg(
            F.max_by(
                row, F.struct("load_date", "is_stored", F.bitwise_not("record_id"))
            ).alias("winner"),
            F.bool_or("is_stored").alias("was_known"),
        )
    )
    action = "CASE WHEN is_stored THEN 'kept' WHEN was_known THEN 'updated' ELSE 'inserted' END AS action"
    return latest.select("id", "winner.*", "was_known").selectExpr(*RAW_COLUMNS, action)


def upsert_into_raw(
    feed: DataFrame, target: Table, quarantine: Table, with_action: bool = True
) -> None:
    """Upsert the feed into a raw table without deleting rows. Commits only if the primary key check passes."""
    target.create_if_absent(RAW_POSTINGS)
    merged = merged_postings(target.read(), feed)
    run_concurrently(
        feed.sparkSession,
        lambda: quarantine.replace(records_without_id(feed)),
        lambda: target.replace(
            merged if with_action else merged.drop("action"), check_primary_key
        ),
    )


def init_company_dimension(companies: DataFrame, dimension: Table) -> None:
    """Write the initial rows of a company dimension with stable surrogate keys."""
    dimension.replace(
        companies.selectExpr("*", "false AS is_new", "bigint(NULL) AS first_record_id")
    )


def add_new_companies(feed: DataFrame, dimension: Table) -> None:
    """Append the feed's new companies, assigning the next surrogate keys in arrival order."""
    existing = dimension.read()
    max_key = (
        existing.select(
            F.max(F.ltrim("company_id", F.lit(COMPANY_PREFIX)).cast("bigint"))
        ).first()[0]
        or 0
    )
    new_companies = (
        feed.filter("company_name IS NOT NULL")
        .groupBy("company_name")
        .agg(F.lit(True).alias("is_new"), F.min("record_id").alias("first_record_id"))
        .join(existing, "company_name", "left_anti")
    )
    dimension.append(
        with_surrogate_key(
            new_companies,
            ["first_record_id"],
            "company_id",
            COMPANY_PREFIX,
            max_key + 1,
        )
    )
