"""Export flat records in the landing format, so that a load can be replayed elsewhere."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from hireloom.functions.dates import format_iso
from hireloom.operators.numbering import positions_in_groups
from hireloom.sources.schemas import JOB, TEXT, nullable_struct

JOBS_PER_ENVELOPE = 50

PAGED_ENVELOPE_SCHEMA = nullable_struct(
    job_title_short=TEXT, country=TEXT, page=LongType(), jobs=ArrayType(JOB)
)

_SEARCH_KEYS = ["job_title_short", "country"]


def build_paged_envelopes(feed: DataFrame, size: int = JOBS_PER_ENVELOPE) -> DataFrame:
    """Paginate the distinct records per role and country, in arrival order, into envelopes of up to ``size`` jobs.

    Row numbers come from a range-partitioned sort, so a skewed search key is spread across many tasks.
    """
    return (
        positions_in_groups(
            feed.drop("load_date"), _SEARCH_KEYS, "record_id", "position"
        )
        .withColumn("page", F.expr(f"(position - 1) div {size} + 1"))
        .groupBy(*_SEARCH_KEYS, "page")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("record_id", _job_struct().alias("job")))
            )["job"].alias("jobs")
        )
    )


def export_envelopes(
    feed: DataFrame, folder: str, size: int = JOBS_PER_ENVELOPE
) -> None:
    """Write the envelopes to a new folder as UTF-8 JSON Lines, so that the files are splittable."""
    build_paged_envelopes(feed, size).write.json(
        folder, encoding="UTF-8", ignoreNullFields=False
    )


def read_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported envelopes, failing on any line that doesn't match the declared schema."""
    return spark.read.json(folder, PAGED_ENVELOPE_SCHEMA, mode="FAILFAST")


def _job_struct() -> Column:
    return F.struct(
        "id",
        "title",
        format_iso("job_posted_date").alias("created"),
        F.expr("named_struct('display_name', company_name) AS company"),
        F.expr("named_struct('display_name', location) AS location"),
        "salary_min",
        "salary_max",
        F.col("contract_type").alias("contract_time"),
        "description",
        "redirect_url",
    )
