"""Parse landing files and flatten their jobs. All transformations are shuffle-free and support streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hireloom.functions.dates import parse_iso
from hireloom.sources.documents import with_parsed_json
from hireloom.sources.schemas import JOB, TEXT, nullable_struct

# Reason codes for unreadable files: the content isn't a single valid JSON object, or it has no jobs array.
MALFORMED = "malformed"
NO_JOBS = "no_jobs"


def parse_files(
    files: DataFrame, job_fields: Sequence[str] = tuple(JOB.names)
) -> DataFrame:
    """Add the envelope's ``job_title_short``, ``country`` and ``jobs``, plus a ``fault`` code for unreadable files.

    Passing fewer ``job_fields`` lets the parser skip the rest, especially long descriptions.
    """
    job_schema = StructType([JOB[name] for name in job_fields])
    envelope_schema = nullable_struct(
        job_title_short=TEXT, country=TEXT, jobs=ArrayType(job_schema)
    )
    parsed = with_parsed_json(files, "content", envelope_schema, "envelope")
    fault = F.when(F.isnull("envelope"), MALFORMED).when(
        F.isnull("envelope.jobs"), NO_JOBS
    )
    return parsed.select(*files.columns, "envelope.*", fault.alias("fault"))


def explode_jobs(parsed: DataFrame) -> DataFrame:
    """Explode readable files into one row per ``job``, with its zero-based ``position``."""
    return parsed.select("*", F.posexplode("jobs").alias("position", "job")).drop(
        "jobs", "content", "fault"
    )


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """Return the path and failure ``reason`` of each file that is malformed or has no jobs array."""
    return parsed.filter("fault IS NOT NULL").selectExpr("file_path", "fault AS reason")


def posting_columns() -> list[Column | str]:
    """Return the columns that map an exploded ``job`` to the raw table schema, excluding ``load_date``.

    The role comes from the file's search term; a job-level ``job_title_short`` is ignored.
    """
    return [
        "job.id",
        "job_title_short",
        "job.title",
        parse_iso("job.created").alias("job_posted_date"),
        F.col("job.company.display_name").alias("company_name"),
        F.col("job.location.display_name").alias("location"),
        "job.salary_min",
        "job.salary_max",
        F.col("job.contract_time").alias("contract_type"),
        "job.description",
        "job.redirect_url",
    ]


def is_bad_date(created: Column) -> Column:
    """Return whether ``created`` is non-null but not a valid ISO timestamp."""
    return created.isNotNull() & parse_iso(created).isNull()
