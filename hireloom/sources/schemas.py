"""Explicit schemas, so that no job needs an extra scan of its input for schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def nullable_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _posting_fields(salary_type: DataType) -> dict[str, DataType]:
    return {
        "id": TEXT,
        "job_title_short": TEXT,
        "title": TEXT,
        "job_posted_date": TIMESTAMP_NTZ,
        "company_name": TEXT,
        "location": TEXT,
        "salary_min": salary_type,
        "salary_max": salary_type,
        "contract_type": TEXT,
        "description": TEXT,
    }


# A job posting as returned by the search API.
JOB = nullable_struct(
    id=TEXT,
    title=TEXT,
    created=TEXT,
    company=nullable_struct(display_name=TEXT),
    location=nullable_struct(display_name=TEXT),
    salary_min=DoubleType(),
    salary_max=DoubleType(),
    contract_time=TEXT,
    description=TEXT,
    redirect_url=TEXT,
)

SEARCH_RUNS = nullable_struct(
    run_id=LongType(),
    started_at=TIMESTAMP_NTZ,
    countries=ArrayType(TEXT),
    job_titles=ArrayType(TEXT),
)

API_REPLIES = nullable_struct(
    request_id=LongType(),
    run_id=LongType(),
    country=TEXT,
    job_title=TEXT,
    page=IntegerType(),
    requested_at=TIMESTAMP_NTZ,
    status_code=IntegerType(),
    body=TEXT,
)

LANDING_FILES = nullable_struct(
    file_path=TEXT,
    run_id=LongType(),
    file_name=TEXT,
    landed_at=TIMESTAMP_NTZ,
    content=TEXT,
)

RAW_POSTINGS = nullable_struct(
    **_posting_fields(DoubleType()), redirect_url=TEXT, load_date=TIMESTAMP_NTZ
)

MIRROR_POSTINGS = nullable_struct(**_posting_fields(FloatType()))

POSTING_FEED = StructType(
    [*nullable_struct(record_id=LongType(), country=TEXT), *RAW_POSTINGS]
)

RAW_COLUMNS = tuple(RAW_POSTINGS.names)
