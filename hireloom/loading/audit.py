"""Audit landing files before a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, VariantType

from hireloom.loading.envelopes import is_bad_date, parse_files
from hireloom.sources.documents import with_parsed_json
from hireloom.sources.schemas import JOB, TEXT, nullable_struct

_JSON_TYPE = """
    CASE substring_index(coalesce(schema_of_variant(entry.value), 'VOID'), '<', 1)
        WHEN 'VOID' THEN 'null'
        WHEN 'STRING' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        ELSE 'number'
    END
"""


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's size, status, job count and data quality counts. Counts are null for unreadable files."""
    job_count = F.array_size("jobs")
    ids = F.array_compact("jobs.id")
    counts = {
        "job_count": job_count,
        "null_ids": job_count - F.array_size(ids),
        "repeated_ids": F.array_size(ids) - F.array_size(F.array_distinct(ids)),
        "bad_dates": F.array_size(F.filter("jobs.created", is_bad_date)),
    }
    return parse_files(files, ["id", "created"]).select(
        "file_path",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.coalesce(
            "fault", F.when(job_count == 0, "empty").otherwise("readable")
        ).alias("status"),
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def compute_search_freshness(files: DataFrame) -> DataFrame:
    """Return when each file name last landed, when it last contained jobs, and how far that lags the latest landing.

    A load reads old files along with new ones, so it won't reveal a search that has stopped or keeps failing.
    """
    searches = (
        parse_files(files, [])
        .groupBy("file_name")
        .agg(
            F.count("*").alias("landings"),
            F.max("landed_at").alias("last_landed_at"),
            F.expr("max(landed_at) FILTER (WHERE size(jobs) > 0) AS last_filled_at"),
        )
    )
    latest_landing_date = files.select(F.to_date(F.max("landed_at"))).scalar()
    return searches.withColumn(
        "days_behind", F.datediff(latest_landing_date, F.to_date("last_filled_at"))
    )


def build_field_inventory(files: DataFrame) -> DataFrame:
    """List every top-level field and JSON type observed in jobs, and whether the schema declares the field.

    Each file's fields are deduplicated within its own row, so only partial aggregates per field are shuffled.
    """
    variant_schema = nullable_struct(jobs=ArrayType(MapType(TEXT, VariantType())))
    fields_sql = f"transform(map_entries(job), entry -> named_struct('field', entry.key, 'json_type', {_JSON_TYPE}))"
    per_file = with_parsed_json(
        files, "content", variant_schema, "envelope"
    ).selectExpr(
        "landed_at",
        f"flatten(array_compact(transform(envelope.jobs, job -> {fields_sql}))) AS uses",
    )
    # Emit every field occurrence (to count jobs), followed by the file's distinct fields (to count files).
    exploded = per_file.selectExpr(
        "landed_at",
        "size(uses) AS uses",
        "posexplode(concat(uses, array_distinct(uses))) AS (index, use)",
    )
    return (
        exploded.groupBy("use.field", "use.json_type")
        .agg(
            F.expr("count_if(index < uses) AS jobs"),
            F.expr("count_if(index >= uses) AS files"),
            F.min("landed_at").alias("first_landed_at"),
        )
        .withColumn("declared", F.col("field").isin(JOB.names))
    )
