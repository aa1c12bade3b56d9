"""Data quality checks for raw tables: column profiling and reconciliation between two warehouses."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from hireloom.functions.text import digest, matching_condition_names
from hireloom.sources.schemas import MIRROR_POSTINGS

# Strings longer than this many bytes are hashed before the shuffle.
_LONG_TEXT_THRESHOLD = 64


def reconcile(raw_df: DataFrame, mirror_df: DataFrame) -> DataFrame:
    """Return the reconciliation ``status`` and differing columns for each id in either table.

    Raw rows are first cast to the mirror schema, so 32-bit salary precision alone doesn't cause a mismatch.
    """
    compare_columns = [name for name in MIRROR_POSTINGS.names if name != "id"]

    def prepare_side(df: DataFrame, alias: str) -> DataFrame:
        aligned_df = df.to(MIRROR_POSTINGS).withColumn(
            "description", digest("description")
        )
        return aligned_df.select("id", F.struct(*compare_columns).alias(alias))

    status = F.expr("""
        CASE WHEN mirror IS NULL THEN 'only_raw' WHEN raw IS NULL THEN 'only_mirror'
             WHEN raw = mirror THEN 'same' ELSE 'different' END
    """)
    mismatches = {
        name: F.expr(f"status = 'different' AND NOT raw.{name} <=> mirror.{name}")
        for name in compare_columns
    }
    joined_df = (
        prepare_side(raw_df, "raw")
        .join(prepare_side(mirror_df, "mirror"), "id", "full")
        .withColumn("status", status)
    )
    return joined_df.select(
        "id", "status", matching_condition_names(mismatches).alias("differing_columns")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus blank count and max length for strings.

    Each column is aggregated separately with column pruning, so the total I/O is one table scan.
    """
    return reduce(DataFrame.union, (_profile_column(df, field) for field in df.schema))


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    col = df[f"`{field.name}`"]
    distinct_key = col
    blank_count = F.lit(None).cast("bigint")
    max_length = F.lit(None).cast("int")
    if isinstance(field.dataType, StringType):
        distinct_key = F.when(
            F.octet_length(col) > _LONG_TEXT_THRESHOLD, digest(col)
        ).otherwise(col.cast("binary"))
        blank_count = F.count_if(F.trim(col) == "")
        max_length = F.max(F.length(col))
    return df.agg(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(col.isNull()).alias("null_count"),
        F.count_distinct(distinct_key).alias("distinct_count"),
        blank_count.alias("blank_count"),
        max_length.alias("longest"),
    )
