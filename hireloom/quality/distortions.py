"""Audits for issues that distort the marts: city join fan-out, surrogate key drift and salary anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import extract_city, extract_region
from hireloom.models.dimensions import location_dimension
from hireloom.operators.lookup import Lookup
from hireloom.operators.percentiles import exact_percentiles
from hireloom.session import run_concurrently
from hireloom.storage.scratch import materialize

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5


def find_city_fanout(staged: DataFrame) -> DataFrame:
    """Return cities that appear in multiple regions and count the extra fact rows from joining on city alone."""
    cities = (
        staged.filter("city IS NOT NULL")
        .groupBy("city", "region")
        .count()
        .groupBy("city")
        .agg(
            F.sort_array(F.collect_list("region")).alias("regions"),
            F.sum("count").alias("postings"),
        )
    )
    return cities.filter("size(regions) > 1").selectExpr(
        "*",
        "postings * size(regions) AS fact_rows",
        "postings * (size(regions) - 1) AS surplus_rows",
    )


def detect_location_key_drift(old_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Compare location surrogate keys built from the old and new raw tables, and classify each change."""

    def build_location_keys(raw: DataFrame, key_column: str) -> DataFrame:
        locations = location_dimension(
            raw.select(extract_city().alias("city"), extract_region().alias("region"))
        )
        return locations.withColumnRenamed("location_id", key_column)

    old_keys, new_keys = run_concurrently(
        new_raw.sparkSession,
        lambda: build_location_keys(old_raw, "old_location_id"),
        lambda: build_location_keys(new_raw, "new_location_id"),
    )
    key_mapping = (
        old_keys.unionByName(new_keys, allowMissingColumns=True)
        .groupBy("city", "region")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("old_location_id", "new_location_id")
            )
        )
    )
    status = F.expr("""
        CASE WHEN old_location_id IS NULL THEN 'added' WHEN new_location_id IS NULL THEN 'removed'
             WHEN old_location_id = new_location_id THEN 'stable' ELSE 'renumbered' END
    """)
    return key_mapping.withColumn("status", status)


def find_salary_anomalies(staged: DataFrame) -> DataFrame:
    """Return postings with non-positive, swapped or per-role outlier salaries, along with the first matching reason."""
    quartiles = exact_percentiles(
        staged, ["role"], "salary_avg_year", {"q1": 0.25, "q3": 0.75}
    )
    margin = (F.col("q3") - F.col("q1")) * IQR_MULTIPLIER
    bounds = quartiles.select(
        "role",
        (F.col("q1") - margin).alias("low"),
        (F.col("q3") + margin).alias("high"),
    )
    postings = staged.selectExpr(
        "id",
        "role",
        "minimum_salary AS salary_min",
        "maximum_salary AS salary_max",
        "salary_avg_year",
    )
    reason = F.expr("""
        CASE WHEN least(salary_min, salary_max) <= 0 THEN 'not_positive' WHEN salary_min > salary_max THEN 'swapped'
             WHEN salary_avg_year < low THEN 'too_low' WHEN salary_avg_year > high THEN 'too_high' END
    """)
    joined = Lookup(materialize(bounds), ["role"], nulls_match=True).join(
        postings, spread_by="id"
    )
    return joined.select(
        "id", "role", "salary_min", "salary_max", reason.alias("reason")
    ).filter("reason IS NOT NULL")
