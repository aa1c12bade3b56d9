"""The test job: checks the keys, referential integrity and grain of a stored star schema."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.operators.lookup import join_lookups, build_lookups
from hireloom.plans import star
from hireloom.storage.warehouse import RAW_TABLE, Warehouse

_DIMENSION_BY_KEY = {
    "role_id": star.ROLES,
    "location_id": star.LOCATIONS,
    "date_id": star.DATES,
}


def run_star_tests(warehouse: Warehouse) -> DataFrame:
    """Return one row per test with its ``failures`` count. All tests run even if some fail.

    ``postings_kept``, ``fact_keys_resolve`` and ``dimension_keys_unique`` pass for every correct
    build. The other five measure missing source data and the effect of joining on city alone.
    """
    fact_df = warehouse.read_table(star.FACT)
    dimensions = {
        key: warehouse.read_table(relation).select(key)
        for key, relation in _DIMENSION_BY_KEY.items()
    }
    count_dfs = [
        _grain_failures(fact_df, warehouse.read_table(RAW_TABLE)),
        _fact_key_failures(fact_df, dimensions),
        _dimension_failures(fact_df, dimensions),
    ]
    results_df = reduce(
        DataFrame.union,
        (df.unpivot([], df.columns, "test_name", "failures") for df in count_dfs),
    )
    return results_df.withColumn("passed", F.col("failures") == 0)


def _grain_failures(fact_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    ids_df = fact_df.selectExpr("job_id", "true AS in_fact").union(
        raw_df.selectExpr("id", "false")
    )
    id_counts_df = ids_df.groupBy("job_id").agg(
        F.count_if("in_fact").alias("fact_rows")
    )
    return id_counts_df.selectExpr(
        "count_if(fact_rows > 1) AS fact_job_id_unique",
        "count_if(fact_rows = 0) AS postings_kept",
    )


def _fact_key_failures(
    fact_df: DataFrame, dimensions: dict[str, DataFrame]
) -> DataFrame:
    key_lookups = [
        (df.distinct().withColumn(f"known_{key}", F.lit(True)), [key])
        for key, df in dimensions.items()
    ]
    orphan_condition = " OR ".join(
        f"({key} IS NOT NULL AND known_{key} IS NULL)" for key in dimensions
    )
    return join_lookups(fact_df, "job_id", build_lookups(*key_lookups)).selectExpr(
        "count_if(role_id IS NULL) AS fact_role_present",
        "count_if(location_id IS NULL) AS fact_location_present",
        "count_if(date_id IS NULL) AS fact_date_present",
        f"count_if({orphan_condition}) AS fact_keys_resolve",
    )


def _dimension_failures(
    fact_df: DataFrame, dimensions: dict[str, DataFrame]
) -> DataFrame:
    fact_keys_df = fact_df.selectExpr(
        "'location_id' AS kind", "location_id AS key", "0 AS defined"
    ).filter("key IS NOT NULL")
    dimension_key_dfs = (
        df.selectExpr(f"'{key}'", key, "1") for key, df in dimensions.items()
    )
    key_stats_df = (
        reduce(DataFrame.union, dimension_key_dfs, fact_keys_df)
        .groupBy("kind", "key")
        .agg(F.sum("defined").alias("members"), F.expr("bool_or(defined = 0) AS used"))
    )
    return key_stats_df.selectExpr(
        "zeroifnull(sum(members) FILTER (WHERE kind = 'location_id' AND NOT used)) AS locations_used",
        "zeroifnull(sum(members) FILTER (WHERE key IS NULL OR members > 1)) AS dimension_keys_unique",
    )
