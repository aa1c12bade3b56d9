"""Salary reports by role and region, built from the staged postings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.salary import (
    tolerant_midpoint,
    rounded_average,
    rounded_quotient,
)
from hireloom.functions.text import mentions_remote_work, fill_missing_label
from hireloom.operators.lookup import Lookup
from hireloom.operators.percentiles import exact_percentiles
from hireloom.operators.ranking import top_k
from hireloom.storage.scratch import materialize

SALARY_PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def range_by_role(staged: DataFrame) -> DataFrame:
    """Return the average salary midpoint and the minimum and maximum advertised salary per role."""
    return staged.groupBy("role").agg(
        F.count("*").alias("postings"),
        F.count("salary_avg_year").alias("salaried_postings"),
        rounded_average("salary_avg_year").alias("average_salary"),
        F.min("minimum_salary").alias("lowest_salary"),
        F.max("maximum_salary").alias("highest_salary"),
    )


def compute_percentiles_by_role(staged: DataFrame) -> DataFrame:
    """Compute exact percentiles of the salary midpoints for each role."""
    percentiles = exact_percentiles(
        staged, ["role"], "salary_avg_year", SALARY_PERCENTILES
    )
    return percentiles.withColumnRenamed("observations", "salaried_postings")


def cube(staged: DataFrame) -> DataFrame:
    """Compute posting counts and average salary for every combination of role, region and contract type.

    ``grouping_level`` is a bitmask of the rolled-up dimensions: role (4), region (2) and contract type (1).
    Postings are pre-aggregated, so the cube's 8x row expansion applies only to the finest-grained totals.
    """
    dimensions = ["role", "region", "contract_type"]
    cubed = _aggregate_salary_totals(staged, *dimensions).cube(*dimensions)
    return cubed.agg(
        F.grouping_id().cast("int").alias("grouping_level"), *_postings_and_average()
    ).select("grouping_level", *dimensions, "postings", "average_salary")


def compute_remote_premium(staged: DataFrame) -> DataFrame:
    """Compute each role's mean remote and on-site salary and their ratio. Postings need only one salary bound."""
    salaried_postings = staged.filter(
        "description IS NOT NULL AND (minimum_salary IS NOT NULL OR maximum_salary IS NOT NULL)"
    )
    by_remote_status = salaried_postings.groupBy(
        "role", mentions_remote_work().alias("is_remote")
    ).agg(
        F.count("*").alias("postings"),
        F.avg(tolerant_midpoint("minimum_salary", "maximum_salary")).alias("salary"),
    )
    return (
        by_remote_status.groupBy("role")
        .agg(
            F.expr("sum(if(is_remote, postings, 0)) AS remote_postings"),
            F.expr("sum(if(is_remote, 0, postings)) AS onsite_postings"),
            F.expr("max(salary) FILTER (WHERE is_remote) AS remote_salary"),
            F.expr("max(salary) FILTER (WHERE NOT is_remote) AS onsite_salary"),
        )
        .withColumn("pay_ratio", F.try_divide("remote_salary", "onsite_salary"))
    )


def get_top_paid_postings(staged: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` postings by salary midpoint per role and region, breaking ties by lowest id."""
    group_keys = ["role", "region"]
    detail_columns = ["id", "title", "company_name", "salary_avg_year"]
    candidates = staged.filter(
        "role IS NOT NULL AND region IS NOT NULL AND salary_avg_year IS NOT NULL"
    )
    ranked = top_k(
        candidates.select(*group_keys, *detail_columns),
        group_keys,
        [F.desc("salary_avg_year"), "id"],
        k,
        "pay_rank",
    )
    return ranked.select(*group_keys, "pay_rank", *detail_columns)


def corrected_by_location(staged: DataFrame) -> DataFrame:
    """Compute the average salary by each posting's own region, alongside the published mart's average.

    The published mart attributes a posting to every region that its city name appears with. That join is
    reproduced here on totals per role and city, so individual postings never fan out.
    """
    totals = materialize(_aggregate_salary_totals(staged, "role", "city", "region"))
    region_lookup = Lookup(totals.select("city", "region").distinct(), ["city"])
    totals = totals.filter("role IS NOT NULL")
    actual_totals = totals.withColumn("region", fill_missing_label("region"))
    city_totals = totals.groupBy("role", "city").agg(
        F.sum("total").alias("credited_total"),
        F.sum("salaries").alias("credited_salaries"),
    )
    attributed_totals = region_lookup.join(
        city_totals, "inner", spread_by="role", keys_from=totals
    )
    published_average = rounded_quotient(
        F.sum("credited_total"), F.sum("credited_salaries")
    )
    return (
        actual_totals.unionByName(attributed_totals, allowMissingColumns=True)
        .groupBy("role", "region")
        .agg(*_postings_and_average(), published_average.alias("published_average"))
        .filter("postings IS NOT NULL")
    )


def _aggregate_salary_totals(staged: DataFrame, *keys: str) -> DataFrame:
    return staged.groupBy(*keys).agg(
        F.count("*").alias("postings"),
        F.sum("salary_avg_year").alias("total"),
        F.count("salary_avg_year").alias("salaries"),
    )


def _postings_and_average() -> list[Column]:
    average = rounded_quotient(F.sum("total"), F.sum("salaries"))
    return [F.sum("postings").alias("postings"), average.alias("average_salary")]
