"""Company hiring reports built from the staged postings. Company names are not normalized."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.salary import rounded_quotient
from hireloom.operators.ranking import top_k


def rank_companies_by_postings(staged: DataFrame, k: int = 10) -> DataFrame:
    """Return each role's top ``k`` companies by posting count, with their share of its postings that name a company."""
    valid_postings = staged.filter("role IS NOT NULL AND company_name IS NOT NULL")
    counts = valid_postings.groupBy("role", "company_name").agg(
        F.count("*").alias("postings")
    )
    # Use an aggregate because a window would shuffle all of a role's companies into one task.
    role_totals = counts.groupBy("role").agg(F.sum("postings").alias("market"))
    top_companies = top_k(
        counts, ["role"], [F.desc("postings"), "company_name"], k, "company_rank"
    )
    return top_companies.join(role_totals, "role").selectExpr(
        "role", "company_rank", "company_name", "postings", "postings / market AS share"
    )


def build_hiring_profiles(staged: DataFrame) -> DataFrame:
    """Summarize each company's postings, roles, cities, salary disclosure rate, average salary and posting dates.

    A single scan aggregates postings by (company, role) and (company, city). A second, partial
    aggregation combines those totals, which avoids skew from companies with millions of postings.
    """
    totals = (
        staged.filter("company_name IS NOT NULL")
        .groupingSets(
            [["company_name", "role"], ["company_name", "city"]],
            "company_name",
            "role",
            "city",
        )
        .agg(
            (F.grouping("city") == 1).alias("by_role"),
            F.count("*").alias("postings"),
            F.sum("salary_avg_year").alias("total"),
            F.count("salary_avg_year").alias("salaries"),
            F.min("job_posted_date").alias("first_posted"),
            F.max("job_posted_date").alias("last_posted"),
        )
    )
    posting_count, salary_sum, salary_count = (
        F.expr(f"sum({name}) FILTER (WHERE by_role)")
        for name in ("postings", "total", "salaries")
    )
    return totals.groupBy("company_name").agg(
        posting_count.alias("postings"),
        F.count("role").alias("roles"),
        F.expr(
            "min_by(role, (-postings, role)) FILTER (WHERE role IS NOT NULL) AS main_role"
        ),
        F.expr("count_if(city != '') AS cities"),
        (salary_count / posting_count).alias("salary_stated_share"),
        rounded_quotient(salary_sum, salary_count).alias("average_salary"),
        F.min("first_posted").alias("first_posted"),
        F.max("last_posted").alias("last_posted"),
    )
