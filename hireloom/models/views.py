"""Spark SQL templates for the two published salary marts, with a ``{placeholder}`` for each table.

Both pre-aggregate the fact table by its keys. The joins then process one row per key, so they are
unaffected by the fact table's size or by skew in role or city.
"""

AVERAGE_SALARY_BY_ROLE = """
SELECT roles.role AS roles, round(pay.mean) AS average_salary
FROM (SELECT role_id, avg(salary_avg_year) AS mean FROM {fact_postings} GROUP BY role_id) pay
LEFT JOIN {dim_roles} roles USING (role_id)
ORDER BY average_salary DESC NULLS FIRST
"""

AVERAGE_SALARY_BY_LOCATION = """
WITH by_location AS (
    SELECT role_id, location_id, sum(salary_avg_year) AS total, count(salary_avg_year) AS salaries
    FROM {fact_postings}
    GROUP BY role_id, location_id
), by_region AS (
    SELECT role_id, region, try_divide(sum(total), sum(salaries)) AS mean
    FROM by_location JOIN {dim_location} USING (location_id)
    GROUP BY role_id, region
)
SELECT role, coalesce(region, 'n/a') AS region, round(mean) AS average_salary_by_location
FROM by_region JOIN {dim_roles} USING (role_id)
ORDER BY role, average_salary_by_location DESC NULLS FIRST
"""
