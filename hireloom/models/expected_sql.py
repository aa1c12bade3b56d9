"""What the models hold, stated plainly in DuckDB's SQL. The tests compare the two."""

from hireloom.functions.expected_sql import CITY, MIDPOINT, REGION


def build_star_ctes(raw: str) -> str:
    """Define every model over a raw table. ``ranked`` holds each posting with the keys of its own values."""
    return f"""
staged AS (
    SELECT id, job_title_short AS role, title, company_name, job_posted_date, {CITY} AS city, {REGION} AS region,
           salary_min AS minimum_salary, salary_max AS maximum_salary, {MIDPOINT} AS salary_avg_year,
           coalesce(contract_type, 'n/a') AS contract_type, description, load_date
    FROM {raw}
),
ranked AS (
    SELECT *, job_posted_date::DATE AS date_day, strftime(job_posted_date, '%Y%m%d') AS date_id,
           if(role IS NULL, NULL, concat('R', dense_rank() OVER (ORDER BY role NULLS LAST))) AS role_id,
           if(company_name IS NULL, NULL, concat('C', dense_rank() OVER (ORDER BY company_name NULLS LAST)))
               AS company_id,
           concat('L', dense_rank() OVER (ORDER BY city NULLS LAST, region)) AS location_id
    FROM staged
),
roles AS (SELECT DISTINCT role_id, role FROM ranked WHERE role_id IS NOT NULL),
companies AS (SELECT DISTINCT company_id, company_name FROM ranked WHERE company_id IS NOT NULL),
locations AS (SELECT DISTINCT location_id, city, region FROM ranked),
dates AS (SELECT DISTINCT date_id, date_day FROM ranked WHERE date_id IS NOT NULL),
fact AS (SELECT * FROM (SELECT * EXCLUDE (location_id, region) FROM ranked) LEFT JOIN locations USING (city)),
by_role AS (SELECT role, round(avg(salary_avg_year)) AS average FROM fact GROUP BY ALL),
by_location AS (
    SELECT role, region, round(avg(salary_avg_year)) AS average
    FROM fact WHERE role IS NOT NULL AND location_id IS NOT NULL GROUP BY ALL
)"""


STAR = build_star_ctes("raw_postings")

STAGE_POSTINGS = f"WITH {STAR} SELECT * FROM staged"

STAGE_POSTING_FLAGS = """
SELECT id AS job_id, week(job_posted_date)::INT AS week_posted, month(job_posted_date)::INT AS month_posted,
       (salary_min + salary_max) / 2 AS salary_mid, salary_mid IS NULL AS is_salary_missing,
       coalesce(salary_min = salary_max, false) AS is_fixed_salary
FROM raw_postings
"""

DIM_ROLES = f"WITH {STAR} SELECT * FROM roles"

DIM_LOCATION = f"WITH {STAR} SELECT * FROM locations"

DIM_COMPANY = f"WITH {STAR} SELECT * FROM companies"

DIM_DATES = f"""
WITH {STAR}
SELECT *, strftime(date_day, '%a') AS day_name, strftime(date_day, '%B') AS month_name,
       strftime(date_day, '%m')::INT AS month_number, strftime(date_day, '%Y')::INT AS year,
       strftime(date_day, '%V')::INT AS week_number
FROM dates
ORDER BY date_day
"""

FACT_POSTINGS = f"""
WITH {STAR}
SELECT id AS job_id, role_id, location_id, date_id, title, company_name, minimum_salary, maximum_salary,
       salary_avg_year, description AS job_description, load_date
FROM fact
"""

FACT_ONE_ROW_PER_POSTING = f"""
WITH {STAR}
SELECT id AS job_id, role_id, company_id, location_id, date_id, minimum_salary, maximum_salary, salary_avg_year
FROM ranked
"""

AVERAGE_SALARY_BY_ROLE = f"""
WITH {STAR} SELECT role AS roles, average AS average_salary FROM by_role ORDER BY average DESC NULLS FIRST
"""

AVERAGE_SALARY_BY_LOCATION = f"""
WITH {STAR}
SELECT role, region, average AS average_salary_by_location FROM by_location ORDER BY role, average DESC NULLS FIRST
"""
