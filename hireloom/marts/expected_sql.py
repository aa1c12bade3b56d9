"""What the exact reports return, stated plainly in DuckDB's SQL. The tests compare the two."""

from hireloom.functions.expected_sql import IS_REMOTE, TOLERANT_MIDPOINT
from hireloom.models.expected_sql import STAR

SALARY_RANGE_BY_ROLE = f"""
WITH {STAR}
SELECT role, count(*) AS postings, count(salary_avg_year) AS salaried_postings,
       round(avg(salary_avg_year)) AS average_salary,
       min(minimum_salary) AS lowest_salary, max(maximum_salary) AS highest_salary
FROM staged
GROUP BY role
"""

SALARY_PERCENTILES_BY_ROLE = f"""
WITH {STAR}
SELECT role, count(*) AS salaried_postings,
       quantile_cont(salary_avg_year, 0.1) AS p10, quantile_cont(salary_avg_year, 0.25) AS p25,
       quantile_cont(salary_avg_year, 0.5) AS p50, quantile_cont(salary_avg_year, 0.75) AS p75,
       quantile_cont(salary_avg_year, 0.9) AS p90
FROM staged
WHERE salary_avg_year IS NOT NULL
GROUP BY role
"""

SALARY_CUBE = f"""
WITH {STAR}
SELECT grouping(role, region, contract_type)::INT AS grouping_level, role, region, contract_type,
       count(*) AS postings, round(avg(salary_avg_year)) AS average_salary
FROM staged
GROUP BY CUBE (role, region, contract_type)
HAVING postings > 0
"""

REMOTE_SALARY_PREMIUM = f"""
SELECT role, count(*) FILTER (remote) AS remote_postings, count(*) FILTER (NOT remote) AS onsite_postings,
       avg(salary) FILTER (remote) AS remote_salary, avg(salary) FILTER (NOT remote) AS onsite_salary,
       remote_salary / nullif(onsite_salary, 0) AS pay_ratio
FROM (SELECT job_title_short AS role, {IS_REMOTE} AS remote, {TOLERANT_MIDPOINT} AS salary FROM raw_postings)
WHERE remote IS NOT NULL AND salary IS NOT NULL
GROUP BY role
"""

TOP_PAID_POSTINGS = f"""
WITH {STAR}
SELECT role, region, row_number() OVER (PARTITION BY role, region ORDER BY salary_avg_year DESC, id)::INT AS pay_rank,
       id, title, company_name, salary_avg_year
FROM staged
WHERE role IS NOT NULL AND region IS NOT NULL AND salary_avg_year IS NOT NULL
QUALIFY pay_rank <= 3
"""

SALARY_BY_LOCATION_CORRECTED = f"""
WITH {STAR}
SELECT role, region, postings, average_salary, average AS published_average
FROM (
    SELECT role, coalesce(region, 'n/a') AS region, count(*) AS postings, round(avg(salary_avg_year)) AS average_salary
    FROM staged WHERE role IS NOT NULL GROUP BY 1, 2
)
LEFT JOIN by_location USING (role, region)
"""

REMOTE_JOBS_BY_ROLE_REGION = f"""
WITH {STAR}
SELECT *, postings / sum(postings) OVER (PARTITION BY role, region) AS share
FROM (SELECT role, region, {IS_REMOTE} AS is_remote, count(*) AS postings FROM staged GROUP BY ALL)
"""

HIRING_TRENDS_MONTHLY = """
SELECT job_title_short AS role, date_trunc('month', job_posted_date)::DATE AS month_start, count(*) AS postings
FROM raw_postings
GROUP BY ALL
"""

HIRING_GROWTH_WEEKLY = """
WITH counts AS (
    SELECT job_title_short AS role, date_trunc('week', job_posted_date)::DATE AS week_start, count(*) AS postings
    FROM raw_postings WHERE job_posted_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT role, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS))::DATE AS week_start
    FROM counts GROUP BY role
),
weeks AS (
    SELECT calendar.*, coalesce(postings, 0) AS postings
    FROM calendar
    LEFT JOIN counts ON counts.role IS NOT DISTINCT FROM calendar.role AND counts.week_start = calendar.week_start
)
SELECT *, postings / nullif(lag(postings) OVER (PARTITION BY role ORDER BY week_start), 0) AS growth_factor,
       avg(postings) OVER (PARTITION BY role ORDER BY week_start ROWS 3 PRECEDING) AS average_4_weeks
FROM weeks
"""

TOP_HIRING_COMPANIES = """
SELECT role, row_number() OVER (PARTITION BY role ORDER BY postings DESC, company_name)::INT AS company_rank,
       company_name, postings, postings / sum(postings) OVER (PARTITION BY role) AS share
FROM (SELECT job_title_short AS role, company_name, count(*) AS postings FROM raw_postings GROUP BY ALL)
WHERE role IS NOT NULL AND company_name IS NOT NULL
QUALIFY company_rank <= 10
"""

COMPANY_HIRING_PROFILE = f"""
WITH {STAR}
SELECT company_name, count(*) AS postings, count(DISTINCT role) AS roles,
       first(role ORDER BY role_postings DESC, role) FILTER (role IS NOT NULL) AS main_role,
       count(DISTINCT nullif(city, '')) AS cities, count(salary_avg_year) / count(*) AS salary_stated_share,
       round(avg(salary_avg_year)) AS average_salary,
       min(job_posted_date) AS first_posted, max(job_posted_date) AS last_posted
FROM (SELECT *, count(*) OVER (PARTITION BY company_name, role) AS role_postings FROM staged)
WHERE company_name IS NOT NULL
GROUP BY company_name
"""

ROLE_KEYWORDS = r"""
WITH used AS (
    SELECT id, job_title_short AS role, count(*) OVER (PARTITION BY role) AS of_role, count(*) OVER () AS of_market,
           regexp_extract_all(lower(replace(description, 'İ', 'i' || chr(775))), '[\p{L}\p{Nd}]+') AS words
    FROM raw_postings WHERE job_title_short IS NOT NULL AND description IS NOT NULL
),
terms AS (
    SELECT * EXCLUDE (words),
           unnest(words || list_transform(words, lambda word, i: word || ' ' || words[i + 1])) AS term
    FROM used
),
counts AS (
    SELECT role, term, of_role, of_market, count(DISTINCT id) AS postings,
           sum(count(DISTINCT id)) OVER (PARTITION BY term) AS everywhere
    FROM terms WHERE term IS NOT NULL GROUP BY role, term, of_role, of_market
)
SELECT role, (row_number() OVER (PARTITION BY role ORDER BY ahead DESC, term))::INT AS term_rank, term, postings,
       postings / of_role AS role_share, everywhere / of_market AS market_share
FROM (SELECT *, postings * of_market - everywhere * of_role AS ahead FROM counts)
WHERE ahead > 0
QUALIFY term_rank <= 20
"""
