"""DuckDB batch queries that define each stream's expected final table. Tests compare stream output against them."""

from hireloom.functions.expected_sql import CITY, MIDPOINT, REGION
from hireloom.history.expected_sql import LATEST_RECORDS
from hireloom.loading.expected_sql import LANDING
from hireloom.models.expected_sql import STAR

_RECORDS = "records AS (SELECT DISTINCT * FROM posting_feed)"

STREAM_LANDING_INGEST = f"""
WITH {LANDING}
SELECT * EXCLUDE (created) FROM jobs JOIN (SELECT file_path, landed_at AS load_date FROM files) USING (file_path)
"""

STREAM_DROP_REDELIVERIES = f"WITH {_RECORDS} SELECT * FROM records"

STREAM_UPSERT_LATEST = LATEST_RECORDS

STREAM_FACT_LOOKUP = f"""
WITH {STAR}, {_RECORDS}
SELECT record_id, id AS job_id, role_id, location_id, date_id,
       [role IS NULL, city IS NULL, date_day IS NULL] != [role_id IS NULL, location_id IS NULL, date_id IS NULL]
           AS has_new_member
FROM (
    SELECT *, job_title_short AS role, {CITY} AS city, {REGION} AS region, job_posted_date::DATE AS date_day
    FROM records
)
LEFT JOIN roles USING (role) LEFT JOIN locations USING (city, region) LEFT JOIN dates USING (date_day)
"""

STREAM_HIRING_TRENDS = """
SELECT job_title_short AS role, date_trunc('week', job_posted_date)::DATE AS week_start, count(DISTINCT id) AS adverts
FROM posting_feed
WHERE id IS NOT NULL AND job_posted_date IS NOT NULL
GROUP BY ALL
"""

STREAM_ROLLING_SALARY = f"""
WITH {_RECORDS}
SELECT load_date::DATE - days_back::INT AS window_start, job_title_short AS role, count(*) AS records,
       round(avg({MIDPOINT})) AS average_salary
FROM (SELECT *, unnest(range(7)) AS days_back FROM records)
GROUP BY ALL
"""

STREAM_SALARY_CHANGES = f"""
SELECT id, load_date AS changed_at, lag(salary) OVER (PARTITION BY id ORDER BY load_date) AS old_salary,
       salary AS new_salary
FROM (
    SELECT id, load_date, {MIDPOINT} AS salary FROM posting_feed WHERE id IS NOT NULL AND salary IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, load_date ORDER BY record_id) = 1
)
QUALIFY old_salary != new_salary
"""

STREAM_LISTING_SPELLS = f"""
WITH {_RECORDS},
pauses AS (
    SELECT *, epoch_us(load_date) - epoch_us(lag(load_date) OVER (PARTITION BY id ORDER BY load_date)) AS pause
    FROM records WHERE id IS NOT NULL
)
SELECT id, min(load_date) AS first_seen, max(load_date) AS last_seen, count(*) AS records
FROM (SELECT *, count(*) FILTER (pause > 168 * 3600e6) OVER (PARTITION BY id ORDER BY load_date) AS spell FROM pauses)
GROUP BY id, spell
"""
