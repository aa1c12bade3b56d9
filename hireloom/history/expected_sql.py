"""What the history queries return, stated plainly in DuckDB's SQL. The tests compare the two."""

from hireloom.functions.expected_sql import CITY, MIDPOINT, REGION
from hireloom.models.expected_sql import STAR

_SNAPSHOTS = """
snapshots AS (
    SELECT load_date::DATE AS load_day, * EXCLUDE (record_id, country) FROM posting_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_date::DATE, id ORDER BY record_id) = 1
)"""

LATEST_RECORDS = """
SELECT * EXCLUDE (country) FROM posting_feed WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date DESC, record_id) = 1
"""

DEDUPE_KEEP_FIRST = """
SELECT * EXCLUDE (country) FROM posting_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id) = 1
"""

UPSERT_RAW_POSTINGS = f"""
WITH applied AS (
    SELECT latest.* EXCLUDE (record_id), if(stored.id IS NULL, 'inserted', 'updated') AS action
    FROM ({LATEST_RECORDS}) latest LEFT JOIN raw_postings stored ON stored.id = latest.id
    WHERE stored.id IS NULL OR latest.load_date > stored.load_date
)
SELECT * FROM applied
UNION ALL
SELECT *, 'kept' FROM raw_postings ANTI JOIN applied USING (id)
"""


def _extend_dimension_sql(
    dimension: str, key: str, prefix: str, values: str, members: str
) -> str:
    """A dimension with the feed's unknown values numbered on from its last key."""
    return f"""(
    FROM {dimension}
    UNION ALL
    SELECT concat('{prefix}', (SELECT count(*) FROM {dimension}) + row_number() OVER (ORDER BY min(record_id))),
           {values}
    FROM (FROM arrivals UNION ALL BY NAME FROM {dimension})
    WHERE {members} GROUP BY {values} HAVING count({key}) = 0
)"""


UPDATE_STAR_INCREMENTALLY = f"""
WITH {STAR},
arrivals AS (
    SELECT record_id, job_title_short AS role, company_name, {CITY} AS city, {REGION} AS region FROM posting_feed
),
merged AS (
    SELECT *, job_title_short AS role, {CITY} AS own_city, {REGION} AS own_region FROM ({UPSERT_RAW_POSTINGS})
)
SELECT id AS job_id, role_id, role, company_id, company_name, location_id, city, region,
       strftime(job_posted_date, '%Y%m%d') AS date_id, job_posted_date::DATE AS date_day,
       {MIDPOINT} AS salary_avg_year, load_date
FROM merged
LEFT JOIN {_extend_dimension_sql("roles", "role_id", "R", "role", "role IS NOT NULL")} USING (role)
LEFT JOIN {_extend_dimension_sql("companies", "company_id", "C", "company_name", "company_name IS NOT NULL")} USING (company_name)
LEFT JOIN {_extend_dimension_sql("locations", "location_id", "L", "city, region", "true")}
    ON city IS NOT DISTINCT FROM own_city AND region IS NOT DISTINCT FROM own_region
"""

BACKFILL_DAILY_SNAPSHOTS = f"WITH {_SNAPSHOTS} SELECT * FROM snapshots"

SNAPSHOT_CHURN = f"""
WITH {_SNAPSHOTS},
days AS (SELECT load_day, lag(load_day) OVER (ORDER BY load_day) AS previous_day FROM snapshots GROUP BY load_day),
today AS (
    SELECT load_day, id, (title, company_name, location, salary_min, salary_max, contract_type, description) AS content
    FROM snapshots
),
earlier AS (SELECT days.load_day, id, content FROM today JOIN days ON today.load_day = days.previous_day)
SELECT load_day, previous_day,
       count(*) FILTER (earlier.id IS NULL) AS added,
       count(*) FILTER (today.id IS NULL) AS removed,
       count(*) FILTER (today.id = earlier.id AND today.content IS DISTINCT FROM earlier.content) AS changed,
       count(*) - added - removed - changed AS unchanged
FROM today FULL JOIN earlier USING (load_day, id) JOIN days USING (load_day)
GROUP BY load_day, previous_day
"""

POSTING_HISTORY = """
WITH sightings AS (
    SELECT *, (title, salary_min, salary_max, contract_type) AS state FROM posting_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, load_date ORDER BY record_id) = 1
),
starts AS (SELECT * FROM sightings QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY load_date))
SELECT id, row_number() OVER timeline::INT AS version, title, salary_min, salary_max, contract_type,
       load_date AS valid_from, lead(load_date) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY id ORDER BY load_date)
"""

EXTEND_COMPANY_KEYS = f"""
WITH {STAR}
SELECT *, false AS is_new, NULL::BIGINT AS first_record_id FROM companies
UNION ALL
SELECT concat('C', (SELECT count(*) FROM companies) + row_number() OVER (ORDER BY min(record_id))),
       company_name, true, min(record_id)
FROM posting_feed ANTI JOIN companies USING (company_name)
WHERE company_name IS NOT NULL
GROUP BY company_name
"""

SALARY_MART_HISTORY = f"""
WITH records AS (SELECT *, {MIDPOINT} AS salary FROM posting_feed WHERE id IS NOT NULL),
standing AS (
    SELECT load_day, job_title_short AS role, salary
    FROM (SELECT DISTINCT load_date::DATE AS load_day FROM records) JOIN records ON load_date::DATE <= load_day
    QUALIFY row_number() OVER (PARTITION BY load_day, id ORDER BY load_date DESC, record_id) = 1
)
SELECT load_day, role, count(*) AS postings, round(avg(salary)) AS average_salary FROM standing GROUP BY ALL
"""

ADVERT_LIFETIMES = """
SELECT id, min(day) AS first_seen, max(day) AS last_seen, count(DISTINCT day)::INT AS days_seen,
       (last_seen - first_seen + 1)::INT AS days_listed, greatest(max(day - day_before) - 1, 0)::INT AS longest_pause,
       (first_seen - min(job_posted_date)::DATE)::INT AS days_until_found
FROM (
    SELECT *, load_date::DATE AS day, lag(load_date::DATE) OVER (PARTITION BY id ORDER BY load_date) AS day_before
    FROM posting_feed WHERE id IS NOT NULL
)
GROUP BY id
"""

OPEN_ADVERTS_DAILY = """
WITH adverts AS (
    SELECT first(country ORDER BY record_id) AS country, first(job_title_short ORDER BY record_id) AS role,
           min(load_date)::DATE AS first_day, max(load_date)::DATE AS last_day
    FROM posting_feed WHERE id IS NOT NULL GROUP BY id
)
SELECT country, role, open_day, count(*) AS open_adverts,
       count(*) FILTER (open_day = first_day) AS opened, count(*) FILTER (open_day = last_day) AS closed
FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS open_day FROM adverts)
GROUP BY ALL
"""
