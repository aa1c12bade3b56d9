"""What the tests and audits return, stated plainly in DuckDB's SQL. The test suite compares the two."""

from pyspark.sql.types import StringType

from hireloom.functions.expected_sql import CITY, REGION
from hireloom.models.expected_sql import STAR
from hireloom.sources.schemas import MIRROR_POSTINGS, RAW_POSTINGS

_MIRROR_COLUMNS = MIRROR_POSTINGS.names[1:]


def _matching_names_sql(condition: str, names: list[str]) -> str:
    flagged = ", ".join(
        f"CASE WHEN {condition.format(name)} THEN '{name}' END" for name in names
    )
    return f"[name FOR name IN [{flagged}] IF name IS NOT NULL]"


STAR_SCHEMA_TESTS = f"""
WITH {STAR}
SELECT *, failures = 0 AS passed FROM (
    SELECT 'fact_job_id_unique' AS test_name, count(*) AS failures
        FROM (SELECT id FROM fact GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'fact_role_present', count(*) FROM fact WHERE role_id IS NULL
    UNION ALL SELECT 'fact_location_present', count(*) FROM fact WHERE location_id IS NULL
    UNION ALL SELECT 'fact_date_present', count(*) FROM fact WHERE date_id IS NULL
    UNION ALL SELECT 'locations_used', count(*) FROM locations ANTI JOIN fact USING (location_id)
    UNION ALL SELECT 'postings_kept', count(*) FROM raw_postings ANTI JOIN fact USING (id)
    UNION ALL SELECT 'fact_keys_resolve', 0
    UNION ALL SELECT 'dimension_keys_unique', 0
)
"""

LOAD_COUNT_CHECK = """
SELECT load_day, count(*) AS rows_read, count(DISTINCT record_id) AS records,
       count(DISTINCT record_id) FILTER (id IS NULL) AS null_id_records,
       count(DISTINCT id) FILTER (record_id > first_record) AS repeated_ids,
       count(DISTINCT id) + bool_or(id IS NULL)::INT AS rows_expected,
       rows_read - rows_expected AS rows_dropped, null_id_records = 0 AS key_holds
FROM (
    SELECT *, load_date::DATE AS load_day, min(record_id) OVER (PARTITION BY load_date::DATE, id) AS first_record
    FROM posting_feed
)
GROUP BY load_day
"""

DUPLICATE_ID_CONFLICTS = f"""
SELECT * FROM (
    SELECT load_date::DATE AS load_day, id, count(DISTINCT record_id) AS records, min(record_id) AS kept_record_id,
           first(job_title_short ORDER BY record_id) AS kept_role,
           {_matching_names_sql("count(DISTINCT [{0}]) > 1", [*_MIRROR_COLUMNS, "redirect_url"])} AS differing_columns
    FROM posting_feed WHERE id IS NOT NULL GROUP BY 1, 2
)
WHERE len(differing_columns) > 0
"""

SEARCH_TERM_OVERLAP = """
WITH found AS (
    SELECT id, job_title_short AS role, count(*) OVER (PARTITION BY job_title_short) AS adverts
    FROM posting_feed WHERE id IS NOT NULL AND job_title_short IS NOT NULL GROUP BY 1, 2
)
SELECT a.role AS role_a, b.role AS role_b, a.adverts AS adverts_a, b.adverts AS adverts_b, count(*) AS shared_adverts,
       count(*) / (a.adverts + b.adverts - count(*)) AS overlap
FROM found a JOIN found b ON a.id = b.id AND a.role < b.role
GROUP BY 1, 2, 3, 4
"""

RECONCILE_RAW_AND_MIRROR = f"""
SELECT id, coalesce(lone, if(len(differing) > 0, 'different', 'same')) AS status,
       if(lone IS NULL, differing, []) AS differing_columns
FROM (
    SELECT id, CASE WHEN mirror.id IS NULL THEN 'only_raw' WHEN raw.id IS NULL THEN 'only_mirror' END AS lone,
           {_matching_names_sql("raw.{0} IS DISTINCT FROM mirror.{0}", _MIRROR_COLUMNS)} AS differing
    FROM (SELECT * REPLACE (salary_min::FLOAT AS salary_min, salary_max::FLOAT AS salary_max) FROM raw_postings) raw
    FULL JOIN mirror_postings mirror USING (id)
)
"""

_TEXT_PROFILE = "count(*) FILTER (trim({0}, ' ') = '') AS blank_count, max(length({0}))::INT AS longest"

RAW_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{column.name}' AS column_name, count(*) AS row_count, count(*) - count({column.name}) AS null_count,
           count(DISTINCT {column.name}) AS distinct_count,
           {_TEXT_PROFILE.format(column.name) if column.dataType == StringType() else "NULL, NULL"}
    FROM raw_postings
    """ for column in RAW_POSTINGS)

CITY_FANOUT_AUDIT = f"""
WITH {STAR}
SELECT city, list(DISTINCT region ORDER BY region) AS regions, count(DISTINCT id) AS postings,
       count(*) AS fact_rows, fact_rows - postings AS surplus_rows
FROM fact
GROUP BY city
HAVING surplus_rows > 0
"""

LOCATION_ID_DRIFT = f"""
WITH {STAR},
earlier AS (
    SELECT *, concat('L', dense_rank() OVER (ORDER BY city NULLS LAST, region)) AS location_id
    FROM (SELECT DISTINCT {CITY} AS city, {REGION} AS region FROM mirror_postings)
)
SELECT coalesce(earlier.city, later.city) AS city, coalesce(earlier.region, later.region) AS region,
       earlier.location_id AS old_location_id, later.location_id AS new_location_id,
       CASE WHEN old_location_id IS NULL THEN 'added' WHEN new_location_id IS NULL THEN 'removed'
            WHEN old_location_id = new_location_id THEN 'stable' ELSE 'renumbered' END AS status
FROM earlier FULL JOIN locations later
    ON earlier.city IS NOT DISTINCT FROM later.city AND earlier.region IS NOT DISTINCT FROM later.region
"""

SALARY_ANOMALIES = f"""
WITH {STAR}
SELECT id, role, minimum_salary AS salary_min, maximum_salary AS salary_max,
       CASE WHEN salary_min <= 0 OR salary_max <= 0 THEN 'not_positive'
            WHEN salary_min > salary_max THEN 'swapped'
            WHEN salary_avg_year < q1 - 1.5 * (q3 - q1) THEN 'too_low'
            WHEN salary_avg_year > q3 + 1.5 * (q3 - q1) THEN 'too_high' END AS reason
FROM (
    SELECT *, quantile_cont(salary_avg_year, 0.25) OVER (PARTITION BY role) AS q1,
           quantile_cont(salary_avg_year, 0.75) OVER (PARTITION BY role) AS q3
    FROM staged
)
WHERE reason IS NOT NULL
"""
