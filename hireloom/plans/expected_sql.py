"""What the builds and refreshes return, stated plainly in DuckDB's SQL. The tests compare the two."""

from hireloom.extraction.expected_sql import LANDED
from hireloom.loading.expected_sql import (
    CURRENT_FILES,
    FILES,
    LANDING,
    SELECT_MIRROR_ROWS,
    build_jobs_ctes,
)
from hireloom.models.expected_sql import STAR, build_star_ctes

_BOTH_MARTS = """
SELECT 'by_role' AS mart, role, NULL::VARCHAR AS region, average AS average_salary FROM by_role
UNION ALL
SELECT 'by_location', * FROM by_location
"""

BUILD_STAR_SCHEMA = f"""
WITH {STAR}
SELECT id AS job_id, role_id, role, location_id, city, region, date_id, date_day, salary_avg_year FROM fact
"""

REBUILD_DOWNSTREAM_MODELS = f"""
WITH {STAR}
SELECT 'stage_postings' AS model, 'table' AS materialization, false AS rebuilt, count(*) AS row_count FROM staged
UNION ALL SELECT 'dim_roles', 'table', false, count(*) FROM roles
UNION ALL SELECT 'dim_location', 'table', true, count(*) FROM locations
UNION ALL SELECT 'dim_dates', 'table', false, count(*) FROM dates
UNION ALL SELECT 'fact_postings', 'table', true, count(*) FROM fact
UNION ALL SELECT 'average_salary_by_role', 'view', true, count(*) FROM by_role
UNION ALL SELECT 'average_salary_by_location', 'view', true, count(*) FROM by_location
"""

FULL_REFRESH_WAREHOUSE = f"""
WITH {FILES}, {LANDED},
folder AS (
    SELECT * FROM landed
    UNION ALL
    SELECT file_path, job_title_short, country, jobs FROM files ANTI JOIN landed USING (file_path)
),
{build_jobs_ctes("folder")}, {build_star_ctes("loaded")}
{_BOTH_MARTS}
"""

FULL_REFRESH_MIRROR = f"WITH {LANDED}, {build_jobs_ctes('landed')} {SELECT_MIRROR_ROWS}"

RESUME_STOPPED_REFRESH = f"""
WITH {LANDING}, {build_star_ctes("loaded")}
SELECT 'load_raw_snapshot' AS step, 1 AS position, 1 AS attempt, count(*) AS row_count FROM loaded
UNION ALL SELECT 'stage_postings', 2, 1, count(*) FROM staged
UNION ALL SELECT 'dim_roles', 3, 1, count(*) FROM roles
UNION ALL SELECT 'dim_location', 4, 1, count(*) FROM locations
UNION ALL SELECT 'dim_dates', 5, 1, count(*) FROM dates
UNION ALL SELECT 'fact_postings', 6, 2, count(*) FROM fact
UNION ALL SELECT 'average_salary_by_role', 7, 2, count(*) FROM by_role
UNION ALL SELECT 'average_salary_by_location', 8, 2, count(*) FROM by_location
"""

SERVE_MARTS_DURING_REBUILD = f"""
SELECT 'stopped' AS moment, * FROM (WITH {STAR} {_BOTH_MARTS})
UNION ALL
SELECT 'finished', * FROM (WITH {FILES}, {CURRENT_FILES}, {build_jobs_ctes("current_files")}, {build_star_ctes("loaded")} {_BOTH_MARTS})
"""

REFRESH_CHOSEN_SEARCHES = f"""
WITH {FILES}, {CURRENT_FILES}, {LANDED},
written AS (
    SELECT name AS file_path, run AS run_id, job_title_short, country, jobs
    FROM (
        SELECT *, regexp_replace(file_path, '^[^/]*/', '') AS name, split_part(file_path, '/', 1)::BIGINT AS run
        FROM landed
    )
    WHERE name IN ('dataengineer_gb.json', 'datascientist_gb.json', 'dataanalyst_gb.json', 'softwareengineer_gb.json')
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY run DESC) = 1
),
folder AS (
    SELECT *, if(file_path IN (SELECT file_path FROM current_files), 'replaced', 'added') AS action FROM written
    UNION ALL
    SELECT *, 'kept' FROM current_files ANTI JOIN written USING (file_path)
),
{build_jobs_ctes("folder")}, {build_star_ctes("loaded")},
origins AS (
    SELECT id, min(file_path) AS file_path FROM jobs WHERE created IS NULL OR job_posted_date IS NOT NULL GROUP BY id
)
SELECT file_path AS file_name, action, run_id, coalesce(len(folder.jobs), 0) AS job_count,
       count(DISTINCT id) AS postings_loaded, count(id) AS fact_rows
FROM folder LEFT JOIN (SELECT id, file_path FROM origins JOIN fact USING (id)) USING (file_path)
GROUP BY ALL
"""
