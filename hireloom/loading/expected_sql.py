"""What the loading queries return, stated plainly in DuckDB's SQL. The tests compare the two."""

from hireloom.functions.expected_sql import CREATED_AT, IS_REMOTE, TOLERANT_MIDPOINT

# Defines ``files``: the landing files with their envelopes. ``jobs`` is null in an unreadable one.
FILES = """
files AS (
    SELECT * EXCLUDE (envelope),
           CASE WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(envelope, '$.jobs') IS DISTINCT FROM 'ARRAY' THEN 'no_jobs' END AS fault,
           envelope ->> 'job_title_short' AS job_title_short,
           envelope ->> 'country' AS country,
           CASE WHEN fault IS NULL THEN json_extract(envelope, '$.jobs[*]') END AS jobs
    FROM (SELECT *, CASE WHEN json_valid(content) THEN content END::JSON AS envelope FROM landing_files)
)"""


def build_jobs_ctes(files: str) -> str:
    """Define ``jobs``, the flattened jobs of a relation of files, and ``loaded``, the raw table they give."""
    return f"""
jobs AS (
    SELECT file_path, position, country, job ->> 'created' AS created, job ->> 'id' AS id, job_title_short,
           job ->> 'title' AS title, {CREATED_AT} AS job_posted_date,
           job ->> '$.company.display_name' AS company_name, job ->> '$.location.display_name' AS location,
           (job ->> 'salary_min')::DOUBLE AS salary_min, (job ->> 'salary_max')::DOUBLE AS salary_max,
           job ->> 'contract_time' AS contract_type, job ->> 'description' AS description,
           job ->> 'redirect_url' AS redirect_url
    FROM (
        SELECT file_path, country, job_title_short, unnest(jobs) AS job,
               (generate_subscripts(jobs, 1) - 1)::INT AS position
        FROM {files}
    )
),
loaded AS (
    SELECT * EXCLUDE (file_path, position, country, created), TIMESTAMP '2027-01-04' AS load_date
    FROM jobs
    WHERE id IS NOT NULL AND (created IS NULL OR job_posted_date IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_path, position) = 1
)"""


LANDING = f"{FILES}, {build_jobs_ctes('files')}"

SELECT_MIRROR_ROWS = """
SELECT * EXCLUDE (redirect_url, load_date) REPLACE (salary_min::FLOAT AS salary_min, salary_max::FLOAT AS salary_max)
FROM loaded
"""

_JOB_COUNTS = """
    count(position) AS job_count,
    count(position) - count(id) AS null_ids,
    count(DISTINCT id) AS ids,
    count(created) - count(job_posted_date) AS bad_dates
"""

_LEGACY_COLUMNS = f"""
    id AS job_id, title AS job_title, created AS job_posted_date, company_name, location AS job_location,
    {TOLERANT_MIDPOINT} AS salary_year_avg, contract_type AS job_schedule_type, {IS_REMOTE} AS job_work_from_home
"""

LOAD_RAW_SNAPSHOT = f"WITH {LANDING} SELECT * FROM loaded"

# Defines ``current_files`` from ``files``. Each is named as in a folder that holds no others.
CURRENT_FILES = """
current_files AS (
    SELECT file_name AS file_path, run_id, job_title_short, country, jobs FROM files WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, files.file_path DESC) = 1
)"""

LOAD_CURRENT_SNAPSHOT = f"WITH {FILES}, {CURRENT_FILES}, {build_jobs_ctes('current_files')} SELECT * FROM loaded"

LOAD_MIRROR_SNAPSHOT = f"WITH {LANDING} {SELECT_MIRROR_ROWS}"

LOAD_ALL_OR_NOTHING = f"""
WITH {LANDING}
SELECT run_id, file_count AS files, bad_files, job_count AS jobs, null_ids, bad_dates,
       if(bad_files + null_ids + bad_dates = 0, 'loaded', 'refused') AS status,
       if(status = 'loaded', ids, 0) AS rows_loaded
FROM (
    SELECT run_id, count(DISTINCT file_path) AS file_count, count(fault) AS bad_files, {_JOB_COUNTS}
    FROM files LEFT JOIN jobs USING (file_path)
    GROUP BY run_id
)
"""

LOAD_REJECTIONS = f"""
WITH {LANDING}
SELECT file_path, position, if(id IS NULL, 'null_id', 'bad_date') AS reason, id, created
FROM jobs
WHERE id IS NULL OR (created IS NOT NULL AND job_posted_date IS NULL)
UNION ALL
SELECT file_path, NULL, fault, NULL, NULL FROM files WHERE fault IS NOT NULL
"""

FLATTEN_LEGACY_RECORDS = f"WITH {LANDING} SELECT {_LEGACY_COLUMNS} FROM jobs"

PREVIEW_LEGACY_RECORDS = (
    f"{FLATTEN_LEGACY_RECORDS} ORDER BY file_path, position LIMIT 3"
)

LANDING_FILE_AUDIT = f"""
WITH {LANDING},
counts AS (
    SELECT file_path, {_JOB_COUNTS} FROM files LEFT JOIN jobs USING (file_path) WHERE fault IS NULL GROUP BY file_path
)
SELECT file_path, strlen(content) AS size_bytes, coalesce(fault, if(job_count = 0, 'empty', 'readable')) AS status,
       job_count, null_ids, job_count - null_ids - ids AS repeated_ids, bad_dates
FROM files LEFT JOIN counts USING (file_path)
"""

LANDING_SCHEMA_DRIFT = f"""
WITH {FILES}
SELECT entry.key AS field,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(entry.type)
            ELSE 'number' END AS json_type,
       count(*) AS jobs, count(DISTINCT file_path) AS files, min(landed_at) AS first_landed_at,
       entry.key IN ('id', 'title', 'created', 'company', 'location', 'salary_min', 'salary_max', 'contract_time',
                     'description', 'redirect_url') AS declared
FROM (SELECT file_path, landed_at, unnest(jobs) AS job FROM files), json_each(job) entry
GROUP BY ALL
"""

COMPACT_CURRENT_LANDING = f"""
WITH {LANDING}
SELECT file_name, position, file_path, country, job_title_short, id, title, created
FROM jobs JOIN (
    SELECT file_name, file_path FROM files WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_path DESC) = 1
) USING (file_path)
"""

EXPORT_LANDING_ENVELOPES = """
SELECT country, job_title_short, page, count(*) AS job_count, list(id ORDER BY record_id) AS job_ids,
       max(job_posted_date) AS newest_posted
FROM (
    SELECT *, (row_number() OVER (PARTITION BY country, job_title_short ORDER BY record_id) + 49) // 50 AS page
    FROM (SELECT DISTINCT * FROM posting_feed)
)
GROUP BY ALL
"""

LANDING_FRESHNESS = f"""
WITH {FILES}
SELECT file_name, count(*) AS landings, max(landed_at) AS last_landed_at,
       max(if(len(jobs) > 0, landed_at, NULL)) AS last_filled_at,
       date_diff('day', last_filled_at, max(max(landed_at)) OVER ())::INT AS days_behind
FROM files
GROUP BY file_name
"""
