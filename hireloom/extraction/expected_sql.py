"""What the extraction queries return, stated plainly in DuckDB's SQL. The tests compare the two."""

from hireloom.functions.expected_sql import CLEAN_COUNTRY, CLEAN_TITLE, FILE_NAME

_PLANNED = f"""
planned AS (
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY country_index, title_index)::INT AS position,
           {CLEAN_COUNTRY} AS country, {CLEAN_TITLE} AS job_title, {FILE_NAME} AS file_name
    FROM (
        SELECT *, unnest(job_titles) AS job_title, generate_subscripts(job_titles, 1) AS title_index
        FROM (
            SELECT *, unnest(countries) AS country, generate_subscripts(countries, 1) AS country_index FROM search_runs
        )
    )
    WHERE country IS NOT NULL AND job_title IS NOT NULL
)"""

_REPLIES = f"""
replies AS (
    SELECT request_id, run_id, page, requested_at, status_code,
           {CLEAN_COUNTRY} AS country, {CLEAN_TITLE} AS job_title, {FILE_NAME} AS file_name,
           (reply ->> 'count')::BIGINT AS matches,
           json_extract(reply, '$.results[*]') AS results,
           coalesce(matches IS NOT NULL AND json_type(reply, '$.results') = 'ARRAY', false) AS usable
    FROM (SELECT *, CASE WHEN status_code = 200 AND json_valid(body) THEN body END::JSON AS reply FROM api_replies)
)"""

_NEEDED_PAGES = f"""
{_REPLIES},
newest AS (
    SELECT * FROM replies QUALIFY row_number() OVER (PARTITION BY run_id, file_name, page ORDER BY request_id DESC) = 1
),
needed_pages AS (
    SELECT *, run_id || '/' || file_name AS file_path, coalesce(status_code = 200 AND NOT usable, true) AS missing
    FROM (
        SELECT run_id, file_name, unnest(generate_series(0, least(ceil(matches / 50), 10)::INT))::INT AS page
        FROM (SELECT run_id, file_name, max(if(page = 0 AND usable, matches, 0)) AS matches FROM newest GROUP BY ALL)
    )
    LEFT JOIN newest USING (run_id, file_name, page)
)"""

# Defines ``landed``: the files that the replies give, with their jobs as a list of JSON values.
LANDED = f"""
{_NEEDED_PAGES},
landed AS (
    SELECT file_path,
           max(job_title) FILTER (page = 0) AS job_title_short,
           max(country) FILTER (page = 0) AS country,
           coalesce(flatten(list(results ORDER BY page) FILTER (page > 0 AND usable)), []) AS jobs
    FROM needed_pages
    GROUP BY file_path
    HAVING NOT bool_or(missing)
)"""

LAND_SEARCH_RESULTS = f"""
WITH {LANDED}
SELECT file_path, job_title_short, country, len(jobs) AS job_count,
       [json_extract_string(job, '$.id') FOR job IN jobs] AS job_ids
FROM landed
"""

SEARCH_OUTCOMES = f"""
WITH {_NEEDED_PAGES}
SELECT file_path, NOT bool_or(missing) AS landed,
       coalesce(list(page ORDER BY page) FILTER (status_code != 200), []) AS failed_pages,
       coalesce(list(page ORDER BY page) FILTER (missing), []) AS missing_pages
FROM needed_pages
GROUP BY file_path
"""

PAGES_TO_REFETCH = f"""
WITH {_NEEDED_PAGES}
SELECT run_id, file_name, page, status_code,
       CASE WHEN status_code IS NULL THEN 'absent' WHEN status_code != 200 THEN 'failed' ELSE 'unreadable' END AS reason
FROM needed_pages
WHERE usable IS NOT TRUE
"""

SEARCH_WORK_LIST = f"""
WITH {_PLANNED}
SELECT *, EXISTS (
    FROM planned later
    WHERE later.run_id = search.run_id AND later.file_name = search.file_name AND later.position > search.position
) AS overwritten
FROM planned search
"""

PENDING_SEARCHES = f"""
WITH {_PLANNED}, {_REPLIES}
SELECT run_id, file_name, if(count(request_id) = 0, 'not_started', 'not_landed') AS state,
       count(request_id) AS replies, max(requested_at) AS last_requested_at
FROM (SELECT run_id, file_name FROM planned EXCEPT SELECT run_id, file_name FROM landing_files)
LEFT JOIN replies USING (run_id, file_name)
GROUP BY run_id, file_name
"""

SEARCH_COVERAGE = f"""
WITH {_REPLIES}
SELECT country, job_title, count(*) AS searches, count(*) FILTER (NOT usable) AS failed_searches,
       first(matches ORDER BY requested_at DESC, request_id DESC) FILTER (usable) AS reported_count,
       ((reported_count::HUGEINT + 49) // 50)::BIGINT AS pages_needed,
       if(pages_needed > 10, 10, pages_needed)::INT AS pages_planned,
       if(reported_count < 500, 0, reported_count - 500) AS results_beyond_cap
FROM replies
WHERE page = 0
GROUP BY country, job_title
"""

SEARCH_RESULT_CAP = f"""
WITH {_REPLIES}
SELECT country, job_title,
       row_number() OVER (PARTITION BY country, job_title ORDER BY run_id DESC, page, request_id, place)::INT
           AS result_rank,
       request_id, job ->> 'id' AS id, job ->> 'title' AS title
FROM (SELECT *, unnest(results) AS job, generate_subscripts(results, 1) AS place FROM replies)
WHERE usable AND page >= 1
QUALIFY result_rank <= 500
"""

REQUEST_HEALTH_DAILY = f"""
WITH {_REPLIES}
SELECT requested_at::DATE AS request_day, country, count(*) AS requests,
       count(*) FILTER (status_code = 429) AS throttled,
       count(*) FILTER (status_code != 200) - throttled AS failed,
       count(*) FILTER (NOT usable) - throttled - failed AS unreadable,
       count(*) FILTER (usable) / count(*) AS usable_share,
       coalesce(sum(len(results)) FILTER (usable AND page > 0), 0)::BIGINT AS results_received
FROM replies
GROUP BY request_day, country
"""
