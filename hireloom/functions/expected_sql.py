"""DuckDB SQL equivalents of the column expressions, used by the tests' ``expected_sql`` reference queries."""

_WHITE_SPACE = r"[\x09-\x0d\x85\pZ]"

MIDPOINT = "round((salary_min + salary_max) / 2)"

TOLERANT_MIDPOINT = (
    "(coalesce(salary_min, salary_max) + coalesce(salary_max, salary_min)) / 2"
)

IS_REMOTE = "regexp_matches(description, '(?i)remote|hybr[iıİ]d|work from home')"

CITY = "trim(string_split(location, ',')[1], ' ')"

REGION = "trim(string_split(location || ',', ',')[2], ' ')"

CLEAN_TITLE = f"regexp_replace(job_title, '{_WHITE_SPACE}+$', '')"

CLEAN_COUNTRY = f"regexp_replace(country, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"

FILE_NAME = f"replace({CLEAN_TITLE}, ' ', '') || '_' || {CLEAN_COUNTRY} || '.json'"

CREATED_AT = r"""
    CASE WHEN regexp_full_match(
        created, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
    ) THEN try_cast(regexp_replace(created, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END
"""
