"""Optional warehouse tables, built on demand after the star schema."""

from hireloom.learning.salary_jobs import fill_missing_salaries
from hireloom.marts import hiring, salaries
from hireloom.matching.company_names import name_clusters
from hireloom.matching.job_families import title_families
from hireloom.matching.reposts import vacancies
from hireloom.models.dimensions import company_dimension
from hireloom.models.facts import single_row_fact
from hireloom.models.staging import posting_flags
from hireloom.plans.star import (
    DATES,
    LOCATIONS,
    ROLES,
    STAGING,
    BuildReport,
    TableModel,
    build_models,
    get_downstream_models,
)
from hireloom.storage.warehouse import RAW_TABLE, Warehouse

COMPANIES = "dimensions.dim_company"

EXTRA_MODELS = (
    TableModel("staging.stage_posting_flags", (RAW_TABLE,), posting_flags),
    TableModel(COMPANIES, (STAGING,), company_dimension),
    TableModel("dimensions.company_name_clusters", (STAGING,), name_clusters),
    TableModel("dimensions.job_families", (STAGING,), title_families),
    TableModel(
        "facts.fact_one_row_per_posting",
        (STAGING, ROLES, LOCATIONS, DATES, COMPANIES),
        single_row_fact,
    ),
    TableModel("facts.repost_clusters", (RAW_TABLE,), vacancies),
    TableModel("facts.filled_salaries", (RAW_TABLE,), fill_missing_salaries),
    TableModel("marts.salary_range_by_role", (STAGING,), salaries.range_by_role),
    TableModel("marts.remote_jobs_by_role_region", (STAGING,), hiring.remote_split),
    TableModel("marts.hiring_trends_monthly", (STAGING,), hiring.monthly_volume),
)


def build_extras(warehouse: Warehouse, select: str = "") -> BuildReport:
    """Rebuild all optional tables, or the selected one and its downstream models, from the stored star schema."""
    return build_models(warehouse, get_downstream_models(select, EXTRA_MODELS))
