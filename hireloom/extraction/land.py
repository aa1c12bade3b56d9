"""Extraction job that combines each search's pages and writes them as one landing file."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.extraction.replies import HTTP_OK, PAGE_CAP, needed_pages, parse_replies
from hireloom.sources.landing_folder import LandingFolder
from hireloom.sources.schemas import TEXT
from hireloom.storage.table import Table

log = logging.getLogger(__name__)

_JOB_SEPARATOR = ",\n"


@dataclass(frozen=True)
class LandingSummary:
    landed_searches: int
    unlanded_searches: int
    failed_replies: int


def assemble_searches(replies: DataFrame, page_cap: int = PAGE_CAP) -> DataFrame:
    """Return one row per search: ``file_path``, ``landed``, ``failed_pages``, ``missing_pages`` and ``content``.

    A failed response counts as an empty page. A page that is absent or unparseable counts as missing, and
    its search gets null content, since the loader would treat a partial file as complete. Postings are
    passed through as JSON strings to preserve fields that no schema declares.
    """
    jobs = F.nullif(F.array_join("results", _JOB_SEPARATOR), F.lit("")).alias("jobs")
    searches = needed_pages(
        parse_replies(replies, TEXT), "job_title", "country", jobs, page_cap=page_cap
    ).select(
        F.concat_ws("/", "run_id", "file_name").alias("file_path"),
        _page_numbers(f"reply.status_code != {HTTP_OK}").alias("failed_pages"),
        _page_numbers(
            f"reply IS NULL OR reply.status_code = {HTTP_OK} AND NOT reply.usable"
        ).alias("missing_pages"),
        "pages",
    )
    is_complete = F.size("missing_pages") == 0
    content = F.when(is_complete, _envelope_text()).alias("content")
    return searches.select(
        "file_path",
        is_complete.alias("landed"),
        "failed_pages",
        "missing_pages",
        content,
    )


def land_replies(
    replies: DataFrame, folder: LandingFolder, report: Table, page_cap: int = PAGE_CAP
) -> LandingSummary:
    """Write every complete search to ``folder``, overwriting any file at the same path.

    The same pass writes one row per search to ``report``, listing its failed and missing pages.
    """
    report.replace(folder.write(assemble_searches(replies, page_cap)))
    totals = report.read().selectExpr(
        "count_if(landed)",
        "count_if(NOT landed)",
        "coalesce(sum(size(failed_pages)), 0)",
    )
    summary = LandingSummary(*totals.first())
    log.info("%s; details in %s", summary, report.path)
    return summary


def _page_numbers(condition: str) -> Column:
    return F.expr(
        f"array_compact(transform(pages, (reply, page) -> if({condition}, page, NULL)))"
    )


def _envelope_text() -> Column:
    header = F.expr(
        "to_json(named_struct('job_title_short', pages[0].job_title, 'country', pages[0].country))"
    )
    # Skip page 0: it is only used for the match count, and page 1 repeats its results.
    jobs = F.array_join(F.expr("slice(pages.jobs, 2, size(pages))"), _JOB_SEPARATOR)
    return F.concat(
        F.rtrim(header, F.lit("}")), F.lit(',"jobs":[\n'), jobs, F.lit("\n]}\n")
    )
