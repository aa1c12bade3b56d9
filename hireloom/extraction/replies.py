"""Parse search API responses and report on their results, missing pages and truncation by the page cap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

from hireloom.extraction.searches import SEARCH_KEY, with_search_names
from hireloom.operators.ranking import top_k
from hireloom.sources.documents import with_parsed_json
from hireloom.sources.schemas import TEXT, nullable_struct

# The search API returns 50 results per page and at most 10 pages per search.
PAGE_SIZE = 50
PAGE_CAP = 10

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

# Parsing results with this schema validates them without keeping any of their fields.
_EMPTY_SCHEMA = nullable_struct()


def parse_replies(
    replies: DataFrame, result_type: DataType = _EMPTY_SCHEMA
) -> DataFrame:
    """Parse each response body into ``matches`` and ``results``, and add the search names and a ``usable`` flag.

    A response is usable if it succeeded and its body is valid JSON with a count and results; otherwise
    ``matches`` and ``results`` are null. Each result is parsed as ``result_type``, and the body is dropped.
    """
    schema = nullable_struct(count=LongType(), results=ArrayType(result_type))
    parsed_df = with_parsed_json(
        replies, F.when(F.col("status_code") == HTTP_OK, F.col("body")), schema, "reply"
    )
    return (
        with_search_names(parsed_df)
        .withColumn(
            "usable", F.expr("reply.count IS NOT NULL AND reply.results IS NOT NULL")
        )
        .selectExpr(
            "*",
            "if(usable, reply.count, NULL) AS matches",
            "if(usable, reply.results, NULL) AS results",
        )
        .drop("body", "reply")
    )


def pages_needed(match_count: Column) -> Column:
    """Return the number of pages needed for ``match_count`` results."""
    full_pages = F.call_function("div", match_count, F.lit(PAGE_SIZE))
    return full_pages + (match_count % PAGE_SIZE > 0).cast("bigint")


def pages_planned(match_count: Column, page_cap: int) -> Column:
    """Return the number of pages to request, up to ``page_cap``; null if ``match_count`` is null."""
    return (
        F.when(match_count > page_cap * PAGE_SIZE, page_cap)
        .otherwise(pages_needed(match_count))
        .cast("int")
    )


def needed_pages(
    parsed_df: DataFrame, *extra_cols: Column | str, page_cap: int
) -> DataFrame:
    """Return one row per search, with a ``pages`` array of the latest response for page 0 and each planned page.

    Each element holds ``status_code``, ``usable``, ``matches`` and ``extra_cols``, or is null if the page
    has no response. Keeping one element per page bounds the row size regardless of the number of retries.
    """
    page_aggs = [
        F.expr(f"max_by(reply, if(page = {page}, request_id, NULL))")
        for page in range(page_cap + 1)
    ]
    searches = (
        parsed_df.withColumn(
            "reply", F.struct("status_code", "usable", "matches", *extra_cols)
        )
        .groupBy(*SEARCH_KEY)
        .agg(F.array(*page_aggs).alias("pages"))
    )
    page_count = F.coalesce(
        pages_planned(F.expr("pages[0].matches"), page_cap), F.lit(0)
    )
    return searches.withColumn("pages", F.slice("pages", 1, page_count + 1))


def find_pages_to_refetch(replies: DataFrame, page_cap: int = PAGE_CAP) -> DataFrame:
    """Return the required pages whose latest response is ``absent``, ``failed`` or ``unreadable``."""
    pages = needed_pages(parse_replies(replies), page_cap=page_cap).select(
        *SEARCH_KEY, F.posexplode("pages").alias("page", "reply")
    )
    status = F.col("reply.status_code")
    reason = (
        F.when(F.isnull("reply"), "absent")
        .when(status != HTTP_OK, "failed")
        .otherwise("unreadable")
    )
    return pages.filter("reply.usable IS NOT TRUE").select(
        *SEARCH_KEY, "page", status, reason.alias("reason")
    )


def compute_search_coverage(replies: DataFrame, page_cap: int = PAGE_CAP) -> DataFrame:
    """Return the latest match count and the number of results beyond the page cap, per country and title."""
    recency_key = F.when(F.col("usable"), F.struct("requested_at", "request_id"))
    searches = (
        parse_replies(replies.filter("page = 0"))
        .groupBy("country", "job_title")
        .agg(
            F.count("*").alias("searches"),
            F.count_if(~F.col("usable")).alias("failed_searches"),
            F.max_by("matches", recency_key).alias("reported_count"),
        )
    )
    reported_count = F.col("reported_count")
    return searches.select(
        "*",
        pages_needed(reported_count).alias("pages_needed"),
        pages_planned(reported_count, page_cap).alias("pages_planned"),
        (reported_count - F.least(reported_count, F.lit(page_cap * PAGE_SIZE))).alias(
            "results_beyond_cap"
        ),
    )


def compute_daily_request_health(replies: DataFrame) -> DataFrame:
    """Count requests, failures by type, and results received per day and country.

    Throttling needs a lower request rate, other failures need retries, and unreadable responses suggest network issues.
    """
    status = F.col("status_code")
    is_usable = F.col("usable")
    return (
        parse_replies(replies)
        .groupBy(F.to_date("requested_at").alias("request_day"), "country")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
            F.count_if(~status.isin(HTTP_OK, HTTP_TOO_MANY_REQUESTS)).alias("failed"),
            F.count_if((status == HTTP_OK) & ~is_usable).alias("unreadable"),
            F.avg(is_usable.cast("int")).alias("usable_share"),
            F.expr(
                "sum(if(usable AND page >= 1, size(results), 0)) AS results_received"
            ),
        )
    )


def get_latest_results(
    replies: DataFrame, limit: int = PAGE_CAP * PAGE_SIZE
) -> DataFrame:
    """Return the first ``limit`` results per country and title, latest run first and in page order within a run.

    Pages are ranked and filtered first, so those entirely beyond the limit are never exploded.
    """
    keys = ["country", "job_title"]
    pages = (
        parse_replies(
            replies.filter(f"page >= 1 AND status_code = {HTTP_OK}"),
            nullable_struct(id=TEXT, title=TEXT),
        )
        .filter("size(results) > 0")
        .select(*keys, "run_id", "page", "request_id", "results")
    )
    top_pages = top_k(
        pages, keys, [F.desc("run_id"), "page", "request_id"], limit, "page_rank"
    )
    result_offset = F.sum(F.size("results")).over(
        Window.partitionBy(*keys).orderBy("page_rank")
    ) - F.size("results")
    return (
        top_pages.withColumn("results_before", result_offset)
        .filter(F.col("results_before") < limit)
        .select("*", F.posexplode("results").alias("index", "job"))
        .selectExpr(
            *keys,
            "int(results_before + index + 1) AS result_rank",
            "request_id",
            "job.id",
            "job.title",
        )
        .filter(F.col("result_rank") <= limit)
    )
