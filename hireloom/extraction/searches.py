"""Plan the searches for each extraction run and find those still pending."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.text import (
    WHITE_SPACE,
    clean_country,
    clean_title,
    landing_file_name,
)

# Within a run, the landing file's name identifies a search.
SEARCH_KEY = ["run_id", "file_name"]


def with_search_names(df: DataFrame) -> DataFrame:
    """Clean the user-entered ``job_title`` and ``country``, and derive the landing ``file_name`` from them."""
    cleaned_df = df.withColumns(
        {"job_title": clean_title("job_title"), "country": clean_country("country")}
    )
    return cleaned_df.withColumn("file_name", landing_file_name("job_title", "country"))


def filter_replies(
    replies: DataFrame,
    countries: Sequence[str] | None = None,
    titles: Sequence[str] | None = None,
) -> DataFrame:
    """Keep responses whose landing file name matches a listed title and country. ``None`` matches any value."""
    if countries is None and titles is None:
        return replies

    def build_regex(names: list[str]) -> str:
        return "|".join(["(?!)", *map(re.escape, names)])

    title_re = (
        ".*"
        if titles is None
        else build_regex([name.rstrip(WHITE_SPACE).replace(" ", "") for name in titles])
    )
    country_re = (
        ".*"
        if countries is None
        else build_regex([name.strip(WHITE_SPACE) for name in countries])
    )
    file_name = landing_file_name(clean_title("job_title"), clean_country("country"))
    return replies.filter(file_name.rlike(rf"(?s)^({title_re})_({country_re})\.json$"))


def plan_searches(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per country and title, numbered in search order."""
    return with_search_names(
        runs.select(
            "run_id",
            F.array_compact("job_titles").alias("titles"),
            F.posexplode(F.array_compact("countries")).alias(
                "country_index", "country"
            ),
        )
        .selectExpr(
            "run_id",
            "country",
            "country_index * size(titles) AS searched_before",
            "posexplode(titles) AS (title_index, job_title)",
        )
        .selectExpr(
            "run_id",
            "searched_before + title_index + 1 AS position",
            "country",
            "job_title",
        )
    )


def build_work_list(runs: DataFrame) -> DataFrame:
    """Return the planned searches, flagging those whose file a later search in the same run would overwrite."""
    last_position = F.max("position").over(Window.partitionBy(*SEARCH_KEY))
    return plan_searches(runs).withColumn(
        "overwritten", F.col("position") < last_position
    )


def find_pending_searches(
    runs: DataFrame, landing_files: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return planned searches with no landing file and their progress, without reading bodies or file content."""
    combined_df = (
        plan_searches(runs)
        .select(*SEARCH_KEY, F.lit(True).alias("planned"))
        .unionByName(
            landing_files.select(*SEARCH_KEY, F.lit(True).alias("landed")),
            allowMissingColumns=True,
        )
        .unionByName(
            with_search_names(replies).select(*SEARCH_KEY, "requested_at"),
            allowMissingColumns=True,
        )
    )
    searches = combined_df.groupBy(*SEARCH_KEY).agg(
        F.expr("count(planned) > 0 AND count(landed) = 0 AS owed"),
        F.count("requested_at").alias("replies"),
        F.max("requested_at").alias("last_requested_at"),
    )
    state = F.when(F.col("replies") == 0, "not_started").otherwise("not_landed")
    return searches.filter("owed").select(
        *SEARCH_KEY, state.alias("state"), "replies", "last_requested_at"
    )
