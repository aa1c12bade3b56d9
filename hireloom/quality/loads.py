"""Audits of the posting feed that measure the rows and information lost to deduplication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.dates import load_day
from hireloom.functions.text import digest, matching_condition_names
from hireloom.operators.skew import HotKeys
from hireloom.session import task_count
from hireloom.sources.schemas import RAW_COLUMNS
from hireloom.storage.scratch import materialize

_CONTENT_COLUMNS = [name for name in RAW_COLUMNS if name not in ("id", "load_date")]

_TERMS_PER_BLOCK = 128


def compute_daily_counts(feed: DataFrame) -> DataFrame:
    """Return row counts before and after deduplicating by id, and a primary key check, for each load day."""
    counts_by_id = feed.groupBy(load_day().alias("load_day"), "id").agg(
        F.count("*").alias("deliveries"), F.count_distinct("record_id").alias("records")
    )
    return counts_by_id.groupBy("load_day").agg(
        F.sum("deliveries").alias("rows_read"),
        F.sum("records").alias("records"),
        F.expr("sum(if(id IS NULL, records, 0)) AS null_id_records"),
        F.expr("count_if(id IS NOT NULL AND records > 1) AS repeated_ids"),
        F.count("*").alias("rows_expected"),
        F.expr("sum(deliveries - 1) AS rows_dropped"),
        F.expr("bool_and(id IS NOT NULL) AS key_holds"),
    )


def find_conflicting_duplicates(feed: DataFrame) -> DataFrame:
    """Return ids with conflicting records within a load, along with the retained record and differing columns.

    Records are compared after a single shuffle. Only hot keys (ids with too many rows for one task) use
    map-side aggregation, which requires a second shuffle of each column's min and max.
    """
    records = feed.filter("id IS NOT NULL")
    if hot_keys := HotKeys(records, ["id"]):
        flagged = hot_keys.with_shards(records, ["id"])
        is_hot = F.isnotnull("_shards")
        non_skewed = _prepare_for_comparison(flagged.filter(~is_hot))
        skewed = _prepare_for_comparison(flagged.filter(is_hot))
        return _summarize_conflicts(_find_duplicate_records(non_skewed)).union(
            _summarize_conflicts(skewed.distinct())
        )
    return _summarize_conflicts(
        _find_duplicate_records(_prepare_for_comparison(records))
    )


def _prepare_for_comparison(df: DataFrame) -> DataFrame:
    hashed = df.withColumn("description", digest("description"))
    return hashed.select(
        load_day().alias("load_day"), "id", "record_id", *_CONTENT_COLUMNS
    )


def _find_duplicate_records(df: DataFrame) -> DataFrame:
    """Return the distinct rows for ids duplicated within a load, partitioned and sorted by id and load day."""
    window = Window.partitionBy("id", "load_day").orderBy(
        "record_id", *_CONTENT_COLUMNS
    )
    row_count = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_first_copy = F.row_number().over(window) == F.rank().over(window)
    return (
        df.withColumn("is_rival", (row_count > 1) & is_first_copy)
        .filter("is_rival")
        .drop("is_rival")
    )


def _summarize_conflicts(records: DataFrame) -> DataFrame:
    conflict_conditions = {
        name: F.expr(
            f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        )
        for name in _CONTENT_COLUMNS
    }
    # This is a sort-based aggregation, which is fastest with the highest-cardinality key first.
    groups = records.groupBy("id", "load_day").agg(
        F.count("*").alias("records"),
        F.min("record_id").alias("kept_record_id"),
        F.min_by("job_title_short", "record_id").alias("kept_role"),
        matching_condition_names(conflict_conditions).alias("differing_columns"),
    )
    conflicts = groups.filter("size(differing_columns) > 0")
    return conflicts.select(
        "load_day", "id", "records", "kept_record_id", "kept_role", "differing_columns"
    )


def compute_term_overlap(feed: DataFrame) -> DataFrame:
    """Return the shared posting count and Jaccard index for each pair of search terms with a posting in common.

    Each posting is first aggregated to its set of search terms, and identical sets are counted. Pairs
    are generated from these few distinct sets rather than per record or posting, and every generated
    pair contributes to an output row.
    """
    search_hits = feed.filter("id IS NOT NULL AND job_title_short IS NOT NULL")
    terms_by_posting = search_hits.groupBy("id").agg(
        F.sort_array(F.collect_set("job_title_short")).alias("terms")
    )
    term_sets = materialize(
        terms_by_posting.groupBy("terms").agg(F.count("*").alias("adverts"))
    )
    exploded_terms = term_sets.select("adverts", F.explode("terms").alias("role_a"))
    term_counts = exploded_terms.groupBy("role_a").agg(
        F.sum("adverts").alias("adverts_a")
    )
    pair_counts = (
        generate_term_pairs(term_sets)
        .groupBy("role_a", "role_b")
        .agg(F.sum("adverts").alias("shared_adverts"))
    )
    return (
        pair_counts.join(term_counts, "role_a")
        .join(term_counts.toDF("role_b", "adverts_b"), "role_b")
        .selectExpr(
            "role_a",
            "role_b",
            "adverts_a",
            "adverts_b",
            "shared_adverts",
            "shared_adverts / (adverts_a + adverts_b - shared_adverts) AS overlap",
        )
    )


def generate_term_pairs(term_sets: DataFrame) -> DataFrame:
    """Generate all term pairs in each set, splitting sets into blocks and repartitioning block pairs across tasks."""
    block_size = _TERMS_PER_BLOCK
    return (
        term_sets.filter("size(terms) > 1")
        .selectExpr("*", f"explode(sequence(1, size(terms), {block_size})) AS a")
        .selectExpr("*", f"explode(sequence(a, size(terms), {block_size})) AS b")
        .selectExpr(
            "adverts",
            f"slice(terms, a, {block_size}) AS block_a",
            f"slice(terms, b, {block_size}) AS block_b",
        )
        .repartition(task_count(term_sets.sparkSession), "block_a", "block_b")
        .selectExpr("adverts", "explode(block_a) AS role_a", "block_b")
        .selectExpr("adverts", "role_a", "explode(block_b) AS role_b")
        .filter("role_a < role_b")
    )
