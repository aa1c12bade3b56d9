"""Per-advert streams, where a late-arriving record can invalidate previously stored results.

Each stream maintains a compact table with one row per advert alongside its history. On-time records are
compared with that row only, and the history is read only for adverts with late records. Both paths use
the same skew-resistant operations as the batch jobs, and only changed rows are written.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType

from hireloom.functions.dates import load_day
from hireloom.functions.salary import midpoint
from hireloom.history.timelines import build_validity_periods
from hireloom.operators.dedupe import (
    deduplicate_stream,
    recency_order,
    keep_last_per_key,
)
from hireloom.operators.lookup import Lookup
from hireloom.sources.schemas import TIMESTAMP_NTZ, TEXT, nullable_struct
from hireloom.storage.scratch import materialize
from hireloom.streaming.job import StreamJob
from hireloom.streaming.sinks import AppendSink, UpsertSink

SALARY_CHANGE_SCHEMA = nullable_struct(
    id=TEXT, changed_at=TIMESTAMP_NTZ, old_salary=DoubleType(), new_salary=DoubleType()
)
ACTIVE_PERIOD_SCHEMA = nullable_struct(
    id=TEXT, first_seen=TIMESTAMP_NTZ, last_seen=TIMESTAMP_NTZ, records=LongType()
)
_LATEST_OBSERVATION_SCHEMA = nullable_struct(
    id=TEXT,
    load_date=TIMESTAMP_NTZ,
    record_id=LongType(),
    salary=DoubleType(),
    first_month=DateType(),
)

# An advert that reappears after a gap longer than this is treated as relisted.
MAX_GAP_DAYS = 7


def salary_changes(feed: DataFrame, folder: str) -> StreamJob:
    """Track changes in each advert's salary midpoint between consecutive observations, in load order."""
    spark = feed.sparkSession
    salary_records = feed.filter(
        "id IS NOT NULL AND salary_min IS NOT NULL AND salary_max IS NOT NULL"
    ).select(
        "id",
        "load_date",
        "record_id",
        midpoint().alias("salary"),
        F.trunc(load_day(), "month").alias("load_month"),
    )
    history_sink = AppendSink(
        spark, f"{folder}/sightings", salary_records.schema, partition_by="load_month"
    )
    latest_sink = UpsertSink(
        spark, f"{folder}/latest", _LATEST_OBSERVATION_SCHEMA, ["id"]
    )
    changes_sink = UpsertSink(
        spark, f"{folder}/changes", SALARY_CHANGE_SCHEMA, ["id", "changed_at"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch_df.distinct(), spark)
        history_sink.write(incoming, batch_id)
        incoming = incoming.withColumn("first_month", F.col("load_month")).select(
            *_LATEST_OBSERVATION_SCHEMA.names
        )
        if batch_id == 0:
            latest_sink.write(_get_latest_observations(incoming), batch_id)
            changes_sink.write(_detect_salary_changes(incoming), batch_id)
        else:
            _recompute_salary_changes(
                incoming, latest_sink, history_sink, changes_sink, batch_id
            )

    return StreamJob(salary_records, folder, changes_sink, process_batch)


def listing_spells(feed: DataFrame, folder: str) -> StreamJob:
    """Sessionize each advert's observations into active periods. A late record may extend a period or merge two."""
    spark = feed.sparkSession
    records = deduplicate_stream(
        feed.filter("id IS NOT NULL").select("record_id", "id", "load_date"),
        ["record_id"],
    )
    latest_sink = UpsertSink(spark, f"{folder}/latest", ACTIVE_PERIOD_SCHEMA, ["id"])
    periods_sink = UpsertSink(
        spark, f"{folder}/spells", ACTIVE_PERIOD_SCHEMA, ["id", "first_seen"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Same-day observations always share a period, so pre-aggregate to one row per advert and day.
        observations = batch_df.selectExpr(
            "id", "load_date AS first_seen", "load_date AS last_seen", "1 AS records"
        )
        incoming = _merge_periods_by_group(observations, F.to_date("first_seen"))
        existing = None
        if batch_id > 0:
            incoming = materialize(incoming, spark)
            existing = materialize(
                _find_affected_periods(incoming, latest_sink, periods_sink, batch_id)
            )
            incoming = incoming.unionByName(existing)
        merged = materialize(merge_active_periods(incoming), spark)
        latest_sink.write(keep_last_per_key(merged, ["id"], ["first_seen"]), batch_id)
        periods_sink.write(merged, batch_id, instead_of=existing)

    return StreamJob(records, folder, periods_sink, process_batch)


def merge_active_periods(periods: DataFrame) -> DataFrame:
    """Merge each advert's active periods that overlap or are at most ``MAX_GAP_DAYS`` apart."""
    advert_window = Window.partitionBy("id").orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        advert_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_relisted = F.col("first_seen") > previous_end + F.expr(
        f"INTERVAL {MAX_GAP_DAYS} DAYS"
    )
    flagged = periods.withColumn("is_relisted", is_relisted)
    return _merge_periods_by_group(
        flagged.withColumn("spell", F.count_if("is_relisted").over(advert_window)),
        F.col("spell"),
    )


def _merge_periods_by_group(periods: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate periods into a single spanning period per advert and ``group_key``."""
    merged = periods.groupBy("id", group_key).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("records").alias("records"),
    )
    return merged.select(*ACTIVE_PERIOD_SCHEMA.names)


def _detect_salary_changes(observations: DataFrame) -> DataFrame:
    changed_periods = build_validity_periods(observations, ["salary"]).filter(
        "previous_state IS NOT NULL"
    )
    return changed_periods.selectExpr(
        "id",
        "valid_from AS changed_at",
        "previous_state.salary AS old_salary",
        "state.salary AS new_salary",
    )


def _build_earliest_time_lookup(incoming: DataFrame, timestamp_col: str) -> Lookup:
    """Build a lookup from advert id to its earliest timestamp in the batch, named ``since``."""
    return Lookup(
        incoming.groupBy("id").agg(F.min(timestamp_col).alias("since")), ["id"]
    )


def _get_latest_observations(observations: DataFrame) -> DataFrame:
    latest = F.max_by(
        F.struct("load_date", "record_id", "salary"), F.struct(*recency_order())
    )
    adverts = observations.groupBy("id").agg(
        latest.alias("last"), F.min("first_month").alias("first_month")
    )
    return adverts.select("id", "last.*", "first_month")


def _recompute_salary_changes(
    incoming: DataFrame,
    latest_sink: UpsertSink,
    history_sink: AppendSink,
    changes_sink: UpsertSink,
    batch_id: int,
) -> None:
    """Recompute each advert's salary changes from its earliest observation in the batch onward.

    If a failed attempt already wrote the batch to ``latest_sink``, all its adverts are treated as late, which is safe.
    """
    batch_lookup = _build_earliest_time_lookup(incoming, "load_date")
    existing = materialize(latest_sink.read(lambda df: batch_lookup.join(df, "inner")))
    latest_sink.write(
        _get_latest_observations(incoming.unionByName(existing.drop("since"))), batch_id
    )
    affected = incoming.unionByName(existing.filter("load_date < since").drop("since"))
    stale_changes = None
    late_adverts = existing.filter("load_date >= since")
    if first_month := late_adverts.select(F.min("first_month")).first()[0]:
        late_lookup = Lookup(late_adverts.select("id", "since"), ["id"])
        history = late_lookup.join(
            history_sink.read().filter(F.col("load_month") >= first_month), "inner"
        )
        # Observations before ``since`` share a null key, so only the latest is shuffled and kept as the baseline.
        history = history.withColumn(
            "moment", F.when(F.col("load_date") >= F.col("since"), F.col("load_date"))
        )
        affected = affected.unionByName(
            keep_last_per_key(history, ["id", "moment"], recency_order()),
            allowMissingColumns=True,
        )
        affected = materialize(affected)
        stale_changes = changes_sink.read(
            lambda df: late_lookup.join(df, "inner")
            .filter("changed_at >= since")
            .drop("since")
        )
    changes_sink.write(
        _detect_salary_changes(affected), batch_id, instead_of=stale_changes
    )


def _find_affected_periods(
    incoming: DataFrame,
    latest_sink: UpsertSink,
    periods_sink: UpsertSink,
    batch_id: int,
) -> DataFrame:
    """Return the stored periods a batch may change: an advert's latest period, or all if a record predates it."""
    batch_lookup = _build_earliest_time_lookup(incoming, "first_seen")
    if latest_sink.has_batch(batch_id):
        # A failed attempt already merged this batch into ``latest_sink``.
        return periods_sink.read(lambda df: batch_lookup.join(df, "left_semi"))
    # An advert's ``last_seen`` never decreases, so the scan can skip periods that are too old to be extended.
    cutoff = incoming.selectExpr(
        f"string(min(first_seen) - INTERVAL {MAX_GAP_DAYS} DAYS)"
    ).first()[0]
    is_recent = F.col("last_seen") >= F.lit(cutoff).cast(TIMESTAMP_NTZ)
    existing = materialize(
        latest_sink.read(lambda df: batch_lookup.join(df.filter(is_recent), "inner"))
    )
    on_time = existing.filter("first_seen <= since").drop("since")
    late_adverts = existing.filter("first_seen > since")
    if late_adverts.isEmpty():
        return on_time
    late_lookup = Lookup(late_adverts.select("id"), ["id"])
    return on_time.unionByName(
        periods_sink.read(lambda df: late_lookup.join(df, "left_semi"))
    )
