"""A star schema that is updated incrementally from the feed, so its surrogate keys stay stable."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.errors import CheckFailed
from hireloom.history.merges import records_without_id
from hireloom.loading.checks import check_primary_key
from hireloom.models import dimensions
from hireloom.models.facts import single_row_fact
from hireloom.models.staging import staged_postings
from hireloom.operators.dedupe import recency_order, keep_last_per_key
from hireloom.operators.lookup import join_lookups, build_lookups
from hireloom.operators.numbering import with_surrogate_key
from hireloom.session import run_concurrently
from hireloom.storage.table import Table
from hireloom.storage.warehouse import Warehouse


@dataclass(frozen=True)
class _DimensionSpec:
    """A dimension keyed by a prefix and a number. ``is_member`` is the SQL predicate selecting its source records."""

    key: str
    prefix: str
    values: tuple[str, ...]
    is_member: str

    def extend(self, table: Table, records: DataFrame) -> None:
        """Append new members, assigning the next surrogate keys in arrival order."""
        existing = table.read()
        max_key = (
            existing.select(
                F.max(F.ltrim(self.key, F.lit(self.prefix)).cast("bigint"))
            ).first()[0]
            or 0
        )
        incoming = (
            records.filter(self.is_member)
            .groupBy(*self.values)
            .agg(F.min("record_id").alias("arrival"))
        )
        new_rows = incoming.join(
            existing,
            [incoming[name].eqNullSafe(existing[name]) for name in self.values],
            "left_anti",
        )
        table.append(
            with_surrogate_key(
                new_rows, ["arrival"], self.key, self.prefix, max_key + 1
            ).drop("arrival")
        )


_DIMENSION_SPECS = (
    _DimensionSpec("role_id", dimensions.ROLE_PREFIX, ("role",), "role IS NOT NULL"),
    _DimensionSpec(
        "location_id", dimensions.LOCATION_PREFIX, ("city", "region"), "true"
    ),
    _DimensionSpec(
        "company_id",
        dimensions.COMPANY_PREFIX,
        ("company_name",),
        "company_name IS NOT NULL",
    ),
)


class IncrementalStarSchema:
    """A fact table with one row per posting and its four dimensions, in the warehouse's ``lasting`` schema.

    Dimensions are append-only and are published before the fact table. An update interrupted at any
    point therefore preserves referential integrity, and rerunning it completes the load.
    """

    def __init__(self, warehouse: Warehouse):
        names = {
            "role_id": "roles",
            "location_id": "location",
            "date_id": "dates",
            "company_id": "company",
        }
        self.spark = warehouse.spark
        self.dimensions = {
            key: warehouse.table(f"lasting.dim_{name}") for key, name in names.items()
        }
        self.fact = warehouse.table("lasting.fact_postings")
        self.quarantine = warehouse.table("lasting.quarantine")

    def start(self, raw: DataFrame) -> None:
        """Run the initial load of the star schema from a raw table."""
        staged = staged_postings(raw)
        dimension_dfs = dimensions.materialize_dimensions(
            staged, dimensions.company_dimension
        )
        writes = zip(self.dimensions.values(), dimension_dfs, strict=True)
        run_concurrently(
            self.spark, *(partial(table.replace, df) for table, df in writes)
        )
        self.fact.replace(self._keyed(staged))

    def update(self, feed: DataFrame) -> None:
        """Add new dimension members and upsert postings, replacing a row only if the feed's load date is later."""
        records = staged_postings(feed, "record_id")
        run_concurrently(
            self.spark,
            lambda: self.quarantine.replace(records_without_id(feed)),
            lambda: self._add_days(records),
            *(
                partial(spec.extend, self.dimensions[spec.key], records)
                for spec in _DIMENSION_SPECS
            ),
        )
        latest = keep_last_per_key(
            records.filter("id IS NOT NULL").drop("title", "description"),
            ["id"],
            recency_order(),
        )
        existing = self.fact.read().withColumn("is_stored", F.lit(True))
        incoming = self._keyed(latest)
        combined = existing.unionByName(incoming.withColumn("is_stored", F.lit(False)))
        self.fact.replace(
            keep_last_per_key(combined, ["job_id"], ["load_date", "is_stored"]).drop(
                "is_stored"
            ),
            self._check,
        )

    def read(self) -> DataFrame:
        """Return the fact table joined to its dimensions."""
        lookups = build_lookups(
            *((table.read(), [key]) for key, table in self.dimensions.items())
        )
        return join_lookups(self.fact.read(), "job_id", lookups)

    def _keyed(self, staged: DataFrame) -> DataFrame:
        return single_row_fact(
            staged, *(table.read() for table in self.dimensions.values()), "load_date"
        )

    def _add_days(self, records: DataFrame) -> None:
        dates = self.dimensions["date_id"]
        dates.append(
            dimensions.date_dimension(records).join(
                dates.read(), "date_id", "left_anti"
            )
        )

    def _check(self, fact: DataFrame) -> None:
        def check_foreign_key(key: str) -> None:
            if (
                orphan := fact.select(key)
                .dropna()
                .distinct()
                .join(self.dimensions[key].read(), key, "anti")
                .first()
            ):
                raise CheckFailed(f"{key} {orphan[0]} is in no dimension")

        checks = (partial(check_foreign_key, key) for key in self.dimensions)
        run_concurrently(
            self.spark, partial(check_primary_key, fact, "job_id"), *checks
        )
