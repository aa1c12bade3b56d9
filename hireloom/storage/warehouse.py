"""Tables and views organized into schemas and registered in the Spark catalog."""

import hashlib
import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hireloom.errors import NotPublished
from hireloom.sources.datasets import Dataset
from hireloom.storage.files import Journal, qualify_path
from hireloom.storage.scratch import scratch_folder
from hireloom.storage.table import Labels, Table, Version

RAW_TABLE = "raw.job_postings"

# Label that records the version number of each upstream table that a table was built from.
BUILT_FROM = "built_from"


class Warehouse:
    """A folder of relations named ``<schema>.<name>``.

    The folder is the source of truth, so a new session can open it without a metastore. SQL users
    can query the raw table and each model in the catalog as ``<warehouse name>_<schema>.<name>``.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.name = (
            name or f"warehouse_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self._registered: dict[str, int] = {}
        self._view_texts: dict[str, str] = {}
        self._catalog_lock = threading.RLock()

    def catalog_name(self, relation: str) -> str:
        return f"{self.name}_{relation}"

    def table(self, relation: str) -> Table:
        return Table(self.spark, self._folder(relation))

    def version_of(self, relation: str) -> Version:
        version = self.table(relation).current()
        if version is None:
            raise NotPublished(f"table {relation} has not been built yet")
        return version

    def read_table(self, relation: str) -> DataFrame:
        """Register the table's current version in the catalog and read it by name.

        A catalog entry has a single location, so partitioned or multi-folder tables are read directly.
        """
        table = self.table(relation)
        version = table.current()
        if version and (version.partition_by or len(version.folders) > 1):
            return table.read(version)
        self.register_table(relation)
        return self.spark.table(self.catalog_name(relation))

    def register_table(self, relation: str) -> None:
        """Create the table's schema and catalog entry if absent, and point the entry at the current version."""
        table = self.table(relation)
        version = self.version_of(relation)
        with self._catalog_lock:
            if self._registered.get(relation) != version.number:
                self._create_schema(relation)
                self._point_catalog_at(self.catalog_name(relation), table, version)
                self._registered[relation] = version.number

    def publish_view(
        self,
        relation: str,
        sql: str,
        tables: Mapping[str, str],
        labels: Labels | None = None,
    ) -> None:
        """Create or replace a view. ``tables`` maps each ``{placeholder}`` in ``sql`` to a relation."""
        definition = {"sql": sql, "tables": dict(tables), "labels": dict(labels or {})}
        self._register_view(relation, definition)
        self._definitions(relation).add(definition)

    def read_view(self, relation: str) -> DataFrame:
        """Read the view using its first table's current version and the upstream versions it was built from.

        All views of a fact table therefore switch to a new build atomically when the fact table is published.
        """
        definition = self._definitions(relation).latest()
        if definition is None:
            raise NotPublished(f"view {relation} has not been built yet")
        self._register_view(relation, definition)
        return self.spark.table(self.catalog_name(relation))

    def labels(self, relation: str) -> Labels:
        """Return the latest labels of a table or view, or an empty mapping if it was never published."""
        version = self.table(relation).current()
        if version:
            return version.labels
        return (self._definitions(relation).latest() or {}).get("labels", {})

    def _folder(self, relation: str) -> str:
        return f"{self.root}/{relation.replace('.', '/')}"

    def _definitions(self, relation: str) -> Journal:
        return Journal(self.spark, f"{self._folder(relation)}/_definitions")

    def _create_schema(self, relation: str) -> None:
        schema = relation.partition(".")[0]
        location = _quote_sql_string(f"{self.root}/{schema}")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name}_{schema} LOCATION {location}"
        )

    def _point_catalog_at(self, name: str, table: Table, version: Version) -> None:
        schema = StructType.fromJson(version.schema)
        (location,) = table.locations(version) or [f"{table.path}/empty"]
        if self.spark.catalog.tableExists(name):
            if self.spark.table(name).schema.simpleString() == schema.simpleString():
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}"
                )
                return
            # This is an external table, so dropping it doesn't delete the data files.
            self.spark.sql(f"DROP TABLE {name}")
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet LOCATION {_quote_sql_string(location)}"
        )

    def _register_view(self, relation: str, definition: dict) -> None:
        """Register the view over version-pinned catalog entries, isolating it from later publishes."""
        primary_table, *other_tables = definition["tables"].values()
        primary_version = self.version_of(primary_table)
        built_from = primary_version.labels.get(BUILT_FROM, {})
        versions = {primary_table: primary_version.number} | {
            t: built_from.get(t) or self.version_of(t).number for t in other_tables
        }
        pinned_names = {
            table: f"{self.catalog_name(table)}_v{number}"
            for table, number in versions.items()
        }
        sql = definition["sql"].format(
            **{
                name: pinned_names[table]
                for name, table in definition["tables"].items()
            }
        )
        with self._catalog_lock:
            for table, pinned_name in pinned_names.items():
                if pinned_name not in self._registered:
                    self._create_schema(table)
                    self._point_catalog_at(
                        pinned_name,
                        self.table(table),
                        self.table(table).version(versions[table]),
                    )
                    self._registered[pinned_name] = versions[table]
            if self._view_texts.get(relation) != sql:
                self._create_schema(relation)
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {self.catalog_name(relation)} AS {sql}"
                )
                self._view_texts[relation] = sql


def create_scratch_warehouse(
    spark: SparkSession, raw_dataset: Dataset | None = None, data_dir: str = ""
) -> Warehouse:
    """Create a warehouse in the shared scratch folder, either empty or with ``raw_dataset`` as its raw table."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    if raw_dataset:
        warehouse.table(RAW_TABLE).create_if_absent(
            raw_dataset.schema, raw_dataset.path(data_dir)
        )
    return warehouse


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
