"""Lookup joins that handle tables of any size and skewed join keys."""

from collections.abc import Iterator, Sequence
from copy import copy
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from hireloom.operators.skew import HotKeys
from hireloom.session import run_concurrently
from hireloom.settings import BROADCAST_BYTES

# Fixed overhead per field (excluding variable-length data) and per hash table row (excluding its fields).
_FIELD_BYTES = 16
_ROW_BYTES = 48


def measure_size_bytes(table: DataFrame) -> int:
    """Compute a table's in-memory size from its rows rather than plan estimates. Arrays and maps are unsupported."""
    row_size_sql = " + ".join([f"{_ROW_BYTES}L", *_field_sizes(table.schema)])
    return table.selectExpr(f"sum({row_size_sql})").collect()[0][0] or 0


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's current measured size is within the broadcast threshold."""
    return measure_size_bytes(table) <= BROADCAST_BYTES.get(table.sparkSession)


def _field_sizes(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        path = f"{prefix}`{field.name}`"
        yield str(_FIELD_BYTES)
        if isinstance(field.dataType, StructType):
            yield from _field_sizes(field.dataType, f"{path}.")
        elif isinstance(field.dataType, StringType | BinaryType):
            yield f"coalesce(octet_length({path}), 0)"


class Lookup:
    """A lookup table joined on ``keys``. The table is read more than once, so materialize it first.

    Its size is measured once. A small table is broadcast, which avoids shuffling the input rows.
    Otherwise a shuffle join is used, with each hot key salted according to its row count.
    Null keys never match unless ``nulls_match`` is set.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], nulls_match: bool = False
    ):
        self._keys = list(keys)
        self._table_keys = [f"_table_{key}" for key in keys]
        self._table = table.withColumnsRenamed(
            dict(zip(self._keys, self._table_keys, strict=True))
        )
        self._nulls_match = nulls_match
        self.is_small = fits_broadcast(table)

    def with_values(self, table: DataFrame) -> "Lookup":
        """Return a copy backed by ``table`` without measuring its size again. Only numeric values may differ."""
        updated = copy(self)
        updated._table = table.toDF(*self._table.columns)
        return updated

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        spread_by: str = "*",
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table. ``how`` is left, inner, left_semi or left_anti.

        Hot keys are salted with a hash of the ``spread_by`` column, so task retries are deterministic.
        ``keys_from`` is an optional, cheaper source for hot key detection with the same keys as ``df``.
        """
        equality_op = "<=>" if self._nulls_match else "="
        conditions = [F.expr(f"{key} {equality_op} _table_{key}") for key in self._keys]
        if self.is_small:
            return df.join(F.broadcast(self._table), conditions, how).drop(
                *self._table_keys
            )

        table = self._table
        if hot_keys := HotKeys(df if keys_from is None else keys_from, self._keys):
            salt = F.expr(f"coalesce(pmod(hash({spread_by}), _shards), 0)")
            df = (
                hot_keys.with_shards(df, self._keys)
                .withColumn("_salt", salt)
                .drop("_shards")
            )
            table_salt = F.expr("explode(sequence(0, coalesce(_shards, 1) - 1))")
            table = (
                hot_keys.with_shards(table, self._table_keys)
                .withColumn("_table_salt", table_salt)
                .drop("_shards")
            )
            conditions.append(F.expr("_salt = _table_salt"))
        return df.join(table.hint("merge"), conditions, how).drop(
            "_salt", "_table_salt", *self._table_keys
        )


def build_lookups(*specs: tuple[DataFrame, Sequence[str]]) -> list[Lookup]:
    """Build a ``Lookup`` for each ``(table, keys)`` pair, measuring the tables concurrently."""
    return run_concurrently(
        specs[0][0].sparkSession,
        *(partial(Lookup, table, keys) for table, keys in specs),
    )


def join_lookups(df: DataFrame, id_col: str, lookups: Sequence[Lookup]) -> DataFrame:
    """Left-join ``df`` to each lookup in order, salting hot keys by the row identifier ``id_col``."""
    joined = df
    for lookup in lookups:
        joined = lookup.join(joined, spread_by=id_col, keys_from=df)
    return joined
