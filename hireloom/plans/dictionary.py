"""Data dictionary for a built warehouse, generated from the stored models so it stays up to date."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.plans.star import STAR_MODELS, Model
from hireloom.storage.warehouse import Warehouse


def build_data_dictionary(
    warehouse: Warehouse, models: Sequence[Model] = STAR_MODELS
) -> DataFrame:
    """Return one row per model column with its data type and null count, plus the model's inputs and row count."""
    return reduce(
        DataFrame.union, (_entries(model, model.read(warehouse)) for model in models)
    )


def _entries(model: Model, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count_if(F.isnull(name)).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(
        F.count("*").alias("row_count"), F.array(*column_stats).alias("columns")
    ).select(
        F.lit(model.name).alias("model"),
        F.lit(model.materialization).alias("materialization"),
        F.lit(list(model.inputs)).alias("inputs"),
        "row_count",
        F.inline("columns"),
    )
