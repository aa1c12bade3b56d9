"""Find strings at edit distance 1 without pairwise comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.text import digest


def one_edit_edges(df: DataFrame, column: str) -> DataFrame:
    """Build edges between ``digest`` values that connect strings at Levenshtein distance 1, in code points.

    Each distinct string is indexed by itself and by every variant with one code point deleted. Strings
    with the same variant and deletion position differ by one substitution. A string equal to the variant
    is one deletion away from all others in that group. Each string gets one edge per group, and group
    size is bounded by the alphabet size times the string length.
    """
    text, delete_pos = F.col(column), F.col("gap")
    variant = F.when(delete_pos == 0, text).otherwise(
        F.overlay(text, F.lit(""), delete_pos, F.lit(1))
    )
    deletion_index = (
        df.select(column)
        .distinct()
        .withColumn("left", digest(text))
        .withColumn("gap", F.explode(F.sequence(F.lit(0), F.length(text))))
        .select("left", "gap", digest(variant).alias("remainder"))
    )
    window = Window.partitionBy("remainder").orderBy("gap", "left")
    deletion = F.first(F.when(delete_pos == 0, F.col("left"))).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    substitution = F.when(
        F.lag(delete_pos).over(window) == delete_pos, F.lag("left").over(window)
    )
    edges = deletion_index.select(
        "left", F.coalesce(deletion, substitution).alias("right")
    )
    return edges.filter(F.col("left") != F.col("right"))
