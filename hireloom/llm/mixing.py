"""Mix sources to target weights using pivotal sampling, a form of dependent rounding (Deville and Tillé, 1998).

A source with a sampling rate of 1.3 contributes every document once, plus a second copy with
probability 0.3. Independent draws would deviate randomly from the target. Instead, pairs of undecided
documents exchange probability mass, measured in words, in unbiased random steps until one is fully
included or excluded. The other is paired again, first within a small group and then up a tree of groups.
Total mass is conserved, so each source's error is at most half the size of the document left at the root.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.llm.batches import text_or_empty
from hireloom.operators.lookup import Lookup
from hireloom.operators.numbering import with_position
from hireloom.storage.scratch import materialize

# Approximate number of documents per group. Above the first level, these are the undecided documents of child groups.
FAN_IN = 4096

# Fixed-point scale for probability mass, so that transfers are exact.
_UNITS_PER_WORD = 1 << 30


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(r"\S+"))


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``weights`` round-robin to sources in code-point order, nulls last."""
    sources_df = with_position(
        docs.select("source").distinct(), ["source"], "place", start=0
    )
    return sources_df.select(
        "source",
        F.lit(list(weights))[(F.col("place") % len(weights)).cast("int")].alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float,
    max_copies: int,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute each document's copy count, returning ``doc_id, source, size, source_size, target, copies, taken``.

    Sizes are word counts. A budget of ``volume`` times the total word count is split across sources by ``weight``.
    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed by weight.

    Null is treated as a regular source, and sources without a positive weight contribute nothing. A document with
    null text has size 0 and gets its source's base copy count. Rows with the same ``doc_id`` and ``source``
    (null-safe) count as one document. Other columns are ignored. The plan is deterministic for the given rows
    and seed, regardless of row order or partitioning.
    """
    sizes_df = materialize(
        docs.groupBy("doc_id", "source").agg(F.sum(word_count("text")).alias("size"))
    )
    targets_df = _compute_source_targets(sizes_df, weights, volume, max_copies)
    rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(max_copies)),
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "source")
    undecided_df = (
        Lookup(targets_df, ["source"], nulls_match=True)
        .join(sizes_df, spread_by="doc_id")
        .withColumns(
            {
                "copies": F.floor(rate),
                "mass": F.round(
                    (rate - F.floor(rate)) * F.col("size") * _UNITS_PER_WORD
                ).cast("bigint"),
                "ticket": doc_hash,
                "group": F.pmod(doc_hash, F.ceil(F.col("documents") / fan_in)),
            }
        )
        .drop("documents")
    )
    max_doc_count = targets_df.select(F.max("documents")).first()[0] or 0
    sampled_df = _sample_hierarchically(
        undecided_df, math.ceil(max_doc_count / fan_in), fan_in
    )
    copies = F.col("copies") + (
        F.col("mass") > F.col("size") * (_UNITS_PER_WORD // 2)
    ).cast("int")
    base_cols = "doc_id", "source", "size", "source_size", "target"
    return materialize(
        sampled_df.select(
            *base_cols, copies.alias("copies"), (copies * F.col("size")).alias("taken")
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count in ``plan``, preserving all columns."""
    copies_lookup = Lookup(
        plan.select("doc_id", "source", "copies"),
        ["doc_id", "source"],
        nulls_match=True,
    )
    joined_df = copies_lookup.join(
        docs.select("doc_id", "source", F.struct("*").alias("row")),
        spread_by="row.text",
    )
    return joined_df.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def pivotal_sample(
    mass: np.ndarray, capacity: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most one mass to 0 or ``capacity``, preserving the total and each expected value."""
    mass, undecided = mass.copy(), np.arange(len(mass))
    while (
        len(
            undecided := undecided[
                (mass[undecided] > 0) & (mass[undecided] < capacity[undecided])
            ]
        )
        > 1
    ):
        left_idx = undecided[:-1:2]
        right_idx = undecided[1::2]
        gain = np.minimum(capacity[left_idx] - mass[left_idx], mass[right_idx])
        loss = np.minimum(mass[left_idx], capacity[right_idx] - mass[right_idx])
        transfer = np.where(
            rng.random(len(left_idx)) * (gain + loss) < loss, gain, -loss
        )
        mass[left_idx] += transfer
        mass[right_idx] -= transfer
    return mass


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Return ``source, documents, source_size, target``. Sources aren't collected, since there may be millions."""
    totals_df = sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    source_weights_df = weights.groupBy(F.col("source").alias("weighted")).agg(
        F.sum("weight").alias("weight")
    )
    sources_df = materialize(
        totals_df.join(
            source_weights_df, F.col("source").eqNullSafe(F.col("weighted")), "left"
        )
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
        .withColumn("limit", F.col("source_size") * float(max_copies))
    )
    # Water-filling: raise the words per unit of weight until no additional source reaches its cap.
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > F.col("limit")
        num_capped, remaining_words, remaining_weight = sources_df.select(
            F.count_if(is_capped),
            F.sum("source_size") * float(volume)
            - F.sum(F.when(is_capped, F.col("limit")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not remaining_weight:
            break
        words_per_weight = remaining_words / remaining_weight
        prev_num_capped = num_capped
    return sources_df.select(
        *totals_df.columns,
        F.least(F.col("weight") * words_per_weight, "limit").alias("target"),
    )


def _sample_hierarchically(df: DataFrame, num_groups: int, fan_in: int) -> DataFrame:
    """Run pivotal sampling per source and group, then repeat on the undecided rows of every ``fan_in`` groups."""
    is_undecided = (F.col("mass") > 0) & (
        F.col("mass") < F.col("size") * _UNITS_PER_WORD
    )
    decided_dfs = []
    while True:
        sampled_df = df.groupBy("source", "group").applyInArrow(
            _make_pivotal_sampler(len(decided_dfs)), df.schema
        )
        if num_groups <= 1:
            return reduce(DataFrame.union, decided_dfs, sampled_df)
        sampled_df = materialize(sampled_df)
        decided_dfs.append(sampled_df.filter(~is_undecided))
        df = sampled_df.filter(is_undecided).withColumn(
            "group", F.expr(f"`group` DIV {fan_in}")
        )
        num_groups = math.ceil(num_groups / fan_in)


def _make_pivotal_sampler(level: int) -> Callable[[pa.Table], pa.Table]:
    """Build a per-group sampler. The ``ticket`` hash sets the row order and seed, so task retries are deterministic."""

    def sample_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("ticket")
        rng = np.random.default_rng([level, group["ticket"][0].as_py() % 2**64])
        mass = pivotal_sample(
            group["mass"].to_numpy(), group["size"].to_numpy() * _UNITS_PER_WORD, rng
        )
        return group.set_column(
            group.schema.get_field_index("mass"), group.field("mass"), pa.array(mass)
        )

    return sample_group
