"""Decomposition of pay into role and region effects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.salary import exact_midpoint, has_positive_range
from hireloom.operators.lookup import Lookup, fits_broadcast
from hireloom.storage.scratch import materialize

BACKFIT_ITERATIONS = 10


def pay_indices(staged: DataFrame, sweeps: int = BACKFIT_ITERATIONS) -> DataFrame:
    """Estimate a multiplicative pay index for each role and region, controlling for the other factor.

    Backfitting decomposes log pay into a role effect and a region effect: each of the ``sweeps`` iterations
    sets every role's effect to its mean residual, then does the same for regions. The postings are scanned
    once and aggregated into one cell per role and region, and the iterations use only those cells.
    """
    salary_cols = ("minimum_salary", "maximum_salary")
    cells = materialize(
        staged.filter(
            F.expr("role IS NOT NULL AND region != ''")
            & has_positive_range(*salary_cols)
        )
        .groupBy("role", "region")
        .agg(
            F.count("*").alias("n"),
            F.avg(F.log(exact_midpoint(*salary_cols))).alias("log_pay"),
        )
    )
    fit = (
        _fit_with_broadcast
        if fits_broadcast(cells.groupBy("role").count())
        else _fit_with_salting
    )
    fitted = fit(cells, sweeps)

    # Every role effect absorbs the overall mean, so subtract it once at the end.
    overall_mean = cells.selectExpr("sum(n * log_pay) / sum(n)").scalar()
    effects = fitted.withColumn(
        "role_effect", F.col("role_effect") - overall_mean
    ).selectExpr(
        "n",
        "stack(2, 'role', role, role_effect, 'region', region, region_effect) AS (factor, member, effect)",
    )
    return effects.groupBy("factor", "member").agg(
        F.sum("n").alias("postings"), F.exp(F.max("effect")).alias("pay_index")
    )


def _fit_with_broadcast(cells: DataFrame, sweeps: int) -> DataFrame:
    """Backfit with broadcast role effects so that all iterations reuse one shuffle.

    Each region's window partition holds at most one cell per role.
    """
    by_region = cells.repartition("region")
    region_window = Window.partitionBy("region")
    region_effect = _residual_total("role_effect").over(region_window) / F.sum(
        "n"
    ).over(region_window)
    fitted = cells.withColumn("region_effect", F.lit(0.0))
    for _ in range(sweeps):
        role_effects = F.broadcast(_estimate_effects(fitted, "role", "region"))
        fitted = by_region.join(role_effects, "role").withColumn(
            "region_effect", region_effect
        )
    return fitted


def _fit_with_salting(cells: DataFrame, sweeps: int) -> DataFrame:
    """Backfit with salted joins for skewed roles and regions, materializing each step's effects to truncate lineage."""
    fitted = cells.withColumn("region_effect", F.lit(0.0))
    for _ in range(sweeps):
        role_effects = Lookup(
            materialize(_estimate_effects(fitted, "role", "region")), ["role"]
        )
        region_effects = Lookup(
            materialize(_estimate_effects(role_effects.join(cells), "region", "role")),
            ["region"],
        )
        fitted = region_effects.join(cells)
    return role_effects.join(fitted, spread_by="region", keys_from=cells)


def _estimate_effects(fitted: DataFrame, factor: str, other_factor: str) -> DataFrame:
    return fitted.groupBy(factor).agg(
        (_residual_total(f"{other_factor}_effect") / F.sum("n")).alias(
            f"{factor}_effect"
        )
    )


def _residual_total(effect_col: str) -> Column:
    return F.sum(F.col("n") * (F.col("log_pay") - F.col(effect_col)))
