"""Salary prediction from a posting's role, title, region and contract type.

The model is a ridge regression of log salary on binary features, so each feature has a multiplicative
effect. Every role, region and title word is a feature. Coefficients are stored in a DataFrame and fitted
by distributed conjugate gradient, so the vocabulary is never collected and can be arbitrarily large.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from hireloom.functions.text import WORD_PATTERN
from hireloom.operators.lookup import Lookup
from hireloom.session import cached, task_count
from hireloom.storage.scratch import materialize
from hireloom.storage.table import Table

INPUT_COLUMNS = ("job_title_short", "title", "location", "contract_type")

# Down-weight outliers, such as day rates and typos, more than this many IQRs outside the quartiles.
_OUTLIER_THRESHOLD = 3.0
_OUTLIER_WEIGHT = 0.01

# Equal to the weight of two postings: shrinks rare features while barely affecting common ones.
_L2_PENALTY = 2.0

# Stop when the squared gradient norm falls below this fraction of its initial value, or at the iteration limit.
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 30

# The region is the last comma-separated component of the location, regardless of the number of components.
_FEATURES_SQL = f"""array_union(
    array(
        concat('role=', coalesce(job_title_short, '')),
        concat('region=', coalesce(lower(trim(substring_index(location, ',', -1))), '')),
        concat('contract=', coalesce(lower(contract_type), ''))
    ),
    regexp_extract_all(lower(coalesce(title, '')), r'{WORD_PATTERN}', 0)
)"""


@dataclass(frozen=True)
class SalaryModel:
    """Feature coefficients (``trait, effect``), the mean and range of log salary, and the feature extraction SQL."""

    effects: DataFrame
    mean: float
    lowest: float
    highest: float
    traits: str = _FEATURES_SQL

    @classmethod
    def load(cls, table: Table) -> "SalaryModel":
        return cls(table.read(), **table.current().labels)

    def save(self, table: Table) -> None:
        table.replace(
            self.effects,
            labels={
                name: value for name, value in vars(self).items() if name != "effects"
            },
        )


def fit_salary_model(postings: DataFrame, salary_col: str) -> SalaryModel | None:
    """Fit a model to ``salary_col``, which must be positive. Return None if there is no training data."""
    examples = postings.select(*INPUT_COLUMNS, F.log(salary_col).alias("log_salary"))
    # Rounding to 1% steps keeps cardinality low, so exact quartiles need little memory.
    quartiles_sql = "percentile(rint(log_salary * 100) / 100, array(0.25, 0.75))"
    log_min, log_max, quartiles = examples.selectExpr(
        "min(log_salary)", "max(log_salary)", quartiles_sql
    ).first()
    if log_min is None:
        return None
    q1, q3 = quartiles
    margin = _OUTLIER_THRESHOLD * (q3 - q1) + 0.01
    weight = F.when(
        F.col("log_salary").between(q1 - margin, q3 + margin), 1.0
    ).otherwise(_OUTLIER_WEIGHT)
    # Group postings with identical inputs into cells. Partition by cell to sum its features without a shuffle.
    cells = (
        examples.groupBy(*INPUT_COLUMNS)
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * F.col("log_salary")).alias("total"),
        )
        .select(
            F.struct(*INPUT_COLUMNS).alias("cell"),
            "weight",
            "total",
            F.expr(_FEATURES_SQL).alias("traits"),
        )
        .repartition(task_count(postings.sparkSession), "cell")
        .sortWithinPartitions("cell")
    )
    with cached(
        cells.select(
            "cell", "weight", "total", F.posexplode("traits").alias("place", "trait")
        )
    ) as features:
        mean = (
            features.filter("place = 0")
            .selectExpr("sum(total) / sum(weight)")
            .first()[0]
        )
        return SalaryModel(_fit_effects(features, mean), mean, log_min, log_max)


def predict_salaries(model: SalaryModel | None, postings: DataFrame) -> DataFrame:
    """Add ``predicted_salary`` to ``postings``, whose rows must be distinct.

    Predictions are clipped to the salary range of the training data, and are null only if ``model`` is None.
    """
    if model is None:
        return postings.withColumn("predicted_salary", F.lit(None).cast("double"))
    effects = Lookup(model.effects, ["trait"]).join(
        postings.withColumn("trait", F.explode(F.expr(model.traits)))
    )
    log_prediction = F.zeroifnull(F.sum("effect")) + model.mean
    clipped = F.least(
        F.greatest(log_prediction, F.lit(model.lowest)), F.lit(model.highest)
    )
    return effects.groupBy(*postings.columns).agg(
        F.exp(clipped).alias("predicted_salary")
    )


def _fit_effects(features: DataFrame, mean: float) -> DataFrame:
    """Solve the normal equations with the conjugate gradient variant of Chronopoulos and Gear (1989).

    ``proposal`` is the preconditioned residual: a feature's backfitting update, or regularized mean residual.
    Applying it directly would overshoot for co-occurring features, so each iteration makes one pass to compute
    the matrix-vector product (``response``) and the two inner products that determine the step size.
    """
    state = materialize(
        features.groupBy("trait").agg(
            (F.sum("weight") + _L2_PENALTY).alias("support"),
            F.sum(F.col("total") - F.col("weight") * mean).alias("residual"),
        )
    ).withColumns(dict.fromkeys(["effect", "direction", "pull"], F.lit(0.0)))
    update = F.col("residual") / F.col("support")
    update_lookup = Lookup(state.select("trait", update.alias("proposal")), ["trait"])
    cell_total = F.col("weight") * F.sum("proposal").over(Window.partitionBy("cell"))
    squared_norms, step_size = [], 1.0
    while len(squared_norms) < _MAX_ITERATIONS:
        joined = update_lookup.with_values(
            state.select("trait", update.alias("proposal"))
        ).join(features)
        with_response = (
            state.withColumn("response", _L2_PENALTY * update)
            .unionByName(
                joined.select("trait", cell_total.alias("response")),
                allowMissingColumns=True,
            )
            .groupBy("trait")
            .agg(
                *(F.sum(name).alias(name) for name in [*state.columns[1:], "response"])
            )
        )
        observation = Observation()
        inner_products = (
            F.sum(update * F.col(name)).alias(name) for name in ("residual", "response")
        )
        with_response = materialize(with_response.observe(observation, *inner_products))
        squared_norm = observation.get["residual"]
        curvature = observation.get["response"]
        if squared_norm < 1e-12:
            break
        momentum = squared_norm / squared_norms[-1] if squared_norms else 0.0
        step_size = squared_norm / (curvature - momentum * squared_norm / step_size)
        state = _apply_gradient_step(with_response, update, momentum, step_size)
        squared_norms.append(squared_norm)
        if squared_norm < _TOLERANCE * squared_norms[0]:
            break
    return state.select("trait", "effect")


def _apply_gradient_step(
    state: DataFrame, update: Column, momentum: float, step_size: float
) -> DataFrame:
    direction = update + momentum * F.col("direction")
    matvec = F.col("response") + momentum * F.col("pull")
    updated = {
        "effect": F.col("effect") + step_size * direction,
        "residual": F.col("residual") - step_size * matvec,
    }
    return state.withColumns(updated | {"direction": direction, "pull": matvec}).drop(
        "response"
    )
