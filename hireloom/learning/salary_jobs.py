"""Training, backtesting and inference jobs for the salary model."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.salary import (
    exact_midpoint,
    has_positive_range,
    tolerant_midpoint,
)
from hireloom.learning.salary_model import (
    INPUT_COLUMNS,
    SalaryModel,
    fit_salary_model,
    predict_salaries,
)
from hireloom.learning.splits import TEST_FROM, is_posted_on_or_after, time_split
from hireloom.operators.lookup import Lookup
from hireloom.session import run_concurrently
from hireloom.storage.scratch import materialize
from hireloom.storage.table import Table

log = logging.getLogger(__name__)

BACKTEST_MONTHS = (date(2026, 7, 1), date(2026, 8, 1), date(2026, 9, 1))


@dataclass(frozen=True)
class PredictorReport:
    """Scored postings, with the test-set mean absolute error of the model and of a median baseline."""

    scored: DataFrame
    model_error: float | None
    baseline_error: float | None


def get_labelled_postings(raw: DataFrame) -> DataFrame:
    """Return the model inputs and ``salary_mid`` label for postings with a positive salary range."""
    labelled = raw.filter(has_positive_range())
    return labelled.select(
        "id", "job_posted_date", *INPUT_COLUMNS, exact_midpoint().alias("salary_mid")
    )


def train_predictor(
    raw: DataFrame, model_path: str, test_from: date = TEST_FROM
) -> PredictorReport:
    """Fit and save a model on the training split, then score all labelled postings with the reloaded model."""
    labelled = get_labelled_postings(raw).withColumn("split", time_split(test_from))
    model = fit_salary_model(labelled.filter("split = 'train'"), "salary_mid")
    if model:
        model_table = Table(raw.sparkSession, model_path)
        model.save(model_table)
        model = SalaryModel.load(model_table)
    scored = materialize(
        predict_salaries(model, labelled).select(
            "id", "split", "salary_mid", "predicted_salary"
        )
    )

    median = (
        scored.filter("split = 'train'")
        .select(F.percentile_approx("salary_mid", 0.5))
        .scalar()
    )
    test = scored.filter("split = 'test'").withColumn("median", median)
    errors = test.selectExpr(
        "avg(abs(predicted_salary - salary_mid))", "avg(abs(median - salary_mid))"
    ).first()
    log.info("mean absolute test error: model %s, median baseline %s", *errors)
    return PredictorReport(scored, *errors)


def backtest(
    raw: DataFrame, predictions: Table, months: Sequence[date] = BACKTEST_MONTHS
) -> DataFrame:
    """Run a monthly expanding-window backtest against a baseline of mean salary per role.

    ``months`` must be month start dates. ``predictions`` is overwritten with both predictions for every test posting.
    """
    if any(month.day != 1 for month in months):
        raise ValueError("a month is given by its first day")
    labelled = materialize(
        get_labelled_postings(raw).filter("job_posted_date IS NOT NULL")
    )
    folds = run_concurrently(
        raw.sparkSession,
        *(partial(_backtest_month, labelled, month) for month in months),
    )
    predictions.replace(
        reduce(DataFrame.union, (scored for _, scored in folds)),
        partition_by="month_start",
    )

    def compute_errors(month: date, train_rows: int) -> DataFrame:
        return (
            predictions.read()
            .filter(F.col("month_start") == month)
            .selectExpr(
                f"DATE '{month}' AS month_start",
                f"{train_rows}L AS train_rows",
                "count(*) AS test_rows",
                "avg(abs(baseline_salary - salary_mid)) AS baseline_error",
                "avg(abs(predicted_salary - salary_mid)) AS model_error",
            )
        )

    return reduce(
        DataFrame.union,
        (
            compute_errors(month, rows)
            for month, (rows, _) in zip(months, folds, strict=True)
        ),
    )


def fill_missing_salaries(raw: DataFrame) -> DataFrame:
    """Impute missing salaries with model predictions, flagging those rows with ``is_estimated``."""
    postings = raw.select(
        "id", *INPUT_COLUMNS, tolerant_midpoint().alias("stated_salary")
    )
    model = fit_salary_model(postings.filter("stated_salary > 0"), "stated_salary")
    imputed = predict_salaries(model, postings.filter("stated_salary IS NULL"))
    return imputed.unionByName(
        postings.filter("stated_salary IS NOT NULL"), allowMissingColumns=True
    ).selectExpr(
        "id",
        "job_title_short AS role",
        "stated_salary",
        "stated_salary IS NULL AS is_estimated",
        "coalesce(stated_salary, predicted_salary) AS filled_salary",
    )


def _backtest_month(labelled: DataFrame, month: date) -> tuple[int, DataFrame]:
    """Return the training row count and the month's postings with model and baseline predictions."""
    next_month = (month + timedelta(days=31)).replace(day=1)
    train = labelled.filter(~is_posted_on_or_after(month))
    test = labelled.filter(
        is_posted_on_or_after(month) & ~is_posted_on_or_after(next_month)
    )
    role_means = train.groupBy("job_title_short").agg(
        F.avg("salary_mid").alias("role_mean")
    )
    model, role_mean_lookup, (train_rows, overall_mean) = run_concurrently(
        labelled.sparkSession,
        lambda: fit_salary_model(train, "salary_mid"),
        lambda: Lookup(role_means, ["job_title_short"]),
        train.selectExpr("count(*)", "avg(salary_mid)").first,
    )
    return train_rows, role_mean_lookup.join(predict_salaries(model, test)).select(
        F.lit(month).alias("month_start"),
        "id",
        "salary_mid",
        F.coalesce("role_mean", F.lit(overall_mean)).alias("baseline_salary"),
        "predicted_salary",
    )
