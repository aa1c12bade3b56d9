"""Entry points that train and apply models on a data directory. Models are saved to the shared scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.learning import salary_jobs
from hireloom.learning.forecast import forecast_volume
from hireloom.learning.pay_index import pay_indices
from hireloom.learning.role_model import classify_roles
from hireloom.models.staging import read_staged
from hireloom.sources.datasets import RAW_POSTINGS
from hireloom.storage.scratch import scratch_folder
from hireloom.storage.table import publish_scratch_table, create_scratch_table


def salary_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the salary model on earlier postings and score every posting with a positive salary range."""
    postings = RAW_POSTINGS.read_spread(spark, data_dir)
    return salary_jobs.train_predictor(
        postings, scratch_folder(spark, "salary_model")
    ).scored


def salary_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the salary model with monthly retraining against a role-average baseline."""
    return salary_jobs.backtest(
        RAW_POSTINGS.read(spark, data_dir),
        create_scratch_table(spark, "backtest_predictions"),
    )


def impute_missing_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a salary table with missing values imputed and flagged as estimates."""
    return publish_scratch_table(
        salary_jobs.fill_missing_salaries(RAW_POSTINGS.read(spark, data_dir)),
        "filled_salaries",
    )


def role_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every posting's role from its title and description."""
    return classify_roles(
        RAW_POSTINGS.read_spread(spark, data_dir), scratch_folder(spark, "role_model")
    ).classified


def hiring_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each role's weekly posting volume four weeks ahead, alongside the actuals."""
    return forecast_volume(read_staged(spark, data_dir))


def role_region_pay_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each role and region on pay, controlling for the other factor."""
    return pay_indices(read_staged(spark, data_dir))
