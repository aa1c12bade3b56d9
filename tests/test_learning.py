"""Tests for the ML models: test-set accuracy, data leakage and edge-case inputs."""

import math
import random
import re
from collections import defaultdict
from datetime import date
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from hireloom.functions.expected_sql import REGION
from hireloom.learning import queries, salary_jobs
from hireloom.learning.forecast import FORECAST_FROM, forecast_volume
from hireloom.learning.role_model import classify_roles, predict_roles
from hireloom.learning.salary_model import fit_salary_model, predict_salaries
from hireloom.learning.splits import TEST_FROM, is_posted_on_or_after
from hireloom.models.staging import read_staged
from hireloom.session import session_settings
from hireloom.settings import BROADCAST_BYTES
from hireloom.sources.datasets import RAW_POSTINGS
from hireloom.storage.table import Table
from tests.builders import at, make_dataframe, make_salary_fields, make_posting
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows, values


@pytest.fixture
def sample(spark, sample_dir):
    return RAW_POSTINGS.read(spark, sample_dir)


@pytest.fixture
def awkward(spark, awkward_dir):
    return RAW_POSTINGS.read(spark, awkward_dir)


def test_salary_predictor_beats_median_baseline(sample, tmp_path):
    report = salary_jobs.train_predictor(sample, str(tmp_path / "model"))
    rows = report.scored.collect()
    test_rows = [r for r in rows if r.split == "test"]
    train_median = median(r.salary_mid for r in rows if r.split == "train")
    assert report.model_error == pytest.approx(
        mean(abs(row.predicted_salary - row.salary_mid) for row in test_rows)
    )
    assert report.baseline_error == pytest.approx(
        mean(abs(train_median - row.salary_mid) for row in test_rows), rel=0.01
    )
    assert report.model_error < 0.7 * report.baseline_error


def test_held_out_salaries_do_not_leak_into_training(awkward, tmp_path):
    inflated_df = awkward.withColumn(
        "salary_max",
        F.col("salary_max") * F.when(is_posted_on_or_after(TEST_FROM), 9).otherwise(1),
    )
    original_predictions, inflated_predictions = (
        values(
            salary_jobs.train_predictor(raw_df, str(tmp_path / name)).scored,
            "id",
            "predicted_salary",
        )
        for name, raw_df in [("first", awkward), ("second", inflated_df)]
    )
    assert_same_rows(original_predictions, inflated_predictions)
    assert (
        len(original_predictions)
        == awkward.filter("salary_min > 0 AND salary_max > 0").count()
    )
    assert all(0 < salary < math.inf for _, salary in original_predictions)


def test_salary_model_is_independent_of_partitioning(spark):
    tied_feature_rows = [
        make_posting(
            n, title=f"word{n}", **make_salary_fields(20_000 + n * 7919 % 9_000)
        )
        for n in range(1_000)
    ]
    postings_df = salary_jobs.get_labelled_postings(
        make_dataframe(spark, RAW_POSTINGS, tied_feature_rows)
    )
    models = [
        fit_salary_model(postings_df.repartition(num_partitions), "salary_mid")
        for num_partitions in (1, 5)
    ]
    assert_same_rows(
        *(
            values(predict_salaries(model, postings_df), "id", "predicted_salary")
            for model in models
        )
    )


def test_backtest_stores_predictions_and_beats_role_average(spark, sample, tmp_path):
    predictions_table = Table(spark, str(tmp_path))
    metrics_df = salary_jobs.backtest(sample, predictions_table)
    assert all(
        month.model_error < month.baseline_error for month in metrics_df.collect()
    )
    assert values(predictions_table.read().groupBy("month_start").count()) == values(
        metrics_df, "month_start", "test_rows"
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_backtest_counts_and_baseline(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    expected_sql = " UNION ALL ".join(f"""(
        WITH labelled AS (
            SELECT job_title_short AS role, date_trunc('month', job_posted_date) AS month,
                   (salary_min + salary_max) / 2 AS salary
            FROM raw_postings WHERE salary_min > 0 AND salary_max > 0
        ),
        train AS (FROM labelled WHERE month < '{month}')
        SELECT DATE '{month}' AS month_start, (SELECT count(*) FROM train) AS train_rows, count(*) AS test_rows,
               avg(abs(salary - coalesce(role_mean, (SELECT avg(salary) FROM train)))) AS baseline_error
        FROM labelled LEFT JOIN (SELECT role, avg(salary) AS role_mean FROM train GROUP BY role) USING (role)
        WHERE month = '{month}')""" for month in salary_jobs.BACKTEST_MONTHS)
    actual_df = queries.salary_model_backtest(spark, data_dir).filter(
        "isnull(model_error) = isnull(baseline_error)"
    )
    assert_matches_sql(actual_df.drop("model_error"), expected_sql, data_dir)


def test_imputed_salaries_are_close_to_masked_values(sample):
    is_masked = F.crc32("id") % 5 == 0
    masked_df = sample.withColumns(
        {name: F.when(~is_masked, F.col(name)) for name in ("salary_min", "salary_max")}
    )
    ground_truth_df = salary_jobs.get_labelled_postings(sample).filter(is_masked)
    pairs = values(
        salary_jobs.fill_missing_salaries(masked_df).join(ground_truth_df, "id"),
        "filled_salary",
        "salary_mid",
    )
    assert median(abs(estimate / salary - 1) for estimate, salary in pairs) < 0.15


def make_thousand_role_postings(spark, senior_premium=1.0):
    """Generate 150 postings for each of 1,000 roles, two days apart. The last 30 per role have null salaries."""
    base_salary_sql = f"20000 * exp(id % 1000 * 7919 % 1000 / 600) * if(id % 7 = 0, {senior_premium}, 1)"
    salary_sql = (
        f"if(id < 120000, {base_salary_sql} * (0.9 + pmod(hash(id), 20) / 100), NULL)"
    )
    return spark.range(150_000).selectExpr(
        "string(id) AS id",
        "concat('role ', id % 1000) AS job_title_short",
        "concat(if(id % 7 = 0, 'Senior ', ''), 'job', id % 1000) AS title",
        "concat('Town, Region ', id % 37) AS location",
        "'full_time' AS contract_type",
        "to_timestamp_ntz(DATE '2026-02-01' + int(id DIV 1000 * 2)) AS job_posted_date",
        f"{salary_sql} AS salary_min",
        f"{salary_sql} AS salary_max",
    )


def test_backtest_beats_role_average_with_high_cardinality_roles(spark, tmp_path):
    monthly_metrics = salary_jobs.backtest(
        make_thousand_role_postings(spark, senior_premium=1.4),
        Table(spark, str(tmp_path)),
    ).collect()
    assert [month.model_error < month.baseline_error for month in monthly_metrics] == [
        True
    ] * 3


def test_imputation_matches_role_medians_with_high_cardinality_roles(spark):
    raw_df = make_thousand_role_postings(spark)
    imputed_median = F.median(F.when(F.col("is_estimated"), F.col("filled_salary")))
    ratios_df = (
        salary_jobs.fill_missing_salaries(raw_df)
        .groupBy("role")
        .agg(imputed_median / F.median("stated_salary"))
    )
    assert [ratio for _, ratio in ratios_df.collect()] == pytest.approx(
        [1] * 1000, abs=0.1
    )


def test_role_classifier_handles_large_vocabulary(spark, tmp_path):
    rng = random.Random(0)

    def make_random_posting(posting_id):
        role = rng.randrange(150)
        noise = " ".join(f"w{int(rng.paretovariate(0.3))}" for _ in range(20))
        text_fields = {"title": f"t{role}x{rng.randrange(40)}", "description": noise}
        return make_posting(
            posting_id,
            job_title_short=f"r{role}",
            job_posted_date=None if posting_id % 10 else at(1),
            **text_fields,
        )

    postings_df = make_dataframe(
        spark, RAW_POSTINGS, map(make_random_posting, range(20_000))
    ).repartition(8)
    assert classify_roles(postings_df, str(tmp_path)).test_accuracy > 0.85
    assert (
        Table(spark, str(tmp_path)).read().filter("term IN ('w1', 'w2', 'w3')").count()
        < 10
    )


def test_only_missing_salaries_are_imputed(spark):
    def impute_salaries(*postings):
        imputed_df = salary_jobs.fill_missing_salaries(
            make_dataframe(spark, RAW_POSTINGS, postings)
        )
        return values(imputed_df, "id", "is_estimated", "filled_salary")

    unlabelled_postings = [make_posting(1), make_posting(2, **make_salary_fields(-5))]
    assert impute_salaries(*unlabelled_postings) == [
        ("1", True, None),
        ("2", False, -5),
    ]
    expected = [("1", True, pytest.approx(70)), ("2", False, -5), ("3", False, 70)]
    assert (
        impute_salaries(*unlabelled_postings, make_posting(3, salary_max=70.0))
        == expected
    )


def test_role_classifier_is_accurate_and_saved_model_reproduces_predictions(
    spark, sample, tmp_path
):
    report = classify_roles(sample, str(tmp_path / "model"))
    test_rows = report.classified.filter("split = 'test'").collect()
    assert report.test_accuracy == pytest.approx(
        mean(row.predicted_role == row.role for row in test_rows)
    )
    assert report.test_accuracy > 0.6
    predictions_df = predict_roles(
        Table(spark, str(tmp_path / "model")),
        sample.select("id", "title", "description"),
    )
    assert values(predictions_df, "id", "predicted_role") == values(
        report.classified, "id", "predicted_role"
    )


def test_role_classifier_predicts_only_training_labels(awkward, tmp_path):
    role = F.when(is_posted_on_or_after(TEST_FROM), "only held out").otherwise(
        F.col("job_title_short")
    )
    rows = classify_roles(
        awkward.withColumn("job_title_short", role), str(tmp_path / "model")
    ).classified.collect()
    assert len(rows) == awkward.count()
    assert {row.predicted_role for row in rows} <= {
        row.role for row in rows if row.split == "train"
    }
    assert all((row.split == "unlabelled") == (row.role is None) for row in rows)


@pytest.mark.parametrize("role", [None, "baker"])
def test_role_classifier_with_at_most_one_training_example(spark, tmp_path, role):
    postings_df = make_dataframe(
        spark,
        RAW_POSTINGS,
        [make_posting(1, job_title_short=role), make_posting(2, title="Chef")],
    )
    assert values(
        classify_roles(postings_df, str(tmp_path / "model")).classified,
        "predicted_role",
    ) == [role, role]


def make_word_weight_model(spark, model_dir, weights):
    model = Table(spark, str(model_dir))
    terms_sql = "array_distinct(concat(array(''), split(concat_ws(' ', title, description), ' ')))"
    model.replace(
        spark.createDataFrame(weights, "term string, role string, votes bigint"),
        labels={"terms": terms_sql},
    )
    return model


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 15_000])
def test_term_shared_by_many_roles_does_not_fan_out_shuffle(
    spark, tmp_path, capsys, broadcast_bytes
):
    weights = [("team", f"r{n}", 1) for n in range(100)] + [
        (f"w{n}", f"r{n % 100}", 1) for n in range(500)
    ]
    postings_df = spark.range(500).selectExpr(
        "'p' || id AS id", "'w' || id AS title", "'team' AS description"
    )
    with session_settings(spark, {BROADCAST_BYTES.key: str(broadcast_bytes)}):
        predictions_df = predict_roles(
            make_word_weight_model(spark, tmp_path, [("", "r0", 0), *weights]),
            postings_df,
        )
        assert_same_rows(
            predictions_df.collect(), [(f"p{n}", f"r{n % 100}") for n in range(500)]
        )
    predictions_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) <= 2 * 500


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 30_000, -1])
def test_predictions_use_all_weights_at_any_broadcast_threshold(
    spark, tmp_path, large_plans, broadcast_bytes
):
    rng = random.Random(0)
    roles = [f"{prefix}{n}" for prefix in "aZé" for n in range(200)]
    # Small weights produce many tied scores, including ties at zero.
    weights = {
        f"w{n}": {role: rng.randrange(3) for role in rng.sample(roles, n % 12)}
        for n in range(300)
    }
    weights[""] = {"a100": 0}

    def make_random_text():
        return (
            " ".join(f"w{int(rng.paretovariate(0.3))}" for _ in range(rng.randrange(5)))
            or None
        )

    postings = [
        (rng.choice([None, *range(1500)]), make_random_text(), make_random_text())
        for _ in range(2000)
    ]
    scores_by_id = {posting_id: defaultdict(int) for posting_id, *_ in postings}
    for posting_id, *texts in postings:
        for word in {"", *" ".join(filter(None, texts)).split()}:
            for role, weight in weights.get(word, {}).items():
                scores_by_id[posting_id][role] += weight
    expected = [
        (posting_id, max(sorted(scores), key=scores.get))
        for posting_id, scores in scores_by_id.items()
    ]

    model = make_word_weight_model(
        spark,
        tmp_path,
        [
            (word, *role_weight)
            for word in weights
            for role_weight in weights[word].items()
        ],
    )
    with session_settings(spark, {BROADCAST_BYTES.key: str(broadcast_bytes)}):
        predictions_df = predict_roles(
            model,
            spark.createDataFrame(postings, "id int, title string, description string"),
        )
        assert_same_rows(predictions_df.collect(), expected)


def test_forecast_beats_naive_baseline_without_lookahead(spark, sample_dir):
    forecast_df = queries.hiring_forecast(spark, sample_dir)
    error_exprs = [
        f"sum(abs({column} - actual_postings))"
        for column in ("forecast_postings", "last_week_postings")
    ]
    forecast_error, naive_error = forecast_df.selectExpr(*error_exprs).first()
    assert forecast_error < naive_error

    history_only_forecast_df = forecast_volume(
        read_staged(spark, sample_dir).filter(~is_posted_on_or_after(FORECAST_FROM))
    )
    assert_same_rows(
        history_only_forecast_df.drop("actual_postings").collect(),
        forecast_df.drop("actual_postings").collect(),
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_forecast_rows_and_counts(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    expected_sql = f"""
        SELECT job_title_short AS role, DATE '{FORECAST_FROM}' + days AS week_start,
               count(*) FILTER (week = DATE '{FORECAST_FROM}' + days) AS actual_postings,
               count(*) FILTER (week = DATE '{FORECAST_FROM}' - 7) AS last_week_postings
        FROM (SELECT *, date_trunc('week', job_posted_date) AS week, unnest([0, 7, 14, 21]) AS days FROM raw_postings)
        GROUP BY role, days HAVING role IS NOT NULL AND min(week) < '{FORECAST_FROM}'
    """
    forecast_df = queries.hiring_forecast(spark, data_dir).filter(
        "forecast_postings BETWEEN 0 AND 1e9"
    )
    assert_matches_sql(forecast_df.drop("forecast_postings"), expected_sql, data_dir)


def test_forecast_rejects_non_monday_start_date(spark, empty_dir):
    with pytest.raises(ValueError, match="Monday"):
        forecast_volume(read_staged(spark, empty_dir), date(2026, 9, 1))


@pytest.mark.parametrize(
    "fixtures",
    [["sample_dir"], ["awkward_dir", "large_plans"], ["empty_dir"]],
    ids="-".join,
)
def test_pay_indices_match_row_level_backfitting(request, spark, fixtures):
    data_dir, *_ = map(request.getfixturevalue, fixtures)
    centred_pay_sql = f"""
        SELECT job_title_short AS role, {REGION} AS region, ln((salary_min + salary_max) / 2) AS pay,
               pay - avg(pay) OVER () AS centred_pay
        FROM raw_postings WHERE role IS NOT NULL AND region != '' AND salary_min > 0 AND salary_max > 0
    """
    postings = fetch_sql_rows(centred_pay_sql, data_dir)
    effects = defaultdict(float)
    expected = {}
    for factor, other_factor in [("role", "region"), ("region", "role")] * 10:
        residuals_by_level = defaultdict(list)
        for row in postings:
            residuals_by_level[factor, row[factor]].append(
                row["centred_pay"] - effects[other_factor, row[other_factor]]
            )
        for level, residuals in residuals_by_level.items():
            effects[level] = mean(residuals)
            expected[level] = (*level, len(residuals), math.exp(effects[level]))
    assert_same_rows(
        queries.role_region_pay_index(spark, data_dir).collect(), expected.values()
    )
