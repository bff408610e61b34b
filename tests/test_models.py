"""Model tests: exact models are compared with brute-force results, and the rest are evaluated on held-out data."""

import math
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean

import pytest

from querywake.catalog import learning
from querywake.catalog.defaults import FORECAST_FROM, TRAIN_UNTIL
from querywake.models.evaluation import compute_calibration
from querywake.models.forecast import forecast_interest
from querywake.models.position_effects import fit_position_decay
from querywake.schemas import QUERY_CATEGORIES
from tests.compare import assert_same_rows, collect_rows, run_sql, create_df
from tests.logs import (
    generate_edge_case_log,
    make_click,
    create_input_df,
    create_input_tables,
    make_query,
    result,
    write_input_tables,
)

# For each model, select the example ID, label, training-set flag and grouping key of a simple baseline model.
TRAINING_EXAMPLES_SQL = {
    learning.click_probability_model: f"""
        SELECT result_id, result_id IN (SELECT result_id FROM click_events), submitted_at < '{TRAIN_UNTIL}', rank
        FROM search_results JOIN queries USING (query_id)""",
    learning.abandonment_model: f"""
        SELECT query_id, query_id NOT IN (SELECT query_id FROM click_events), submitted_at < '{TRAIN_UNTIL}',
               query_category
        FROM queries WHERE result_count > 0""",
}


def log_loss(predictions):
    return -fmean(
        math.log(probability if label else 1 - probability)
        for label, probability in predictions
    )


def mean_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: fmean(values) for key, values in groups.items()}


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_position_click_model_matches_reference_em_implementation(
    spark, request, tables
):
    folder = request.getfixturevalue(f"{tables}_folder")
    sql = """SELECT query_text_normalized, url, rank, result_id IN (SELECT result_id FROM click_events)
             FROM search_results JOIN queries USING (query_id)"""
    impressions = [
        ((text, url), rank, clicked)
        for text, url, rank, clicked in collect_rows(run_sql(folder, sql))
    ]

    def posterior(clicked, prior, other_prior):
        return 1.0 if clicked else prior * (1 - other_prior) / (1 - prior * other_prior)

    attractiveness, examination = defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)
    for _ in range(10):
        attractiveness, examination = (
            mean_by_key(
                (pair, posterior(clicked, attractiveness[pair], examination[rank]))
                for pair, rank, clicked in impressions
            ),
            mean_by_key(
                (rank, posterior(clicked, examination[rank], attractiveness[pair]))
                for pair, rank, clicked in impressions
            ),
        )
    ranks = [rank for _, rank, _ in impressions]
    mean_attractiveness = mean_by_key(
        (rank, attractiveness[pair]) for pair, rank, _ in impressions
    )
    expected = [
        (rank, ranks.count(rank), examination[rank], mean_attractiveness[rank])
        for rank in examination
    ]
    assert_same_rows(learning.position_click_model(spark, folder), expected)


@pytest.mark.parametrize(
    ("clicks_per_rank", "fit"),
    [
        ([8, 4, 2, 0], (3, 0.5, math.log(2))),
        ([3, 3, 3], (3, 3 / 16, 0.0)),
        ([5, 0], (1, None, None)),
    ],
)
def test_position_decay_recovers_an_exact_curve(spark, clicks_per_rank, fit):
    click_counts = dict(enumerate(clicks_per_rank, start=1))
    results = [
        result(100 * rank + n, 1, rank=rank) for rank in click_counts for n in range(16)
    ]
    clicks = [
        make_click(100 * rank + n, 1, result_id=100 * rank)
        for rank in click_counts
        for n in range(click_counts[rank])
    ]
    log = create_input_tables(
        spark, queries=[make_query(1)], search_results=results, click_events=clicks
    )
    assert_same_rows(
        fit_position_decay(log.queries, log.search_results, log.click_events),
        [(None, *fit)],
    )


@pytest.mark.parametrize(
    ("model", "bar"),
    [(learning.click_probability_model, 0.9), (learning.abandonment_model, 0.98)],
)
def test_models_outperform_baselines_on_holdout_set(spark, sample_folder, model, bar):
    examples = collect_rows(run_sql(sample_folder, TRAINING_EXAMPLES_SQL[model]))
    training = [
        (group, label) for _, label, is_training, group in examples if is_training
    ]
    holdout = [
        (group, label) for _, label, is_training, group in examples if not is_training
    ]
    overall_rate = fmean(label for _, label in training)
    group_rates = mean_by_key(training)

    loss = log_loss(
        (label, probability)
        for _, label, probability in collect_rows(model(spark, sample_folder))
    )
    assert loss <= bar * log_loss((label, overall_rate) for _, label in holdout)
    assert loss < log_loss(
        (label, group_rates.get(group) or overall_rate) for group, label in holdout
    )


@pytest.mark.parametrize(
    ("model", "key"),
    [
        (learning.click_probability_model, "result_id"),
        (learning.abandonment_model, "query_id"),
    ],
)
def test_all_holdout_rows_are_scored_without_label_leakage(spark, tmp_path, model, key):
    tables = generate_edge_case_log(seed=2)
    folder = write_input_tables(tmp_path / "whole", **tables)
    scored = collect_rows(model(spark, folder))
    holdout_labels = {
        row[0]: row[1]
        for row in collect_rows(run_sql(folder, TRAINING_EXAMPLES_SQL[model]))
        if not row[2]
    }
    assert_same_rows([row[:2] for row in scored], list(holdout_labels.items()))
    assert all(0 < probability < 1 for *_, probability in scored)

    tables["click_events"] = [
        row for row in tables["click_events"] if row[key] not in holdout_labels
    ]
    scored_without_clicks = collect_rows(
        model(spark, write_input_tables(tmp_path / "blind", **tables))
    )
    assert {row[0]: row[2] for row in scored_without_clicks} == {
        row[0]: row[2] for row in scored
    }


@pytest.mark.parametrize(
    "model", [*TRAINING_EXAMPLES_SQL, learning.query_category_classifier]
)
def test_models_handle_empty_training_set(spark, tmp_path, model):
    folder = write_input_tables(
        tmp_path, queries=[make_query(1)], search_results=[result(1, 1)]
    )
    ((_, _, prediction),) = collect_rows(model(spark, folder))
    assert prediction in QUERY_CATEGORIES or prediction == pytest.approx(0.5)


def test_calibration_compares_predicted_and_observed_rates_per_bin(spark):
    predictions = [
        (False, 0.01),
        (False, 0.2),
        (True, 0.24),
        (True, 0.75),
        (False, 0.999999),
    ]
    bins = {0.0: predictions[:3], 0.75: predictions[3:]}
    expected = [
        (
            lower_bound,
            len(rows),
            fmean(p for _, p in rows),
            fmean(label for label, _ in rows),
            log_loss(rows),
        )
        for lower_bound, rows in bins.items()
    ]
    actual = compute_calibration(
        create_df(spark, "outcome boolean, p double", predictions),
        "outcome",
        "p",
        bands=4,
    )
    assert_same_rows(actual, expected)


def test_abandonment_probabilities_are_calibrated(spark, sample_folder):
    bins = collect_rows(learning.abandonment_calibration(spark, sample_folder))
    calibration_errors = [
        abs(predicted - observed) for _, _, predicted, observed, _ in bins
    ]
    assert (
        fmean(calibration_errors, weights=[row_count for _, row_count, *_ in bins])
        < 0.05
    )


def test_category_classifier_meets_holdout_accuracy_threshold(spark, sample_folder):
    predictions = collect_rows(learning.query_category_classifier(spark, sample_folder))
    assert (
        fmean(
            predicted == label
            for _, label, predicted in predictions
            if label in QUERY_CATEGORIES
        )
        >= 0.85
    )


def test_predicted_category_depends_only_on_query_text(spark, awkward_folder):
    sql = f"""SELECT query_id, query_text_normalized FROM queries
              WHERE (submitted_at < '{TRAIN_UNTIL}' AND query_category IN {QUERY_CATEGORIES}) IS NOT TRUE"""
    texts = dict(collect_rows(run_sql(awkward_folder, sql)))
    predictions = collect_rows(
        learning.query_category_classifier(spark, awkward_folder)
    )
    assert sorted(query_id for query_id, *_ in predictions) == sorted(texts)
    assert all(predicted in QUERY_CATEGORIES for *_, predicted in predictions)
    assert len(
        {(texts[query_id], predicted) for query_id, _, predicted in predictions}
    ) == len(set(texts.values()))


def test_forecast_outperforms_historical_mean_baseline(spark, sample_folder):
    sql = f"""SELECT term, avg(value)
              FROM (SELECT term, day, avg(interest) AS value FROM term_interest GROUP BY ALL)
              WHERE day < '{FORECAST_FROM}' GROUP BY ALL HAVING count(value) >= 28"""
    historical_means = dict(collect_rows(run_sql(sample_folder, sql)))
    forecasts = collect_rows(learning.term_interest_forecast(spark, sample_folder))
    assert sorted(term for term, *_ in forecasts) == sorted(list(historical_means) * 7)

    with_actuals = [
        (term, actual, forecast)
        for term, _, actual, forecast in forecasts
        if actual is not None
    ]
    mae = fmean(abs(forecast - actual) for _, actual, forecast in with_actuals)
    assert mae <= 0.6 * fmean(
        abs(historical_means[term] - actual) for term, actual, _ in with_actuals
    )


def test_forecast_stays_in_range_and_ignores_future_values(spark):
    start = date(2025, 2, 1)
    series = {
        "soaring": {
            -days_ago: max(0, 110 - 10 * days_ago) for days_ago in range(1, 29)
        },
        "crashing": {
            -days_ago: min(100, 10 * days_ago - 10) for days_ago in range(1, 29)
        },
        "long gone": {-days_ago: 40 for days_ago in range(5000, 5028)},
        "too new": {-days_ago: 40 for days_ago in range(1, 28)} | {-28: None},
    }

    def run_forecast(future_value):
        rows = [
            {"term": term, "day": start + timedelta(days=offset), "interest": value}
            for term, values in series.items()
            for offset, value in (values | {0: future_value}).items()
        ]
        return forecast_interest(
            create_input_df(spark, "term_interest", rows), start, days=1
        ).drop("day")

    for future_value in (None, 77):
        expected = {"soaring": 100.0, "crashing": 0.0, "long gone": 40.0}
        assert_same_rows(
            run_forecast(future_value),
            [(term, future_value, value) for term, value in expected.items()],
        )
