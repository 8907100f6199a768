"""Tests for model quality on held-out data and for data leakage."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from starloom import jobs
from starloom.operators.regression import fit_logistic_regression
from tests.awkward_sources import SUBJECTS, generate_edge_case_tables
from tests.support import make_df, parse_timestamp, collect_sorted_rows, write_sources


@pytest.fixture(scope="module")
def source_dir(data_dir):
    return str(data_dir / "sf0.1")


def compute_auc(predictions_df, label_col):
    predictions = predictions_df.toPandas()
    assert predictions.probability.between(0, 1).all()
    ranks = predictions.probability.rank()
    positive_count = predictions[label_col].sum()
    return (ranks[predictions[label_col]].mean() - (positive_count + 1) / 2) / (
        len(predictions) - positive_count
    )


def test_withdrawal_model_meets_auc_threshold(spark, source_dir):
    assert (
        compute_auc(jobs.predict_child_withdrawal(spark, source_dir), "withdrew")
        >= 0.65
    )


def test_visit_failure_model_meets_auc_threshold(spark, source_dir):
    assert compute_auc(jobs.predict_visit_failure(spark, source_dir), "failed") >= 0.68


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_incident_classifier_meets_accuracy_threshold(spark, data_dir, scale):
    predictions = jobs.classify_incident_type(spark, str(data_dir / scale)).toPandas()
    assert predictions.confidence.between(0, 1).all()
    assert (predictions.predicted_type == predictions.known_type)[
        predictions.known_type.notna()
    ].mean() >= 0.7


def test_forecast_beats_seasonal_naive_baseline(spark, source_dir):
    forecasts = jobs.forecast_registrations(spark, source_dir).toPandas()
    assert (forecasts.forecast >= 0).all()
    assert (forecasts.actual - forecasts.forecast).abs().sum() < 0.9 * (
        forecasts.actual - forecasts.last_year
    ).abs().sum()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_peer_groups_explain_most_of_the_variance(spark, data_dir, scale):
    schools = jobs.school_peer_groups(spark, str(data_dir / scale)).toPandas()
    features = schools[["mean_score", "pass_rate"]].assign(
        volume=np.log1p(schools.incidents)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(schools.peer_group).transform("mean")
    assert set(schools.peer_group) == {0, 1, 2, 3}
    assert (residuals**2).sum().sum() <= 0.5 * (features**2).sum().sum()


@pytest.mark.parametrize("scores", [[90], [90, 90, 90, 40, 40]])
def test_peer_groups_handle_fewer_distinct_schools_than_clusters(
    spark, tmp_path, scores
):
    visited_at = parse_timestamp("2019-01-01")
    reviews = [
        (key, 1, str(key), visited_at, True, "Passed", Decimal(score))
        for key, score in enumerate(scores)
    ]
    schools_df = jobs.school_peer_groups(spark, write_sources(tmp_path, review=reviews))
    score_group_pairs = set(collect_sorted_rows(schools_df, "mean_score", "peer_group"))
    assert (
        len(score_group_pairs)
        == len({group for _, group in score_group_pairs})
        == len(set(scores))
    )


def collect_predictions(spark, source_path, job, columns, **table_overrides):
    rows = collect_sorted_rows(
        job(
            spark,
            write_sources(
                source_path, **{**generate_edge_case_tables(seed=1), **table_overrides}
            ),
        ),
        *columns,
    )
    return {row[:-1]: row[-1] for row in rows}


def test_withdrawal_prediction_ignores_events_after_enrollment(spark, tmp_path):
    def make_events(has_withdrawn):
        start_times = {
            child_id: parse_timestamp(
                f"{2015 + child_id % 4}-03-{1 + child_id % 20:02d}"
            )
            for child_id in range(100, 150)
        }
        events = [
            (child_id, "ENROLLMENT", start) for child_id, start in start_times.items()
        ]
        events += [
            (child_id, "REGISTRATION", start.replace(month=1 + child_id % 3))
            for child_id, start in start_times.items()
        ]
        events += [
            (child_id, "DEACTIVATION", start.replace(month=5))
            for child_id, start in start_times.items()
            if has_withdrawn(child_id)
        ]
        return [
            (event_id, *event, None, parse_timestamp("2020-01-01"))
            for event_id, event in enumerate(events)
        ]

    job = jobs.predict_child_withdrawal
    columns = ("childid", "probability")
    baseline = collect_predictions(
        spark,
        tmp_path / "a",
        job,
        columns,
        child_event=make_events(lambda child_id: child_id % 3 == 0),
    )
    events_with_holdout_withdrawn = make_events(
        lambda child_id: child_id % 3 == 0 or child_id % 4 == 3
    )
    assert len(set(baseline.values())) > 1
    assert collect_predictions(
        spark, tmp_path / "b", job, columns, child_event=events_with_holdout_withdrawn
    ) == pytest.approx(baseline)


def test_visit_failure_prediction_ignores_same_day_and_later_reviews(spark, tmp_path):
    cutoff = parse_timestamp("2019-03-01")
    reviews = generate_edge_case_tables(seed=1)["review"]
    modified_reviews = [
        (
            (*row[:5], "Failed", row[6] and row[6] * 0)
            if row[3] and row[3] >= cutoff
            else row
        )
        for row in reviews
    ]
    job = jobs.predict_visit_failure
    columns = ("review_id", "probability")
    before = collect_predictions(spark, tmp_path / "a", job, columns)
    after = collect_predictions(
        spark, tmp_path / "b", job, columns, review=modified_reviews
    )
    review_dates = {row[:1]: row[3].date() for row in reviews if row[:1] in before}
    changed_dates = {
        review_dates[key] for key in before if before[key] != pytest.approx(after[key])
    }
    assert cutoff.date() in review_dates.values()
    assert min(changed_dates) > cutoff.date()


def test_forecast_ignores_events_in_forecast_year(spark, tmp_path):
    past_events = [
        row
        for row in generate_edge_case_tables(seed=1)["child_event"]
        if row[3] and row[3].year < 2019
    ]
    job = jobs.forecast_registrations
    columns = ("market", "month", "forecast")
    baseline = collect_predictions(spark, tmp_path / "a", job, columns)
    assert baseline
    assert collect_predictions(
        spark, tmp_path / "b", job, columns, child_event=past_events
    ) == pytest.approx(baseline)


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], None),
        ([("a", "?!")], "injury"),
        ([("a", "Fuß hurt"), ("b", "cold soup"), ("b", "...")], "injury"),
    ],
)
def test_classifier_handles_text_without_tokens_and_is_case_insensitive(
    spark, tmp_path, examples, expected
):
    incidents = [
        (incident_id, "1", subject, parse_timestamp("2018-01-01"), text)
        for incident_id, (subject, text) in enumerate(examples)
    ]
    incidents += [
        (8, "1", None, None, "FUSS"),
        (9, "1", "d", parse_timestamp("2018-01-01"), "fuß"),
    ]
    source_dir = write_sources(tmp_path, incident=incidents, incident_subject=SUBJECTS)
    uppercase_result, lowercase_result = collect_sorted_rows(
        jobs.classify_incident_type(spark, source_dir), "predicted_type", "confidence"
    )
    assert uppercase_result == lowercase_result
    assert uppercase_result[0] == expected


def test_single_class_regression_predicts_smoothed_constant(spark):
    training_df = make_df(
        spark, "x double, failed boolean", [(1.0, False), (2.0, False)]
    )
    assert collect_sorted_rows(
        training_df, fit_logistic_regression(training_df, "failed", [col("x")])
    ) == [(0.25,), (0.25,)]


def test_rare_token_determines_class_in_large_vocabulary(spark, tmp_path):
    # Synthetic training incidents that differ by a single token.
    common_text = " ".join(f"w{i}" for i in range(66_000))
    incidents = [
        ("a", "2018", f"{common_text} bruise"),
        ("b", "2018", f"{common_text} fever"),
    ]
    incidents += [
        (None, "2019", text) for text in ("w1 Bruise", "fever w2", "unheard of")
    ]
    source_dir = write_sources(
        tmp_path,
        incident_subject=[("a", "Injury"), ("b", "Illness")],
        incident=[
            (i, "1", subject, parse_timestamp(f"{year}0601"), text)
            for i, (subject, year, text) in enumerate(incidents)
        ],
    )
    assert collect_sorted_rows(
        jobs.classify_incident_type(spark, source_dir),
        "incidentid",
        "predicted_type",
        "confidence",
    ) == [
        (2, "injury", pytest.approx(1.2 / 1.4)),
        (3, "illness", pytest.approx(1.2 / 1.4)),
        (4, "illness", 0.5),
    ]
