"""Test model row coverage, accuracy against baselines, and absence of data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from renalflow.definitions import get_query_sql
from renalflow.jobs.predictions import predictions_table
from renalflow.models import forecasts, hypotension, imputation, linear
from renalflow.reports.outcomes import hypotension_outcomes
from renalflow.sources.source import DataFrameSource, MixedSource, ParquetSource
from tests.comparison import assert_rows_equal, run_sql

LATER_SESSIONS_SQL = """
SELECT s.id, (min(systolic) < 90)::INT, any_value(systolics) AS systolics
FROM hd_sessions s JOIN manual_vitals m ON hdid = s.id
WHERE rcdstatus BETWEEN '2' AND '4' AND s.hddate >= '2024-02-28' AND systolic > 0
GROUP BY s.id ORDER BY s.id
"""
LATER_READINGS_SQL = """
SELECT id, systolic, lag(systolic) OVER series
FROM (SELECT DISTINCT * FROM machine_readings)
WHERE startflag = '1' AND systolic > 0 AND nfcno IS NOT NULL AND machineid IS NOT NULL
  AND hddate >= '2024-02-28'
WINDOW series AS (PARTITION BY nfcno, machineid, hddate::DATE ORDER BY hddate, id)
QUALIFY row_number() OVER series > 3
"""
LATER_PREDICTIONS_SQL = """
SELECT id, category, try_cast(probability AS DOUBLE) AS p,
       avg(p) FILTER (predictiondate < '2024-02-25') OVER (PARTITION BY category) AS usual
FROM predictions
WHERE patientid IS NOT NULL AND category IS NOT NULL AND probability SIMILAR TO '[0-9.eE+-]+'
  AND p BETWEEN 0 AND 1
QUALIFY predictiondate >= '2024-02-25' AND usual IS NOT NULL
"""
MEASURED_HEIGHTS_SQL = """
SELECT patientid, max(sexamheight) FILTER (sexamheight BETWEEN 100 AND 230)
FROM patient_baselines WHERE patientid IS NOT NULL GROUP BY patientid
"""
MEASURED_LABS_SQL = """
SELECT patientid, lab, first(v ORDER BY examdate DESC NULLS FIRST, v DESC) FILTER (isfinite(v))
FROM lab_results UNPIVOT INCLUDE NULLS (v FOR lab IN (COLUMNS('nexam')))
WHERE patientid IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["sample_tables", "messy_tables", "small_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def error(estimates, actual) -> float:
    return float(np.sqrt(np.mean((estimates - actual) ** 2)))


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels == 1
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def override_columns(spark, tables: str, **overrides: dict[str, str]) -> MixedSource:
    """Return a source with the given columns replaced by SQL expressions."""
    source = ParquetSource(spark, tables)
    overridden_dfs = {
        name: source.read(name).withColumns(
            {c: F.expr(expr) for c, expr in columns.items()}
        )
        for name, columns in overrides.items()
    }
    return MixedSource(
        source, **dict.fromkeys(overridden_dfs, DataFrameSource(overridden_dfs))
    )


def test_fits_least_squares_model_per_group(frame, target):
    rng = np.random.default_rng(0)
    x = rng.normal(140, 3, (400, 2))
    missing = rng.random((400, 2)) < 0.2
    label = np.repeat([1, -2], 200) * x[:, 0] + 0.5 * x[:, 1] + rng.normal(size=400)
    records = [
        (n, "ab"[n // 200], *np.where(missing[n], None, x[n]), 7, label[n])
        for n in range(400)
    ]
    train_df = frame(
        "n int, model string, u double, v double, same int, label double", *records
    )
    scored_df = linear.fit_and_estimate(
        train_df, train_df, ["u", "v", "same"], target, ridge=0
    )
    estimates = scored_df.orderBy("n").toPandas()["estimate"].to_numpy()
    design_matrix = np.column_stack([np.ones(400), np.where(missing, 0, x), missing])
    for group in (slice(0, 200), slice(200, 400)):
        expected = (
            design_matrix[group]
            @ np.linalg.lstsq(design_matrix[group], label[group])[0]
        )
        assert estimates[group] == pytest.approx(expected, abs=1e-5)


def test_feature_missing_only_at_scoring_is_mean_imputed(frame, target):
    schema = "model string, x double, label double"
    train_df = frame(schema, ("a", 100, 1), ("a", 102, 3))
    test_df = frame(schema, ("a", None, None), ("unknown", 100, None))
    scored_df = linear.fit_and_estimate(train_df, test_df, ["x"], target)
    assert_rows_equal(
        scored_df.select("model", "estimate"), [("a", 2.0), ("unknown", None)]
    )


def test_hypotension_risk_model(spark, tables, sample_tables, target):
    result = hypotension.hypotension_risk_model(spark, tables, target)
    expected = run_sql(tables, LATER_SESSIONS_SQL)
    scores = result.orderBy("hdid").toPandas()
    assert_rows_equal(result.select("hdid", "label"), expected.select([0, 1]))
    assert scores.probability.between(0, 1).all()
    assert (scores.result == (scores.probability >= scores.threshold)).all()
    saved_model = PipelineModel.load(f"{target}/risk_models/risk_model_000001")
    assert set(scores.threshold) == {saved_model.stages[-1].getThreshold()}
    assert predictions_table(spark, target).read().count() == len(scores)
    if tables == sample_tables:
        baseline_scores = -expected.to_pandas().systolics.fillna(1000)
        baseline_auc = compute_roc_auc(baseline_scores, scores.label)
        assert compute_roc_auc(scores.probability, scores.label) >= baseline_auc - 0.02


def test_risk_scores_ignore_data_from_during_and_after_treatment(spark, sample_tables):
    source = override_columns(
        spark,
        sample_tables,
        manual_vitals={
            "systolic": "IF(hddate >= '2024-02-29' AND systolic > 0, 70, systolic)"
        },
        hd_weights={"postweight": "postweight - 3"},
    )
    before, after = (
        hypotension.hypotension_risk_model(spark, s) for s in (sample_tables, source)
    )
    before, after = (scores.orderBy("hdid").toPandas() for scores in (before, after))
    assert after.label.sum() > before.label.sum()
    assert after.probability.to_numpy() == pytest.approx(
        before.probability.to_numpy(), abs=1e-6
    )


def test_systolic_forecast_model(spark, tables, sample_tables, small_blocks):
    result = forecasts.systolic_forecast_model(spark, tables)
    assert_rows_equal(result.drop("forecast"), run_sql(tables, LATER_READINGS_SQL))
    scores = result.toPandas()
    assert np.isfinite(scores.forecast).all()
    if tables == sample_tables:
        assert error(scores.forecast, scores.actual) < error(
            scores.previous, scores.actual
        )


def test_systolic_model_does_not_train_on_holdout_days(spark, sample_tables, tmp_path):
    overrides = {"systolic": "IF(hddate >= '2024-02-28', systolic * 2, systolic)"}
    weights = []
    for run_id, source in enumerate(
        [
            sample_tables,
            override_columns(spark, sample_tables, machine_readings=overrides),
        ]
    ):
        forecasts.systolic_forecast_model(
            spark, source, f"{tmp_path}/{run_id}", date(2024, 2, 28)
        )
        weights.append(
            linear.model_table(spark, f"{tmp_path}/{run_id}/systolic_model")
            .read()
            .first()
            .weights
        )
    assert weights[0] == pytest.approx(weights[1], abs=1e-6)


def test_cohort_fallback_model(spark, tables, sample_tables):
    result = forecasts.cohort_fallback_model(spark, tables)
    expected = run_sql(tables, LATER_PREDICTIONS_SQL)
    assert_rows_equal(result.drop("estimate"), expected.select([0, 1, 2]))
    scores = result.toPandas()
    expected = expected.to_pandas()
    assert scores.estimate.between(0, 1).all()
    if tables == sample_tables:
        assert error(scores.estimate, scores.actual) < error(expected.usual, expected.p)


def test_missing_height_model(spark, tables, sample_tables):
    result = imputation.missing_height_model(spark, tables)
    assert_rows_equal(
        result.select("patientid", "measured"), run_sql(tables, MEASURED_HEIGHTS_SQL)
    )
    patients = result.toPandas()
    assert patients.estimate.between(100, 230).all()
    assert (patients.height == patients.measured.fillna(patients.estimate) / 100).all()
    if tables == sample_tables:
        observed = patients.dropna()
        assert error(observed.estimate, observed.measured) < error(
            observed.measured.mean(), observed.measured
        )


def test_missing_labs_model(spark, tables):
    result = imputation.missing_labs_model(spark, tables)
    assert_rows_equal(
        result.select("patientid", "lab", "measured"),
        run_sql(tables, MEASURED_LABS_SQL),
    )
    pivoted = result.toPandas().pivot(index="patientid", columns="lab")
    assert pivoted.filled.equals(pivoted.measured.fillna(pivoted.estimate))
    for lab, actual in pivoted.measured.items():
        observed = actual.notna()
        estimates = pivoted.estimate[lab]
        features = pivoted.measured.drop(columns=lab)
        if not observed.any():
            assert estimates.isna().all()
            continue
        assert np.isfinite(estimates).all()
        assert (
            estimates.groupby([features[c].fillna(-1) for c in features]).nunique() == 1
        ).all()
        if observed.sum() >= 100:
            design_matrix = (
                features[observed]
                .fillna(features.mean())
                .fillna(0)
                .assign(constant=1)
                .to_numpy()
            )
            ols_fit = (
                design_matrix @ np.linalg.lstsq(design_matrix, actual[observed])[0]
            )
            assert (
                0.5
                < error(estimates[observed], actual[observed])
                / error(ols_fit, actual[observed])
                <= 1.05
            )


def test_recalibration_matches_isotonic_regression(spark, tables):
    level_counts_sql = f"""
        SELECT floor(probability * 1024)::INT AS level, count(*) AS n,
               count(*) FILTER (event) AS events
        FROM ({get_query_sql(hypotension_outcomes)}) WHERE probability BETWEEN 0 AND 1
        GROUP BY level ORDER BY level"""
    levels = run_sql(tables, level_counts_sql).to_pandas()
    n, events = (
        np.concatenate([[0], levels[column].cumsum()]) for column in ("n", "events")
    )
    # Max-min formula for isotonic regression: the fit at a level is the maximum over start <= level
    # of the minimum over end >= level of the event rate in [start, end].
    isotonic_fit = np.zeros(len(levels))
    for start in range(len(levels)):
        rates = (events[start + 1 :] - events[start]) / (n[start + 1 :] - n[start])
        isotonic_fit[start:] = np.maximum(
            isotonic_fit[start:], np.minimum.accumulate(rates[::-1])[::-1]
        )
    expected = levels.assign(best=isotonic_fit).itertuples(index=False)
    assert_rows_equal(hypotension.hypotension_recalibration(spark, tables), expected)
