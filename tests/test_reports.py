"""Test the reports on a few synthetic predictions against hand-computed results."""

import pytest

from renalflow.reports import alerts, outcomes, subjects
from tests.comparison import assert_rows_equal
from tests.ward import TODAY, TOMORROW, YESTERDAY, at, rows

NIGHT = at("01:00", TOMORROW)


def predictions(columns: str, *values: tuple, **common_fields) -> list[dict]:
    defaults = {
        "category": "hypotension",
        "predictiondate": at("09:00"),
        **common_fields,
    }
    return [defaults | row | {"id": n} for n, row in enumerate(rows(columns, *values))]


@pytest.fixture
def shared_chart(ward) -> str:
    """Build tables where patients A and B share chart K and C's chart ID equals A's patient ID."""
    return ward(
        hd_sessions=rows(
            "id patientid chartid bedno hddate rcdstatus",
            (1, "A", "K", "a", at("08:00"), "2"),
            (2, "B", "K", "b", at("08:00"), "2"),
            (3, "C", "A", "c", at("08:00"), "2"),
            (4, "C", "L", "x", at("12:00"), "5"),
        ),
        predictions=predictions(
            "patientid patientuuid result predictiondate",
            ("A", None, "0", NIGHT),
            (None, "K", "0", at("09:00")),
            (None, "K", "1", at("09:00")),
            (None, "A", None, at("09:00")),
            (None, "L", "1", at("09:00")),
        ),
    )


@pytest.fixture
def low_at_ten(ward):
    """Return a factory that builds source tables with the given predictions.

    Chart K has a single hypotensive reading, at 10:00.
    """
    return lambda *values: ward(
        hd_sessions=rows("id chartid", (1, "K"), (2, "L")),
        manual_vitals=rows(
            "id hdid hddate systolic",
            *[(1, 1, at("10:00"), 89), (2, 2, at("10:00"), 90), (3, 2, at("10:00"), 0)],
        ),
        predictions=predictions(
            "patientuuid predictiondate result probability", *values
        ),
    )


def test_prediction_id_bridge(spark, shared_chart):
    expected = [
        (0, "cohort", 1, "A", "K", False),
        (1, "monitor", 2, "B", "K", True),
        (2, "monitor", 2, "B", "K", True),
        (3, "monitor", 3, "C", "A", False),
        (4, "monitor", None, None, None, False),
    ]
    assert_rows_equal(subjects.prediction_id_bridge(spark, shared_chart), expected)


def test_patient_risk_board(spark, shared_chart):
    expected = [
        ("A", "hypotension", 1, "a", 0, "0", None, NIGHT),
        ("B", "hypotension", 2, "b", 2, "1", None, at("09:00")),
    ]
    assert_rows_equal(subjects.patient_risk_board(spark, shared_chart), expected)


def test_prediction_coverage(spark, shared_chart):
    expected = [("cohort", TODAY, 3, 1, 2, 0), ("monitor", TODAY, 2, 2, 0, 1)]
    assert_rows_equal(subjects.prediction_coverage(spark, shared_chart), expected)


def test_prediction_daily_report(spark, ward):
    scores = [
        ("1", "0.5", "0.5"),
        ("0", "0.5", "5E-01"),
        ("1", "0.2", "0.3"),
        (None, "0,5", " 1"),
    ]
    source = ward(predictions=predictions("result probability threshold", *scores))
    expected = [("hypotension", TODAY, 4, 2, 1, 0.4, 2, 2)]
    assert_rows_equal(alerts.prediction_daily_report(spark, source), expected)


def test_prediction_drift_assigns_probability_one_to_last_bin(spark, ward):
    previous = [(text, at("09:00", YESTERDAY)) for text in ("0.9", "0.1", "1.5", "NaN")]
    current = [(text, at("09:00")) for text in ("1", "1", "0.1", "9E-02")]
    source = ward(
        predictions=predictions("probability predictiondate", *previous, *current)
    )
    expected = [
        ("hypotension", YESTERDAY, 2, 0, None),
        ("hypotension", TODAY, 4, 2, 0.25),
    ]
    assert_rows_equal(alerts.prediction_drift(spark, source), expected)


def test_alert_episodes_end_at_negative_prediction_or_day_boundary(spark, ward):
    results = [
        ("1", "08:00"),
        (None, "09:00"),
        ("1", "10:00"),
        ("0", "10:00"),
        ("1", "23:59"),
    ]
    results = [(result, at(time_str)) for result, time_str in results] + [("1", NIGHT)]
    source = ward(
        predictions=predictions("result predictiondate", *results, patientuuid="K")
    )
    expected = [
        (0, "K", "hypotension", at("08:00"), at("10:00"), 2, at("10:00")),
        (4, "K", "hypotension", at("23:59"), at("23:59"), 1, None),
        (5, "K", "hypotension", NIGHT, NIGHT, 1, None),
    ]
    assert_rows_equal(alerts.alert_episodes(spark, source), expected)


def test_alert_threshold_sweep_distinguishes_patient_and_chart_ids(spark, ward):
    scores = [
        ("A", None, "0.15"),
        ("A", None, "1"),
        (None, "A", "0.15"),
        (None, None, "-1"),
    ]
    source = ward(predictions=predictions("patientid patientuuid probability", *scores))
    expected = [("hypotension", step, 3, 2, 0.75) for step in range(4)]
    expected += [("hypotension", step, 1, 1, 0.25) for step in range(4, 21)]
    assert_rows_equal(alerts.alert_threshold_sweep(spark, source), expected)


def test_evaluation_uses_one_hour_horizon_and_counts_auc_ties_as_half(
    spark, low_at_ten
):
    source = low_at_ten(
        ("K", at("08:59:59.999999"), "1", "0.8"),
        ("K", at("09:00"), "1", "0.8"),
        ("K", at("09:59"), "0", "0.3"),
        ("K", at("10:00"), "0", "0.1"),
        ("L", at("09:30"), "0", "0.4"),
    )
    expected = [(TODAY, 1, 1, 1, 2, 3.5 / 6)]
    assert_rows_equal(outcomes.hypotension_alert_evaluation(spark, source), expected)


@pytest.mark.parametrize(
    "clocks, first",
    [
        (["08:59:59", "09:00", "09:40"], (at("09:00"), 3600)),
        (["08:00", "10:00"], (None, None)),
    ],
)
def test_alert_lead_time(spark, low_at_ten, clocks, first):
    source = low_at_ten(*(("K", at(time_str), "1", None) for time_str in clocks))
    assert_rows_equal(
        outcomes.alert_lead_time(spark, source), [(1, 1, "K", at("10:00"), 89, *first)]
    )
