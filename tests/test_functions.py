"""Test the column functions on edge cases."""

from datetime import date, datetime, time, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql.functions import lit

from renalflow.functions import clinical, numbers, times
from renalflow.operators.units import UnitRules, parse_factor
from renalflow.settings import DEFAULTS, Settings
from tests.ward import INF, NAN, TODAY, at


@pytest.fixture
def check(frame):
    """Return a helper asserting that a function of column `x` maps each key of `cases` to its value."""

    def assert_cases(data_type, column_func, cases):
        results = (
            frame(f"x {data_type}", *((value,) for value in cases))
            .select(column_func("x"))
            .collect()
        )
        assert [row[0] for row in results] == list(cases.values())

    return assert_cases


def test_statuses_compare_lexicographically(check):
    active_cases = dict.fromkeys(["2", "25", "3 ", "4"], True)
    inactive_cases = dict.fromkeys(["1", "40", "4 ", " 3", "5", "", "３"], False)
    check("string", clinical.is_active, active_cases | inactive_cases | {None: None})


def test_gender_ignores_padding_and_leading_zeros(check):
    unknown_cases = dict.fromkeys(["3", "M", "", "10", "+1", "1\n", None])
    check(
        "string",
        clinical.gender_code,
        {"1": 0, "2": 1, " 1": 0, "002 ": 1} | unknown_cases,
    )


def test_strict_recode_rejects_non_numeric_text(check):
    def recode_strict(code):
        return clinical.recode(code, {1: 0}, strict=True)

    check("string", recode_strict, {"1": 0, "-7": None, None: None})
    with pytest.raises(Exception, match="no whole number"):
        check("string", recode_strict, {"M": None})


def test_height_defaults_only_when_missing(check):
    check("int", clinical.height_metres, {170: 1.7, 0: 0.0, None: 1.77})


def test_net_weight_requires_gross_and_treats_null_tare_as_zero(frame):
    weights_df = frame(
        "gross double, a double, b double", (62, None, 0.5), (None, 1, 1)
    )
    assert weights_df.select(clinical.net_weight("gross", "a", "b")).collect() == [
        (61.5,),
        (None,),
    ]


def test_age_counts_completed_years(frame):
    cases = {
        (date(2000, 2, 29), date(2001, 2, 28)): 0,
        (date(2000, 2, 29), date(2001, 3, 1)): 1,
        (date(1950, 12, 4), date(2026, 12, 3)): 75,
        (date(1950, 12, 3), date(2026, 12, 3)): 76,
        (date(2024, 6, 1), date(2024, 1, 1)): 0,
        (date(2026, 6, 1), date(2024, 1, 1)): -2,
        (None, TODAY): None,
    }
    ages = (
        frame("born date, day date", *cases)
        .select(times.age_years("born", "day"))
        .collect()
    )
    assert [row[0] for row in ages] == list(cases.values())


def test_extracts_numbers_from_free_text(check):
    valid_cases = {
        "Na 140.0 mEq": 140.0,
        "-3": 3.0,
        "1 2": 12.0,
        "141.": 141.0,
        "approx. 139": 0.139,
    }
    blank = ["n/a", "", "１４０", None]
    malformed = [".", "1.2.3", "9" * 400]
    check(
        "string",
        numbers.numeric_from_text,
        valid_cases | dict.fromkeys(blank + malformed),
    )
    expected_flags = dict.fromkeys([*valid_cases, *blank], False) | dict.fromkeys(
        malformed, True
    )
    check("string", numbers.is_malformed_number, expected_flags)


def test_strict_parsing_fails_only_on_malformed_text(check):
    def parse_strict(text):
        return numbers.numeric_from_text(text, strict=True)

    check("string", parse_strict, {"140": 140.0, "n/a": None, None: None})
    with pytest.raises(Exception, match="malformed number: 1.2.3"):
        check("string", parse_strict, {"v1.2.3": None})


def test_stored_number_parses_only_decimal_or_scientific_notation(check):
    invalid_cases = dict.fromkeys(
        ["0,5", " 1", "1\n", "NaN", "Infinity", "1d", "0x1p3", "", None]
    )
    check(
        "string",
        numbers.stored_number,
        {"0.5": 0.5, "9E-05": 9e-5, "-.5": -0.5} | invalid_cases,
    )


def test_number_text_formats_scores_as_plain_decimals(check):
    cases = {
        0.0: "0",
        1.0: "1",
        -2.0: "-2",
        100.0: "100",
        0.1: "0.10000000149011612",
        1e-4: "0.00009999999747378752",
        12345678.0: "12345678",
        1e10: "10000000000",
    }
    check("double", numbers.number_text, cases | dict.fromkeys([None, NAN, INF, 1e300]))


def test_number_text_uses_shortest_representation_across_float_range(check):
    random_floats = (
        np.random.default_rng(1).integers(1, 0x7F000000, 5000).astype("u4").view("f4")
    )
    values = [
        *random_floats.tolist(),
        *(-(2.0**exponent) for exponent in range(-149, 128)),
    ]
    cases = {value: np.format_float_positional(value, trim="-") for value in values}
    check("double", numbers.number_text, cases)


def test_local_time_text_ignores_session_time_zone_dst(check):
    cases = {
        datetime(2024, 2, 29, 16, 30, 0, 999999): "2024-03-01 00:30:00",
        datetime(2024, 3, 9, 18, 30): "2024-03-10 02:30:00",
        None: None,
    }
    for zone in ("+08:00", "Asia/Taipei"):
        check(
            "timestamp_ntz",
            lambda ts, zone=zone: times.local_time_text(ts, zone),
            cases,
        )
    parse_cases = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30), "soon": None}
    check("string", times.parse_time_text, parse_cases)


def test_periods_are_start_inclusive_and_end_exclusive(check):
    dst_start_date = date(2024, 3, 10)
    cases = {
        at("08:29:59.999999"): at("08:00"),
        at("08:30"): at("08:30"),
        at("02:45", dst_start_date): at("02:30", dst_start_date),
    }
    check("timestamp_ntz", lambda ts: times.period_start(ts, 30), cases)
    check(
        "date",
        lambda day: times.at_time(day, time(2, 30)),
        {dst_start_date: at("02:30", dst_start_date)},
    )


def test_day_filter_uses_midnight_boundaries(check):
    days = [date(2024, 3, 1), date(2024, 3, 2), date(2024, 3, 5)]
    cases = {
        datetime(2024, 2, 29, 23, 59, 59, 999999): False,
        datetime(2024, 3, 1): True,
        datetime(2024, 3, 2, 23, 59, 59, 999999): True,
        datetime(2024, 3, 3): False,
        datetime(2024, 3, 5, 12): True,
    }
    check("timestamp_ntz", lambda ts: times.is_on_days(ts, days), cases)
    check(
        "timestamp_ntz",
        lambda ts: times.is_on_days(ts, []),
        dict.fromkeys(cases, False),
    )


def test_run_times_are_converted_to_utc():
    assert times.as_utc(at("07:00").replace(tzinfo=timezone(timedelta(hours=7)))) == at(
        "00:00"
    )


def test_parse_factor_returns_multiplier_divisor_or_none():
    assert parse_factor("*1000") == parse_factor("* 1,000") == (False, 1000)
    assert parse_factor("/1e2") == (True, 100)
    assert [parse_factor(text) for text in ("+5", "*x", "*", "*nan", "1000")] == [
        None
    ] * 5


@pytest.mark.parametrize("factor", ["", "/0", "/-0.0", "/1e-60", None, 1000])
def test_unit_rules_reject_invalid_factors_on_construction(factor):
    with pytest.raises(ValueError):
        UnitRules({"ACME": {"uf_rate": factor}})


@pytest.mark.parametrize("column", ["absent", "machineid"])
def test_unit_rules_require_numeric_column(frame, column):
    with pytest.raises(ValueError, match="not a numeric column"):
        UnitRules({"ACME": {column: "+5"}}).apply(frame("machineid string, rate float"))


def test_unit_rules_match_machine_id_prefix_and_use_float32(frame):
    machine_ids = ["acme-2", " ACME", "X-ACME", "", None]
    readings_df = frame(
        "machineid string, rate float", *((m, 0.7) for m in machine_ids), ("ACME", None)
    )
    rates = [
        row.rate
        for row in UnitRules({"ACME": {"rate": "/3"}}).apply(readings_df).collect()
    ]
    rate = np.float32(0.7)
    assert rates == [float(rate / np.float32(3)), *[float(rate)] * 4, None]


def test_no_op_rule_does_not_count_as_conversion(frame):
    rules = UnitRules({"ACME": {"rate": "*2"}, "OTHER": {"rate": "+5"}})
    machines_df = frame("machineid string", ("ACME-1",), ("OTHER-1",))
    assert machines_df.filter(rules.converts("rate")).collect() == [("ACME-1",)]
    assert machines_df.select(rules.convert("rate", lit(1))).collect() == [(2,), (1,)]


def test_settings_are_loaded_from_file_and_validated(tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text('{"readings_per_tag": 5, "unit_rules": {}}')
    assert (
        Settings.load(settings_path).readings_per_tag,
        Settings.load(settings_path).zone,
    ) == (5, DEFAULTS.zone)
    for invalid_settings in (
        '{"reading_count": 5}',
        '{"request_size": 0}',
        '{"unit_rules": {"A": {"x": "/0"}}}',
    ):
        with pytest.raises(ValueError):
            Settings.from_json(invalid_settings)
