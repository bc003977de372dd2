"""Test audits and treatment metrics on small synthetic inputs against hand-computed results."""

from datetime import date

from renalflow.audits import identities, lateness, machines, static_inputs
from renalflow.plans.prescriptions import interdialytic_weight_gain
from renalflow.plans.readings import treatment_summary
from tests.comparison import assert_rows_equal
from tests.ward import INF, NAN, TODAY, TOMORROW, YESTERDAY, at, append_table_file, rows

SESSION_COLUMNS = "id patientid hddate rcdstatus"
READING_COLUMNS = "id nfcno machineid hddate startflag systolic"


def test_cohort_join_audit(spark, ward):
    source = ward(
        hd_sessions=rows(
            SESSION_COLUMNS, *((n, p, at("08:00"), "2") for n, p in enumerate("AABC"))
        ),
        hd_weights=rows(
            "hdid hddate", *[(1, at("08:00"))] * 2, (1, None), (2, at("23:59"))
        ),
        hd_plans=rows(
            "hdid hddate",
            *[(1, at("07:00"))] * 3,
            (2, at("00:00")),
            (3, at("23:59", YESTERDAY)),
        ),
        patient_baselines=rows("patientid", ("A",), ("A",), ("B",), ("c",)),
    )
    expected = [
        ("A", TODAY, 1, 2, 3, 2, 1, 12, "multiplied"),
        ("B", TODAY, 2, 1, 1, 1, 0, 1, "single"),
        ("C", TODAY, 3, 0, 0, 0, 1, 0, "dropped"),
    ]
    assert_rows_equal(static_inputs.cohort_join_audit(spark, source), expected)


def test_payload_default_audit(spark, small_tables):
    missing_counts = {
        "gender": 1,
        "age": 0,
        "bps": 0,
        "bpd": 3,
        "hr": 1,
        "height": 1,
        "hgb": 1,
    }
    missing_counts |= {"creat": 2, "na_concentration": 2}
    missing_counts |= dict.fromkeys(
        ["k_concentration", "cl_concentration", "hba1c", "ca"], 3
    )
    audit_df = static_inputs.payload_default_audit(spark, small_tables).filter(
        f"day = '{TODAY}'"
    )
    assert_rows_equal(
        audit_df, [(TODAY, field, 3, count) for field, count in missing_counts.items()]
    )


def test_lab_freshness_audit(spark, ward):
    ninety_days_ago = date(2023, 12, 2)
    ninety_one_days_ago = date(2023, 12, 1)
    source = ward(
        hd_sessions=rows(
            SESSION_COLUMNS, *((n, p, at("08:00"), "2") for n, p in enumerate("ABCD"))
        ),
        lab_results=rows(
            "patientid examdate nexam18",
            *[
                ("A", ninety_days_ago, 9),
                ("B", ninety_one_days_ago, 9),
                ("B", TODAY, None),
            ],
            *[("C", None, 9), ("C", TODAY, 9)],
        ),
    )
    audit_df = static_inputs.lab_freshness_audit(spark, source).filter(
        "lab IN ('nexam18', 'nexam50')"
    )
    assert_rows_equal(
        audit_df, [("nexam18", 4, 1, 1, 1, 91), ("nexam50", 4, 4, 0, 0, None)]
    )


def test_drug_flag_near_misses(spark, ward):
    source = ward(
        price_codes=rows(
            "feecode atc_code",
            ("F1", "C09CA"),
            ("F2", " c09ca"),
            ("F3", "C09CA01"),
            ("F4", "C09C"),
        ),
        drug_orders=rows(
            "patientid feecode onflag",
            *[("A", "F2", "1"), ("A", "F2", "1"), ("A", "F3", "1"), ("A", "F1", "0")],
            *[("B", "F1", "1"), ("B", "F2", "1"), ("C", "F4", "1"), ("C", "f2", "1")],
        ),
    )
    assert_rows_equal(
        static_inputs.drug_flag_near_misses(spark, source),
        [("A", "C09CA", 2, " c09ca")],
    )


def test_device_tag_audit(spark, ward):
    source = ward(
        device_tags=rows(
            "nfcno patientid", *zip("SSTTIKU", ["A", "B", "A", "A", "A", "A", None])
        ),
        machine_readings=rows(
            "id nfcno machineid hddate",
            *[(1, "K", "M", at("08:00"))] * 2,
            *[(2, "K", "", at("09:00")), (3, "k", None, None)],
        ),
    )
    expected = [
        ("S", 2, 2, 0, 0, None, "shared"),
        ("T", 2, 1, 0, 0, None, "listed_twice"),
        ("I", 1, 1, 0, 0, None, "idle"),
        ("K", 1, 1, 2, 1, at("09:00"), "ok"),
        ("U", 0, 0, 0, 0, None, "unassigned"),
        ("k", 0, 0, 1, 0, None, "unassigned"),
    ]
    assert_rows_equal(identities.device_tag_audit(spark, source), expected)


def test_machine_unit_audit_uses_lower_median_rate(spark, ward):
    rates = [("nikkiso-1", rate) for rate in (0.25, 0.5, 0.75, 1, 0, NAN, INF)]
    rates += [(" NIKKISO", 0.5), ("", 10), ("M", 10_001)]
    readings = [(n, "1", *rate) for n, rate in enumerate(rates)]
    readings += readings[3:4] * 5
    source = ward(machine_readings=rows("id startflag machineid ufrate", *readings))
    expected = [
        ("nikkiso-1", True, 4, 500.0, False),
        (" NIKKISO", False, 1, 0.5, True),
        ("", False, 1, 10.0, False),
        ("M", False, 1, 10_001.0, True),
    ]
    assert_rows_equal(machines.machine_unit_audit(spark, source), expected)


def test_machine_manual_agreement_uses_inclusive_fifteen_minute_lookback(spark, ward):
    manual_readings = [
        ("08:19:59", 1),
        ("08:20", 100),
        ("08:35", 130),
        ("08:35:00.000001", 1),
    ]
    source = ward(
        hd_sessions=rows(SESSION_COLUMNS, (1, "A", None, "9")),
        device_tags=rows(
            "nfcno patientid", ("T", "A"), ("T", "A"), ("T", "B"), ("U", "A")
        ),
        machine_readings=rows(
            READING_COLUMNS,
            (1, "U", "tied", at("08:20"), "1", 50),
            (2, "T", "M", at("08:20"), "1", 120),
            (3, "T", "failed cuff", at("08:21"), "1", 0),
        ),
        manual_vitals=rows(
            "id hdid hddate systolic",
            *((n, 1, at(t), bps) for n, (t, bps) in enumerate(manual_readings)),
        ),
    )
    assert_rows_equal(
        machines.machine_manual_agreement(spark, source), [("M", 2, 5.0, 15.0)]
    )


def test_monitor_resend_audit_handles_reading_after_last_run(spark, ward):
    reading_times = ["23:49", "23:50", "23:51", "23:51", "23:57", "23:57:00.000001"]
    readings = [
        (n, "T", "M", at(time_str), "1", None)
        for n, time_str in enumerate(reading_times)
    ]
    source = ward(machine_readings=rows(READING_COLUMNS, *readings, readings[3]))
    assert_rows_equal(
        machines.monitor_resend_audit(spark, source), [("T", TODAY, 6, 9, 2, 3)]
    )


def test_repeated_message_audit(spark, ward):
    readings = [
        (1, "M", 120),
        (1, "M", 120),
        (1, "M", 120),
        (2, "M", 120),
        (3, "M", None),
    ]
    source = ward(
        machine_readings=rows("id machineid systolic", *readings, (4, None, 120))
    )
    assert_rows_equal(machines.repeated_message_audit(spark, source), [("M", 2, 2, 1)])


def test_repeated_message_audit_uses_small_partitions(spark, tmp_path, set_conf):
    # Spark's file open cost is 4 MB, so these 40 files simulate 160 MB of input on one core.
    set_conf({"spark.sql.files.minPartitionNum": "1"})
    for n in range(40):
        append_table_file(
            tmp_path,
            "machine_readings",
            rows("id machineid systolic", (n % 20, "M", n % 5)),
        )
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert_rows_equal(
        machines.repeated_message_audit(spark, tmp_path), [("M", 5, 20, 15)]
    )
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = (
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) == 10


def test_monitor_staleness_audit_allows_exactly_one_hour(spark, ward):
    reading_times = ["07:59:59", "08:00", "10:00:01"]
    readings = [
        (n, "T", "M", at(time_str), "1", 99) for n, time_str in enumerate(reading_times)
    ]
    source = ward(
        hd_sessions=rows(SESSION_COLUMNS, (1, "A", at("08:00"), "2")),
        hd_plans=rows("hdid hddate", *[(1, at("07:00"))] * 2),
        device_tags=rows("nfcno patientid", ("T", "A")),
        machine_readings=rows(READING_COLUMNS, *readings),
        manual_vitals=rows(
            "id hdid hddate systolic diastolic", (1, 1, at("09:00"), 120, 80)
        ),
    )
    assert_rows_equal(
        machines.monitor_staleness_audit(spark, source), [(TODAY, 6, 2, 6, 4)]
    )


def test_arrival_lateness_report(spark, ward):
    arrivals = [
        at("07:59:59.5"),
        at("08:03:00.9"),
        at("08:03:01"),
        at("00:00", TOMORROW),
        None,
    ]
    source = ward(
        machine_readings=rows(
            "id hddate", *((n, at("08:00")) for n in [0, 0, 1, 2, 3, 4])
        ),
        reading_arrivals=rows(
            "reading_id arrived_at",
            *enumerate(arrivals),
            (1, at("09:00")),
            (9, at("09:00")),
        ),
        manual_vitals=rows("id hddate", (0, at("08:00")), (1, None)),
    )
    expected = [
        ("machine", TODAY, 5, 1, 1, 2, 1, 180, 57_600, 57_600),
        ("manual", TODAY, 1, 1, 0, 0, 0, None, None, None),
    ]
    assert_rows_equal(lateness.arrival_lateness_report(spark, source), expected)


def test_treatment_summary(spark, small_tables):
    expected = [
        ("P1", TODAY, 102, 5, at("08:30"), at("13:04"), 139, None, 2000.0, 2.4),
        ("P2", TODAY, 103, 1, at("08:20"), at("08:20"), None, None, 0.875, None),
        ("P4", TODAY, 105, 1, at("09:40"), at("09:40"), 118, None, 500.0, 2.5),
        ("P2", YESTERDAY, 107, 0, *[None] * 6),
        ("P6", YESTERDAY, 109, 0, *[None] * 6),
    ]
    assert_rows_equal(treatment_summary(spark, small_tables), expected)


def test_interdialytic_weight_gain(spark, ward):
    monday = at("08:00", date(2024, 2, 26))
    source = ward(
        hd_sessions=rows(
            SESSION_COLUMNS, (1, "A", monday, "2"), (2, "A", at("08:00"), "2")
        ),
        hd_weights=rows(
            "hdid hddate dryweight preweight postweight clothweight",
            (1, monday, 60, 63, 61, None),
            (2, at("08:00"), 60, 65, None, 1),
            (2, at("08:00"), 60, NAN, None, 1),
        ),
    )
    expected = [
        ("A", monday.date(), 1, None, None, None),
        ("A", TODAY, 2, 4, 3.0, 0.05),
    ]
    assert_rows_equal(interdialytic_weight_gain(spark, source), expected)
