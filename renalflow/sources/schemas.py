"""The declared schema of every table that the jobs read."""

# The ten source tables populated by the ward's systems.
WARD_SCHEMAS = {
    "hd_sessions": (
        "id bigint, patientid string, chartid string, bedno string, hddate timestamp_ntz, "
        "rcdstatus string, startdt timestamp_ntz, enddt timestamp_ntz, sex string, birthday date, "
        "systolics int, diastolics int, pulses int"
    ),
    "hd_plans": "hdid bigint, hddate timestamp_ntz, hdliqk string, hdliqna string, dryweight float",
    "hd_weights": (
        "hdid bigint, hddate timestamp_ntz, dryweight double, postweight double, preweight double, "
        "clothweight double, clothweight2 double, wchairweight double, wchairweight2 double"
    ),
    "lab_results": (
        "patientid string, examdate date, nexam18 double, nexam40 double, nexam44 double, "
        "nexam46 double, nexam48 double, nexam50 double, nexam66 double"
    ),
    "drug_orders": "patientid string, feecode string, onflag string",
    "price_codes": "feecode string, atc_code string",
    "patient_baselines": "patientid string, sexamheight int",
    "device_tags": "nfcno string, patientid string",
    "manual_vitals": (
        "id bigint, hdid bigint, hddate timestamp_ntz, systolic int, diastolic int, pulse int"
    ),
    "machine_readings": (
        "id bigint, nfcno string, machineid string, hddate timestamp_ntz, startflag string, "
        "systolic int, diastolic int, pulse int, bloodflow float, bodytemperature float, "
        "liqconct float, liqtemp float, liqflow float, anticglflow float, ufgoal float, tmp float, "
        "ufvolumn float, ufrate float, vp float"
    ),
}

SCHEMAS = WARD_SCHEMAS | {
    "predictions": (
        "id bigint, patientid string, patientuuid string, category string, result string, "
        "probability string, threshold string, predictiondate timestamp_ntz"
    ),
    "service_replies": (
        "id bigint, job string, received_at timestamp_ntz, http_status int, body string"
    ),
    "service_requests": (
        "id bigint, job string, sent_at timestamp_ntz, reply_id bigint, body string"
    ),
    "reading_arrivals": "reading_id bigint, arrived_at timestamp_ntz",
    "record_arrivals": "record_id bigint, arrived_at timestamp_ntz",
}

# Tables whose rows are assigned to a day by the date part of `hddate`.
DATED_TABLES = (
    "hd_sessions",
    "hd_plans",
    "hd_weights",
    "manual_vitals",
    "machine_readings",
)


def get_time_column(table_name: str) -> str:
    """Return the timestamp column used to filter a table by day."""
    return "predictiondate" if table_name == "predictions" else "hddate"


def get_column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string. Supports simple types only."""
    return [field.split()[0] for field in schema.split(",")]
