"""Ward tables for tests. All patients, ids and values are synthetic."""

import itertools
import json
import os
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from renalflow.sources.schemas import SCHEMAS, get_column_names

Tables = Mapping[str, Sequence[dict]]

TODAY = date(2024, 3, 1)
YESTERDAY = date(2024, 2, 29)
TOMORROW = date(2024, 3, 2)
NAN, INF = float("nan"), float("inf")

_ARRIVAL_TIMES = itertools.count(1_700_000_000)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(time_of_day: str, day: date = TODAY) -> datetime:
    return datetime.fromisoformat(f"{day} {time_of_day}")


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from space-separated column names; omitted columns are written as null."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_arrow_table(schema: str, data: Sequence[dict | tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in data
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def append_table_file(
    base_dir: str | Path, table_name: str, records: Sequence[dict]
) -> None:
    """Atomically add a Parquet file to a table."""
    table_dir = Path(base_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], records), table_dir / "_arriving"
    )
    # Streams order files by modification time, so it must differ even for back-to-back writes.
    mtime = next(_ARRIVAL_TIMES)
    os.utime(table_dir / "_arriving", (mtime, mtime))
    (table_dir / "_arriving").rename(part_file)


def write_ward(base_dir: Path, tables: Tables) -> str:
    """Write all source tables to `base_dir`; those missing from `tables` are written empty."""
    for table_name in SCHEMAS:
        append_table_file(base_dir, table_name, tables.get(table_name, []))
    return str(base_dir)


def make_answer(subject_id: str, **overrides) -> dict:
    """Build one prediction response entry, applying `overrides` to single-model defaults."""
    defaults = {
        "model": {"0": "anemia"},
        "predict": {"0": 1.0},
        "probability": {"0": 0.75},
        "threshold": {"0": 0.5},
    }
    return {subject_id: {"prediction": defaults | overrides}}


def make_small_ward() -> dict[str, list[dict]]:
    """Build a dataset of six patients over two days, small enough to verify results by hand."""
    return {
        "hd_sessions": rows(
            "id patientid chartid hddate rcdstatus sex birthday systolics pulses",
            (101, "P1", "C1", at("08:00"), "2", "1", date(1950, 3, 1), 140, 70),
            (102, "P1", "C1", at("13:00"), "3", "1", date(1950, 3, 1), 150, 72),
            (103, "P2", "C2", at("08:10"), "4", "2", date(1960, 3, 2), 130, 68),
            (104, "P3", "C3", at("09:00"), "5", "1", date(1970, 1, 1), 125, 66),
            (105, "P4", "C4", at("09:30"), "25", "3", date(2000, 2, 29), 120, None),
            (106, "P5", "C5", at("10:00"), "40", "2", date(1980, 1, 1), 118, 64),
            (
                107,
                "P2",
                "C2",
                at("08:00", YESTERDAY),
                "4",
                "2",
                date(1960, 3, 2),
                131,
                67,
            ),
            (
                108,
                "P6",
                "C6",
                at("08:00", YESTERDAY),
                "3",
                "1",
                date(1955, 5, 5),
                135,
                71,
            ),
            (
                109,
                "P6",
                "C6",
                at("14:00", YESTERDAY),
                "2",
                "1",
                date(1955, 5, 5),
                136,
                70,
            ),
        ),
        "hd_weights": rows(
            "hdid hddate dryweight postweight preweight clothweight clothweight2 wchairweight",
            (102, at("13:00"), 60, 62, 64.5, 0.5, 0.4, None),
            (102, at("13:00", YESTERDAY), 60, 99, 99, None, None, None),
            (103, at("08:00"), 55, None, 57, None, None, 2),
            (105, at("09:00"), 70, 71, 73, None, None, None),
            (105, at("09:00"), 70, 70.5, 73, None, None, None),
        ),
        "hd_plans": rows(
            "hdid hddate hdliqna dryweight",
            (102, at("07:00"), "Na 140.0", 60),
            (103, at("07:00"), "138", 55),
            (105, at("07:00"), "n/a", 70),
        ),
        "patient_baselines": rows(
            "patientid sexamheight", ("P1", 170), ("P2", None), ("P4", 160)
        ),
        "lab_results": rows(
            "patientid examdate nexam18 nexam40 nexam44",
            ("P1", date(2024, 1, 1), 10, 8, None),
            ("P1", date(2024, 2, 1), 11, None, None),
            ("P1", date(2023, 12, 1), None, None, 140),
            ("P2", None, 9, None, None),
            ("P2", date(2024, 2, 10), 9.5, None, None),
        ),
        "drug_orders": rows(
            "patientid feecode onflag",
            ("P1", "F1", "1"),
            ("P1", "F2", "1"),
            ("P1", "F3", "0"),
            ("P2", "F4", "1"),
        ),
        "price_codes": rows(
            "feecode atc_code",
            ("F1", "C09CA"),
            ("F1", "C09CA"),
            ("F2", "A10AB"),
            ("F3", "C07AG"),
            ("F4", "B01AA"),
        ),
        "device_tags": rows(
            "nfcno patientid", ("T1", "P1"), ("T2", "P1"), ("T3", "P2"), ("T4", "P4")
        ),
        "machine_readings": rows(
            "id nfcno machineid hddate startflag systolic diastolic pulse ufvolumn ufrate",
            (1, "T1", "NIKKISO-1", at("13:01"), "1", 144, 84, 75, 1, 0.5),
            (2, "T1", "NIKKISO-1", at("13:02"), "1", 143, 83, 74, 1, 0.5),
            (3, "T1", "NIKKISO-1", at("13:03"), "1", 142, 82, 73, 1.25, 0.5),
            (4, "T1", "NIKKISO-1", at("13:04"), "1", None, 81, None, 1.25, 0.5),
            (5, "T1", "NIKKISO-1", at("13:05"), "0", 1, 1, 1, 1, 1),
            (6, "T2", "nikkiso-2", at("08:30"), "1", 139, 79, 70, 2, 0.25),
            (7, "T3", None, at("08:20"), "1", None, None, None, 0.875, 0.75),
            (8, "T4", "OTHER-1", at("09:40"), "1", 118, 70, 65, 500, 300),
        ),
        "manual_vitals": rows(
            "id hdid hddate systolic diastolic pulse",
            (1, 102, at("13:10"), 145, 88, 75),
            (2, 102, at("13:30"), 150, 90, None),
            (3, 102, at("13:40"), None, 91, 76),
        ),
    }


def make_messy_ward(seed: int) -> dict[str, list[dict]]:
    """Generate random tables with nulls, ties, duplicates, edge-case strings and non-finite numbers.

    The keys are skewed: one patient, one chart and one tag each account for about a third of the rows.
    """
    rng = random.Random(seed)
    days = [date(2024, 2, 23), date(2024, 2, 28), YESTERDAY, TODAY, TODAY]
    minutes = [0, 3, 480, 483, 495, 510, 525, 540, 541, 600, 660, 1420, 1437, 1439]
    micros = [0, 0, 0, 1, 59_999_999]
    timestamps = [
        at("00:00", day) + timedelta(minutes=minute, microseconds=micro)
        for day in days
        for minute in minutes
        for micro in micros
    ]
    patients = ["0"] * 8 + [
        "",
        " 1",
        "é",
        "～",
        "\U0001f600",
        'a"b\\',
        *map(str, range(1, 11)),
    ]
    charts = ["WALKIN"] * 10 + ["", "1", "2", "病\n歷", *(f"K{n}" for n in range(16))]
    tags = ["00"] * 7 + ["", "t1", *(f"T{n}" for n in range(12))]
    machines = [
        "NIKKISO-1",
        "nikkiso-2",
        " NIKKISO",
        "X-NIKKISO",
        "ORTENZA-1",
        "Velmara_1",
        "",
        "7",
    ]
    doses = [
        "140",
        "Na 137.5",
        ".",
        "1.2.3",
        "",
        "-3",
        "1 2",
        "１４０",
        "9" * 45,
        "9" * 400,
        "a. 5",
    ]
    scores = [
        "0",
        "1",
        "0.5",
        ".35",
        "0.15",
        "9E-05",
        "0,5",
        " 0.5",
        "0.5\n",
        "NaN",
        "",
        "1.5",
        "-1",
    ]
    pressures = [None, 0, -1, 60, 89, 90, 96, 120, 150, 170, 300]
    fee_codes = ["F1", "F2", "F3", "F4", "F5", "F6", "f1", ""]
    atc_codes = [
        "C09CA",
        "C07AG",
        "C08CA",
        "A10AB",
        "c03ca",
        " C01DA ",
        "C09CA01",
        "\tC07AG",
        "B01",
        "",
    ]

    def make_floats(low: float, high: float) -> list[float]:
        return [
            NAN,
            INF,
            -INF,
            0.0,
            *(round(rng.uniform(low, high), 2) for _ in range(30)),
        ]

    def make_table(
        table_name: str,
        num_rows: int,
        default_choices: Sequence = (),
        **column_choices: Sequence,
    ) -> list[dict]:
        columns = get_column_names(SCHEMAS[table_name])
        records = [
            {
                c: (
                    None
                    if rng.random() < 0.06
                    else rng.choice(column_choices.get(c, default_choices or [0]))
                )
                for c in columns
            }
            for _ in range(num_rows)
        ]
        for row_id, row in zip(rng.sample(range(num_rows), num_rows), records):
            if "id" in row:
                row["id"] = row_id
            if "predictiondate" in row:
                row["predictiondate"] = rng.choice(timestamps)
        if table_name == "predictions":
            records += [
                row | {"id": num_rows + n}
                for n, row in enumerate(rng.choices(records, k=num_rows // 8))
            ]
        elif table_name == "machine_readings" or "id" not in columns:
            records += rng.choices(records, k=num_rows // 8)
        return records

    def make_response_body() -> str:
        entries = [
            make_answer(rng.choice(patients), probability={"0": rng.random()})
            for _ in range(3)
        ]
        return json.dumps(entries[: rng.randrange(4)])

    return {
        "hd_sessions": make_table(
            "hd_sessions",
            120,
            pressures,
            patientid=patients,
            chartid=charts,
            bedno=["A1", "", '隔離 "2"\r\n \\'],
            rcdstatus=[
                "2",
                "3",
                "4",
                "2",
                "3",
                "4",
                "25",
                "3 ",
                "4 ",
                "40",
                " 3",
                "1",
                "３",
            ],
            sex=[
                "1",
                "2",
                "02",
                " 1",
                "2 ",
                "+1",
                "-2",
                "M",
                "",
                "0",
                "10",
                "1\n",
                "0 1",
                "\t1",
            ],
            birthday=[
                date(2000, 2, 29),
                date(1950, 3, 1),
                date(2024, 6, 1),
                date(2051, 2, 28),
            ],
            **dict.fromkeys(["hddate", "startdt", "enddt"], timestamps),
        ),
        "hd_plans": make_table(
            "hd_plans",
            600,
            doses,
            hdid=range(125),
            hddate=timestamps,
            dryweight=make_floats(40, 90),
        ),
        "hd_weights": make_table(
            "hd_weights", 600, make_floats(1, 90), hdid=range(125), hddate=timestamps
        ),
        "lab_results": make_table(
            "lab_results",
            70,
            make_floats(1, 150) + [None] * 30,
            patientid=patients[:-2],
            examdate=days,
        ),
        "drug_orders": make_table(
            "drug_orders",
            70,
            patientid=patients,
            feecode=fee_codes,
            onflag=["1", "1", "1", "01", " 1"],
        ),
        "price_codes": make_table(
            "price_codes", 20, feecode=fee_codes, atc_code=atc_codes
        ),
        "patient_baselines": make_table(
            "patient_baselines",
            30,
            [0, 99, 100, 165, 180, 230, 1650],
            patientid=patients[6:],
        ),
        "device_tags": make_table(
            "device_tags", 30, nfcno=tags[5:], patientid=patients
        ),
        "manual_vitals": make_table(
            "manual_vitals", 900, pressures, hdid=range(125), hddate=timestamps
        ),
        "machine_readings": make_table(
            "machine_readings",
            900,
            make_floats(0.1, 20),
            nfcno=tags,
            machineid=machines,
            hddate=timestamps + [datetime(2000, 1, 1), datetime.min, datetime.max] * 3,
            startflag=["1"] * 8 + ["0", "1 "],
            **dict.fromkeys(["systolic", "diastolic", "pulse"], pressures + [None] * 5),
        ),
        "predictions": make_table(
            "predictions",
            900,
            scores,
            patientid=patients + [None] * 30,
            patientuuid=charts,
            category=["hypotension"] * 4 + ["Hypotension", "anemia", "貧血", ""],
            result=["0", "1", "1", "1", "0", "1.0", ""],
        ),
        "service_replies": make_table(
            "service_replies",
            60,
            job=["cohort", "monitor", "monitor", "static", "Static"],
            received_at=timestamps,
            http_status=[200, 200, 200, 299, 199, 300, 503],
            body=[
                "null",
                "",
                "<html>",
                "{}",
                "[{",
                *(make_response_body() for _ in range(15)),
            ],
        ),
        "reading_arrivals": make_table(
            "reading_arrivals", 900, timestamps, reading_id=range(950)
        ),
        "record_arrivals": make_table(
            "record_arrivals", 900, timestamps, record_id=range(950)
        ),
    }
