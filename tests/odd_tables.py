"""Small test tables of edge-case rows. All data is synthetic, including the malformed lines and documents."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wearline.schema import (
    FEATURES,
    HOUR_COLUMNS,
    MEASURES,
    SENSORS,
    TABLE_SCHEMAS,
    INTEGER_FEATURES,
)

START = datetime(2020, 12, 31, 8, tzinfo=UTC)
HOURS = [START + timedelta(hours=hours) for hours in (0, 11, 16, 24, 35)]
N_PARTS = 3

INVALID_NUMBERS = [
    "NaN",
    "inf",
    "7f",
    "0x1F",
    "１２",
    ".5",
    "5.",
    "1e15",
    "1e999",
    "--1",
    "1.2.3",
    "3\tok",
    '"4"',
]
EDGE_CASE_NUMBERS = [
    "615.0",
    "615.5",
    "+7",
    "-0",
    "6.15e2",
    "6E-1",
    "000000000000000012",
    "999999999999999",
]


def generate_measurements(rng: random.Random, cycle: int | None) -> dict:
    """Generate settings and sensor values for one reading. Sensor 16 is constant; the others drift with the cycle."""
    values = {
        "op_1": rng.choice([-0.5, 0.0, 0.49, 10.002, 24.5]),
        "op_2": rng.randrange(5) / 10,
        "op_3": 95.0,
    }
    for sensor_number, name in enumerate(SENSORS, 1):
        value = (
            100 * sensor_number
            + (cycle or 0) * (sensor_number % 3) / 4
            + rng.randrange(8) / 4
        )
        values[name] = round(value) if name in INTEGER_FEATURES else value
    return values | {"sensor_measurement_16": 0.07}


def generate_feature_line(
    rng: random.Random, cycle: int, separator: str = " ", **overrides: object
) -> str:
    """Generate a delimited line of the 25 feature values."""
    values = {"cycle": cycle} | generate_measurements(rng, cycle) | overrides
    return separator.join(str(values[name]) for name in FEATURES)


def _generate_trajectories(rng: random.Random, cycles_by_unit: dict) -> list[dict]:
    rows = [
        {"filename": filename, "unit_number": unit_number, "cycle": cycle}
        | generate_measurements(rng, cycle)
        for (filename, unit_number), cycles in cycles_by_unit.items()
        for cycle in cycles
    ]
    for row in rng.sample(rows, len(rows) // 4):
        row[rng.choice(MEASURES)] = None
    rows += [
        row | generate_measurements(rng, row["cycle"]) for row in rng.sample(rows, 6)
    ]
    rows += [dict(row) for row in rng.sample(rows, 3)]
    rng.shuffle(rows)
    return [row | {"record_id": record_id} for record_id, row in enumerate(rows, 1)]


def readings(rng: random.Random) -> list[dict]:
    cycles_by_unit = {
        ("train_K00000.txt", 2): [*range(1, 15), None],
        ("train_K00000.txt", 3): [*range(1, 9), 11, 60],
        ("train_k00000.txt", 3): range(1, 6),
        ("train_k00000.txt", 4): [1],
        ("train_ü.txt", -3): [-2, 0, 1, 2],
        ("train_ü.txt", 0): [None, None],
        ("train_ü.txt", 6): [1, 1, 1, 2, 1023, 1024, 1025, 9000],
        ("train_😀.txt", 1): [1, 2, 3],
        ("train_￮.txt", 1): [1, 1],
        ("a file's ${name} \\ with, odd/signs", 5): range(3, 13),
        (None, 3): [1, 2],
        ("train_K00000.txt", None): [1, 99],
    }
    rows = _generate_trajectories(rng, cycles_by_unit)
    for row in rows:
        # Most rows arrive in cycle order, but some arrive hours late.
        arrived_at = HOURS[
            min(
                max(row["cycle"] or 0, 0) // 3 + rng.choice([0, 0, 0, 2]),
                len(HOURS) - 1,
            )
        ]
        row |= dict(
            zip(HOUR_COLUMNS, arrived_at.strftime("%Y %m %d %H").split(), strict=True)
        )
        row["sensor_measurement_5"] = None
    rows[0]["sensor_measurement_9"], rows[1]["sensor_measurement_14"] = 99999.9, -999.0
    return rows + rng.choices(rows, k=8)


def truncated_readings(rng: random.Random) -> list[dict]:
    cycles_by_unit = {
        ("test_K00000.txt", 1): range(1, 9),
        ("test_K00000.txt", 2): [1, 1, 4, None],
        ("test_K00000.txt", 3): [None],
        ("test_K00000.txt", 4): [1, 2],
        ("test_K00000.txt", None): [1],
        ("test_k00000.txt", 1): [2, 3, 1024, 4000, 4001, 20000],
        ("test_unlabelled.txt", 1): range(1, 11),
    }
    return _generate_trajectories(rng, cycles_by_unit)


def rul_labels(_rng: random.Random) -> list[dict]:
    labels = [
        ("test_K00000.txt", unit_number, rul)
        for unit_number, rul in [(1, 20), (2, 0), (3, 5), (4, None), (9, 1)]
    ]
    labels.append(("test_k00000.txt", 1, 7))
    return [
        dict(zip(TABLE_SCHEMAS["rul_labels"].names, label, strict=True))
        for label in labels
    ]


def predictions(rng: random.Random) -> list[dict]:
    input_rows = [
        row for row in readings(rng) + truncated_readings(rng) if row["filename"]
    ]
    input_rows.append({"filename": "test_unknown.txt", "unit_number": 3, "cycle": 1})
    values = [None, -1.5, 0.25, 12.0, 49.999, 50.0, 50.5, 71.25, 140.0]
    rows = [
        row | {"model_name": "wide", "prediction": rng.choice(values)}
        for row in input_rows + rng.sample(input_rows, 30)
    ]
    rows += [
        row | {"model_name": "Wide", "prediction": rng.uniform(30, 90)}
        for row in rng.sample(input_rows, 50)
    ]
    rows.append(
        {
            "model_name": "once",
            "filename": "train_k00000.txt",
            "unit_number": 3,
            "cycle": 5,
            "prediction": 1.0,
        }
    )
    return [
        row | {"prediction_id": prediction_id}
        for prediction_id, row in enumerate(rows, 1)
    ]


def raw_records(rng: random.Random) -> list[dict]:
    hour_line_pairs = [
        (
            cycle // 2,
            f"{filename} {unit} {generate_feature_line(rng, cycle)}{' extra' if cycle in extra_field_cycles else ''}  ",
        )
        for filename, unit, extra_field_cycles in [
            ("train_R.txt", 1, ()),
            ("train_r.txt", 1, (4, 5)),
            ("train_ü.txt", 3, (6,)),
        ]
        for cycle in range(1, 10)
    ]
    edge_case_lines = [
        "",
        "   ",
        "\t",
        "lonely",
        "train_R.txt 1",
        "train_R.txt 2.5 3",
        "train_R.txt 2.0 x",
        "Ω#" * 3000,
    ]
    edge_case_lines += [
        " ".join(["filename", "unit", *FEATURES]),
        hour_line_pairs[0][1] * 2,
        "  " + hour_line_pairs[1][1].replace(" ", "   "),
    ]
    edge_case_lines += [
        f"train_R.txt 7 {generate_feature_line(rng, cycle, op_2=token, sensor_measurement_17=token)}"
        for cycle, token in enumerate(INVALID_NUMBERS + EDGE_CASE_NUMBERS, 1)
    ]
    edge_case_lines.append(
        "train_R.txt 7 1.5 " + generate_feature_line(rng, 1).partition(" ")[2]
    )
    hour_line_pairs += [(rng.randrange(len(HOURS)), line) for line in edge_case_lines]
    arrival_offsets = [
        timedelta(0),
        timedelta(minutes=20),
        timedelta(hours=1, microseconds=-1),
    ]
    rows = [
        {
            "record_id": record_id,
            "arrived_at": HOURS[hour] + rng.choice(arrival_offsets),
            "line": line,
        }
        for record_id, (hour, line) in enumerate(hour_line_pairs, 1)
    ]
    rows.append(
        {
            "record_id": 0,
            "arrived_at": datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
            "line": "",
        }
    )
    return rows + rng.choices(rows, k=6)


def captures(rng: random.Random) -> list[dict]:
    valid_lines = [generate_feature_line(rng, cycle) for cycle in range(1, 12)]
    payloads = [
        (
            "\n".join(valid_lines),
            ",".join(str(cycle - 2.5) for cycle in range(len(valid_lines))),
        ),
        (f"\n{valid_lines[0]}\n   \n  {valid_lines[1]}  \n", "50.0,x"),
        (f"{valid_lines[2]}\n{valid_lines[3]}", "12.5"),
        (f"{valid_lines[4]}\r\n\t", "1,2\n"),
        (f"-{valid_lines[5]} 7", "model error, try again"),
        (
            generate_feature_line(
                rng, 3, ",", op_1="", op_2=" 0.1", sensor_measurement_5=""
            ),
            None,
        ),
        (
            generate_feature_line(
                rng, 4, ",", sensor_measurement_17=-2.5, sensor_measurement_5=-0.5
            ),
            " 3",
        ),
        (
            generate_feature_line(
                rng, 5, op_1=-7, sensor_measurement_2=-1, sensor_measurement_3=1e9
            ),
            "4e1",
        ),
        ("1 2 3", "7"),
        (",", ""),
        (None, "5"),
        ("", None),
    ]
    payloads += [
        (generate_feature_line(rng, 6, op_3=token), token)
        for token in INVALID_NUMBERS + EDGE_CASE_NUMBERS
    ]
    rows = []
    for capture_id, (request, response) in enumerate(payloads, 1):
        inference_time = rng.choice(HOURS[1:3]) + timedelta(
            minutes=rng.choice([0, 20, 59]), microseconds=capture_id
        )
        metadata = {
            "capture_id": capture_id,
            "endpoint_name": rng.choice(["main", "main", "007", "", "ü/ =%" * 60]),
        }
        timestamps = {
            "inference_time": inference_time,
            "written_at": inference_time + timedelta(hours=rng.randrange(6)),
        }
        rows.append(metadata | timestamps | {"request": request, "response": response})
    return rows + rng.choices(rows, k=12)


def trials(_rng: random.Random) -> list[dict]:
    params = {"eta": 0.3, "subsample": None, "lambda": 1.0, "max_depth": 4}
    results = [
        ("tie", "Completed", params, 30.0),
        ("tie", "Completed", None, 30.0),
        ("tie", "Stopped", params, 10.0),
        ("tie", "completed", params, 11.0),
        ("bare", "Completed", params, None),
        ("bare", "Completed", None, 44.0),
        ("unfinished", "InProgress", params, 5.0),
    ]
    return [
        dict(
            zip(
                TABLE_SCHEMAS["trials"].names,
                (trial_id, job, status, START, *rest),
                strict=True,
            )
        )
        for trial_id, (job, status, *rest) in enumerate(results, 1)
    ]


def trial_logs(_rng: random.Random) -> list[dict]:
    def format_line(
        iteration: object, train_rmse: object, validation_rmse: object
    ) -> str:
        return (
            f"[{iteration}]\ttrain-rmse:{train_rmse}\tvalidation-rmse:{validation_rmse}"
        )

    log_entries = [
        (1, 0, format_line(0, 9, 9.5)),
        (1, 1, format_line(1, 5, 1)),
        (1, 9, format_line(1, 7, 6)),
        (1, 9, format_line("01", 6, 6)),
    ]
    log_entries += [
        (1, 9, format_line(1, 2, 8)),
        (1, 10, format_line(2, 4, "6e0")),
        (1, 11, format_line(7, 3, 6.5)),
        (2, 0, format_line(0, 1, -1)),
    ]
    malformed_lines = [format_line(3, 1, token) for token in INVALID_NUMBERS] + [
        format_line(3, 1, ""),
        format_line(1234567890, 1, 0),
    ]
    malformed_lines += [
        format_line(3, 1, "0\n"),
        " " + format_line(3, 1, 0),
        format_line(3, 1, 0).upper(),
        format_line(3, "x:1", 0),
        "starting",
    ]
    log_entries += [
        (trial_id, 99, message) for message in malformed_lines for trial_id in (1, 3)
    ]
    return [
        {
            "trial_id": trial_id,
            "logged_at": START + timedelta(seconds=offset_seconds),
            "message": message,
        }
        for trial_id, offset_seconds, message in log_entries + log_entries[:3]
    ]


def monitor_docs(_rng: random.Random) -> list[dict]:
    drift = {
        "feature_name": "op_1",
        "constraint_check_type": "baseline_drift_check",
        "description": 'a "b"',
    }
    violations = json.dumps(
        {
            "violations": [
                drift,
                drift,
                {"constraint_check_type": "Baseline_drift_check"},
                {},
            ]
        }
    )
    statistics = {
        "common": {"num_present": 12.0, "num_missing": 0},
        "mean": 3,
        "std_dev": 1e-3,
        "min": -1,
        "max": 9.5,
    }
    features = [
        {
            "name": "cyclé",
            "inferred_type": "Integral",
            "numerical_statistics": statistics,
            "unknown": [1, {}],
        },
        {
            "name": "op_1",
            "completeness": 1,
            "num_constraints": {"is_non_negative": False},
        },
        {"Name": "wrong case", "numerical_statistics": {}},
    ]
    baseline = json.dumps({"features": features + features[:1]}, indent=2)
    malformed_bodies = [
        None,
        "",
        "{}",
        "[]",
        "null",
        '{"violations": null}',
        "{'violations': []}",
        '{"Violations": []}',
    ]
    malformed_bodies += [
        violations[:-1],
        violations[:40],
        violations + "}",
        violations + " x",
        violations * 2,
        f"[{violations}]",
    ]
    malformed_bodies += [
        '{"violations": []}, "x": 1',
        '{"violations": []}, "is_whole": true}',
    ]
    documents = [
        ("violations", hour, body) for hour, body in enumerate(malformed_bodies, 3)
    ]
    documents += [("violations", 0, violations), ("violations", 0, violations[:-2])]
    documents += [
        ("violations", 1, violations),
        ("violations", 1, ' {\n "violations": []\n}\n'),
    ]
    documents += [
        ("violations", 2, baseline),
        ("statistics", 0, baseline),
        ("constraints", 0, baseline),
    ]
    documents += [
        ("statistics", 1, body)
        for body in (baseline[:-1], baseline[:300], '{"features": []}', None)
    ]
    return [
        dict(
            zip(
                TABLE_SCHEMAS["monitor_docs"].names,
                (report_id, "old", kind, START + timedelta(hours=hour), body),
                strict=True,
            )
        )
        for report_id, (kind, hour, body) in enumerate(documents, 1)
    ]


TABLE_BUILDERS = {
    "readings": readings,
    "test_readings": truncated_readings,
    "rul_labels": rul_labels,
    "predictions": predictions,
    "raw_records": raw_records,
    "captures": captures,
    "trials": trials,
    "trial_logs": trial_logs,
    "monitor_docs": monitor_docs,
}


def append_part_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet part file to a table. Columns missing from a row are written as null."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])),
        part_path,
    )


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))
    )


def generate_edge_case_parts(table_name: str) -> list[list[dict]]:
    """Generate a table's rows, then shuffle and split them so that late and duplicate rows span multiple parts."""
    rng = random.Random(7)
    rows = TABLE_BUILDERS[table_name](rng)
    rng.shuffle(rows)
    return [rows[part_index::N_PARTS] for part_index in range(N_PARTS)]


def write_edge_case_tables(data_dir: Path) -> None:
    """Write all edge-case tables to ``data_dir``."""
    for table_name in TABLE_BUILDERS:
        for rows in generate_edge_case_parts(table_name):
            append_part_file(data_dir, table_name, rows)
