"""Column names and schema definitions.

A *unit* is one engine. Unit numbers are only unique within a file, so the key is ``(filename, unit_number)``.
A unit's readings, ordered by ``cycle``, form its *trajectory*. Despite its name, ``failure_cycle`` is the number
of cycles *remaining* until failure.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

UNIT_KEY = ("filename", "unit_number")
READING_KEY = (*UNIT_KEY, "cycle")
HOUR_COLUMNS = ("year", "month", "day", "hour")
LABEL = "failure_cycle"

SETTINGS = ("op_1", "op_2", "op_3")
SENSORS = tuple(f"sensor_measurement_{number}" for number in range(1, 22))
MEASURES = (*SETTINGS, *SENSORS)
FEATURES = ("cycle", *MEASURES)
INTEGER_FEATURES = ("cycle", "sensor_measurement_17", "sensor_measurement_18")

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*parts: Iterable[StructField], **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by the named ``columns``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def build_uniform_schema(data_type: DataType, names: Iterable[str]) -> StructType:
    """Build a schema with one column of ``data_type`` for each name."""
    return build_schema(**dict.fromkeys(names, data_type))


UNIT_FIELDS = build_schema(filename=STRING, unit_number=BIGINT)
FEATURE_FIELDS = build_schema(
    **{name: BIGINT if name in INTEGER_FEATURES else DOUBLE for name in FEATURES}
)
HOUR_FIELDS = build_uniform_schema(STRING, HOUR_COLUMNS)

# Schemas of the space-delimited text formats. Fields are matched by position.
RAW_LINE_SCHEMA = build_schema(UNIT_FIELDS, FEATURE_FIELDS)
TRAJECTORY_LINE_SCHEMA = build_schema(build_schema(unit_number=BIGINT), FEATURE_FIELDS)
LABEL_LINE_SCHEMA = build_schema(remaining_cycles=BIGINT)

# Schemas of the raw, curated and published data lake zones.
RAW_ZONE_SCHEMA = build_schema(build_schema(line=STRING), HOUR_FIELDS)
CURATED_SCHEMA = build_schema(
    UNIT_FIELDS, build_schema(failure_cycle=BIGINT), FEATURE_FIELDS, HOUR_FIELDS
)
LABELLED_FEATURES_SCHEMA = build_schema(
    build_schema(failure_cycle=BIGINT), FEATURE_FIELDS
)
TRAINING_TABLE_SCHEMA = build_schema(
    LABELLED_FEATURES_SCHEMA, build_schema(split=STRING), HOUR_FIELDS
)

TRIAL_PARAMS_SCHEMA = build_schema(
    build_uniform_schema(
        DOUBLE, ("eta", "subsample", "lambda", "gamma", "alpha", "min_child_weight")
    ),
    max_depth=BIGINT,
)

TABLE_SCHEMAS = {
    "readings": build_schema(
        build_schema(record_id=BIGINT), RAW_LINE_SCHEMA, HOUR_FIELDS
    ),
    "test_readings": build_schema(build_schema(record_id=BIGINT), RAW_LINE_SCHEMA),
    "rul_labels": build_schema(UNIT_FIELDS, LABEL_LINE_SCHEMA),
    "predictions": build_schema(
        build_schema(prediction_id=BIGINT, model_name=STRING),
        UNIT_FIELDS,
        cycle=BIGINT,
        prediction=DOUBLE,
    ),
    "raw_records": build_schema(record_id=BIGINT, arrived_at=TIMESTAMP, line=STRING),
    "source_files": build_schema(filename=STRING, content=STRING),
    "captures": build_schema(
        capture_id=BIGINT,
        endpoint_name=STRING,
        inference_time=TIMESTAMP,
        written_at=TIMESTAMP,
        request=STRING,
        response=STRING,
    ),
    "trials": build_schema(
        trial_id=BIGINT,
        tuning_job=STRING,
        status=STRING,
        started_at=TIMESTAMP,
        params=TRIAL_PARAMS_SCHEMA,
        validation_rmse=DOUBLE,
    ),
    "trial_logs": build_schema(trial_id=BIGINT, logged_at=TIMESTAMP, message=STRING),
    "monitor_docs": build_schema(
        report_id=BIGINT,
        endpoint_name=STRING,
        kind=STRING,
        hour_start=TIMESTAMP,
        body=STRING,
    ),
}
