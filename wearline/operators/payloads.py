"""Encode and decode the text payloads used by scoring endpoints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.functions import text
from wearline.functions.sql import names, all_not_null, quoted
from wearline.functions.targets import served_cycles
from wearline.operators.ordering import number_rows
from wearline.operators.relational import aggregate
from wearline.schema import FEATURES


def encode_requests(readings: DataFrame, lines_per_request: int = 100) -> DataFrame:
    """Batch each file's complete readings, in ``record_id`` order, into payloads with one line per reading."""
    complete = readings.filter(all_not_null(*FEATURES)).select(
        "filename", "record_id", *FEATURES
    )
    lines = number_rows(complete, ["record_id"], by=["filename"]).selectExpr(
        "filename",
        f"(position - 1) DIV {lines_per_request} + 1 AS batch_no",
        "record_id",
        f"concat_ws(' ', {names(FEATURES)}) AS line",
    )
    return aggregate(
        lines,
        ["filename", "batch_no"],
        "count(*) AS n_lines",
        "min(record_id) AS first_record_id",
        "max(record_id) AS last_record_id",
        r"array_join(sort_array(collect_list(struct(record_id, line))).line, '\n') AS payload",
    )


def explode_requests(calls: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode each call's ``request`` into one row per line, with the ``keep`` columns and a ``fields`` array."""
    keep_columns = list(map(quoted, keep))
    lines = calls.selectExpr(
        *keep_columns, f"explode({text.split_request_lines('request')}) AS line"
    )
    return lines.selectExpr(
        *keep_columns, f"{text.split_request_fields('line')} AS fields"
    )


def decode_calls(captures: DataFrame) -> DataFrame:
    """Decode each distinct call into one typed row per request line, matching predictions by position.

    A response without exactly one value per request line cannot be aligned, so all its predictions are null.
    """
    call_columns = ("capture_id", "endpoint_name", "inference_time")
    split_payloads = (
        captures.select(*call_columns, "request", "response")
        .distinct()
        .selectExpr(
            *call_columns,
            f"{text.split_request_lines('request')} AS line",
            "split(response, ',') AS answer",
        )
        .selectExpr(
            *call_columns,
            "line",
            "IF(size(answer) = size(line), answer, array()) AS answer",
        )
    )
    lines = (
        split_payloads.selectExpr(
            *call_columns, "posexplode(arrays_zip(line, answer)) AS (index, pair)"
        )
        .selectExpr(
            *call_columns,
            "index",
            f"{text.split_request_fields('pair.line')} AS fields",
            "pair.answer",
        )
        .selectExpr(
            *call_columns,
            "index + 1L AS line_no",
            "CAST(size(fields) AS BIGINT) AS n_fields",
            f"{text.parse_numbers(f'slice(fields, 1, {len(FEATURES)})')} AS numbers",
            f"{text.parse_number('answer')} AS prediction",
        )
    )
    return lines.selectExpr(
        "capture_id",
        "line_no",
        "endpoint_name",
        "inference_time",
        "n_fields",
        *(
            f"get(numbers, {index}) AS {feature}"
            for index, feature in enumerate(FEATURES)
        ),
        "prediction",
        f"{served_cycles('prediction')} AS served_cycles",
    )
