"""SQL expressions for UTC hours. Epoch arithmetic keeps them independent of the session time zone."""

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def _floor_micros(timestamp: str, interval_micros: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {interval_micros}))"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_micros({_floor_micros(timestamp, _HOUR_MICROS)})"


def hour_partition_columns(timestamp: str) -> list[str]:
    """Return aliased expressions for the zero-padded ``year``, ``month``, ``day`` and ``hour`` partition columns."""
    date = f"date_from_unix_date(CAST({_floor_micros(timestamp, _DAY_MICROS)} DIV {_DAY_MICROS} AS INT))"
    hour = f"pmod(unix_micros({timestamp}), {_DAY_MICROS}) DIV {_HOUR_MICROS}"
    return [
        f"lpad(CAST(year({date}) AS STRING), 4, '0') AS year",
        f"lpad(CAST(month({date}) AS STRING), 2, '0') AS month",
        f"lpad(CAST(day({date}) AS STRING), 2, '0') AS day",
        f"lpad(CAST({hour} AS STRING), 2, '0') AS hour",
    ]
