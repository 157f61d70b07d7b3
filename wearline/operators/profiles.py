"""Summary tables for exploratory charts and dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wearline.functions.bins import bin_counts, bucketize, equal_width_bin
from wearline.functions.sql import literal, all_not_null, quoted
from wearline.functions.stats import sample_std, has_multiple_values
from wearline.operators.joins import join_lookup
from wearline.operators.ordering import number_rows
from wearline.operators.relational import (
    aggregate,
    aggregate_columns,
    map_slots_to_names,
    unpivot_columns,
)
from wearline.schema import FEATURES, LABEL, SENSORS, SETTINGS, UNIT_KEY

_MAX_ARRAY_LENGTH = 2**31 - 1


def _unpivot_non_null(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    return unpivot_columns(df, columns, keep).filter("value IS NOT NULL")


def compute_feature_distributions(
    df: DataFrame, by: Sequence[str], columns: Sequence[str] = FEATURES, bins: int = 10
) -> DataFrame:
    """Compute the range, mean and histogram of each ``feature`` per group, using the same bins for all groups."""
    ranges = aggregate(
        _unpivot_non_null(df, columns),
        ["slot"],
        "min(value) AS low",
        "max(value) AS high",
    )
    binned = (
        _unpivot_non_null(df, columns, keep=by)
        .join(broadcast(ranges), "slot")  # One row per column.
        .selectExpr("*", f"{equal_width_bin('value', 'low', 'high', bins)} AS bin")
    )
    distributions = aggregate(
        binned,
        [*by, "slot"],
        "count(*) AS n",
        "avg(value) AS mean",
        "min(value) AS min_value",
        "max(value) AS max_value",
        f"{bin_counts('bin', '1L', bins)} AS bin_counts",
    )
    return map_slots_to_names(distributions, columns)


def fit_setting_trends(
    labelled: DataFrame, settings: Sequence[str] = SETTINGS
) -> DataFrame:
    """Fit a least-squares regression of remaining life on each setting, per file and overall (filename ``*``)."""
    points = _unpivot_non_null(
        labelled.filter(all_not_null("filename", LABEL)),
        settings,
        keep=["filename", LABEL],
    )
    setting_varies = has_multiple_values("value")
    label_varies = has_multiple_values(LABEL)
    agg_exprs = [
        "count(*) AS n",
        f"CASE WHEN {setting_varies} THEN IF({label_varies}, regr_slope({LABEL}, value), 0D) END AS slope",
        f"CASE WHEN {setting_varies} THEN IF({label_varies}, regr_intercept({LABEL}, value), min({LABEL})) END AS intercept",
        f"CASE WHEN {setting_varies} AND {label_varies} THEN regr_r2({LABEL}, value) END AS r2",
    ]
    trends = points.groupingSets(
        [["slot", "filename"], ["slot"]], "slot", "filename"
    ).agg(*map(expr, agg_exprs))
    return map_slots_to_names(trends, settings, "setting").selectExpr(
        "IF(filename IS NULL, 'all', 'file') AS scope",
        "coalesce(filename, '*') AS filename",
        "* EXCEPT (filename)",
    )


def compute_setting_life_histogram(
    labelled: DataFrame, settings: Sequence[str] = SETTINGS, bins: int = 20
) -> DataFrame:
    """Compute an equal-width 2D histogram of each setting against remaining life, with both marginal totals."""
    points = _unpivot_non_null(
        labelled.filter(all_not_null(LABEL)), settings, keep=[LABEL]
    )
    ranges = aggregate(
        points,
        ["slot"],
        "min(value) AS low",
        "max(value) AS high",
        f"min({LABEL}) AS shortest",
        f"max({LABEL}) AS longest",
    )
    binned = points.join(broadcast(ranges), "slot").selectExpr(  # One row per setting.
        "slot",
        f"{equal_width_bin('value', 'low', 'high', bins)} AS setting_bin",
        f"{equal_width_bin(LABEL, 'shortest', 'longest', bins)} AS life_bin",
    )
    histogram = aggregate(
        binned, ["slot", "setting_bin", "life_bin"], "count(*) AS n"
    ).selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY slot, setting_bin) AS n_setting_bin",
        "sum(n) OVER (PARTITION BY slot, life_bin) AS n_life_bin",
    )
    return map_slots_to_names(histogram, settings, "setting")


def count_by_bucket(
    df: DataFrame,
    column: str,
    edges: Sequence[float],
    by: Sequence[str] = (),
    include_lowest: str = "false",
) -> DataFrame:
    """Count rows per group and bucket (see ``bucketize``), with bucket bounds. Bucket 0 holds out-of-range rows."""
    bucket_expr = bucketize(quoted(column), edges, include_lowest)
    counts = aggregate(
        df.selectExpr("*", f"coalesce({bucket_expr}, 0) AS bucket"),
        [*by, "bucket"],
        "count(*) AS n_rows",
    )
    bounds = f"CAST({literal(edges)} AS ARRAY<DOUBLE>)"
    return counts.selectExpr(
        *map(quoted, by),
        "bucket",
        f"IF(bucket > 0, get({bounds}, CAST(bucket AS INT) - 1), NULL) AS lo",
        f"IF(bucket > 0, get({bounds}, CAST(bucket AS INT)), NULL) AS hi",
        "n_rows",
    )


def compute_wear_curves(
    trajectories: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Compute each sensor's mean, min and max across units, per file and cycle. Expects one row per unit and cycle."""
    curves = aggregate_columns(
        trajectories,
        ["filename", "cycle"],
        sensors,
        n_units="count({})",
        total="sum({})",
        min_value="min({})",
        max_value="max({})",
    )
    curves = curves.filter("n_units > 0").selectExpr(
        "filename",
        "slot",
        "cycle",
        "n_units",
        "total / n_units AS mean",
        "min_value",
        "max_value",
    )
    return map_slots_to_names(curves, sensors, "sensor")


def pivot_trajectories(
    trajectories: DataFrame, sensor: str, units_per_row: int = _MAX_ARRAY_LENGTH
) -> DataFrame:
    """Pivot one sensor into a cycle-by-unit matrix per file. Expects one row per unit and cycle.

    ``unit_values`` has one element per unit, ordered by unit number. A file with more than ``units_per_row``
    units is split into several matrices, numbered by ``page`` from 1, to limit row size. Data is shuffled in
    sparse form and only padded with nulls in the final step.
    """
    units = number_rows(
        trajectories.select(*UNIT_KEY).distinct(),
        ["unit_number"],
        by=["filename"],
        total="n_units",
    )
    unit_positions = units.selectExpr(
        *UNIT_KEY,
        f"(position - 1) DIV {units_per_row} + 1 AS page",
        f"CAST((position - 1) % {units_per_row} + 1 AS INT) AS place",
        f"CAST(least(n_units - (position - place), {units_per_row}) AS INT) AS width",
    )
    sparse = aggregate(
        join_lookup(trajectories, unit_positions, UNIT_KEY).selectExpr(
            "*", f"CAST({quoted(sensor)} AS DOUBLE) AS value"
        ),
        ["cycle", "filename", "page", "width"],
        "sort_array(collect_list(struct(place, value))) AS cells",
        "count(value) AS n_present",
    )
    null_expr = "CAST(NULL AS DOUBLE)"
    dense_expr = f"""concat(
        flatten(transform(cells, (cell, index) -> concat(
            array_repeat({null_expr}, cell.place - coalesce(get(cells, index - 1).place, 0) - 1), array(cell.value)))),
        array_repeat({null_expr}, width - element_at(cells, -1).place))"""
    return sparse.selectExpr(
        "filename", "page", "cycle", f"{dense_expr} AS unit_values", "n_present"
    )


def profile_operating_modes(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Compute each sensor's mean and standard deviation per file and mode (``op_1`` rounded to the nearest integer)."""
    readings_with_mode = readings.filter(all_not_null(*UNIT_KEY, "op_1")).selectExpr(
        "*", "floor(op_1 + 0.5D) AS op_mode"
    )
    profile = aggregate(
        _unpivot_non_null(readings_with_mode, sensors, keep=["filename", "op_mode"]),
        ["filename", "op_mode", "slot"],
        "count(*) AS n",
        "avg(value) AS mean",
        f"{sample_std('value')} AS std",
    )
    mode_counts = aggregate(
        readings_with_mode, ["filename"], "count(DISTINCT op_mode) AS n_modes"
    )
    return join_lookup(
        map_slots_to_names(profile, sensors, "sensor"), mode_counts, ["filename"]
    )
