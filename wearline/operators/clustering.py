"""Deterministic k-means, to recover operating modes from noisy settings.

MLlib initializes its centres randomly, but mode numbers appear in reports and must be reproducible.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc

from wearline.functions.sql import literal, all_not_null, quoted
from wearline.operators.relational import aggregate, create_literal_dataframe
from wearline.schema import BIGINT, DOUBLE, SETTINGS, build_uniform_schema, build_schema
from wearline.session import checkpoint

Point = tuple[float, ...]


def _squared_distances_sql(columns: Sequence[str], centres: Sequence[Point]) -> str:
    """Build a SQL expression for the array of squared distances from a point to each centre."""

    def squared_distance_sql(centre: Point) -> str:
        diffs = (
            f"({quoted(column)} - {literal(value)})"
            for column, value in zip(columns, centre, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return f"array({', '.join(map(squared_distance_sql, centres))})"


def _init_centres(points_df: DataFrame, columns: Sequence[str], k: int) -> list[Point]:
    """Select up to ``k`` centres by farthest-first traversal, starting from the lexicographically smallest point."""
    centres: list[Point] = []
    while len(centres) < k:
        min_distance_expr = (
            f"array_min({_squared_distances_sql(columns, centres)})"
            if centres
            else "1D"
        )
        candidates_df = points_df.selectExpr("*", f"{min_distance_expr} AS gap").filter(
            "gap > 0"
        )
        farthest = candidates_df.orderBy(desc("gap"), *columns).select(*columns).first()
        if farthest is None:
            break
        centres.append(tuple(farthest))
    return centres


def _nearest_centre_sql(columns: Sequence[str], centres: Sequence[Point]) -> str:
    """Build a SQL expression for the index of a point's nearest centre. Ties go to the lowest index."""
    distances_expr = _squared_distances_sql(columns, centres)
    return f"(array_position({distances_expr}, array_min({distances_expr})) - 1)"


def _compute_cluster_stats(
    points_df: DataFrame,
    columns: Sequence[str],
    centres: Sequence[Point],
    previous_centres: Sequence[Point],
) -> list[Row]:
    """Return each non-empty cluster's ``mean``, size ``n`` and whether any point is newly assigned (``has_joined``)."""
    means_sql = ", ".join(f"sum({quoted(column)} * n) / sum(n)" for column in columns)
    reassigned_expr = f"bool_or(centre != {_nearest_centre_sql(columns, previous_centres) if previous_centres else -1}) AS has_joined"
    assigned_df = points_df.selectExpr(
        "*", f"{_nearest_centre_sql(columns, centres)} AS centre"
    )
    return aggregate(
        assigned_df,
        ["centre"],
        f"array({means_sql}) AS mean",
        "sum(n) AS n",
        reassigned_expr,
    ).collect()


def cluster_modes(
    readings: DataFrame,
    columns: Sequence[str] = SETTINGS,
    k: int = 6,
    max_iterations: int = 50,
) -> DataFrame:
    """Return up to ``k`` centres with their row counts ``n``, numbered ``op_mode`` from 1 in ascending order.

    Readings are aggregated to distinct weighted points once; each pass over these collects at most ``k`` rows.
    """
    points_df = checkpoint(
        aggregate(readings.filter(all_not_null(*columns)), columns, "count(*) AS n")
    )
    centres, previous_centres, clusters = _init_centres(points_df, columns, k), [], []
    for _ in range(max_iterations if centres else 0):
        clusters = _compute_cluster_stats(points_df, columns, centres, previous_centres)
        if not any(cluster.has_joined for cluster in clusters):
            break
        means = {cluster.centre: tuple(cluster.mean) for cluster in clusters}
        previous_centres, centres = centres, [
            means.get(index, centre) for index, centre in enumerate(centres)
        ]
    modes = sorted((*cluster.mean, cluster.n) for cluster in clusters)
    schema = build_schema(
        build_schema(op_mode=BIGINT), build_uniform_schema(DOUBLE, columns), n=BIGINT
    )
    return create_literal_dataframe(
        readings.sparkSession,
        [(mode_id, *mode) for mode_id, mode in enumerate(modes, 1)],
        schema,
    )
