"""Label readings with remaining useful life (RUL): the cycle at which a unit fails minus the reading's cycle.

Lifetimes are aggregated from three narrow columns and joined back. Unlike a window partitioned by unit, this
never needs a whole trajectory in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wearline.functions.sql import all_not_null, quoted
from wearline.operators.joins import join_lookup
from wearline.operators.relational import aggregate
from wearline.schema import (
    BIGINT,
    HOUR_COLUMNS,
    LABEL,
    READING_KEY,
    UNIT_KEY,
    build_schema,
)


def get_last_cycles(readings: DataFrame, name: str = "life") -> DataFrame:
    """Return each unit's maximum cycle, or null if it has none. For a run-to-failure unit, this is its lifetime."""
    return aggregate(
        readings.filter(all_not_null(*UNIT_KEY)),
        UNIT_KEY,
        f"max(cycle) AS {quoted(name)}",
    )


def build_labelled_schema(readings: DataFrame) -> StructType:
    """Return the schema of ``readings`` with ``failure_cycle`` inserted before ``cycle``."""
    fields = [field for field in readings.schema if field.name != LABEL]
    cycle_index = [field.name for field in fields].index("cycle")
    return build_schema(
        fields[:cycle_index], build_schema(failure_cycle=BIGINT), fields[cycle_index:]
    )


def label_remaining_life(
    readings: DataFrame, lifetimes: DataFrame | None = None
) -> DataFrame:
    """Add ``failure_cycle`` to run-to-failure readings, dropping rows with a null unit key.

    If ``readings`` is a subset of the trajectories, pass ``get_last_cycles`` of the full data as ``lifetimes``.
    """
    names = build_labelled_schema(readings).names
    select_exprs = [
        f"life - cycle AS {LABEL}" if name == LABEL else quoted(name) for name in names
    ]
    return join_lookup(
        readings,
        get_last_cycles(readings) if lifetimes is None else lifetimes,
        UNIT_KEY,
    ).selectExpr(*select_exprs)


def compute_true_lifetimes(truncated: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute ``max_cycles``, the full lifetime of each labelled unit whose readings end before failure."""
    labelled = get_last_cycles(truncated, "last_cycle").join(
        labels.filter(all_not_null("remaining_cycles")), list(UNIT_KEY)
    )
    return labelled.selectExpr(
        *UNIT_KEY,
        "last_cycle",
        "remaining_cycles",
        "last_cycle + remaining_cycles AS max_cycles",
    )


def label_truncated(
    truncated: DataFrame, lifetimes: DataFrame, keep_unlabelled: bool = False
) -> DataFrame:
    """Add ``max_cycles`` from ``compute_true_lifetimes`` and the ``rul`` label to truncated readings."""
    joined = join_lookup(
        truncated,
        lifetimes.select(*UNIT_KEY, "max_cycles"),
        UNIT_KEY,
        "left" if keep_unlabelled else "inner",
    )
    return joined.selectExpr(
        *map(quoted, truncated.columns), "max_cycles", "max_cycles - cycle AS rul"
    )


def compute_lifetimes_with_means(readings: DataFrame) -> DataFrame:
    """Return each unit's ``lifetime`` along with the fleet-wide mean.

    ``mean_by_number`` is the mean when grouping by unit number alone, which treats units with the same number
    in different files as one engine.
    """
    lifetimes = get_last_cycles(readings.filter(all_not_null("cycle")), "lifetime")
    by_unit_number = aggregate(lifetimes, ["unit_number"], "max(lifetime) AS lifetime")
    return lifetimes.withColumns(
        {
            "mean_lifetime": aggregate(lifetimes, [], "avg(lifetime)").scalar(),
            "mean_by_number": aggregate(by_unit_number, [], "avg(lifetime)").scalar(),
        }
    )


def audit_hourly_labels(readings: DataFrame) -> DataFrame:
    """Report, per arrival hour, how much labels computed from that hour alone would underestimate RUL."""
    unit_hours = aggregate(
        readings.filter(all_not_null(*READING_KEY)),
        [*UNIT_KEY, *HOUR_COLUMNS],
        "count(*) AS n",
        "max(cycle) AS cycle",
    )
    shortfalls = unit_hours.selectExpr(
        *HOUR_COLUMNS,
        "n",
        "max(cycle) OVER (PARTITION BY filename, unit_number) - cycle AS shortfall",
    )
    return aggregate(
        shortfalls,
        HOUR_COLUMNS,
        "sum(n) AS n_rows",
        "sum(IF(shortfall > 0, n, 0)) AS n_wrong_rows",
        "count_if(shortfall > 0) AS n_wrong_units",
        "sum(CAST(shortfall AS DOUBLE) * n) / sum(n) AS mean_shortfall",
        "max(shortfall) AS max_shortfall",
    )
