"""Train and validation splits.

Labels within a unit differ only by the cycle, so a random row-level split would cause label leakage. These
splits hold out either entire units or the late cycles of every unit.
"""

from pyspark.sql import DataFrame

from wearline.functions.sql import all_not_null
from wearline.operators.relational import aggregate
from wearline.schema import LABEL, UNIT_KEY

TRAIN, VALIDATION = "train", "validation"
HOLD_OUT_EVERY = 3


def held_out_sql(hold_out_every: int = HOLD_OUT_EVERY) -> str:
    """Build a SQL predicate that matches validation units."""
    return f"(unit_number % {hold_out_every} = 0)"


def assign_split(df: DataFrame, hold_out_every: int = HOLD_OUT_EVERY) -> DataFrame:
    """Add a ``split`` column: validation if the unit number is divisible by ``hold_out_every``, otherwise train."""
    return df.selectExpr(
        "*", f"IF({held_out_sql(hold_out_every)}, '{VALIDATION}', '{TRAIN}') AS split"
    )


def filter_training_units(
    df: DataFrame, hold_out_every: int = HOLD_OUT_EVERY
) -> DataFrame:
    """Return the rows that belong to training units."""
    return df.filter(
        f"{all_not_null(*UNIT_KEY)} AND NOT {held_out_sql(hold_out_every)}"
    )


def filter_validation_units(
    df: DataFrame, hold_out_every: int = HOLD_OUT_EVERY
) -> DataFrame:
    """Return the rows that belong to validation units."""
    return df.filter(f"{all_not_null(*UNIT_KEY)} AND {held_out_sql(hold_out_every)}")


def split_by_unit(
    df: DataFrame, hold_out_every: int = HOLD_OUT_EVERY
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and validation sets with no units in common."""
    return filter_training_units(df, hold_out_every), filter_validation_units(
        df, hold_out_every
    )


def assign_split_by_cycle(labelled_df: DataFrame) -> DataFrame:
    """Add a ``split`` column: train for the first two thirds of each unit's lifetime, validation for the rest."""
    return labelled_df.selectExpr(
        "*",
        f"IF(3 * cycle <= 2 * (cycle + {LABEL}), '{TRAIN}', '{VALIDATION}') AS split",
    )


def summarize_labels_by_unit(readings_df: DataFrame) -> DataFrame:
    """Return each unit's split and the count, sum, maximum and variance of its labels.

    A label is the unit's lifetime minus the cycle, so these are derived from the cycles without labelling each row.
    """
    return assign_split(
        aggregate(
            readings_df.filter(all_not_null(*UNIT_KEY)),
            UNIT_KEY,
            "count(*) AS n_rows",
            "count(cycle) AS n_labels",
            "count(cycle) * max(cycle) - sum(cycle) AS label_sum",
            "max(cycle) - min(cycle) AS label_max",
            "var_pop(cycle) AS label_variance",
        )
    )


def summarize_splits(readings_df: DataFrame) -> DataFrame:
    """Compute row counts, unit counts and the label sum and maximum for the training and validation units."""
    return aggregate(
        summarize_labels_by_unit(readings_df),
        ["split"],
        "sum(n_rows) AS n_rows",
        "count(*) AS n_units",
        f"sum(label_sum) AS sum_{LABEL}",
        f"max(label_max) AS max_{LABEL}",
    )
