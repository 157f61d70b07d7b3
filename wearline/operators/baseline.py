"""Profile the training data to build the baseline that live traffic is validated against."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wearline.functions.bins import equal_width_bin
from wearline.functions.sql import literal
from wearline.functions.stats import sample_std
from wearline.operators.relational import aggregate, unpivot_columns

NUM_BINS = 10
INTEGRAL, FRACTIONAL = "Integral", "Fractional"


@dataclass(frozen=True)
class FeatureBaseline:
    """Statistics of one column and the constraints all its values satisfy. The defaults describe an empty column."""

    inferred_type: str = INTEGRAL
    n_present: int = 0
    n_missing: int = 0
    completeness: float = 0.0
    is_non_negative: bool = True
    mean: float | None = None
    std: float | None = None
    min_value: float | None = None
    max_value: float | None = None
    bin_counts: tuple[int, ...] = (0,) * NUM_BINS


Baseline = Mapping[str, FeatureBaseline]


def baseline_attribute_sql(
    baseline: Baseline, columns: Sequence[str], attribute: str
) -> str:
    """Build a SQL expression that looks up a baseline attribute for the column at index ``slot``."""
    values = [
        getattr(baseline.get(column, FeatureBaseline()), attribute)
        for column in columns
    ]
    return f"get({literal(values)}, slot)"


def count_bins(
    values_df: DataFrame,
    baseline: Baseline,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count values as ``n`` per group, ``slot`` and baseline ``bin``, including underflow and overflow bins."""
    low_expr, high_expr = (
        f"CAST({baseline_attribute_sql(baseline, columns, bound)} AS DOUBLE)"
        for bound in ("min_value", "max_value")
    )
    binned_df = values_df.selectExpr(
        "*", f"{low_expr} AS low", f"{high_expr} AS high"
    ).selectExpr(
        *by, "slot", f"{equal_width_bin('value', 'low', 'high', NUM_BINS)} AS bin"
    )
    return aggregate(binned_df, [*by, "slot", "bin"], "count(bin) AS n").filter("n > 0")


def profile_baseline(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, FeatureBaseline]:
    """Profile each column that has a non-null value. Takes two passes, each collecting a few rows per column."""
    values_df = unpivot_columns(df, columns)
    stats_df = aggregate(
        values_df,
        ["slot"],
        f"IF(bool_and(value = rint(value)), '{INTEGRAL}', '{FRACTIONAL}') AS inferred_type",
        "count(value) AS n_present",
        "count(*) - count(value) AS n_missing",
        "count(value) / count(*) AS completeness",
        "min(value) >= 0 AS is_non_negative",
        "avg(value) AS mean",
        f"{sample_std('value')} AS std",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )
    stats_by_column = {
        columns[slot]: stats
        for slot, *stats in sorted(stats_df.filter("n_present > 0").collect())
    }
    partial_baseline = {
        column: FeatureBaseline(*stats) for column, stats in stats_by_column.items()
    }
    counts = {
        (columns[slot], index): n
        for slot, index, n in count_bins(values_df, partial_baseline, columns).collect()
    }
    return {
        column: FeatureBaseline(
            *stats,
            bin_counts=tuple(
                counts.get((column, index), 0) for index in range(NUM_BINS)
            ),
        )
        for column, stats in stats_by_column.items()
    }
