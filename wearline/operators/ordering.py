"""Row numbers and running totals that scale to arbitrarily large groups.

A window processes each group in a single task. These operators range-partition rows into evenly sized *slices*
instead, so a large group spans many tasks, which exchange only one subtotal per group and slice.
The slices are checkpointed because range boundaries are sampled and must stay the same for every later step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_first,
    row_number,
)

from wearline.functions.sql import names, quoted
from wearline.operators.joins import join_lookup
from wearline.operators.relational import aggregate
from wearline.session import checkpoint, merge_group_sql, estimate_num_partitions


def _ascending(columns: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(column) for column in columns]


def _partition_clause(by: Sequence[str]) -> str:
    return f"PARTITION BY {names(by)}" if by else ""


def _add_slice_key(partitioned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the join key ``_part``, combining slice ID and group. Using a struct makes the join null-safe on ``by``."""
    return partitioned.selectExpr("*", f"struct({names(['_slice', *by])}) AS _part")


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    name: str = "position",
    total: str | None = None,
) -> DataFrame:
    """Number the rows of each ``by`` group from 1, in ascending ``order_by`` order with nulls last.

    Tied rows get consecutive numbers. If ``total`` is given, a column of that name holds the group's size.
    """
    sort_keys = _ascending([*by, *order_by])
    partitioned = checkpoint(
        # Break ties by input partition ID so that heavily duplicated sort keys are still split across slices.
        df.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange(estimate_num_partitions(df), *sort_keys, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )
    partition_clause = _partition_clause(by)
    offsets = _add_slice_key(
        aggregate(partitioned, ["_slice", *by], "count(*) AS _n", "max(_row) AS _last"),
        by,
    ).selectExpr(
        "_part",
        f"sum(_n) OVER ({partition_clause} ORDER BY _slice) - _last AS _shift",
        f"sum(_n) OVER ({partition_clause}) AS _total",
    )
    if by:
        joined = join_lookup(_add_slice_key(partitioned, by), offsets, ["_part"])
    else:
        joined = _add_slice_key(partitioned, by).join(
            broadcast(offsets), "_part"
        )  # One row per slice.
    total_exprs = [f"_total AS {quoted(total)}"] if total else []
    return joined.selectExpr(
        f"_row + _shift AS {quoted(name)}", *map(quoted, df.columns), *total_exprs
    )


def _add_window_totals(
    df: DataFrame, columns: Sequence[str], order_by: str, by: Sequence[str]
) -> DataFrame:
    """Add the ``add_running_totals`` columns with a plain window, for groups known to fit in one task."""
    window = f"{_partition_clause(by)} ORDER BY {quoted(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return df.selectExpr(
        "*",
        *(
            f"sum({column}) OVER ({window} CURRENT ROW) AS {column}_through"
            for column in columns
        ),
        *(
            f"sum({column}) OVER ({window} UNBOUNDED FOLLOWING) AS {column}_total"
            for column in columns
        ),
    )


def add_running_totals(
    df: DataFrame, columns: Sequence[str], order_by: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive running sum ``<column>_through`` and the group total ``<column>_total``.

    Expects pre-aggregated input: one row per group and non-null value of ``order_by``.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*by, order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    n_slices = partitioned.rdd.getNumPartitions()
    slice_keys = ["_slice", *by]
    if n_slices <= 1:
        return _add_window_totals(partitioned, columns, order_by, slice_keys).drop(
            "_slice"
        )

    subtotals = aggregate(
        partitioned, slice_keys, *(f"sum({column}) AS {column}" for column in columns)
    )
    offsets = _add_slice_key(
        _add_window_totals(subtotals, columns, "_slice", by), by
    ).selectExpr(
        "_part",
        f"count(*) OVER ({_partition_clause(by)}) > 1 AS _is_split",
        *(f"{column}_through - {column} AS {column}_before" for column in columns),
        *(f"{column}_total AS {column}_overall" for column in columns),
    )
    local_totals = _add_slice_key(
        _add_window_totals(
            partitioned.repartitionById(n_slices, "_slice"),
            columns,
            order_by,
            slice_keys,
        ),
        by,
    )
    # Only groups that cross a slice boundary need offsets, so the broadcast has at most two rows per slice.
    return local_totals.join(
        broadcast(offsets.filter("_is_split")), "_part", "left"
    ).selectExpr(
        *map(quoted, df.columns),
        *(
            f"coalesce({column}_before, 0) + {column}_through AS {column}_through"
            for column in columns
        ),
        *(
            f"coalesce({column}_overall, {column}_total) AS {column}_total"
            for column in columns
        ),
    )


def _top_n_per_partition(
    df: DataFrame, sort_keys: Sequence[Column], n: int
) -> DataFrame:
    row_index_expr = "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) AS _place"
    return (
        df.sortWithinPartitions(*sort_keys)
        .selectExpr("*", row_index_expr)
        .filter(f"_place < {n}")
        .drop("_place")
    )


def _rank_top_n(df: DataFrame, sort_keys: Sequence[Column], n: int) -> DataFrame:
    """Rank the top ``n`` rows, selected per input partition, then per group of partitions, then globally."""
    candidates = _top_n_per_partition(df, sort_keys, n).selectExpr(
        "*", f"{merge_group_sql(df)} AS _group"
    )
    top_n = (
        _top_n_per_partition(
            candidates.repartition("_group").drop("_group"), sort_keys, n
        )
        .orderBy(*sort_keys)
        .limit(n)
    )
    return top_n.select(
        row_number().over(Window.orderBy(*sort_keys)).cast("bigint").alias("position"),
        "*",
    )


def head(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows with their ``position``, avoiding a global sort."""
    return _rank_top_n(df, _ascending(order_by), n)


def get_head_and_tail(
    df: DataFrame, order_by: Sequence[str], n_head: int = 2, n_tail: int = 1
) -> DataFrame:
    """Return the first ``n_head`` and last ``n_tail`` rows with their ``position``. Overlapping rows appear once."""
    reversed_tail = _rank_top_n(
        df, [desc_nulls_first(column) for column in order_by], n_tail
    )
    tail = reversed_tail.withColumn(
        "position", aggregate(df, [], "count(*) + 1").scalar() - col("position")
    )
    return head(df, order_by, n_head).unionByName(tail.filter(f"position > {n_head}"))


def build_ordinal_codes(
    df: DataFrame, column: str, order_by: Sequence[str], name: str = "code"
) -> DataFrame:
    """Map each value of ``column`` to a dense zero-based code by first appearance. ``order_by`` must be non-null."""
    first_seen = aggregate(df, [column], f"min(struct({names(order_by)})) AS _first")
    return number_rows(first_seen, ["_first", column]).selectExpr(
        quoted(column), f"position - 1 AS {quoted(name)}"
    )


def factorize(
    df: DataFrame, column: str, order_by: Sequence[str], name: str = "code"
) -> DataFrame:
    """Join the codes from ``build_ordinal_codes`` to ``df``, dropping rows where ``column`` is null."""
    return join_lookup(df, build_ordinal_codes(df, column, order_by, name), [column])
