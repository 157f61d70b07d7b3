"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from wearline.functions.sql import names, quoted
from wearline.operators.relational import aggregate
from wearline.session import (
    get_broadcast_threshold,
    checkpoint,
    estimate_input_bytes,
    generate_unique_name,
)

_FIELD_BYTES = 8


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split skewed partitions.

    AQE will not split them when an aggregation before or after the join shares its partitioning, which is
    typical when all steps group by unit. Adding a hash to the join keys gives the join its own partitioning, and
    a sort key that is cheaper to compare than file names with a common prefix.
    """
    hash_column = generate_unique_name("key_hash")
    hash_expr = f"xxhash64({names(keys)}) AS {hash_column}"
    return (
        left.selectExpr("*", hash_expr)
        .join(right.selectExpr("*", hash_expr), [hash_column, *keys], how)
        .drop(hash_column)
    )


def _row_bytes_sql(schema: StructType, prefix: str = "") -> str:
    """Return SQL estimating the in-memory size of a row of numeric, numeric array, string, binary and struct fields."""
    size_exprs = [str(_FIELD_BYTES * (len(schema) + 1))]
    for field in schema:
        field_path = prefix + quoted(field.name)
        if isinstance(field.dataType, StructType):
            size_exprs.append(_row_bytes_sql(field.dataType, f"{field_path}."))
        elif isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({field_path}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(
                f"{_FIELD_BYTES}L * coalesce(array_size({field_path}), 0)"
            )
    return " + ".join(size_exprs)


def materialize_lookup(lookup: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a lookup table and count its rows. Hint a broadcast join only if it fits the broadcast threshold."""
    lookup = checkpoint(lookup)
    n_rows, n_bytes = aggregate(
        lookup, [], "count(*)", f"coalesce(sum({_row_bytes_sql(lookup.schema)}), 0)"
    ).first()
    return (
        lookup.hint(
            "broadcast"
            if n_bytes <= get_broadcast_threshold(lookup.sparkSession)
            else "merge"
        ),
        n_rows,
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregated lookup table, such as unit lifetimes, to ``df`` with a broadcast or skew-aware join.

    The planner cannot reliably estimate an aggregate's size, and would shuffle all of ``df`` before it is known. The
    lookup is therefore materialized and measured first, unless ``df`` is so small that the shuffle is cheaper.
    """
    if 0 <= get_broadcast_threshold(df.sparkSession) < estimate_input_bytes(df):
        lookup, _ = materialize_lookup(lookup)
    return join_skewed(df, lookup, keys, how)
