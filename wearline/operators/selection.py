"""Column selection, partition and trajectory filters, and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wearline.functions.sql import literal, quoted
from wearline.operators.deliveries import distinct_records
from wearline.operators.relational import aggregate
from wearline.schema import FEATURES
from wearline.session import checkpoint


def select_features(df: DataFrame, label_col: str | None = None) -> DataFrame:
    """Select ``label_col``, if given, followed by the feature columns in model order. Excludes the unit key."""
    return df.select(*([label_col] if label_col else []), *FEATURES)


def find_matching_columns(df: DataFrame, substring: str) -> list[str]:
    """Return the column names that contain ``substring``, in schema order."""
    return [column for column in df.columns if substring in column]


def filter_partition(df: DataFrame, **partition_values: str) -> DataFrame:
    """Filter on partition values, such as ``hour="08"``. Other partitions are pruned."""
    for column, value in partition_values.items():
        df = df.filter(f"{quoted(column)} = {literal(value)}")
    return df


def select_series(
    readings_df: DataFrame, filename: str, unit_number: int | None = None
) -> DataFrame:
    """Filter readings to one file and, optionally, one unit."""
    file_df = readings_df.filter(f"filename = {literal(filename)}")
    return (
        file_df
        if unit_number is None
        else file_df.filter(f"unit_number = {literal(unit_number)}")
    )


def select_first_unit(readings_df: DataFrame, filename: str) -> DataFrame:
    """Return the readings of the lowest-numbered unit in a file."""
    file_df = select_series(readings_df, filename)
    return file_df.filter(
        col("unit_number") == aggregate(file_df, [], "min(unit_number)").scalar()
    )


def truncate_cycles(df: DataFrame, cutoff: float | None) -> DataFrame:
    """Keep rows whose cycle is strictly less than ``cutoff``. Returns no rows if ``cutoff`` is None."""
    return df.filter(f"cycle < {literal(cutoff)}")


def sample_records(readings_df: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample the ``n`` distinct records with the lowest ID hashes, or all records if there are fewer.

    The sample depends only on the seed and the record IDs. Only records below a hash threshold are shuffled. The
    threshold is raised until enough records qualify, so the approximate count affects cost but not the result.
    """
    hash_expr = f"xxhash64({seed}L, record_id)"
    approx_count = aggregate(
        readings_df, [], "approx_count_distinct(record_id)"
    ).first()[0]
    fraction = (1.5 * n + 100) / max(approx_count, 1)
    while fraction < 1:
        candidates_df = checkpoint(
            distinct_records(
                readings_df.filter(f"{hash_expr} < {int(fraction * 2**64) - 2**63}")
            )
        )
        if candidates_df.count() >= n:
            break
        fraction *= 4
    else:
        candidates_df = distinct_records(readings_df)
    return candidates_df.orderBy(expr(hash_expr), "record_id").limit(n)


def sample_by_key(df: DataFrame, key_col: str, percent: float, seed: int) -> DataFrame:
    """Hash-sample about ``percent`` percent of the keys in ``key_col``, consistently across batches and runs."""
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, got {percent}")
    if percent == 100:
        return df
    return df.filter(
        f"pmod(xxhash64({seed}L, {quoted(key_col)}), 1000000) < {round(percent * 10_000)}"
    )
