"""SQL expressions for equal-width bins and quantile buckets."""

from collections.abc import Sequence

from wearline.functions.sql import literal


def equal_width_bin(value: str, low: str, high: str, num_bins: int) -> str:
    """Return the bin index: 0 to ``num_bins - 1`` within the range, -1 below it and ``num_bins`` above it.

    The last bin includes ``high``, so it also holds all values of a constant column.
    """
    return f"""CASE WHEN {value} < {low} THEN -1L
                    WHEN {value} > {high} THEN {num_bins}
                    WHEN {value} = {high} THEN {num_bins - 1}
                    WHEN {value} < {high}
                    THEN least(floor({num_bins}D * ({value} - {low}) / ({high} - {low})), {num_bins - 1}) END"""


def bin_counts(bin_index: str, count: str, num_bins: int) -> str:
    """Aggregate the counts for bins 0 to ``num_bins - 1`` into an array, with zeros for empty bins."""
    return (
        "array("
        + ", ".join(
            f"sum(IF({bin_index} = {index}, {count}, 0L))" for index in range(num_bins)
        )
        + ")"
    )


def bucketize(value: str, edges: Sequence[float], include_lowest: str = "false") -> str:
    """Return the 1-based bucket ``k`` where ``edges[k - 1] < value <= edges[k]``, or null if out of range.

    When the SQL condition ``include_lowest`` is true, bucket 1 also includes the first edge.
    """
    if not edges:
        return "CAST(NULL AS BIGINT)"
    lowest_edge = literal(edges[0])
    when_clauses = " ".join(
        f"WHEN {value} <= {literal(edge)} THEN {index}L"
        for index, edge in enumerate(edges[1:], 1)
    )
    return f"""CASE WHEN {value} = {lowest_edge} AND ({include_lowest}) THEN 1L
                    WHEN {value} <= {lowest_edge} THEN NULL {when_clauses} END"""
