"""Estimate validation error with validation trajectories truncated like the test trajectories.

Errors are largest early in a unit's life, and test trajectories end early, so the raw validation and test RMSEs
are not comparable.
"""

from pyspark.sql import DataFrame

from wearline.functions.sql import names, all_not_null
from wearline.operators.joins import join_lookup
from wearline.operators.ordering import number_rows, add_running_totals
from wearline.operators.relational import aggregate
from wearline.schema import UNIT_KEY
from wearline.session import checkpoint, estimate_num_partitions

# Split trajectories into segments of cycles to bound array sizes and spread very long ones across partitions.
_SEGMENT_CYCLES = 1024
_SEGMENT_KEY = (*UNIT_KEY, "stretch")


def _length_weighted_rmse(errors_df: DataFrame, lengths_df: DataFrame) -> DataFrame:
    """Compute the RMSE per model, weighting each row by the number of lengths greater than or equal to its cycle."""
    cycle_errors_df = aggregate(
        errors_df, ["model_name", "cycle"], "sum(n) AS n", "sum(squares) AS squares"
    )
    end_markers_df = lengths_df.selectExpr("length AS cycle", "1 AS ends").unionByName(
        cycle_errors_df.selectExpr("cycle", "0 AS ends")
    )
    weights_df = add_running_totals(
        aggregate(end_markers_df, ["cycle"], "sum(ends) AS ends"), ["ends"], "cycle"
    ).selectExpr("cycle", "CAST(ends_total - ends_through + ends AS DOUBLE) AS weight")
    return aggregate(
        cycle_errors_df.join(weights_df, "cycle"),
        ["model_name"],
        "sqrt(try_divide(sum(weight * squares), sum(weight * n))) AS weighted_rmse",
    )


def _sample_lengths(
    segments_df: DataFrame, lengths_df: DataFrame, n_replicates: int, seed: int
) -> DataFrame:
    """Sample one length per replicate into ``cuts``. Hashing the unit key keeps its segments and retries consistent."""
    indexed_lengths_df = number_rows(
        lengths_df.select("length"), ["length"], name="ticket"
    )
    samples_df = (
        segments_df.withColumn(
            "n_tickets", aggregate(lengths_df, [], "nullif(count(*), 0)").scalar()
        )
        .selectExpr("*", f"explode(sequence(1, {n_replicates})) AS replicate")
        .selectExpr(
            "*",
            f"pmod(xxhash64({seed}L, {names(UNIT_KEY)}, replicate), n_tickets) + 1 AS ticket",
        )
    )
    return aggregate(
        join_lookup(samples_df, indexed_lengths_df, ["ticket"]),
        _SEGMENT_KEY,
        "sort_array(collect_list(struct(replicate, length))).length AS cuts",
    )


def _compute_cumulative_errors(errors_df: DataFrame) -> DataFrame:
    """Build the array ``so_far`` per model and segment: element i sums the errors through cycle ``first_cycle + i``."""
    segment_window = f"PARTITION BY {names(_SEGMENT_KEY)}, model_name ORDER BY cycle"
    running_totals_df = errors_df.selectExpr(
        "*",
        f"CAST(coalesce(lead(cycle) OVER ({segment_window}) - cycle, 1) AS INT) AS holds_for",
        f"struct(sum(n) OVER ({segment_window}) AS n, sum(squares) OVER ({segment_window}) AS squares) AS sums",
    )
    steps_expr = "sort_array(collect_list(struct(cycle, holds_for, sums)))"
    return aggregate(
        running_totals_df,
        [*_SEGMENT_KEY, "model_name"],
        "min(cycle) AS first_cycle",
        f"flatten(transform({steps_expr}, step -> array_repeat(step.sums, step.holds_for))) AS so_far",
    )


def bootstrap_truncated_rmse(
    residuals_df: DataFrame, lengths_df: DataFrame, seed: int, n_replicates: int = 200
) -> DataFrame:
    """Compute each model's mean RMSE and 95% interval with every unit truncated at a randomly sampled ``length``.

    ``weighted_rmse`` is the closed-form estimate that the replicates vary around. All models use the same samples.
    """
    lengths_df = lengths_df.filter(all_not_null("length"))
    errors_df = checkpoint(
        aggregate(
            residuals_df,
            ["model_name", *UNIT_KEY, "cycle"],
            "count(*) AS n",
            "sum(pow(residual, 2)) AS squares",
        )
    ).selectExpr("*", f"cycle DIV {_SEGMENT_CYCLES} AS stretch")
    segments_df = (
        errors_df.select(*_SEGMENT_KEY)
        .distinct()
        .repartition(estimate_num_partitions(residuals_df))
    )
    cutoffs_df = _sample_lengths(segments_df, lengths_df, n_replicates, seed)
    sums_at_cutoff_expr = "get(so_far, CAST(greatest(least(cut - first_cycle, size(so_far) - 1), -1) AS INT))"
    truncated_errors_df = (
        _compute_cumulative_errors(errors_df)
        .join(cutoffs_df.hint("merge"), list(_SEGMENT_KEY))
        .selectExpr(
            "model_name",
            f"posexplode(transform(cuts, cut -> {sums_at_cutoff_expr})) AS (replicate, sums)",
        )
        .select("model_name", "replicate", "sums.*")
    )
    rmse_summary_df = aggregate(
        aggregate(
            truncated_errors_df,
            ["model_name", "replicate"],
            "sqrt(sum(squares) / sum(n)) AS rmse",
        ),
        ["model_name"],
        "avg(rmse) AS mean_rmse",
        "percentile(rmse, 0.025) AS low_rmse",
        "percentile(rmse, 0.975) AS high_rmse",
    )
    return _length_weighted_rmse(errors_df, lengths_df).join(
        rmse_summary_df, "model_name", "left"
    )
