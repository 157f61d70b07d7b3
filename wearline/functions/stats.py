"""Aggregate SQL expressions that remain well defined for constant and very small groups."""


def has_multiple_values(value: str) -> str:
    """Check whether the group has at least two distinct non-null values."""
    return f"(min({value}) < max({value}))"


def sample_std(value: str) -> str:
    """Compute the sample standard deviation: null for one value, exactly 0 for equal values despite rounding error."""
    return f"CASE WHEN {has_multiple_values(value)} THEN stddev_samp({value}) WHEN count({value}) > 1 THEN 0D END"


def rmse(residual: str) -> str:
    """Compute the root mean squared error, ignoring null residuals."""
    return f"sqrt(avg(pow({residual}, 2)))"


def r_squared(label: str, residual: str) -> str:
    """Compute the coefficient of determination, or null if the label is constant."""
    return f"CASE WHEN {has_multiple_values(label)} THEN 1 - try_divide(avg(pow({residual}, 2)), var_pop({label})) END"
