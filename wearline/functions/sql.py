"""Quote and escape identifiers and Python values for use in Spark SQL."""

from collections.abc import Iterable, Sequence

# Escape "$" because Spark applies variable substitution to "${name}" even inside quotes.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> str:
    """Return a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, columns))


def literal(value: str | float | Sequence | None) -> str:
    """Format a Python value as a SQL literal. Doubles keep full precision, and sequences become arrays."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"{float(value)!r}D"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case _:
            return f"array({', '.join(map(literal, value))})"


def all_not_null(*columns: str) -> str:
    """Return a predicate that is true when all the given columns are non-null."""
    return " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
