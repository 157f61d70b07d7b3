"""SQL expressions for splitting text into fields and parsing numbers.

Spark's built-in casts accept ``NaN``, ``7f`` and padded digits. Rigs emit such tokens when they fail, so they
must be parsed as nulls rather than measurements.
"""

NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
NUMBER_LIMIT = "1e15D"

# Fast path for typical fields: they have too few digits to reach NUMBER_LIMIT, so no range check is needed.
_SHORT_DECIMAL_PATTERN = r"-?[0-9]{1,14}+(?:\.[0-9]++)?+"


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire string matches. Avoids the ``$`` anchor, which would allow a trailing newline."""
    return rf"{text} RLIKE r'\A{pattern}\z'"


def is_number(text: str) -> str:
    """Check for ASCII digits with an optional sign, fraction and exponent, and an absolute value below 1e15."""
    in_range = f"abs(try_cast({text} AS DOUBLE)) < {NUMBER_LIMIT}"
    return f"({full_match(text, _SHORT_DECIMAL_PATTERN)} OR ({full_match(text, NUMBER_PATTERN)} AND {in_range}))"


def parse_number(text: str) -> str:
    """Parse a string as a double, returning null unless it satisfies ``is_number``."""
    return f"CASE WHEN {is_number(text)} THEN try_cast({text} AS DOUBLE) END"


def parse_numbers(fields: str) -> str:
    """Apply ``parse_number`` to each field. One regex validates typical lines; others fall back to per-field checks."""
    all_short_decimals = full_match(
        rf"array_join({fields}, '\n')",
        rf"{_SHORT_DECIMAL_PATTERN}(?:\n{_SHORT_DECIMAL_PATTERN})*+",
    )
    return f"IF({all_short_decimals}, try_cast({fields} AS ARRAY<DOUBLE>), transform({fields}, field -> {parse_number('field')}))"


def to_exact_bigint(value: str) -> str:
    """Cast a double to bigint, returning null if it has a fractional part."""
    return f"CASE WHEN {value} = rint({value}) THEN try_cast({value} AS BIGINT) END"


def is_blank(line: str) -> str:
    """Check whether a line is empty or contains only spaces. Tabs do not count as blank."""
    return f"(trim({line}) = '')"


def split_on_spaces(line: str) -> str:
    """Split a line on one or more spaces. A blank line yields an empty array."""
    return f"array_remove(split({line}, ' '), '')"


def leading_fields(line: str, num_fields: int) -> str:
    """Extract the prefix of a line through its first ``num_fields`` fields."""
    return rf"regexp_extract({line}, r'\A(?: *+[^ ]++){{0,{num_fields}}}', 0)"


def split_request_lines(request: str) -> str:
    """Split a scoring request into non-blank lines."""
    return rf"filter(split({request}, '\n'), piece -> NOT {is_blank('piece')})"


def split_request_fields(line: str) -> str:
    """Split a request line on commas without trimming, or on spaces if it has no commas."""
    return f"IF(contains({line}, ','), split({line}, ','), {split_on_spaces(line)})"
