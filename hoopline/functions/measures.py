"""Parse and validate numeric feed values, which may be quoted, signed or malformed."""

from __future__ import annotations

_INTEGER_PATTERN = "[+-]?[0-9]{1,9}"

_NUMERIC_PATTERNS = {
    "INT": rf"\A{_INTEGER_PATTERN}\z",
    "DOUBLE": rf"\A{_INTEGER_PATTERN}([.][0-9]+)?\z",
}

# Match the end of a JSON key, and unquoted numbers whose exponent Spark's JSON reader adds or drops.
_JSON_KEY_END_PATTERN = r'"(?<=\w")\s*+:\s*+'
_REFORMATTED_NUMBER_PATTERN = (
    r"-?(?:(?:0|[1-9]\d*+)(?:\.\d++)?[eE][+-]?\d++|0\.000\d++|[1-9]\d{6,}+\.\d++)"
)


def preserve_number_literals(json_expr: str) -> str:
    """Quote the numeric literals in `json_expr` that JSON parsing would otherwise reformat.

    Spark reads an unquoted 0.0001 as '1.0E-4' and an unquoted 1e2 as '100.0', so the valid value
    would fail validation and the malformed one would pass.
    """
    return f"""regexp_replace({json_expr}, r'({_JSON_KEY_END_PATTERN})({_REFORMATTED_NUMBER_PATTERN})', '$1"$2"')"""


def _is_valid_number(expr: str, sql_type: str) -> str:
    return f"{expr} RLIKE r'{_NUMERIC_PATTERNS[sql_type]}'"


def measure(expr: str, sql_type: str) -> str:
    """Parse `expr` as an INT or DOUBLE, returning null if it is missing or malformed."""
    return f"CASE WHEN {_is_valid_number(expr, sql_type)} THEN try_cast({expr} AS {sql_type}) END"


def is_malformed(expr: str, sql_type: str) -> str:
    """Check for invalid numbers such as '', '--' or '34:12'. Null does not count as malformed."""
    return f"coalesce(NOT {_is_valid_number(expr, sql_type)}, false)"


def cast_with_zero_default(expr: str, sql_type: str) -> str:
    """Cast an already validated measure for storage, defaulting null to 0."""
    return f"coalesce(try_cast({expr} AS {sql_type}), 0)"
