"""Strict parsers that convert strings to typed values.

Each takes a SQL string expression and returns a SQL expression for the parsed value, which is null for invalid
input. A plain cast would be too lenient: it accepts `1e3` as a decimal and `2023` as a date. The parsers build SQL
strings because a feed needs hundreds of expression nodes, and each `Column` call is a round trip to the JVM.
"""

from collections.abc import Mapping

from tillhouse.sources.feeds import BOOLEAN, DATE, INTEGER, TIMESTAMP, ColumnType

# Accepted boolean values (case-insensitive).
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")
# English month abbreviations (case-insensitive).
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{YEAR}-\d\d-\d\d"
_US_DATE = rf"\d\d/\d\d/{YEAR}"
_NAMED_MONTH_DATE = rf"\d\d-[A-Za-z]{{3}}-{YEAR}"
_TIME = r"\d\d:\d\d:\d\d"
_ISO_TIMESTAMP = rf"{_ISO_DATE}[ T]{_TIME}(\.\d{{1,6}})?"
_US_TIMESTAMP = f"{_US_DATE} {_TIME}"
_INTEGER = r"[+-]?\d+"
_DECIMAL = rf"{_INTEGER}(\.\d+)?"


def parse_value(expr: str, dtype: ColumnType) -> str:
    """Build SQL that parses a string as `dtype`. Decimals round half away from zero and are null on overflow."""
    if dtype.sql == "string":
        return (
            expr
            if dtype.max_length is None
            else f"if(length({expr}) <= {dtype.max_length}, {expr}, NULL)"
        )
    if dtype == BOOLEAN:
        is_true, is_false = (
            matches(expr, f"(?i){'|'.join(tokens)}")
            for tokens in (TRUE_VALUES, FALSE_VALUES)
        )
        return case_when({is_true: "true", is_false: "false"})
    if dtype == DATE:
        formats = {
            _ISO_DATE: expr,
            _US_DATE: _us_to_iso(expr),
            _NAMED_MONTH_DATE: _named_month_to_iso(expr),
        }
    elif dtype == TIMESTAMP:
        formats = {_ISO_TIMESTAMP: expr, _US_TIMESTAMP: _us_to_iso(expr)}
    else:
        formats = {_INTEGER if dtype == INTEGER else _DECIMAL: expr}
    castable = case_when(
        {matches(expr, pattern): normalized for pattern, normalized in formats.items()}
    )
    return f"try_cast({castable} AS {dtype.sql})"


def case_when(cases: Mapping[str, str]) -> str:
    """Build a CASE expression that returns the value for the first true condition, or null."""
    return f"CASE {' '.join(f'WHEN {condition} THEN {value}' for condition, value in cases.items())} END"


def matches(expr: str, pattern: str) -> str:
    """Build a SQL predicate that checks whether the entire string matches a regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"{expr} RLIKE {sql_string(anchored_pattern)}"


def sql_string(value: str) -> str:
    """Quote a SQL string literal. `$` is also escaped to prevent Spark's `${name}` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", r"\'").replace("$", r"\u0024")
        + "'"
    )


def month_number(month_name: str) -> str:
    """Build SQL that maps a month abbreviation to its number, or 0 if unrecognized."""
    return f"find_in_set(lower({month_name}), '{','.join(MONTH_NAMES)}')"


def _us_to_iso(expr: str) -> str:
    return f"concat(substr({expr}, 7, 4), '-', substr({expr}, 1, 2), '-', substr({expr}, 4, 2), substr({expr}, 11))"


def _named_month_to_iso(expr: str) -> str:
    month = month_number(f"substr({expr}, 4, 3)")
    return (
        f"concat(substr({expr}, 8, 4), '-', string({month}), '-', substr({expr}, 1, 2))"
    )
