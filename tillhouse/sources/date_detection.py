"""Per-value detection of date and timestamp formats, for sources with inconsistent formatting.

Like the strict parsers in `values`, these functions take a SQL string expression and return a SQL expression for
the parsed value, which is null if parsing fails.
"""

from tillhouse.sources.values import YEAR, case_when, matches, month_number, sql_string

_YEAR = f"(?<year>{YEAR})"
_MONTH = r"(?<month>\d\d?)"
_MONTH_NAME = "(?<month>[a-z]{3})"
_DAY = r"(?<day>\d\d?)"
_WEEKDAY = "(?:mon|tue|wed|thu|fri|sat|sun)"
_HOUR = r"(?<hour>\d\d?)"
_MINUTE = r":(?<minute>\d\d)"
# Accept up to nine fractional digits and truncate to six (microseconds).
_SECOND = r":(?<second>[0-5]\d(?:\.\d{1,6})?)(?:(?<=\.\d{6})\d{1,3})?"
_TIME = f"{_HOUR}{_MINUTE}{_SECOND}"
_AM_PM = "(?<half>[ap])m"
_ZONE = r"(?:z|(?<sign>[+-])(?<zoneHour>0\d|1[0-4])(?::?(?<zoneMinute>[0-5]\d))?)"

# Supported formats (case-insensitive), each with an example of its longest form.
DATETIME_PATTERNS = (
    f"{_YEAR}-{_MONTH}-{_DAY}(?:[ t]{_HOUR}(?:{_MINUTE}(?:{_SECOND})?(?: ?{_ZONE})?)?)?",  # 2023-1-6T12:06:58.1 +02:00
    f"{_MONTH}/{_DAY}/{_YEAR}(?: {_TIME})?",  # 1/6/2023 12:06:58
    f"{_DAY}-{_MONTH_NAME}-{_YEAR}",  # 6-JAN-2023
    f"{_WEEKDAY}, {_DAY} {_MONTH_NAME} {_YEAR} {_TIME}(?: {_AM_PM})?(?: {_ZONE})?",  # Fri, 6 Jan 2023 1:06:58 PM Z
    f"{_WEEKDAY} {_MONTH_NAME} {_DAY} {_TIME} {_ZONE} {_YEAR}",  # Fri Jan 6 12:06:58 +0200 2023
)
_PARTS = (
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "second",
    "half",
    "sign",
    "zoneHour",
    "zoneMinute",
)

# Integers are Unix epoch times. The unit is the coarsest of seconds, milliseconds, microseconds and nanoseconds
# that keeps the value below 1,000 years of 365 days. Values before year 1 are rejected.
_EPOCH_NUMBER = r"-?\d+"
_MIN_EPOCH_SECONDS = -62_135_596_800
_SECONDS_IN_1000_YEARS = 31_536_000_000


def detect_timestamp(expr: str, zones_to_utc: bool = False) -> str:
    """Build SQL that parses a timestamp, keeping its local time or converting it to UTC if `zones_to_utc` is set."""
    rewrites = {
        matches(
            expr, f"(?i){layout}"
        ): rf"regexp_replace({expr}, r'(?i)\A{layout}\z', {_build_replacement_template(layout)})"
        for layout in DATETIME_PATTERNS
    }
    # A single-element transform binds the parts to a variable, so they are extracted once rather than on each use.
    parsed_timestamp = f"transform(array(split({case_when(rewrites)}, r'\\|')), parts -> {_timestamp_from_parts('parts', zones_to_utc)})[0]"
    return f"if({matches(expr, _EPOCH_NUMBER)}, {_timestamp_from_epoch(f'try_cast({expr} AS bigint)')}, {parsed_timestamp})"


def detect_date(expr: str) -> str:
    """Build SQL that parses a date, discarding any time and UTC offset."""
    return f"CAST({detect_timestamp(expr)} AS date)"


def _build_replacement_template(layout: str) -> str:
    """Build a pipe-delimited regex replacement of all `_PARTS`, leaving those absent from the pattern empty."""
    return sql_string(
        "|".join(f"${{{part}}}" if f"<{part}>" in layout else "" for part in _PARTS)
    )


def _timestamp_from_parts(parts: str, zones_to_utc: bool) -> str:
    str_parts = {name: f"{parts}[{position}]" for position, name in enumerate(_PARTS)}
    # Prepend a zero so that missing parts still cast successfully. A failing `try_cast` is very slow.
    int_parts = {name: f"int('0' || {expr})" for name, expr in str_parts.items()}
    month = f"if(length({str_parts['month']}) = 3, {month_number(str_parts['month'])}, {int_parts['month']})"
    raw_hour = int_parts["hour"]
    am_pm = str_parts["half"]
    hour_24 = f"{raw_hour} % 12 + if({am_pm} IN ('p', 'P'), 12, 0)"
    hour = case_when(
        {f"{am_pm} = ''": raw_hour, f"{raw_hour} >= 1 AND {raw_hour} <= 12": hour_24}
    )
    second = f"CAST('0' || {str_parts['second']} AS decimal(8,6))"
    local_timestamp = f"try_make_timestamp_ntz({int_parts['year']}, {month}, {int_parts['day']}, {hour}, {int_parts['minute']}, {second})"
    if not zones_to_utc:
        return local_timestamp
    minutes_to_utc = f"if({str_parts['sign']} = '-', 1, -1) * ({int_parts['zoneHour']} * 60 + {int_parts['zoneMinute']})"
    return f"timestampadd(MINUTE, {minutes_to_utc}, {local_timestamp})"


def _timestamp_from_epoch(epoch: str) -> str:
    micros = f"""CASE WHEN {epoch} < {_MIN_EPOCH_SECONDS} THEN NULL
        WHEN {epoch} < {_SECONDS_IN_1000_YEARS} THEN {epoch} * 1000000
        WHEN {epoch} < {_SECONDS_IN_1000_YEARS * 10**3} THEN {epoch} * 1000
        WHEN {epoch} < {_SECONDS_IN_1000_YEARS * 10**6} THEN {epoch}
        ELSE {epoch} DIV 1000 END"""
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01')"
