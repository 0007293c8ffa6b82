"""Pure-Python reference implementation of date and time parsing, used to cross-check the Spark expressions."""

import re
from contextlib import suppress
from datetime import datetime, timedelta

DAY = r"\d\d?"
NAME = "[a-z]{3}"
WEEKDAY = "(?:mon|tue|wed|thu|fri|sat|sun)"
ISO = rf"\d{{4}}-{DAY}-{DAY}"
CLOCK = r"\d\d?:\d\d:[0-5]\d"
TIMEZONE_PATTERN = r"(?:z|[+-](?:0\d|1[0-4])(?::?[0-5]\d)?)"
# Maps each regex (without fractional seconds) to the strptime format of its space-joined capture groups.
DATETIME_FORMATS = {
    f"({ISO})": "%Y-%m-%d",
    rf"({DAY}/{DAY}/\d{{4}})": "%m/%d/%Y",
    rf"({DAY}-{NAME}-\d{{4}})": "%d-%b-%Y",
    rf"({ISO})[ t](\d\d?)": "%Y-%m-%d %H",
    rf"({ISO})[ t](\d\d?:\d\d)(?: ?{TIMEZONE_PATTERN})?": "%Y-%m-%d %H:%M",
    f"({ISO})[ t]({CLOCK})(?: ?{TIMEZONE_PATTERN})?": "%Y-%m-%d %H:%M:%S",
    rf"({DAY}/{DAY}/\d{{4}} {CLOCK})": "%m/%d/%Y %H:%M:%S",
    rf"{WEEKDAY}, ({DAY} {NAME} \d{{4}} {CLOCK})(?: {TIMEZONE_PATTERN})?": "%d %b %Y %H:%M:%S",
    rf"{WEEKDAY}, ({DAY} {NAME} \d{{4}} {CLOCK} [ap]m)(?: {TIMEZONE_PATTERN})?": "%d %b %Y %I:%M:%S %p",
    rf"{WEEKDAY} ({NAME} {DAY} {CLOCK}) {TIMEZONE_PATTERN} (\d{{4}})": "%b %d %H:%M:%S %Y",
}


def parse_timestamp(text: str) -> datetime | None:
    """Parse text as a naive datetime, ignoring any time zone offset. Return None if it is invalid."""
    with suppress(ValueError, OverflowError):
        if (
            re.fullmatch(r"-?\d+", text, re.ASCII)
            and (epoch_value := int(text)) < 2**63
        ):
            unit_exponent = sum(
                epoch_value >= 31_536_000_000 * 1000**exponent for exponent in range(3)
            )
            return datetime(1970, 1, 1) + timedelta(
                microseconds=epoch_value * 10**6 // 1000**unit_exponent
            )
        micros = 0
        if fraction := re.search(r"(?<=:\d\d:\d\d)\.(\d{1,9})(?!\d)", text):
            text, micros = text.replace(fraction[0], "", 1), int(
                fraction[1].ljust(6, "0")[:6]
            )
        for pattern, fmt in DATETIME_FORMATS.items():
            if match := re.fullmatch(pattern, text, re.IGNORECASE | re.ASCII):
                return datetime.strptime(" ".join(match.groups()), fmt).replace(
                    microsecond=micros
                )
    return None
