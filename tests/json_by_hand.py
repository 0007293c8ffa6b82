"""Pure-Python reference implementation of product JSON parsing, used to cross-check the Spark expressions."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from tillhouse.sources.feeds import BOOLEAN, PRODUCTS, TIMESTAMP, ColumnType


def parse_products(content: str) -> list[tuple]:
    """Parse the contents of a product JSON file into rows, skipping invalid records."""
    try:
        document = json.loads(
            content,
            parse_float=Decimal,
            parse_constant=_reject_value,
            object_pairs_hook=_require_unique_keys,
        )
    except ValueError:
        return []
    rows = []
    for record in document if isinstance(document, list) else [document]:
        try:
            rows.append(
                tuple(
                    _value(record.get(name), column_type)
                    for name, column_type in PRODUCTS.columns.items()
                )
            )
        except (AttributeError, ArithmeticError, ValueError):
            continue
    return rows


def _value(value: object, column_type: ColumnType) -> object:
    if value is None or (column_type == BOOLEAN and isinstance(value, bool)):
        return value
    is_string = isinstance(value, str)
    if (
        column_type.sql == "string"
        and is_string
        and len(value) <= column_type.max_length
    ):
        return value
    if (
        column_type == TIMESTAMP
        and is_string
        and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", value)
    ):
        return datetime.strptime(value, "%Y-%m-%dT%H:%M:%S")
    is_number = type(value) in (int, Decimal) or (
        is_string and re.fullmatch(r"[+-]?\d+(\.\d+)?", value)
    )
    if column_type.sql.startswith("decimal") and is_number:
        rounded = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(rounded) < 10**16:
            return rounded
    return _reject_value(value)


def _require_unique_keys(pairs: list[tuple]) -> dict:
    return dict(pairs) if len(dict(pairs)) == len(pairs) else _reject_value(pairs)


def _reject_value(value: object) -> None:
    raise ValueError(value)
