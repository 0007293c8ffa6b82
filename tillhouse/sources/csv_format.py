"""Parse and validate CSV source files using built-in Spark expressions.

Each line is one record, with fields in the feed's column order. Missing fields are null and extra ones are dropped.
Whitespace around a field is trimmed. Quoted fields are read verbatim, with `""` as an escaped quote. In unquoted
fields, quotes are literal and a backslash escapes the next character.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.checked import with_validation_result
from tillhouse.sources.date_detection import detect_date, detect_timestamp
from tillhouse.sources.feeds import DATE, TIMESTAMP, ColumnType, Feed, SchemaError
from tillhouse.sources.stage import Stage
from tillhouse.sources.values import case_when, matches, parse_value, sql_string

WHITE_SPACE = " \t\r"
# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("NULL", "null", "")

_UNQUOTE_FIELD_LAMBDA = r"""field -> CASE
    WHEN startswith(field, '"') THEN replace(substr(field, 2, length(field) - 2), '""', '"')
    WHEN contains(field, '\\') THEN regexp_replace(field, r'(?s)\\(.)', '$1')
    ELSE field END"""


@dataclass(frozen=True)
class CsvFormat:
    """CSV reader and its parsing options.

    Dates use `yyyy-MM-dd`, `MM/dd/yyyy` or `dd-MMM-yyyy`; timestamps add `HH:mm:ss` to the first two.
    `detect_dates` enables all `date_detection` formats. UTC offsets are ignored unless `zones_to_utc` is set.
    A line is rejected if any `required` column is null. If the files contain a subset of the feed's columns or
    use a different order, list their fields in `columns`; the remaining columns are null.
    """

    delimiter: str = ","
    null_tokens: tuple[str, ...] = NULL_TOKENS
    detect_dates: bool = False
    zones_to_utc: bool = False
    required: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter in '"\\\r\n':
            raise ValueError(f"{self.delimiter!r} cannot separate fields.")

    def read(
        self, stage: Stage, folder: str, feed: Feed, skip_paths: DataFrame | None = None
    ) -> DataFrame:
        """Read and validate the records in a stage folder."""
        return self.check(stage.csv_lines(folder, skip_paths), feed)

    def check(self, lines: DataFrame, feed: Feed) -> DataFrame:
        """Split lines into fields, then cast and validate them, without a shuffle."""
        if unknown_columns := [
            name for name in self.columns if name not in feed.columns
        ]:
            raise SchemaError(f"{feed.table} has no columns {unknown_columns}.")
        field_exprs = dict.fromkeys(feed.columns, "string(NULL)")
        field_exprs |= {
            name: f"get(_fields, {position})"
            for position, name in enumerate(self.columns or feed.columns)
        }
        records = (
            lines.selectExpr(
                "path AS _path",
                "modified_at AS _modified_at",
                r"if(endswith(line, '\r'), trim(TRAILING '\r' FROM line), line) AS _text",
                r"coalesce(line RLIKE '[^ \t\r]', false) AS _is_record",
            )
            .withColumn("_fields", F.expr(self._fields("_text")))
            .selectExpr(
                "*",
                *(
                    f"{self._value(field_exprs[name], dtype)} AS `{name}`"
                    for name, dtype in feed.columns.items()
                ),
            )
        )
        is_present = {name: f"{expr} IS NOT NULL" for name, expr in field_exprs.items()}
        return with_validation_result(
            records,
            feed,
            "_text",
            is_present,
            "if(_fields IS NULL, 'bad_quoting', NULL)",
            self.required,
        )

    def _value(self, expr: str, dtype: ColumnType) -> str:
        strict_value = parse_value(expr, dtype)
        if self.detect_dates and dtype == DATE:
            return f"coalesce({strict_value}, {detect_date(expr)})"
        if self.detect_dates and dtype == TIMESTAMP:
            return (
                f"coalesce({strict_value}, {detect_timestamp(expr, self.zones_to_utc)})"
            )
        return strict_value

    def _fields(self, line: str) -> str:
        """Build SQL that splits a line into an array of fields, or returns null if its quoting is malformed.

        Most lines have no special characters and use a simple split; only the rest need a regular expression.
        """
        padding = WHITE_SPACE.replace(self.delimiter, "")
        delimiter_pattern = rf"\x{{{ord(self.delimiter):x}}}"
        # Possessive quantifiers never backtrack, which keeps matching linear and avoids stack overflows on long lines.
        quoted_pattern = '"(?:[^"]++|"")*+"'
        unquoted_pattern = rf'(?!")(?:[^{delimiter_pattern}\\{padding}]++|\\.?+|[{padding}]++(?=[^{delimiter_pattern}]))*+'
        field_pattern = rf"(?s){delimiter_pattern}[{padding}]*+({quoted_pattern}|{unquoted_pattern})[{padding}]*+"

        special_chars = '"\\' + padding.replace(" ", "")
        is_plain = " AND ".join(
            f"NOT contains({line}, {sql_string(character)})"
            for character in special_chars
        )
        # Java splits on a single character, escaped or not, without compiling a pattern for each line.
        separator = sql_string(
            self.delimiter if self.delimiter.isalnum() else f"\\{self.delimiter}"
        )
        prefixed_line = f"concat({sql_string(self.delimiter)}, {line})"
        split_cases = {
            is_plain: f"transform(split({line}, {separator}), field -> trim(field))",
            matches(
                prefixed_line, f"(?:{field_pattern})++"
            ): f"transform(regexp_extract_all({prefixed_line}, {sql_string(field_pattern)}), {_UNQUOTE_FIELD_LAMBDA})",
        }
        is_null = (
            " OR ".join(f"field = {sql_string(token)}" for token in self.null_tokens)
            or "false"
        )
        return (
            f"transform({case_when(split_cases)}, field -> if({is_null}, NULL, field))"
        )
