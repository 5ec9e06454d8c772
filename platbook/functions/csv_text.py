"""Parse and serialize CSV records and fields, following spreadsheet conventions.

Records may end with CRLF, LF or CR, even mixed within one input. Line breaks inside quoted values are preserved.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote is special only at the start of a field, and an unclosed quote extends to the end of the input.
# All quantifiers are possessive, so matching takes linear time and constant stack space for any input length.
_QUOTED = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED}"?+)?+[^,\r\n]*+'
_RECORD = rf"\G(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\r\n?|\n|\z)"


def csv_records(text: Column | str) -> Column:
    """Split file contents into records, without line terminators. An empty line yields an empty record."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 1)


def csv_fields(record: Column | str) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({_FIELD})"), 1
    )


def csv_value(field: Column) -> Column:
    """Parse a raw field by removing enclosing quotes and unescaping doubled quotes."""
    quoted_pattern = r'(?s)\A"((?:[^"]++|"")*+)"?+(.*)'
    unescaped = F.replace(
        F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    return (
        F.when(~field.startswith('"'), field)
        .when(field.rlike(r'\A"[^"]*+"\z'), F.replace(field, F.lit('"')))
        .otherwise(F.concat(unescaped, F.regexp_extract(field, quoted_pattern, 2)))
    )


def csv_values(record: Column) -> Column:
    """Parse a record into an array of field values."""
    return F.when(
        record.contains('"'), F.transform(csv_fields(record), csv_value)
    ).otherwise(F.split(record, ","))


def csv_problem(
    record: Column | str, values: Column | str, header: Column | str
) -> Column:
    """Return an error code if a record has an unclosed quote or a different field count from its header, else null."""
    return (
        F.when(
            F.rlike(record, F.lit(rf"\A(?:{_FIELD},)*+{_QUOTED}\z")), "unclosed_quote"
        )
        .when(F.size(values) < F.size(header), "short_record")
        .when(F.size(values) > F.size(header), "long_record")
    )


def csv_line(values: Iterable[Column]) -> Column:
    """Serialize string columns as one record, without a line terminator. Nulls are written as empty strings."""

    def quote_if_needed(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike(r'[",\r\n]'), quoted).otherwise(value)

    values = list(values)
    line = F.array_join(F.transform(F.array(*values), quote_if_needed), ",", "")
    # Quote a single empty field, since a blank line would not be read as a record.
    return (
        line if len(values) > 1 else F.coalesce(F.nullif(line, F.lit("")), F.lit('""'))
    )
