"""Parse fields from lines, records and documents stored in string columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    concat,
    from_json,
    from_xml,
    get,
    json_array_length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from tallyhouse.functions.text import empty_to_null

# Column in which Spark's JSON parser stores malformed records.
CORRUPT_RECORD = "_corrupt_record"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD,
}
VERBATIM_XML_OPTIONS = {"ignoreSurroundingSpaces": "false"}

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# An escaped (doubled) quote matches as two adjacent quoted segments. Possessive quantifiers keep
# matching linear and avoid stack overflows on long fields.
_QUOTED_RUNS = r'(?:"[^"]*+")*+'
_FIELD_IN_RECORD = rf"{_QUOTED_RUNS}[^,]*+"
_FIELD_IN_FILE = rf"{_QUOTED_RUNS}[^,\r\n]*+"


def build_string_schema(field_names: Sequence[str]) -> str:
    """Build an all-string DDL schema, so that no value is lost before validation."""
    return ", ".join(f"`{name}` STRING" for name in field_names)


def extract_fields_by_position(
    line: Column, separator: str, positions: Mapping[str, int]
) -> dict[str, Column]:
    """Extract named fields from a line by 1-based position; missing and empty fields are null.

    The line is split on every match of the ``separator`` regex, even inside quotes.
    """
    fields = split(line, separator)
    return {
        name: empty_to_null(get(fields, position - 1))
        for name, position in positions.items()
    }


def characters(line: Column, start: int, end: int) -> Column:
    """Extract a substring from a fixed-width line using 1-based, inclusive positions."""
    return line.substr(start, end - start + 1)


def split_csv_records(text: Column) -> Column:
    """Split a CSV document into non-blank records, preserving line breaks inside quotes."""
    record_regex = rf"(?:\A{BYTE_ORDER_MARK})?({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)"
    return F.filter(
        regexp_extract_all(text, lit(record_regex)), lambda record: trim(record) != ""
    )


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into raw fields, to be decoded with ``unquote``.

    Unlike ``from_csv``, this needs no schema, so the caller can check the field count.
    """
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_IN_RECORD})"))


def unquote(field: Column) -> Column:
    """Strip a CSV field's enclosing quotes and unescape doubled quotes."""
    unquoted = replace(
        regexp_replace(field, r'(?s)\A"(.*)"', "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse exactly one well-formed JSON object matching ``schema``; otherwise return null.

    ``from_json`` ignores content after the first value, so the text is wrapped as the first member
    of an outer object that ends with a required sentinel. Trailing content could then only be extra
    members, which are rejected by checking that the text also parses as a single array element.
    """

    def unwrap_if_valid(wrapper: Column) -> Column:
        is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
        return when(
            wrapper["ended"] & wrapper[CORRUPT_RECORD].isNull() & is_single_value,
            wrapper["value"],
        )

    wrapped = concat(lit('{"value":'), text, lit(',"ended":true}'))
    wrapper_schema = f"value STRUCT<{schema}>, ended BOOLEAN, {CORRUPT_RECORD} STRING"
    return _let(
        from_json(wrapped, wrapper_schema, STRICT_JSON_OPTIONS), unwrap_if_valid
    )


def csv_values(record: Column) -> Column:
    """Split a CSV record into unquoted field values."""
    return transform(split_csv_fields(record), unquote)


def extract_fields_by_header(
    header: Column, values: Column, field_names: Sequence[str]
) -> Column:
    """Build a struct of values looked up by header name; missing and empty fields are null."""
    indices = ((array_position(header, name) - 1).cast("int") for name in field_names)
    field_values = (empty_to_null(get(values, index)) for index in indices)
    return struct(
        *(value.alias(name) for name, value in zip(field_names, field_values))
    )


def parse_csv_document(text: Column, field_names: Sequence[str]) -> Column:
    """Parse a CSV document into an array of structs, looking up ``field_names`` in the header."""

    def parse_data_rows(records: Column) -> Column:
        data_rows = F.slice(records, 2, array_size(records))
        return transform(
            data_rows,
            lambda values: extract_fields_by_header(records[0], values, field_names),
        )

    return _let(transform(split_csv_records(text), csv_values), parse_data_rows)


def parse_json_lines_document(text: Column, field_names: Sequence[str]) -> Column:
    """Parse a JSON Lines document into an array of structs, skipping blank and malformed lines."""
    schema = build_string_schema(field_names)
    return array_compact(
        transform(split(text, "\n"), lambda line: parse_json_object(line, schema))
    )


def parse_xml_document(
    text: Column, field_names: Sequence[str], row_tag: str
) -> Column:
    """Parse an XML document into an array of structs, one per ``row_tag`` element under the root."""
    schema = f"`{row_tag}` ARRAY<STRUCT<{build_string_schema(field_names)}>>"
    return from_xml(text, schema, VERBATIM_XML_OPTIONS)[row_tag]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]
