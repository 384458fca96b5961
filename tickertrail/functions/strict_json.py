"""Strict JSON parsing that rejects malformed documents instead of returning partial results."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, schema_of_variant, when

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# The field name is random so that input documents cannot spoof the envelope.
_SENTINEL = f"seal_{uuid4().hex}"


def parse_json(text: Column, fields: str, in_array: bool = False) -> Column:
    """Parse ``text`` as an object with ``fields``, or as an array of such objects.

    Select the result, then pass it to `valid_document_or_null`.

    By default, ``from_json`` returns partial results for malformed documents, accepts an object as
    a single-element array, and ignores content after the first value. To detect these cases, the
    text is wrapped in an array and followed by a sentinel document. The sentinel is the second
    element only if the text is exactly one complete value.
    """
    data_type = f"STRUCT<{fields}, {_SENTINEL}: BOOLEAN>"
    sentinel_json = f'{{"{_SENTINEL}":true}}'
    if in_array:
        data_type = f"ARRAY<{data_type}>"
        sentinel_json = f"[{sentinel_json}]"
    envelope = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    return from_json(
        envelope,
        f"{_SENTINEL} ARRAY<{data_type}>, corrupt STRING",
        _STRICT_JSON_OPTIONS,
    )


def valid_document_or_null(parsed: Column, in_array: bool = False) -> Column:
    """Return the `parse_json` document if it is one complete value of the right type, else null."""
    second_element = get(parsed[_SENTINEL], 1)
    has_sentinel = (get(second_element, 0) if in_array else second_element)[_SENTINEL]
    return when(parsed["corrupt"].isNull() & has_sentinel, get(parsed[_SENTINEL], 0))


def is_string_or_null(value: Column) -> Column:
    """Return whether a VARIANT field is a string or null. A STRING field would accept any type."""
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")
