"""Strict JSON parsing and type-checked extraction of variant values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse JSON as ``data_type``, returning null unless the entire string matches that schema.

    Plain ``from_json`` returns partial results for malformed documents and ignores trailing
    content. To detect both, the text is wrapped as the first of two entries in an envelope object.
    The keys are derived from a hash of the text, so the input cannot spoof them, and validation
    fails unless the text holds exactly one JSON value.
    """
    schema = f"body map<string, {data_type}>, corrupt string"

    def parse(raw_json: Column) -> Column:
        key = F.hex(F.xxhash64(raw_json))
        envelope = F.concat(
            F.lit('{"body":{"'),
            key,
            F.lit('":'),
            raw_json,
            F.lit(',"/'),
            key,
            F.lit('":null}}'),
        )

        def unwrap(parsed: Column) -> Column:
            keys_match = F.map_keys(parsed["body"]) == F.array(
                key, F.concat(F.lit("/"), key)
            )
            return F.when(
                F.isnull(parsed["corrupt"]) & keys_match,
                F.map_values(parsed["body"])[0],
            )

        return F.transform(
            F.array(F.from_json(envelope, schema, STRICT_OPTIONS)), unwrap
        )[0]

    # Bind the expression to a lambda variable so it is evaluated once despite multiple references.
    return F.transform(F.array(text), parse)[0]


def quote_numbers(text: Column, field: str) -> Column:
    """Quote the numeric values of ``field`` in JSON so parsing preserves their original text."""
    return F.regexp_replace(
        text, rf'("{field}"\s*:\s*)({JSON_NUMBER_PATTERN})(?=\s*[,}}])', '$1"$2"'
    )


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number, else null (even for numeric strings)."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer, else null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_text(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string or number, else null."""
    is_string = F.schema_of_variant(value) == "STRING"
    return F.when(is_string | F.isnotnull(json_number(value)), value.try_cast("string"))


def field_or_default(field: Column, value: Column, default: int | str) -> Column:
    """Return ``default`` if a variant field is missing, else ``value``. JSON null is not missing."""
    return F.when(F.isnull(field), default).otherwise(value)
