"""Strict decoding of JSON messages.

``from_json`` is fast, but ambiguous in two ways. It coerces any JSON value into a string field, so ``17``
looks like ``"17"``, and it reports syntax errors and numeric type mismatches identically. Clean messages
are parsed once. Only ambiguous ones are reparsed to validate their syntax and JSON types.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    is_valid_utf8,
    length,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, MapType

from tradewind.functions.text import apply_mapping
from tradewind.functions.times import parse_iso_time
from tradewind.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    TOPIC_SCHEMAS,
    make_schema,
)

DESERIALIZATION_ERROR = "deserialization"
PROCESSING_ERROR = "processing"

# Maps each topic to the names of the fields to decode.
FieldsByTopic = Mapping[str, Collection[str]]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}

# Pattern for a JSON string, and the prefix added to distinguish strings from other JSON values.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"

# Limits that Spark's JSON parser enforces even on valid JSON, and a heuristic for input that may exceed them.
_PARSER_LIMITS = "1,000 levels, 1,000 digits in a number, 50,000 characters in a name or 20 million in a text"
_NEAR_PARSER_LIMITS_PATTERN = (
    r"\A(?:[^\[{]*+[\[{]){999}|(?<![\d.])[\d.]{1000}|(?s:\A.{50000})"
)

# Matches a newline-delimited value that may have been coerced from a non-string JSON type.
_NON_STRING_PATTERN = r'\n(?:[\[{]|(?:true|false|"?-?Infinity"?|[-\d][-+.\deE]*+)\n)'


def filter_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.filter(col("topic") == topic)


def problem(error_kind: str, error_message: Column | str) -> Column:
    """Build a struct of ``error_kind`` and ``error`` describing why a message is rejected."""
    return struct(
        lit(error_kind).alias("error_kind"), lit(error_message).alias("error")
    )


def field_error(field_name: Column) -> Column:
    """Return a decoded message's payload error, falling back to an error for ``field_name`` if that is not null."""
    error_message = concat(lit("missing, null or mistyped field: "), field_name)
    return coalesce(
        "payload_problem",
        when(field_name.isNotNull(), problem(PROCESSING_ERROR, error_message)),
    )


def decode(messages: DataFrame, fields_by_topic: FieldsByTopic) -> DataFrame:
    """Filter messages to the topics in ``fields_by_topic`` and add one typed column per requested field.

    A field is null if it is missing, null or mistyped. Only the fields requested for a message's own topic
    are validated. Two error columns are added: ``payload_problem``, set if the value is not a JSON object,
    and ``mistyped_field``, the first field whose type or format does not match the schema.
    """
    field_types = _declared_types(fields_by_topic)
    field_exprs = [
        f"IF(array_contains(mistyped, '{name}'), NULL, payload.{name}) AS {name}"
        for name in field_types
    ]
    timestamp_cols = {
        name: parse_iso_time(col(name), suffix="Z")
        for name, dtype in field_types.items()
        if dtype == TIMESTAMP_NTZ
    }
    invalid_timestamp_fields = [
        when(col(name).isNull() & col(f"payload.{name}").isNotNull(), name)
        for name in timestamp_cols
    ]
    decoded_df = (
        _parse_payloads(
            messages.filter(col("topic").isin(*fields_by_topic)), fields_by_topic
        )
        .selectExpr("*", *field_exprs)
        .withColumns(timestamp_cols)
    )
    return decoded_df.select(
        *messages.columns,
        *field_types,
        _payload_error().alias("payload_problem"),
        coalesce(get("mistyped", 0), *invalid_timestamp_fields).alias("mistyped_field"),
    )


def raw_json_fields() -> Column:
    """Return the ``name`` and ``value`` of each top-level field in ``msg_value``, or null if it is not a JSON object.

    Duplicate keys are preserved. JSON nulls become null; other values are only meant for ``is_mistyped``.
    """
    marked_json = regexp_replace(
        _decode_utf8(), _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"'
    )

    def extract_entries(parsed: Column) -> Column:
        return when(
            parsed["seal"] == _message_checksum(), map_entries(parsed["payload"])
        )

    entries = transform(
        array(_parse_in_envelope(marked_json, payload=MapType(STRING, STRING))),
        extract_entries,
    )[0]
    return transform(
        entries,
        lambda entry: struct(
            _strip_marker(entry["key"]).alias("name"), entry["value"].alias("value")
        ),
    )


def is_mistyped(field: Column, fields_by_topic: FieldsByTopic) -> Column:
    """Return whether a ``raw_json_fields`` entry is requested for its topic and has the wrong type or format."""
    name = field["name"]
    value = field["value"]
    field_types = _declared_types(fields_by_topic)
    is_string = value.startswith(_STRING_MARKER)
    type_checks = {
        STRING: is_string,
        TIMESTAMP_NTZ: is_string
        & parse_iso_time(_strip_marker(value), suffix="Z").isNotNull(),
        INT: value.rlike(r"\A-?\d+\z") & value.try_cast(INT).isNotNull(),
        DOUBLE: value.rlike(r"\A-?\d") & (F.abs(value.try_cast(DOUBLE)) < math.inf),
    }
    has_declared_type = coalesce(
        *(
            when(
                name.isin([key for key in field_types if field_types[key] == dtype]),
                check,
            )
            for dtype, check in type_checks.items()
        )
    )
    is_requested = apply_mapping(
        col("topic"),
        {topic: name.isin(*names) for topic, names in fields_by_topic.items()},
    )
    return is_requested & value.isNotNull() & ~has_declared_type


def _declared_types(fields_by_topic: FieldsByTopic) -> dict[str, DataType]:
    return {
        name: TOPIC_SCHEMAS[topic][name].dataType
        for topic, names in fields_by_topic.items()
        for name in names
    }


def _decode_utf8() -> Column:
    return try_validate_utf8(col("msg_value").cast("string"))


def _message_checksum() -> Column:
    return xxhash64("msg_value")


def _strip_marker(text: Column) -> Column:
    return substr(text, lit(len(_STRING_MARKER) + 1))


def _parse_in_envelope(json_text: Column, **payload: DataType) -> Column:
    """Parse JSON wrapped in an envelope object to detect trailing content.

    The parser ignores anything after the first document. The envelope forces it to keep reading: the
    input is a single document only if the parser reaches the ``seal`` checksum appended after it.
    """
    envelope = concat(
        lit('{"payload":'),
        json_text,
        lit(',"seal":'),
        _message_checksum().cast("string"),
        lit("}"),
    )
    return from_json(
        envelope,
        make_schema(**payload, seal=BIGINT, complaint=STRING),
        _STRICT_JSON_OPTIONS,
    )


def _parse_payloads(messages: DataFrame, fields_by_topic: FieldsByTopic) -> DataFrame:
    """Add ``is_json``, ``payload`` (null unless a JSON object) and ``mistyped`` (the names of mistyped fields)."""
    raw_types = {
        name: STRING if dtype == TIMESTAMP_NTZ else dtype
        for name, dtype in _declared_types(fields_by_topic).items()
    }
    string_cols = [
        f"payload.{name}" for name, dtype in raw_types.items() if dtype == STRING
    ]
    has_parse_error = col("parsed.complaint").isNotNull()
    needs_reparse = has_parse_error | concat_ws(
        "\n", lit(""), *string_cols, lit("")
    ).rlike(_NON_STRING_PATTERN)
    for name in (name for name, dtype in raw_types.items() if dtype == DOUBLE):
        needs_reparse |= F.abs(f"payload.{name}") == math.inf

    def accumulate_mistyped(acc: Column, field: Column) -> Column:
        other_names = array_remove(acc, field["name"])
        return when(
            is_mistyped(field, fields_by_topic),
            array_append(other_names, field["name"]),
        ).otherwise(other_names)

    # If the reparse fails, treat every field as mistyped.
    mistyped_fields = coalesce(
        aggregate(
            raw_json_fields(), array().cast("array<string>"), accumulate_mistyped
        ),
        lit([*raw_types]),
    )
    parsed_checksum = when(
        has_parse_error, _parse_in_envelope(_decode_utf8())["seal"]
    ).otherwise(col("parsed.seal"))
    return (
        messages.withColumn(
            "parsed",
            _parse_in_envelope(_decode_utf8(), payload=make_schema(**raw_types)),
        )
        .withColumn("is_json", parsed_checksum == _message_checksum())
        .withColumn("payload", when(col("is_json"), col("parsed.payload")))
        .withColumn(
            "mistyped",
            when(col("payload").isNotNull() & needs_reparse, mistyped_fields),
        )
    )


def _payload_error() -> Column:
    value = col("msg_value")
    limit_error_message = (
        f"the value is not JSON, or exceeds the parser's limit of {_PARSER_LIMITS}"
    )
    return (
        when(
            col("is_json"),
            when(
                col("payload").isNull(),
                problem(PROCESSING_ERROR, "the JSON is no object"),
            ),
        )
        .when(value.isNull(), problem(PROCESSING_ERROR, "the message has no value"))
        .when(length(value) == 0, problem(DESERIALIZATION_ERROR, "the value is empty"))
        .when(
            _decode_utf8().rlike(_NEAR_PARSER_LIMITS_PATTERN),
            problem(DESERIALIZATION_ERROR, limit_error_message),
        )
        .when(
            is_valid_utf8(value.cast("string")),
            problem(DESERIALIZATION_ERROR, "the value is not JSON"),
        )
        .otherwise(problem(DESERIALIZATION_ERROR, "the value is not valid UTF-8"))
    )
