"""Parsing and serialization of the JSON frames exchanged between clients and the server."""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    json_array_length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    schema_of_variant,
    split,
    to_json,
    transform,
    translate,
    when,
)

# Frame keys, in serialization order.
FIELDS = ("message", "username", "room")

# Matches what browsers send for ordinary text: the three keys in order, with no escape sequences.
_PLAIN_FRAME = (
    r"\A\{"
    + ", ?".join(rf'"{name}": ?"[^"\\\x00-\x1f]*+"' for name in FIELDS)
    + r"\}\z"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Spark's parser limits nesting depth and number and key length. Shorter payloads cannot hit these.
_MAX_SAFE_PARSE_LENGTH = 1000
# Tokenizes JSON into strings, brackets, and the text between them.
_STRINGS_AND_BRACKETS = r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++|.'
_NO_ESCAPE_PATTERN = r'\A[ -~&&[^"\\]]*+\z'
# Tokenizes JSON into runs of \uXXXX escapes, other escapes, and the text between them.
_ESCAPE_RUNS = r"(?:\\u[0-9A-F]{4})++|\\.|[^\\]++"


def _is_single_json_object(payload: Column) -> Column:
    """Check that ``payload`` is exactly one strict JSON object with no trailing content.

    Spark's JSON parsers ignore text after the first value, except inside an array, so the payload
    is wrapped in one. The second array detects a payload that closes the wrapper itself.
    """
    wrapped = from_json(
        concat(lit("["), payload, lit("]")), "array<struct<>>", _STRICT_JSON_OPTIONS
    )
    length_with_sentinel = json_array_length(concat(lit("["), payload, lit(",0]")))
    return (
        payload.rlike(r"\A[ \t\r\n]*+\{")
        & array_size(wrapped).eqNullSafe(1)
        & (~payload.contains("]") | length_with_sentinel.eqNullSafe(2))
    )


def _string_or_null(variant: Column) -> Column:
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def _parse_without_limits(payload: Column) -> Column:
    """Parse a payload's string fields into a struct; null unless it is one strict JSON object.

    Nested values are validated innermost first and then replaced with empty arrays, so nesting
    depth is unlimited.
    """

    def parse_strict(tokens: list[str]) -> object:
        def reject_constant(constant: str) -> None:
            raise ValueError(constant)

        return json.loads(
            "".join(tokens),
            parse_int=len,
            parse_float=len,
            parse_constant=reject_constant,
        )

    def extract_string_fields(raw: bytes) -> dict[str, bytes] | None:
        stack: list[list[str]] = [[]]
        try:
            for token in re.findall(_STRINGS_AND_BRACKETS, raw.decode()):
                if token in ("[", "{"):
                    stack.append([])
                stack[-1].append(token)
                if token in ("]", "}") and len(stack) > 2:
                    parse_strict(stack.pop())
                    stack[-1].append("[]")
            value = parse_strict(stack[0] + stack[1]) if len(stack) == 2 else None
        except ValueError:
            return None
        if not isinstance(value, dict):
            return None
        string_fields = [name for name in FIELDS if isinstance(value.get(name), str)]
        return {name: value[name].encode(errors="replace") for name in string_fields}

    @arrow_udf(", ".join(f"{name} string" for name in FIELDS))
    def parse(payloads: pa.Array) -> pa.Array:
        records = [raw and extract_string_fields(raw) for raw in payloads.to_pylist()]
        return pa.array(records, pa.struct(dict.fromkeys(FIELDS, pa.string())))

    return parse(payload.cast("binary"))


def with_parsed_payload(frames: DataFrame) -> DataFrame:
    """Add ``is_object`` and the ``FIELDS`` columns, each null unless it is a string in ``payload``.

    ``is_object`` is true if the payload is exactly one strict JSON object. For duplicate keys, the
    last value is used. Plain frames take a fast path that splits on quotes. The rest are parsed by
    Spark as variants, because a string schema would coerce any value to a string. Only long
    payloads that Spark rejects fall back to the Python parser.
    """
    payload = col("payload")
    tokens = col("_pieces")
    variants = col("_members")
    parsed = from_json(payload, ", ".join(f"{name} variant" for name in FIELDS))
    fields = {
        name: coalesce(tokens[4 * index + 3], _string_or_null(variants[name]))
        for index, name in enumerate(FIELDS)
    }
    needs_fallback = concat(*FIELDS).isNull() & (
        octet_length(payload) > _MAX_SAFE_PARSE_LENGTH
    )
    fallback = col("_second")
    return (
        frames.withColumn(
            "_pieces", when(payload.rlike(_PLAIN_FRAME), split(payload, '"'))
        )
        .withColumn(
            "_members", when(tokens.isNull() & _is_single_json_object(payload), parsed)
        )
        .withColumns({"is_object": tokens.isNotNull() | variants.isNotNull(), **fields})
        .withColumn("_second", _parse_without_limits(when(needs_fallback, payload)))
        .withColumns({name: coalesce(name, fallback[name]) for name in FIELDS})
        .withColumn("is_object", col("is_object") | fallback.isNotNull())
        .drop("_pieces", "_members", "_second")
    )


def _lowercase_hex_escapes(run: Column) -> Column:
    return when(run.startswith("\\u"), translate(run, "ABCDEF", "abcdef")).otherwise(
        run
    )


def json_string(text: Column) -> Column:
    """Encode ``text`` as a JSON string using only printable ASCII, with lowercase hex escapes."""
    json_array = to_json(array(text), {"writeNonAsciiCharacterAsCodePoint": "true"})
    runs = regexp_extract_all(btrim(json_array, lit("[]")), lit(_ESCAPE_RUNS), 0)
    normalized = array_join(transform(runs, _lowercase_hex_escapes), "")
    escaped = replace(normalized, lit("\x7f"), lit("\\u007f"))
    quoted = concat(lit('"'), text, lit('"'))
    return when(text.rlike(_NO_ESCAPE_PATTERN), quoted).otherwise(escaped)


def outbound_payload() -> Column:
    """Serialize the ``message``, ``username`` and ``room`` columns as an outbound JSON frame."""
    entries = [concat(lit(f'"{name}": '), json_string(col(name))) for name in FIELDS]
    return concat(lit("{"), concat_ws(", ", *entries), lit("}"))
