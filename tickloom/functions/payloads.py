"""The trade wire format: one JSON object per trade, on a topic named after its symbol."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    lower,
    octet_length,
    schema_of_variant,
    struct,
    to_json,
    when,
    xxhash64,
)

from tickloom.functions.binding import let
from tickloom.functions.numbers import parse_decimal

TOPIC_PREFIX = "trades_"


class PayloadField(NamedTuple):
    """A mapping from a JSON key and type to a trade column and type."""

    key: str
    json_type: str
    column: str
    column_type: str


# Payload fields in serialization order.
PAYLOAD_FIELDS = (
    PayloadField("tradeTime", "long", "trade_time_ms", "long"),
    PayloadField("symbol", "string", "symbol", "string"),
    PayloadField("price", "string", "price", "double"),
    PayloadField("quantity", "string", "quantity", "double"),
    PayloadField("isBuyerMaker", "boolean", "is_buyer_maker", "boolean"),
    PayloadField("maker", "boolean", "maker", "boolean"),
    PayloadField("tradeId", "long", "trade_id", "long"),
)
PAYLOAD_SCHEMA = ", ".join(f"{field.key} {field.json_type}" for field in PAYLOAD_FIELDS)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_CANONICAL_VALUE_PATTERNS = {
    "long": r"[1-9]\d*+",
    "string": r'"\w++"',
    "double": r'"[\d.]++"',
    "boolean": "(?:true|false)",
}
_CANONICAL_MEMBERS_PATTERN = ",".join(
    f'"{f.key}":{_CANONICAL_VALUE_PATTERNS[f.column_type]}' for f in PAYLOAD_FIELDS
)
_CANONICAL_PAYLOAD_PATTERN = rf"\A\{{{_CANONICAL_MEMBERS_PATTERN}\}}\z"


def topic_for_symbol(symbol: Column) -> Column:
    """Return the topic name for a symbol's trades."""
    return concat(lit(TOPIC_PREFIX), lower(symbol))


def payload_size(payload: Column) -> Column:
    """Return the payload size in bytes, or 0 if the payload is null."""
    return coalesce(octet_length(payload), lit(0)).cast("long")


def encode_payload() -> Column:
    """Serialize a feed row to JSON, omitting null fields and encoding amounts as strings."""
    fields = [col(f.column).cast(f.json_type).alias(f.key) for f in PAYLOAD_FIELDS]
    return to_json(struct(*fields), {"ignoreNullFields": "true"})


def is_canonical_payload(payload: Column) -> Column:
    """Return whether a payload exactly matches the collector's format, with all fields present.

    Nearly all payloads do, which allows a fast path: they can skip :func:`detect_payload_error`
    and have their amounts cast directly. Only the rest need the more expensive validation.
    """
    return payload.rlike(_CANONICAL_PAYLOAD_PATTERN).eqNullSafe(True)


def parse_payload(payload: Column) -> Column:
    """Parse a payload with ``PAYLOAD_SCHEMA``; missing or wrongly typed fields become null.

    ``from_json`` is permissive, so the result is valid only if :func:`detect_payload_error`
    returns null.
    """
    return from_json(payload, PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS)


def extract_trade_fields(parsed: Column, is_canonical: Column) -> list[Column]:
    """Build typed trade columns from :func:`parse_payload` and :func:`is_canonical_payload`."""

    def cast_field(field: PayloadField) -> Column:
        value = parsed[field.key]
        if field.column_type == field.json_type:
            return value
        return when(is_canonical, value.try_cast(field.column_type)).otherwise(
            parse_decimal(value)
        )

    return [cast_field(field).alias(field.column) for field in PAYLOAD_FIELDS]


def detect_payload_error(payload: Column) -> Column:
    """Return ``empty``, ``malformed`` or ``bad_symbol``, or null if none of these errors apply.

    ``from_json`` masks these errors: it repairs invalid UTF-8, ignores trailing content after the
    first value and coerces a numeric symbol to a string.
    """
    return (
        when(payload_size(payload) == 0, "empty")
        .when(~is_valid_utf8(payload), "malformed")
        .otherwise(_detect_structure_error(payload))
    )


def _detect_structure_error(payload: Column) -> Column:
    """Detect malformed JSON or a non-string symbol by parsing ``[payload, sentinel]``.

    The sentinel is the second element only if the payload is exactly one complete JSON value.
    It holds a hash of the payload, so the payload cannot forge it.
    """
    sentinel = xxhash64(payload).cast("string")
    wrapped = concat(lit("["), payload, lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed = from_json(
        wrapped, "array<struct<symbol: variant, seal: string>>", _STRICT_JSON_OPTIONS
    )

    def classify_error(elements: Column) -> Column:
        record = get(elements, 0)
        is_well_formed = record.isNotNull() & get(elements, 1)["seal"].eqNullSafe(
            sentinel
        )
        symbol_is_string = schema_of_variant(record["symbol"]).eqNullSafe("STRING")
        return when(~is_well_formed, "malformed").when(~symbol_is_string, "bad_symbol")

    return let(parsed, classify_error)
