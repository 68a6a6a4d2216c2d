"""Tests for message encoding and decoding. Payloads are synthetic, many deliberately corrupted."""

from __future__ import annotations

import json
import math
import random
import re

from pyspark.sql.functions import col

from tests.builders import (
    T0,
    feed,
    create_df,
    messages,
    payload,
    collect_sorted_rows,
    symbols,
)
from tickloom.functions.numbers import parse_decimal
from tickloom.functions.times import YEAR_10000_MS
from tickloom.jobs.quarantine import quarantine_table, quarantine_rejected_messages
from tickloom.operators.messages import (
    decode_trades,
    encode_trades,
    validate_messages,
    filter_subscribed,
)
from tickloom.operators.trades import TRADE_COLUMNS, feed_trades
from tickloom.sources.dataset import Dataset

VALID_PAYLOAD = payload()

REJECTION_CASES = [
    (None, "empty"),
    (b"", "empty"),
    (b" ", "malformed"),
    (b"null", "malformed"),
    (b"17", "malformed"),
    (b"[" + VALID_PAYLOAD + b"]", "malformed"),
    (VALID_PAYLOAD[:-1], "malformed"),
    (VALID_PAYLOAD + b"x", "malformed"),
    (VALID_PAYLOAD + b"," + VALID_PAYLOAD, "malformed"),
    (VALID_PAYLOAD + b',{"seal":"1"}]', "malformed"),
    (VALID_PAYLOAD.replace(b'"', b"'"), "malformed"),
    (VALID_PAYLOAD.replace(b"AAA", b"A\xffA"), "malformed"),
    (VALID_PAYLOAD.replace(b'"10"', b"NaN"), "malformed"),
    (VALID_PAYLOAD.replace(b"1}", b"01}"), "malformed"),
    (b"{}", "bad_symbol"),
    (payload(symbol=""), "bad_symbol"),
    (payload(symbol=7), "bad_symbol"),
    (VALID_PAYLOAD.replace(b"symbol", b"Symbol"), "bad_symbol"),
    (payload(ms=-T0 - 1), "bad_time"),
    (payload(ms=YEAR_10000_MS - T0), "bad_time"),
    (payload(ms=0.0), "bad_time"),
    (payload(price="NaN", quantity="-1"), "bad_price"),
    (payload(price="1.2.3"), "bad_price"),
    (payload(price="1e999"), "bad_price"),
    (payload(price="1d"), "bad_price"),
    (payload(quantity="1,5"), "bad_quantity"),
    (payload(quantity="."), "bad_quantity"),
    (payload(ms=-T0, quantity="0", trade_id=None), None),
    (payload(ms=YEAR_10000_MS - T0 - 1, trade_id="seven"), None),
    (b"\n " + VALID_PAYLOAD + b"\r\n", None),
]


def decode_by_hand(body: bytes | None) -> tuple | None:
    """Reference decoder using Python's JSON parser. Return the trade, or None if it is invalid."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        fields = json.loads((body or b"").decode(), parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(fields, dict):
        return None

    def get_typed_field(key: str, expected_type: type):
        value = fields.get(key)
        is_valid = type(value) is expected_type and (
            expected_type is not int or -(2**63) <= value < 2**63
        )
        return value if is_valid else None

    def parse_amount(key: str) -> float:
        text = str(fields.get(key))
        is_decimal = re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
        )
        return float(text) if is_decimal else math.nan

    symbol = get_typed_field("symbol", str)
    time_ms = get_typed_field("tradeTime", int)
    amounts = parse_amount("price"), parse_amount("quantity")
    if not symbol or time_ms is None or not 0 <= time_ms < YEAR_10000_MS:
        return None
    if not all(0 <= value < math.inf for value in amounts):
        return None
    flags = get_typed_field("isBuyerMaker", bool), get_typed_field("maker", bool)
    return (symbol, get_typed_field("tradeId", int), time_ms, *amounts, *flags)


def test_rejection_reason_is_first_failed_check(spark):
    payloads, reasons = zip(*REJECTION_CASES)
    actual = collect_sorted_rows(
        validate_messages(messages(spark, payloads)), "offset_no", "reason"
    )
    assert [(payloads[offset], reason) for offset, reason in actual] == list(
        zip(payloads, reasons)
    )


def test_decoding_fuzzed_payloads_matches_reference_decoder(spark):
    rng = random.Random(3)
    fragments = [
        b"",
        b"",
        b"null",
        b"1e3",
        b"[1]",
        b'{"a":1}',
        b"\xc3\xa9",
        b"\xff",
        b"9" * 20,
    ]
    fragments += [bytes([byte]) for byte in b'"\\{}[],:.-+ \t\n0eEd']

    def make_fuzzed_payload() -> bytes:
        tokens = re.findall(rb"\w+|.", payload(price="10.50", trade_id=2**40))
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(tokens))
            tokens[index : index + rng.choice([0, 1, 1, 3, 5])] = [
                rng.choice(fragments)
            ]
        return b"".join(tokens)

    payloads = [make_fuzzed_payload() for _ in range(20_000)]
    expected = [
        (offset, *trade)
        for offset, trade in enumerate(map(decode_by_hand, payloads))
        if trade
    ]
    assert 1_000 < len(expected) < 19_000
    assert (
        collect_sorted_rows(
            decode_trades(messages(spark, payloads)), "offset_no", *TRADE_COLUMNS
        )
        == expected
    )


def test_parse_decimal_accepts_only_decimal_notation(spark):
    valid = {
        "1": 1.0,
        " 2.5 ": 2.5,
        "+.5": 0.5,
        "3.": 3.0,
        "-1E-2": -0.01,
        "0." + "3" * 999: 1 / 3,
    }
    invalid = [
        "",
        " ",
        "NaN",
        "inf",
        "1,5",
        "1f",
        "0x10",
        "1 2",
        "1\n",
        "\t1",
        "１",
        "e5",
    ]
    text_df = create_df(spark, "text string", [(text,) for text in [*valid, *invalid]])
    parsed = dict(text_df.select("text", parse_decimal(col("text"))).collect())
    assert parsed == {**valid, **dict.fromkeys(invalid)}


def test_encoded_message_has_fixed_key_order_and_omits_nulls(spark):
    (message,) = encode_trades(feed(spark, [("AaA", None, 5, ' "1" ', None)])).collect()
    assert message.topic == "trades_aaa"
    assert message.payload.decode() == (
        f'{{"tradeTime":{T0 + 5},"symbol":"AaA","price":" \\"1\\" ",'
        '"isBuyerMaker":false,"maker":true}'
    )


def test_encode_decode_round_trip_returns_valid_trades(spark, odd_dir):
    feed_df = Dataset(spark, odd_dir).feed.read()
    round_trip = collect_sorted_rows(
        decode_trades(encode_trades(feed_df)), *TRADE_COLUMNS
    )
    assert round_trip == collect_sorted_rows(feed_trades(feed_df), *TRADE_COLUMNS) != []


def test_filter_subscribed_matches_exact_topic_without_duplicates(spark):
    topics = create_df(
        spark, "topic string", [("trades_aaa",), ("trades_AAA",), ("trades_b",)]
    )
    assert collect_sorted_rows(
        filter_subscribed(topics, symbols(spark, "AAA", "aaa"))
    ) == [("trades_aaa",)]


def test_payloads_exceeding_json_parser_limits_are_quarantined(spark, folder):
    def make_large_payloads(depth: int, digits: int, key_length: int) -> list[bytes]:
        nested = b"[" * depth + b"]" * depth
        number = b"1" * digits
        extra_fields = [
            b'"x":' + nested,
            b'"x":' + number,
            b'"%s":1' % (b"k" * key_length),
        ]
        return [VALID_PAYLOAD[:-1] + b"," + field + b"}" for field in extra_fields]

    within_limits = make_large_payloads(400, 900, 40_000)
    over_limits = make_large_payloads(1_100, 1_200, 60_000)
    quarantine = quarantine_table(spark, folder)
    quarantine_rejected_messages(
        validate_messages(messages(spark, within_limits + over_limits)), quarantine
    )
    quarantined = collect_sorted_rows(quarantine.read(), "payload", "reason")
    assert quarantined == [(body, "malformed") for body in sorted(over_limits)]
