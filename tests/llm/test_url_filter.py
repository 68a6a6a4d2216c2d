"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import assert_columns_preserved, with_conflicting_columns
from tickloom.llm.url_filter import RULES_SCHEMA, SHARD_BYTES, UrlFilter, probe

RULES = [
    ("test", "/", "allow"),
    ("Shop.test", "/cart", "block"),
    ("ads.test", None, "block"),
    ("both.test", "/", "allow"),
    ("both.test", "/", "block"),
    ("a.test", "/", "block"),
    ("test", "/bc", "allow"),
    ("ignored.test", "no-slash", "block"),
    ("ignored.test", "/", "maybe"),
    (None, "/", "block"),
]
EXPECTED = {
    "https://WWW.Shop.Test/cart/7?x=/y#z": (
        "www.shop.test",
        "/cart/7",
        "shop.test/cart",
        "block",
    ),
    "https://shop.test/Cart": ("shop.test", "/Cart", "test/", "allow"),
    "https://workshop.test/cart": ("workshop.test", "/cart", "test/", "allow"),
    "http://shop.test?next=/cart": ("shop.test", "", None, "unsure"),
    "http://ads.test": ("ads.test", "", "ads.test", "block"),
    "http://ads.test:80/": ("ads.test:80", "/", None, "unsure"),
    "http://both.test/": ("both.test", "/", "both.test/", "block"),
    "http://a.test/bc": ("a.test", "/bc", "a.test/", "block"),
    "http://ignored.test/": ("ignored.test", "/", "test/", "allow"),
    "x://É.test/go/http://ads.test": (
        "É.test",
        "/go/http://ads.test",
        "test/",
        "allow",
    ),
    f"x://{'a.' * 50_000}ads.test/": (
        f"{'a.' * 50_000}ads.test",
        "/",
        "ads.test",
        "block",
    ),
    "shop.test/cart": ("", "", None, "unsure"),
    "": ("", "", None, "unsure"),
    None: ("", "", None, "unsure"),
}


def build(spark, rules, **options):
    return UrlFilter.build(spark.createDataFrame(rules, RULES_SCHEMA), **options)


def create_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


@pytest.fixture(params=[SHARD_BYTES, 100], ids=["one shard", "many shards"])
def shard_bytes(request, monkeypatch):
    monkeypatch.setattr("tickloom.llm.url_filter.SHARD_BYTES", request.param)
    return request.param


def test_longest_matching_rule_takes_precedence(spark, shard_bytes):
    duplicated_df = with_conflicting_columns(
        create_urls_df(spark, [*EXPECTED] * 2), "host", "rule", "verdict"
    )
    rows = build(spark, RULES).apply(duplicated_df, default="unsure").collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == EXPECTED
    assert len(rows) == 2 * len(EXPECTED)
    assert_columns_preserved(rows)


def test_large_rule_set_matches_brute_force(spark, shard_bytes):
    rng = random.Random(3)

    def generate_host_and_path(label_count_range, path_length_range):
        host = ".".join(rng.choices("abcé", k=rng.randint(*label_count_range)))
        return host, "/" + "".join(
            rng.choices("xy/é", k=rng.randint(*path_length_range))
        )

    rules = {generate_host_and_path((1, 4), (1, 4)) for _ in range(600)}
    urls = {
        "x://" + "".join(generate_host_and_path((1, 6), (0, 6))) for _ in range(600)
    }
    url_filter = build(spark, [(*rule, "block") for rule in rules])
    assert (len(url_filter.shard_files) > 100) == (shard_bytes < SHARD_BYTES)
    for row in url_filter.apply(create_urls_df(spark, urls)).collect():
        matching_rules = [
            (len(host + path), len(host), host + path)
            for host, path in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        expected = (
            (max(matching_rules)[2], "block") if matching_rules else (None, "allow")
        )
        assert (row.rule, row.verdict) == expected


def test_probe_resolves_hash_collisions_using_stored_keys():
    digests = np.array(
        [xxhash.xxh64_intdigest(key, 42) for key in (b"a", b"a", b"b")], np.uint64
    )
    index = pa.table(
        {"digest": digests.view(np.int64), "entry": ["not a", "a", "not b"]}
    )
    matches = probe([index.sort_by("digest")], ["b", "a", "c"])
    assert {position: row["entry"] for position, row in matches.items()} == {1: "a"}


def test_empty_rule_set_returns_default_verdict(spark):
    url_filter = build(spark, [])
    assert url_filter.apply(create_urls_df(spark, ["x://a.test/"])).first()[-2:] == (
        None,
        "allow",
    )
    assert url_filter.apply(create_urls_df(spark, [])).collect() == []


def test_rejects_index_exceeding_max_bytes(spark):
    with pytest.raises(ValueError, match="max_bytes"):
        build(spark, RULES, max_bytes=100)
