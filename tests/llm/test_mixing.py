from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, get, lit

from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
    words_of,
)
from tickloom.llm.documents import word_count
from tickloom.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    build_mixing_plan,
    source_sizes,
)
from tickloom.session import configured


def collect_mixing_targets(spark, sources, volume, max_rate):
    sources_df = spark.createDataFrame(
        sources, "source string, source_size long, weight int"
    )
    return {
        row.source: row.target
        for row in build_mixing_plan(sources_df, volume, max_rate).collect()
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sources = [
        ("a", 10, 5),
        ("b", 200, 2),
        ("c", 390, 1),
        ("d", 400, 1),
        ("empty", 0, 9),
    ]
    expected = {"a": 20, "b": 400, "c": 540, "d": 540, "empty": 0}
    assert collect_mixing_targets(spark, sources, 1.5, 2) == pytest.approx(expected)


def test_caps_targets_when_volume_exceeds_total_capacity(spark):
    sources = [("a", 10, 1), ("b", 30, 1), ("unwanted", 50, 0), (None, 5, None)]
    assert collect_mixing_targets(spark, sources, 9, 2) == {
        "a": 20,
        "b": 60,
        "unwanted": 0,
        None: 0,
    }


def test_weights_cycle_in_code_point_order_across_partitions(spark):
    names = [
        "",
        "B",
        "a",
        "a10",
        "a2",
        *(f"s{n:03}" for n in range(200)),
        "\uffff",
        "😀",
        None,
    ]
    sources = spark.createDataFrame(
        [(name,) for name in reversed(names)], "source string"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weights = dict(assign_round_robin_weights(sources, (5, 2, 1)).collect())
    assert [weights[name] for name in names] == [
        (5, 2, 1)[n % 3] for n in range(len(names))
    ]


def test_sampling_matches_rates_regardless_of_partitioning(spark):
    source = get(
        lit(["thin", "whole", "thick", "unlisted"]), (col("id") % 4).cast("int")
    )
    docs = spark.range(12_000).select(col("id").alias("doc_id"), source.alias("source"))
    rates = {"thin": 0.25, "whole": 2.0, "thick": 1.6}
    plan = spark.createDataFrame(list(rates.items()), "source string, rate double")
    mixed_rows = set(mix_sources(docs, plan).collect())
    source_counts = Counter(row.source for row in mixed_rows)
    assert {name: n / 3_000 for name, n in source_counts.items()} == pytest.approx(
        rates, abs=0.03
    )
    assert source_counts["whole"] == 6_000 and {row.copy_no for row in mixed_rows} == {
        0,
        1,
    }
    assert set(mix_sources(docs.repartition(5), plan).collect()) == mixed_rows
    assert set(mix_sources(docs, plan, seed=1).collect()) != mixed_rows


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_treats_null_as_regular_source(spark, rows):
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "copy_no", "weight", "target", "source_size"
    )
    docs = docs.withColumn("source", lit(None).cast("string"))
    plan = build_mixing_plan(
        assign_round_robin_weights(source_sizes(docs, word_count()), [1]), 2, 2
    )
    assert sum(row.source_size for row in plan.collect()) == sum(
        len(words_of(t)) for _, t in rows
    )
    mixed_rows = mix_sources(docs, plan).collect()
    expected = Counter((*row, copy_no) for row in rows for copy_no in (0, 1))
    assert (
        Counter((row.doc_id, row.text, row.copy_no) for row in mixed_rows) == expected
    )
    if rows:
        assert_columns_preserved(mixed_rows)
