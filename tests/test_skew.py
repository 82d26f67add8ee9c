"""Tests that skew-resistant operators match the equivalent window functions and joins."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barmill.operators import skew
from barmill.operators.graph import with_connected_component
from barmill.operators.skew import (
    join_groups,
    with_group_aggregates,
    with_running_totals,
)
from barmill.session import sql_defaults
from tests.builders import make_dataframe
from tests.compare import assert_same_rows

ROW_COUNT = 3000


@pytest.fixture
def skewed(spark):
    """Yield data with half the rows on one hot key; disable coalescing and auto-broadcast to simulate scale."""
    large_input_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with sql_defaults(spark, large_input_conf):
        yield spark.range(0, ROW_COUNT, 1, 6).selectExpr(
            "if(id % 2 = 0, 50, id % 101) AS key", "id", "id % 7 - 2 AS amount"
        )


def get_max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("max_broadcast", [1000, 10])
def test_join_groups_matches_inner_join_and_distributes_hot_key(skewed, max_broadcast):
    groups = skewed.groupBy("key").count().filter("key <> 3")
    joined = join_groups(skewed, groups, ["key"], "count", max_broadcast)
    assert_same_rows(joined, skewed.join(groups, "key"))
    assert get_max_partition_size(joined) < ROW_COUNT / 4


def test_join_groups_uses_sort_merge_join_above_broadcast_byte_limit(
    skewed, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 20_000)
    groups = skewed.groupBy("key").count().withColumn("name", F.lit("x" * 2000))
    joined = join_groups(skewed, groups, ["key"], "count")
    joined.explain()
    assert "SortMergeJoin" in capsys.readouterr().out
    assert_same_rows(joined, skewed.join(groups, "key"))
    assert get_max_partition_size(joined) < ROW_COUNT / 4


def test_group_aggregates_match_window_and_distribute_hot_key(skewed):
    window = Window.partitionBy("key")
    result = with_group_aggregates(
        skewed, ["key"], "id", low=(F.min, F.col("id")), total=(F.sum, F.col("amount"))
    )
    expected = skewed.select(
        "*", F.min("id").over(window), F.sum("amount").over(window)
    )
    assert_same_rows(result, expected)
    assert get_max_partition_size(result) < ROW_COUNT / 4


def test_running_totals_match_window_across_partition_boundaries(skewed):
    window = Window.partitionBy("key")
    expected = skewed.select(
        "*",
        F.sum("amount").over(window.orderBy(F.desc("id"))),
        F.sum("amount").over(window),
    )
    assert_same_rows(
        with_running_totals(skewed, ["key"], [F.desc("id")], ["amount"]), expected
    )


def test_connected_components_of_chain_star_cycle_and_isolated_vertex(spark):
    vertices = [f"n{i:03}" for i in range(400)]
    random.Random(3).shuffle(vertices)
    chain = vertices[:200]
    star = vertices[200:390]
    cycle = vertices[390:399]
    isolated = vertices[399:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], vertex) for vertex in star),
        *zip(cycle, cycle[1:] + cycle),
    ]
    result = with_connected_component(
        make_dataframe(spark, [(vertex,) for vertex in vertices], {"name": "string"}),
        "name",
        make_dataframe(spark, edges * 2, {"one": "string", "other": "string"}),
        "root",
    )
    components = (chain, star, cycle, isolated)
    assert_same_rows(
        result,
        [(vertex, min(component)) for component in components for vertex in component],
    )


def test_split_by_keys_avoids_shuffle_for_small_batch(spark):
    matched, unmatched = skew.split_by_keys(
        spark.range(100_000), spark.range(5, 8), ["id"]
    )
    assert sorted(row.id for row in matched.collect()) == [5, 6, 7]
    assert unmatched.count() == 100_000 - 3
    plan = unmatched._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
