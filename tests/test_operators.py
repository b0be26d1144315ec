"""Verify that the shared operators return exact results and stay parallel under data skew."""

import re
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    spark_partition_id,
    when,
)

from promptaudit.intake import scan
from promptaudit.operators.components import connected_components
from promptaudit.operators.lookup import BROADCAST_LIMIT_SETTING, broadcast_if_small
from promptaudit.operators.running import (
    SLICE_ROWS_SETTING,
    with_running,
    with_row_number,
)
from promptaudit.reports import (
    blocks,
    cost_outliers,
    findings,
    operations,
    spend,
    usage,
    users,
)
from promptaudit.sources.scratch import shared_folder
from promptaudit.validation import star_checks
from tests.building import settings
from tests.comparing import assert_same_rows


def physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def make_skewed_rows(spark, num_rows):
    """Return a skewed DataFrame in which about 90% of the rows have key 0."""
    key = when(col("id") % 10 == 0, col("id") % 70).otherwise(0)
    return spark.range(num_rows).select(
        "id", key.alias("key"), F.hash("id").alias("value")
    )


@pytest.mark.parametrize("per", [None, "key"])
@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_match_native_window_functions(
    spark, as_if_huge, per, backwards
):
    df = make_skewed_rows(spark, 2000)
    window = (
        Window.partitionBy(per or [])
        .orderBy(desc("id") if backwards else "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*", F.sum("value").over(window), F.max("value").over(window)
    )
    aggregates = {"total": (F.sum, col("value")), "highest": (F.max, col("value"))}
    assert_same_rows(with_running(df, ["id"], aggregates, per, backwards), expected_df)


def test_hot_key_is_distributed_across_partitions(spark):
    conf = {
        SLICE_ROWS_SETTING: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        df = with_running(
            make_skewed_rows(spark, 20_000), ["id"], {"n": (F.sum, lit(1))}, "key"
        )
        partitions = (
            df.groupBy(spark_partition_id()).agg(count("n").alias("rows")).collect()
        )
    assert max(partition.rows for partition in partitions) < 20_000 / 3


def test_row_numbers_are_consecutive_in_code_point_order(spark, as_if_huge):
    names = [
        f"{prefix}{n}" for prefix in ("", "a", "Z", '"\\', "ｚ", "𝐳") for n in range(40)
    ]
    df = spark.range(1).select(explode(lit(names)).alias("name"))
    expected = [(name, row_number) for row_number, name in enumerate(sorted(names), 11)]
    assert_same_rows(with_row_number(df, ["name"], "number", after=10), expected)


def test_connected_components_handles_long_chain_and_hub(spark):
    chain_edges_df = spark.range(60).selectExpr("id as a", "id + 1 as b")
    hub_edges_df = spark.range(1000, 1300).selectExpr("1000L as a", "id as b")
    by_component = connected_components(chain_edges_df.union(hub_edges_df)).groupBy(
        "component"
    )
    stats_df = by_component.agg(F.min("node"), F.max("node"), count("*")).drop(
        "component"
    )
    assert_same_rows(stats_df, [(0, 60, 61), (1000, 1299, 300)])


@pytest.mark.parametrize("width, is_broadcast", [(1, True), (1000, False)])
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, capsys, width, is_broadcast
):
    conf = {
        BROADCAST_LIMIT_SETTING: "5000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        lookup_df = broadcast_if_small(
            spark.range(10).withColumn("text", lit("x" * width))
        )
        plan = physical_plan(spark.range(100).join(lookup_df, "id"), capsys)
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


@pytest.mark.parametrize(
    "query",
    [
        scan.query_scan_pii,
        spend.query_cost_per_user_ranked,
        cost_outliers.query_cost_outliers,
        findings.query_pii_type_trend,
        users.query_cleared_after_block,
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, sample_dir, capsys, query):
    plan = physical_plan(query(spark, sample_dir), capsys)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    plan = physical_plan(star_checks.query_impossible_blocks(spark, sample_dir), capsys)
    assert "EqualTo(routing_decision,BLOCKED)" in plan
    assert "user_id" not in physical_plan(
        usage.query_daily_usage(spark, sample_dir), capsys
    )


def test_repeat_offenders_pushes_down_timestamp_filter(spark, sample_dir, capsys):
    plan = physical_plan(blocks.query_repeat_offenders(spark, sample_dir), capsys)
    assert "GreaterThanOrEqual(event_timestamp" in plan


def test_audit_sample_applies_group_limit_before_and_after_shuffle(
    spark, sample_dir, capsys
):
    plan = physical_plan(operations.query_audit_sample(spark, sample_dir), capsys)
    assert len(re.findall(r"\d\) WindowGroupLimit", plan)) == 2


def test_sessions_are_merged_and_numbered_in_a_single_sort(spark, sample_dir, capsys):
    plan = physical_plan(users.query_user_sessions(spark, sample_dir), capsys)
    plan_nodes = re.findall(r"\d\) (Sort|Exchange|\w+Aggregate)\b", plan)
    assert plan_nodes[plan_nodes.index("Sort") :] == ["Sort"]
