"""Tests for physical plan properties that affect performance at scale, and for scratch folder handling."""

import re
from pathlib import Path

import pytest
from spotgauge.operators.deliveries import pivot_logged_scores
from spotgauge.plans.catalog import QUERIES
from spotgauge.session import session_options
from spotgauge.sources.scratch import materialize, scratch_scope
from tests.compare import get_query_plan


def count_operator(operator, plan) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("standardize_prices", 0),
        ("event_proximity", 0),
        ("production_features", 1),
        ("price_model_features", 1),
        ("classifier_features", 1),
        ("class_balance_weights", 1),
        ("clock_window_stats", 1),
        ("control_chart", 1),
        ("regional_risk_report", 1),
    ],
)
def test_query_has_no_unnecessary_shuffles(spark, small_dir, name, shuffles):
    plan = get_query_plan(QUERIES[name](spark, small_dir))
    assert count_operator("Exchange", plan) == shuffles
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


def test_unskewed_pools_are_flagged_in_one_scan_and_one_shuffle_without_a_join(
    spark, small_dir
):
    plan = get_query_plan(QUERIES["capacity_event_episodes"](spark, small_dir))
    assert (count_operator("Scan parquet", plan), count_operator("Exchange", plan)) == (
        1,
        1,
    ) and "Join" not in plan


def test_score_log_is_partitioned_by_row_count_and_join_preserves_partitioning(spark):
    score_log_df = spark.range(200_000).selectExpr(
        "id AS obs_id", "0.5D AS prob_forest"
    )
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = (
            spark.range(400_000)
            .toDF("obs_id")
            .join(pivot_logged_scores(score_log_df, "prob_forest"), "obs_id")
        )
        partition_sizes = (
            joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert (
        sum(size for _, size in partition_sizes) == 200_000
        and max(size for _, size in partition_sizes) < 12_000
    )


def test_hourly_zone_offers_windows_share_one_shuffle_by_market(spark, small_dir):
    plan = get_query_plan(QUERIES["hourly_zone_offers"](spark, small_dir))
    assert (
        len(re.findall(r"hashpartitioning\(region#\d+, instance_type#\d+, \d+\)", plan))
        == 1
    )
    assert not re.search(r"hashpartitioning\([^)]*\b(hour|polled)#", plan)


def test_latest_pool_history_applies_window_group_limit_before_shuffle(
    spark, small_dir
):
    assert (
        count_operator(
            "WindowGroupLimit",
            get_query_plan(QUERIES["latest_pool_history"](spark, small_dir)),
        )
        == 2
    )


def test_intermediate_results_use_checkpoint_dir_and_are_cleaned_up(spark, tmp_path):
    (tmp_path / "someone-elses").mkdir()
    with session_options(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with session_options(
            spark, {"spark.checkpoint.dir": tmp_path}
        ), scratch_scope():
            materialized_df = materialize(spark.range(10))
            assert all(
                Path(uri.removeprefix("file://")).is_relative_to(tmp_path)
                for uri in materialized_df.inputFiles()
            )
    assert [path.name for path in tmp_path.iterdir()] == ["someone-elses"]
