"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, timestamp_micros, when

from sessionflow import ride_stats, tag_sessions
from sessionflow.operators import chunks, salting
from sessionflow.plans import fleet, maintenance, quality, steps, windows
from sessionflow.rides import stats
from sessionflow.schemas import SESSION_GAP
from sessionflow.sources import datasets
from sessionflow.sources.storage import materialize
from tests.frames import setting


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_ride_stats_aggregates_before_shuffle_and_parses_once(spark, data, plan_of):
    lines = spark.read.parquet(f"{data['small']}/ride_lines.parquet").select(
        "line_text"
    )
    plan = plan_of(ride_stats(lines))
    operators = extract_operators(plan)
    assert operators.count("Scan") == 1 and operators.count("Exchange") == 2
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")
    assert plan.count("from_json") == 1


def test_all_window_types_are_counted_in_one_scan(spark, data, plan_of):
    operators = extract_operators(
        plan_of(windows.count_per_window(spark, data["small"]))
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 2)


@pytest.fixture
def stored_by(monkeypatch):
    def spy_on_materialize(module) -> list:
        """Return a list that captures each DataFrame ``module`` later passes to ``materialize``."""
        captured_dfs = []
        monkeypatch.setattr(
            module, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
        )
        return captured_dfs

    return spy_on_materialize


def test_group_points_completes_most_sessions_in_one_shuffle(
    spark, data, plan_of, stored_by
):
    captured_dfs = stored_by(chunks)
    assert "ride_points" not in plan_of(windows.group_points(spark, data["medium"]))
    (fragments_df,) = captured_dfs
    plan = plan_of(fragments_df)
    assert (
        plan.count("ride_points.parquet"),
        extract_operators(plan).count("Exchange"),
    ) == (1, 1)
    assert fragments_df.filter("_finished").count() > 0.9 * fragments_df.count()


def test_quarantine_mode_parses_once_and_aggregates_before_materializing(
    spark, data, plan_of, stored_by
):
    lines = spark.read.parquet(f"{data['medium']}/ride_lines.parquet")
    captured_dfs = stored_by(stats)
    assert "from_json" not in plan_of(
        ride_stats(lines, quarantine=lambda invalid_df: None)
    )
    (aggregated_df,) = captured_dfs
    assert (
        plan_of(aggregated_df).count("from_json") == 1
        and aggregated_df.count() < lines.count() / 4
    )


def test_scan_prunes_columns_and_pushes_down_filters(spark, data, plan_of):
    plan = plan_of(steps.point_count(spark, data["small"]))
    assert "ReadSchema: struct<ride_id:string,timestamp:string>" in plan
    assert "PushedFilters: [IsNotNull(ride_id)]" in plan
    assert plan.count("RLIKE") == 1


def test_longest_sessions_applies_group_limit_before_shuffle(spark, data, plan_of):
    operators = extract_operators(
        plan_of(fleet.longest_sessions_per_day(spark, data["small"]))
    )
    assert operators.count("WindowGroupLimit") == 2


def test_rows_and_their_group_totals_share_one_scan(spark, data, plan_of):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert (
            extract_operators(
                plan_of(fleet.approx_hot_rides(spark, data["small"]))
            ).count("Scan")
            == 1
        )


def test_small_lines_table_is_repartitioned_to_default_parallelism(
    spark, data, plan_of
):
    plan = plan_of(datasets.ride_lines(spark, data["small"]))
    assert f"{spark.sparkContext.defaultParallelism}), REPARTITION_BY_NUM" in plan


def test_tag_sessions_distributes_duplicate_rows_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(salting, "CROWDED_GROUP", 100)
    skewed_id = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(0, 30_000, 1, 32).select(
        skewed_id.alias("key"), timestamp_micros(skewed_id).alias("t")
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        tagged_df = tag_sessions(df, ["key"], "t", SESSION_GAP)
        partition_sizes = dict(
            tagged_df.groupBy(spark_partition_id()).count().collect()
        )
    assert sum(partition_sizes.values()) == 30_000
    assert max(partition_sizes.values()) < 30_000 / 4


@pytest.mark.parametrize(
    "query",
    [
        steps.window_summary,
        windows.session_windows,
        windows.group_points,
        windows.sessions_closed_by_dropoff,
        quality.session_gap_sweep,
        quality.status_transitions,
        maintenance.watermark_delay_sweep,
        maintenance.late_data_impact,
        fleet.resample_ride_tracks,
        fleet.open_sessions_per_minute,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, data, plan_of, query
):
    plan = plan_of(query(spark, data["small"]))
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)
