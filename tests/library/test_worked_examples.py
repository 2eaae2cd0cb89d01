"""Test operators and small jobs against hand-computed results."""

import math

import pytest

from fitloom.ml.linear import fit_lines_by_group
from fitloom.operators.episodes import aggregate_episodes, merge_segment_summaries
from fitloom.operators.metrics import error_examples
from fitloom.operators.profile import (
    flag_iqr_outliers,
    estimate_kernel_densities,
    compute_pairwise_histograms,
)
from fitloom.operators.q_values import with_td_targets
from fitloom.plans.agents import advantage_weighted_gradient, episode_summary
from fitloom.plans.energy import meter_coverage
from fitloom.runtime import checkpoint, release_checkpoints
from fitloom.sources.csv_files import read_csv, write_csv
from fitloom.sources.folders import exists
from fitloom.sources.tables import SCHEMAS
from tests.comparison import values


def test_box_plot_statistics_and_outliers(table):
    flagged_df = flag_iqr_outliers(
        table("g int, v double", [(0, v) for v in (1.0, 2.0, 3.0, 4.0, 7.5)]),
        "v",
        ["g"],
    )
    stats_df = flagged_df.select(
        "q1", "median_value", "q3", "low_whisker", "high_whisker"
    ).distinct()
    assert stats_df.collect() == [(2, 3, 4, 1, 4)] and values(
        flagged_df.filter("is_outlier"), "v"
    ) == [7.5]


def test_pairwise_histograms_include_upper_edge_in_last_bin(table):
    df = table(
        "a double, b double, c double",
        [(0.0, 0.0, 1.0), (4.0, 1.0, 3.0), (5.0, 4.0, 5.0), (10.0, 0.0, 7.0)],
    )
    histogram_df = compute_pairwise_histograms(df, ["a", "b"], 2, mean_of="c").drop(
        "measure_a", "measure_b"
    )
    assert sorted(histogram_df.collect()) == [(0, 0, 2, 2), (1, 0, 1, 7), (1, 1, 1, 5)]


def test_kernel_density_at_midpoint_of_two_values(table):
    bandwidth = math.sqrt(2) * 2**-0.2
    density_df = estimate_kernel_densities(
        table("g int, v double", [(0, -1.0), (0, 1.0)]), "v", ["g"], points=3
    )
    assert values(density_df, "x") == pytest.approx(
        [-1 - 2 * bandwidth, 0, 1 + 2 * bandwidth]
    )
    assert values(density_df, "density", "x")[1] == pytest.approx(
        math.exp(-0.5 / bandwidth**2) / bandwidth / math.sqrt(2 * math.pi)
    )


def test_fit_lines_by_group(table):
    df = table(
        "g int, x int, y int",
        [(0, 0, 0), (0, 1, 3), (0, 2, 0), (1, 5, 1), (1, 5, 3), (2, 1, 3), (2, 2, 5)],
    )
    fits = sorted(fit_lines_by_group(df, "x", "y", ["g"], least_span=0.5).collect())
    assert [fit[2:] for fit in fits] == [
        pytest.approx(expected) for expected in [(0, 1, 2**0.5), (0, 2, 1), (2, 1, 0)]
    ]


def test_temporal_difference_targets(table):
    q_table = table(
        "state_id bigint, action int, q_value double",
        [(0, 0, 4.0), (1, 0, 2.0), (1, 1, 10.0)],
    )
    schema = (
        "state_id bigint, action int, next_state_id bigint, reward double, done boolean"
    )
    steps_df = table(
        schema, [(0, 0, 1, 1.0, False), (0, 0, 1, 2.0, True), (1, 0, 9, 3.0, False)]
    )
    actual_df = with_td_targets(steps_df, q_table, 0.5).select(
        "reward", "target", "squared_error"
    )
    assert sorted(actual_df.collect()) == [(1, 6, 4), (2, 2, 4), (3, 3, 1)]


def test_error_examples_returns_first_row_per_confusion_matrix_cell(table):
    df = table(
        "id int, actual_class int, predicted_class int",
        [(4, 3, 5), (2, 3, 5), (1, 3, 7), (3, 5, 5)],
    )
    assert values(error_examples(df, [3, 5], ["id"], 1), "id") == [2, 3]


def test_late_and_duplicate_steps_are_counted_once(table):
    def make_steps_df(*step_numbers):
        schema = "env string, episode_id bigint, step int, reward double, done boolean"
        return table(
            schema, [("pole", 1, step, 2.0, step == 65) for step in step_numbers]
        )

    initial_df = checkpoint(
        merge_segment_summaries(make_steps_df(*range(63), 64, 65, 65))
    )
    assert aggregate_episodes(initial_df).first()[2:] == (65, 65, 130, False)
    updated_df = merge_segment_summaries(make_steps_df(0, 63, 63, 64), initial_df)
    assert aggregate_episodes(
        updated_df.union(initial_df.filter("stretch = 1"))
    ).first()[2:] == (66, 65, 132, True)


def test_episode_jobs(spark, table, tmp_path):
    def make_step(episode_id, step, action, reward):
        return (
            episode_id,
            step,
            "pole",
            [reward, 0.0, 0.0, 0.0],
            None,
            action,
            reward,
            None,
            None,
            False,
            None,
        )

    steps = [
        make_step(1, 0, 0, 1.0),
        make_step(1, 1, 0, 1.0),
        make_step(1, 2, 1, 3.0),
        make_step(2, 0, 1, 3.0),
        make_step(2, 0, 1, 3.0),
    ]
    table(SCHEMAS["episode_steps"], steps).write.parquet(
        str(tmp_path / "episode_steps.parquet")
    )
    assert min(episode_summary(spark, str(tmp_path)).collect()) == (
        "pole",
        0,
        2,
        0.5,
        2,
        4,
        1,
        3,
        5,
        2,
    )
    # With a discount factor of 0, the advantages are -1, -1, 1 and 1, so each step has weight 0.5.
    gradient_df = advantage_weighted_gradient(spark, str(tmp_path), discount=0.0)
    assert values(gradient_df, "gradient", "pos") == pytest.approx([0.5, 1, 0, 0, 0])


def test_meter_coverage_weights_buildings_equally(spark, table, tmp_path):
    readings = [
        (0, building, 0, None, value)
        for building, value in [(1, 1.0), (1, 3.0), (2, 10.0), (3, math.nan)]
    ]
    table(SCHEMAS["meter_readings"], readings).write.parquet(
        str(tmp_path / "meter_readings.parquet")
    )
    assert meter_coverage(spark, str(tmp_path)).collect() == [(0, 3, 2, 6)]


def test_csv_preserves_fractional_seconds(spark, tmp_path):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2016-03-13 02:30:00.000250' AS ts")
    write_csv(df, str(tmp_path / "times"))
    assert (
        read_csv(spark, str(tmp_path / "times"), "ts timestamp_ntz").collect()
        == df.collect()
    )


def test_release_checkpoints_deletes_only_checkpoint_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    checkpointed_df = checkpoint(source_df)
    release_checkpoints(source_df.union(checkpointed_df))
    assert source_df.count() == 3 and not any(
        exists(spark, file) for file in checkpointed_df.inputFiles()
    )
