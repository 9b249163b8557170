import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from answergauge.frames import create_small_dataframe
from answergauge.functions import proportions, scoring, times
from answergauge.operators.compare import differences
from answergauge.operators.joins import find_orphans, filter_by_keys, with_share
from answergauge.operators.percentiles import exact_percentiles
from answergauge.operators.ranking import (
    top_rows,
    with_later_count,
    with_position,
    with_running_aggregate,
)
from answergauge.operators.skew import find_hot_keys, salted_lookup
from tests.support import assert_same_rows, index_by_key, get_executed_plan


@pytest.fixture
def many_slices(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


def test_positions_continue_across_partitions_and_reset_per_group(spark, many_slices):
    rows = [(section, number % 3, number) for section in "ab" for number in range(200)]
    df = create_small_dataframe(
        spark, rows, "section string, score int, number int"
    ).repartition(5)
    ranked_df = with_position(df, [F.desc("score"), "number"], within="section")
    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[1], row[2]))
    assert [tuple(row) for row in ranked_df.collect()] == [
        (i % 200 + 1, *r) for i, r in enumerate(sorted_rows)
    ]


def test_top_rows_are_numbered_from_one(spark):
    top_df = top_rows(spark.range(100, numPartitions=7), [F.desc("id")], 3)
    assert_same_rows(top_df.union(top_df), [(1, 99), (2, 98), (3, 97)] * 2)


@pytest.mark.parametrize(
    ("how", "accumulate"), [("sum", np.cumsum), ("min", np.minimum.accumulate)]
)
def test_running_aggregates_carry_across_partitions(
    spark, many_slices, how, accumulate
):
    values = random.Random(1).sample(range(-500, 500), 300)
    df = create_small_dataframe(
        spark, list(enumerate(values)), "step int, value bigint"
    )
    expected = zip(range(300), values, accumulate(values).tolist())
    assert_same_rows(
        with_running_aggregate(df, ["step"], how, "value", "so_far"), expected
    )


def test_later_count_matches_inequality_join(spark, many_slices):
    rng = random.Random(2)
    left_rows, right_rows = (
        [(rng.choice([*keys, None]), rng.choice([*range(6), None])) for _ in range(80)]
        for keys in ("abc", "abd")
    )
    expected = [
        (
            key,
            time,
            sum(
                None not in (key, time, t) and k == key and t > time
                for k, t in right_rows
            ),
        )
        for key, time in left_rows
    ]
    dfs = [
        create_small_dataframe(spark, data, "key string, time int")
        for data in (left_rows, right_rows)
    ]
    assert_same_rows(
        with_later_count(dfs[0], "time", dfs[1], "time", "key", "later"), expected
    )


@pytest.mark.parametrize("max_direct_rows", [0, 10**6], ids=["coarsened", "direct"])
def test_percentiles_are_exact(spark, max_direct_rows):
    rng = random.Random(3)
    groups = {
        "wide": [rng.randrange(10**12) for _ in range(2000)],
        "ties": [rng.randrange(12) for _ in range(501)],
        "few": [1, 2, 10, 100, None],
        "huge": [2**63 - 1, 0],
        "unknown": [None],
        None: [7],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    histogram_df = (
        create_small_dataframe(spark, rows, "key string, value bigint")
        .groupBy("key", "value")
        .count()
    )
    quantiles = {"lowest": 0.0, "median": 0.5, "p95": 0.95}

    def build_expected_row(key, values):
        non_null = [float(value) for value in values if value is not None]
        return (
            key,
            len(values),
            *[
                float(np.quantile(non_null, q)) if non_null else None
                for q in quantiles.values()
            ],
        )

    result_df = exact_percentiles(
        histogram_df,
        ["key"],
        "value",
        "count",
        quantiles,
        max_direct_rows=max_direct_rows,
    )
    assert_same_rows(
        result_df, [build_expected_row(*group) for group in groups.items()]
    )


def test_null_key_is_orphan_even_if_parent_has_null_key(spark):
    child_df = create_small_dataframe(
        spark, [("a",), ("A",), ("",), (None,)], "key string"
    )
    parent_df = create_small_dataframe(spark, [("a",), ("a",), (None,)], "key string")
    assert_same_rows(find_orphans(child_df, parent_df, "key"), [("A",), ("",), (None,)])


@pytest.mark.parametrize(
    ("threshold", "shuffles"), [("1m", False), (-1, True)], ids=["few", "many"]
)
def test_filter_by_keys_is_exact_with_and_without_broadcast(
    spark, configure, threshold, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    filter_keys = [(None,), *[(str(number),) for number in range(0, 1000, 20)]]
    df = create_small_dataframe(
        spark,
        [(None,), ("",), *[(str(number),) for number in range(1000)]],
        "key string",
    )
    filtered_df = filter_by_keys(
        df.union(df), create_small_dataframe(spark, filter_keys, "key string"), "key"
    )
    assert ("SortMergeJoin" in get_executed_plan(filtered_df)) == shuffles
    assert_same_rows(filtered_df, filter_keys * 2)


def test_salted_lookup_balances_hot_keys_and_matches_left_join(
    spark, configure, many_slices
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.enabled": False,
        }
    )
    fact_df = spark.range(60_000).selectExpr(
        "id", "elt(int(id % 3) + 1, '0', null, string(id % 900)) as key"
    )
    dimension_df = spark.range(500).selectExpr("string(id) as key", "id * 2 as value")
    joined_df = salted_lookup(
        fact_df, dimension_df, "key", "id", find_hot_keys(fact_df, ["key"])
    )
    assert_same_rows(joined_df, fact_df.join(dimension_df, "key", "left"))
    partition_sizes = Counter(
        row.task
        for row in joined_df.selectExpr(
            "spark_partition_id() as task", "value"
        ).collect()
    )
    assert max(partition_sizes.values()) < 1.3 * partition_sizes.total() / 8


def test_with_share_treats_null_key_as_separate_group(spark):
    df = create_small_dataframe(
        spark, [("a", 1), ("a", 3), (None, 5)], "key string, n bigint"
    )
    expected = [("a", 1, 0.25), ("a", 3, 0.75), (None, 5, 1.0)]
    assert_same_rows(with_share(df, ["key"], "n", "share"), expected)


def test_differences_reports_all_mismatch_types(spark):
    schema = "key string, number double, label string"
    actual = [
        (None, 1e12, "x"),
        ("both", 1.0, "x"),
        ("null", None, None),
        ("extra", None, None),
    ]
    expected = [
        (None, 1e12 + 1, "x"),
        ("both", 1.1, "y"),
        ("null", 0.0, None),
        ("missing", 1.0, "x"),
    ]
    dfs = [create_small_dataframe(spark, rows, schema) for rows in (actual, expected)]
    assert_same_rows(
        differences(*dfs, ["key"], ["number", "label"]),
        [
            ("both", "number", "value_mismatch", 1.0, 1.1, None, None),
            ("both", "label", "value_mismatch", None, None, "x", "y"),
            ("null", "number", "null_mismatch", None, 0.0, None, None),
            ("extra", None, "extra_row", None, None, None, None),
            ("missing", None, "missing_row", None, None, None, None),
        ],
    )


def test_newcombe_intervals_match_published_examples(spark):
    examples = {
        (56, 70, 48, 80): (0.0524, 0.3339),
        (9, 10, 3, 10): (0.1705, 0.8090),
        (0, 10, 0, 20): (-0.1611, 0.2775),
        (10, 10, 0, 20): (0.6791, 1.0),
        (3, 5, 0, 0): (None, None),
    }
    lower, upper = proportions.newcombe_interval(("x1", "n1"), ("x2", "n2"))
    samples_df = create_small_dataframe(
        spark, list(examples), "x1 int, n1 int, x2 int, n2 int"
    )
    for row in samples_df.select("*", lower, upper).collect():
        assert row[4:] == pytest.approx(examples[row[:4]], abs=5e-5)


def test_wilson_bounds_are_exact_at_the_extremes(spark):
    samples_df = create_small_dataframe(spark, [(0, 7), (7, 7), (0, 0)], "x int, n int")
    bounds = index_by_key(
        samples_df.select("*", *proportions.wilson_interval(("x", "n"))), "x", "n"
    )
    assert (bounds[0, 7][2], bounds[7, 7][3], bounds[0, 0][2:]) == (
        0.0,
        1.0,
        (None, None),
    )


def test_deterioration_is_null_for_null_rate(spark):
    rates_df = create_small_dataframe(
        spark, [(0.75, 0.5), (0.5, 0.75), (None, 0.5), (0.0, 0.0)], "p double, r double"
    )
    deterioration_df = rates_df.select(
        scoring.deterioration("p", "r"), scoring.relative_deterioration("p", "r")
    )
    assert_same_rows(
        deterioration_df, [(0.25, 1 / 3), (0.0, 0.0), (None, None), (0.0, None)]
    )


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(spark):
    rows = [(datetime(2025, 3, 9, 2, 30, 1, 50), datetime(2025, 3, 9, 1))]
    result_df = create_small_dataframe(
        spark, rows, "t timestamp_ntz, since timestamp_ntz"
    ).select(
        times.hour_start("t"),
        times.iso_utc("t"),
        times.microseconds_between("since", "t"),
    )
    assert_same_rows(
        result_df,
        [(datetime(2025, 3, 9, 2), "2025-03-09T02:30:01.000050+00:00", 5_401_000_050)],
    )
