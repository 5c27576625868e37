"""Compare block-partitioned operators with plain Python, using small blocks to exercise block boundaries."""

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from tests.compare import assert_same_rows, collect_rows
from tests.rows import april
from wattledger.operators.daily import forward_fill_quotes, fill_gaps, get_quotes_as_of
from wattledger.operators.interpolation import interpolate
from wattledger.operators.joins import lookup, sort_rows
from wattledger.operators.neighbours import find_nearest_earlier_days
from wattledger.operators.ranges import expand_range
from wattledger.operators.ranking import median_value, rank_distinct_values, with_ranks
from wattledger.operators.rolling import with_trailing_stats
from wattledger.operators.runs import BLOCK_SLOTS, find_runs
from wattledger.operators.sequences import compute_optimal_schedule, max_drawdown
from wattledger.operators.smoothing import with_exponential_moments


@pytest.fixture
def chance():
    return random.Random(11)


def make_periods_df(spark, series: dict[int, list[float]], per_day: int, day_step: int):
    """Build a DataFrame of consecutive periods per market, with ``per_day`` periods every ``day_step`` days."""
    rows = [
        (market, april(step // per_day * day_step + 1), step % per_day - 1, step, value)
        for market, values in series.items()
        for step, value in enumerate(values)
    ]
    return spark.createDataFrame(
        rows[::-1],
        "market_id long, date date, settlement_period int, step int, value double",
    )


@pytest.mark.parametrize("by", [(), ("group",)])
def test_with_ranks_handles_signs_magnitudes_and_ties(by, spark, chance):
    candidates = [
        0.0,
        -0.0,
        1e-300,
        -1e-300,
        1e300,
        -1e300,
        50.0,
        50.000001,
        *(chance.gauss(0, 80) for _ in range(40)),
    ]
    rows = [(chance.randrange(3), chance.choice(candidates)) for _ in range(300)]
    expected = []
    for group, value in rows:
        peers = [other for peer_group, other in rows if not by or peer_group == group]
        expected.append(
            (
                group,
                value,
                sum(other < value for other in peers),
                peers.count(value),
                len(peers),
            )
        )
    assert_same_rows(
        with_ranks(spark.createDataFrame(rows, "group int, value double"), "value", by),
        expected,
    )


def test_median_averages_two_middle_values(spark):
    groups = {
        1: [5.0],
        2: [1.0, 200.0],
        3: [1.0, 1.0, 1.0, 9.0],
        4: [-3.0, None, 0.0, 70.0],
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key int, value double",
    )
    medians_df = (
        rank_distinct_values(df, "value", ["key"])
        .groupBy("key")
        .agg(median_value("value"))
    )
    assert_same_rows(medians_df, [(1, 5.0), (2, 100.5), (3, 1.0), (4, 0.0)])


@pytest.mark.parametrize("spread", [False, True])
def test_ranges_expand_across_chunks(spread, spark):
    ranges_df = spark.createDataFrame(
        [(-2, 9), (4, 4), (0, 3)], "first long, last long"
    )
    expanded_df = expand_range(
        ranges_df, col("first"), col("last"), "n", spread=spread, chunk_length=4
    )
    assert_same_rows(
        expanded_df,
        [
            (first, last, n)
            for first, last in collect_rows(ranges_df)
            for n in range(first, last + 1)
        ],
    )


@pytest.mark.parametrize(
    ("max_gap", "block_length", "min_length"),
    [(1, 8, 1), (1, 4, 6), (3, 10, 1), (5, 2, 1)],
)
def test_find_runs_is_independent_of_block_length(
    max_gap, block_length, min_length, spark, chance
):
    rows, expected = [], []
    for key, (extents, gaps) in enumerate(
        itertools.product([(0,), (0, 0, 3, 25)], [(1,), (1, 1, 2), (1, 3, 7)])
    ):
        runs, end = [], -100
        for _ in range(80):
            gap = chance.choice(gaps)
            start = end + gap
            end = end + gap + chance.choice(extents)
            rows.append((key, start, end, 1))
            _, run_start, _, count = (
                runs.pop() if runs and gap <= max_gap else (key, start, end, 0)
            )
            runs.append((key, run_start, end, count + 1))
        expected += [run for run in runs if run[2] - run[1] + 1 >= min_length]
    spans_df = spark.createDataFrame(rows, "key int, start long, end long, spans long")
    assert_same_rows(
        find_runs(
            spans_df, ["key"], max_gap, block_length, {"spans": F.sum}, min_length
        ),
        expected,
    )


def test_trailing_stats_match_sliding_window(spark, chance):
    series = {
        1: {slot: chance.gauss(50, 30) for slot in chance.sample(range(-40, 60), 60)},
        2: {slot: 1e6 if slot < 3 else 0.1 for slot in range(30)},
    }
    expected = []
    for key, points in series.items():
        for slot, value in points.items():
            window = [
                points[other] for other in range(slot - 6, slot + 1) if other in points
            ]
            stddev = statistics.stdev(window) if len(window) > 1 else None
            expected.append(
                (
                    key,
                    slot,
                    value,
                    points.get(slot - 1),
                    len(window),
                    statistics.mean(window),
                    stddev,
                )
            )
    points = spark.createDataFrame(
        [row[:3] for row in expected], "key int, slot long, value double"
    )
    assert_same_rows(with_trailing_stats(points, ["key"], "value", 7), expected)


@pytest.mark.parametrize(
    ("alpha", "per_day", "day_step"), [(0.05, 48, 1), (0.05, 2, 20), (0.9, 48, 1)]
)
def test_exponential_moments_match_recurrence(alpha, per_day, day_step, spark, chance):
    length = 40 * per_day
    series = {
        1: [
            chance.gauss(60, 25) + 2000 * (chance.random() < 0.01)
            for _ in range(length)
        ],
        2: [55.5] * length,
    }
    series[3] = [-7.0]
    expected = []
    for market, values in series.items():
        mean, variance = values[0], 0.0
        for step, value in enumerate(values):
            delta = value - mean
            mean = mean + alpha * delta
            variance = (1 - alpha) * (variance + alpha * delta * delta)
            expected.append((market, step, mean, math.sqrt(variance)))
    smoothed_df = with_exponential_moments(
        make_periods_df(spark, series, per_day, day_step), "value", alpha
    )
    assert_same_rows(
        smoothed_df.select("market_id", "step", "ew_mean", sqrt("ew_variance")),
        expected,
    )


def test_optimal_schedule_matches_brute_force(spark, chance):
    series = {
        market: [chance.uniform(-30, 35) for _ in range(10)] for market in range(25)
    }
    series |= {25: [-1.0] * 10, 26: [5.0] * 10, 27: [40.5]}

    def compute_profit(schedule, gains):
        num_starts = sum(
            current > previous
            for previous, current in itertools.pairwise((0, *schedule))
        )
        return (
            sum(
                gain
                for gain, is_running in zip(gains, schedule, strict=True)
                if is_running
            )
            - 40.0 * num_starts
        )

    expected = [
        (
            market,
            len(gains),
            max(
                compute_profit(schedule, gains)
                for schedule in itertools.product((0, 1), repeat=len(gains))
            ),
            sum(max(gain, 0.0) for gain in gains),
        )
        for market, gains in series.items()
    ]
    assert_same_rows(
        compute_optimal_schedule(
            make_periods_df(spark, series, 2, 20), col("value"), 40.0
        ),
        expected,
    )


def test_max_drawdown_matches_brute_force(spark, chance):
    series = {
        market: [chance.uniform(-30, 30) for _ in range(25)] for market in range(25)
    }
    series |= {25: [-1.0] * 9, 26: [5.0] * 9}
    expected = []
    for market, gains in series.items():
        totals = [0.0, *itertools.accumulate(gains)]
        expected.append(
            (
                market,
                max(
                    peak - trough
                    for peak, trough in itertools.combinations_with_replacement(
                        totals, 2
                    )
                ),
            )
        )
    assert_same_rows(
        max_drawdown(make_periods_df(spark, series, 2, 20), col("value")), expected
    )


@pytest.mark.parametrize("cell_days", [4, 512])
def test_nearest_earlier_days_match_brute_force(cell_days, spark, chance):
    curves = {
        (1, day): [chance.gauss(day % 7 * 10, 4) for _ in range(5)] for day in range(60)
    }
    curves |= {(2, day): [float(chance.randrange(3))] * 5 for day in range(30)}
    curves[3, 0] = [1.0] * 5
    expected = []
    for (market, day), curve in curves.items():
        candidates = [
            (math.dist(curve, curves[market, earlier_day]), -earlier_day)
            for earlier_day in range(day)
        ]
        for rank, (distance, negated_day) in enumerate(sorted(candidates)[:3], 1):
            expected.append((market, april(day), rank, april(-negated_day), distance))
    rows = [(market, april(day), curve) for (market, day), curve in curves.items()]
    curves_df = spark.createDataFrame(
        rows, "market_id long, date date, curve array<double>"
    )
    assert_same_rows(find_nearest_earlier_days(curves_df, 3, cell_days), expected)


def test_interpolation_fills_gaps_spanning_multiple_blocks(spark):
    last_slot = 2 * BLOCK_SLOTS + 4
    rows = [(1, -2, 0.0), (1, 0, 1.0), (1, last_slot, 1.0 + last_slot), (2, 5, 9.0)]
    points_df = spark.createDataFrame(rows, "key int, slot long, mw double")
    expected = [(1, -2, 0.0, False), (1, -1, 0.5, True), (2, 5, 9.0, False)]
    expected += [
        (1, slot, 1.0 + slot, 0 < slot < last_slot) for slot in range(last_slot + 1)
    ]
    assert_same_rows(interpolate(points_df, ["key"], "mw"), expected)


def test_daily_gap_filling_prefers_forward_fill_within_each_market(spark):
    schema = "market_id long, date date, gas double"
    rows = [
        (1, april(1), None),
        (1, april(2), 5.0),
        (1, april(4), None),
        (1, april(5), 7.0),
        (2, april(3), None),
    ]
    daily_df = spark.createDataFrame(rows, schema)
    filled_df = fill_gaps(daily_df, ["gas"])
    assert [row[2] for row in sorted(collect_rows(filled_df))] == [
        5.0,
        5.0,
        5.0,
        7.0,
        None,
    ]
    assert_same_rows(fill_gaps(filled_df, ["gas"]), filled_df)

    quotes_df = daily_df.dropna()
    assert [
        row[2:] for row in sorted(collect_rows(get_quotes_as_of(daily_df, quotes_df)))
    ] == [
        (None, None),
        (april(2), 5.0),
        (april(2), 5.0),
        (april(5), 7.0),
        (None, None),
    ]
    daily_quotes_df = forward_fill_quotes(quotes_df).select("date", "gas")
    assert_same_rows(
        daily_quotes_df,
        [(april(2), 5.0), (april(3), 5.0), (april(4), 5.0), (april(5), 7.0)],
    )


def test_lookup_matches_int_and_long_keys_but_not_nulls(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key long")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key int, name string"
    )
    assert_same_rows(
        lookup(df, lookup_df, ["key"]), [(1, "one"), (2, None), (None, None)]
    )


def test_sort_rows_orders_by_key_and_preserves_columns(spark):
    df = spark.range(0, 200, 1, 4).select((col("id") * 7 % 5).alias("key"))
    assert collect_rows(sort_rows(df, ["key"])) == sorted(collect_rows(df))
