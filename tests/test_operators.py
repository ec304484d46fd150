"""Test the generic operators against brute-force reference implementations."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby, product
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, lit, sin, timestamp_seconds

from plumehouse.operators import crowds, sequences, ranking, spatial, temporal, tiles
from plumehouse.operators.components import (
    connected_components,
    with_proximity_component,
)
from plumehouse.operators.sequences import Ordering, runs, with_running_aggregate
from tests.brute_force import initial_bearing, components, great_circle_km
from tests.support import assert_same_rows, create_df, collect_sorted_rows

POINTS = "id long, latitude double, longitude double"
TARGETS = "target long, lat double, lon double"
HERE = ["latitude", "longitude"]
THERE = ["lat", "lon"]
MIDNIGHT = datetime(2026, 4, 1)


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    """Lower the tile split threshold so that every spatial test exercises salting."""
    monkeypatch.setattr(tiles, "POINTS_PER_PART", 5)


def random_points(seed: int, count: int, spread: float) -> list[tuple]:
    """Generate points near a city, the origin, the date line and the pole. Rounding creates many duplicates and ties."""
    rng, points = Random(seed), []
    for point_id in range(count):
        lat, lon = rng.choice(
            [(48.0, 2.0), (48.0, 2.0), (0.0, 0.0), (-17.0, 180.0), (90 - spread, 0.0)]
        )
        lon_offset = (
            rng.uniform(-180, 180) if lat > 80 else rng.randint(-8, 8) * spread / 8
        )
        points.append(
            (
                point_id,
                lat + rng.randint(-8, 8) * spread / 8,
                (lon + lon_offset + 180) % 360 - 180,
            )
        )
    return points


def planar_distance(point: tuple, target: tuple, wrap: bool) -> float:
    lon_diff = abs(point[2] - target[2])
    return math.sqrt(
        (point[1] - target[1]) ** 2
        + (min(lon_diff, 360 - lon_diff) if wrap else lon_diff) ** 2
    )


@pytest.mark.parametrize("wrap", [False, True])
@pytest.mark.parametrize("radius", [2.0, 0.7])
def test_radius_join_finds_exactly_the_pairs_in_range(spark, radius, wrap):
    points = random_points(1, 200, 4.0)
    targets = random_points(2, 200, 4.0)
    invalid = [(-1, None, 2.0), (-2, 48.0, math.nan)]
    pairs = spatial.join_within_degrees(
        create_df(spark, points + invalid, POINTS),
        HERE,
        create_df(spark, targets + invalid, TARGETS),
        THERE,
        radius,
        wrap,
    )
    expected = [
        (point[0], target[0])
        for point, target in product(points, targets)
        if planar_distance(point, target, wrap) <= radius
    ]
    assert collect_sorted_rows(pairs.select("id", "target")) == expected


def test_tiles_beyond_split_limit_are_joined_unsalted(spark, monkeypatch):
    monkeypatch.setattr(tiles, "SPLIT_TILES", 2)
    test_radius_join_finds_exactly_the_pairs_in_range(spark, 2.0, False)


@pytest.mark.parametrize("count, wrap", [(4, False), (4, True), (1, False), (5, False)])
def test_nearest_breaks_ties_by_coordinates_on_incomplete_grid(spark, count, wrap):
    sides = random_points(3, 100, 4.0) + random_points(12, 200, 1.0)[
        100:
    ], random_points(4, 1200, 2.0)
    points, targets = (list({row[1:]: row for row in side}.values()) for side in sides)
    grid = create_df(spark, targets, TARGETS)
    actual = spatial.nearest(
        create_df(spark, points, POINTS), HERE, grid, THERE, count, 2.0, wrap
    )
    expected = []
    for point in points:
        by_distance = sorted(
            (planar_distance(point, target, wrap), *target[1:], target[0])
            for target in targets
        )
        expected += [
            (point[0], rank, candidate[3])
            for rank, candidate in enumerate(by_distance[:count], 1)
            if candidate[0] <= 2.0
        ]
    assert collect_sorted_rows(actual.select("id", "rank", "target")) == sorted(
        expected
    )


def test_great_circle_join_works_across_the_pole_and_the_date_line(spark):
    points = random_points(5, 200, 0.5)
    targets = random_points(6, 200, 0.5)
    pairs = spatial.join_within_km(
        create_df(spark, points, POINTS),
        HERE,
        create_df(spark, targets, TARGETS),
        THERE,
        25.0,
    )
    expected = [
        (point[0], target[0])
        for point, target in product(points, targets)
        if great_circle_km(*point[1:], *target[1:]) <= 25
    ]
    assert collect_sorted_rows(pairs.select("id", "target")) == expected


@pytest.fixture(scope="module")
def crowd() -> list[tuple]:
    """Stations (id, lat, lon, value) in dense clusters whose distances straddle 25 km. Some are co-located."""
    rng, stations = Random(13), [(-1, 0.0, 0.0, 5.0)]
    centres = [
        (48.0, 2.0),
        (48.1, 2.1),
        (48.225, 2.0),
        (-17.0, 179.995),
        (-17.0, -179.77),
        (89.9, 0.0),
        (89.88, 175.0),
    ]
    for station_id in range(900):
        lat, lon = (
            degrees + rng.uniform(-0.01, 0.01) for degrees in rng.choice(centres)
        )
        coords = (
            stations[-1][1:3]
            if station_id % 10 == 9
            else (lat, (lon + 180) % 360 - 180)
        )
        stations.append(
            (station_id, *coords, rng.randrange(40) + 100 * (coords[0] > 48.2) + 0.0)
        )
    return stations


@pytest.fixture(scope="module")
def near(crowd) -> dict[tuple, list[tuple]]:
    """Map each station in `crowd` to its neighbours within 25 km."""
    neighbours = defaultdict(list)
    for left, right in combinations(crowd, 2):
        if great_circle_km(*left[1:3], *right[1:3]) <= 25:
            neighbours[left].append(right)
            neighbours[right].append(left)
    return neighbours


@pytest.mark.parametrize("bundle_factor", [1, 8])
def test_neighbour_median_is_exact_in_dense_clusters(
    spark, crowd, near, monkeypatch, bundle_factor
):
    monkeypatch.setattr(crowds, "BUNDLE_FACTOR", bundle_factor)
    expected = []
    for station in crowd:
        values = [neighbour[3] for neighbour in near[station]]
        expected += [(*station, len(values), median(values))] if values else []
    assert_same_rows(
        crowds.with_neighbour_median(
            create_df(spark, crowd, f"{POINTS}, value double"), "value", 25.0
        ),
        expected,
    )


@pytest.mark.parametrize("bundle_factor, half_angle", [(1, 45), (8, 45), (8, 120)])
def test_sector_sums_are_exact_in_dense_clusters(
    spark, crowd, near, monkeypatch, bundle_factor, half_angle
):
    monkeypatch.setattr(crowds, "BUNDLE_FACTOR", bundle_factor)

    def is_in_sector(station: tuple, neighbour: tuple) -> bool:
        angle_diff = (
            initial_bearing(*station[1:3], *neighbour[1:3])
            - math.degrees(station[0])
            + 180
        ) % 360 - 180
        return station[1:3] != neighbour[1:3] and abs(angle_diff) <= half_angle

    expected = []
    for station in crowd:
        values = [
            neighbour[3]
            for neighbour in near[station]
            if is_in_sector(station, neighbour)
        ]
        expected += [(*station, len(values), sum(values))] if values else []
    stations = create_df(spark, crowd, f"{POINTS}, value double")
    sums = {"count": lit(1), "total": col("value")}
    actual = crowds.sum_in_sector(
        stations, stations, sums, 25.0, [3 * sin("id"), 3 * cos("id")], half_angle
    )
    assert_same_rows(actual, expected)


def test_rejects_radius_below_tile_resolution(spark):
    points = create_df(spark, [(1, 0.0, 0.0)], POINTS)
    with pytest.raises(ValueError, match="too small"):
        with_proximity_component(points, 0.005)
    with pytest.raises(ValueError, match="too small"):
        crowds.with_neighbour_median(points, "id", 0.05)


def test_connected_components_handles_long_chain_hub_and_separate_graphs(spark):
    chain = Random(7).sample(range(100), 100)
    pairs = [
        *zip(chain, chain[1:]),
        *[(150, spoke) for spoke in range(100, 200)],
        (300, 300),
    ]
    edges = [("a", *pair) for pair in pairs] + [("b", 99, 150)]
    actual = connected_components(
        create_df(spark, edges, "graph string, node long, other long"), ["graph"]
    )
    expected = [("a", node, node // 100 * 100) for node in range(200) if node % 100] + [
        ("b", 150, 99)
    ]
    assert collect_sorted_rows(actual) == expected


def test_proximity_components_group_nearby_points_transitively(spark):
    points = random_points(8, 250, 1.6)
    labelled = with_proximity_component(create_df(spark, points, POINTS), 25.0).select(
        "component", "id"
    )
    actual = {
        frozenset(row[1] for row in rows)
        for _, rows in groupby(collect_sorted_rows(labelled), lambda row: row[0])
    }
    edges = [
        (left[0], right[0])
        for left, right in combinations(points, 2)
        if great_circle_km(*left[1:], *right[1:]) <= 25
    ]
    assert actual == components(range(len(points)), edges)


@pytest.fixture(scope="module")
def series() -> dict[str | None, list[tuple]]:
    """Time-ordered (time, value) pairs for a dense, a sparse, a constant and a null-keyed series."""
    rng = Random(9)
    specs = {
        "dense": (300, [1, 1, 1, 2, None]),
        "sparse": (8, [1, 2]),
        "constant": (50, [3]),
        None: (30, [None, 4]),
    }
    return {
        name: [
            (MIDNIGHT + timedelta(minutes=minute), rng.choice(values))
            for minute in sorted(rng.sample(range(3 * 24 * 60), count))
        ]
        for name, (count, values) in specs.items()
    }


def create_series_df(spark, series):
    rows = [(name, *point) for name, points in series.items() for point in points]
    return create_df(spark, rows, "name string, time timestamp, value long")


@pytest.mark.parametrize("readings", [3000, 30_000])
def test_block_row_count_stays_bounded_for_hot_sensor(spark, monkeypatch, readings):
    monkeypatch.setattr(sequences, "BLOCK_ROWS", 500)
    times = spark.range(readings).select(
        timestamp_seconds(col("id") * 43_200 / readings).alias("time")
    )
    block_counts = (
        Ordering.by_time([], "time").with_block(times, "block").groupBy("block").count()
    )
    assert block_counts.agg(F.max("count")).first()[0] <= 501


@pytest.mark.parametrize("min_rows, block_rows", [(1, 1000), (4, 1000), (2, 7)])
def test_runs_continue_across_blocks(spark, series, monkeypatch, min_rows, block_rows):
    monkeypatch.setattr(sequences, "BLOCK_ROWS", block_rows)
    expected = []
    for name, points in series.items():
        for value, run in groupby(points, lambda point: point[1]):
            times = [time for time, _ in run]
            expected.append((name, value, times[0], times[-1], len(times)))
    actual = runs(
        create_series_df(spark, series),
        Ordering.by_time(["name"], "time"),
        ["value"],
        min_rows,
    )
    assert_same_rows(actual, [run for run in expected if run[-1] >= min_rows])


@pytest.mark.parametrize(
    "statistic, over", [(sum, "earlier"), (max, "earlier"), (min, "later")]
)
def test_running_aggregates_carry_across_blocks(
    spark, series, monkeypatch, statistic, over
):
    monkeypatch.setattr(sequences, "BLOCK_ROWS", 7)
    expected = []
    for name, points in series.items():
        for index, point in enumerate(points):
            window_rows = points[:index] if over == "earlier" else points[index + 1 :]
            values = [value for _, value in window_rows if value is not None]
            expected.append((name, *point, statistic(values) if values else None))
    ordering = Ordering.by_time(["name"], "time")
    actual = with_running_aggregate(
        create_series_df(spark, series),
        ordering,
        "running",
        statistic.__name__,
        col("value"),
        over,
    )
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def timeline():
    """Versions (key, time, edition) and probes (key, time). Many probes fall exactly on a version boundary."""
    rng = Random(10)
    hours = [MIDNIGHT + timedelta(hours=hour) for hour in range(-60, 120)]
    versions = [
        (key, rng.choice(hours[40:140:5]), edition)
        for key in "ab"
        for edition in range(9)
    ]
    probes = [
        (key, hour + timedelta(microseconds=offset))
        for key in "abc"
        for hour in hours
        for offset in (0, 1)
    ]
    return versions, probes


def test_as_of_join_selects_latest_unexpired_version(spark, timeline):
    (versions, probes), ttl = timeline, timedelta(hours=9)
    versions_df = create_df(
        spark, [*versions, ("a", None, 99)], "key string, time timestamp, edition long"
    )
    slots = temporal.build_validity_slots(
        versions_df, ["key"], "time", ["edition"], col("time") + lit(ttl)
    )
    actual = temporal.as_of_join(
        create_df(spark, [*probes, ("a", None)], "key string, at timestamp"),
        slots,
        ["key"],
        "at",
    )
    expected = [("a", None, None, None)]
    for key, probe_time in probes:
        valid = [
            version[1:]
            for version in versions
            if version[0] == key and probe_time - ttl <= version[1] <= probe_time
        ]
        expected.append((key, probe_time, *max(valid, default=(None, None))))
    assert_same_rows(actual, expected)


def test_closest_version_has_no_time_limit_and_prefers_earlier_on_ties(spark, timeline):
    versions, probes = timeline
    times = defaultdict(set)
    for key, time, _ in versions:
        times[key].add(time)
    versions_df = create_df(
        spark,
        [(key, time) for key in times for time in [*times[key], None]],
        "key string, time timestamp",
    )
    probes_df = create_df(spark, probes, "key string, at timestamp").withColumn(
        "slot", temporal.slot_of("at")
    )
    candidates = temporal.find_nearest_candidates(
        probes_df, versions_df, ["key"], "time"
    )
    closest = temporal.closest_in_time(col("candidates"), "time", col("at"))[
        "time"
    ].alias("time")
    expected = [
        (
            key,
            probe_time,
            min(
                times[key],
                key=lambda time: (abs(time - probe_time), time),
                default=None,
            ),
        )
        for key, probe_time in probes
    ]
    assert_same_rows(
        probes_df.join(candidates, ["key", "slot"]).select("key", "at", closest),
        expected,
    )


def test_overlapping_intervals_are_split_at_each_boundary(spark):
    schema = "key int, slot int, valid_from int, valid_until int"
    intervals = create_df(spark, [(1, 0, 0, 9), (1, 0, 3, 5), (2, 0, 1, 4)], schema)
    segments = temporal.split_overlapping_intervals(intervals, ["key"]).drop("slot")
    assert collect_sorted_rows(segments) == [
        (1, 0, 3),
        (1, 3, 5),
        (1, 3, 5),
        (1, 5, 9),
        (2, 1, 4),
    ]


@pytest.mark.parametrize(
    "count, margin",
    [(0, 9), (9, 9), (700, 20), (700, 1), (2500, 9), (5999, 9), (6000, 9)],
)
def test_take_smallest_rows_is_exact_with_duplicates_and_inaccurate_bounds(
    spark, monkeypatch, count, margin
):
    monkeypatch.setattr(ranking, "_COPIES_PER_CHUNK", 300)
    monkeypatch.setattr(ranking, "_SAMPLE_BELOW_CUT", 50)
    monkeypatch.setattr(ranking, "_SAMPLE_MARGIN", margin)
    rng = Random(11)
    rows = [
        (rng.choice(["", "B", "a", "é", "😀", None]), str(rng.randrange(900)))
        for _ in range(4000)
    ]
    rows += [("B", None)] * 2000
    sorted_rows = sorted(
        rows, key=lambda row: [(text is None, text or "") for text in row]
    )
    assert_same_rows(
        ranking.take_smallest_rows(create_df(spark, rows, "a string, b string"), count),
        sorted_rows[:count],
    )
