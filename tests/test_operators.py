"""Compare each operator with a brute-force reference implementation on skewed input."""

import math
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkmart.operators.asof import join_last_before
from sparkmart.operators.blocks import (
    next_row,
    apply_across_blocks,
    previous_row,
    running_max,
    running_sum,
)
from sparkmart.operators.graph import (
    connected_components,
    resolve_roots,
    compute_hop_distances,
)
from sparkmart.operators.itemsets import find_frequent_itemsets
from sparkmart.operators.latest import earliest_per_key, latest_per_key
from sparkmart.operators.matching import semi_join, anti_join
from sparkmart.operators.nearest import MAX_EARTH_DISTANCE_KM, NearestSearch
from sparkmart.operators.projection import compute_once
from sparkmart.operators.ranking import with_cumulative_sum, with_row_number
from sparkmart.operators.timelines import BLOCK_MS, summarize_runs, with_previous
from tests.builders import to_multiset, make_df
from tests.plans import assert_scalable, get_physical_plan


@pytest.fixture
def random():
    return Random(11)


def test_latest_and_earliest_per_key_sort_nulls_first(spark):
    rows = [
        (1, None, 9, "a"),
        (1, 5, None, "b"),
        (1, 5, 0, None),
        (None, None, None, "d"),
    ]
    df = make_df(spark, rows, "key int, time int, place int, value string")
    assert to_multiset(latest_per_key(df, ["key"], ["time", "place"])) == to_multiset(
        rows[2:]
    )
    assert to_multiset(earliest_per_key(df, ["key"], ["time", "place"])) == to_multiset(
        [rows[0], rows[3]]
    )


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df = make_df(
        spark, [(1, None), (1, None), (None, None), (2, 2)], "a int, b int"
    )
    right_df = make_df(spark, [(1, None), (1, None), (None, 2)], "a int, b int")
    assert to_multiset(semi_join(left_df, right_df, ["a", "b"])) == {(1, None): 2}
    assert to_multiset(anti_join(left_df, right_df, ["a", "b"])) == to_multiset(
        [(None, None), (2, 2)]
    )


def test_compute_once_prevents_reevaluation_in_filter(spark):
    df = compute_once(spark.range(9), digest=F.sha2(F.col("id").cast("string"), 256))
    assert get_physical_plan(df.filter(F.col("digest") > "8")).count("sha2") == 1


def test_as_of_join_finds_latest_strictly_earlier_state(spark, random):
    states = {
        (random.choice([1, 1, 2]), random.randint(0, 40)): random.random()
        for _ in range(20)
    }
    events = [
        (random.choice([1, 1, 2, 3, None]), random.choice([None, *range(45)]))
        for _ in range(300)
    ]

    def get_expected_row(key, day):
        since = max(
            (
                start
                for state_key, start in states
                if state_key == key and day is not None and start < day
            ),
            default=None,
        )
        return key, day, since, states.get((key, since))

    states_df = make_df(
        spark,
        [(*key_and_day, value) for key_and_day, value in states.items()],
        "key int, since int, value double",
    )
    actual = join_last_before(
        make_df(spark, events, "key int, day int"), states_df, ["key"], "day", "since"
    )
    assert to_multiset(actual) == to_multiset(
        get_expected_row(*event) for event in events
    )


def test_apply_across_blocks_matches_single_window_per_key(spark, random):
    positions = random.sample(range(900), 200)
    rows = [
        (random.choice([None, 1, 1, 2]), position, random.randint(-9, 9))
        for position in positions
    ]
    df = make_df(spark, [*rows, (1, None, 4)], "key int, place int, value int")
    sparse_col = F.when(F.col("value") > 6, F.col("place"))
    actual = apply_across_blocks(
        df,
        keys=["key"],
        block=F.floor(F.col("place") / 20),
        order=["place"],
        total=running_sum(F.col("value")),
        peak=running_max(sparse_col),
        before=previous_row("value"),
        after=next_row("value"),
    )
    window = Window.partitionBy("key").orderBy("place")
    value_struct = F.struct("value")
    window_exprs = (
        F.sum("value"),
        F.max(sparse_col),
        F.lag(value_struct),
        F.lead(value_struct),
    )
    assert to_multiset(actual) == to_multiset(
        df.select("*", *(expr.over(window) for expr in window_exprs))
    )


@pytest.fixture
def timeline(random):
    """Return sorted (key, time, label) rows with gaps around 100 ms that cross block boundaries."""
    rows = []
    for key, length in ((1, 150), (2, 40), (3, 1)):
        for block in (1, 2, 5):
            gaps = (random.choice([1, 30, 100, 101]) for _ in range(length))
            times = accumulate(
                gaps, initial=block * BLOCK_MS - random.choice([0, 100, 1000])
            )
            rows += [
                (key, time, random.choice(["a"] * 6 + ["b", None])) for time in times
            ]
    return rows


def test_previous_rows_are_found_across_blocks(spark, timeline):
    expected = [
        (
            *row,
            (
                prev[1:]
                if prev and prev[0] == row[0] and row[1] - prev[1] <= 100
                else None
            ),
        )
        for prev, row in zip([None, *timeline], timeline)
    ]
    df = make_df(spark, timeline, "key int, time long, label string")
    assert to_multiset(
        with_previous(df, ["key"], "time", 100, ["label"])
    ) == to_multiset(expected)


@pytest.mark.parametrize("max_gap_ms", [100, 2 * BLOCK_MS])
def test_runs_are_merged_across_blocks(spark, timeline, max_gap_ms):
    expected = []
    for key, rows in groupby(timeline, lambda row: row[0]):
        runs = []
        for _, time, label in rows:
            if not (
                runs and runs[-1][0] == label and time - runs[-1][1][-1] <= max_gap_ms
            ):
                runs.append((label, []))
            runs[-1][1].append(time)
        expected += [
            (key, i, label, times[0], times[-1], len(times), sum(times))
            for i, (label, times) in enumerate(runs, start=1)
        ]

    df = make_df(spark, timeline, "key int, time long, label string")
    actual = summarize_runs(
        df,
        ["key"],
        "time",
        max_gap_ms,
        same=["label"],
        sums={"time_sum": F.col("time")},
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_row_number_and_cumulative_sum_span_multiple_partitions(
    spark, random, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (key, random.choice([7, random.randint(1, 99), random.randint(1, 99)]))
        for key in range(500)
    ]
    df = make_df(spark, rows, "key int, value int")
    order = [F.desc("value"), "key"]
    rows.sort(key=lambda row: (-row[1], row[0]))
    sums = list(accumulate(value for _, value in rows))

    numbered_df = with_row_number(df, order, "row_no")
    cumulative_df = with_cumulative_sum(df, order, "value")
    assert numbered_df.collect() == [(i, *row) for i, row in enumerate(rows, start=1)]
    assert to_multiset(cumulative_df) == to_multiset(
        (*row, i + 1, sums[i], sums[-1]) for i, row in enumerate(rows)
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_scalable(cumulative_df)


def test_resolve_roots_handles_long_chains_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 70)} | {
        node: 0 for node in range(100, 140)
    }
    parents |= {0: None, 80: None, 81: 81, 90: 91, 91: 92, 92: 90, 93: 92}

    def get_expected_row(node):
        path = [node]
        while parents[path[-1]] is not None and len(path) <= len(parents):
            path.append(parents[path[-1]])
        return (
            (node, None, None)
            if len(path) > len(parents)
            else (node, path[-1], len(path) - 1)
        )

    edges_df = make_df(
        spark,
        [(*edge, 1) for edge in parents.items()],
        "node int, parent int, hops int",
    )
    assert to_multiset(resolve_roots(edges_df)) == to_multiset(
        map(get_expected_row, parents)
    )


def compute_shortest_distances(start, neighbours):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_handles_long_chains_and_stars(spark, random):
    edges = [(node, node + 1) for node in range(120)] + [
        (200, node) for node in range(201, 290)
    ]
    edges += [tuple(random.sample(range(300, 360), 2)) for _ in range(35)]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)

    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, edges * 2, "a long, b long")
    ).collect():
        nodes_by_component[component].append(node)
    expected = {
        tuple(sorted(compute_shortest_distances(node, neighbours)))
        for node in neighbours
    }
    assert sorted(
        tuple(sorted(nodes)) for nodes in nodes_by_component.values()
    ) == sorted(expected)


def test_hop_distances_match_breadth_first_search(spark):
    hubs = [
        (0, 1),
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 4, 6),
        (3, 5, 6),
        tuple(range(6, 30)),
        (40, 41),
        (50,),
        (0,),
    ]
    neighbours = defaultdict(set)
    for nodes in hubs:
        for node in nodes:
            neighbours[node].update(nodes)
    expected = [
        (a, b, hops)
        for a in neighbours
        for b, hops in compute_shortest_distances(a, neighbours).items()
        if hops
    ]
    memberships = [(node, hub) for hub, nodes in enumerate(hubs) for node in nodes]
    assert to_multiset(
        compute_hop_distances(make_df(spark, memberships, "node int, hub int"))
    ) == to_multiset(expected)


@pytest.mark.parametrize("wide_items", [3, 1000], ids=["with wide baskets", "without"])
def test_frequent_itemsets_have_exact_support_counts(spark, random, wide_items):
    baskets = [
        sorted(random.sample(range(12), random.randint(1, 5))) for _ in range(50)
    ] + [list(range(13))] * 2
    subsets = (
        subset
        for items in baskets
        for size in range(len(items))
        for subset in combinations(items, size + 1)
    )
    expected = {
        items: support for items, support in Counter(subsets).items() if support >= 4
    }

    basket_items_df = make_df(
        spark,
        [(i, item) for i, items in enumerate(baskets) for item in items],
        "basket int, item int",
    )
    actual = find_frequent_itemsets(
        basket_items_df, min_support=4, wide_items=wide_items
    ).collect()
    assert sorted((tuple(items), support) for items, support in actual) == sorted(
        expected.items()
    )


def great_circle_km(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize(
    ("radius_km", "spread"), [(0.3, 0.01), (MAX_EARTH_DISTANCE_KM, 9)]
)
def test_nearest_neighbours_are_exact_at_poles_and_antimeridian(
    spark, random, radius_km, spread
):
    def sample_near(lat, lon):
        return (
            min(90.0, random.gauss(lat, spread)),
            (random.gauss(lon, spread) + 180) % 360 - 180,
        )

    locations = [
        sample_near(*random.choice([(45, 9), (45, 9), (0, 180), (90 - 3 * spread, 0)]))
        for _ in range(240)
    ]
    points = [
        (point_id, point_id % 2, *coords)
        for point_id, coords in enumerate(locations + locations[:6])
    ]
    expected = {}
    for point_id, group, *coords in points:
        candidates = [
            (great_circle_km(coords, other_coords), other_id)
            for other_id, other_group, *other_coords in points
            if other_group == group and other_id != point_id
        ]
        if min(candidates)[0] <= radius_km:
            expected[point_id] = min(candidates)[1]

    df = make_df(spark, points, "no int, group int, lat double, lon double")
    search = NearestSearch(
        ["group"], ["no"], ["no"], accept=F.col("no") != F.col("target.no"), crowd=25
    )
    assert to_multiset(
        search.run(df, df, radius_km), "no", "nearest.no"
    ) == to_multiset(expected.items())
