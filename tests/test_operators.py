"""Tests of the generic operators against brute-force Python, on hot keys and malformed input."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import array_join, col

from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.combine import lookup_join
from tallyhouse.operators.compare import snapshot_diff
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.dedup import flag_first_per_key
from tallyhouse.operators.frequent_pairs import frequent_pairs
from tallyhouse.operators.hierarchy import build_transitive_closure, resolve_root_paths
from tallyhouse.operators.series import Series
from tallyhouse.operators.sketches import distinct_sketch, estimate_rolling_distinct
from tallyhouse.operators.skew import SkewSplit, find_hot_keys
from tests.comparison import assert_rows, assert_same_rows, create_df


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.mark.parametrize(
    "key_types", [("long", "long"), ("string",) * 2, ("long", "decimal(19)")]
)
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spread_out, how, key_types):
    df = create_df(
        spread_out,
        "key long, n int",
        [(0, 1), (0, 2), (None, 3), (5, 4), (-(2**63), 5)],
    )
    lookup_df = create_df(
        spread_out, "key long, label string", [(0, "a"), (None, "b"), (-(2**63), None)]
    )
    df = df.withColumn("key", df.key.cast(key_types[0]))
    lookup_df = lookup_df.withColumn("key", lookup_df.key.cast(key_types[1]))
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how=how), df.join(lookup_df, "key", how)
    )


def test_null_safe_lookup_join_distinguishes_null_from_zero(spread_out):
    df = create_df(spread_out, "key long", [(0,), (None,)])
    lookup_df = create_df(spread_out, "key long, label string", [(None, "none")])
    assert_rows(
        lookup_join(df, lookup_df, "key", match_nulls=True), [(0, None), (None, "none")]
    )


@pytest.mark.parametrize(("partitions", "hot"), [(2, []), (4, [-1]), (5_000, [-2, -1])])
def test_hot_key_threshold_depends_on_partition_count(spread_out, partitions, hot):
    spread_out.conf.set("spark.sql.shuffle.partitions", partitions)
    spread_out.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    keys_df = spread_out.range(300_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 = 0 THEN -2 ELSE id div 4 END AS key"
    )
    assert sorted(find_hot_keys(keys_df, "key")) == hot


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_split_join_matches_standard_join_on_non_null_keys(spread_out, how):
    df = spread_out.range(9_000).selectExpr(
        "CASE WHEN id % 10 < 6 THEN id % 2 WHEN id % 10 < 9 THEN NULL ELSE id END AS key",
        "id",
    )
    lookup_df = create_df(
        spread_out, "key long, label string", [(1, "a"), (9, "b"), (None, "c")]
    )
    split = SkewSplit.by_key(df, "key")
    assert sorted(split.hot_keys) == [0, 1]
    expected_df = df.where("key IS NOT NULL").join(lookup_df, "key", how)
    assert_same_rows(split.join(lookup_df, "key", how).rows(), expected_df)


def test_exactly_one_of_many_identical_rows_is_flagged(spread_out):
    rows = [(1, 5)] * 40 + [(1, 9)] * 3 + [(2, 7)]
    repartitioned_df = create_df(spread_out, "key int, value int", rows).repartition(6)
    flagged_df = flag_first_per_key(repartitioned_df, ["key"], ["value"], "kept")
    assert_rows(
        flagged_df,
        [(1, 5, True), (2, 7, True), *[(1, 5, False)] * 39, *[(1, 9, False)] * 3],
    )


def test_series_window_functions_span_hot_key_slices(spread_out, draw):
    keys = [draw.choice([None, 1, 2, 2, 2, 2, 2, 3 + n % 20]) for n in range(300)]
    rows = [
        (key, step, draw.randrange(-5, 9), draw.choice([None, "a", "b"]))
        for step, key in enumerate(keys)
    ]
    schema = "key int, step int, amount int, label string"
    series = (
        Series.arrange(create_df(spread_out, schema, rows), ["step"], keys=["key"])
        .with_position("position")
        .with_running_sum("so_far", "amount")
        .with_total("total", "amount")
        .with_previous("before", col("label"))
        .with_next("after", col("label"))
    )
    assert series.sliced.where("key = 2").select("_slice").distinct().count() > 1
    expected = []
    for key in set(keys):
        key_rows = [row for row in rows if row[0] == key]
        amounts, labels = [row[2] for row in key_rows], [
            None,
            *(row[3] for row in key_rows),
            None,
        ]
        expected += [
            (*row, n + 1, sum(amounts[: n + 1]), sum(amounts), labels[n], labels[n + 2])
            for n, row in enumerate(key_rows)
        ]
    assert_rows(series.rows(), expected)


def test_series_slices_only_hot_keys(spread_out):
    df = spread_out.range(4_000).selectExpr("IF(id < 3000, -1, id % 100) AS key", "id")
    series = Series.per_key(SkewSplit.by_key(df, "key"), ["id"], "key")
    assert_rows(series.sliced.select("key").distinct(), [(-1,)])
    assert_rows(
        series.with_position("position").rows(),
        [
            (-1, n, n + 1) if n < 3_000 else (n % 100, n, n // 100 - 29)
            for n in range(4_000)
        ],
    )


def test_series_lag_skips_filtered_out_rows(spread_out):
    df = spread_out.range(200)
    filtered_series = Series.arrange(df, ["id"]).where(col("id").isin(0, 1, 199))
    assert_rows(
        filtered_series.with_previous("before", col("id")).rows(),
        [(0, None), (1, 0), (199, 1)],
    )


@pytest.mark.parametrize("page_size", [3, 64])
def test_as_of_join_finds_the_latest_version_at_any_page_depth(
    spread_out, draw, page_size
):
    versions = [
        (1, valid_from, draw.choice([None, valid_from]))
        for valid_from in range(10, 70, 2)
    ] + [(2, 30, 7)]
    events = [
        (key, event_time)
        for key in (1, 2, 3, None)
        for event_time in (None, *range(8, 72))
    ]
    prices_df = create_df(spread_out, "key int, since int, price int", versions)
    joined_df = as_of_join(
        create_df(spread_out, "key int, moment int", events),
        Series.arrange(prices_df, ["since"], keys=["key"]),
        "moment",
        page_size,
    )

    def get_version_as_of(key, event_time):
        candidates = [
            v[1:] for v in versions if v[0] == key and event_time and v[1] <= event_time
        ]
        return candidates[-1] if candidates else (None, None)

    assert_rows(joined_df, [(*event, *get_version_as_of(*event)) for event in events])


def test_connected_components_handle_long_chains_and_large_stars(spark, draw):
    members = draw.sample(range(-100, 400), 200)
    chain_edges = [
        (member, f"link {n + offset}")
        for n, member in enumerate(members[:70])
        for offset in (0, 1)
    ]
    star_edges = [(member, "shared") for member in members[70:140]]
    random_edges = [
        (member, draw.choice([None, *"abcdefghijklmnop"]))
        for member in members[130:] * 2
    ]
    edges = (
        chain_edges
        + star_edges
        + random_edges[:90]
        + [(1000, "alone"), (1001, None), (1002, None)]
    )

    components = {member: {member} for member, _ in edges}
    for (left, left_key), (right, right_key) in combinations(edges, 2):
        if left_key is not None and left_key == right_key:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    assert_rows(
        find_connected_components(
            create_df(spark, "member long, key string", edges), "member", ["key"]
        ),
        [
            (member, min(component), len(component))
            for member, component in components.items()
            if len(component) > 1
        ],
    )


@pytest.mark.parametrize(("min_baskets", "block_size"), [(3, 256), (3, 4), (1, 4)])
def test_frequent_pair_counts_are_exact_with_large_baskets(
    spark, draw, min_baskets, block_size
):
    sizes = [30, 25, 20, 12, 9, *(draw.randrange(1, 7) for _ in range(50))]
    baskets = [sorted(draw.sample(range(32), size)) for size in sizes]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in basket_items)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    assert_rows(
        frequent_pairs(
            create_df(spark, "basket long, item long", basket_items),
            min_baskets,
            block_size,
        ),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_baskets
        ],
    )


# A deep chain, a branch under a missing parent, a node that is its own parent, and a cycle.
PARENTS = {0: None, **{n: n - 1 for n in range(1, 20)}, 30: 99, 31: 30, 40: 40, 41: 40}
PARENTS |= {50: 52, 51: 50, 52: 51, 53: 52}


def trace_root_path(node: int) -> tuple[list[int], str]:
    path = []
    while node in PARENTS and node not in path:
        path.append(node)
        node = PARENTS[node]
    return path, "rooted" if node is None else "cycle" if node in path else "orphan"


@pytest.fixture
def tree(spark):
    nodes = [(node, parent, f"n{node}") for node, parent in PARENTS.items()]
    return create_df(spark, "node long, parent long, label string", nodes)


def test_root_paths_classify_rooted_orphaned_and_cyclic_nodes(tree):
    expected = []
    for node in PARENTS:
        path, status = trace_root_path(node)
        labels = " ".join(f"n{ancestor}" for ancestor in reversed(path))
        root_fields = (path[-1], labels) if status == "rooted" else (None, None)
        expected.append((node, f"n{node}", status, *root_fields))
    assert_rows(
        resolve_root_paths(tree).withColumn("labels", array_join("labels", " ")),
        expected,
    )


def test_transitive_closure_includes_each_cycle_member_once(tree):
    expected = [
        (node, ancestor) for node in PARENTS for ancestor in trace_root_path(node)[0]
    ]
    assert_rows(build_transitive_closure(tree), expected)


def test_rolling_distinct_count_respects_window_bounds(spark, draw):
    days = [date(1969, 12, 1) + timedelta(days=n) for n in range(90)]
    visitors_by_day = defaultdict(set)
    for day in draw.choices(days[:30] + days[55:], k=120):
        visitors_by_day[day].add(draw.randrange(40))
    visits = [
        (day, visitor)
        for day, visitors in visitors_by_day.items()
        for visitor in visitors
    ]
    sketches_df = (
        create_df(spark, "full_date date, visitor long", visits)
        .groupBy("full_date")
        .agg(distinct_sketch("visitor").alias("sketch"))
    )

    def count_distinct_visitors(window_days: int, day: date) -> int:
        return len(
            {
                visitor
                for visit_date, visitor in visits
                if 0 <= (day - visit_date).days < window_days
            }
        )

    calendar_df = create_df(spark, "full_date date", [(day,) for day in days])
    assert_rows(
        estimate_rolling_distinct(
            calendar_df, sketches_df, {"day": 1, "week": 7, "month": 30}
        ),
        [
            (
                day,
                *(
                    count_distinct_visitors(window_days, day)
                    for window_days in (1, 7, 30)
                ),
            )
            for day in days
        ],
    )


def test_snapshot_diff_treats_nulls_as_equal_and_skips_ignored_columns(spark):
    schema = "id int, name string, photo binary, seen int"
    old_df = create_df(
        spark, schema, [(1, None, b"", 1), (2, "a", b"", 1), (3, None, None, None)]
    )
    new_df = create_df(
        spark, schema, [(1, None, b"", 2), (2, "A", None, 1), (4, None, None, None)]
    )
    assert_rows(
        snapshot_diff(old_df, new_df, ["id"], ignore=["seen"]).drop("old", "new"),
        [(2, "updated", "name,photo"), (3, "deleted", None), (4, "inserted", None)],
    )
