"""Compare operators with brute-force results on skewed random data, where one key has at least a third of the rows."""

import datetime as dt
import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickmill.functions.times import SECOND
from clickmill.operators import logistic
from clickmill.operators.aggregates import salted_aggregate
from clickmill.operators.dedup import keep_first, keep_last, keep_spaced
from clickmill.operators.graph import find_roots, connected_components
from clickmill.operators.heavy_hitters import find_heavy_hitters
from clickmill.operators.intervals import (
    IntervalJoin,
    min_over_active_intervals,
    mark_followed,
)
from clickmill.operators.lookup import lookup_join, filter_by_keys
from clickmill.operators.ordered import (
    OrderedScan,
    as_of_join,
    preceding_max,
    running_max,
    running_sum,
)
from tests.support.awkward import HIGHEST, LOWEST
from tests.support.tables import at, get_physical_plan, values

ROW_SCHEMA = "id BIGINT, key BIGINT, time BIGINT, amount BIGINT"


def skewed_rows(count, seed):
    rng = random.Random(seed)
    keys = [1] * 10 + [None, *range(2, 12)]
    amounts = [None, *range(-9, 99)]
    return [
        (n, rng.choice(keys), rng.randrange(-150, 150), rng.choice(amounts))
        for n in range(count)
    ]


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.mark.parametrize("salts", [1, 8, 64])
def test_salted_aggregate_matches_group_by(spark, salts):
    df = spark.createDataFrame(skewed_rows(500, 1), ROW_SCHEMA)
    agg_funcs = ("count", "sum", "min", "max")
    salted_df = salted_aggregate(
        df, ["key"], {f"{name}_amount": (name, "amount") for name in agg_funcs}, salts
    )
    assert values(salted_df) == values(
        df.groupBy("key").agg(*(F.expr(f"{name}(amount)") for name in agg_funcs))
    )


def test_keep_first_and_keep_last_preserve_entire_rows(spark):
    df = spark.createDataFrame(
        [(1, None, 5, 1), (2, None, 5, None), (3, None, None, 3), (4, 7, 1, 4)],
        ROW_SCHEMA,
    )
    assert values(keep_first(df, ["key"], ["time", "id"])) == [
        (3, None, None, 3),
        (4, 7, 1, 4),
    ]
    assert values(keep_last(df, ["key"], ["time", "id"])) == [
        (2, None, 5, None),
        (4, 7, 1, 4),
    ]


@pytest.mark.parametrize("rows_per_pass", [20, 1000])
def test_keep_spaced_measures_gap_from_last_retained_row(spark, work, rows_per_pass):
    rows = [
        (n, key, at(seconds=time)) for n, key, time, _ in skewed_rows(400, 2) if key
    ]
    last_retained_at, expected = {}, []
    for n, key, time in sorted(rows, key=lambda row: (row[2], row[0])):
        if key not in last_retained_at or time - last_retained_at[key] >= 90 * SECOND:
            last_retained_at[key] = time
            expected.append(n)
    df = spark.createDataFrame(rows, "id BIGINT, key BIGINT, time TIMESTAMP")
    assert values(
        keep_spaced(df, "key", "time", "id", 90 * SECOND, work, rows_per_pass), "id"
    ) == sorted(expected)


@pytest.mark.parametrize("rows_per_pass", [3, 1000])
def test_keep_spaced_groups_by_key_without_extra_shuffle(spark, work, rows_per_pass):
    rows = [
        *((n, 1, at(seconds=60 * n)) for n in range(5)),
        (7, None, at()),
        (7, None, at()),
        (None, 2, at()),
    ]
    df = spark.createDataFrame(rows, "id BIGINT, key BIGINT, time TIMESTAMP")
    deduped_df = keep_spaced(
        df, "key", "time", "id", 90 * SECOND, work, rows_per_pass, by_key=True
    )
    assert values(deduped_df.selectExpr("key", "sort_array(kept.id) AS ids")) == [
        (None, [7]),
        (1, [0, 2, 4]),
        (2, [None]),
    ]
    assert "Exchange" not in get_physical_plan(deduped_df)


@pytest.mark.usefixtures("at_any_size")
def test_ordered_scan_matches_window_functions(spark):
    df = spark.createDataFrame([*skewed_rows(3000, 3), (-1, 1, None, 5)], ROW_SCHEMA)
    amount = F.col("amount")
    window = Window.partitionBy("key").orderBy("time", "id")
    scan = OrderedScan.of(df, ["key"], ["time", "id"]).add(
        total=running_sum(amount), before=preceding_max(amount)
    )
    expected_df = df.withColumns(
        {
            "total": F.sum(amount).over(window),
            "before": F.max(amount).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    ).withColumn("peak", F.max(F.col("total") % 9973).over(window))
    assert values(scan.add(peak=running_max(F.col("total") % 9973)).rows) == values(
        expected_df
    )


@pytest.mark.usefixtures("at_any_size")
def test_as_of_join_selects_max_version_at_fact_time(spark):
    facts = skewed_rows(900, 4)
    versions = skewed_rows(200, 5)
    versions_df = spark.createDataFrame(versions, ROW_SCHEMA).withColumn(
        "version", F.struct("id")
    )
    joined_df = as_of_join(
        spark.createDataFrame(facts, ROW_SCHEMA),
        versions_df,
        "key",
        "time",
        "id",
        "version",
    )
    assert values(joined_df.selectExpr("id", "version.id AS version")) == [
        (
            n,
            max(
                (
                    v
                    for v, version_key, valid_from, _ in versions
                    if version_key == key and valid_from <= time
                ),
                default=None,
            ),
        )
        for n, key, time, _ in facts
    ]


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    fact_df = spark.createDataFrame(skewed_rows(600, 6) * 2, ROW_SCHEMA)
    dim_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (2, None), (None, "c")], "key INT, name STRING"
    )
    joined_df = lookup_join(fact_df, dim_df, ["key"], how)
    assert values(joined_df) == values(
        fact_df.join(dim_df, "key", how), *joined_df.columns
    )


@pytest.mark.parametrize(
    ("kind", "keys"),
    [
        ("BIGINT", [LOWEST, 0, HIGHEST]),
        ("DATE", [dt.date(1970, 1, 1), dt.date(2025, 3, 3), dt.date.max]),
        ("TIMESTAMP", [at(), at(microseconds=1), at(days=1)]),
    ],
)
def test_filter_by_keys_is_null_safe(spark, kind, keys):
    def make_keys_df(*key_values):
        return spark.createDataFrame([(key,) for key in key_values], f"key {kind}")

    filter_keys = [None, keys[0], keys[2]]
    assert (
        values(
            filter_by_keys(
                make_keys_df(None, *keys), make_keys_df(*filter_keys, *filter_keys)
            )
        )
        == filter_keys
    )
    assert values(filter_by_keys(make_keys_df(None, *keys), make_keys_df())) == []


@pytest.mark.parametrize(
    ("count", "pushed"), [(1000, "In(id"), (1001, "LessThanOrEqual(id,3000)")]
)
def test_filter_by_keys_pushes_down_in_list_or_range_by_key_count(
    spark, work, count, pushed
):
    filtered_df = filter_by_keys(
        work.save(spark.range(5000)), spark.range(0, 3 * count, 3)
    )
    assert values(filtered_df) == list(range(0, 3 * count, 3))
    assert pushed in get_physical_plan(filtered_df)


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize(("before", "after"), [(10, 0), (3, 7), (0, 0)])
def test_interval_join_bounds_are_inclusive(spark, before, after):
    extremes = [(-1, 1, LOWEST, 0), (-2, 1, HIGHEST, 0)]
    left = skewed_rows(150, 7) + extremes
    right = skewed_rows(600, 8) + extremes
    joined_df = IntervalJoin(
        "key", "time", "right_time", before * SECOND, after * SECOND
    ).of_tables(
        spark.createDataFrame(left, ROW_SCHEMA),
        spark.createDataFrame(right, ROW_SCHEMA).toDF(
            "right_id", "key", "right_time", "x"
        ),
    )
    assert values(joined_df, "id", "right_id") == sorted(
        (left_row[0], right_row[0])
        for left_row, right_row in itertools.product(left, right)
        if left_row[1]
        and left_row[1] == right_row[1]
        and -before <= right_row[2] - left_row[2] <= after
    )


@pytest.mark.usefixtures("at_any_size")
def test_mark_followed_flags_rows_followed_by_event_within_interval(spark):
    rows = skewed_rows(600, 9)
    events = skewed_rows(40, 10)
    input_dfs = spark.createDataFrame(rows, ROW_SCHEMA), spark.createDataFrame(
        events, ROW_SCHEMA
    )
    assert values(
        mark_followed(*input_dfs, "key", "time", 10 * SECOND, "followed"),
        "id",
        "followed",
    ) == [
        (
            n,
            any(
                key and key == event[1] and 0 <= event[2] - time <= 10
                for event in events
            ),
        )
        for n, key, time, _ in rows
    ]


def test_find_roots_handles_long_chains_and_cycles(spark, work):
    rng = random.Random(11)
    parents = {n: n - 1 if n else None for n in range(70)} | {
        n: rng.randrange(60, 300) for n in range(70, 300)
    }
    parents |= {298: 299, 299: 298}

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] is None:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = find_roots(
        spark.createDataFrame(parents.items(), "node BIGINT, parent BIGINT"), work
    )
    assert values(roots_df) == [
        (node, parent, *find_root_and_depth(node)) for node, parent in parents.items()
    ]


def test_connected_components_on_path_star_and_random_graphs(spark, work):
    rng = random.Random(12)
    edges = [
        *itertools.pairwise(rng.sample(range(300), 300)),
        *((450, n) for n in range(300, 450)),
        *(tuple(rng.sample(range(500, 900), 2)) for _ in range(220)),
    ]
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "one BIGINT, other BIGINT"), work
    )
    assert values(components_df) == sorted(labels.items())


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN NULL WHEN id < 2100 THEN -1 WHEN id % 201 = 0 THEN -2 ELSE id END AS key"
    df = spark.range(200_000).selectExpr(key_expr)
    exact_counts = Counter(values(df))
    actual = values(
        find_heavy_hitters(df, ["key"], 0.01),
        "key_value",
        "estimated_rows",
        "total_rows",
    )
    assert [value for value, _, _ in actual] == [None, -1]
    assert all(
        total == 200_000 and abs(estimate - exact_counts[value]) <= 200
        for value, estimate, total in actual
    )


def test_logistic_regression_learns_signal_and_ignores_noise(spark, work):
    rng = random.Random(13)
    rates = {None: 0.05, 1: 0.2, 2: 0.4}
    groups = [rng.choice(list(rates)) for _ in range(24_000)]
    examples = [
        (group, rng.randrange(3000), rng.random() < rates[group]) for group in groups
    ]
    training = examples[:16_000]
    holdout = examples[16_000:]
    schema = "grp INT, noise INT, label BOOLEAN"
    features = ["grp", "noise"]
    logistic.fit(
        spark.createDataFrame(training, schema), "label", features, work.path("model")
    )
    scored_df = logistic.score(
        spark.createDataFrame(holdout, schema), features, work.path("model")
    )
    optimal_loss = -sum(
        math.log(rates[group] if label else 1 - rates[group])
        for group, _, label in holdout
    ) / len(holdout)
    assert (
        scored_df.agg(logistic.log_loss("label", "probability")).first()[0]
        < 1.01 * optimal_loss
    )


def test_min_over_active_intervals_matches_brute_force(spark):
    rng = random.Random(7)
    keys = [rng.choice([1, 1, n]) for n in range(200)]
    intervals = [
        (key, *sorted(rng.sample(range(300), 2)), rng.randrange(999)) for key in keys
    ]
    intervals += [(-1, LOWEST, 0, 5), (-1, 7, HIGHEST, 6)]
    expected = {
        (
            key,
            time,
            min(
                (
                    n
                    for k, start, end, n in intervals
                    if k == key and start <= time < end
                ),
                default=None,
            ),
        )
        for key, *bounds, _ in intervals
        for time in bounds
    }
    df = spark.createDataFrame(
        intervals, "key BIGINT, start BIGINT, end BIGINT, value BIGINT"
    )
    assert values(
        min_over_active_intervals(df, "key", "start", "end", "value")
    ) == sorted(expected)
