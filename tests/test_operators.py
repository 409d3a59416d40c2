"""Tests for the generic operators against brute-force results, with and without hot key splitting."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.errors import InputError
from loanbook.operators import checks, joins, profiling, skew
from loanbook.operators.components import connected_components
from loanbook.operators.incremental import get_latest_per_key, upsert_by_key
from loanbook.operators.joins import join_lookup, compute_join_sizes, star_join
from loanbook.operators.ordered import (
    number_rows,
    with_running_totals,
    range_partition_and_sort,
    top_k_per_group,
)
from loanbook.operators.periods import build_state_periods
from loanbook.operators.sampling import sample_exact, take_smallest_rows
from loanbook.operators.skew import MAX_ROWS_PER_TASK_CONF, by_heat, find_hot_keys
from loanbook.operators.statistics import (
    pool_adjacent_violators,
    compute_ranking_metrics,
)
from loanbook.sources.tables import create_small_df
from tests.support import assert_same_rows, physical_plan, count_shuffled_rows


def generate_skewed_rows(size=400):
    """Generate (key, value) rows with duplicate values and two hot keys, one of them null."""
    rng = random.Random(1)
    return [
        (rng.choice(["hot", None, f"k{rng.randrange(30)}"]), rng.randrange(-20, 20))
        for _ in range(size)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values[0] if len(values) == 1 else tuple(values))
    return groups.items()


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_hot_keys_are_detected_by_sampling(spark, configure):
    configure({MAX_ROWS_PER_TASK_CONF: "20000"})
    df = spark.range(300_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    _, hot_df = by_heat(df, ["key"], find_hot_keys(df, ["key"]))
    assert_same_rows(hot_df.distinct(), [(-1,), (None,)])
    assert find_hot_keys(df.filter("key > 0"), ["key"]) is None


@pytest.mark.parametrize("broadcast_keys", [10, 10_000])
def test_handles_hot_key_counts_above_and_below_broadcast_limit(
    spark, small_tasks, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_keys)
    df = spark.range(1_500 * 30).selectExpr("id % 1500 AS key", "id DIV 1500 AS value")
    assert find_hot_keys(df, ["key"]).count() == 1_500
    assert (
        number_rows(df, ["key"], ["value"], "no").filter("no = value + 1").count()
        == 45_000
    )
    joined_df = star_join(df, [spark.range(1_500).toDF("key")], "key")
    assert joined_df.count() == joined_df.distinct().count() == 45_000
    assert max_join_cell_rows([df, spark.range(1_500).toDF("key")]) <= 20


def max_join_cell_rows(tables):
    """Return the maximum joined row count for any (join key, salt grid cell) pair."""
    salt_grids = joins._plan_salt_grids(tables, "key")
    salted_dfs = (
        joins._salt_rows(table, i, salt_grids, "key") for i, table in enumerate(tables)
    )
    cell_dfs = {
        f"t{i}": df.selectExpr("(key, _cell) AS cell")
        for i, df in enumerate(salted_dfs)
    }
    return compute_join_sizes(cell_dfs, "cell").agg(F.max("joined_rows")).first()[0]


def test_star_join_salts_key_skewed_in_all_tables(spark, small_tasks, configure):
    configure({MAX_ROWS_PER_TASK_CONF: "100000"})
    tables = [
        spark.range(40).selectExpr("'hot' AS key", f"id AS c{i}") for i in range(4)
    ]
    joined_df = star_join(tables[0], tables[1:], "key").selectExpr(
        "((c0 * 40 + c1) * 40 + c2) * 40 + c3 AS combination"
    )
    assert joined_df.agg(F.count("*"), F.count_distinct("combination")).first() == (
        40**4,
        40**4,
    )
    assert (
        max_join_cell_rows(tables) <= 100_000
        and max_partition_rows(joined_df) < 40**4 / 4
    )


def test_duplicate_rows_are_spread_across_range_partitions(spark):
    duplicates_df = spark.range(8_000).selectExpr("'hot' AS key", "'same' AS value")
    sizes = [
        row["count"]
        for row in range_partition_and_sort(duplicates_df, ["key"], ["value"])
        .groupBy("_slice")
        .count()
        .collect()
    ]
    assert sum(sizes) == 8_000 and max(sizes) < 2_000


def test_number_rows(spark, either_route):
    rows = generate_skewed_rows()
    numbered_df = number_rows(
        create_small_df(spark, rows, "key string, value int"),
        ["key"],
        [F.desc("value")],
        "no",
    )
    expected = [
        (key, value, i)
        for key, values in group_by_key(rows)
        for i, value in enumerate(sorted(values)[::-1], 1)
    ]
    assert numbered_df.dtypes[-1] == ("no", "bigint")
    assert_same_rows(numbered_df, expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals(spark, either_route, keys):
    rows = [
        (key if keys else "all", i, value)
        for i, (key, value) in enumerate(generate_skewed_rows())
    ]
    totals_df = with_running_totals(
        create_small_df(spark, rows, "key string, no int, value int"),
        keys,
        ["no"],
        {"x": "value"},
    )
    expected = [
        (key, i, value, running_total, sum(value for _, value in group))
        for key, group in group_by_key(rows)
        for (i, value), running_total in zip(
            group, accumulate(value for _, value in group)
        )
    ]
    assert_same_rows(totals_df, expected)


def test_top_k_per_group_limits_before_shuffle(spark):
    rows = generate_skewed_rows()
    top_df = top_k_per_group(
        create_small_df(spark, rows, "key string, value int"),
        ["key"],
        ["value"],
        3,
        "no",
    )
    assert "Partial" in physical_plan(top_df)
    assert_same_rows(
        top_df,
        [
            (key, v, rank)
            for key, values in group_by_key(rows)
            for rank, v in enumerate(sorted(values)[:3], 1)
        ],
    )


def test_state_periods(spark, either_route):
    rng = random.Random(2)
    histories = {
        "steady": ["a"] * 120,
        "flapping": ["a", "b"] * 60,
        "mixed": [
            state
            for _ in range(25)
            for state in [rng.choice(["a", "b", None])] * rng.randrange(1, 30)
        ],
        "once": ["b"],
    }
    expected = []
    for key, states in histories.items():
        start = 0
        for state, run in groupby(states):
            end = start + len(list(run))
            expected.append(
                (key, start, end if end < len(states) else None, state, end - start)
            )
            start = end
    rows = [
        (key, time, state)
        for key, states in histories.items()
        for time, state in enumerate(states)
    ]
    assert_same_rows(
        build_state_periods(
            create_small_df(spark, rows, "id string, at int, s string"), "id", "at", "s"
        ),
        expected,
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(spark, small_tasks, how):
    df = create_small_df(spark, generate_skewed_rows(), "key string, value int")
    lookup_df = create_small_df(
        spark,
        [("hot", 1), ("k3", 2), (None, 3), ("unused", 4)],
        "key string, extra int",
    )
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_table", [0, 1, 2])
def test_star_join_salts_key_skewed_in_any_table(spark, small_tasks, hot_table):
    tables = [
        create_small_df(
            spark,
            [("hot", 0)] * (600 if i == hot_table else 2) + [(f"k{i}", 1)],
            f"key string, c{i} int",
        )
        for i in range(3)
    ]
    joined_df = star_join(tables[0], tables[1:], "key")
    assert_same_rows(joined_df, [("hot", 0, 0, 0)] * 2_400 + [("k0", 1, None, None)])
    assert max_partition_rows(joined_df) < 800


def test_join_sizes_do_not_overflow(spark):
    df = spark.range(70_000).selectExpr("'hot' AS key")
    assert (
        compute_join_sizes(dict.fromkeys("abcd", df), "key").first().joined_rows
        == 2**63 - 1
    )


def test_connected_components(spark, either_route):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1_000, 1_100), 100)
    components = [
        list(range(200)),
        shuffled_nodes,
        list(range(2_000, 2_060)),
        [-5, 3_000],
    ]
    edges = [
        edge for path in (components[0], shuffled_nodes) for edge in zip(path, path[1:])
    ]
    edges += [(leaf, 2_059) for leaf in components[2]] + [(3_000, -5), (-5, 3_000)]
    labels_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    ).select("component", "node")
    assert sorted(
        sorted(nodes) for _, nodes in group_by_key(labels_df.collect())
    ) == sorted(map(sorted, components))


def test_graph_with_only_self_loops_has_no_components(spark):
    assert connected_components(
        create_small_df(spark, [(1, 1)], "a bigint, b bigint")
    ).isEmpty()


@pytest.mark.parametrize("n", [1, 60, 150, 302, 999])
def test_take_smallest_rows(spark, either_route, n):
    keys = [
        -(2**63),
        2**63 - 1,
        *range(-50, 50),
        *[70] * 100,
        *(10**12 + 3**i % 977 for i in range(100)),
    ]
    rows = [(key, i) for i, key in enumerate(keys)]
    assert_same_rows(
        take_smallest_rows(
            create_small_df(spark, rows, "key bigint, no int"), n, "key", ["no"]
        ),
        sorted(rows)[:n],
    )


@pytest.mark.parametrize("n", [3, 400, 2_999])
def test_sample_exact_selects_rows_with_smallest_hashes(spark, either_route, n):
    rows = [(str(i),) for i in range(300)] + [("copy",)] * 2_700
    expected = sorted(
        rows, key=lambda row: hashlib.md5(f"7-{row[0]}".encode()).hexdigest()
    )[:n]
    assert_same_rows(
        sample_exact(
            create_small_df(spark, rows, "text string").repartition(5), n, seed=7
        ),
        expected,
    )


def test_sample_exact_size_edge_cases(spark):
    df = spark.range(10)
    assert [sample_exact(df, n).count() for n in (None, 0, 10, 11)] == [10] * 4
    with pytest.raises(InputError):
        sample_exact(df, -1)


def test_deduplicate_and_upsert_by_key(spark):
    versions = [("a", 1, "old"), ("a", 2, None), ("b", 1, "x"), ("b", 1, "x")]
    df = create_small_df(spark, versions, "k string, t int, v string")
    latest_df = get_latest_per_key(df, ["k"], ["t"])
    assert_same_rows(latest_df, [("a", 2, None), ("b", 1, "x")])
    updates_df = create_small_df(
        spark, [("b", 0, None), ("c", 5, "new")], "k string, t int, v string"
    )
    assert_same_rows(
        upsert_by_key(latest_df, updates_df, "k"),
        [("a", 2, None), ("b", 0, None), ("c", 5, "new")],
    )


@pytest.mark.parametrize(
    "values", [[step / 10 for step in range(31)], [5.0, 5.0], [-1.0, 0.3, 61.09, 61.09]]
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, 30)
    df = create_small_df(spark, [(value,) for value in [*values, None]], "x double")
    expected = zip(range(1, 31), edges.tolist(), edges[1:].tolist(), counts.tolist())
    assert_same_rows(profiling.histogram(df, "x"), expected)


def test_describe_matches_numpy(spark, either_route):
    rows = [(key, float(value)) for key, value in generate_skewed_rows()] + [
        ("single", 2.0),
        ("void", None),
        ("hot", None),
    ]
    expected = [("void", 0, *[None] * 7)]
    for key, values in group_by_key(row for row in rows if None not in row):
        stddev = float(np.std(values, ddof=1)) if len(values) > 1 else None
        quartiles = np.quantile(values, np.arange(5) / 4).tolist()
        expected.append((key, len(values), float(np.mean(values)), stddev, *quartiles))
    assert_same_rows(
        profiling.describe_by(
            create_small_df(spark, rows, "key string, x double"), "key", "x"
        ),
        expected,
    )


def test_auc_and_ks_match_brute_force(spark, either_route):
    rng = random.Random(4)
    rows = [
        ("g", float(score), rng.random() < score / 80)
        for score in rng.choices(range(60), k=300)
    ]
    good_scores, bad_scores = (
        [score for _, score, outcome in rows if outcome == label]
        for label in (False, True)
    )
    df = create_small_df(
        spark, [*rows, ("all good", 1.0, False)], "g string, score double, bad boolean"
    )
    metrics = {
        row.g: row
        for row in compute_ranking_metrics(df, ["g"], "score", "bad").collect()
    }
    assert metrics["g"].auc == pytest.approx(
        np.mean([(b > g) + (b == g) / 2 for b, g in product(bad_scores, good_scores)])
    )
    cdf_diffs = [
        np.mean(np.array(good_scores) <= cutoff)
        - np.mean(np.array(bad_scores) <= cutoff)
        for cutoff in range(60)
    ]
    assert metrics["g"].ks == pytest.approx(max(map(abs, cdf_diffs)))
    assert (metrics["all good"].auc, metrics["all good"].ks) == (None, None)


def test_pool_adjacent_violators_enforces_non_decreasing_rates():
    assert pool_adjacent_violators([(1, 10), (2, 10), (3, 10)]) == [0.1, 0.2, 0.3]
    assert pool_adjacent_violators([(1, 10), (4, 10), (5, 10), (1, 30)]) == [
        0.1,
        0.2,
        0.2,
        0.2,
    ]
    assert pool_adjacent_violators([]) == []


def test_quality_report_counts_match_check_violations(spark, either_route):
    child_rows = [
        ("a", 1.0),
        ("a", 40.0),
        ("b", 40.01),
        (None, -0.01),
        (None, None),
        *[("x", 0.0)] * 30,
    ]
    tables = {
        "child": create_small_df(spark, child_rows, "key string, rate double"),
        "parent": create_small_df(
            spark, [("a",), ("a",), ("b",), (None,), ("y",)], "id string"
        ),
    }
    expected_failures = {
        checks.RowCheck("missing", "child", checks.is_missing("key")): 2,
        checks.RowCheck("range", "child", checks.is_outside("rate", 0, 40)): 2,
        checks.RowCheck("no bounds", "child", checks.is_outside("rate", None, None)): 0,
        checks.Unique("unique", "child", "key"): 2,
        checks.AcceptedValues("accepted", "child", "key", ("a", "b")): 1,
        checks.AcceptedValues("nothing accepted", "child", "key", ()): 3,
        checks.Relationship("related", "child", "key", "parent", "id"): 30,
    }
    assert {
        check: check.violations(tables).count() for check in expected_failures
    } == expected_failures
    expected = [
        (check.name, 35, failures, "fail" if failures else "pass")
        for check, failures in expected_failures.items()
    ]
    assert_same_rows(
        checks.build_quality_report(tables, list(expected_failures)), expected
    )


def test_key_shared_by_multiple_checks_is_shuffled_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = {name: spark.range(10) for name in "abc"}
    tables["child"] = spark.range(1000).selectExpr(
        "id", "id AS a", "id AS b", "id AS c"
    )
    orphans_df = checks.find_orphan_rows(
        tables,
        [checks.Relationship(name, "child", name, name, "id") for name in "abc"],
        "id",
    )
    assert_same_rows(
        orphans_df, [(name, str(i), i) for name in "abc" for i in range(10, 1000)]
    )
    assert count_shuffled_rows(orphans_df) <= 1000 + 3 * 10


def test_foreign_key_is_checked_only_against_its_parent_table(spark, either_route):
    parent_keys = {"a": ["x", "x", None], "b": ["x", "y"], "c": []}
    child_rows = [*product(["x", "y", "", None], repeat=3), *[("y", "y", "x")] * 30]
    tables = {
        name: create_small_df(spark, [(key,) for key in keys], "id string")
        for name, keys in parent_keys.items()
    }
    tables["child"] = create_small_df(spark, child_rows, "a string, b string, c string")
    suite = [
        checks.Relationship(name, "child", name, name, "id") for name in parent_keys
    ]
    expected = [
        (name, key, *row)
        for row in child_rows
        for name, key in zip(parent_keys, row)
        if key not in (None, *parent_keys[name])
    ]
    assert_same_rows(checks.find_orphan_rows(tables, suite, *parent_keys), expected)


def test_supports_more_row_checks_than_fit_in_one_bitmask(spark):
    suite = [checks.RowCheck(str(i), "t", f"id < {i}") for i in range(70)]
    report_df = checks.build_quality_report({"t": spark.range(100)}, suite).drop(
        "status"
    )
    assert_same_rows(report_df, [(str(i), 100, i) for i in range(70)])


def test_values_rank_by_count_then_code_point(spark, either_route):
    values = ["b", "b", None, "", "a", "～", "🙂", *map(str, range(40))]
    ranked = sorted(
        Counter(values).items(),
        key=lambda item: (-item[1], item[0] is not None, item[0]),
    )
    counts_df = profiling.value_counts(
        create_small_df(spark, [(value,) for value in values], "x string"), ["x"]
    )
    assert_same_rows(
        counts_df,
        [("x", value, count, rank) for rank, (value, count) in enumerate(ranked, 1)],
    )
