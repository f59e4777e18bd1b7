"""Compare joins, ordering and connected components with plain Python on multi-partition data."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tests.brute_force import components
from tests.samples import make_df, listed, settings, collect_sorted
from tillworks.operators import joins, ordering
from tillworks.operators.audits import sale_id_gaps
from tillworks.operators.components import connected_components

pytestmark = pytest.mark.usefixtures("cluster_like")

ROW_SCHEMA = "position bigint, grp string, value bigint"


@pytest.fixture
def rows():
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "b", None]
    return [(n, rng.choice(groups), rng.choice([1, 1, 1, 1, -2])) for n in range(400)]


def filter_by_group(rows, group):
    return [row for row in rows if row[1] == group]


def test_running_sums_carry_across_partitions(rows):
    result_df = ordering.with_running_sums(
        make_df(rows, ROW_SCHEMA), ["position"], ["grp"], x=col("value")
    )
    expected = []
    for group in {row[1] for row in rows}:
        sums = list(accumulate(row[2] for row in filter_by_group(rows, group)))
        expected += [
            (row[0], running_sum, sums[-1])
            for row, running_sum in zip(filter_by_group(rows, group), sums)
        ]
    assert collect_sorted(result_df, "position", "running_x", "overall_x") == sorted(
        expected
    )


def test_row_numbers_are_consecutive(rows):
    numbered_df = ordering.with_row_number(
        make_df(rows, ROW_SCHEMA), [desc("position")], "place"
    )
    assert collect_sorted(numbered_df, "place", "position") == [
        (n + 1, 399 - n) for n in range(400)
    ]


@pytest.mark.parametrize("constant", [False, True])
def test_runs_are_collapsed_across_partitions(rows, constant):
    rows = [
        (n, group, None if constant or value < 0 else value) for n, group, value in rows
    ]
    runs_df = ordering.collapse_runs(
        make_df(rows, ROW_SCHEMA),
        ["position"],
        ["grp"],
        ["value"],
        length=("sum", lit(1)),
    )
    expected = {
        (group, run_number, value, len(list(run)))
        for group in {row[1] for row in rows}
        for run_number, (value, run) in enumerate(
            groupby(row[2] for row in filter_by_group(rows, group)), 1
        )
    }
    assert Counter(listed(runs_df)) == Counter(expected)


def test_group_aggregates_are_joined_to_every_row(rows):
    result_df = joins.with_group_aggregates(
        make_df(rows, ROW_SCHEMA), ["grp"], spread_by="position", size=("sum", lit(1))
    )
    group_sizes = Counter(row[1] for row in rows)
    assert collect_sorted(result_df) == [(*row, group_sizes[row[1]]) for row in rows]


@pytest.mark.parametrize("match_nulls", [False, True])
def test_non_broadcast_lookup_avoids_skew_on_hot_key(rows, match_nulls, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 1)
    labels = {"hot": 1, "a": 2, None: 3}
    lookup_df = make_df(labels.items(), "grp string, label bigint")
    joined = joins.lookup(
        make_df(rows, ROW_SCHEMA),
        lookup_df,
        "grp",
        spread_by="position",
        match_nulls=match_nulls,
    )
    joined = collect_sorted(
        joined.withColumn("task", spark_partition_id()), "position", "label", "task"
    )
    expected = [
        labels.get(group) if group or match_nulls else None for _, group, _ in rows
    ]
    assert [label for _, label, _ in joined] == expected
    assert (
        max(Counter(task for *_, task in joined).values())
        < len(filter_by_group(rows, "hot")) / 2
    )


def test_fits_broadcast_uses_uncompressed_string_size(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert joins.fits_broadcast(make_df([("x" * 10,)] * 100, "name string"))
        assert not joins.fits_broadcast(make_df([("x" * 200,)] * 100, "name string"))


def test_connected_components_of_path_star_and_random_graphs():
    rng = random.Random(2)
    path_nodes = rng.sample(range(120), 120)
    edges = [
        *pairwise(path_nodes),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
        (999, 200),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    components_df = connected_components(
        make_df(edges, "a bigint, b bigint").repartition(8)
    )
    assert collect_sorted(components_df) == sorted(components(edges).items())


def test_id_gaps_at_bitmap_word_boundaries_and_across_large_ranges():
    ids = [
        -(2**40),
        -130,
        -129,
        -65,
        -64,
        -1,
        0,
        1,
        62,
        63,
        65,
        *range(128, 330),
        383,
        2**62,
    ]
    stored_rows, incoming_rows = (
        [(key,) for key in subset] for subset in (ids[::2], [*ids[1::2], None, 0])
    )
    gaps_df = sale_id_gaps(
        make_df(stored_rows, "venta_id bigint"),
        make_df(incoming_rows, "venta_id bigint"),
    )
    assert collect_sorted(gaps_df) == [
        (a + 1, b - 1, b - a - 1) for a, b in pairwise(ids) if b - a > 1
    ]
