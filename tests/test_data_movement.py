"""Loads and merges minimize shuffles and writes without changing their results."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import broadcast, spark_partition_id

from tests.samples import (
    ReadCounter,
    make_df,
    make_products_df,
    make_raw_line,
    sale,
    settings,
    collect_sorted,
)
from tillworks import runtime, schemas
from tillworks.analytics.summaries import load_totals
from tillworks.operators import cleaning, joins, merging, modelling
from tillworks.plans import incremental, ingest, load
from tillworks.sources.drops import IncomingFiles
from tillworks.sources.tables import FACT
from tillworks.sources.updates import updating

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def local_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def collect_sale_task_pairs(df):
    rows = df.withColumn("task", spark_partition_id()).collect()
    return {(row.venta_id, row.task) for row in rows}


def test_hot_product_sales_are_not_shuffled_when_dimension_is_too_large_to_broadcast(
    spark,
):
    lines = [
        make_raw_line(n, n, producto=f"Item {n % 7 if n % 10 else n}")
        for n in range(1000)
    ]
    clean_df = cleaning.clean_sales(make_df(lines, schemas.RAW_SALES))
    clean_df = runtime.checkpoint(clean_df.repartition(4))
    products_df = make_products_df([(n, f"Item {n}") for n in range(1000)])
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "2k"}):
        fact_df = modelling.sales_fact(clean_df, products_df)
        assert (
            len(collect_sale_task_pairs(fact_df) & collect_sale_task_pairs(clean_df))
            >= 900
        )
        expected = [(n, n % 7 if n % 10 else n) for n in range(1000)]
        assert collect_sorted(fact_df, "venta_id", "producto_id") == expected


@pytest.mark.parametrize(
    ("how", "match_nulls", "limit"),
    [("left", False, "200"), ("inner", True, "200"), ("left", True, "1")],
)
def test_in_place_lookup_matches_regular_lookup(spark, how, match_nulls, limit):
    keys = [*[1, None, -5] * 30, *range(60)]
    df = make_df(list(enumerate(keys)) * 2, "position bigint, key bigint")
    lookup_df = make_df(
        [(key, str(key)) for key in (None, 1, *range(50))], "key bigint, label string"
    )
    options = {"spread_by": "position", "how": how, "match_nulls": match_nulls}
    expected = collect_sorted(joins.lookup(df, lookup_df, "key", **options))
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        assert (
            collect_sorted(joins.lookup(df, lookup_df, "key", in_place=True, **options))
            == expected
        )


def test_in_place_lookup_counts_keys_once(spark):
    read_counter = ReadCounter()
    keys = [*[1] * 150, *range(50)]
    df = read_counter.watch(
        make_df(list(enumerate(keys)), "position bigint, key bigint")
    )
    lookup_df = make_df(
        [(key, str(key)) for key in range(50)] * 2, "key bigint, label string"
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "200"}):
        joined = joins.lookup(df, lookup_df, "key", spread_by="position", in_place=True)
        joined = collect_sorted(joined, "position", "label")
    assert joined == sorted([(n, str(key)) for n, key in enumerate(keys)] * 2)
    assert read_counter.rows <= 3 * 200


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("hot_key", [None, -5])
def test_in_place_lookup_avoids_skew_on_unmatched_hot_key(spark, hot_key):
    df = make_df(
        list(enumerate([*[hot_key] * 800, *range(50)])), "position bigint, key bigint"
    )
    lookup_df = make_df(
        [(key, str(key)) for key in (None, *range(50))], "key bigint, label string"
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "200"}):
        joined_df = joins.lookup(
            df, lookup_df, "key", spread_by="position", in_place=True
        )
        partition_ids = [
            pid for _, pid in joined_df.select("label", spark_partition_id()).collect()
        ]
    assert len(partition_ids) == 850
    assert max(map(partition_ids.count, set(partition_ids))) < 400


@pytest.mark.parametrize("lines", [0, 60])
def test_product_dimension_is_identical_from_load_totals_and_clean_sales(lines):
    feed = [
        make_raw_line(
            None if n == 21 else -n,
            n % 55 or None,
            producto=[None, "", "Té", "té", "Pan"][n % 5],
            categoria=[None, "Drinks", "Bakery"][n % 3],
            precio_unit=str(n),
            proveedor_id=n if n % 2 else None,
        )
        for n in range(lines)
    ]
    clean_df = cleaning.clean_sales(make_df(feed * 2, schemas.RAW_SALES))
    from_totals_df = modelling.product_dimension(
        load_totals(clean_df).filter("not by_time")
    )
    assert collect_sorted(from_totals_df) == collect_sorted(
        modelling.product_dimension(clean_df)
    )


def test_csv_lines_are_read_once_for_sales_quarantine_and_outcomes(warehouse):
    # Synthetic CSV lines, including a malformed one.
    record = "2,2024-01-01 07:05:00,Pan,Bakery,1,1,1,2"
    lines = [record, record, "", 'cut,"off', None, ",,,,,,,"]
    read_counter = ReadCounter()
    lines_df = make_df(
        [(n, "a.csv", n, line) for n, line in enumerate(lines)], schemas.CSV_LINES
    )
    files_df = make_df([("a.csv", "csv")], "archivo string, formato string")
    incoming_files = IncomingFiles(
        read_counter.watch(lines_df), make_df([], schemas.WORKBOOKS), files_df
    )
    raw_df = ingest.ingest_files(incoming_files, warehouse)
    assert collect_sorted(raw_df, "secuencia", "venta_id") == [
        (1, 2),
        (2, 2),
        (3, None),
    ]
    assert collect_sorted(warehouse.read(ingest.MALFORMED_LINES)) == [
        (3, "a.csv", 3, 'cut,"off')
    ]
    assert collect_sorted(warehouse.read(ingest.FILE_OUTCOMES)) == [
        ("a.csv", "read", 3, 2)
    ]
    assert read_counter.rows == len(lines)


def test_merge_stores_only_compressed_sales(spark, warehouse):
    warehouse.replace(FACT, make_df([sale(1, "2023-12-01", 1, 2)], FACT.schema))
    clean_df = cleaning.clean_sales(
        make_df([make_raw_line(n, n) for n in range(5000)], schemas.RAW_SALES)
    )
    with updating(warehouse) as update:
        feed_df = incremental.merge_sales(
            update, clean_df, make_products_df([(1, "Té")])
        )
    assert 0 < sum(file.stat().st_size for file in local_files(feed_df)) < 20 * 5000
    stored_df = warehouse.read(FACT)
    assert collect_sorted(stored_df) == collect_sorted(feed_df)
    footers = [pq.read_metadata(file) for file in local_files(stored_df)]
    codecs = {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
    assert codecs == {"ZSTD"}


def test_load_shuffles_only_potential_duplicates(warehouse, monkeypatch):
    shuffled_counts = []
    original_dedupe = cleaning.dedupe_first

    def dedupe_spy(df, keys):
        shuffled_counts.append(df.count())
        return original_dedupe(df, keys)

    monkeypatch.setattr(cleaning, "dedupe_first", dedupe_spy)
    lines = [make_raw_line(n, n % 990) for n in range(1000)]
    clean_result = load.store_clean_sales(warehouse, make_df(lines, schemas.RAW_SALES))
    assert shuffled_counts == [20]
    assert (clean_result.raw_rows, clean_result.clean_rows) == (1000, 990)
    assert collect_sorted(clean_result.rows, "secuencia") == [(n,) for n in range(990)]


@pytest.mark.parametrize("limit", ["-1", "24", "200", "10m"])
def test_saturated_duplicate_filter_preserves_first_occurrences(spark, limit):
    ids = [None, -3, None, *range(300), *range(0, 300, 4), -3]
    lines = [
        make_raw_line(-n, key, total="4" if n % 9 else "?") for n, key in enumerate(ids)
    ]
    raw_df = make_df([*lines, lines[8]], schemas.RAW_SALES)
    expected = collect_sorted(cleaning.clean_sales(raw_df))
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        assert collect_sorted(cleaning.clean_sales(raw_df, in_place=True)) == expected


@pytest.mark.parametrize("ids", [[], [1, 2], [1, 1]])
def test_load_row_counts_for_empty_unique_and_duplicate_only_feeds(warehouse, ids):
    raw_df = make_df(
        [make_raw_line(n, key) for n, key in enumerate(ids)], schemas.RAW_SALES
    )
    clean_result = load.store_clean_sales(warehouse, raw_df)
    assert (clean_result.raw_rows, clean_result.clean_rows) == (len(ids), len(set(ids)))


def test_import_writes_monthly_partitions_without_sorting(spark, warehouse):
    table_dir = Path(urlparse(warehouse.path(FACT)).path)

    def assert_files_written_before_input_ends(batches):
        yield from batches
        assert any(table_dir.rglob("*.parquet")), "every row was held back"

    template_df = make_df([sale(1, "2024-01-05", 1, 2)], FACT.schema).drop("venta_id")
    sales_df = (
        spark.range(300_000, numPartitions=1)
        .toDF("venta_id")
        .crossJoin(broadcast(template_df))
    )
    instrumented_df = sales_df.mapInArrow(
        assert_files_written_before_input_ends, FACT.schema
    )
    incremental.import_table(warehouse, FACT, instrumented_df)
    assert warehouse.read(FACT, ["2024-01"]).count() == 300_000
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(
    ("stored", "fed"),
    [
        ([1, 3, 4, 6], [0, 3, 5, 6, 9]),
        ([1, 2], [5, 6]),
        ([1, 9], [5]),
        ([], [1]),
        ([1], []),
    ],
)
def test_merge_actions_inside_and_outside_overlapping_key_range(stored, fed):
    expected_actions = dict.fromkeys(stored, "kept")
    expected_actions |= {key: "updated" if key in stored else "inserted" for key in fed}
    input_dfs = [
        make_df([(key,) for key in keys], "key bigint")
        for keys in (expected_actions, stored, fed)
    ]
    assert collect_sorted(merging.with_merge_action(*input_dfs, "key")) == sorted(
        expected_actions.items()
    )


@pytest.mark.usefixtures("cluster_like")
def test_sales_outside_stored_id_range_are_labelled_without_a_shuffle(spark):
    merged_df = runtime.store(spark.range(1000))
    labelled_df = merging.with_merge_action(
        merged_df, spark.range(100), spark.range(90, 1000), "id"
    )
    rows = labelled_df.withColumn("task", spark_partition_id()).collect()
    partition_ids = [row.task for row in rows if row.action == "inserted"]
    assert len(partition_ids) == 900
    assert len(set(partition_ids)) <= len(merged_df.inputFiles())
