import csv
import random
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from tests.samples import (
    DIRTY_FEED,
    EDGE_CASE_NAMES,
    SUPPLIERS,
    make_fact_df,
    make_df,
    listed,
    make_raw_line,
    collect_sorted,
    write_tables,
)
from tillworks import schemas
from tillworks.operators import cleaning, modelling
from tillworks.plans import dashboard, load, report
from tillworks.plans.outputs import view_totals
from tillworks.sources import extracts, tables
from tillworks.sources.extracts import EXTRACTS
from tillworks.sources.warehouse import Table, Warehouse

FEED = [
    *DIRTY_FEED,
    make_raw_line(20, 20, cantidad="two"),
    make_raw_line(21, 1, fecha_hora="soon"),
]


class SimulatedCrash(Exception):
    pass


def write_source_tables(source_dir, raw_lines):
    return write_tables(
        source_dir, {tables.RAW_SALES: raw_lines, tables.SUPPLIERS: SUPPLIERS}
    )


def collect_outputs(warehouse):
    return {
        table.name: collect_sorted(warehouse.read(table))
        for table in (*tables.STAR_SCHEMA_TABLES, *EXTRACTS)
    }


def csv_files(warehouse, extract):
    return sorted(Path(urlparse(warehouse.path(extract)).path).glob("*.csv"))


def read_csv(path):
    with path.open(encoding="utf-8-sig", newline="") as file:
        return list(csv.reader(file))


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("source"), FEED)


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    return warehouse, load.run_load(
        spark, source, warehouse.location, database="loaded"
    )


def test_load_reports_row_counts_and_summary(loaded):
    _, result = loaded
    assert (
        result.clean.raw_rows,
        result.clean.dropped_rows,
        result.clean.clean_rows,
    ) == (13, 8, 5)
    assert result.loaded_rows == {
        "fact_ventas": 5,
        "dim_productos": 3,
        "dim_proveedores": 3,
    }
    assert collect_sorted(result.summary.filter("place = 1")) == [
        ("category", 1, "Drinks", 3, 9.1, 3.03),
        ("headline", 1, "all", 5, 15.1, 3.02),
        ("peak_hour", 1, "06:00", 1, 3.0, 3.0),
        ("top_product", 1, "Té", 2, 6.1, 3.05),
    ]


def test_star_schema_is_queryable_through_the_catalog(spark, loaded):
    for table in tables.STAR_SCHEMA_TABLES:
        assert (
            spark.table(f"loaded.{table.name}").drop("periodo").schema == table.schema
        )
        assert loaded[0].read(table).schema == table.schema
    assert listed(spark.sql("select * from loaded.v_top_productos limit 1")) == [
        ("Té", "Drinks", 6.1, 3)
    ]


def test_unparseable_first_occurrences_are_quarantined_unchanged(loaded):
    assert listed(loaded[0].read(load.UNREADABLE_SALES)) == [
        (*FEED[-2], "bad_quantity")
    ]


def test_every_extract_file_has_a_byte_order_mark_and_a_header(loaded):
    warehouse, _ = loaded
    for extract in EXTRACTS:
        files = csv_files(warehouse, extract)
        assert {file.read_bytes()[:3] for file in files} == {b"\xef\xbb\xbf"}
        assert all(
            read_csv(file)[0] == warehouse.read(extract).columns for file in files
        )
    rows = [
        row
        for file in csv_files(warehouse, extracts.SALES_EXTRACT)
        for row in read_csv(file)
    ]
    first_sale = "1,2024-01-01 07:05:00,Té,Drinks,2.00,2,4.00,1,2024-01-01,7,Monday,1,1"
    assert first_sale.split(",") in rows


def test_extract_round_trips_arbitrary_text_with_spark_and_python_csv_readers(
    warehouse,
):
    rng = random.Random(7)
    random_texts = [
        "".join(rng.choices('a ,"\\\r\n\t#é', k=rng.randint(1, 6))) for _ in range(3000)
    ]
    rows = [
        (n, text, text)
        for n, text in enumerate([*EDGE_CASE_NAMES, "x" * 200_000, *random_texts])
    ]
    stored_df = warehouse.replace(
        extracts.SALES_EXTRACT, make_df(rows, "n bigint, a string, b string")
    )
    assert collect_sorted(stored_df) == [(n, a or None, b or None) for n, a, b in rows]
    csv.field_size_limit(10**6)
    files = csv_files(warehouse, extracts.SALES_EXTRACT)
    csv_rows = sorted(
        (int(n), a, b) for file in files for n, a, b in read_csv(file)[1:]
    )
    assert csv_rows == [(n, a or "", b or "") for n, a, b in rows]


def test_strict_load_fails_before_writing_output(spark, source, tmp_path):
    with pytest.raises(load.UnreadableSalesError, match="^1 .* secuencia 20$"):
        load.run_load(spark, source, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_strict_load_tolerates_invalid_amounts_and_unparseable_duplicates(warehouse):
    raw_df = make_df([*DIRTY_FEED, FEED[-1]], schemas.RAW_SALES)
    assert load.store_clean_sales(warehouse, raw_df, strict=True).rows.count() == 5


def test_reload_overwrites_tables_and_extracts_and_refreshes_views(
    spark, source, loaded, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "it's a warehouse"))
    old_sale = make_raw_line(1, 99, fecha_hora="2020-05-05 10:00:00", producto="Old")
    load.run_load(
        spark,
        write_source_tables(tmp_path, [old_sale]),
        warehouse.location,
        database="reloaded",
    )
    assert listed(spark.table("reloaded.v_top_productos"), "producto") == [("Old",)]
    load.run_load(spark, source, warehouse.location, database="reloaded")
    assert collect_outputs(warehouse) == collect_outputs(loaded[0])
    assert spark.read.parquet(f"{warehouse.location}/fact_ventas").count() == 5
    assert spark.read.csv(f"{warehouse.location}/ventas", header=True).count() == 5
    assert collect_sorted(view_totals(spark, "reloaded")) == [
        ("v_top_productos", 3, 15.1),
        ("v_ventas_categoria", 2, 15.1),
        ("v_ventas_diarias", 3, 15.1),
    ]


def test_published_views_reflect_rewritten_star_schema(spark, source, warehouse):
    load.run_load(spark, source, warehouse.location, database="followed")
    assert listed(view_totals(spark, "followed"), "revenue") == [(15.1,)] * 3
    raw_df = make_df(
        [make_raw_line(1, 1, fecha_hora="2025-06-01 10:00:00")], schemas.RAW_SALES
    )
    clean_result = load.store_clean_sales(warehouse, raw_df)
    load.store_star(warehouse, clean_result, make_df(SUPPLIERS, schemas.SUPPLIERS))
    assert listed(view_totals(spark, "followed"), "revenue") == [(4.0,)] * 3


def test_stored_suppliers_can_be_reused_as_master_data_for_next_load(warehouse):
    warehouse.replace(tables.SUPPLIERS, make_df(SUPPLIERS, schemas.SUPPLIERS))
    clean_result = load.store_clean_sales(
        warehouse, make_df(FEED[:1], schemas.RAW_SALES)
    )
    load.store_star(warehouse, clean_result, warehouse.read(tables.SUPPLIERS))
    load.store_star(
        warehouse,
        clean_result,
        warehouse.read(tables.SUPPLIERS).filter("ciudad = 'Sur'"),
    )
    assert collect_sorted(warehouse.read(tables.SUPPLIERS)) == SUPPLIERS[1:]


def test_publishing_does_not_replace_a_managed_table(spark, source, warehouse):
    spark.sql("create database occupied")
    make_df(SUPPLIERS, schemas.SUPPLIERS).write.saveAsTable("occupied.dim_proveedores")
    with pytest.raises(ValueError, match="data of its own"):
        load.run_load(spark, source, warehouse.location, database="occupied")
    assert spark.table("occupied.dim_proveedores").count() == 3


def test_reading_one_month_prunes_other_partitions(spark, loaded):
    reader = tables.Tables(spark, loaded[0].location)
    date_range_df = reader.fact_between(date(2024, 3, 1), date(2024, 4, 9))
    assert listed(date_range_df, "venta_id") == [(8,)]
    assert {Path(file).parent.name for file in date_range_df.inputFiles()} == {
        "periodo=2024-03"
    }
    sql_df = spark.sql(
        "select venta_id from loaded.fact_ventas where periodo = '2024-03'"
    )
    assert sql_df.inputFiles() == date_range_df.inputFiles()


@pytest.mark.usefixtures("cluster_like")
def test_load_scans_validated_sales_at_most_four_times(
    spark, source, warehouse, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def with_row_counter(transform):
        return lambda validated_df: transform(
            validated_df.mapInArrow(count_rows, validated_df.schema)
        )

    for name in ("accepted", "unreadable"):
        monkeypatch.setattr(cleaning, name, with_row_counter(getattr(cleaning, name)))
    load.run_load(spark, source, warehouse.location).summary.collect()
    assert 0 < rows_read.value <= 4 * warehouse.read(load.VALIDATED_SALES).count()


@pytest.mark.parametrize("last_table", ["dim_productos", "fact_ventas", "ventas"])
def test_restart_after_crash_matches_uninterrupted_run(
    spark, source, loaded, warehouse, last_table
):
    def simulate_crash(table_name):
        if table_name == last_table:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        load.run_load(spark, source, warehouse.location, on_stored=simulate_crash)
    assert warehouse.has(tables.FACT) == (last_table != "dim_productos")
    load.run_load(spark, source, warehouse.location)
    assert collect_outputs(warehouse) == collect_outputs(loaded[0])


def test_crash_during_dimension_load_writes_no_extracts(spark, source, warehouse):
    def simulate_crash(table_name):
        if table_name == tables.PRODUCTS.name:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        load.run_load(spark, source, warehouse.location, on_stored=simulate_crash)
    assert [extract.name for extract in EXTRACTS if warehouse.has(extract)] == []


def test_fact_table_is_cleared_before_new_product_ids_are_written(
    spark, source, warehouse
):
    warehouse.replace(tables.FACT, make_fact_df([("2020-05-05", 1, 1)]))
    fact_row_counts = []

    def record_fact_row_count(table_name):
        if table_name == tables.PRODUCTS.name:
            fact_row_counts.append(warehouse.read(tables.FACT).count())

    load.run_load(spark, source, warehouse.location, on_stored=record_fact_row_count)
    assert fact_row_counts == [0]


def test_task_retries_do_not_drop_or_duplicate_rows(warehouse):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up executor failure")

    raw_df = (
        make_df(FEED, schemas.RAW_SALES)
        .repartition(2)
        .mapInArrow(fail_once, schemas.RAW_SALES)
    )
    suppliers_df = make_df(SUPPLIERS, schemas.SUPPLIERS).mapInArrow(
        fail_once, schemas.SUPPLIERS
    )
    clean_result = load.store_clean_sales(warehouse, raw_df)
    assert (clean_result.raw_rows, clean_result.clean_rows) == (13, 5)
    row_counts = load.store_star(warehouse, clean_result, suppliers_df)
    assert row_counts == {"fact_ventas": 5, "dim_productos": 3, "dim_proveedores": 3}


def test_incomplete_fact_table_is_not_published(spark, source, warehouse, monkeypatch):
    original_sales_fact = modelling.sales_fact
    monkeypatch.setattr(
        modelling, "sales_fact", lambda *args: original_sales_fact(*args).limit(4)
    )
    with pytest.raises(load.IncompleteLoadError):
        load.run_load(spark, source, warehouse.location)
    assert warehouse.read(tables.FACT).isEmpty()


def test_report_and_dashboard_read_star_schema_and_overwrite_stale_results(
    spark, loaded, warehouse
):
    for table in (Table("product_abc"), dashboard.TIME_FEED):
        warehouse.replace(table, make_df([("stale",)], "producto string"))
    totals_df = report.run_report(spark, loaded[0].location, warehouse.location)
    dashboard.refresh_dashboard(spark, loaded[0].location, warehouse.location)
    assert collect_sorted(totals_df.filter("control_total is distinct from 15.1")) == [
        ("best_worst_days", 6, 30.2),
        ("cross_sell_pairs", 0, None),
        ("revenue_milestones", 2, 12.1),
    ]
    assert len(warehouse.folder.glob("*")) == 16 + 4
    assert collect_sorted(warehouse.read(Table("product_abc")), "abc_class") == [
        ("A",),
        ("B",),
        ("C",),
    ]
    weekly_df = warehouse.read(dashboard.TIME_FEED).filter("panel = 'week'")
    assert collect_sorted(weekly_df) == [
        ("week", "1", None, 4, 12.1),
        ("week", "9", None, 1, 3.0),
    ]
