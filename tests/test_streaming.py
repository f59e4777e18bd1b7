"""Check that streams match their batch SQL across micro-batches, failures and replays."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql
from tests.samples import (
    HEADER,
    append_parquet_file,
    generate_edge_case_tables,
    make_fact_df,
    listed,
    product,
    make_products_df,
    make_raw_line,
    sale,
    collect_sorted,
    write_tables,
)
from tillworks import schemas
from tillworks.cli import STREAMS
from tillworks.plans.ingest import MALFORMED_LINES
from tillworks.plans.load import UNREADABLE_SALES
from tillworks.plans.outputs import output_breakdown
from tillworks.plans.report import run_report
from tillworks.queries import cleaning, ingestion, loading, streams
from tillworks.queries.common import to_output_types
from tillworks.sources.extracts import DAILY_EXTRACT
from tillworks.sources.tables import FACT, PRODUCTS, RAW_SALES, SUPPLIER_CHANGES, Tables
from tillworks.sources.updates import WarehouseUpdate, updating
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming import alerts, ingest, load, summaries

SET_ASIDE_SQL = (
    f"from ({cleaning.REJECTED_SALES_SQL}) where reason in ('bad_time', 'bad_quantity')"
)
LINES_SQL = f"from ({ingestion.INGEST_SALES_CSV_SQL}) where status"
RECORDS_SQL = f"select linea_id as secuencia, total {LINES_SQL} = 'ok'"

# Per job: the output tables, their reference SQL, and optionally the columns to compare.
EXPECTED_OUTPUTS = {
    "csv-lines": [
        (ingest.FILE_LOG, streams.STREAM_CSV_INGEST_SQL),
        (RAW_SALES, RECORDS_SQL, "secuencia", "total"),
        (MALFORMED_LINES, f"select linea_id {LINES_SQL} = 'malformed'", "linea_id"),
    ],
    "clean-sales": [
        (load.CLEAN_SALES, streams.STREAM_CLEAN_SALES_SQL),
        (UNREADABLE_SALES, SET_ASIDE_SQL, "secuencia", "venta_id", "reason"),
    ],
    "star-load": [
        (PRODUCTS, loading.PRODUCT_DIMENSION_SQL),
        (FACT, loading.SALES_FACT_SQL),
    ],
    "daily-summary": [(summaries.LIVE_DAILY_SUMMARY, streams.STREAM_DAILY_SUMMARY_SQL)],
    "hourly-traffic": [
        (summaries.LIVE_HOURLY_TRAFFIC, streams.STREAM_HOURLY_TRAFFIC_SQL)
    ],
    "supplier-revenue": [
        (summaries.LIVE_SUPPLIER_REVENUE, streams.STREAM_SUPPLIER_REVENUE_SQL)
    ],
    "top-products": [(summaries.LIVE_TOP_PRODUCTS, streams.STREAM_TOP_PRODUCTS_SQL)],
    "category-revenue": [
        (summaries.LIVE_CATEGORY_REVENUE, streams.STREAM_ROLLING_CATEGORY_REVENUE_SQL)
    ],
    "gap-alerts": [(alerts.GAP_ALERTS, streams.STREAM_SALES_GAP_ALERTS_SQL)],
}


class CrashBeforeCommit(Warehouse):
    """Marker warehouse that triggers a simulated crash just before a micro-batch commits."""


def cut_power(*_):
    raise OSError("made-up power cut")


def run_in_three_batches_with_two_stops(spark, job, folder):
    start_stream, source_table, *dimensions = STREAMS[job]
    table_rows = generate_edge_case_tables(seed=1)
    rows = table_rows.pop(source_table)
    tables = Tables(spark, write_tables(folder, table_rows))
    warehouse = Warehouse(spark, str(folder / "warehouse"))

    def run_stream(target):
        start_stream(
            tables.stream(source_table), *map(tables.read, dimensions), target
        ).awaitTermination()

    append_parquet_file(folder, source_table, rows[:12])
    run_stream(warehouse)
    append_parquet_file(folder, source_table, rows[12 : len(rows) // 2])
    location = warehouse.location
    for failing_warehouse in (
        CrashBeforeCommit(spark, location),
        Warehouse(spark, location, on_stored=cut_power),
    ):
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_stream(failing_warehouse)
    append_parquet_file(folder, source_table, rows[len(rows) // 2 :])
    run_stream(warehouse)
    return folder, warehouse


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    """Run all jobs concurrently and return a future of (input folder, warehouse) per job."""
    folders = {job: tmp_path_factory.mktemp(job) for job in STREAMS}
    original_commit = WarehouseUpdate.commit

    def commit_or_crash(update):
        if (
            isinstance(update.warehouse, CrashBeforeCommit)
            and update.marks != WarehouseUpdate(update.warehouse).marks
        ):
            cut_power()
        original_commit(update)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(WarehouseUpdate, "commit", commit_or_crash)
        return {
            job: pool.submit(run_in_three_batches_with_two_stops, spark, job, folder)
            for job, folder in folders.items()
        }


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_reference_sql_across_batches_and_restarts(interrupted, job):
    folder, warehouse = interrupted[job].result()
    assert len(warehouse.folder.glob("_streams/*/commits/[0-9]*")) == 3
    for table, sql, *columns in EXPECTED_OUTPUTS[job]:
        assert_matches_sql(
            to_output_types(warehouse.read(table), *columns), sql, folder
        )


def test_late_sales_split_and_retract_gap_alerts(spark, tmp_path, warehouse):
    def process_sales(*sales):
        append_parquet_file(
            tmp_path, FACT, [sale(0, f"2024-{time}", key, 1) for key, time in sales]
        )
        sales_stream = Tables(spark, str(tmp_path)).stream(FACT)
        alerts.start_gap_alerts(sales_stream, warehouse).awaitTermination()
        return collect_sorted(
            warehouse.read(alerts.GAP_ALERTS), "last_sale", "next_sale"
        )

    first = datetime(2024, 1, 1)
    last = datetime(2024, 1, 29, 0, 1)
    assert process_sales((1, "01-01"), (1, "01-29 00:01")) == [(first, last)]
    assert process_sales((1, "01-15"), (None, "03-01")) == [
        (datetime(2024, 1, 15), last),
        (last, None),
    ]
    assert process_sales((1, "01-20"), (1, "02-10"), (1, "02-20")) == []


def test_stream_extends_existing_star_schema_without_duplicating_sales(
    spark, tmp_path, warehouse
):
    warehouse.replace(PRODUCTS, make_products_df([(9, "Té"), (5, "Té")]))
    warehouse.replace(FACT, make_fact_df([("2023-01-01", 9, 1)]))
    append_parquet_file(
        tmp_path,
        RAW_SALES,
        [make_raw_line(1, 1), make_raw_line(2, 2), make_raw_line(3, 3, producto="New")],
    )
    raw_stream = Tables(spark, str(tmp_path)).stream(RAW_SALES)
    load.start_star_load(raw_stream, warehouse).awaitTermination()
    assert collect_sorted(warehouse.read(PRODUCTS), "producto_id") == [
        (5,),
        (9,),
        (10,),
    ]
    assert collect_sorted(warehouse.read(FACT), "venta_id", "producto_id") == [
        (1, 9),
        (2, 5),
        (3, 10),
    ]


def test_out_of_order_line_fails_stream_without_writing_batch(
    spark, tmp_path, warehouse
):
    def process_lines(*lines):
        append_parquet_file(tmp_path, RAW_SALES, lines)
        raw_stream = Tables(spark, str(tmp_path)).stream(RAW_SALES)
        load.start_cleaning(raw_stream, warehouse).awaitTermination()

    process_lines(make_raw_line(5, 1))
    with pytest.raises(StreamingQueryException, match="Line 2 arrived after line 5"):
        process_lines(make_raw_line(2, 1), make_raw_line(6, 2))
    assert collect_sorted(warehouse.read(load.CLEAN_SALES), "venta_id") == [(1,)]


@pytest.fixture
def shuffled_backlog(spark, tmp_path):
    """Write tables with rows interleaved across three files with reversed modification times."""
    folder = write_tables(
        tmp_path / "backlog", generate_edge_case_tables(seed=3), files=3
    )
    for index in range(3):
        for file in tmp_path.glob(f"backlog/*/part-{index}.parquet"):
            os.utime(file, (1e9 - index, 1e9 - index))
    return Tables(spark, folder), folder


@pytest.mark.parametrize("lines_per_batch", [250, 10**6])
def test_clean_sales_are_independent_of_batch_size(
    shuffled_backlog, warehouse, lines_per_batch
):
    tables, folder = shuffled_backlog
    raw_stream = tables.stream(RAW_SALES, files_per_batch=1)
    load.start_cleaning(
        raw_stream, warehouse, lines_per_batch=lines_per_batch
    ).awaitTermination()
    clean_df = to_output_types(warehouse.read(load.CLEAN_SALES))
    assert_matches_sql(clean_df, streams.STREAM_CLEAN_SALES_SQL, folder)


def test_chunked_star_load_recovers_from_failure_and_supports_downstream_jobs(
    spark, shuffled_backlog, tmp_path
):
    (tables, folder), fact_counts = shuffled_backlog, []

    def fail_in_second_chunk(table_name):
        if table_name == FACT.name:
            fact_counts.append(warehouse.read(FACT).count())
            if len(fact_counts) == 3:
                cut_power()

    def run_stream():
        load.start_star_load(
            tables.stream(RAW_SALES),
            warehouse,
            lines_per_batch=300,
            supplier_master=tables.suppliers,
            supplier_changes=tables.stream(SUPPLIER_CHANGES, files_per_batch=2),
            database="streamed",
        ).awaitTermination()

    warehouse = Warehouse(spark, str(tmp_path / "star"), fail_in_second_chunk)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_stream()
    assert spark.table("streamed.dim_proveedores").count() == tables.suppliers.count()
    run_stream()
    assert len(set(fact_counts) - {0}) >= 3
    breakdown_df = to_output_types(output_breakdown(warehouse, "streamed"))
    assert_matches_sql(breakdown_df, streams.STREAM_ETL_RUN_SQL, folder)
    for table, sql in EXPECTED_OUTPUTS["star-load"]:
        assert_matches_sql(to_output_types(warehouse.read(table)), sql, folder)

    assert run_report(spark, warehouse.location, str(tmp_path / "report")).count() == 16
    live_warehouse = Warehouse(spark, str(tmp_path / "live"))
    sales_stream = Tables(spark, warehouse.location).stream(FACT)
    summaries.start_daily_summary(sales_stream, live_warehouse).awaitTermination()
    assert collect_sorted(
        live_warehouse.read(summaries.LIVE_DAILY_SUMMARY)
    ) == collect_sorted(warehouse.read(DAILY_EXTRACT))


@pytest.mark.parametrize(
    ("job", "stored"),
    [
        ("gap-alerts", (alerts.SELLING_PERIODS, alerts.GAP_ALERTS)),
        ("top-products", (summaries.LIVE_PRODUCT_REVENUE, summaries.LIVE_TOP_PRODUCTS)),
    ],
)
def test_incremental_update_rewrites_small_fraction_of_history(
    spark, tmp_path, warehouse, job, stored
):
    start_stream, _, *dimensions = STREAMS[job]
    days = [datetime(2022, 1, 1) + timedelta(20 * index) for index in range(40)]
    history = {
        FACT: [sale(0, day, key, 1) for day in days for key in range(64)],
        PRODUCTS: [product(key, f"Item {key}") for key in range(64)],
    }
    tables = Tables(spark, write_tables(tmp_path, history))

    def run_and_list_files():
        start_stream(
            tables.stream(FACT), *map(tables.read, dimensions), warehouse
        ).awaitTermination()
        return {file for table in stored for file in warehouse.read(table).inputFiles()}

    initial_files = run_and_list_files()
    assert spark.read.parquet(*initial_files).count() > 2500
    append_parquet_file(tmp_path, FACT, [sale(1, days[-1] + timedelta(hours=1), 7, 1)])
    assert 0 < spark.read.parquet(*run_and_list_files() - initial_files).count() < 100


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path, warehouse):
    drop_dir = tmp_path / "drops"
    old_mtime = datetime(2001, 1, 1).timestamp()
    drop_dir.mkdir()
    for index in (0, 1):
        append_parquet_file(tmp_path, FACT, [sale(index, "2024-01-01", 1, 1)])
        (drop_dir / f"part-{index}.csv").write_text(HEADER)
        for late_file in tmp_path.glob("*/part-1.*"):
            os.utime(late_file, (old_mtime, old_mtime))
        sales_stream = Tables(spark, str(tmp_path)).stream(FACT)
        summaries.start_daily_summary(sales_stream, warehouse).awaitTermination()
        ingest.start_file_ingest(str(drop_dir), warehouse).awaitTermination()
    assert listed(
        warehouse.read(summaries.LIVE_DAILY_SUMMARY), "num_transacciones"
    ) == [(2,)]
    assert warehouse.read(ingest.FILE_LOG).count() == 2


def test_stream_fails_to_restart_when_checkpoint_is_missing(spark, tmp_path, warehouse):
    with updating(warehouse) as update:
        update.marks[summaries.LIVE_DAILY_SUMMARY.name] = 0
    sales_stream = Tables(spark, write_tables(tmp_path, {})).stream(FACT)
    with pytest.raises(RuntimeError, match="is gone"):
        summaries.start_daily_summary(sales_stream, warehouse)


def test_running_stream_processes_one_file_per_batch(spark, tmp_path, warehouse):
    for sale_id in (1, 2):
        append_parquet_file(tmp_path, FACT, [sale(sale_id, "2024-01-01", 1, sale_id)])
    sales_stream = Tables(spark, str(tmp_path)).stream(FACT, files_per_batch=1)
    query = summaries.start_daily_summary(
        sales_stream, warehouse, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert WarehouseUpdate(warehouse).marks == {summaries.LIVE_DAILY_SUMMARY.name: 1}
    assert listed(warehouse.read(summaries.LIVE_DAILY_SUMMARY), "ticket_promedio") == [
        (1.5,)
    ]


def test_files_are_loaded_into_star_schema_in_arrival_order(spark, tmp_path, warehouse):
    drop_dir = tmp_path / "drops"
    drop_dir.mkdir()
    (drop_dir / "_b.csv").write_text(HEADER)
    (drop_dir / "c.csv").touch()
    for name, sale_ids in [("z.csv", [1]), ("a.csv", [1, 2])]:
        records = [
            f"{sale_id},2024-01-01 07:00:00,{name},,1,1,1," for sale_id in sale_ids
        ]
        (drop_dir / name).write_text("\n".join([HEADER, "noise", *records]))
        query = ingest.start_file_ingest(
            str(drop_dir), warehouse, next_step=load.load_batch
        )
        query.awaitTermination()
    tables = Tables(spark, warehouse.location)
    assert tables.raw.columns == schemas.RAW_SALES.names
    assert collect_sorted(tables.raw, "secuencia", "venta_id") == [
        (3, 1),
        (6, 1),
        (7, 2),
    ]
    assert collect_sorted(tables.products, "producto_id", "producto") == [
        (1, "z.csv"),
        (2, "a.csv"),
    ]
    assert collect_sorted(tables.fact, "venta_id", "producto_id") == [(1, 1), (2, 2)]
    assert collect_sorted(warehouse.read(ingest.SKIPPED_FILES), "archivo") == [
        ("_b.csv",),
        ("c.csv",),
    ]
    assert collect_sorted(warehouse.read(ingest.FILE_LOG)) == [
        ("a.csv", 4, 2, 1, 1, 1, 2),
        ("z.csv", 3, 1, 1, 1, 1, 1),
    ]
