"""Test interleaved full loads, merges and streaming jobs against the same warehouse."""

import pytest

from tests.samples import (
    HEADER,
    append_parquet_file,
    make_df,
    make_raw_line,
    collect_sorted,
    write_tables,
)
from tillworks import schemas
from tillworks.analytics.summaries import incremental_daily_summary
from tillworks.plans.incremental import merge_feed
from tillworks.plans.ingest import ingest_csv
from tillworks.plans.load import run_load
from tillworks.plans.outputs import DAILY_SUMMARY
from tillworks.sources.extracts import SALES_EXTRACT
from tillworks.sources.tables import FACT, RAW_SALES, Tables
from tillworks.sources.updates import updating
from tillworks.streaming.ingest import start_file_ingest
from tillworks.streaming.load import start_star_load


def lines(*sale_ids):
    return [
        make_raw_line(sale_id, sale_id, fecha_hora=f"2024-01-0{sale_id} 10:00:00")
        for sale_id in sale_ids
    ]


def test_interleaved_jobs_do_not_use_stale_state(spark, tmp_path, warehouse):
    def run_stream(*sale_ids):
        append_parquet_file(tmp_path / "live", RAW_SALES, lines(*sale_ids))
        raw_stream = Tables(spark, str(tmp_path / "live")).stream(RAW_SALES)
        start_star_load(raw_stream, warehouse).awaitTermination()

    def merge_and_check_summary(*sale_ids):
        merge_feed(warehouse, make_df(lines(*sale_ids), schemas.RAW_SALES))
        summary_df = warehouse.read(DAILY_SUMMARY)
        assert collect_sorted(summary_df) == collect_sorted(
            incremental_daily_summary(warehouse.read(FACT))
        )

    def collect_stored_ids():
        id_rows = collect_sorted(warehouse.read(FACT), "venta_id")
        assert collect_sorted(warehouse.read(SALES_EXTRACT), "venta_id") == id_rows
        return [sale_id for (sale_id,) in id_rows]

    run_stream(1)
    merge_and_check_summary(2)
    run_stream(2, 3)
    merge_and_check_summary(4)
    assert collect_stored_ids() == [1, 2, 3, 4]
    run_load(
        spark,
        write_tables(tmp_path / "full", {RAW_SALES: lines(5)}),
        warehouse.location,
    )
    merge_and_check_summary(6)
    run_stream(1, 5)
    assert collect_stored_ids() == [1, 5, 6]


def test_streaming_ingest_continues_sequence_numbers_from_batch_ingest(
    tmp_path, warehouse
):
    for name in ("earlier", "later"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "till.csv").write_text(f"{HEADER}\n1,,{name},,,,,\n")
    ingest_csv(str(tmp_path / "earlier"), warehouse)
    start_file_ingest(str(tmp_path / "later"), warehouse).awaitTermination()
    raw_df = warehouse.read(RAW_SALES)
    assert collect_sorted(raw_df, "secuencia", "producto") == [
        (2, "earlier"),
        (4, "later"),
    ]


def test_append_rejects_mismatched_schema(warehouse):
    with updating(warehouse) as update, pytest.raises(ValueError, match="ventas_raw"):
        update.append(RAW_SALES, make_df([("1",)], "venta_id string"))
