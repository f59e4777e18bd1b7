"""Tests for till CSV parsing and ingestion. The malformed lines are synthetic."""

import gzip

import pytest
from pyspark.sql.functions import substring_index

from tests.samples import BOM, HEADER, make_df, listed, settings, collect_sorted
from tillworks import schemas
from tillworks.plans import ingest
from tillworks.sources import till_csv
from tillworks.sources.drop_folder import DropFolder
from tillworks.sources.sales import read_sales
from tillworks.sources.tables import Tables


def line(
    sale_id=1,
    name="Té",
    time="2024-01-01 07:05:00",
    quantity="2",
    total="4.00",
    supplier=1,
):
    return f"{sale_id},{time},{name},Drinks,2.00,{quantity},{total},{supplier}"


def make_csv_lines_df(files):
    rows = [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]
    return make_df([(n, *row) for n, row in enumerate(rows, 1)], schemas.CSV_LINES)


def test_lines_are_classified_as_ok_skipped_or_malformed():
    lines_by_status = {
        "ok": [
            line(),
            f"{BOM}{line()}\r",
            line('"-7"'),
            line('""'),
            ",,,,,,,",
            line(2**63 - 1),
        ],
        "skipped": ["", "\r", BOM, HEADER, f"{BOM}{HEADER}\r"],
        "malformed": [
            *(
                line(name=name)
                for name in ['"open', 'mid"dle', '"a"b', ' "a"', r'"a\"b"', "a,b"]
            ),
            *(line(sale_id) for sale_id in ["B-1", " 1", "1.0", 2**63]),
            *[
                line(supplier="x"),
                line(supplier=-(2**63) - 1),
                line()[:30],
                line() + "\r\r",
            ],
            *[line().replace(",", ";"), " ", HEADER.upper(), "*** end of day ***"],
        ],
    }
    parsed_df = till_csv.parse_lines(make_csv_lines_df(lines_by_status))
    assert listed(parsed_df.filter("status <> archivo"), "texto", "status") == []
    for select_lines, status in [
        (till_csv.records, "ok"),
        (till_csv.malformed, "malformed"),
    ]:
        assert listed(select_lines(make_csv_lines_df(lines_by_status)), "archivo") == [
            (status,)
        ] * len(lines_by_status[status])
    non_record_df = parsed_df.filter("status <> 'ok'")
    assert set(listed(non_record_df, *schemas.TILL_RECORD.names)) == {(None,) * 8}


def test_fields_are_unquoted_and_otherwise_unchanged():
    cases = {
        " Té ": " Té ",
        '"a, ""b"""': 'a, "b"',
        '""""': '"',
        '"end\\"': "end\\",
        "": None,
        '""': None,
        '"' + 'x,""' * 50_000 + '"': 'x,"' * 50_000,
    }
    lines = [f"{BOM}{line(name=raw_name, supplier='"+08"')}\r" for raw_name in cases]
    parsed_df = till_csv.parse_lines(make_csv_lines_df({"till.csv": lines}))
    assert listed(parsed_df, *schemas.TILL_RECORD.names) == [
        (1, "2024-01-01 07:05:00", name, "Drinks", "2.00", "2", "4.00", 8)
        for name in cases.values()
    ]


@pytest.mark.usefixtures("cluster_like")
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        HEADER + "\r",
        *(line(n) if n % 7 else "" for n in range(300)),
        "no line feed",
    ]
    (tmp_path / "a.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"first\nsecond\n"))
    (tmp_path / "notes.txt").write_text("not a drop")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = collect_sorted(
            till_csv.read_lines(DropFolder(spark, str(tmp_path))).drop("archivo")
        )
    numbered_lines = [*enumerate(lines, 1), (1, "first"), (2, "second")]
    assert actual == [(n, *row) for n, row in enumerate(numbered_lines, 1)]


def test_ingest_csv_writes_raw_and_quarantine_tables(spark, tmp_path, warehouse):
    drop_dir = tmp_path / "drops"
    drop_dir.mkdir()
    (drop_dir / "till.csv").write_text(
        f"{HEADER}\n{line(1)}\ncut,off\n{line(2)}\n", "utf-8-sig"
    )
    result_df = ingest.ingest_csv(str(drop_dir), warehouse)
    assert collect_sorted(result_df, "linea_id", "status") == [
        (2, "ok"),
        (3, "malformed"),
        (4, "ok"),
    ]
    for raw_df in (
        Tables(spark, warehouse.location).raw,
        read_sales(spark, str(drop_dir), "csv"),
    ):
        assert raw_df.columns == schemas.RAW_SALES.names
        assert collect_sorted(raw_df, "secuencia", "venta_id") == [(2, 1), (4, 2)]
    [(_, file_name, line_number, text)] = listed(warehouse.read(ingest.MALFORMED_LINES))
    assert (file_name, line_number, text) == ("till.csv", 3, "cut,off")


def test_csv_files_and_lines_table_parse_identically(spark, data_dir, tmp_path):
    table_df = Tables(spark, str(data_dir / "sf0.01")).csv_lines.drop("linea_id")
    for file_name, _, text in collect_sorted(table_df):
        with (tmp_path / file_name).open("ab") as file:
            file.write(f"{text}\n".encode())
    file_name_col = substring_index("archivo", "/", -1)
    files_df = till_csv.read_lines(DropFolder(spark, str(tmp_path))).withColumn(
        "archivo", file_name_col
    )
    from_files, from_table = (
        till_csv.parse_lines(df).drop("texto") for df in (files_df, table_df)
    )
    assert collect_sorted(from_files.drop("linea_id")) == collect_sorted(from_table)


def test_validation_loads_no_rows_from_rejected_file(warehouse):
    edge_case_lines = [line(4, total="n/d"), line(5, total="0.005")]
    files = {
        "bad time": [HEADER, line(1), line(2, time="soon"), line(3, quantity="")],
        "empty": [HEADER, "noise"],
        "good": [line(1), line(1, time="soon"), *edge_case_lines, "noise"],
    }
    assert collect_sorted(
        ingest.load_validated_files(make_csv_lines_df(files), warehouse)
    ) == [
        ("bad time", 3, 2, 3, "refused", 0),
        ("empty", 0, 0, None, "loaded", 0),
        ("good", 3, 0, None, "loaded", 2),
    ]
    accepted_rows = collect_sorted(
        warehouse.read(ingest.ACCEPTED_SALES), "archivo", "venta_id", "total"
    )
    assert accepted_rows == [("good", 1, 4.0), ("good", 5, 0.01)]


def test_validation_reports_status_for_every_file(tmp_path, warehouse):
    drop_dir = tmp_path / "día 1+2 100%"
    names = [
        "a.csv",
        "b.Csv",
        "_d.csv",
        "shop 2/ñ+ %41.CSV",
        "notes.txt",
        ".a.csv",
        "_tmp/e.csv",
    ]
    for name in names:
        (drop_dir / name).parent.mkdir(exist_ok=True)
        (drop_dir / name).write_text(f"{HEADER}\n{line()}\n")
    (drop_dir / "empty.csv").touch()
    (drop_dir / "unused folder").mkdir()
    assert collect_sorted(
        ingest.load_validated_files(str(drop_dir), warehouse), "status", "archivo"
    ) == [
        ("empty", "empty.csv"),
        *[("loaded", name) for name in sorted(names[:4])],
        *[("skipped", name) for name in sorted(names[4:])],
    ]
