"""Sample tables and test helpers. All names, numbers and data errors are synthetic."""

import csv
import io
import random
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks import schemas
from tillworks.sources import tables
from tillworks.sources.warehouse import Table

# Disable auto broadcast joins and partition coalescing so small tables behave like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

BOM = "\N{BYTE ORDER MARK}"
HEADER = ",".join(schemas.TILL_RECORD.names)
RECEIVED_AT = datetime(2024, 9, 1)

DIRTY_FEED = [
    (*line, RECEIVED_AT)
    for line in [
        (1, 1, "2024-01-01 07:05:00", "Té", "Drinks", "2.00", "2", "4.00", 1),
        (2, 1, "2024-01-01 07:05:00", "Té", "Drinks", "2.00", "5", "10.00", 1),
        (3, 2, "2024-01-01 20:30:00", "Pan", "Bakery", "1.00", "3", "3.00", 2),
        (4, 3, "2024-01-01 12:00:00", "Té", "Drinks", "2.10", "1", "2.10", 1),
        (5, 4, "2024-01-02 09:00:00", "Pan", "Bakery", "1.00", "1", "-5.00", 2),
        (6, 4, "2024-01-02 09:00:00", "Pan", "Bakery", "1.00", "1", "1.00", 2),
        (7, 5, "2024-01-03 10:00:00", "Pan", "Bakery", "1.00", "1", "0", 2),
        (8, 6, "2024-01-04 10:00:00", "Té", "Drinks", "abc", "1", "2.00", 1),
        (9, 7, "2024-01-05 10:00:00", "Té", "Drinks", "2.00", "1", "NaN", 1),
        (10, 8, "2024-03-03 06:59:00", "Agua", "Drinks", "1.50", "2.7", "3.00", 1),
        (11, 9, "2024-12-30 21:59:00", "Pan", "Bakery", "1.00", "3", "3.00", 2),
    ]
]

SUPPLIERS = [
    (1, "Fuente", "Norte", "000-1"),
    (2, "Horno", "Sur", "000-2"),
    (3, "Idle", "Sur", None),
]

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "Té",
    "Te\N{COMBINING ACUTE ACCENT}",
    "té ",
    'Pan "casero", 6"',
    "back\\slash\\",
    "two\nlines\r\nand\rmore",
    "Regalo \N{WRAPPED PRESENT}",
    "Regalo \N{FULLWIDTH TILDE}",
    "Sal\N{NO-BREAK SPACE} 1 kg",
    "sal 1 kg",
    "sal 2 kg",
    "largo " * 60,
]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class ReadCounter:
    """Counts the rows that Spark jobs read from DataFrames wrapped with `watch`."""

    def __init__(self):
        self._rows = SparkSession.active().sparkContext.accumulator(0)

    @property
    def rows(self) -> int:
        return self._rows.value

    def watch(self, df: DataFrame) -> DataFrame:
        rows_read = self._rows

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)


def run_with_shuffle_loss(spark: SparkSession, *checks: Callable[[], object]) -> None:
    """Run checks concurrently, repeatedly dropping all shuffle output to simulate executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(check) for check in checks]
        # Back off exponentially so the checks eventually finish even on a slow machine.
        delay = 0.5
        while wait(futures, timeout=delay).not_done:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay *= 1.15
    for future in futures:
        future.result()


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(rows: Iterable[tuple], schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema), schema)


def listed(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in order as tuples, converting decimals to floats to compare with literals."""
    rows = (df.select(*columns) if columns else df).collect()
    return [
        tuple(float(x) if isinstance(x, Decimal) else x for x in row) for row in rows
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples and sort them, nulls first."""
    return sorted(
        listed(df, *columns), key=lambda row: [(x is not None, x) for x in row]
    )


def money(amount: float | str) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.01"))


def make_raw_line(seq_no: int, sale_id: int | None, **overrides) -> tuple:
    """Build a raw sales line from valid defaults and the given column overrides."""
    defaults = dict(zip(schemas.RAW_SALES.names, DIRTY_FEED[0]))
    return tuple(
        {**defaults, "secuencia": seq_no, "venta_id": sale_id, **overrides}.values()
    )


def sale(sale_id, sold_at, product_id, total, quantity=1, price=None) -> tuple:
    sold_at = datetime.fromisoformat(sold_at) if isinstance(sold_at, str) else sold_at
    date_parts = (
        sold_at.hour,
        sold_at.strftime("%A"),
        sold_at.month,
        sold_at.isocalendar().week,
    )
    price = total if price is None else price
    return (
        sale_id,
        sold_at,
        product_id,
        quantity,
        money(price),
        money(total),
        *date_parts,
    )


def make_fact_df(sales: Iterable[tuple]) -> DataFrame:
    """Build a fact table from (timestamp, product_id, total[, quantity[, price]]) tuples."""
    return make_df(
        [sale(sale_id, *row) for sale_id, row in enumerate(sales, 1)], schemas.FACT
    )


def product(product_id, name, category="Misc", supplier_id=1, price=1) -> tuple:
    return product_id, name, category, money(price), supplier_id


def make_products_df(rows: Iterable[tuple]) -> DataFrame:
    return make_df([product(*row) for row in rows], schemas.PRODUCTS)


def append_parquet_file(base_dir: Path, table: Table, rows: Iterable[tuple]) -> None:
    """Add one Parquet file to a table."""
    table_dir = base_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_no = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(rows, table.schema), table_dir / f"part-{part_no}.parquet"
    )


def write_tables(
    base_dir: Path, table_rows: Mapping[Table, list[tuple]], files: int = 1
) -> str:
    """Write each input table round-robin across files. Omitted tables are written empty."""
    for table in tables.INPUT_TABLES:
        for part_no in range(files):
            append_parquet_file(
                base_dir, table, table_rows.get(table, [])[part_no::files]
            )
    return str(base_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[Table, list[tuple]]:
    """Generate tables with every edge case their keys allow: nulls, ties, refunds and key skew."""
    rng = random.Random(seed)

    def pick_skewed(values: list):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def inject_noise(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    names = [f"Item {letter}{letter}" for letter in "abcdefgh"] + EDGE_CASE_NAMES
    categories = ["Drinks", "Bakery", "drinks", "", None]
    supplier_ids = [1, 2, 3, 4, 5, 99, None]
    product_rows = [
        product(
            key,
            rng.choice(names),
            pick_skewed(categories),
            pick_skewed(supplier_ids),
            key % 4,
        )
        for key in range(-2, 60, 2)
    ]
    supplier_names = ["Sol", " sol", "SOL ", "Luna", "Mar", "Río", "Rio", "", None]
    phones = ["000-1", "(000) 1", "000 2", "0003", "s/n", "", None]

    def make_supplier(key: int | None) -> tuple:
        return (
            key,
            rng.choice(supplier_names),
            pick_skewed(["Norte", "norte", None]),
            rng.choice(phones),
        )

    supplier_changes = [
        (
            seq_no,
            *make_supplier(pick_skewed([*supplier_ids, 50])),
            datetime(2024, 1, rng.randint(1, 3)),
        )
        for seq_no in range(30)
    ]

    # Cover two year boundaries, a leap day and a midnight DST gap in some zones; 2022 has no data.
    starts = ["2020-12-26", "2021-02-25", "2023-08-30", "2023-12-27", "2024-02-24"]
    days = [
        datetime.fromisoformat(start) + timedelta(n)
        for start in starts
        for n in range(11)
    ]

    def pick_timestamp(start_index: int = 0, end_index: int = len(days)) -> datetime:
        hour = pick_skewed([0, 6, 7, 9, 10, 19, 20, 21, 22])
        minute = rng.choice([0, 30])
        return rng.choice(days[start_index:end_index]).replace(hour=hour, minute=minute)

    fact_rows = []
    for sale_id in rng.sample(range(-70, 1900), 1500):
        product_id = pick_skewed([row[0] for row in product_rows[:-2]] + [None, 777])
        day_range = [(0, 55), (0, 20), (30, 55)][(product_id or 0) % 3]
        total = inject_noise(rng.choice([1, 2, 2.01, 4]), 0, -1, -30, 33.33)
        quantity = inject_noise(rng.randint(1, 3), 0, -2)
        price = inject_noise(2, 0, -2, 1.94, 2.06, 2.07)
        fact_rows.append(
            sale(
                sale_id, pick_timestamp(*day_range), product_id, total, quantity, price
            )
        )

    dirty_numbers = [
        None,
        "",
        "NaN",
        "inf",
        "4,50",
        " 2.7 ",
        "-0.5",
        "0.004",
        "0.005",
        "1.2E+01",
    ]
    dirty_numbers += [".5", "5.", "+3", "1e15", "1d", "\t1", "0", "-2", "4.505"]
    dirty_timestamps = [
        None,
        "",
        "2024-02-30 10:00:00",
        "2024-01-01",
        "2024-01-01T10:00:00",
    ]
    dirty_timestamps += [
        " 2024-02-29 23:59:59 ",
        "2024-01-01 24:00:00",
        "1999-12-31 00:00:00",
    ]

    def make_till_record() -> tuple:
        return (
            pick_skewed([1800, None, 10**12, *range(1700, 2300)]),
            inject_noise(str(pick_timestamp(22)), *dirty_timestamps),
            pick_skewed([*names, "Nuevo", "nuevos"]),
            inject_noise("Drinks", *categories),
            *(
                inject_noise(default, *dirty_numbers)
                for default in ("2.00", "2", pick_skewed(["4", "4.4", "3.59"]))
            ),
            inject_noise(1, *supplier_ids),
        )

    def make_csv_line() -> str:
        buffer = io.StringIO()
        newlines_to_spaces = str.maketrans("\r\n", "  ")
        record = [
            x.translate(newlines_to_spaces) if isinstance(x, str) else x
            for x in make_till_record()
        ]
        csv.writer(
            buffer, quoting=inject_noise(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        ).writerow(record)
        line = buffer.getvalue().removesuffix(pick_skewed(["\n", "\r\n"]))
        return inject_noise(
            line, "", "\r", HEADER, BOM + HEADER, line[:25], f"{line},x", f'"{line}'
        )

    files = [f"till-{n}.csv" for n in range(40)]
    lines = [(n * 3, pick_skewed(files), n + 1, make_csv_line()) for n in range(400)]
    return {
        tables.FACT: fact_rows,
        tables.PRODUCTS: product_rows,
        tables.SUPPLIERS: [make_supplier(key) for key in range(1, 13)],
        tables.SUPPLIER_CHANGES: supplier_changes + supplier_changes[:5],
        tables.CATEGORIES: [("Drinks",), ("Bakery",)],
        tables.RAW_SALES: [
            (n * 7 - 20, *make_till_record(), pick_timestamp(22)) for n in range(900)
        ],
        tables.CSV_LINES: [*lines, (5000, "only-header.csv", 1, HEADER)],
    }
