"""Register the star schema and its views in the Spark catalog for ad hoc SQL and BI tools."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics.views import VIEWS
from tillworks.sources.tables import FACT, PRODUCTS, STAR_SCHEMA_TABLES, Tables
from tillworks.sources.warehouse import Table, Warehouse

DEFAULT_DATABASE = "tillworks"

# Holds one subdirectory for each database that the warehouse's star schema is published to.
_DATABASES = "_databases"


def publish_star(star: Tables, database: str = DEFAULT_DATABASE) -> None:
    """Register the three star schema tables in `database` and create the three views over them.

    The tables are external, so no data is copied and none is lost if they are dropped. Publishing
    is only needed once: every job that modifies a warehouse's star schema refreshes the databases
    it is published to. Without a metastore, the catalog entries last only as long as the session.
    """
    spark = star.spark
    warehouse = star.warehouse
    location_clause = ""
    if warehouse.has(FACT):
        warehouse.folder.make_folder(f"{_DATABASES}/{database}")
        location_clause = f"location {_quote_literal(warehouse.folder.child(f'{_DATABASES}/{database}'))}"
    spark.sql(
        f"create database if not exists {_quote_identifier(database)} {location_clause}"
    )
    # Drop the fact table first and recreate it last, so no query joins it to the dimensions of a
    # different star schema.
    for table in STAR_SCHEMA_TABLES:
        _drop_external_table(spark, _qualify_name(database, table.name))
    for table in reversed(STAR_SCHEMA_TABLES):
        storage_clauses = f"location {_quote_literal(star.location(table))}"
        if table.partition and warehouse.has(table):
            storage_clauses += f" partitioned by ({table.partition_column} string)"
        qualified_name = _qualify_name(database, table.name)
        spark.sql(
            f"create table {qualified_name} ({table.schema.toDDL()}) using parquet {storage_clauses}"
        )
        _refresh_table(spark, qualified_name, table)
    table_names = {
        "fact": _qualify_name(database, FACT.name),
        "products": _qualify_name(database, PRODUCTS.name),
    }
    for view, query in VIEWS.items():
        spark.sql(
            f"create or replace view {_qualify_name(database, view)} as {query.format(**table_names)}"
        )


def refresh_published_tables(
    warehouse: Warehouse, changed_tables: Collection[str]
) -> None:
    """Refresh `changed_tables` in every database that this warehouse is published to."""
    tables = [
        table for table in reversed(STAR_SCHEMA_TABLES) if table.name in changed_tables
    ]
    for database_dir in warehouse.folder.glob(f"{_DATABASES}/*") if tables else ():
        for table in tables:
            qualified_name = _qualify_name(
                database_dir.removeprefix(f"{_DATABASES}/"), table.name
            )
            if warehouse.spark.catalog.tableExists(qualified_name):
                _refresh_table(warehouse.spark, qualified_name, table)


def read_published_table(
    spark: SparkSession, name: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Read a published table or view by name."""
    return spark.table(_qualify_name(database, name))


def _drop_external_table(spark: SparkSession, qualified_name: str) -> None:
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} holds data of its own. Publish under another database."
            )
        spark.sql(f"drop table {qualified_name}")


def _refresh_table(spark: SparkSession, qualified_name: str, table: Table) -> None:
    spark.catalog.refreshTable(qualified_name)
    if (
        table.partition
        and table.partition_column in spark.table(qualified_name).columns
    ):
        spark.sql(f"repair table {qualified_name} sync partitions")


def _qualify_name(database: str, name: str) -> str:
    return f"{_quote_identifier(database)}.{_quote_identifier(name)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
