"""Filter document rows by per-document keep/drop decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tillworks.operators.cleaning import dedupe_first
from tillworks.operators.joins import join_matching_nulls, lookup
from tillworks.runtime import store


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_kept_rows(
    docs: DataFrame, decisions: DataFrame, digest: Column | None = None
) -> DataFrame:
    """Return the kept rows, unchanged. `decisions` has a `doc_id` and `kept` flag per input row.

    A unique id identifies its decision, so only dropped or duplicate ids are looked up. Rows that
    share an id, including null, are matched by `digest` to the `digest` column of `decisions`.
    Without a digest, all texts of an id are kept if any is. The result is deduplicated by id and
    digest, or by id and text if no digest is given.
    """
    id_stats = decisions.groupBy("doc_id").agg(
        count("*").alias("rows"), F.max("kept").alias("kept")
    )
    duplicate_or_dropped_ids = store(id_stats.filter("rows > 1 or not kept"))
    # Salt by input partition to spread a hot key even if its rows are all identical.
    packed_rows = docs.select(
        "doc_id", struct("*").alias("row"), spark_partition_id().alias("part")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = ids.select("doc_id")
        joined = lookup(
            packed_rows, ids, "doc_id", spread_by="part", how=how, match_nulls=True
        )
        return joined.select("row.*")

    unique_id_rows = filter_by_ids(duplicate_or_dropped_ids, "left_anti")
    duplicate_ids = duplicate_or_dropped_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unique_id_rows
    duplicate_id_rows = filter_by_ids(duplicate_ids, "left_semi")
    if digest is None:
        deduplicated = _deduplicate_by_id_and_digest(
            duplicate_id_rows, sha2("text", 256)
        )
    else:
        kept_keys = decisions.filter("kept").select("doc_id", "digest").distinct()
        deduplicated = join_matching_nulls(
            _deduplicate_by_id_and_digest(duplicate_id_rows, digest),
            kept_keys,
            kept_keys.columns,
        )
    return unique_id_rows.union(deduplicated.select("row.*"))


def _deduplicate_by_id_and_digest(docs: DataFrame, digest: Column) -> DataFrame:
    """Return one `row` per id and digest, chosen by its content regardless of input order."""
    packed_rows = docs.select(
        "doc_id", digest.alias("digest"), struct("*").alias("row")
    )
    tie_breakers = xxhash64("row.text"), to_json(col("row").dropFields("text"))
    return dedupe_first(packed_rows, ["doc_id", "digest"], tie_breakers)
