"""Exact deduplication that avoids skew when one text makes up much of the corpus.

Duplicates are aggregated in three stages, each of which compares full texts, not just digests:

1. within each input partition, before the shuffle;
2. within each salt bucket of a digest;
3. across the partial results of all salt buckets.

Only the most frequent digests are salted. Every other digest has a single bucket, which is final
after the second stage, so its text is shuffled only once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
    when,
)

from tillworks.llm.selection import filter_kept_rows
from tillworks.operators.joins import HOT_KEYS, lookup, with_group_aggregates
from tillworks.runtime import staging, store

# Matches any run of ASCII whitespace other than a single space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def even_spaces(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null becomes an empty string."""
    return regexp_replace(coalesce(text, lit("")), _UNEVEN_SPACE, " ")


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Callable[[Column], Column] = even_spaces,
    digest: Callable[[Column], Column] = sha256,
    salts: int = 256,
) -> DataFrame:
    """Map each row to the id to keep: the lowest among rows with the same normalised text.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and the text's `digest`. Hash collisions never
    merge different texts, so a weak digest only affects performance.

    Null texts are treated as empty, and null ids sort last. Duplicate rows each count towards the
    group size and get the same result. Empty input returns no rows.
    """
    texts = docs.select("doc_id", normalise(col("text")).alias("content"))
    texts = texts.withColumn("digest", digest(col("content")))
    with staging(docs.sparkSession, release_shuffles=True) as materialise:
        doc_digests = materialise(texts.drop("content"))
        groups = materialise(
            _aggregate_by_digest(texts, _find_hot_digests(doc_digests), salts)
        )
        collision_free = groups.filter("n_texts = 1").drop("n_texts")
        result = lookup(
            doc_digests, collision_free, "digest", spread_by="doc_id", how="inner"
        )

        collisions = groups.filter("n_texts > 1")
        if not collisions.isEmpty():
            by_content = with_group_aggregates(
                materialise(texts.join(collisions, "digest", "left_semi")),
                ["content"],
                spread_by="doc_id",
                keep_id=("min", "doc_id"),
                group_size=("sum", lit(1)),
            )
            result = result.unionByName(by_content.drop("content"))
        is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
        return store(
            result.select("doc_id", "keep_id", "group_size", is_kept, "digest")
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one unchanged row per `find_exact_duplicates` group, even if that row is duplicated."""
    return filter_kept_rows(
        docs, find_exact_duplicates(docs), sha256(even_spaces(col("text")))
    )


def _find_hot_digests(rows: DataFrame) -> DataFrame:
    duplicate_counts = rows.groupBy("digest").count().filter("count > 1")
    return duplicate_counts.orderBy(desc("count"), "digest").limit(HOT_KEYS)


def _aggregate_by_digest(texts: DataFrame, hot: DataFrame, salts: int) -> DataFrame:
    """Compute `keep_id`, `group_size` and the number of distinct texts for each digest."""
    # Duplicates within a partition share a salt, so map-side aggregation reduces them to one row.
    salt = when(col("count").isNotNull(), spark_partition_id() % salts)
    partial_aggregates = (
        texts.join(broadcast(hot), "digest", "left")
        .withColumn("salt", salt)
        .groupBy("digest", "salt", "content")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    is_salted = col("salt").isNotNull()
    merge_exprs = F.min("keep_id").alias("keep_id"), F.sum("group_size").alias(
        "group_size"
    )
    return (
        partial_aggregates.groupBy("digest", when(is_salted, col("content")))
        .agg(*merge_exprs, greatest(count_if(~is_salted), lit(1)).alias("n_texts"))
        .groupBy("digest")
        .agg(*merge_exprs, F.sum("n_texts").alias("n_texts"))
    )
