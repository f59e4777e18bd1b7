"""Bounded, deterministic sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled documents, taking those with the lowest id hashes.

    Returns `doc_id`, `text`, `label` and `draw`, the hash of the id. Null ids and null labels are
    ignored. An id with multiple labels gets the highest, and one with multiple texts gets the first
    in sort order. Null texts are treated as empty.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64(col("doc_id").cast("long")))
        .orderBy("draw")
        .limit(max_examples)
    )
    text = make_valid_utf8(coalesce("text", lit("")))
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label", "draw")
        .agg(F.min(text).alias("text"))
    )
