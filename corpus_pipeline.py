"""Prepare raw documents for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables. Every stage except the last filters rows and leaves all columns
unchanged. All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.decontamination import drop_contaminated
from tillworks.llm.exact_dedup import drop_exact_duplicates
from tillworks.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tillworks.llm.piece_model import load_piece_model
from tillworks.llm.pieces import encode_documents
from tillworks.llm.queries import PIECE_MODEL, read_table, toxicity_training_labels
from tillworks.llm.toxicity import drop_toxic, fit_toxicity_model
from tillworks.runtime import staging, store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a nearest-neighbour classifier. Null and empty texts are kept."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, toxicity_training_labels(spark, sf_dir))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the lowest id. Null counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Texts without words are never grouped."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, with a round-trip check. Null and empty texts yield no token ids."""
    return encode_documents(docs, load_piece_model(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with staging(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(last_stage(spark, docs, sf_dir))
