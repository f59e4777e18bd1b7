"""Run the corpus operators with production settings on a folder of Parquet tables.

The folder contains `documents` (doc_id, text, ...), `labels` (doc_id, quality, toxic) for a subset
of the documents, and `benchmark` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, when

from tillworks.llm.decontamination import detect_contamination
from tillworks.llm.exact_dedup import find_exact_duplicates
from tillworks.llm.jaccard_join import SimilarityConfig, similarity_components
from tillworks.llm.language_model import score_documents
from tillworks.llm.line_dedup import dedup_lines
from tillworks.llm.piece_model import load_piece_model
from tillworks.llm.pieces import encode_documents
from tillworks.llm.quality import fit_quality_model, score_quality
from tillworks.llm.sharding import shard_documents
from tillworks.llm.token_counts import RankTokenizer, count_tokens
from tillworks.llm.toxicity import fit_toxicity_model, score_toxicity

PIECE_MODEL = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_50k.tiktoken"
SHARDS = 24
JUNK, OFFENSIVE_PROSE, CLEAN_PROSE = range(3)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training labels, excluding the 25% held out to evaluate the classifier."""
    return read_table(spark, folder, "labels").filter(~_is_held_out())


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade each document as junk, offensive prose or clean prose; set `keep` for likely prose."""
    docs = read_table(spark, folder, "documents")
    quality, toxic = col("quality"), col("toxic")
    grade = (
        when(quality == 0, JUNK)
        .when((quality == 1) & (toxic == 1), OFFENSIVE_PROSE)
        .when((quality == 1) & (toxic == 0), CLEAN_PROSE)
    )
    labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    model = fit_quality_model(docs, labels.select("doc_id", grade.alias("grade")))
    scores = score_quality(docs, model, min_grade=OFFENSIVE_PROSE)
    return scores.withColumn("held_out", _is_held_out())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    return detect_contamination(
        *(read_table(spark, folder, name) for name in ("documents", "benchmark"))
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model trained on 90% of the documents."""
    return score_documents(read_table(spark, folder, "documents"), _fold(10) != 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.85 on 4-word shingles."""
    docs = read_table(spark, folder, "documents")
    return similarity_components(docs, SimilarityConfig(width=4, threshold=0.85))


NEAR_DUPLICATE_GROUPS_SQL = r"""
with recursive words as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as w
    from documents),
shingles as (
    select distinct doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 2, 2)), lambda i: array_to_string(w[i:i + 3], ' '))) as shingle
    from words where len(w) > 0),
sizes as (
    select doc_id, count(shingle) as n
    from documents left join shingles using (doc_id) group by all),
shared as (
    select a.doc_id as one, b.doc_id as other, count(*) as overlap
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id != b.doc_id group by all),
links as (
    select one, other from shared join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * overlap >= 85 * (a.n + b.n - overlap)),
reach(doc_id, reached) as (
    select doc_id, doc_id from documents
    union select doc_id, other from reach join links on one = reached)
select doc_id, n as n_shingles, min(reached) as component_id
from sizes join reach using (doc_id) group by all
"""


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to its canonical copy, comparing whitespace-normalised text."""
    groups = find_exact_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


EXACT_DUPLICATE_GROUPS_SQL = r"""
select doc_id, min(doc_id) over copies as keep_id, count(*) over copies as group_size,
    doc_id = min(doc_id) over copies as kept, sha256(content) as text_sha256
from (
    select doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') as content
    from documents)
window copies as (partition by content)
"""


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts.

    `law` names the balancing metric. `grown_shard` is null, as adding a shard requires resharding.
    """
    return shard_documents(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are within two edits of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and include the labelled examples that support the score."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity_model(docs, toxicity_training_labels(spark, folder))
    held_out = _is_held_out().alias("held_out")
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", "predicted", "evidence"
    )


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, with a round-trip check."""
    return encode_documents(
        read_table(spark, folder, "documents"), load_piece_model(PIECE_MODEL)
    )


def tokens_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Count byte-level BPE tokens per document and per line."""
    return count_tokens(
        read_table(spark, folder, "documents"), RankTokenizer(RANK_FILE)
    )


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_held_out() -> Column:
    return _fold(4) == 2
