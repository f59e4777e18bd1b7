"""Test the corpus queries on the sample tables against reference SQL or held-out labels."""

import pytest
from pyspark.sql.functions import count_if, expr

from tests.comparison import assert_matches_sql
from tests.samples import run_with_shuffle_loss
from tillworks.llm import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
    ],
    ids=["near", "exact"],
)
def test_duplicate_groups_match_sql_despite_executor_loss(spark, folder, query, sql):
    run_with_shuffle_loss(
        spark, lambda: assert_matches_sql(query(spark, folder), sql, folder)
    )


@pytest.mark.parametrize(
    ("query", "flagged", "marked"),
    [
        (queries.quality_grades, "not keep", "quality = 0"),
        (queries.toxicity_scores, "predicted = 1", "toxic = 1"),
    ],
)
def test_classifier_precision_and_recall_on_held_out_data(
    spark, folder, query, flagged, marked
):
    held_out = query(spark, folder).filter("held_out")
    labelled = held_out.join(queries.read_table(spark, folder, "labels"), "doc_id")
    aggs = [
        count_if(expr(cond)) for cond in (f"{flagged} and {marked}", flagged, marked)
    ]
    true_positives, predicted_positives, actual_positives = labelled.agg(*aggs).first()
    assert true_positives >= 0.8 * max(predicted_positives, actual_positives)


@pytest.mark.parametrize(
    ("query", "holds"),
    [
        (queries.benchmark_leaks, "count_if(contaminated) between 1 and count(*) / 10"),
        (
            queries.language_model_scores,
            "sum(score - base_score) filter (where held_out) > 0",
        ),
        (
            queries.balanced_shards,
            "count(distinct shard) = 24 and every(law = 'bytes')",
        ),
        (
            queries.deduplicated_lines,
            "sum(n_exact_repeats) between 1 and sum(n_lines) / 2",
        ),
        (queries.piece_ids, "every(round_trip)"),
        (queries.tokens_by_line, "every(n_tokens > 0 and n_unassigned = 0)"),
    ],
)
def test_returns_one_row_per_document(spark, folder, query, holds):
    n_docs = queries.read_table(spark, folder, "documents").count()
    stats = query(spark, folder).selectExpr("count(*)", "count(distinct doc_id)", holds)
    assert stats.first() == (n_docs, n_docs, True)
