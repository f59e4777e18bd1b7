import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm.corpus import documents
from tests.samples import CLUSTER_LIKE_CONF, make_df, listed, settings, collect_sorted
from tillworks.llm.selection import filter_kept_rows

DECISION_SCHEMA = "doc_id bigint, digest string, kept boolean"
# Each text is used as its own digest.
DECISION_ROWS = [
    *[(1, "stays", True), (2, "goes", False), (3, None, True)],
    *[(4, "twice", True), (4, "twice", True), (5, "gone", False), (5, "gone", False)],
    *[
        (6, "first", True),
        (6, "second", False),
        (None, None, True),
        (None, "no id", False),
    ],
]
WORKING_COLUMNS = ("row", "rows", "kept", "_hot", "_ways", "_copy_no", "_right_doc_id")


def make_docs_with_conflicting_columns(rows):
    return documents(rows).withColumns(dict.fromkeys(WORKING_COLUMNS, lit("untouched")))


@pytest.mark.parametrize("options", [{}, CLUSTER_LIKE_CONF])
@pytest.mark.parametrize("by_digest", [False, True])
def test_digest_disambiguates_duplicate_ids(spark, options, by_digest):
    docs = make_docs_with_conflicting_columns(
        row[:2] for row in DECISION_ROWS
    ).repartition(3)
    expected = {(1, "stays"), (3, None), (4, "twice"), (6, "first"), (None, None)}
    if not by_digest:
        expected |= {(6, "second"), (None, "no id")}
    with settings(spark, options):
        filtered = filter_kept_rows(
            docs,
            make_df(DECISION_ROWS, DECISION_SCHEMA),
            col("text") if by_digest else None,
        )
        assert filtered.columns == docs.columns
        assert collect_sorted(filtered) == collect_sorted(
            make_docs_with_conflicting_columns(expected)
        )


def test_duplicate_tie_break_is_independent_of_row_order():
    rows = [(1, "a", "web"), (1, "a", "book")]
    decisions = make_df([(1, "a", True)] * 2, DECISION_SCHEMA)
    for ordered_rows in (rows, rows[::-1]):
        docs = make_df(ordered_rows, "doc_id bigint, text string, source string")
        assert listed(filter_kept_rows(docs, decisions)) == [(1, "a", "book")]


def test_dropping_few_ids_uses_broadcast_without_shuffle(spark, capsys):
    docs = spark.range(100).selectExpr("id as doc_id", "string(id) as text")
    filter_kept_rows(docs, docs.withColumn("kept", col("doc_id") > 9)).explain()
    assert re.findall(r"\w*Exchange", capsys.readouterr().out) == ["BroadcastExchange"]


@pytest.mark.usefixtures("cluster_like")
def test_null_ids_do_not_skew_partitions(spark):
    docs = spark.range(0, 4000, 1, 16).selectExpr(
        "bigint(null) as doc_id", "string(id) as text"
    )
    filtered = filter_kept_rows(docs, docs.withColumn("kept", lit(True)))
    partition_sizes = Counter(listed(filtered.select(spark_partition_id())))
    assert partition_sizes.total() == 4000
    assert max(partition_sizes.values()) < 1000


def test_empty_input_returns_no_rows():
    assert listed(filter_kept_rows(documents([]), make_df([], DECISION_SCHEMA))) == []
