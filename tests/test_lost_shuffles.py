"""Results must not change when shuffle output is lost, as happens after an executor failure."""

from functools import partial

import pytest

from tests.comparison import assert_matches_sql
from tests.samples import generate_edge_case_tables, run_with_shuffle_loss, write_tables
from tillworks.queries import all_queries, equivalent_sql

# Queries that sample range partition bounds, assign row numbers or depend on how rows are partitioned.
RETRY_SENSITIVE_QUERIES = (
    "product_abc",
    "sales_fact",
    "product_attribute_history",
    "product_name_groups",
)


@pytest.mark.usefixtures("cluster_like")
def test_queries_match_sql_under_repeated_shuffle_loss(spark, tmp_path):
    source_dir = write_tables(tmp_path, generate_edge_case_tables(seed=2), files=3)

    def check_query(query):
        assert_matches_sql(query(spark, source_dir), equivalent_sql(query), source_dir)

    run_with_shuffle_loss(
        spark,
        *[partial(check_query, all_queries()[name]) for name in RETRY_SENSITIVE_QUERIES]
    )
