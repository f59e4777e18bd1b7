import hashlib
import random
import re

import pytest
from pyspark.sql.functions import length

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows
from tests.samples import listed, collect_sorted
from tillworks.llm import exact_dedup
from tillworks.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

rng = random.Random(4)
TEXTS = [
    "a b",
    "a \t\r\n b",
    "a\vb",
    " a b",
    "A b",
    "a\N{NO-BREAK SPACE}b",
    "a c",
    "xy",
    "yx",
]
ROWS = (
    [(n, rng.choice(TEXTS + ["a b"] * 5)) for n in range(300)]
    + EDGE_CASE_ROWS
    + [(None, "a c")]
)


def content(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected_groups(digest):
    ids_by_text = {}
    for doc_id, text in ROWS:
        ids_by_text.setdefault(content(text), []).append(doc_id)
    for text, ids in ids_by_text.items():
        min_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (doc_id, min_id, len(ids), doc_id == min_id, digest(text)) for doc_id in ids
        )


@pytest.mark.usefixtures("cluster_like")
def test_duplicate_groups_match_reference():
    expected = expected_groups(lambda text: hashlib.sha256(text.encode()).hexdigest())
    assert collect_sorted(
        find_exact_duplicates(documents(ROWS).repartition(5))
    ) == sort_rows(expected)


@pytest.mark.parametrize("salted_digests", [0, 1000])
def test_hash_collisions_do_not_merge_distinct_texts(monkeypatch, salted_digests):
    monkeypatch.setattr(exact_dedup, "HOT_KEYS", salted_digests)
    actual = find_exact_duplicates(
        documents(ROWS).repartition(5), digest=length, salts=2
    )
    assert collect_sorted(actual) == sort_rows(expected_groups(len))


def test_dedup_keeps_one_unchanged_row_per_text():
    deduped = drop_exact_duplicates(
        documents([(2, "a b"), (1, "a\n\nb"), (2, "other"), *EDGE_CASE_ROWS])
    )
    expected = {(1, "a\n\nb"), (2, "other"), *EDGE_CASE_ROWS} - {(-8, ""), (None, None)}
    assert collect_sorted(deduped) == collect_sorted(documents(expected))


def test_empty_input_returns_no_groups():
    assert listed(find_exact_duplicates(documents([]))) == []
