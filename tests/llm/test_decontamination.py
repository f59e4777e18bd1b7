import dataclasses
import random

import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    shingle_set,
)
from tests.samples import make_df, listed, collect_sorted
from tillworks.llm.decontamination import (
    ContainmentRule,
    detect_contamination,
    drop_contaminated,
)

rng = random.Random(2)
ITEMS = [
    (n, random_text(rng, size)) for n, size in enumerate([5, 9, 14, 20, 35, 70, 300])
]
ITEMS += [
    ITEMS[2],
    (None, random_text(rng, 12)),
    (20, None),
    (21, ""),
    (22, "too short"),
]


def pad_with_random_text(text, n_words=300):
    return f"{random_text(rng, n_words)} {text} {random_text(rng, n_words)}"


def item_excerpt(item_idx, start, end):
    return " ".join(ITEMS[item_idx][1].split()[start:end])


TEXTS = [
    *(pad_with_random_text(text) for _, text in ITEMS if text),
    pad_with_random_text(ITEMS[1][1], 30_000),
    pad_with_random_text("«" + ITEMS[3][1].upper().replace(" ", ",\n") + "»"),
    pad_with_random_text(item_excerpt(2, 0, 12)),
    pad_with_random_text(item_excerpt(2, 0, 11)),
    pad_with_random_text(item_excerpt(5, 0, 35))
    + " "
    + pad_with_random_text(item_excerpt(5, 35, 70)),
    f"{ITEMS[0][1]} {ITEMS[4][1]}",
    "Too short!",
    random_text(rng, 500),
]
ROWS = [*enumerate(TEXTS), *EDGE_CASE_ROWS, (None, ITEMS[0][1])]


def make_items_df(rows):
    return make_df(rows, "item_id bigint, text string")


def expected_matches(text, threshold):
    def to_shingles(text):
        return shingle_set(
            regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()), 5
        )

    doc_shingles = to_shingles(text)
    scores = {
        (n, len(to_shingles(item) & doc_shingles) / len(to_shingles(item)))
        for n, item in ITEMS
        if item
    }
    return sort_rows(match for match in scores if match[1] >= threshold)


@pytest.mark.parametrize(
    "rule",
    [
        ContainmentRule(),
        ContainmentRule(threshold=0.3),
        ContainmentRule(block_bytes=3000),
    ],
)
def test_detection_matches_brute_force(rule):
    expected = []
    for doc_id, text in ROWS:
        matches = expected_matches(text, rule.threshold)
        max_containment = max((containment for _, containment in matches), default=0)
        expected.append((doc_id, bool(matches), max_containment, matches))
    assert collect_sorted(
        detect_contamination(documents(ROWS), make_items_df(ITEMS), rule)
    ) == sort_rows(expected)
    assert 0.8 in [max_containment for _, _, max_containment, _ in expected]


@pytest.mark.parametrize("block_bytes", [3000, ContainmentRule.block_bytes])
def test_filter_keeps_clean_rows_unchanged(block_bytes):
    rule = dataclasses.replace(ContainmentRule(), block_bytes=block_bytes)
    clean_docs = documents(
        row for row in ROWS if not expected_matches(row[1], rule.threshold)
    )
    assert collect_sorted(
        drop_contaminated(documents(ROWS), make_items_df(ITEMS), rule)
    ) == collect_sorted(clean_docs)


def test_empty_tables_and_null_text_report_no_contamination():
    assert listed(detect_contamination(documents([]), make_items_df(ITEMS))) == []
    assert listed(
        detect_contamination(documents([(1, None)]), make_items_df(ITEMS))
    ) == [(1, False, 0, [])]
    assert listed(detect_contamination(documents(ROWS[:1]), make_items_df([]))) == [
        (0, False, 0, [])
    ]
