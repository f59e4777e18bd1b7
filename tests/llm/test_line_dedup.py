import random
from functools import cache

import pytest
from pyspark.sql.functions import col, least, levenshtein, lit

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows
from tests.samples import make_df, listed, collect_sorted
from tillworks.llm import crowded_lines, line_dedup
from tillworks.llm.edit_distance import bounded_edit_distance
from tillworks.llm.line_dedup import dedup_lines

LETTERS = "ab é\N{WRAPPED PRESENT}"


def add_typos(rng, line, edits):
    """Apply up to `edits` random single-character edits to the line."""
    for _ in range(edits):
        pos = rng.randint(0, len(line))
        line = line[:pos] + rng.choice(["", *LETTERS]) + line[pos + rng.randint(0, 1) :]
    return line


@cache
def within(one, other, edits):
    while one and other and one[0] == other[0]:
        one, other = one[1:], other[1:]
    if not one or not other or not edits:
        return max(len(one), len(other)) <= edits
    return any(
        within(one[a:], other[b:], edits - 1) for a, b in ((1, 1), (1, 0), (0, 1))
    )


def reference_dedup(rows, max_edits, min_length):
    seen = set()
    for doc_id, text in rows:
        kept_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            candidates = [
                prev for prev in seen if min(len(prev), len(line)) >= min_length
            ]
            if line in seen:
                n_exact += 1
            elif line.strip() and any(
                within(prev, line, max_edits) for prev in candidates
            ):
                n_near += 1
            else:
                kept_lines.append(line)
            seen |= {line} if line.strip() else set()
        yield doc_id, "\n".join(kept_lines), text.count("\n") + 1, n_exact, n_near


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_bounded_edit_distance_matches_levenshtein_up_to_limit(limit):
    rng = random.Random(limit)
    lines = ["".join(rng.choices(LETTERS, k=size)) for size in [0, 1, 3, 9, 90] * 600]
    pairs = [(line, add_typos(rng, line, rng.randint(0, limit + 4))) for line in lines]
    a, b = col("a"), col("b")
    is_match = bounded_edit_distance(a, b, limit) == least(
        levenshtein(a, b), lit(limit + 1)
    )
    assert make_df(pairs, "a string, b string").filter(is_match).count() == len(pairs)


@pytest.mark.parametrize(
    ("max_edits", "min_length", "max_tiles"),
    [(1, 2, 999), (2, 8, 999), (3, 4, 999), (2, 8, 1)],
)
def test_line_dedup_matches_brute_force(max_edits, min_length, max_tiles, monkeypatch):
    monkeypatch.setattr(line_dedup, "_TILE_SIDE", 6)
    monkeypatch.setattr(line_dedup, "_MAX_TILES", max_tiles)
    monkeypatch.setattr(crowded_lines, "_FIRST_ROUND", 8)
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices(LETTERS, k=size)) for size in (0, 3, 8, 9, 20, 31, 75) * 2
    ]

    def generate_line():
        return add_typos(rng, rng.choice(base_lines), rng.randint(0, max_edits + 2))

    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randint(1, 8))))
        for n in range(90)
    ]
    deduped = dedup_lines(documents(rows), max_edits=max_edits, min_length=min_length)
    assert collect_sorted(deduped) == list(reference_dedup(rows, max_edits, min_length))


def test_templated_lines_avoid_all_pairs_comparison():
    # Comparing all pairs of these synthetic lines would take about a billion comparisons.
    rng, count = random.Random(7), 30_000
    template = "This page was printed for the holder of ticket"
    lines = [f"{template} {rng.randbytes(8).hex()}" for _ in range(count)]
    deduped = dedup_lines(documents(enumerate([*lines, f"{lines[5]}!", lines[9][2:]])))
    assert collect_sorted(deduped.filter("n_near_repeats > 0"), "doc_id") == [
        (count,),
        (count + 1,),
    ]


def test_edge_case_rows_keep_first_occurrences_and_drop_duplicates():
    long_line = EDGE_CASE_ROWS[6][1]
    null_id_text = EDGE_CASE_ROWS[8][1]
    row_with_duplicates = (
        1,
        f"x{long_line}x\n\n{null_id_text}!\n" + "again\n" * 20_000,
    )
    expected = [
        (n, text, 0 if text is None else text.count("\n") + 1, 0, 0)
        for n, text in EDGE_CASE_ROWS
    ]
    expected[8] = (None, "", 1, 0, 1)
    expected.append((1, f"\n{null_id_text}!\nagain\n", 20_004, 19_999, 1))
    assert collect_sorted(
        dedup_lines(documents([*EDGE_CASE_ROWS, row_with_duplicates]))
    ) == sort_rows(expected)


def test_empty_input_returns_no_lines():
    assert listed(dedup_lines(documents([]))) == []
