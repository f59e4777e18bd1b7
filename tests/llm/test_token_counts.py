import random
import re

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text
from tests.samples import make_df, listed, collect_sorted
from tillworks.llm.piece_model import resolve_tokenizer_path
from tillworks.llm.queries import RANK_FILE
from tillworks.llm.token_counts import RankTokenizer, count_field_tokens, count_tokens

SECTIONED_DOC_SCHEMA = (
    "doc_id bigint, text string, spans array<struct<name string, start int, end int>>"
)


@pytest.fixture(scope="module")
def tokenizer():
    return RankTokenizer(RANK_FILE)


@pytest.fixture(scope="module")
def plain_counts():
    """Return a reference token counter that uses Hugging Face offsets for the same vocabulary."""
    hf_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens, hf_tokenizer.post_processor = True, None

    def compute_counts(doc_id, text, sections, rule="middle"):
        encoding = hf_tokenizer.encode(text or "", add_special_tokens=False)
        spans = [range(*span) for span in encoding.offsets]
        anchors = [
            span[{"first": 0, "middle": (len(span) - 1) // 2, "last": -1}[rule]]
            for span in spans
        ]
        boundaries = [
            pos for _, start, end in sections if start < end for pos in (start, end)
        ]
        return (
            doc_id,
            len(spans),
            sum(any(pos in span[1:] for pos in boundaries) for span in spans),
            sum(
                not any(start <= pos < end for _, start, end in sections)
                for pos in anchors
            ),
            [
                (name, a, b, sum(a <= pos < b for pos in anchors))
                for name, a, b in sections
            ],
        )

    return compute_counts


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_random_section_counts_match_reference(tokenizer, plain_counts, rule):
    rng, rows = random.Random(10), []
    for doc_id in range(100):
        text = (
            random_text(rng, rng.randint(0, 30))
            + " 東京\N{WRAPPED PRESENT} <|endoftext|>"
        )
        bounds = [
            sorted(rng.choices(range(len(text) + 1), k=2)) for _ in range(doc_id % 5)
        ]
        rows.append(
            (doc_id, text, [(f"part {n}", *pair) for n, pair in enumerate(bounds)])
        )
    result_df = count_tokens(
        make_df(rows, SECTIONED_DOC_SCHEMA), tokenizer, col("spans"), rule
    )
    assert collect_sorted(result_df) == [plain_counts(*row, rule) for row in rows]


def test_per_line_counts_match_reference_for_edge_cases(tokenizer, plain_counts):
    def get_line_sections(text):
        matches = re.finditer("[^\n]*\n|[^\n]+", text or "")
        return [(str(line_no), *line.span()) for line_no, line in enumerate(matches, 1)]

    rows = [*EDGE_CASE_ROWS, (1, "título\n\n\nbody\n")]
    expected = sort_rows(
        plain_counts(doc_id, text, get_line_sections(text)) for doc_id, text in rows
    )
    assert collect_sorted(count_tokens(documents(rows), tokenizer)) == expected


def test_invalid_sections_are_clamped_or_empty(tokenizer):
    sections = [
        ("wide", -5, 99),
        ("reversed", 4, 2),
        (None, None, 3),
        ("open", 1, None),
        None,
    ]
    docs_df = make_df(
        [(1, "one two", sections), (2, "one two", None)], SECTIONED_DOC_SCHEMA
    )
    expected = [
        ("wide", 0, 7, 2),
        ("reversed", 4, 4, 0),
        (None, 0, 0, 0),
        ("open", 1, 1, 0),
    ]
    assert collect_sorted(count_tokens(docs_df, tokenizer, col("spans"))) == [
        (1, 2, 0, 0, [*expected, (None, 0, 0, 0)]),
        (2, 2, 0, 2, []),
    ]


def test_token_spanning_two_fields_is_assigned_by_largest_overlap(tokenizer):
    schema = "doc_id bigint, text string, spans string, x int"
    records_df = make_df([(1, "in", "formation", None)], schema)
    result_df = count_field_tokens(
        records_df, ["text", "spans", "x"], tokenizer, separator=""
    )
    sections = [("text", 0, 2, 0), ("spans", 2, 11, 1), ("x", 11, 11, 0)]
    assert listed(result_df) == [(1, 1, 1, 0, sections)]


def test_tokenizes_a_million_consecutive_spaces(tokenizer):
    assert tokenizer.token_sizes("a" + " " * 1_000_001 + "b").tolist() == [
        1
    ] * 1_000_001 + [2]


def test_empty_input_returns_no_counts(tokenizer):
    assert listed(count_tokens(documents([]), tokenizer)) == []
