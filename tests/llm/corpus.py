"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.samples import make_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "place",
        "digest",
        "content",
        "matches",
        "count",
        "salt",
        "_salt",
        "part",
        "label",
    ),
    *(
        "score",
        "size",
        "shard",
        "node",
        "line",
        "lines",
        "rank",
        "keep",
        "sections",
        "draw",
    ),
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = (
    "ba",
    "ko",
    "ri",
    "ten",
    "mu",
    "sha",
    "lo",
    "vin",
    "ñe",
    "dra",
    "pü",
    "ex",
)


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


EDGE_CASE_ROWS = [
    (-9, None),
    (-8, ""),
    (-7, " \t\r\n\v\f"),
    (-6, "Twice the very same row, word for word"),
    (-6, "Twice the very same row, word for word"),
    (-5, "ÉCOLE İstanbul 東京 \N{WRAPPED PRESENT}\N{NO-BREAK SPACE}nul\0inside\x1fit"),
    (-4, random_text(random.Random(0), 40_000)),
    (-3, "".join(random_words(random.Random(1), 10_000))),
    (None, "a row that has lost its id on the way"),
    (None, None),
]


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    docs = make_df(rows, "doc_id bigint, text string")
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("untouched")))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted`, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def shingle_set(words: list[str], width: int) -> frozenset[tuple]:
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)
