import random
import re
import unicodedata
from collections import Counter
from itertools import combinations

from tests.brute_force import components, within_one_edit
from tests.samples import (
    EDGE_CASE_NAMES,
    make_fact_df,
    make_df,
    make_products_df,
    collect_sorted,
)
from tillworks import schemas
from tillworks.operators.matching import product_name_groups, supplier_duplicate_groups


def group_names(names):
    return product_name_groups(make_df([(name,) for name in names], "producto string"))


def test_name_groups_match_brute_force_comparison():
    # Generate names from a small alphabet to produce many near-duplicates and anagrams.
    rng = random.Random(5)
    alphabet = "abAñ12 \N{WRAPPED PRESENT}"
    names = ["".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(500)]
    counts = Counter(name for name in names + EDGE_CASE_NAMES if name and name.split())
    normalized = {
        name: " ".join(unicodedata.normalize("NFC", name).lower().split())
        for name in counts
    }
    root_by_name = components(
        (a, b)
        for a, b in combinations(counts, 2)
        if re.findall("[0-9]", a) == re.findall("[0-9]", b)
        and within_one_edit(normalized[a], normalized[b])
    )
    expected = []
    for name, count in counts.items():
        group = [
            other
            for other in counts
            if root_by_name.get(other, other) == root_by_name.get(name, name)
        ]
        expected.append(
            (name, count, min(group, key=lambda x: (-counts[x], x)), len(group))
        )
    assert collect_sorted(group_names(names + EDGE_CASE_NAMES)) == sorted(expected)


def test_long_names_are_compared_without_truncation():
    prefix = "".join(random.Random(6).choices("abcdefgh", k=60_000))
    names = [
        prefix + "xy",
        prefix + "xz",
        prefix[1:] + "xy",
        prefix + "qq",
        "a" * 30_000,
        "a" * 30_001,
    ]
    group_sizes = dict(collect_sorted(group_names(names), "producto", "group_size"))
    assert [group_sizes[name] for name in names] == [3, 3, 3, 1, 2, 2]


def test_suppliers_match_transitively_by_name_or_phone():
    # Synthetic supplier names and phone numbers.
    suppliers = [
        (1, "Sol", "Norte", "000-1"),
        (2, " SOL ", "Sur", "000-2"),
        (3, "Luna", None, "(000) 2"),
        (4, "Sól", None, "s/n"),
        (5, "", None, ""),
        (6, "0001", None, None),
        (7, " ", None, "s/n"),
    ]
    products_df = make_products_df(
        [(1, "a", "Misc", 1), (2, "b", "Misc", 3), (3, "c", "Misc", 9)]
    )
    fact_df = make_fact_df(("2024-01-01", key, key) for key in (1, 2, 3))
    groups_df = supplier_duplicate_groups(
        fact_df, products_df, make_df(suppliers, schemas.SUPPLIERS)
    )
    singletons = [(key, key, 1, 0) for key in (4, 5, 6, 7)]
    assert collect_sorted(groups_df) == [
        (1, 1, 3, 3),
        (2, 1, 3, 3),
        (3, 1, 3, 3),
        *singletons,
    ]
