"""Brute-force reference implementations of the library's optimized algorithms."""

from collections.abc import Iterable


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, ignoring self-loops."""
    groups: dict = {}
    for src, dst in edges:
        if src != dst:
            merged = groups.get(src, {src}) | groups.get(dst, {dst})
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )
