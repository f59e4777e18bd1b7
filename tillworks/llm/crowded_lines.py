"""Find near-duplicate lines in skewed buckets of the segment index.

Lines generated from one template share whole segments, so even partitioning cannot separate them.
However, of any `max_edits` + 1 disjoint segments of a line, at least one is left unedited. These
lines are therefore indexed by all their short segments (q-grams), and each probes the index with
its rarest ones, where it differs from the template.

A line needs only one earlier match. It is compared with the lines that share a segment in rounds of
increasing size, and stops probing as soon as a match is found.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    least,
    length,
    lit,
    pmod,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.edit_distance import bounded_edit_distance, characters, code_points
from tillworks.llm.tiles import join_in_tiles, tile_counts
from tillworks.operators.joins import lookup
from tillworks.runtime import Materialiser

_PIECE_WIDTH = 4
_TILE_SIDE, _FIRST_ROUND, _GROWTH = 128, 32, 8


def find_skewed_near_duplicates(
    lines: DataFrame, max_edits: int, min_length: int, park: Materialiser
) -> DataFrame:
    """Return the `place` of each `line` within `max_edits` of a line with a lower `place`."""
    width = min(_PIECE_WIDTH, min_length // (max_edits + 1))
    encoded = lines.withColumn("points", code_points("line"))
    starts = explode(sequence(lit(0), length("line") - width))
    segments = park(
        encoded.withColumn("start", starts).select(
            "line_id", "start", _segment_key(width)
        )
    )
    key_counts = park(segments.groupBy("key").agg(F.count("*").alias("holders")))

    shifted_keys = array(
        *[_segment_key(width, shift) for shift in range(-max_edits, max_edits + 1)]
    )
    rarest = encoded.join(
        _select_rarest_segments(
            _join_on_key(segments, key_counts), max_edits + 1, width
        ),
        "line_id",
    )
    probes = park(rarest.select("line_id", explode(shifted_keys).alias("key")))
    probes = park(_join_on_key(probes, key_counts))

    is_duplicate = when(
        expr(
            f"b.place < a.place and abs(length(a.line) - length(b.line)) <= {max_edits}"
        ),
        bounded_edit_distance(col("a.line"), col("b.line"), max_edits) <= max_edits,
    )
    slot = pmod(xxhash64("key", "line_id"), col("holders"))
    matches = []
    slot_start = 0
    slot_end = _FIRST_ROUND
    while not probes.isEmpty():
        tiles = tile_counts(
            col("count"), least("holders", lit(slot_end)) - slot_start, _TILE_SIDE
        )
        probe_keys = park(
            probes.groupBy("key", "holders").count().select("key", "holders", *tiles)
        )
        probe_lines = _join_on_key(probes.drop("holders"), probe_keys).join(
            lines, "line_id"
        )
        candidates = _join_on_key(segments, probe_keys).filter(
            slot.between(slot_start, slot_end - 1)
        )
        candidates = candidates.join(lines, "line_id")
        duplicates = join_in_tiles(
            probe_lines, candidates, "key", "line_id", is_duplicate, "left_semi"
        )
        matches.append(park(duplicates.select("line_id", "place").distinct()))
        probes = park(
            probes.filter(col("holders") > slot_end).join(
                matches[-1], "line_id", "anti"
            )
        )
        slot_start = slot_end
        slot_end = _GROWTH * slot_end
    return reduce(DataFrame.union, matches).select("place")


def _segment_key(width: int, shift: int = 0) -> Column:
    start = col("start")
    return xxhash64(start + shift, characters(col("points"), start, width)).alias("key")


def _join_on_key(rows: DataFrame, table: DataFrame) -> DataFrame:
    return lookup(rows, table, "key", spread_by="line_id", how="inner")


def _select_rarest_segments(segments: DataFrame, count: int, width: int) -> DataFrame:
    """Select `count` rare, disjoint segments per line.

    Takes the rarest segments of each alignment (`start` modulo `width`), then picks the alignment
    whose most frequent selected segment is rarest.
    """
    rarest = F.slice(sort_array(collect_list(struct("holders", "start"))), 1, count)
    candidate = struct(
        reverse(col("rarest.holders")), col("rarest.start").alias("starts")
    )
    return (
        segments.groupBy("line_id", col("start") % width)
        .agg(rarest.alias("rarest"))
        .filter(size("rarest") == count)
        .groupBy("line_id")
        .agg(F.min(candidate).alias("best"))
        .select("line_id", explode("best.starts").alias("start"))
    )
