"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Near duplicates are found with Pass-Join (Li et al., VLDB 2011). Each line is split into
`max_edits` + 1 segments, so at least one is unedited. Segments are indexed by line length, segment
number and content. Each line probes the index with the few substrings that could match a segment
of an equal-length or slightly shorter line. Candidate pairs are verified by edit distance.

Exact duplicates are removed first, and candidates are generated from hashes, so text is fetched
only for candidate lines. Skewed buckets too large for pairwise comparison are handled separately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillworks.llm.crowded_lines import find_skewed_near_duplicates
from tillworks.llm.edit_distance import bounded_edit_distance, characters, code_points
from tillworks.llm.tiles import join_in_tiles, tile_counts
from tillworks.runtime import Materialiser, staging, store

_TILE_SIDE = 128
# A bucket that needs more tiles than this is treated as skewed.
_MAX_TILES = 16
_LAST_ID = (1 << 63) - 1
_DOCUMENT = ("rank", "text_hash")


def dedup_lines(
    docs: DataFrame, *, max_edits: int = 2, min_length: int = 20
) -> DataFrame:
    """Drop each line within `max_edits` of an earlier one, ordered by id and then line number.

    Text is split on line feeds, and an edit inserts, deletes or replaces one character. The earlier
    line counts even if it is dropped itself. Lines shorter than `min_length` are only matched
    exactly, since a few edits can change their meaning. Blank lines are always kept.

    Returns per row `doc_id`, the deduplicated `text`, the original `n_lines`, `n_exact_repeats` and
    `n_near_repeats`. Null text stays null and has no lines. Null ids sort last. Rows with the same
    id and text are treated as one document and get the same result; other ties on id are broken by
    text hash.
    """
    if not 0 <= max_edits < min_length:
        raise ValueError("max_edits must be at least 0 and less than min_length.")
    keyed_docs = docs.select(
        "doc_id",
        "text",
        coalesce(col("doc_id").cast("long"), lit(_LAST_ID)).alias("rank"),
        xxhash64("text").alias("text_hash"),
    )
    with staging(docs.sparkSession, release_shuffles=True) as materialise:
        first_occurrences = materialise(
            _find_first_occurrences(keyed_docs, max_edits, min_length)
        )
        near_duplicates = _find_near_duplicates(
            first_occurrences, keyed_docs, max_edits, min_length, materialise
        )
        line_flags = first_occurrences.select(
            "place.*", lit(False).alias("is_near")
        ).unionByName(near_duplicates.select("place.*", lit(True).alias("is_near")))
        line_no = col("line_no")
        is_near = col("is_near")
        line_nos_by_doc = store(
            line_flags.groupBy(*_DOCUMENT).agg(
                collect_list(when(~is_near, line_no)).alias("firsts"),
                collect_list(when(is_near, line_no)).alias("near"),
            )
        )
    return _rebuild_documents(keyed_docs.join(line_nos_by_doc, list(_DOCUMENT), "left"))


def _split_lines(text: str) -> Column:
    return split(text, "\n")


def _is_blank(line: Column) -> Column:
    return btrim(line, lit(" \t\v\f\r")) == ""


def _segment_probes(max_edits: int) -> list[tuple[int, int, int]]:
    """Return the index probes as (length difference, segment number, position shift) tuples.

    Some unedited segment i has at most i edits before it and `max_edits` - i after it. The first
    `max_edits` + 1 probes are a line's own segments, which serve as its index keys.
    """
    segments = range(max_edits + 1)
    own_probes = [(0, segment, 0) for segment in segments]
    probes = [
        (length_diff, segment, shift)
        for length_diff in segments
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return own_probes + [probe for probe in probes if probe not in own_probes]


def _find_first_occurrences(
    keyed_docs: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return each distinct line's `line_id`, first position (`place`) and probe `keys`."""
    points = col("points")
    length = shiftright(F.length("points"), 2)

    def build_probe_key(length_diff: int, segment: int, shift: int) -> Column:
        other_length = length - length_diff
        start, end = (
            (other_length * boundary / (max_edits + 1)).cast("int")
            for boundary in (segment, segment + 1)
        )
        return xxhash64(
            other_length, lit(segment), characters(points, start + shift, end - start)
        )

    position = struct(*_DOCUMENT, "line_no").alias("place")
    keys = when(
        length >= min_length,
        array(*[build_probe_key(*probe) for probe in _segment_probes(max_edits)]),
    )
    return (
        keyed_docs.select(
            *_DOCUMENT, posexplode(_split_lines("text")).alias("line_no", "line")
        )
        .filter(~_is_blank(col("line")))
        .withColumn("points", code_points("line"))
        .select(
            unhex(sha2("line", 256)).alias("digest"),
            struct(position, keys.alias("keys")).alias("occurrence"),
        )
        .groupBy("digest")
        .agg(F.min("occurrence").alias("first"))
        .select(monotonically_increasing_id().alias("line_id"), "first.*")
    )


def _find_near_duplicates(
    first_occurrences: DataFrame,
    keyed_docs: DataFrame,
    max_edits: int,
    min_length: int,
    park: Materialiser,
) -> DataFrame:
    """Return the position (`place`) of each distinct line within `max_edits` of an earlier one."""
    entries = first_occurrences.select(
        "line_id", posexplode("keys").alias("probe", "key")
    ).select("line_id", "key", (col("probe") <= max_edits).alias("is_indexed"))
    n_indexed = col("indexed")
    n_probing = col("probing")
    shared_keys = park(
        entries.groupBy("key")
        .agg(count_if("is_indexed").alias("indexed"), count("*").alias("probing"))
        .filter((n_indexed > 0) & (n_probing > 1))
        .select("key", *tile_counts(n_indexed, n_probing, _TILE_SIDE))
    )
    candidates = park(
        entries.join(shared_keys.hint("shuffle_hash"), "key")
        .groupBy("line_id")
        .agg(collect_list(struct("is_indexed", *shared_keys.columns)).alias("entries"))
        .join(first_occurrences.select("line_id", "place"), "line_id")
    )
    lines = park(_with_text(candidates, keyed_docs)).select(
        "line_id", "place", "line", F.length("line").alias("length"), inline("entries")
    )
    is_near = when(
        expr("a.length < b.length or a.length = b.length and a.line_id < b.line_id"),
        bounded_edit_distance(col("a.line"), col("b.line"), max_edits) <= max_edits,
    )
    is_skewed = col("tile_rows").cast("long") * col("tile_columns") > _MAX_TILES
    regular_lines = lines.filter(~is_skewed)
    skewed_lines = lines.filter(is_skewed)
    matched_pairs = join_in_tiles(
        regular_lines.filter("is_indexed"), regular_lines, "key", "line_id", is_near
    )
    positions = matched_pairs.select(greatest("a.place", "b.place").alias("place"))
    if not skewed_lines.isEmpty():
        skewed_lines = park(skewed_lines.select("line_id", "place", "line").distinct())
        positions = positions.union(
            find_skewed_near_duplicates(skewed_lines, max_edits, min_length, park)
        )
    return positions.distinct()


def _with_text(candidates: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    candidates_by_doc = candidates.groupBy(
        *[f"place.{name}" for name in _DOCUMENT]
    ).agg(collect_list(struct(*candidates.columns)).alias("wanted"))
    return (
        keyed_docs.drop("doc_id")
        .join(candidates_by_doc.hint("shuffle_hash"), list(_DOCUMENT))
        .dropDuplicates(list(_DOCUMENT))
        .select(_split_lines("text").alias("lines"), "wanted")
        .select("lines", inline("wanted"))
        .select(*candidates.columns, col("lines")[col("place.line_no")].alias("line"))
    )


def _rebuild_documents(annotated_docs: DataFrame) -> DataFrame:
    empty_array = array().cast("array<int>")
    lines = col("lines")
    first_line_nos = coalesce("firsts", empty_array)
    near_line_nos = coalesce("near", empty_array)
    blank_line_nos = array_compact(
        transform(lines, lambda line, line_no: when(_is_blank(line), line_no))
    )
    retained_line_nos = sort_array(
        concat("blank", array_except(first_line_nos, near_line_nos))
    )
    n_lines, n_blank = (
        coalesce(array_size(name), lit(0)) for name in ("lines", "blank")
    )
    return (
        annotated_docs.withColumn("lines", _split_lines("text"))
        .withColumn("blank", blank_line_nos)
        .select(
            "doc_id",
            array_join(
                transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
            ).alias("text"),
            n_lines.cast("long").alias("n_lines"),
            (n_lines - n_blank - size(first_line_nos))
            .cast("long")
            .alias("n_exact_repeats"),
            size(near_line_nos).cast("long").alias("n_near_repeats"),
        )
    )
