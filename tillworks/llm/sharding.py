"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

The method follows Ugander and Backstrom (WSDM 2013). Linked documents start evenly distributed.
Each round proposes moving them to the shard that holds most of their neighbours, and each shard
accepts the highest-gain moves that fit its remaining capacity. Unlinked documents are then used to
balance the shard sizes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    crc32,
    explode,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillworks.operators.joins import lookup
from tillworks.operators.ordering import with_running_sums
from tillworks.runtime import Materialiser, staging, store

# Bytes that a record occupies in a shard in addition to its text.
RECORD_OVERHEAD = 8

_EDGES_PER_SALT = 1000
# Moves are prioritised by gain class, with ties broken by hash bucket.
_GAIN_CLASSES, _LOTS = 64, 4096


@dataclass(frozen=True)
class LabelPropagationConfig:
    """Balance and convergence settings for label propagation.

    No shard exceeds the mean size by more than the fraction `slack` plus one document, so oversized
    groups are split. Iteration stops when a round reduces the edge cut by less than the fraction
    `tolerance` of all links. If nearly all documents have links, the slack is the only spare
    capacity for moves: increase `slack` or `max_rounds`.
    """

    slack: float = 0.01
    max_rounds: int = 10
    tolerance: float = 0.01


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    links: DataFrame | None = None,
    config: LabelPropagationConfig = LabelPropagationConfig(),
) -> DataFrame:
    """Assign each row a `shard` and a `slot` in it. Both are zero-based and slots are contiguous.

    `links` has two id columns. By default each text is linked to its first exact duplicate. Also
    returns `doc_id`, `size` (UTF-8 bytes plus `RECORD_OVERHEAD`) and `text_crc32`.

    Null text is treated as empty. Rows that share a linked id get the same shard and separate
    slots. Rows with a null id have no links. Duplicate links, self-loops and links to unknown ids
    have no effect.
    """
    indexed_docs = docs.select(
        "doc_id", "text", monotonically_increasing_id().alias("row")
    )
    with staging(docs.sparkSession, release_shuffles=True) as materialise:
        return store(
            _assign_shard_slots(
                indexed_docs, n_shards, links, materialise, config
            ).drop("row")
        )


def write_shards(
    docs: DataFrame,
    n_shards: int,
    output_path: str,
    links: DataFrame | None = None,
    config: LabelPropagationConfig = LabelPropagationConfig(),
) -> None:
    """Shard rows as in `shard_documents` and write them as Parquet under `output_path/shard=<n>`.

    Multiple tasks can write a shard, so it can be any size; reading its files by part number gives
    slot order. Input columns are preserved, except any already named `shard` or `slot`. Empty
    shards get no directory. `output_path` must not exist yet.
    """
    record = struct("*").dropFields("shard", "slot").alias("record")
    with staging(docs.sparkSession, release_shuffles=True) as materialise:
        # Ids may be null or duplicated, so use a materialised row id as the join key.
        records = materialise(
            docs.select(record, monotonically_increasing_id().alias("row"))
        )
        indexed_docs = records.select("record.doc_id", "record.text", "row")
        assignments = materialise(
            _assign_shard_slots(
                indexed_docs, n_shards, links, materialise, config
            ).select("row", "shard", "slot")
        )
        sharded_docs = records.join(assignments, "row").select(
            "record.*", "shard", "slot"
        )
        sorted_docs = sharded_docs.repartitionByRange(
            "shard", "slot"
        ).sortWithinPartitions("shard", "slot")
        sorted_docs.write.parquet(output_path, partitionBy="shard")


def _assign_shard_slots(
    indexed_docs: DataFrame,
    n_shards: int,
    links: DataFrame | None,
    park: Materialiser,
    config: LabelPropagationConfig,
) -> DataFrame:
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    text_bytes = coalesce("text", lit("")).cast("binary")
    rows = park(
        indexed_docs.select(
            "doc_id",
            (length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            unhex(sha2(text_bytes, 256)).alias("digest"),
            "row",
        )
    )
    edges, degrees = _build_salted_edges(
        _links_to_first_copy(rows, park) if links is None else links, park
    )
    total_size = rows.agg(F.sum("size")).first()[0] or 0
    doc_sizes = rows.groupBy("doc_id").agg(F.sum("size").alias("size"))
    nodes = park(doc_sizes.join(degrees, "doc_id"))
    linked_size, total_degree = (
        value or 0 for value in nodes.groupBy().sum("size", "degree").first()
    )

    assignments = park(
        _water_fill_shards(nodes, ["doc_id"], [0] * n_shards, linked_size)
    )
    capacity = total_size / n_shards * (1 + config.slack)
    min_gain = config.tolerance * total_degree / 2
    assignments = _propagate_labels(
        assignments, edges, n_shards, capacity, config.max_rounds, min_gain, park
    )

    rows = park(
        rows.drop("digest").join(
            assignments.select("doc_id", "shard"), "doc_id", "left"
        )
    )
    order = ["doc_id", "text_crc32", "row"]
    unlinked_rows = rows.filter("shard is null").drop("shard")
    unlinked_assignments = _water_fill_shards(
        unlinked_rows,
        order,
        _collect_shard_loads(assignments, n_shards),
        total_size - linked_size,
    )
    all_assignments = park(
        rows.filter("shard is not null").unionByName(unlinked_assignments)
    )
    ranked = with_running_sums(
        all_assignments, _random_sort_keys(order), ["shard"], count=lit(1)
    )
    slot = (col("running_count") - 1).alias("slot")
    return ranked.select("doc_id", "size", "text_crc32", "shard", slot, "row")


def _links_to_first_copy(rows: DataFrame, park: Materialiser) -> DataFrame:
    first_id = F.min("doc_id").alias("first")
    copy_count = F.count("*").alias("copies")
    groups = rows.groupBy("digest").agg(first_id, copy_count)
    duplicate_groups = park(groups.filter("copies > 1"))
    return lookup(
        rows, duplicate_groups, "digest", spread_by="doc_id", how="inner"
    ).select("doc_id", "first")


def _salt_count(degree: Column) -> Column:
    return ceil(degree / _EDGES_PER_SALT)


def _build_salted_edges(
    links: DataFrame, park: Materialiser
) -> tuple[DataFrame, DataFrame]:
    """Return bidirectional edges, salted to reduce skew from hubs, and each document's degree."""
    directed_edges = [
        expr(f"struct({src} as doc_id, {dst} as neighbour)")
        for src, dst in ("ab", "ba")
    ]
    edges = park(
        links.toDF("a", "b")
        .filter("a != b")
        .select(inline(array(*directed_edges)))
        .distinct()
    )
    degrees = park(edges.groupBy("neighbour").agg(F.count("*").alias("degree")))
    salt = pmod(xxhash64("neighbour", "doc_id"), _salt_count(col("degree"))).alias(
        "salt"
    )
    salted_edges = lookup(edges, degrees, "neighbour", spread_by="doc_id").select(
        *edges.columns, salt
    )
    return park(salted_edges), degrees.toDF("doc_id", "degree")


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    n_shards: int,
    capacity: float,
    max_rounds: int,
    min_gain: float,
    park: Materialiser,
) -> DataFrame:
    for round_index in range(max_rounds):
        free_capacity = lit(
            [capacity - load for load in _collect_shard_loads(assignments, n_shards)]
        )
        proposals = park(_propose_moves(assignments, edges, free_capacity, round_index))
        quotas = _compute_move_quotas(proposals, free_capacity)
        # Two neighbours moving simultaneously would just swap shards. To avoid oscillation, each
        # round moves documents towards either lower or higher ids, whichever gains more.
        gain, downward = max(
            (
                sum(quota.gain for quota in quotas if quota.downward == direction),
                direction,
            )
            for direction in (False, True)
        )
        cutoff_by_shard = {
            quota.target: quota.last for quota in quotas if quota.downward == downward
        }
        priority_cutoff = get(
            lit([cutoff_by_shard.get(shard, -1) for shard in range(n_shards)]), "target"
        )
        should_move = (col("downward") == downward) & (col("turn") <= priority_cutoff)
        shard = when(should_move, col("target")).otherwise(col("shard"))
        assignments = proposals.select("doc_id", "size", "degree", shard.alias("shard"))
        if gain <= min_gain:
            break
    return assignments


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, free_capacity: Column, seed: int
) -> DataFrame:
    """Return each document's best `target`, edge cut reduction (`gain`) and priority (`turn`)."""
    neighbours = assignments.select(
        col("doc_id").alias("neighbour"),
        col("shard").alias("target"),
        explode(sequence(lit(0), _salt_count(col("degree")) - 1)).alias("salt"),
    )
    votes = (
        edges.join(neighbours, ["neighbour", "salt"])
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"), F.min("neighbour").alias("lowest"))
    )
    target = col("target")
    is_current_shard = col("target") == col("shard")
    candidate = struct((-col("votes")).alias("rank"), "lowest", "target", "votes")
    gain = col("best.votes") - coalesce("home", lit(0))
    hash_bucket = pmod(xxhash64("doc_id", lit(seed)), lit(_LOTS))
    return (
        assignments.join(votes, "doc_id", "left")
        .groupBy(*assignments.columns)
        .agg(
            F.max(when(is_current_shard, col("votes"))).alias("home"),
            F.min(
                when(
                    ~is_current_shard & (get(free_capacity, target) >= col("size")),
                    candidate,
                )
            ).alias("best"),
        )
        .select(
            *assignments.columns,
            "best.target",
            gain.alias("gain"),
            (col("best.lowest") < col("doc_id")).alias("downward"),
            (greatest(_GAIN_CLASSES - gain, lit(0)) * _LOTS + hash_bucket).alias(
                "turn"
            ),
        )
    )


def _compute_move_quotas(proposals: DataFrame, free_capacity: Column) -> list:
    """Return the priority cutoff (`last`) that fits and its total `gain`, per shard and direction."""
    priority_window = Window.partitionBy("target", "downward").orderBy("turn")
    return (
        proposals.filter("gain > 0")
        .groupBy("target", "downward", "turn")
        .agg(F.sum("size").alias("size"), F.sum("gain").alias("gain"))
        .withColumn(
            "fits", F.sum("size").over(priority_window) <= get(free_capacity, "target")
        )
        .filter("fits")
        .groupBy("target", "downward")
        .agg(F.max("turn").alias("last"), F.sum("gain").alias("gain"))
        .collect()
    )


def _collect_shard_loads(assignments: DataFrame, n_shards: int) -> list[int]:
    loads = dict(assignments.groupBy("shard").sum("size").collect())
    return [loads.get(shard, 0) for shard in range(n_shards)]


def _random_sort_keys(order: Sequence[str]) -> list[Column | str]:
    return [xxhash64("doc_id"), *order]


def _water_fill_shards(
    rows: DataFrame, order: Sequence[str], loads: Sequence[int], total_size: int
) -> DataFrame:
    """Assign rows whose sizes sum to `total_size` so the least-loaded shards reach equal load."""
    target_load = min(
        (cumulative_load + total_size) / count
        for count, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    upper_bounds = list(accumulate(max(target_load - load, 0.0) for load in loads))
    with_running_size = with_running_sums(
        rows, _random_sort_keys(order), size=col("size")
    )
    midpoint = col("running_size") - col("size") / 2

    def binary_search_step(shard: Column, step: Column) -> Column:
        exceeds_bound = get(lit(upper_bounds), shard + step - 1) < midpoint
        return when(exceeds_bound, shard + step).otherwise(shard)

    steps = lit([1 << bit for bit in reversed(range(len(loads).bit_length()))])
    return with_running_size.select(
        *rows.columns, aggregate(steps, lit(0), binary_search_step).alias("shard")
    )
