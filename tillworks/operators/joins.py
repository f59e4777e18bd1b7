"""Join utilities that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_size,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from tillworks.runtime import checkpoint, shuffle_partitions, store

# Number of most frequent keys to salt, so no unsalted key holds more than 0.1% of the rows.
HOT_KEYS = 1000
# Salts hash to arbitrary partitions, so an even distribution takes several salts per partition.
_SALTS_PER_PARTITION = 8
_KEY_RANGES = 64
_USE_LEVELS_PER_OCTAVE = 8


def join_matching_nulls(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left-sided equi-join, keeping one copy of each join key."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "left",
    match_nulls: bool = False,
    in_place: bool = False,
    uses: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table that has one row per key.

    The table is broadcast if its measured size is within `spark.sql.autoBroadcastJoinThreshold`.
    Otherwise hot keys are salted across all partitions using `spread_by`, a high-cardinality
    column, and only their lookup rows are replicated. Both inputs may be scanned twice, so pass
    stored or checkpointed DataFrames.

    With `in_place`, the most frequently used rows of a larger table are still broadcast, up to the
    same threshold. Only rows with other keys are shuffled, at the cost of one more scan of `rows`.

    `uses` is the `count_key_frequencies` result for `rows`. Derive it from existing aggregates to
    save a scan. It affects only how rows are distributed, never the result.
    """
    join = join_matching_nulls if match_nulls else DataFrame.join
    if fits_broadcast(table):
        return join(rows, broadcast(table), [key], how).drop("_salt")
    if uses is None:
        uses = count_key_frequencies(rows, key)
    if not in_place or get_broadcast_threshold(rows.sparkSession) <= 0:
        salted = _salt_hot_keys(rows, table, key, spread_by, uses)
        return join(*salted, [key, "_salt"], how).drop("_salt")
    if not match_nulls:
        table = table.filter(col(key).isNotNull())
    hot_table, cold_table, uses = _split_by_key_frequency(table, key, uses)
    remaining_rows = join(rows, broadcast(hot_table.select(key)), [key], "left_anti")
    return join(rows, broadcast(hot_table), [key], "inner").unionByName(
        lookup(
            remaining_rows,
            cold_table,
            key,
            spread_by=spread_by,
            how=how,
            match_nulls=match_nulls,
            uses=uses,
        )
    )


def count_key_frequencies(
    rows: DataFrame, key: str, weight: str | None = None
) -> DataFrame:
    """Return key frequencies as `_uses` per `_hash`: the row count, or the sum of `weight`."""
    frequency = F.sum(weight) if weight else F.count("*")
    return rows.groupBy(xxhash64(key).alias("_hash")).agg(frequency.alias("_uses"))


def in_key_range(other: DataFrame, key: str) -> Column:
    """Build a predicate that checks `key` is between its minimum and maximum in `other`.

    Ids increase over time, so filtering on this before a join lets the scan skip most older files.
    """
    min_key, max_key = other.agg(F.min(key), F.max(key)).first()
    return lit(False) if min_key is None else col(key).between(min_key, max_key)


def key_pruning_filter(other: DataFrame, key: str) -> Column:
    """Build a predicate matching every integer or null `key` in `other`, with few false positives.

    It uses a bounded number of ranges, as narrow as that bound allows, so a scan can skip files
    and pages using their statistics even if a few keys are outliers.
    """
    shifts = range(0, 64, 6)
    count_exprs = [
        approx_count_distinct(shiftright(key, shift), 0.2) for shift in shifts
    ]
    bucket_counts = other.agg(*count_exprs).first()
    shift = next(
        shift for shift, count in zip(shifts, bucket_counts) if count <= _KEY_RANGES
    )
    ranges = other.groupBy(shiftright(key, shift)).agg(F.min(key), F.max(key)).collect()
    key_col = col(key)
    predicates = [
        key_col.isNull() if bucket is None else key_col.between(*bounds)
        for bucket, *bounds in ranges
    ]
    return reduce(or_, predicates, lit(False))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the table's uncompressed size is within the session's broadcast threshold."""
    threshold = get_broadcast_threshold(table.sparkSession)
    return (
        threshold >= 0
        and (table.agg(F.sum(_row_bytes(table))).first()[0] or 0) <= threshold
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    **aggregates: tuple[str, Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a group to one partition.

    Each aggregate is given as `name=(function, input)`, where function is 'min', 'max' or 'sum'.
    Partial aggregates are computed per salt, combined per group, and joined back on the keys and
    salt. `rows` is scanned twice.
    """
    salted = rows.withColumn("_salt", _salt(spread_by, lit(_salt_count(rows))))
    partials = salted.groupBy(*keys, "_salt").agg(
        *[
            call_function(function, column).alias(name)
            for name, (function, column) in aggregates.items()
        ]
    )
    group_window = Window.partitionBy(*keys)
    combined = partials.withColumns(
        {
            name: call_function(spec[0], name).over(group_window)
            for name, spec in aggregates.items()
        }
    )
    return join_matching_nulls(salted, combined, [*keys, "_salt"]).drop("_salt")


def _row_bytes(table: DataFrame) -> Column:
    row_bytes = lit(8 * (len(table.columns) + 1))
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += 8 * coalesce(array_size(field.name), lit(0))
    return row_bytes


def _split_by_key_frequency(
    table: DataFrame, key: str, uses: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a large table into the most frequently used rows that fit a broadcast, and the rest.

    Also returns the frequencies of all keys outside the broadcast. These include keys missing from
    the table, since an unmatched key can still be hot.
    """
    # Frequency buckets are logarithmic, so there are a few hundred at most.
    frequency_bucket = coalesce(floor(log2("_uses") * _USE_LEVELS_PER_OCTAVE), lit(-1))
    hashed_table = table.withColumns({"_hash": xxhash64(key), "_listed": lit(True)})
    with_frequencies = hashed_table.join(uses, "_hash", "full").fillna(
        {"_listed": False}
    )
    bucketed = store(with_frequencies.withColumn("_level", frequency_bucket))
    bytes_by_bucket = (
        bucketed.filter("_listed").groupBy("_level").agg(F.sum(_row_bytes(table)))
    )
    sizes = sorted(bytes_by_bucket.collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in sizes)
    threshold = get_broadcast_threshold(table.sparkSession)
    broadcast_buckets = [
        bucket
        for (bucket, _), total in zip(sizes, cumulative_sizes)
        if total <= threshold
    ]
    is_frequent = col("_listed") & col("_level").isin(broadcast_buckets)
    remaining = bucketed.filter(~is_frequent)
    return (
        bucketed.filter(is_frequent).select(*table.columns),
        remaining.filter("_listed").select(*table.columns),
        remaining.filter("_uses > 0").select(*uses.columns),
    )


def _salt_count(rows: DataFrame) -> int:
    return _SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)


def _salt(spread_by: str, n_salts: Column) -> Column:
    return pmod(xxhash64(spread_by), n_salts).cast("int")


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, uses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    # Using key hashes bounds the broadcast size regardless of key length. Each key gets salts in
    # proportion to its row count. A hash shared by two table rows may appear in `uses` twice.
    share = col("_uses") / F.sum("_uses").over(Window.partitionBy())
    salts_per_key = ceil(share * _salt_count(rows)).cast("int")
    top_frequencies = uses.orderBy(desc("_uses"), "_hash").limit(HOT_KEYS).distinct()
    hot_keys = checkpoint(
        top_frequencies.select(col("_hash").alias("_hot"), salts_per_key.alias("_ways"))
    )
    n_salts = coalesce("_ways", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(broadcast(hot_keys), xxhash64(key) == col("_hot"), "left")
        return joined.withColumn("_salt", salt).drop("_hot", "_ways")

    all_salts = explode(sequence(lit(0), n_salts - 1))
    return add_salt(rows, _salt(spread_by, n_salts)), add_salt(table, all_salts)
