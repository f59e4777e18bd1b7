"""Deduplicate, cast and validate raw till records to produce clean sales.

Step order matters: sales are deduplicated before invalid rows are dropped, so a later valid
duplicate never replaces an invalid first occurrence. "First" means the lowest `secuencia`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    broadcast,
    col,
    count,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillworks.functions import bitsets
from tillworks.functions.calendar import calendar_parts
from tillworks.functions.parsing import parse_money, parse_quantity, parse_time
from tillworks.operators.joins import get_broadcast_threshold, fits_broadcast
from tillworks.runtime import Materialiser, checkpoint

PARSERS = {
    "fecha_hora": parse_time,
    "precio_unit": parse_money,
    "cantidad": parse_quantity,
    "total": parse_money,
}

# Rejection reasons that indicate a faulty till rather than a void sale. Not allowed in a strict load.
UNREADABLE = ("bad_time", "bad_quantity")

_BYTES_PER_FILTER_WORD = 24


def dedupe_first(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] = ("secuencia",),
) -> DataFrame:
    """Keep the first row per key, treating null keys as equal.

    Spark also applies the one-row-per-key limit before the shuffle, so each input task emits a
    record only once, however many times a stuck till resends it.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_copy_no", row_number)
        .filter(col("_copy_no") == 1)
        .drop("_copy_no")
    )


def coerce_types(raw: DataFrame) -> DataFrame:
    """Parse time, price, quantity and total into typed columns; unparseable values become null."""
    return raw.withColumns(
        {name: parse(col(name).cast("string")) for name, parse in PARSERS.items()}
    )


def drop_null_financials(typed: DataFrame) -> DataFrame:
    """Drop sales without a price or a total."""
    return typed.filter(_has_amounts())


def keep_positive_totals(typed: DataFrame) -> DataFrame:
    """Keep sales with a positive total. The signs of price and quantity are not checked."""
    return typed.filter(_has_positive_total())


def add_calendar_features(typed: DataFrame) -> DataFrame:
    """Add `fecha`, `hora`, `dia_sem`, `mes` and `semana`."""
    return typed.withColumns(calendar_parts("fecha_hora"))


def rejection_reason() -> Column:
    """Return the first validation failure of a typed sale, or null if it is valid."""
    return (
        when(col("fecha_hora").isNull(), "bad_time")
        .when(col("cantidad").isNull(), "bad_quantity")
        .when(~_has_amounts(), "bad_amount")
        .when(~_has_positive_total(), "not_positive")
    )


def screen_sales(
    raw: DataFrame, keys: Sequence[str] = ("venta_id",), *, in_place: bool = False
) -> DataFrame:
    """Return the first occurrence of each sale, typed, with any validation failure in `reason`.

    Invalid sales keep their raw values in the `as_sent` struct.

    With `in_place`, keys are counted eagerly and only potential duplicates are shuffled. This scans
    `raw` three times and pays off if most columns are kept.
    """
    words = (
        get_broadcast_threshold(raw.sparkSession) // _BYTES_PER_FILTER_WORD
        if in_place
        else 0
    )
    if words > 0:
        unique_rows, duplicate_candidates = _split_duplicate_candidates(
            raw, keys, words
        )
        return _cast_and_validate(unique_rows).unionByName(
            screen_sales(duplicate_candidates, keys)
        )
    # Cast before the shuffle to reduce its size, and to stop predicate pushdown from re-evaluating
    # the parsing expressions in downstream filters.
    return dedupe_first(_cast_and_validate(raw), keys)


def accepted(screened: DataFrame) -> DataFrame:
    """Return the screened sales that passed validation, with calendar columns added."""
    valid = screened.filter(col("reason").isNull()).drop("reason", "as_sent")
    return add_calendar_features(valid)


def unreadable(screened: DataFrame) -> DataFrame:
    """Return screened sales with an unparseable time or quantity, restoring their raw values."""
    raw_values = {name: col("as_sent")[name] for name in PARSERS}
    return (
        screened.filter(col("reason").isin(*UNREADABLE))
        .withColumns(raw_values)
        .drop("as_sent")
    )


def clean_sales(
    raw: DataFrame, *, in_place: bool = False, park: Materialiser | None = None
) -> DataFrame:
    """Return deduplicated, valid sales with the 13 clean columns plus any extra columns of `raw`.

    `park` materialises the screened rows, for a result that is read several times. With `in_place`,
    this is cheaper than materialising the result, whose filter parses every row again.
    """
    screened = screen_sales(raw, in_place=in_place)
    return accepted(park(screened.drop("as_sent")) if park else screened)


def rejected_sales(raw: DataFrame) -> DataFrame:
    """Return every raw row that cleaning drops, unchanged, with its rejection `reason`.

    Duplicates are flagged in a bitmap of sequence numbers, which is broadcast if small enough to
    avoid shuffling the rows. Otherwise the shuffle stays balanced however often one sale repeats.
    """
    seq_no = col("secuencia")
    duplicate_bitmap = checkpoint(_build_duplicate_bitmap(raw))
    if fits_broadcast(duplicate_bitmap):
        duplicate_bitmap = broadcast(duplicate_bitmap)
    validated = coerce_types(raw.withColumn("line", struct(*raw.columns))).select(
        "line.*",
        rejection_reason().alias("reason"),
        bitsets.word_index(seq_no).alias("_word"),
    )
    is_duplicate = col("_bits").bitwiseAND(bitsets.bit_mask(seq_no)) != 0
    reason = when(is_duplicate, "duplicate").otherwise(col("reason"))
    return (
        validated.join(duplicate_bitmap, "_word", "left")
        .select(*raw.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def _build_duplicate_bitmap(raw: DataFrame) -> DataFrame:
    """Build a bitmap (`_bits` per `_word`) of every `secuencia` except the first of each sale."""
    seq_no = col("secuencia")
    first_occurrences = raw.groupBy("venta_id").agg(F.min(seq_no).alias("secuencia"))
    # First occurrences appear twice in the union, so the XOR clears their bits.
    return (
        raw.select(seq_no)
        .union(first_occurrences.select(seq_no))
        .groupBy(bitsets.word_index(seq_no).alias("_word"))
        .agg(bit_xor(bitsets.bit_mask(seq_no)).alias("_bits"))
        .filter(col("_bits") != 0)
    )


def _split_duplicate_candidates(
    raw: DataFrame, keys: Sequence[str], words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `raw` into rows whose key is definitely unique and potential duplicates.

    Duplicate keys go into a Bloom filter of at most `words` 64-bit words. A saturated filter gives
    more false positives but never misses a duplicate.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 18), lit(words))
    bit1, bit2, bit3 = (
        bitsets.bit_mask(shiftright(key_hash, shift)) for shift in (0, 6, 12)
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    duplicate_keys = (
        raw.groupBy(*keys).agg(count("*").alias("_copies")).filter("_copies > 1")
    )
    bloom_filter = checkpoint(
        duplicate_keys.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
    )
    is_candidate = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return tuple(
        raw.join(broadcast(bloom_filter), is_candidate, how)
        for how in ("left_anti", "left_semi")
    )


def _cast_and_validate(raw: DataFrame) -> DataFrame:
    typed = coerce_types(raw.withColumn("as_sent", struct(*PARSERS)))
    validated = typed.withColumn("reason", rejection_reason())
    return validated.withColumn(
        "as_sent", when(col("reason").isNotNull(), col("as_sent"))
    )


def _has_amounts() -> Column:
    return col("precio_unit").isNotNull() & col("total").isNotNull()


def _has_positive_total() -> Column:
    return col("total") > 0
