"""Entity resolution for product name variants and duplicate supplier ids."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    overlay,
    pandas_udf,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    struct,
    trim,
    when,
    xxhash64,
)

from tillworks.functions.money import coalesce_zero
from tillworks.operators.components import connected_components
from tillworks.operators.joins import lookup, with_group_aggregates
from tillworks.operators.totals import product_totals, totals
from tillworks.runtime import checkpoint, shuffle_partitions


def product_name_groups(raw: DataFrame) -> DataFrame:
    """Group product names that differ in case, spacing, Unicode form or a chain of single typos.

    Digit edits never count as typos, because digits distinguish pack sizes. Each group is named
    after its most frequent spelling.
    """
    name_counts = checkpoint(
        raw.where(col("producto").rlike(r"(?U)\S"))
        .groupBy("producto")
        .agg(count("*").alias("line_count"))
        .withColumn("form", normalise_name(col("producto")))
    )
    groups = connected_components(find_typo_edges(name_counts.select("form")))
    members = lookup(
        name_counts, groups.toDF("form", "component"), "form", spread_by="producto"
    ).select("producto", "line_count", coalesce("component", "form").alias("group"))
    with_group_stats = with_group_aggregates(
        members,
        ["group"],
        spread_by="producto",
        most_used=("min", struct(-col("line_count"), "producto")),
        group_size=("sum", lit(1)),
    )
    return with_group_stats.select(
        "producto",
        "line_count",
        col("most_used.producto").alias("group_name"),
        "group_size",
    )


def normalise_name(name: Column) -> Column:
    """Normalise a name to lowercase Unicode NFC, trimming and collapsing whitespace."""

    @pandas_udf("string")
    def to_nfc_lowercase(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text).lower(), "ignore"
        )

    return trim(regexp_replace(to_nfc_lowercase(name), r"(?U)\s+", " "))


def find_typo_edges(forms: DataFrame) -> DataFrame:
    """Return edges connecting the strings in `form` that are one non-digit edit apart.

    Two strings are one edit apart if deleting a character from one gives the other, or if deleting
    the same position from both makes them equal. Each deletion gets a constant-time fingerprint as
    a blocking key, so long names stay cheap; only candidate matches are built and compared in full.
    """
    # Fix the partition count, because each string is about to explode into one row per character.
    forms = forms.repartition(shuffle_partitions(forms.sparkSession), "form").distinct()
    forms = checkpoint(forms.withColumn("form_id", monotonically_increasing_id()))
    position = col("position")
    deletion_variant = when(position == 0, col("form")).otherwise(
        overlay("form", lit(""), position, 1)
    )
    # Strings in these windows differ by one character, so the alphabet bounds the window size.
    variant_window = Window.partitionBy("fingerprint", "rest")
    position_window = Window.partitionBy("fingerprint", "rest", "position")
    shorter_form = F.max(when(position == 0, col("form"))).over(variant_window)
    return (
        _filter_match_candidates(_deletion_fingerprints(forms))
        .join(forms, "form_id")
        .withColumn("rest", deletion_variant)
        .withColumn(
            "partners", array(shorter_form, F.min("form").over(position_window))
        )
        .select("form", explode("partners").alias("partner"))
        .where(col("form") != col("partner"))
    )


def supplier_duplicate_groups(
    sales: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Group suppliers linked by matching names or phone numbers, and add each group's revenue."""
    match_keys = checkpoint(
        suppliers.select(
            "proveedor_id",
            posexplode(
                array(lower(trim("nombre")), regexp_replace("telefono", "[^0-9]", ""))
            ).alias("kind", "trait"),
        ).where(col("trait") != "")
    )
    # Link each supplier to the lowest id sharing its match key, to avoid generating all pairs.
    edges = with_group_aggregates(
        match_keys,
        ["kind", "trait"],
        spread_by="proveedor_id",
        lowest=("min", "proveedor_id"),
    )
    groups = connected_components(edges.select("proveedor_id", "lowest"))
    revenue = totals(product_totals(sales, products), "proveedor_id")
    members = checkpoint(
        suppliers.join(revenue, "proveedor_id", "left")
        .join(groups, col("proveedor_id") == col("node"), "left")
        .select(
            "proveedor_id",
            coalesce("component", "proveedor_id").alias("group_id"),
            coalesce_zero("revenue"),
        )
    )
    return with_group_aggregates(
        members,
        ["group_id"],
        spread_by="proveedor_id",
        group_size=("sum", lit(1)),
        group_revenue=("sum", "revenue"),
    ).drop("revenue")


def _deletion_fingerprints(forms: DataFrame) -> DataFrame:
    """Fingerprint each full string (position 0) and each deletion of one non-digit character.

    The fingerprint is the sum of the hashes of all character bigrams. Deleting a character
    subtracts two bigrams from that sum and adds one.
    """

    def bigram_hash(left: Column, right: Column) -> Column:
        # Keep 40 bits per hash so that millions can be summed without overflow.
        return shiftright(xxhash64(col("chars")[left], col("chars")[right]), 24)

    position = col("position")
    full_hash = col("whole")
    padding = array(lit(""))
    chars = concat(padding, regexp_extract_all("form", lit("(?s)."), 0), padding)
    positions = sequence(lit(0), size("chars") - 2)
    hash_sum = aggregate(
        positions, lit(0).cast("bigint"), lambda acc, i: acc + bigram_hash(i, i + 1)
    )
    deletion_hash = (
        full_hash
        - bigram_hash(position - 1, position)
        - bigram_hash(position, position + 1)
        + bigram_hash(position - 1, position + 1)
    )
    return (
        forms.withColumn("chars", chars)
        .withColumn("whole", hash_sum)
        .withColumn("position", explode(positions))
        .where(~col("chars")[position].between("0", "9"))
        .select(
            "form_id",
            "position",
            when(position == 0, full_hash)
            .otherwise(deletion_hash)
            .alias("fingerprint"),
            col("chars")[position]
            .eqNullSafe(get("chars", position - 1))
            .alias("repeats"),
        )
    )


def _filter_match_candidates(deletions: DataFrame) -> DataFrame:
    """Keep deletions whose fingerprint matches a full string or a deletion at the same position."""

    def has_multiple_forms(*keys: str) -> Column:
        window = Window.partitionBy(*keys)
        return F.min("form_id").over(window) < F.max("form_id").over(window)

    matches_full_form = F.min("position").over(Window.partitionBy("fingerprint")) == 0
    # Deleting any character in a run of repeats gives the same string, so keep only the first.
    is_deletion_match = matches_full_form & ~col("repeats")
    return (
        deletions.withColumn("matched", has_multiple_forms("fingerprint"))
        .where("matched")
        .withColumn(
            "matched", is_deletion_match | has_multiple_forms("fingerprint", "position")
        )
        .where("matched")
    )
