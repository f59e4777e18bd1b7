"""Product category classifier trained on the tokens in product names.

Each token votes for the categories it appears in, weighted by the cube of each category's share. A
category-specific token therefore outweighs generic tokens, such as sizes, that occur everywhere.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode_outer,
    lit,
    lower,
    regexp_extract_all,
    upper,
    when,
)

from tillworks.operators.joins import lookup
from tillworks.runtime import checkpoint

HOLD_OUT_EVERY = 5

# Smoothing term added to the denominator, so a token seen only once does not get a share of 1.
_MIN_CONFIDENCE = 0.5
# Votes are scaled to integers, so identical names score the same regardless of summation order.
_VOTE_SCALE = 1_000_000


def product_category_classifier(
    products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Predict a known category for every named product, using only its name.

    `split` is 'unlabelled' if the stored category is missing or unknown. Of the other products,
    those with an id divisible by five are held out as 'test' and the rest are 'train'.
    """
    # Safe to collect: the category list is small and does not grow with the data.
    known_categories = sorted(row.categoria for row in categories.collect())
    is_labelled = coalesce(col("categoria").isin(known_categories), lit(False))
    split = (
        when(~is_labelled, "unlabelled")
        .when(col("producto_id") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    named_products = products.filter(col("producto").isNotNull()).withColumn(
        "split", split
    )
    training = named_products.filter(col("split") == "train")
    product_cols = ["producto_id", "categoria", "split"]

    # Sort by descending frequency so the most common class wins ties, e.g. when no token is known.
    class_counts = training.groupBy("categoria").count().collect()
    classes = [
        name for name, _ in sorted(class_counts, key=lambda row: (-row[1], row[0]))
    ]
    if not classes:
        return named_products.select(
            *product_cols, lit(None).cast("string").alias("predicted_categoria")
        )

    token_votes = checkpoint(_compute_token_votes(training, classes))
    product_votes = lookup(
        named_products.withColumn("word", _explode_tokens()),
        token_votes,
        "word",
        spread_by="producto_id",
    )
    class_scores = array(*[F.sum(col("votes")[i]) for i in range(len(classes))])
    best_position = coalesce(
        array_position("tally", array_max("tally")).cast("int"), lit(1)
    )
    return (
        product_votes.groupBy(*product_cols)
        .agg(class_scores.alias("tally"))
        .select(
            *product_cols,
            element_at(lit(classes), best_position).alias("predicted_categoria"),
        )
    )


def _explode_tokens() -> Column:
    """Explode the product name into one row per distinct token, or one null if it has none."""
    tokens = regexp_extract_all(lower(upper("producto")), lit(r"[\p{L}\p{M}]{2,}"), 0)
    return explode_outer(array_distinct(tokens))


def _compute_token_votes(training: DataFrame, classes: list[str]) -> DataFrame:
    shares = [
        count_if(col("categoria") == name) / (count("*") + _MIN_CONFIDENCE)
        for name in classes
    ]
    return (
        training.withColumn("word", _explode_tokens())
        .groupBy("word")
        .agg(
            array(
                *[(share**3 * _VOTE_SCALE).cast("bigint") for share in shares]
            ).alias("votes")
        )
    )
