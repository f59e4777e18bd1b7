"""Data quality checks. Reports count violations per rule without dropping any rows."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    nullif,
    struct,
)

from tillworks.functions.calendar import calendar_parts
from tillworks.functions.money import coalesce_zero, sum_if
from tillworks.runtime import checkpoint

# First and last day of the trading period that a load is expected to cover.
TRADING_PERIOD = (date(2024, 1, 1), date(2024, 8, 31))


def quality_report(
    clean: DataFrame, categories: DataFrame, period: tuple[date, date] = TRADING_PERIOD
) -> DataFrame:
    """Run data quality checks on clean sales and the products derived from them.

    The sales are scanned once and aggregated by product and category.
    """
    # Cleaning already partitions and sorts the rows this way, so the window adds no shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("venta_id").orderBy("secuencia")
    )
    required_columns = ("venta_id", "cantidad", "precio_unit", "total")
    rules = {
        "unique_id": col("copy_no") == 1,
        "filled": _all_of([col(name).isNotNull() for name in required_columns]),
        "date_range": col("fecha").between(*period),
        "hour_range": col("hora").between(0, 23),
        "month_range": col("mes").between(1, 12),
        **_amount_rules(),
    }
    group_stats = checkpoint(
        clean.withColumn("copy_no", row_number)
        .groupBy("producto", "categoria")
        .agg(
            count("*").alias("sales"),
            F.min("secuencia").alias("first_line"),
            min_by("precio_unit", "secuencia").alias("first_price"),
            *_build_rule_counters(rules),
        )
    )
    products = group_stats.groupBy("producto").agg(
        min_by("first_price", "first_line").alias("precio_referencia")
    )
    return _union_checks(
        _unpivot_counters(group_stats, rules),
        check_foreign_key(
            "known_category", group_stats, categories, "categoria", weight="sales"
        ),
        *_product_checks(products),
    )


def star_integrity_report(
    fact: DataFrame, products: DataFrame, suppliers: DataFrame, categories: DataFrame
) -> DataFrame:
    """Check the key and row constraints of a stored star schema, which Parquet does not enforce."""
    expected = calendar_parts("fecha_hora")
    calendar_matches = _all_of(
        [col(name) == expected[name] for name in expected if name in fact.columns]
    )
    return _union_checks(
        check_foreign_key("known_product", fact, products, "producto_id"),
        check_rows(fact, {"calendar": calendar_matches, **_amount_rules()}),
        *_product_checks(products),
        check_foreign_key("known_category", products, categories, "categoria"),
        check_foreign_key("known_supplier", products, suppliers, "proveedor_id"),
    )


def check_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate row-level rules in one pass. A rule skips rows where its condition is null."""
    return _unpivot_counters(df.agg(*_build_rule_counters(rules)), rules)


def check_unique(rule: str, df: DataFrame, key: str) -> DataFrame:
    """Count each row after the first per key as a violation, including duplicate null keys."""
    return _summarise_violations(rule, df.groupBy(key).count(), F.sum(col("count") - 1))


def check_foreign_key(
    rule: str, df: DataFrame, reference: DataFrame, key: str, weight: str | None = None
) -> DataFrame:
    """Count rows whose key is null or missing from `reference` as violations.

    For pre-aggregated input, `weight` names the column holding the source row count.
    """
    reference_keys = reference.select(key, lit(True).alias("listed")).distinct()
    row_count = F.sum(weight) if weight else count("*")
    key_counts = (
        df.groupBy(key).agg(row_count.alias("count")).join(reference_keys, key, "left")
    )
    return _summarise_violations(
        rule, key_counts, sum_if(col("listed").isNull(), "count")
    )


def _build_rule_counters(rules: Mapping[str, Column]) -> list[Column]:
    checked = [count(cond).alias(f"{rule}_checked") for rule, cond in rules.items()]
    return checked + [
        count_if(~cond).alias(f"{rule}_broken") for rule, cond in rules.items()
    ]


def _unpivot_counters(counters: DataFrame, rules: Iterable[str]) -> DataFrame:
    results = [
        struct(
            lit(rule).alias("rule"),
            F.sum(f"{rule}_checked").alias("rows_checked"),
            F.sum(f"{rule}_broken").alias("violations"),
        )
        for rule in rules
    ]
    return _fill_null_counts(
        counters.agg(array(*results).alias("tallies")).select(inline("tallies"))
    )


def _amount_rules() -> dict[str, Column]:
    expected = nullif(col("precio_unit") * col("cantidad"), lit(0))
    return {
        "positive_total": col("total") > 0,
        "min_quantity": col("cantidad") >= 1,
        # Allow a 10% tolerance on price times quantity. Avoid division to keep the check exact.
        "total_ratio": F.abs(col("total") - expected) * 10 <= F.abs(expected),
    }


def _product_checks(products: DataFrame) -> list[DataFrame]:
    return [
        check_unique("unique_product", products, "producto"),
        check_rows(products, {"positive_price": col("precio_referencia") > 0}),
    ]


def _summarise_violations(
    rule: str, key_counts: DataFrame, violations: Column
) -> DataFrame:
    summary = key_counts.agg(
        F.sum("count").alias("rows_checked"), violations.alias("violations")
    )
    return _fill_null_counts(summary.withColumn("rule", lit(rule)))


def _fill_null_counts(report: DataFrame) -> DataFrame:
    return report.select(
        "rule", coalesce_zero("rows_checked"), coalesce_zero("violations")
    )


def _all_of(conditions: list[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions)


def _union_checks(*checks: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, checks)
