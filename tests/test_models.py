"""Test models for holdout accuracy, data leakage and behaviour on very small datasets."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from tests.comparison import assert_matches_sql
from tests.samples import (
    make_fact_df,
    make_df,
    listed,
    make_products_df,
    collect_sorted,
)
from tillworks import schemas
from tillworks.models.anomalies import unusual_sale_scores
from tillworks.models.classifier import product_category_classifier
from tillworks.models.demand import product_demand_forecast
from tillworks.models.elasticity import price_elasticity
from tillworks.models.footfall import hourly_traffic_forecast
from tillworks.models.segments import SHARE_COLUMNS, product_time_segments
from tillworks.queries.common import to_output_types
from tillworks.sources.tables import Tables

SALES_AGE_CTE = """aged as (
    select *, fecha_hora::date as fecha, (max(fecha_hora) over ())::date - fecha_hora::date as age
    from fact_ventas
)"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture
def small(spark, data_dir):
    return Tables(spark, str(data_dir / "sf0.01"))


def in_test_period(fact_df):
    latest_date = fact_df.agg(F.max("fecha_hora")).first()[0].date()
    return col("fecha_hora").cast("date") > latest_date - timedelta(28)


def test_demand_forecast_beats_naive_four_week_baseline(spark, folder):
    forecast_df = product_demand_forecast(Tables(spark, folder).fact)
    expected_sql = f"""with {SALES_AGE_CTE}
        select producto_id, sum(if(age < 28, cantidad, 0))::bigint as actual_units,
            sum(if(age between 28 and 55, cantidad, 0))::bigint as baseline_units
        from aged where producto_id is not null and cantidad > 0
        group by all having max(age) >= 28"""
    assert_matches_sql(forecast_df.drop("predicted_units"), expected_sql, folder)
    _, actual, baseline, predicted = np.array(listed(forecast_df)).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert np.abs(predicted - actual).sum() < 0.92 * np.abs(baseline - actual).sum()


def test_demand_forecast_has_no_test_period_leakage(small):
    scrambled_quantity = col("venta_id") % 3 * 50
    perturbed_quantity = when(in_test_period(small.fact), scrambled_quantity).otherwise(
        col("cantidad")
    )
    before, after = (
        dict(listed(product_demand_forecast(fact_df), "producto_id", "predicted_units"))
        for fact_df in (
            small.fact,
            small.fact.withColumn("cantidad", perturbed_quantity),
        )
    )
    assert after == pytest.approx(before)


def test_demand_forecast_handles_a_single_training_sale():
    sales = [("2024-01-01", 1, 1, 3), ("2024-01-29", 2, 1), ("2024-01-01", 3, 1, -1)]
    [(product_id, actual, baseline, predicted)] = listed(
        product_demand_forecast(make_fact_df(sales))
    )
    assert (product_id, actual, baseline) == (1, 0, 3)
    assert 0 < predicted < math.inf


def test_traffic_forecast_beats_hourly_mean_baseline(spark, folder):
    forecast_df = hourly_traffic_forecast(Tables(spark, folder).fact)
    expected_sql = f"""with {SALES_AGE_CTE}
        select day as fecha, h as hora,
            (select count(*) from aged where fecha = day and hora = h) as actual,
            (select count(*) filter (hora = h) / count(distinct fecha) from aged where age >= 28)
                as baseline
        from (select distinct fecha as day from aged where age < 28), range(24) as hours(h)"""
    assert_matches_sql(
        to_output_types(forecast_df.drop("predicted")), expected_sql, folder
    )
    actual, baseline, predicted = np.array(
        listed(forecast_df, "actual", "baseline", "predicted")
    ).T
    assert (predicted >= 0).all()
    assert ((predicted - actual) ** 2).sum() < 0.75 * ((baseline - actual) ** 2).sum()


def test_traffic_forecast_has_no_test_period_leakage(small):
    perturbed_df = small.fact.unionByName(small.fact.filter(in_test_period(small.fact)))
    before, after = (
        listed(hourly_traffic_forecast(df), "predicted")
        for df in (small.fact, perturbed_df)
    )
    assert np.array(after) == pytest.approx(np.array(before))


def test_traffic_forecast_requires_one_training_day_of_any_age():
    train_sale = ("2020-01-01 08:00", 1, 1)
    holdout_sale = ("2024-06-01 09:00", 1, 1)
    assert listed(hourly_traffic_forecast(make_fact_df([holdout_sale]))) == []
    assert listed(
        hourly_traffic_forecast(make_fact_df([train_sale, holdout_sale]))
    ) == [
        (date(2024, 6, 1), hour, hour == 9, hour == 8, pytest.approx(float(hour == 8)))
        for hour in range(24)
    ]


def test_elasticity_uses_only_within_product_variation():
    demand = [
        (1, 1, 16),
        (1, 2, 4),
        (1, 4, 1),
        (2, 100, 400),
        (2, 200, 100),
        (2, 0, 5),
        (2, 9, -1),
    ]
    demand += [(3, 0.1, 1), (3, 0.1, 2), (3, 0.1, 7)]
    fact_df = make_fact_df(
        ("2024-01-01", product_id, 1, quantity, price)
        for product_id, price, quantity in demand
    )
    result_df = price_elasticity(
        fact_df, make_products_df([(1, "a"), (2, "b"), (3, "c", None)])
    )
    assert collect_sorted(result_df) == [
        (None, 3, 1, None),
        ("Misc", 5, 2, pytest.approx(-2)),
    ]


def segment_quality(segments_df):
    """Return the largest gap between assigned and nearest centroid distance, and the unexplained variance ratio."""
    rows = np.array(listed(segments_df, "segment", "transactions", *SHARE_COLUMNS))
    labels = rows[:, 0].astype(int)
    weights = rows[:, 1]
    profiles = rows[:, 2:]
    assert set(labels) == {0, 1, 2, 3}
    assert len({tuple(row[2:]) for row in rows}) == len(
        {(row[0], *row[2:]) for row in rows}
    )
    centroids = [
        np.average(profiles[labels == n], 0, weights[labels == n]) for n in range(4)
    ]
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_dist = distances[np.arange(len(rows)), labels]
    dist_to_mean = np.linalg.norm(profiles - np.average(profiles, 0, weights), axis=1)
    return (
        assigned_dist - distances.min(axis=1)
    ).max(), weights @ assigned_dist**2 / (weights @ dist_to_mean**2)


def test_segments_converge_and_explain_most_variance(spark, folder):
    segments_df = product_time_segments(Tables(spark, folder).fact)
    dayparts = [
        "between 7 and 9",
        "between 10 and 19",
        "in (20, 21)",
        "not between 7 and 21",
    ]
    shares_sql = ", ".join(
        f"avg((hora {daypart})::int) as {name}"
        for daypart, name in zip(dayparts, SHARE_COLUMNS)
    )
    expected_sql = f"""select producto_id, count(*) as transactions, {shares_sql} from fact_ventas
        where producto_id is not null group by all"""
    assert_matches_sql(segments_df.drop("segment"), expected_sql, folder)
    excess_distance, unexplained_variance = segment_quality(segments_df)
    assert excess_distance <= 0.02 and unexplained_variance <= 0.1


def test_nearly_identical_profiles_still_produce_four_segments():
    sales = [
        (product_id, 12 if n < product_id else 8)
        for product_id in range(1, 6)
        for n in range(500)
    ]
    excess_distance, _ = segment_quality(
        product_time_segments(make_df(sales, "producto_id bigint, hora int"))
    )
    assert excess_distance <= 0.02


def test_two_distinct_profiles_produce_two_segments():
    sales_df = make_df(
        [(1, 8), (2, 9), (2, 7), (3, 23), (None, 12)], "producto_id bigint, hora int"
    )
    [first, second, third] = [
        row[-1] for row in collect_sorted(product_time_segments(sales_df))
    ]
    assert first == second != third


def test_classifier_meets_holdout_accuracy_threshold(spark, folder):
    reader = Tables(spark, folder)
    predictions_df = product_category_classifier(reader.products, reader.categories)
    assert predictions_df.count() == reader.products.dropna(subset=["producto"]).count()
    assert set(listed(predictions_df, "predicted_categoria")) <= set(
        listed(reader.categories)
    )
    holdout_rows = listed(
        predictions_df.filter("split = 'test'"), "categoria", "predicted_categoria"
    )
    assert np.mean([actual == predicted for actual, predicted in holdout_rows]) >= 0.9


def test_classifier_has_no_holdout_label_leakage(small):
    perturbed_label = when(col("producto_id") % 5 == 0, "Mascotas").otherwise(
        col("categoria")
    )
    before, after = (
        collect_sorted(
            product_category_classifier(df, small.categories).drop("categoria", "split")
        )
        for df in (
            small.products,
            small.products.withColumn("categoria", perturbed_label),
        )
    )
    assert after == before


def test_classifier_handles_arbitrary_product_names():
    categories_df = make_df([("Bakery",), ("Drinks",)], schemas.CATEGORIES)
    rows = [(1, "Pan fino", "Bakery"), (2, "Té fino", "Drinks"), (3, "Té x6", "Drinks")]
    rows += [
        (5, " PAN FINO ", "Drinks"),
        (6, "", "drinks"),
        (7, "unheard of", None),
        (8, None),
    ]
    predictions_df = product_category_classifier(
        make_products_df(rows), categories_df
    ).drop("categoria")
    assert collect_sorted(predictions_df)[3:] == [
        (5, "test", "Bakery"),
        (6, "unlabelled", "Drinks"),
        (7, "unlabelled", "Drinks"),
    ]
    untrained_predictions_df = product_category_classifier(
        make_products_df(rows[3:]), categories_df
    )
    assert listed(untrained_predictions_df, "predicted_categoria") == [(None,)] * 3


def test_only_injected_anomalies_are_flagged():
    rng = random.Random(9)

    def make_normal_sale(product_id, price):
        timestamp = datetime(2024, 1, rng.randint(1, 28), rng.randint(8, 12))
        price = round(price * rng.uniform(0.9, 1.03), 2)
        quantity = rng.randint(1, 3)
        return timestamp, product_id, price * quantity, quantity, price

    # Synthetic point-of-sale errors: misplaced decimal points, a bulk quantity, invalid values, an off-hours sale.
    anomalies = [
        (("2024-01-01 09:00", 1, 20, 1, 20), "price"),
        (("2024-01-01 09:00", 1, 200, 100, 2), "quantity"),
        (("2024-01-01 09:00", 2, 200, 1, 20), "total"),
        (("2024-01-01 09:00", 2, 20, 0, 20), "quantity"),
        (("2024-01-01 09:00", 3, 50, 1, 50), "price"),
        (("2024-01-01 09:00", None, 5, 1, -5), "price"),
        (("2024-01-01 03:00", 1, 4, 2, 2), "hour"),
    ]
    normal_sales = [
        make_normal_sale(*item)
        for item in [(1, 2), (2, 20)] * 300 + [(None, 5), (77, 9)]
    ]
    fact_df = make_fact_df([*(row for row, _ in anomalies), *normal_sales])
    scores_df = unusual_sale_scores(
        fact_df, make_products_df([(1, "a"), (2, "b"), (3, "c", "Misc", 1, 5)])
    )
    assert scores_df.filter(col("score") >= 0).count() == fact_df.count()
    flagged = collect_sorted(scores_df.dropna(subset=["reason"]), "venta_id", "reason")
    assert flagged == [(n, reason) for n, (_, reason) in enumerate(anomalies, 1)]
    assert listed(scores_df.filter("total_score > 1"), "venta_id") == [(3,)]
    assert scores_df.orderBy(desc("hour_score")).first().venta_id == len(anomalies)


def test_anomaly_score_increases_with_error_severity():
    fact_df = make_fact_df(
        ("2024-01-01 09:00", 1, total, 1, 2) for total in [2000, 4, -2, *[2] * 20]
    )
    scores_df = unusual_sale_scores(fact_df, make_products_df([(1, "a")])).dropna(
        subset=["reason"]
    )
    assert listed(scores_df.orderBy(desc("score")), "venta_id") == [(1,), (2,), (3,)]
