"""Tests that evaluate models on post-cutoff holdout data and against simple baselines."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.catalog import discover_queries
from orderloom.defaults import FORECAST_CUTOFF, TRAINING_CUTOFF
from orderloom.functions.dates import day
from orderloom.models import (
    anomalies,
    churn,
    completion_time,
    forecast,
    recommendations,
    segments,
)
from orderloom.models.product_type import product_type_model, suggest_types
from orderloom.schema import PRODUCT
from orderloom.session import create_small_dataframe
from orderloom.sources.warehouse import Warehouse
from orderloom.specs import load_sql
from tests.support import (
    assert_matches_sql,
    assert_plan_scales,
    assert_same_rows,
    customer,
    connect_duckdb,
    order,
    product,
    values,
)

MODELS = {
    name: job
    for name, job in discover_queries().items()
    if ".models." in job.__module__
}
SALES = f"({load_sql('sales')})"


def predict_days(warehouse):
    return completion_time.predict_completion(
        warehouse.joined(PRODUCT), FORECAST_CUTOFF
    )


def predict_churn(warehouse):
    return churn.churn_probabilities(
        warehouse.orders, warehouse.products, FORECAST_CUTOFF
    )


def predict_orders(warehouse):
    return forecast.forecast_categories(warehouse.joined(PRODUCT), FORECAST_CUTOFF)


def predict_craftsmen(warehouse):
    return recommendations.recommend(
        warehouse.orders, warehouse.products, FORECAST_CUTOFF
    )


@pytest.mark.parametrize("name", sorted(MODELS))
def test_model_returns_no_rows_for_empty_input(spark, vacant, name):
    assert MODELS[name](spark, vacant).collect() == []


@pytest.mark.parametrize(
    "predict", [predict_days, predict_churn, predict_orders, predict_craftsmen]
)
def test_predictions_have_no_future_data_leakage(spark, awkward, predict):
    warehouse = Warehouse.read(spark, awkward)
    before_cutoff = F.col("order_created_date") < day(FORECAST_CUTOFF)
    completed_on = F.col("order_completion_date")
    masked_df = warehouse.orders.withColumns(
        {
            "order_status": F.lit("created"),
            "order_completion_date": F.when(
                completed_on < day(FORECAST_CUTOFF), completed_on
            ),
        }
    )
    snapshot = warehouse.with_orders(
        masked_df if predict is predict_days else masked_df.where(before_cutoff)
    )
    label_columns = ("actual_days", "churned", "actual_orders")
    assert_same_rows(
        *(
            predict(source).drop(*label_columns).collect()
            for source in (warehouse, snapshot)
        )
    )


def test_completion_time_model_beats_median_baseline(spark, folder, sample):
    result_df = completion_time.completion_time_model(spark, folder)
    conn = connect_duckdb(folder)
    labels_sql = f"""
        SELECT order_id, if(days >= 0, days, NULL) AS actual_days
        FROM {SALES} WHERE order_created_date >= '{TRAINING_CUTOFF}'
    """
    assert_matches_sql(result_df.drop("predicted_days"), conn, labels_sql)
    pdf = result_df.toPandas()
    assert pdf.predicted_days.between(0, 1000).all()
    if folder == sample:
        [(median,)] = conn.sql(f"""
            SELECT median(days) FROM {SALES}
            WHERE days >= 0 AND order_completion_date < '{TRAINING_CUTOFF}'
        """).fetchall()
        mae = (pdf.predicted_days - pdf.actual_days).abs().mean()
        assert mae <= 0.85 * (median - pdf.actual_days).abs().mean()


def test_churn_model_meets_auc_and_calibration_thresholds(spark, folder, sample):
    result_df = churn.customer_churn_model(spark, folder)
    labels_sql = f"""
        SELECT customer_id, NOT bool_or(day BETWEEN 0 AND 89) AS churned
        FROM (SELECT *, order_created_date - DATE '{FORECAST_CUTOFF}' AS day FROM f_order)
        GROUP BY 1 HAVING min(day) < 0
    """
    assert_matches_sql(
        result_df.drop("churn_probability"), connect_duckdb(folder), labels_sql
    )
    pdf = result_df.toPandas()
    assert pdf.churn_probability.between(0, 1).all()
    if folder == sample:
        n_churned = pdf.churned.sum()
        n_retained = (~pdf.churned).sum()
        auc = (
            pdf.churn_probability.rank()[pdf.churned].mean() - (n_churned + 1) / 2
        ) / n_retained
        assert auc >= 0.8
        assert pdf.churn_probability.mean() == pytest.approx(
            pdf.churned.mean(), abs=0.1
        )


def test_six_segments_explain_most_of_the_variance(spark, folder):
    result_df = segments.customer_segments(spark, folder)
    rfm_sql = load_sql("recency_frequency_money")
    assert_matches_sql(result_df.drop("segment"), connect_duckdb(folder), rfm_sql)
    pdf = result_df.toPandas()
    log_features = np.log1p(pdf[list(segments.MEASURES)].astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(pdf.segment).transform("mean")
    assert set(pdf.segment) == set(range(6))
    assert (residuals**2).sum().sum() <= 0.3 * (scaled_features**2).sum().sum()


@pytest.mark.parametrize("distinct_points", [1, 3, 6])
def test_rare_points_get_their_own_segments(spark, distinct_points):
    order_counts = [1] * 500 + list(range(1, distinct_points + 1))
    rows = [
        (customer_id, 5, count, 0) for customer_id, count in enumerate(order_counts)
    ]
    ddl = "customer_id bigint, recency_days int, orders bigint, paid_money bigint"
    result_df = segments.segment_customers(create_small_dataframe(spark, rows, ddl))
    pairs = values(result_df.select("orders", "segment").distinct())
    assert pairs == [(segment + 1, segment) for segment in range(distinct_points)]


def test_recommendations_are_unseen_and_no_worse_than_popularity_baseline(
    spark, folder, sample
):
    history = defaultdict(set)
    holdout = defaultdict(set)
    orders_sql = "SELECT customer_id, craftsman_id, order_created_date FROM f_order"
    for buyer, seller, created_on in connect_duckdb(folder).sql(orders_sql).fetchall():
        if created_on:
            (history if created_on < FORECAST_CUTOFF else holdout)[buyer].add(seller)
    buyer_counts = Counter(seller for sellers in history.values() for seller in sellers)
    popular_sellers = sorted(
        buyer_counts, key=lambda seller: (-buyer_counts[seller], seller)
    )

    result_df = recommendations.craftsman_recommendations(spark, folder)
    assert_plan_scales(result_df)
    rows_by_buyer = defaultdict(list)
    for row in sorted(result_df.collect()):
        rows_by_buyer[row.customer_id].append(row)
    hits = baseline_hits = 0
    for buyer, seen in history.items():
        rows = rows_by_buyer.pop(buyer, [])
        recommended = {row.craftsman_id for row in rows}
        scores = [row.score for row in rows]
        baseline = [seller for seller in popular_sellers if seller not in seen][:10]
        assert [row.place for row in rows] == list(range(1, len(baseline) + 1))
        assert (
            len(recommended) == len(baseline)
            and recommended <= buyer_counts.keys() - seen
        )
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )
        hits += bool(holdout[buyer] & recommended)
        baseline_hits += bool(holdout[buyer] & set(baseline))
    assert not rows_by_buyer
    assert folder != sample or hits >= baseline_hits


def test_product_type_model_beats_majority_class_baseline(spark, folder, sample):
    result_df = product_type_model(spark, folder)
    conn = connect_duckdb(folder)
    train_filter = f"product_type IS NOT NULL AND load_dttm < '{TRAINING_CUTOFF}'"
    holdout_sql = (
        f"SELECT product_id, product_type FROM d_product WHERE NOT ({train_filter})"
    )
    assert_matches_sql(
        result_df.select("product_id", "product_type"), conn, holdout_sql
    )
    train_rows = conn.sql(
        f"SELECT product_type FROM d_product WHERE {train_filter}"
    ).fetchall()
    class_counts = Counter(label for (label,) in train_rows)
    pdf = result_df.toPandas()
    assert (
        pdf.predicted_type.isin(class_counts).all()
        and pdf.confidence.between(0, 1).all()
    )
    if folder == sample:
        labelled_pdf = pdf.dropna()
        baseline = (
            labelled_pdf.product_type == class_counts.most_common()[0][0]
        ).mean()
        assert (
            labelled_pdf.product_type == labelled_pdf.predicted_type
        ).mean() >= baseline + 0.2


def test_rare_tokens_determine_product_type_in_large_vocabulary(spark):
    def make_token(number):
        return "".join(chr(ord("a") + int(digit)) for digit in str(number))

    common_text = " ".join(map(make_token, range(70_000)))
    train_rows = [(n, "", common_text, "AB"[n % 2], None) for n in range(4)]
    train_rows += [
        (n, f"x{make_token(n)}", None, "AB"[n % 2], None) for n in range(100, 200)
    ]
    ddl = PRODUCT.table.ddl.removesuffix(", load_dttm timestamp_ntz")
    train_df, test_df = (
        create_small_dataframe(spark, rows, ddl)
        for rows in (train_rows, train_rows[4:])
    )
    predictions = suggest_types(train_df, test_df).collect()
    assert sum(row.predicted_type == row.product_type for row in predictions) == 100
    # The classes are balanced, so the odds are the ratio of smoothed counts for 1 and 0 occurrences.
    assert [row.confidence for row in predictions] == pytest.approx([1.2 / 1.4] * 100)


def test_recommendations_do_not_depend_on_broadcast_candidate_limit(
    spark, awkward, monkeypatch
):
    expected = predict_craftsmen(Warehouse.read(spark, awkward)).collect()
    monkeypatch.setattr(recommendations, "HEAD", 2)
    assert_same_rows(
        predict_craftsmen(Warehouse.read(spark, awkward)).collect(), expected
    )


def test_forecast_beats_last_month_baseline(spark, folder, sample):
    result_df = forecast.category_order_forecast(spark, folder)
    conn = connect_duckdb(folder)
    labels_sql = f"""
        SELECT product_type, wanted AS report_period,
            count(*) FILTER (report_period = wanted) AS actual_orders
        FROM {SALES}, unnest(['2024-08', '2024-09', '2024-10']) AS months(wanted)
        WHERE product_type IS NOT NULL
        GROUP BY product_type, wanted HAVING min(month) < '{FORECAST_CUTOFF}'
    """
    assert_matches_sql(result_df.drop("forecast_orders"), conn, labels_sql)
    pdf = result_df.toPandas()
    assert pdf.forecast_orders.between(0, 10**6).all()
    if folder == sample:
        july_sql = (
            f"SELECT count(product_type) FROM {SALES} WHERE report_period = '2024-07'"
        )
        totals = pdf.groupby("report_period")[
            ["actual_orders", "forecast_orders"]
        ].sum()
        error = (totals.forecast_orders - totals.actual_orders).abs().sum()
        assert (
            error
            < (conn.sql(july_sql).fetchall()[0][0] - totals.actual_orders).abs().sum()
        )


def test_forecast_extrapolates_trend_and_seasonality():
    def order_count(month):
        return 1000 * 1.02**month * (1.5 if month % 12 == 1 else 1)

    predicted = forecast.forecast_totals(
        {month: order_count(month) for month in range(-36, 0)}, 3
    )
    assert predicted == pytest.approx(
        [order_count(month) for month in range(3)], rel=0.03
    )


@pytest.mark.parametrize("length", [6, 12, 15])
def test_forecast_beats_last_month_baseline_on_short_growing_series(length):
    history = {month: round(1000 * 1.1**month) for month in range(-length, 0)}
    actual = 1000 * 1.1 ** np.arange(3)
    error = np.abs(forecast.forecast_totals(history, 3) - actual).sum()
    assert error < 0.3 * (actual - history[-1]).sum()


def test_forecast_is_finite_for_stale_history_with_steep_growth():
    history = {month - 5000: 2**month for month in range(12)}
    assert all(map(math.isfinite, forecast.forecast_totals(history, 3)))


def test_injected_anomalies_are_flagged_with_expected_reasons(warehouse_of):
    def make_normal_order(order_id):
        created_on = date(2024, 1 + order_id % 12, 1 + order_id % 19)
        completed_on = created_on.replace(day=created_on.day + 3 + order_id % 5)
        ids = {"product": 1 + order_id % 7, "customer": 1 + order_id % 20}
        return order(
            order_id, created_on.isoformat(), completed_on.isoformat(), "done", **ids
        )

    injected = {
        "unusual_price,unlike_customer": [order(901, "2024-03-25", product=8)],
        "unusual_duration": [order(902, "2024-03-26", "2025-03-26", "done", product=4)],
        "completed_before_created": [
            order(903, "2024-03-27", "2024-03-01", "done", product=4)
        ],
        "dimension_row_missing": [order(904, "2024-03-28", product=404)],
        "burst_of_orders": [
            order(n, "2024-03-29", product=4, customer=2) for n in range(910, 925)
        ],
    }
    warehouse = warehouse_of(
        *map(make_normal_order, range(300)),
        *(row for rows in injected.values() for row in rows),
        d_product=[
            *(product(n, str(20 + 3 * n)) for n in range(1, 8)),
            product(8, "90000"),
        ],
        d_customer=[customer(customer_id) for customer_id in range(1, 21)],
    )
    flagged_df = anomalies.score_orders(warehouse).where(F.col("anomaly_score") >= 0.5)
    expected = [
        (row["order_id"], reasons) for reasons, rows in injected.items() for row in rows
    ]
    assert values(flagged_df, "order_id", "reasons") == expected


def test_every_order_gets_one_anomaly_score(spark, folder):
    result_df = anomalies.order_anomaly_scores(spark, folder)
    assert_plan_scales(result_df)
    pdf = result_df.select("order_id", "anomaly_score").toPandas()
    orders = (
        connect_duckdb(folder).sql("SELECT order_id FROM f_order ORDER BY 1").fetchall()
    )
    assert sorted(pdf.order_id) == [order_id for (order_id,) in orders]
    assert pdf.anomaly_score.between(0, 1).all()
