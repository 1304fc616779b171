"""Compare approximate aggregates with exact results and evaluate models on holdout data."""

from collections import ChainMap
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.analytics.figures import get_query_metrics_schema
from starmart.analytics.forecast import forecast_daily_lines
from starmart.analytics.late_shipments import predict_late_shipments
from starmart.analytics.segments import segment_customers
from starmart.queries import predictions, reports
from starmart.sources import Extract
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_folder,
    jan,
    run_sql,
)

SPLIT_DATE = date(2024, 7, 1)
QUARTER = date(2024, 10, 1), date(2024, 12, 31)
SALES_JOIN_SQL = "raw_orders JOIN raw_orderdetails USING (order_number)"


@pytest.fixture
def sample(spark):
    return Extract(spark, data_folder("sf0.01"))


@pytest.fixture(params=["awkward", "sample"])
def folder(request):
    return request.getfixturevalue(request.param).folder


def test_approx_customer_counts_are_within_five_percent(spark, folder):
    exact = run_sql(
        f"""SELECT CAST(date_trunc('month', order_date) AS DATE), product_line, count(*),
                   count(DISTINCT customer_number)
            FROM {SALES_JOIN_SQL} JOIN raw_products USING (product_code) GROUP BY ALL""",
        folder,
    ).fetchall()
    estimates = reports.approx_active_customers(spark, folder).collect()
    assert_rows_equal((row[:3] for row in estimates), (row[:3] for row in exact))
    exact_counts = {row[:2]: row[3] for row in exact}
    for row in estimates:
        assert row.approx_customers == pytest.approx(exact_counts[row[:2]], rel=0.05)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = run_sql(
        """SELECT product_code, list_sort(list(quantity_ordered * price_each))
           FROM raw_orderdetails WHERE quantity_ordered * price_each IS NOT NULL GROUP BY 1""",
        folder,
    )
    amounts_by_product = dict(exact.fetchall())
    for code, count, *estimates in reports.approx_line_amount_quantiles(
        spark, folder
    ).collect():
        amounts = amounts_by_product.pop(code)
        assert count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 1 + 0.001 * count
            )
    assert not amounts_by_product


class TestLateShipments:
    def test_scores_all_holdout_orders_and_beats_constant_baseline(self, spark, sample):
        scored_df = predictions.late_shipment_model(spark, sample.folder)
        labels_sql = """SELECT order_number, order_date, shipped_date > required_date AS is_late
                      FROM raw_orders WHERE required_date IS NOT NULL"""
        holdout_sql = f"{labels_sql} AND order_date >= '{SPLIT_DATE}'"
        assert_matches_sql(
            scored_df.drop("late_probability"), holdout_sql, sample.folder
        )

        baseline_sql = f"SELECT avg(CAST(is_late AS INTEGER)) FROM ({labels_sql} AND order_date < '{SPLIT_DATE}')"
        [[late_rate]] = run_sql(baseline_sql, sample.folder).fetchall()
        labels, probabilities = np.array(
            scored_df.select("is_late", "late_probability").dropna().collect()
        ).T
        assert np.mean((labels - probabilities) ** 2) < 0.8 * np.mean(
            (labels - late_rate) ** 2
        )

    def test_holdout_outcomes_do_not_leak_into_scores(self, sample):
        masked_shipped_date = F.when(
            F.col("order_date") < SPLIT_DATE, F.col("shipped_date")
        )
        orders_df = (
            sample["raw_orders"]
            .withColumn("shipped_date", masked_shipped_date)
            .drop("status", "comments")
        )
        masked_result = predict_late_shipments(
            ChainMap({"raw_orders": orders_df}, sample), SPLIT_DATE
        )
        full_result = predict_late_shipments(sample, SPLIT_DATE)
        assert_rows_equal(
            masked_result.rows.drop("is_late"), full_result.rows.drop("is_late")
        )
        assert (
            masked_result.model_error is None
            and full_result.model_error < full_result.constant_error
        )

    @pytest.mark.parametrize("split", [date(2020, 1, 1), jan(1), jan(5)])
    def test_probabilities_are_valid_with_little_or_no_history(self, awkward, split):
        rows = predict_late_shipments(awkward, split).rows.collect()
        assert rows and all(0 <= row.late_probability <= 1 for row in rows)


class TestForecast:
    def test_beats_mean_baseline_on_holdout_quarter(self, spark, sample):
        rows = predictions.daily_sales_forecast(spark, sample.folder).collect()
        daily_counts = run_sql(
            f"""SELECT product_line, order_date, count(*)
                FROM {SALES_JOIN_SQL} JOIN raw_products USING (product_code)
                WHERE product_line IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""",
            sample.folder,
        ).fetchall()
        [[start_date]] = run_sql(
            "SELECT min(order_date) FROM raw_orders", sample.folder
        ).fetchall()
        actuals = {(line, day): count for line, day, count in daily_counts}
        means = {}
        for line, day, count in daily_counts:
            if day < QUARTER[0]:
                means[line] = (
                    means.get(line, 0) + count / (QUARTER[0] - start_date).days
                )

        assert len({row[:2] for row in rows}) == len(rows) == 92 * len(means)
        assert all(row.actual_lines == actuals.get(row[:2], 0) for row in rows)
        model_error = sum(abs(row.actual_lines - row.forecast_lines) for row in rows)
        baseline_error = sum(
            abs(row.actual_lines - means[row.product_line]) for row in rows
        )
        assert model_error < 0.85 * baseline_error
        metrics_df = get_query_metrics_schema(spark, sample.folder)[
            "daily_sales_forecast"
        ]
        assert_rows_equal(
            metrics_df.select("value"), [(model_error,), (baseline_error,)]
        )

    def test_holdout_data_does_not_leak_into_forecast(self, sample):
        history_df = sample["raw_orders"].where(F.col("order_date") < QUARTER[0])
        history_result = forecast_daily_lines(
            ChainMap({"raw_orders": history_df}, sample), *QUARTER
        )
        full_result = forecast_daily_lines(sample, *QUARTER)
        assert_rows_equal(
            history_result.rows.drop("actual_lines"),
            full_result.rows.drop("actual_lines"),
        )
        assert full_result.model_error < full_result.constant_error

    @pytest.mark.parametrize(
        ("first_day", "lines"),
        [(date(2023, 12, 1), 0), (date(2023, 12, 30), 3), (date(2026, 1, 1), 3)],
    )
    def test_forecast_is_finite_with_little_or_no_history(
        self, awkward, first_day, lines
    ):
        rows = forecast_daily_lines(awkward, first_day, first_day).rows.collect()
        assert len(rows) == lines and all(0 <= row.forecast_lines < 100 for row in rows)


class TestSegments:
    def test_rfm_features_match_sql(self, spark, folder):
        segments_df = predictions.customer_segments(spark, folder)
        rfm_sql = f"""
            SELECT customer_number,
                   (SELECT max(order_date) FROM raw_orders) - max(order_date) AS recency_days,
                   count(DISTINCT order_number) AS order_count,
                   coalesce(sum(quantity_ordered * price_each), 0) AS revenue
            FROM {SALES_JOIN_SQL} WHERE customer_number IS NOT NULL AND order_date IS NOT NULL GROUP BY 1"""
        assert_matches_sql(segments_df.drop("segment"), rfm_sql, folder)
        assert {row.segment for row in segments_df.collect()} <= {1, 2, 3, 4, 5}

    def test_clusters_are_compact_and_ordered_by_revenue(self, sample):
        rows = np.array(segment_customers(sample).collect())
        log_features = np.log1p(rows[:, 1:4].clip(min=0))
        labels = rows[:, 4].astype(int) - 1
        scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
            axis=0
        )
        assert set(labels) == set(range(5))
        centroids = np.array(
            [scaled_features[labels == i].mean(axis=0) for i in range(5)]
        )
        squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
        assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
        assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.4 * (
            scaled_features**2
        ).sum()
        assert list(centroids[:, 2]) == sorted(centroids[:, 2], reverse=True)

    @pytest.mark.parametrize(
        ("condition", "segments"), [("false", []), ("customer_number = 1", [1])]
    )
    def test_handles_zero_or_one_customer(self, awkward, condition, segments):
        raw = ChainMap({"raw_orders": awkward["raw_orders"].where(condition)}, awkward)
        assert [row.segment for row in segment_customers(raw).collect()] == segments
