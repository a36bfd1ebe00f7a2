"""Test model output rows, accuracy on held-out data, and handling of degenerate inputs."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from itertools import islice

import numpy as np
import pytest

from cartlake.models import category, queries, suggestions
from cartlake.models.forecast import forecast_revenue
from cartlake.models.segments import with_segments
from tests.support import (
    assert_rows,
    make_df,
    order,
    record,
    collect_rows,
    sql_rows,
    write_archive,
)


@pytest.fixture(params=["sample", "awkward"])
def learnable(request) -> bool:
    """Whether the archive has learnable patterns; accuracy checks are skipped for the edge-case archive."""
    return request.param == "sample"


@pytest.fixture
def data_dir(learnable, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.1") if learnable else awkward_dir


def test_late_delivery_model_meets_auc_and_calibration_thresholds(
    spark, data_dir, learnable
):
    predictions = collect_rows(queries.late_delivery_model(spark, data_dir))
    expected_sql = """SELECT order_id, order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
        FROM stream_silver_orders
        WHERE order_status = 'delivered' AND late IS NOT NULL AND order_purchase_timestamp >= '2024-07-01'"""
    assert_rows([row[:2] for row in predictions], sql_rows(expected_sql, data_dir))
    is_late = np.array([row[1] for row in predictions])
    probability = np.array([row[2] for row in predictions])
    assert ((0 <= probability) & (probability <= 1)).all()
    if learnable:
        auc = (probability[is_late][:, None] > probability[~is_late]).mean()
        assert auc >= 0.72 and abs(probability.mean() - is_late.mean()) <= 0.07


def test_freight_model_beats_mean_baseline(spark, data_dir, learnable):
    predictions = collect_rows(queries.freight_cost_model(spark, data_dir))
    is_train = "order_purchase_timestamp < '2024-07-01' AND freight_value >= 0"
    holdout_sql = f"SELECT order_id, order_item_id, freight_value FROM delivered_items WHERE ({is_train}) IS NOT TRUE"
    assert_rows([row[:3] for row in predictions], sql_rows(holdout_sql, data_dir))
    assert all(0 <= row[3] < math.inf for row in predictions)
    if learnable:
        [(train_mean,)] = sql_rows(
            f"SELECT avg(freight_value) FROM delivered_items WHERE {is_train}", data_dir
        )
        actual, predicted = np.array(
            [row[2:] for row in predictions if row[2] is not None and row[2] >= 0]
        ).T
        assert (
            np.abs(actual - predicted).mean()
            <= 0.7 * np.abs(actual - train_mean).mean()
        )


@pytest.mark.parametrize("unit", [1, 1e9])
def test_freight_model_is_robust_to_scale_and_outliers(spark, tmp_path, unit):
    amounts = [(n * unit, n * unit / 10) for n in range(1, 200)] + [
        (1e300, 1e299),
        (100 * unit, None),
    ]
    items = [
        record(
            order_id="a",
            order_item_id=str(n),
            price=str(price),
            freight_value=freight and str(freight),
        )
        for n, (price, freight) in enumerate(amounts)
    ]
    archive = write_archive(
        tmp_path, raw_orders=[record(**order("a"))], raw_order_items=items
    )
    [(*_, predicted)] = collect_rows(queries.freight_cost_model(spark, archive))
    assert predicted == pytest.approx(10 * unit, rel=0.01)


def test_category_model_predicts_only_training_labels(spark, data_dir, learnable):
    products = sql_rows(
        """SELECT product_id, nullif(trim(product_category_name, ' '), '') AS known, is_old AND known IS NOT NULL
           FROM batch_silver_products
           JOIN (SELECT product_id, min(file_time) < '2024-01-01' AS is_old FROM typed_products GROUP BY 1)
           USING (product_id)""",
        data_dir,
    )
    predictions = collect_rows(queries.product_category_model(spark, data_dir))
    assert_rows(
        [row[:2] for row in predictions], [row[:2] for row in products if not row[2]]
    )
    assert {row[2] for row in predictions} <= {
        label for _, label, is_train in products if is_train
    }
    if learnable:
        assert (
            np.mean(
                [label == predicted for _, label, predicted in predictions if label]
            )
            >= 0.45
        )


def test_multi_pass_scoring_does_not_change_category_predictions(
    spark, tmp_path, monkeypatch
):
    weights = [str(10**power) for power in range(5)]
    train = [
        record(
            "2023-01-01",
            product_id=f"old{w}",
            product_category_name=w,
            product_weight_g=w,
        )
        for w in weights
    ]
    holdout = [
        record(product_id=w, product_category_name="mislabelled", product_weight_g=w)
        for w in weights
    ]
    monkeypatch.setattr(category, "CATEGORIES_PER_PASS", 2)
    scored_df = queries.product_category_model(
        spark, write_archive(tmp_path / "all", raw_products=train + holdout)
    )
    assert_rows(scored_df, [(w, "mislabelled", w) for w in weights])
    untrained_df = queries.product_category_model(
        spark, write_archive(tmp_path / "new", raw_products=holdout)
    )
    assert_rows(untrained_df, [(w, "mislabelled", None) for w in weights])


def test_revenue_forecast_is_close_to_actuals(spark, data_dir, learnable):
    forecast = collect_rows(queries.category_revenue_forecast(spark, data_dir))
    actuals_sql = """SELECT product_category_name, due, money_sum(counted)
        FROM (SELECT *, if(purchase_month = due, price, 0) AS counted
              FROM (SELECT *, unnest([DATE '2024-07-01', '2024-08-01', '2024-09-01']) AS due FROM delivered_items))
        GROUP BY 1, 2 HAVING min(purchase_month) < '2024-07-01'"""
    assert_rows([row[:3] for row in forecast], sql_rows(actuals_sql, data_dir))
    assert all(0 <= row[3] < math.inf for row in forecast)
    if learnable:
        assert sum(abs(row[2] - row[3]) for row in forecast) <= 0.28 * sum(
            row[2] for row in forecast
        )


@pytest.mark.parametrize(
    ("history", "expected"),
    [
        ({6: 10.0, 7: 999.0}, [10.0, 10.0]),
        ({5: 10.0, 6: 20.0}, [29.0, 37.1]),
        ({4: 50.0}, [0.0, 0.0]),
    ],
    ids=["one month and a future one", "growing", "died out"],
)
def test_forecast_handles_short_histories(spark, history, expected):
    rows = [("toys", date(2024, month, 1), amount) for month, amount in history.items()]
    monthly_df = make_df(
        spark, rows, "product_category_name string, purchase_month date, amount double"
    )
    assert_rows(
        forecast_revenue(monthly_df, date(2024, 7, 1), 2).select("forecast_revenue"),
        zip(expected),
    )


def test_suggestions_exclude_past_purchases_and_beat_popularity_baseline(
    spark, data_dir, learnable
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for buyer, product, is_train in sql_rows(
        """SELECT customer_unique_id, product_id, min(order_purchase_timestamp) < '2024-07-01' FROM delivered_items
           WHERE customer_unique_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2""",
        data_dir,
    ):
        (train if is_train else holdout)[buyer].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )

    suggested = defaultdict(dict)
    for buyer, rank, product in collect_rows(
        queries.buyer_product_suggestions(spark, data_dir)
    ):
        assert (
            product in buyer_counts
            and product not in train[buyer]
            and product not in suggested[buyer]
        )
        suggested[buyer][product] = rank
    for buyer, products in train.items():
        expected_count = min(10, len(buyer_counts) - len(products))
        assert products and sorted(suggested[buyer].values()) == list(
            range(1, expected_count + 1)
        )

    if learnable:
        best_sellers = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        baseline = {
            buyer: set(islice((p for p in best_sellers if p not in train[buyer]), 10))
            for buyer in train
        }
        hits = [
            sum(bool(holdout[buyer] & set(top_k[buyer])) for buyer in train)
            for top_k in (suggested, baseline)
        ]
        assert hits[0] > hits[1]


def test_suggestions_match_brute_force_top_k(spark):
    rng = random.Random(8)
    history = {
        f"u{n}": rng.sample(range(30), size)
        for n, size in enumerate([1, 1, 2, 3, 5, 12, 20, 28, 30])
    }
    purchases = [
        (buyer, product, product % 7 % 4)
        for buyer, products in history.items()
        for product in products
    ]
    buyer_counts = Counter(row[1] for row in purchases)
    cat_counts = Counter(row[2] for row in purchases)

    expected = []
    for buyer, products in history.items():
        buyer_cat_counts = Counter(row[2] for row in purchases if row[0] == buyer)
        affinity = {
            cat: buyer_cat_counts[cat] + Fraction(5 * n, len(purchases))
            for cat, n in cat_counts.items()
        }
        scores = {
            p: affinity[cat] * buyer_counts[p] / cat_counts[cat]
            for _, p, cat in purchases
            if p not in products
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :3
        ]
        expected += [
            (buyer, rank, product) for rank, product in enumerate(top_products, 1)
        ]
    purchases = make_df(
        spark,
        purchases,
        "customer_unique_id string, product_id int, product_category_name int",
    )
    assert_rows(
        suggestions.top_unpurchased_products(purchases, 3, prior_purchases=5), expected
    )


def test_suggests_remaining_products_when_history_covers_most_of_catalog(spark):
    """Candidate generation that is quadratic in purchase history size would produce ten billion rows."""
    columns = (
        "sign(id div 2) AS customer_unique_id",
        "id AS product_id",
        "id % 3 AS product_category_name",
    )
    suggestions_df = suggestions.top_unpurchased_products(
        spark.range(100_000).selectExpr(*columns), 3
    )
    assert_rows(
        suggestions_df.where("customer_unique_id = 1").select("product_id"),
        [(0,), (1,)],
    )


def test_segments_have_low_within_cluster_variance_and_are_ordered_by_spend(
    spark, data_dir, learnable
):
    buyers = collect_rows(queries.buyer_segments(spark, data_dir))
    rfm_sql = "SELECT customer_unique_id, recency_days, order_count, spend_cents FROM buyer_rfm_scores"
    assert_rows([row[:4] for row in buyers], sql_rows(rfm_sql, data_dir))
    values = np.array([row[1:] for row in buyers], dtype=float)
    segment_masks = [values[:, 3] == segment for segment in range(1, 6)]
    assert set(values[:, 3]) == {1, 2, 3, 4, 5}
    assert (np.diff([values[mask, 2].mean() for mask in segment_masks]) >= 0).all()
    if learnable:
        features = np.log1p(values[:, :3]) / np.log1p(values[:, :3]).std(axis=0)
        assert (
            sum(features[mask].var(axis=0).sum() * mask.sum() for mask in segment_masks)
            <= 0.42 * features.size
        )


@pytest.mark.parametrize(
    "spends", [[7], [1, 100, 10_000], [10, 11, 12, 13, 10**12]], ids=len
)
def test_few_distinct_feature_vectors_get_one_segment_each(spark, spends):
    rows = [(0, 1, spend) for spend in spends + spends[:1] * 50]
    segments_df = with_segments(
        make_df(spark, rows, "recency_days int, order_count bigint, spend_cents bigint")
    )
    assert_rows(
        segments_df.select("segment", "spend_cents").distinct(), enumerate(spends, 1)
    )
