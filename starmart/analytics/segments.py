"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.analytics.base import get_orders_with_totals
from starmart.operators import require_keys
from starmart.scratch import pin
from starmart.sources import Tables

_RFM_COLUMNS = ("recency_days", "order_count", "revenue")

# Grid cell width, in standard deviations.
_CELL_WIDTH = 0.1


def compute_rfm_metrics(raw: Tables) -> DataFrame:
    """Compute recency in days, distinct order count and revenue per customer with a dated sale."""
    report_date = raw["raw_orders"].agg(F.max("order_date")).scalar()
    orders = require_keys(
        get_orders_with_totals(raw), ["customer_number", "order_date"]
    )
    customers = orders.groupBy("customer_number").agg(
        F.max("order_date").alias("last_order"),
        F.count_distinct("order_number").alias("order_count"),
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("revenue"),
    )
    with_recency = customers.withColumn(
        "recency_days", F.datediff(report_date, "last_order")
    )
    return with_recency.select("customer_number", *_RFM_COLUMNS)


def segment_customers(raw: Tables, segments: int = 5, seed: int = 0) -> DataFrame:
    """Add a k-means ``segment`` to ``compute_rfm_metrics``, numbered from 1 by descending revenue.

    Metrics are log-transformed and standardized, so a few very large customers do not dominate.
    """
    rfm = pin(compute_rfm_metrics(raw), "buying-habits")
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_COLUMNS]
    stats = rfm.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return rfm.withColumn("segment", F.lit(1))

    z_scores = [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    centroids = _fit_centroids(rfm, z_scores, segments, seed)
    distances = F.array(
        *(_squared_distance(z_scores, centroid) for centroid in centroids)
    )
    nearest = F.array_position(distances, F.array_min(distances))
    return rfm.withColumn("segment", nearest.cast("int"))


def _fit_centroids(
    rfm: DataFrame, z_scores: list[Column], k: int, seed: int
) -> list[list[float]]:
    """Fit k-means and return the centroids in descending revenue order.

    Customers are binned into a fine grid with one weighted point per cell, so they are scanned
    once and training iterates over far fewer rows.
    """
    cells = rfm.groupBy(*(F.floor(score / _CELL_WIDTH) for score in z_scores)).agg(
        array_to_vector(F.array(*map(F.avg, z_scores))).alias("features"),
        F.count("*").alias("customers"),
    )
    kmeans = KMeans(k=k, seed=seed, weightCol="customers", maxIter=100, tol=0.01)
    model = kmeans.fit(pin(cells.select("features", "customers"), "customer-cells"))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return sorted(
        centroids, key=lambda centroid: -centroid[_RFM_COLUMNS.index("revenue")]
    )


def _squared_distance(z_scores: list[Column], centroid: list[float]) -> Column:
    return sum(
        (score - coordinate) ** 2 for score, coordinate in zip(z_scores, centroid)
    )
