"""Customer segmentation by k-means clustering on balances and debt."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, floor

from ledgerloom.reports.holdings import customer_positions
from ledgerloom.session import side_by_side
from ledgerloom.sources.bank import Source, open_bank
from ledgerloom.sources.scratch import materialize

CENTRES = "customer_segment_centres"
TOTALS = ("account_total", "deposit_total", "card_debt")
AXES = tuple(f"scaled_{name}" for name in TOTALS)

# K-means only finds a local optimum, so run it with several seeds and keep the lowest-cost result.
STARTS = 4
# Grid cell size in standard deviations. Each cell is clustered as its mean, weighted by its point count.
GRID_STEP = 0.1

Centres = list[list[float]]


def _build_scaled_features(positions: DataFrame) -> DataFrame:
    """Add the feature columns: each total, log-transformed and standardized across all customers."""
    log_exprs = [f"log1p(greatest({name}, 0))" for name in TOTALS]
    stats = positions.selectExpr(
        *(
            f"array(avg({expr}), stddev_pop({expr}), max({expr}) - min({expr}))"
            for expr in log_exprs
        )
    )
    scaled_exprs = (
        (
            f"({expr} - {mean!r}D) / {stddev!r}D AS {feature}"
            if value_range
            else f"0D AS {feature}"
        )
        for feature, expr, (mean, stddev, value_range) in zip(
            AXES, log_exprs, stats.first()
        )
    )
    return positions.selectExpr("*", *scaled_exprs)


def _fit_kmeans(cells: DataFrame, count: int, seed: int) -> tuple[float, Centres]:
    model = KMeans(k=count, seed=seed, weightCol="weight", tol=GRID_STEP / 10).fit(
        cells
    )
    return model.summary.trainingCost, sorted(
        centre.tolist() for centre in model.clusterCenters()
    )


def _fit_centres(points: DataFrame, count: int) -> Centres:
    """Fit cluster centres on grid cells, so customers are scanned once and iteration cost does not grow with them."""
    cells = points.groupBy(*(floor(col(feature) / GRID_STEP) for feature in AXES)).agg(
        array(*map(avg, AXES)).alias("mean"), F.count("*").alias("weight")
    )
    cells = materialize(cells.select("mean", "weight").orderBy("mean"))
    first_cell_means = [cell.mean for cell in cells.head(count + 1)]
    if len(first_cell_means) <= count:
        return first_cell_means or [[0.0] * len(AXES)]
    cells = cells.withColumn("features", array_to_vector("mean"))
    return min(
        side_by_side(
            points.sparkSession,
            [partial(_fit_kmeans, cells, count, seed) for seed in range(STARTS)],
        )
    )[1]


def _assign_clusters(points: DataFrame, centres: Centres) -> DataFrame:
    def squared_distance_sql(centre: list[float]) -> str:
        return " + ".join(
            f"pow({feature} - ({value!r}D), 2)" for feature, value in zip(AXES, centre)
        )

    candidates = (
        f"struct({squared_distance_sql(centre)} AS distance, {index} AS segment)"
        for index, centre in enumerate(centres)
    )
    return points.selectExpr(
        "*", f"array_min(array({', '.join(candidates)})) AS nearest"
    ).select("*", "nearest.*")


def _reseed_empty_clusters(
    points: DataFrame, centres: Centres, count: int
) -> DataFrame:
    """Assign points to clusters, reseeding each empty cluster with the point farthest from its assigned centre."""
    while True:
        assigned = _assign_clusters(points, centres)
        farthest_by_segment = dict(
            assigned.groupBy("segment").agg(F.max(array("distance", *AXES))).collect()
        )
        distance, *outlier = max(farthest_by_segment.values(), default=[0])
        if len(farthest_by_segment) == count or distance == 0:
            return assigned
        centres = [
            *(centres[segment] for segment in sorted(farthest_by_segment)),
            outlier,
        ]


def customer_segments(spark: SparkSession, source: Source, count: int = 4) -> DataFrame:
    """Return each customer's totals and assignment to one of ``count`` k-means segments.

    Each segment's centre, mean totals and size are written to ``customer_segment_centres``.
    """
    bank = open_bank(spark, source)
    points = _build_scaled_features(materialize(customer_positions(bank)))
    assigned = _reseed_empty_clusters(points, _fit_centres(points, count), count)
    centres = assigned.groupBy("segment").agg(
        F.count("*").alias("customers"),
        *(avg(feature).alias(feature) for feature in AXES),
        *(avg(name).alias(f"mean_{name}") for name in TOTALS),
    )
    with bank.change() as change_set:
        change_set.replace(CENTRES, centres)
    return assigned.select("cust_id", *TOTALS, "segment")
