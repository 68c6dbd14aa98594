"""Place taxi stands by clustering pickup locations."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    desc,
    element_at,
    lit,
)

from curbflow.functions.geo import METRES_PER_LAT, METRES_PER_LON, distance_metres
from curbflow.operators.rides import PICKUP_POINT, locate_rides
from curbflow.scratch import truncate_lineage, materialize
from curbflow.sources.tables import read_rides

Point = tuple[float, float]

# The fit has converged once every stand is within this distance of the mean of its assigned pickups.
CONVERGENCE_TOLERANCE_METRES = 50


def fit_stand_positions(rides: DataFrame, stands: int) -> DataFrame:
    """Return k-means stand positions, numbered west to east, with the exact count of pickups nearest to each.

    Most iterations run on one weighted point per grid cell. Only the last few, which refine the
    centroids and produce exact counts, scan the distinct pickup points.
    """
    counts = locate_rides(rides, "pickup").groupBy("pickup_cell", *PICKUP_POINT).count()
    points = materialize(counts.toDF("cell", "lon", "lat", "pickups"))
    centroids = _initial_centroids(points, stands)
    while True:
        centroids = _fill_missing_centroids(points, centroids, stands)
        clusters = truncate_lineage(
            _weighted_means(
                _with_nearest_centroid(points, centroids),
                "stand_no",
                "stand_lon",
                "stand_lat",
            )
        )
        means = {
            (row.stand_lon, row.stand_lat): (row.lon, row.lat)
            for row in clusters.collect()
        }
        if len(means) == len(centroids) and all(
            _point_distance_metres(*shift) <= CONVERGENCE_TOLERANCE_METRES
            for shift in means.items()
        ):
            return clusters.selectExpr(
                "stand_no", "stand_lon AS lon", "stand_lat AS lat", "pickups"
            )
        centroids = list(means.values())


def _initial_centroids(points: DataFrame, stands: int) -> list[Point]:
    cells = truncate_lineage(_weighted_means(points, "cell"))
    if not 2 <= stands <= cells.count():
        return []
    features = array_to_vector(
        array(col("lon") * METRES_PER_LON, col("lat") * METRES_PER_LAT)
    )
    k_means = KMeans(
        k=stands,
        weightCol="pickups",
        seed=0,
        tol=CONVERGENCE_TOLERANCE_METRES / 5,
        maxIter=40,
    )
    centroids = k_means.fit(cells.withColumn("features", features)).clusterCenters()
    return [
        (float(east) / METRES_PER_LON, float(north) / METRES_PER_LAT)
        for east, north in centroids
    ]


def _fill_missing_centroids(
    points: DataFrame, centroids: list[Point], stands: int
) -> list[Point]:
    """Deduplicate and sort the centroids, seeding missing ones at the points with the largest weighted squared error."""
    centroids = sorted(set(centroids))
    if n_missing := stands - len(centroids):
        candidates = _with_nearest_centroid(points, centroids).filter(
            "NOT metres <=> 0"
        )
        seeds = candidates.orderBy(
            desc(col("metres") ** 2 * col("pickups")), "lon", "lat"
        ).limit(n_missing)
        centroids += [(row.lon, row.lat) for row in seeds.collect()]
    return sorted(centroids)


def _with_nearest_centroid(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add the nearest centroid's number, coordinates and distance in `metres`. Ties go to the first centroid."""
    lons, lats = (
        lit([centroid[axis] for centroid in centroids]).cast("array<double>")
        for axis in (0, 1)
    )
    distances = [
        distance_metres("lon", "lat", lit(lon), lit(lat)) for lon, lat in centroids
    ]
    stand_no = col("stand_no")
    return (
        points.withColumn("distances", array(*distances).cast("array<double>"))
        .withColumn("metres", array_min("distances"))
        .withColumn("stand_no", array_position("distances", col("metres")).cast("int"))
        .withColumns(
            {
                "stand_lon": element_at(lons, stand_no),
                "stand_lat": element_at(lats, stand_no),
            }
        )
    )


def _weighted_means(points: DataFrame, *keys: str) -> DataFrame:
    def weighted_mean(axis: str) -> Column:
        return (
            F.sum(col(axis).cast("double") * col("pickups")) / F.sum("pickups")
        ).alias(axis)

    return points.groupBy(*keys).agg(
        weighted_mean("lon"), weighted_mean("lat"), F.sum("pickups").alias("pickups")
    )


def _point_distance_metres(a: Point, b: Point) -> float:
    return math.hypot((a[0] - b[0]) * METRES_PER_LON, (a[1] - b[1]) * METRES_PER_LAT)


def place_taxi_stands(
    spark: SparkSession, data_dir: str, stands: int = 20
) -> DataFrame:
    """Place taxi stands at the centroids of pickup clusters."""
    return fit_stand_positions(read_rides(spark, data_dir), stands)
