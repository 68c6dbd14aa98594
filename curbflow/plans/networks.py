"""Graph analytics on rides: the route graph, the adjacency graph of busy cells, and the taxi-driver graph."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    substr,
    when,
)

from curbflow.functions.geo import BBOX_CELL_COUNT, neighbourhood_cells
from curbflow.operators.cell_graphs import find_shortest_paths, compute_pagerank
from curbflow.operators.communities import detect_communities
from curbflow.operators.components import connected_components
from curbflow.operators.joins import salted_join
from curbflow.operators.quantiles import percentile, rank_values
from curbflow.operators.rides import ROUTE, locate_rides, timed
from curbflow.scratch import truncate_lineage, materialize
from curbflow.sources.tables import read_rides


def rank_cells_by_flow(rides: DataFrame) -> DataFrame:
    """Compute each cell's `departures`, `arrivals` and PageRank `score` in the route graph."""
    return compute_pagerank(_build_route_edges(locate_rides(rides))).toDF(
        "cell", "departures", "arrivals", "score"
    )


def detect_districts(rides: DataFrame) -> DataFrame:
    """Return each cell's weighted degree (`ride_ends`) and route graph community, labelled by its minimum cell ID."""
    cells = detect_communities(
        _build_route_edges(locate_rides(rides).filter("pickup_cell != dropoff_cell"))
    )
    district_id = F.min("cell").over(Window.partitionBy("community"))
    return cells.select(
        "cell", col("degree").alias("ride_ends"), district_id.alias("district_id")
    )


def _build_route_edges(rides: DataFrame) -> DataFrame:
    return rides.groupBy(*ROUTE).count().toDF("source", "target", "weight")


def compute_hub_travel_times(rides: DataFrame) -> DataFrame:
    """Compute shortest travel times from the cell with the most pick-ups, weighting routes by median duration."""
    trips = (
        timed(locate_rides(rides))
        .withColumn("secs", col("dropoff_s") - col("pickup_s"))
        .filter("pickup_cell != dropoff_cell AND secs > 0")
    )
    edges = materialize(
        rank_values(trips, ROUTE, "secs")
        .groupBy(
            col("pickup_cell").alias("source"), col("dropoff_cell").alias("target")
        )
        .agg(percentile("secs", 50).alias("weight"), F.sum("count").alias("rides"))
    )
    pickup_counts = edges.groupBy(col("source").alias("cell")).agg(
        F.sum("rides").alias("rides")
    )
    hub = truncate_lineage(
        pickup_counts.orderBy(desc("rides"), "cell").limit(1).select("cell")
    )
    paths = find_shortest_paths(edges, hub)
    return paths.select(
        "cell", hub.scalar().alias("hub"), col("cost").alias("travel_secs"), "legs"
    )


def find_busy_regions(rides: DataFrame) -> DataFrame:
    """Group adjacent cells with at least the mean drop-off count into regions, returning one row per cell."""
    counts = truncate_lineage(
        locate_rides(rides, "dropoff")
        .groupBy("dropoff_cell")
        .count()
        .toDF("cell", "dropoffs")
    )
    mean_rounded_up = counts.selectExpr(
        "(sum(dropoffs) + count(*) - 1) div greatest(count(*), 1)"
    ).scalar()
    busy_cells = counts.filter(col("dropoffs") >= mean_rounded_up)
    # A neighbourhood includes the cell itself, so an isolated cell forms its own region.
    neighbours = busy_cells.select(
        col("cell").alias("a"),
        explode(neighbourhood_cells("cell", BBOX_CELL_COUNT)).alias("b"),
    )
    edges = neighbours.filter("a <= b").join(
        busy_cells.selectExpr("cell AS b"), "b", "left_semi"
    )
    region_window = Window.partitionBy("component")
    return busy_cells.join(
        connected_components(edges).withColumnRenamed("node", "cell"), "cell"
    ).select(
        "cell",
        "dropoffs",
        F.min("cell").over(region_window).alias("region_id"),
        count("*").over(region_window).alias("region_cells"),
        F.sum("dropoffs").over(region_window).alias("region_dropoffs"),
    )


def find_taxi_driver_pools(rides: DataFrame) -> DataFrame:
    """Assign each taxi and driver to a pool: its connected component in the bipartite taxi-driver graph."""
    taxi = concat(lit("t"), "medallion")
    driver = concat(lit("d"), "licenseid")
    edges = (
        rides.filter("medallion != '' AND licenseid != ''")
        .select(taxi.alias("a"), driver.alias("b"))
        .distinct()
    )
    members = materialize(
        connected_components(edges).select(
            "component",
            when(col("node").startswith("t"), "taxi").otherwise("driver").alias("kind"),
            substr("node", lit(2)).alias("member_id"),
        )
    )
    # One pool may contain most members, so use a salted join rather than a window to avoid skew.
    is_taxi = col("kind") == "taxi"
    pool_sizes = members.groupBy("component").agg(
        F.min(when(is_taxi, col("member_id"))).alias("pool_id"),
        count_if(is_taxi).alias("pool_taxis"),
        count_if(~is_taxi).alias("pool_drivers"),
    )
    return salted_join(members, pool_sizes, ["component"]).drop("component")


def area_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cells by PageRank: the share of time a random walk over the route graph spends in each."""
    return rank_cells_by_flow(read_rides(spark, data_dir))


def flow_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells into districts within which rides tend to stay."""
    return detect_districts(read_rides(spark, data_dir))


def travel_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the busiest pick-up cell to every reachable cell."""
    return compute_hub_travel_times(read_rides(spark, data_dir))


def hot_spot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent busy drop-off cells into regions of any shape."""
    return find_busy_regions(read_rides(spark, data_dir))


def driver_taxi_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify fleets as connected components of the graph linking drivers to the taxis they drove."""
    return find_taxi_driver_pools(read_rides(spark, data_dir))
