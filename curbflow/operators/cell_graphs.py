"""PageRank and shortest paths on graphs whose nodes are grid cells.

These graphs may have billions of edges but never more than `BBOX_CELL_COUNT` (100,250) nodes. The edges
are therefore shuffled only once, and each iteration broadcasts one value per cell to join with them.
Edges have the columns `source`, `target` and `weight`, and one row per pair of cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from curbflow.functions.columns import int_divide
from curbflow.functions.geo import BBOX_CELL_COUNT
from curbflow.scratch import cached, truncate_lineage, materialize

STEPS_PER_CHECKPOINT = 6

# Teleportation goes through this virtual node, whose self-loop keeps the random walk aperiodic.
_JUMP_NODE, _JUMP_LINGER = -1, 0.25


def compute_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each `cell` with its `outflow`, `inflow` and PageRank (`share`), computed to a relative tolerance.

    Self-loops only increase dwell time and would slow convergence. The iteration therefore counts
    visits without them, and the result is weighted by dwell time at the end.
    """
    edges = materialize(edges)
    cells = truncate_lineage(_compute_cell_flows(edges, damping))
    n_cells = cells.count()
    if not n_cells:
        return cells.withColumnRenamed("leaving", "share")

    jump_node = edges.sparkSession.range(1).select(
        lit(_JUMP_NODE).alias("cell"), lit(float(n_cells)).alias("value")
    )
    initial_values = jump_node.union(cells.select("cell", col("inflow") + 1.0))
    delta = F.abs(col("value") - col("before"))
    visits = _propagate_until_converged(
        _build_transition_edges(edges, cells, n_cells, damping),
        initial_values,
        gather=F.sum(col("weight") * col("value")),
        settled=delta <= tolerance * (1 - damping) * col("value"),
    )
    dwell_times = cells.join(visits, "cell").withColumn(
        "time", col("value") / col("leaving")
    )
    share = col("time") / dwell_times.agg(F.sum("time")).scalar()
    return dwell_times.select("cell", "outflow", "inflow", share.alias("share"))


def _compute_cell_flows(edges: DataFrame, damping: float) -> DataFrame:
    """Return each `cell` with its `outflow`, `inflow` and the probability of `leaving` it in one step."""
    endpoints = edges.selectExpr(
        "*", "stack(2, source, true, target, false) AS (cell, is_outward)"
    )
    flows = endpoints.groupBy("cell").agg(
        expr("sum(if(is_outward, weight, 0)) AS outflow"),
        expr("sum(if(is_outward, 0, weight)) AS inflow"),
        expr("sum(if(is_outward AND source = target, weight, 0)) AS loops"),
    )
    return flows.withColumn(
        "leaving", 1 - damping * zeroifnull(try_divide("loops", "outflow"))
    ).drop("loops")


def _build_transition_edges(
    edges: DataFrame, cells: DataFrame, n_cells: int, damping: float
) -> DataFrame:
    """Return edges weighted by transition probability, conditional on leaving the source cell."""
    cell = col("cell")
    jump = lit(_JUMP_NODE)
    exit_prob = col("leaving")
    ride_edges = edges.filter("source != target").join(
        broadcast(cells), col("source") == cell
    )
    ride_prob = damping * col("weight") / col("outflow") / exit_prob
    jump_prob = when(col("outflow") == 0, 1.0).otherwise((1 - damping) / exit_prob)
    restart_prob = lit((1 - _JUMP_LINGER) / n_cells)
    cell_edges = array(
        _edge_struct(cell, jump, jump_prob),
        _edge_struct(jump, cell, restart_prob),
        _edge_struct(cell, cell, lit(0.0)),
    )
    return (
        ride_edges.select("source", "target", ride_prob.alias("weight"))
        .union(cells.select(inline(cell_edges)))
        .union(edges.sparkSession.range(1).select(jump, jump, lit(_JUMP_LINGER)))
    )


def _edge_struct(source: Column, target: Column, weight: Column) -> Column:
    return struct(
        source.alias("source"), target.alias("target"), weight.alias("weight")
    )


def find_shortest_paths(edges: DataFrame, origin: DataFrame) -> DataFrame:
    """Return each `cell` reachable from the origin's `cell`, with its minimum `cost` and fewest `legs` at that cost.

    Weights must be positive integers. A shortest path has fewer legs than there are cells, so both can
    be encoded in a single integer that orders paths by cost, then by legs.
    """
    encoded_edges = edges.select(
        "source", "target", (col("weight") * BBOX_CELL_COUNT + 1).alias("weight")
    )
    cells = edges.select(explode(array("source", "target")).alias("cell")).distinct()
    distances = _propagate_until_converged(
        encoded_edges.union(cells.select("cell", "cell", lit(0))),
        origin.select("cell", lit(0).cast("bigint").alias("value")),
        gather=F.min(col("weight") + col("value")),
        settled=col("value").eqNullSafe(col("before")),
    )
    return distances.select(
        "cell",
        int_divide("value", BBOX_CELL_COUNT).alias("cost"),
        (col("value") % BBOX_CELL_COUNT).cast("int").alias("legs"),
    )


def _propagate_until_converged(
    edges: DataFrame, values: DataFrame, gather: Column, settled: Column
) -> DataFrame:
    """Propagate each cell's `value` along its edges and aggregate with `gather`, until `settled` holds for all cells.

    Every cell needs a self-loop, which supplies its previous value as `before`. In-degree is bounded by
    the number of cells, so edges can be partitioned by target and an iteration needs no shuffle.
    """
    aggregations = gather.alias("value"), expr(
        "max(value) FILTER (WHERE source = target) AS before"
    )
    with cached(edges.repartition("target")) as edges_by_target:
        # Materialize the cache, since Spark only plans with its partitioning once it is computed.
        edges_by_target.count()
        while True:
            for _ in range(STEPS_PER_CHECKPOINT):
                messages = edges_by_target.join(
                    broadcast(values.selectExpr("cell AS source", "value")), "source"
                )
                values = (
                    messages.groupBy("target")
                    .agg(*aggregations)
                    .withColumnRenamed("target", "cell")
                )
            values = truncate_lineage(values)
            if values.filter(~settled).isEmpty():
                return values.drop("before")
