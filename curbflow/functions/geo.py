"""The city's bounding box and spatial grid.

Cell IDs are assigned in row-major order from the north-west corner. Coordinates are FLOAT, and all
arithmetic on them is in double precision.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    lit,
    sqrt,
    transform,
    try_add,
    try_multiply,
    when,
)

from curbflow.functions.columns import ColumnOrName, as_column, int_divide

# Bounding box and cell size in degrees; grid dimensions in cells.
WEST, EAST = -74.05, -73.7
SOUTH, NORTH = 40.5, 41.0
CELL_WIDTH, CELL_HEIGHT = 0.0014, 0.00125
COLUMNS, ROWS = 250, 400

GRID_CELL_COUNT = COLUMNS * ROWS

# The southern edge is inclusive, which adds one row. Every cell ID in the bounding box is below
# this value, so it is an upper bound on the size of any table with one row per cell.
BBOX_CELL_COUNT = GRID_CELL_COUNT + COLUMNS

ZONE_SIDE_CELLS = 25
ZONE_COLUMNS = COLUMNS // ZONE_SIDE_CELLS
BBOX_ZONE_COUNT = ZONE_COLUMNS * (ROWS // ZONE_SIDE_CELLS + 1)

METRES_PER_LON, METRES_PER_LAT = 84300, 111000


def in_bbox(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Check whether a point is in the bounding box, edges included. Supports Parquet predicate pushdown.

    NaN is out of bounds. A null coordinate yields null, unless the other one is out of bounds.
    """
    return as_column(lon).between(WEST, EAST) & as_column(lat).between(SOUTH, NORTH)


def cell_id(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Return the cell ID of any point, even one far outside the grid, or null on INT overflow."""
    column = floor((-WEST - F.abs(lon)) / CELL_WIDTH)
    row = floor((NORTH - as_column(lat)) / CELL_HEIGHT)
    return try_add(column, try_multiply(row, lit(COLUMNS))).try_cast("int")


def city_cell_id(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Return the cell ID of a point in the bounding box, or null for any other point."""
    return when(in_bbox(lon, lat), cell_id(lon, lat))


def grid_column(cell: ColumnOrName) -> Column:
    return as_column(cell) % COLUMNS


def grid_row(cell: ColumnOrName) -> Column:
    return int_divide(cell, COLUMNS)


def cell_centre(cell: ColumnOrName) -> dict[str, Column]:
    """Return a cell's `centre_lon` and `centre_lat` columns, for use with `withColumns`."""
    return {
        "centre_lon": (WEST + CELL_WIDTH * grid_column(cell) + CELL_WIDTH / 2).cast(
            "float"
        ),
        "centre_lat": (NORTH - CELL_HEIGHT * grid_row(cell) - CELL_HEIGHT / 2).cast(
            "float"
        ),
    }


def zone_id(cell: ColumnOrName) -> Column:
    """Return the ID of the zone containing a cell. Zones are 25 by 25 cells, numbered in row-major order."""
    zone_column = int_divide(grid_column(cell), ZONE_SIDE_CELLS)
    zone_row = int_divide(grid_row(cell), ZONE_SIDE_CELLS)
    return (zone_column + ZONE_COLUMNS * zone_row).cast("int")


def neighbourhood_cells(
    cell: ColumnOrName, cell_count: int = GRID_CELL_COUNT
) -> Column:
    """Return an array of the cell and its neighbours, limited to IDs below `cell_count`. Edges do not wrap."""
    offsets = lit(
        [
            row_offset * COLUMNS + column_offset
            for row_offset in (-1, 0, 1)
            for column_offset in (-1, 0, 1)
        ]
    )

    def is_neighbour(candidate: Column) -> Column:
        return candidate.between(0, cell_count - 1) & (
            F.abs(grid_column(candidate) - grid_column(cell)) <= 1
        )

    return F.filter(
        transform(offsets, lambda offset: as_column(cell) + offset), is_neighbour
    )


def neighbourhood_size(cell: ColumnOrName) -> Column:
    """Return the size of `neighbourhood_cells` on the grid: nine, or fewer at an edge."""
    width = when(grid_column(cell).isin(0, COLUMNS - 1), 2).otherwise(3)
    height = when(grid_row(cell).isin(0, ROWS - 1), 2).otherwise(3)
    return width * height


def distance_metres(
    lon_a: ColumnOrName, lat_a: ColumnOrName, lon_b: ColumnOrName, lat_b: ColumnOrName
) -> Column:
    """Return the Euclidean distance between two points, using a planar approximation."""
    dx = (as_column(lon_a).cast("double") - as_column(lon_b)) * METRES_PER_LON
    dy = (as_column(lat_a).cast("double") - as_column(lat_b)) * METRES_PER_LAT
    return sqrt(dx * dx + dy * dy)


def metres_east(lon: ColumnOrName) -> Column:
    """Return a longitude's offset in metres from the western edge of the bounding box."""
    return (as_column(lon) - WEST) * METRES_PER_LON


def metres_north(lat: ColumnOrName) -> Column:
    """Return a latitude's offset in metres from the southern edge of the bounding box."""
    return (as_column(lat) - SOUTH) * METRES_PER_LAT
