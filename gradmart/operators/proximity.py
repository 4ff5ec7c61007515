"""Geospatial radius join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.geo import great_circle_km, to_cartesian_km
from gradmart.operators.joins import Lookup

_CELL_COLUMNS = ("_cell_x", "_cell_y", "_cell_z")


def within_radius(
    points: DataFrame, centres: DataFrame, radius_km: float, salt_columns: Sequence[str]
) -> DataFrame:
    """Join each point to every centre within a great-circle distance of ``radius_km``.

    Points have ``latitude`` and ``longitude``; centres have ``centre_latitude`` and ``centre_longitude``. Both are
    bucketed into a 3D grid whose cell size is the radius, so a point is only compared with centres in the same or an
    adjacent cell. ``salt_columns`` should distinguish points and are used to split skewed cells across tasks.
    """
    point_coords = F.col("latitude"), F.col("longitude")
    centre_coords = F.col("centre_latitude"), F.col("centre_longitude")

    for axis, coord in zip(_CELL_COLUMNS, to_cartesian_km(*centre_coords)):
        cell = F.floor(coord / radius_km)
        centres = centres.withColumn(axis, F.explode(F.sequence(cell - 1, cell + 1)))
    point_cells = {
        axis: F.floor(coord / radius_km)
        for axis, coord in zip(_CELL_COLUMNS, to_cartesian_km(*point_coords))
    }

    candidates = Lookup(centres, _CELL_COLUMNS).attach(
        points.withColumns(point_cells), salt_columns, "inner"
    )
    return candidates.filter(
        great_circle_km(*centre_coords, *point_coords) <= radius_km
    ).drop(*_CELL_COLUMNS)
