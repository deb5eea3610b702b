"""Column expressions for business listings."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, col, floor, lit


def distinct_categories() -> Column:
    """Return a listing's distinct non-null categories, so it is counted once per category."""
    return array_except("categories", array(lit(None).cast("string")))


def has_valid_coordinates() -> Column:
    """Check whether a listing's latitude and longitude are within valid ranges."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def grid_cell(cells_per_degree: Column | int) -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` indices of the grid cell containing a listing."""
    return [
        floor(col("latitude") * cells_per_degree).alias("cell_y"),
        floor(col("longitude") * cells_per_degree).alias("cell_x"),
    ]
