"""Column expressions for 2D positions, distances and grid cells."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

Coordinate = Column | str | float
Position = tuple[Coordinate, Coordinate]

XY: Position = ("x", "y")

# SQL assertion that returns null for finite coordinates and fails the job otherwise.
REQUIRE_POSITION = "assert_true(x - x = 0 AND y - y = 0, 'points need finite x and y')"


def _to_column(value: Coordinate) -> Column:
    return F.col(value) if isinstance(value, str) else F.lit(value)


def is_finite(value: Coordinate) -> Column:
    """Return whether the value is finite (not NaN or infinite), or null for null. Supports Parquet predicate pushdown."""
    return _to_column(value).between(-sys.float_info.max, sys.float_info.max)


def has_position() -> Column:
    """Return whether the `x` and `y` columns are both finite. The result is never null."""
    return F.isnotnull("x") & F.isnotnull("y") & is_finite("x") & is_finite("y")


def _offsets(a: Position, b: Position) -> tuple[Column, Column]:
    return _to_column(a[0]) - _to_column(b[0]), _to_column(a[1]) - _to_column(b[1])


def squared_distance(a: Position, b: Position) -> Column:
    """Return the squared Euclidean distance between two positions."""
    dx, dy = _offsets(a, b)
    return dx * dx + dy * dy


def distance(a: Position, b: Position, method: str = "sqrt") -> Column:
    """Return the Euclidean distance between two positions, each a pair of columns, column names or numbers.

    `sqrt` is faster, while `hypot` avoids overflow when squaring large values. The results can
    differ in the last bit.
    """
    if method == "sqrt":
        return F.sqrt(squared_distance(a, b))
    if method == "hypot":
        return F.hypot(*_offsets(a, b))
    raise ValueError(f"method must be 'sqrt' or 'hypot', not {method!r}")


def grid_cell_columns(cell_size: float) -> list[Column]:
    """Return `cell_x` and `cell_y`, the indices of the square grid cell that contains (`x`, `y`)."""
    return [F.floor(F.col(axis) / cell_size).alias(f"cell_{axis}") for axis in XY]
