"""A spatial grid index that maps each cell to the few centroids that can be nearest to a point in it.

It turns the search over k centroids into an equi-join with two or three candidates per point. The cells are
finest around the median of the centroids and widen outwards, so that outliers still fall in one. A cell that
contains many centroids is refined with a subgrid of the same kind.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.geometry import REQUIRE_POSITION
from catchment.operators.clustering.nearest import PRUNING_SLACK, assign_nearest_by_key
from catchment.plans.local import create_local_df

# The grid extends this many interquartile ranges from its origin; outside it, all centroids are candidates.
_GRID_EXTENT = 1024.0
# The grid is not refined past this many candidate rows, which bounds the broadcast size.
_MAX_CANDIDATES = 500_000
# A cell with more centroids than this is refined, up to `_MAX_LEVELS` levels of nested subgrids.
_CELL_SPLIT_THRESHOLD = 16
_MAX_LEVELS = 4
_SUBGRID_SCHEMA = "_cell bigint, _middle_x double, _middle_y double, _zoom double, _side bigint, _first bigint"
_QUADRANTS = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])


class CandidateGrid:
    """A grid index of each cell's candidates for the `places` nearest centroids.

    `handicaps` are penalties added to the centroids' squared distances. `models` gives the zero-based model index
    of each centroid; models share the cells but are searched independently.
    """

    def __init__(
        self,
        cids: np.ndarray,
        positions: np.ndarray,
        places: int = 1,
        handicaps: np.ndarray | None = None,
        models: np.ndarray | None = None,
    ):
        self._by_model = models is not None
        models = np.zeros(len(cids), dtype=np.int64) if models is None else models
        penalties = np.zeros(len(cids)) if handicaps is None else handicaps
        with np.errstate(all="ignore"):
            self._top = _Subgrid(positions, positions, penalties, models, places)
            self._levels, cells, indices = _refine_dense_cells(
                self._top, positions, penalties, places
            )

        columns = {
            "_cell": cells,
            "cid": cids[indices],
            "centre_x": positions[indices, 0],
            "centre_y": positions[indices, 1],
        }
        if handicaps is not None:
            columns["handicap"] = handicaps[indices]
        table = pa.table(columns)
        self.candidates = table.cast(
            pa.schema(field.with_nullable(False) for field in table.schema)
        )

    def search(
        self, points: DataFrame, method: str = "sqrt", other_than: str | None = None
    ) -> DataFrame:
        """Assign each point to its cell's nearest candidate. With multiple models, points need a `model` column."""
        candidates = F.broadcast(points.sparkSession.createDataFrame(self.candidates))
        return assign_nearest_by_key(
            self.with_cell(points), candidates, ["_cell"], method, other_than
        ).drop("_cell")

    def with_cell(self, points: DataFrame) -> DataFrame:
        """Add `_cell`, the join key between points and `candidates`."""
        root = self._top
        base_id = f"model * {root.cell_count}L" if self._by_model else "0"
        cell_sql = _cell_index_sql(
            f"{root.middle[0]}D",
            f"{root.middle[1]}D",
            f"{root.zoom}D",
            str(root.side),
            base_id,
        )
        binned = points.selectExpr("*", f"{cell_sql} AS _cell")
        for subgrids in self._levels:
            table = create_local_df(points.sparkSession, subgrids, _SUBGRID_SCHEMA)
            grid_cols = table.columns[1:]
            refined_cell = F.expr(
                f"if(_first IS NULL, _cell, {_cell_index_sql(*grid_cols)})"
            )
            binned = (
                binned.join(F.broadcast(table), "_cell", "left")
                .withColumn("_cell", refined_cell)
                .drop(*grid_cols)
            )
        return binned


class _Subgrid:
    """A grid fitted to `fit_to`, stored as (`cells`, `slots`) pairs. Each model's last cell is the overflow cell."""

    def __init__(
        self,
        fit_to: np.ndarray,
        positions: np.ndarray,
        handicaps: np.ndarray,
        models: np.ndarray,
        places: int,
    ):
        self.middle, self.zoom = _compute_grid_transform(fit_to)
        offsets = (positions - self.middle) * self.zoom
        self.side, cells, indices = _subdivide_cells(
            offsets, handicaps * self.zoom * self.zoom, models, places
        )
        self.cell_count = self.side**2 + 1
        self.slots = np.concatenate([indices, np.arange(len(positions))])
        self.cells = np.concatenate([cells, np.full(len(positions), self.side**2)])
        self.cells += models[self.slots] * self.cell_count
        grid_coords = np.floor((offsets / (1 + np.abs(offsets)) + 1) * (self.side / 2))
        home_cells = np.where(
            (np.abs(offsets) < _GRID_EXTENT).all(axis=1),
            grid_coords @ [self.side, 1],
            self.side**2,
        )
        self.is_home = (home_cells + models * self.cell_count)[self.slots] == self.cells


def _refine_dense_cells(
    root: _Subgrid, positions: np.ndarray, handicaps: np.ndarray, places: int
) -> tuple[list[list[tuple]], np.ndarray, np.ndarray]:
    """Return each level's refined cells as `_SUBGRID_SCHEMA` rows, and the final (cell, centroid) pairs."""
    cells, indices, is_home = root.cells, root.slots, root.is_home
    levels = []
    base_id = int(cells.max(initial=0)) + 1
    row_budget = _MAX_CANDIDATES
    while len(levels) < _MAX_LEVELS:
        home_cells, counts = np.unique(cells[is_home], return_counts=True)
        subgrids = []
        for cell in home_cells[
            np.argsort(-counts)[: np.count_nonzero(counts > _CELL_SPLIT_THRESHOLD)]
        ].tolist():
            mask = cells == cell
            members = indices[mask]
            fit_to = np.unique(positions[indices[mask & is_home]], axis=0)
            if row_budget <= 0 or len(fit_to) <= _CELL_SPLIT_THRESHOLD:
                continue
            subgrid = _Subgrid(
                fit_to,
                positions[members],
                handicaps[members],
                np.zeros_like(members),
                places,
            )
            subgrids.append(
                (cell, *subgrid.middle.tolist(), subgrid.zoom, subgrid.side, base_id)
            )
            added = (
                base_id + subgrid.cells,
                members[subgrid.slots],
                subgrid.is_home & is_home[mask][subgrid.slots],
            )
            cells, indices, is_home = (
                np.append(old[~mask], new)
                for old, new in zip((cells, indices, is_home), added)
            )
            base_id = base_id + subgrid.cell_count
            row_budget = row_budget - len(subgrid.cells)
        if not subgrids:
            break
        levels.append(subgrids)
    return levels, cells, indices


def _cell_index_sql(
    origin_x: str, origin_y: str, zoom: str, side: str, base_id: str
) -> str:
    """Build the SQL for a point's cell index in the grid described by the given expressions."""
    x = f"((x - {origin_x}) * {zoom})"
    y = f"((y - {origin_y}) * {zoom})"
    row, column = (f"floor(({t} / (1 + abs({t})) + 1) * ({side} / 2))" for t in (x, y))
    in_bounds = f"abs({x}) < {_GRID_EXTENT}D AND abs({y}) < {_GRID_EXTENT}D"
    return f"{base_id} + coalesce(if({in_bounds}, {row} * {side} + {column}, {REQUIRE_POSITION}), {side} * {side})"


def _compute_grid_transform(positions: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the grid's origin and zoom, rounded so that successive iterations can reuse Spark's generated code."""
    if not len(positions):
        return np.zeros(2), 1.0
    q1, median, q3 = np.quantile(positions, [0.25, 0.5, 0.75], axis=0, method="nearest")
    spread = (q3 - q1).max() or np.ptp(positions, axis=0).max() or 1.0
    scale = 2.0 ** math.ceil(math.log2(np.clip(spread, 1e-150, 1e300)))
    return median - np.mod(median, scale / 4) + scale / 8, 1 / scale


def _subdivide_cells(
    offsets: np.ndarray, handicaps: np.ndarray, models: np.ndarray, places: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Repeatedly split cells into quadrants. Return the cells per side and the unpruned (cell, centroid) pairs.

    The difference between two squared distances is linear in the position, so a centroid that is farther than an
    anchor at its most favourable corner of a cell is dominated throughout the cell.
    """
    num_centroids = len(offsets)
    max_model_size = np.bincount(models).max(initial=0)
    side, cells, indices = (
        1,
        np.zeros((num_centroids, 2), dtype=np.int64),
        np.arange(num_centroids),
    )
    while (
        side < 4 * math.sqrt(max_model_size) + 8 and 4 * len(indices) <= _MAX_CANDIDATES
    ):
        side *= 2
        cells, indices = (2 * cells[:, None] + _QUADRANTS).reshape(-1, 2), np.repeat(
            indices, 4
        )
        unit_ticks = np.linspace(-1, 1, 2 * side + 1)
        ticks = np.clip(
            unit_ticks / (1 - np.abs(unit_ticks)), -_GRID_EXTENT, _GRID_EXTENT
        )
        to_low, to_centre, to_high = (
            (ticks[2 * cells + step] - offsets[indices]) ** 2
            + handicaps[indices, None] / 2
            for step in range(3)
        )
        group_keys = models[indices] * side**2 + cells @ [side, 1]
        by_distance = np.lexsort((to_centre.sum(axis=1), group_keys))
        group_starts = np.searchsorted(group_keys[by_distance], group_keys)

        dominated = np.full(len(indices), True)
        for rank in range(min(places, num_centroids)):
            anchor = by_distance[group_starts + rank]
            margin = np.minimum(to_low - to_low[anchor], to_high - to_high[anchor]).sum(
                axis=1
            )
            dominated &= (
                margin > PRUNING_SLACK * np.maximum(to_low, to_high).sum(axis=1)[anchor]
            )
        cells, indices = cells[~dominated], indices[~dominated]
    return side, cells @ [side, 1], indices
