"""A common interface for small centroid sets collected to the client and large ones kept in a DataFrame."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catchment import settings
from catchment.errors import CentroidError
from catchment.functions.geometry import XY, distance, has_position
from catchment.operators.clustering import box_search
from catchment.operators.clustering.grid import CandidateGrid
from catchment.operators.clustering.nearest import CENTRE
from catchment.operators.clustering.rivals import with_best_alternative
from catchment.operators.clustering.tiles import assign_by_broadcast, assign_by_tiles
from catchment.plans import ordering
from catchment.plans.joins import can_broadcast, lookup_join
from catchment.plans.local import create_local_df
from catchment.plans.scratch import materialize

_MALFORMED_MESSAGE = "centroids need distinct cids and finite x and y"


class CentroidSet(ABC):
    """Centroids that points can be assigned to. `table` has `cid`, `x`, `y` and optionally other columns."""

    table: DataFrame

    @abstractmethod
    def __len__(self) -> int:
        """Return the number of centroids."""

    @abstractmethod
    def assign(self, points: DataFrame, method: str = "sqrt") -> DataFrame:
        """Add `cid` and `distance` of the nearest centroid, returning exactly one row per input row."""

    @abstractmethod
    def assign_other(
        self, points: DataFrame, exclude_col: str, penalty_col: str | None = None
    ) -> DataFrame:
        """Add `cid` and `distance` of the nearest centroid, excluding the cid in `exclude_col`.

        The `penalty_col` column of `table` is added to the squared distances. Points with no alternative
        centroid are dropped.
        """

    @abstractmethod
    def with_rank(
        self, per_cluster: DataFrame, order_by: Sequence[str], rank_col: str
    ) -> DataFrame:
        """Materialize a DataFrame with at most one row per cid of this set, and add a zero-based rank."""

    @abstractmethod
    def successor(self, table: DataFrame) -> "CentroidSet":
        """Materialize `table`, whose cids are a subset of this set's, as a centroid set of the same type."""

    @abstractmethod
    def attach(
        self, df: DataFrame, per_cluster: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `df` to a lookup table with at most one row per cid of this set."""

    @abstractmethod
    def largest_shift(self, successor: "CentroidSet") -> float:
        """Return the maximum distance any centroid moved between this set and `successor`."""

    def centres(self) -> DataFrame:
        """Return `cid`, `centre_x` and `centre_y` for joining to points."""
        return self.table.selectExpr("cid", "x AS centre_x", "y AS centre_y")


class Centroids(CentroidSet):
    """A client-side centroid set within the `localCentroids` limit. Assigning points to it needs no shuffle."""

    def __init__(
        self, spark: SparkSession, rows: Sequence[Row], schema: StructType | str
    ):
        self.spark = spark
        self._schema = schema
        cids = {row.cid for row in rows}
        if None in cids or len(cids) < len(rows):
            raise CentroidError(_MALFORMED_MESSAGE)
        self.rows = sorted(rows, key=lambda row: row.cid)
        self.cids = np.array([row.cid for row in self.rows], dtype=np.int64)
        self.positions = np.array(
            [(row.x, row.y) for row in self.rows], dtype=float
        ).reshape(-1, 2)
        if not np.isfinite(self.positions).all():
            raise CentroidError(_MALFORMED_MESSAGE)

    @classmethod
    def at(
        cls, spark: SparkSession, positions: np.ndarray, cids: np.ndarray | None = None
    ) -> "Centroids":
        """Create centroids at the given positions, numbered from 0 unless `cids` is given."""
        centroid_ids = range(len(positions)) if cids is None else cids.tolist()
        rows = [
            Row(cid=cid, x=x, y=y)
            for cid, (x, y) in zip(centroid_ids, positions.tolist())
        ]
        return cls(spark, rows, "cid bigint, x double, y double")

    def __len__(self) -> int:
        return len(self.rows)

    @cached_property
    def table(self) -> DataFrame:
        return create_local_df(self.spark, self.rows, self._schema)

    def slots(self, cids: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return the indices of the given cids in `self.cids` and `self.positions`."""
        return np.searchsorted(self.cids, cids)

    def assign(self, points: DataFrame, method: str = "sqrt") -> DataFrame:
        return self._grid.search(points, method)

    def assign_other(
        self, points: DataFrame, exclude_col: str, penalty_col: str | None = None
    ) -> DataFrame:
        penalties = (
            None
            if penalty_col is None
            else np.array([row[penalty_col] for row in self.rows], dtype=float)
        )
        return CandidateGrid(
            self.cids, self.positions, places=2, handicaps=penalties
        ).search(points, other_than=exclude_col)

    def with_rank(
        self, per_cluster: DataFrame, order_by: Sequence[str], rank_col: str
    ) -> DataFrame:
        rows = sorted(per_cluster.collect(), key=itemgetter(*order_by))
        schema = StructType([*per_cluster.schema]).add(rank_col, "long")
        return create_local_df(
            self.spark, ((*row, rank) for rank, row in enumerate(rows)), schema
        ).coalesce(1)

    def successor(self, table: DataFrame) -> "Centroids":
        return Centroids(self.spark, table.collect(), table.schema)

    def attach(
        self, df: DataFrame, per_cluster: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return lookup_join(df, per_cluster, "cid", how, small=True)

    def largest_shift(self, successor: "Centroids") -> float:
        shifts = successor.positions - self.positions[self.slots(successor.cids)]
        return float(np.hypot(*shifts.T).max(initial=0.0))

    @cached_property
    def _grid(self) -> CandidateGrid:
        return CandidateGrid(self.cids, self.positions)


class StoredCentroids(CentroidSet):
    """A distributed centroid set of any size, kept in a DataFrame between iterations."""

    def __init__(self, table: DataFrame):
        self.table = table

    def __len__(self) -> int:
        return self.table.count()

    def assign(self, points: DataFrame, method: str = "sqrt") -> DataFrame:
        assign_fn = (
            assign_by_broadcast if can_broadcast(self.table) else assign_by_tiles
        )
        return assign_fn(points, self.table, method)

    def assign_other(
        self, points: DataFrame, exclude_col: str, penalty_col: str | None = None
    ) -> DataFrame:
        candidates = self.table.selectExpr(
            "cid",
            "x AS centre_x",
            "y AS centre_y",
            f"{penalty_col or '0D'} AS handicap",
        )
        assigned = with_best_alternative(
            points.drop("distance"), candidates, box_search.nearest_other, exclude_col
        )
        return assigned.dropna(subset="cid").withColumnRenamed("cost", "distance")

    def with_rank(
        self, per_cluster: DataFrame, order_by: Sequence[str], rank_col: str
    ) -> DataFrame:
        return ordering.with_rank(per_cluster, order_by, rank_col)

    def successor(self, table: DataFrame) -> "StoredCentroids":
        return StoredCentroids(materialize(table))

    def attach(
        self, df: DataFrame, per_cluster: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return lookup_join(df, materialize(per_cluster), "cid", how)

    def largest_shift(self, successor: CentroidSet) -> float:
        joined = successor.table.join(self.centres(), "cid")
        return joined.agg(F.max(distance(XY, CENTRE, "hypot"))).first()[0] or 0.0


def build_centroid_set(
    centroids: DataFrame | CentroidSet, allow_empty: bool = False
) -> CentroidSet:
    """Validate a centroid DataFrame and return a client-side or distributed set, depending on its size."""
    if isinstance(centroids, CentroidSet):
        return centroids
    table = centroids.selectExpr(
        "bigint(cid) AS cid", "double(x) AS x", "double(y) AS y"
    )
    limit = settings.LOCAL_CENTROIDS.of(table.sparkSession)
    rows = table.orderBy("cid").limit(limit + 1).collect()
    if not rows and not allow_empty:
        raise CentroidError("there is no centroid")
    if len(rows) <= limit:
        return Centroids(table.sparkSession, rows, table.schema)
    num_rows, num_valid = table.agg(
        F.count("*"), F.count_distinct(F.when(has_position(), F.col("cid")))
    ).first()
    if num_valid < num_rows:
        raise CentroidError(_MALFORMED_MESSAGE)
    return StoredCentroids(table)


def assign_nearest(
    points: DataFrame, centroids: DataFrame | CentroidSet, method: str = "sqrt"
) -> DataFrame:
    """Add `cid` and `distance` of each point's nearest centroid, for any number of centroids.

    Other columns pass through. Raises `CentroidError` if there is no centroid, and the job fails on a
    point without finite coordinates.
    """
    return build_centroid_set(centroids).assign(points, method)
