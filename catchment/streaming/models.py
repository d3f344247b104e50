"""Streaming clustering jobs that update their centroids incrementally.

Both models update once per UTC arrival day, so results do not depend on micro-batch boundaries. The latest day
stays open: its points are stored as partial sums, and `result` returns the model as if the day ended now.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catchment.functions.geometry import XY, has_position
from catchment.functions.time import DAY_MICROS, day_number, utc_day
from catchment.operators.clustering.centroids import build_centroid_set
from catchment.operators.clustering.lloyd import cluster_sums
from catchment.operators.clustering.split_merge import (
    CELL_TYPE,
    grid_cell,
    summarise_prominent_clusters,
    with_peaks,
)
from catchment.plans.ordering import with_rank
from catchment.plans.scratch import cached, materialize, materialize_coalesced
from catchment.sources.batch_tables import BatchTable, UpsertTable
from catchment.streaming.job import StreamJob


class DecayingKMeansJob(StreamJob):
    """Streaming k-means with daily exponential decay.

    The `models` table stores the centroids after each day, along with that day's initial state and point sums.
    Readings must be in arrival order. Late readings for a closed day do not update the model and are written to
    the `quarantine` table.
    """

    _SCHEMA = (
        "utc_day date, cid bigint, x double, y double, weight double, "
        "start_x double, start_y double, start_weight double, n bigint, sum_x double, sum_y double"
    )
    _SUMS = ("n", "sum_x", "sum_y")

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        centroids: DataFrame,
        decay: float = 0.5,
    ):
        super().__init__(spark, base_dir)
        self._decay = decay
        self._start = build_centroid_set(centroids)
        self.models = BatchTable(spark, f"{base_dir}/models", self._SCHEMA)
        self.quarantine = BatchTable(
            spark, f"{base_dir}/quarantine", "utc_day date, x double, y double"
        )
        if not self.models.has(0):
            self.models.write(
                self._next_day(
                    self._start.table.withColumn("weight", F.lit(0.0)), F.lit(None)
                ),
                0,
            )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(has_position()).select(
            utc_day("arrived_at").alias("utc_day"), *XY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_model = self._newest(before=batch_id)
        open_day = latest_model.first().utc_day
        models = {open_day: latest_model}
        with cached(batch_df):
            self.quarantine.write(
                batch_df.filter(F.col("utc_day") < F.lit(open_day)), batch_id
            )
            for (day,) in sorted(batch_df.select("utc_day").distinct().collect()):
                if open_day is None or day >= open_day:
                    day_model = (
                        latest_model
                        if day == open_day
                        else self._next_day(latest_model, F.lit(day))
                    )
                    latest_model = models[day] = self._fed(
                        day_model, batch_df.filter(F.col("utc_day") == day)
                    )
        self.models.write(
            reduce(DataFrame.unionByName, models.values()).hint("rebalance"), batch_id
        )

    def result(self) -> DataFrame:
        return self._newest().select("cid", *XY, "weight")

    def _newest(self, before: int | None = None) -> DataFrame:
        snapshot = self.models.last(before)
        return snapshot.filter(
            F.col("utc_day").eqNullSafe(snapshot.agg(F.max("utc_day")).first()[0])
        )

    def _next_day(self, model: DataFrame, day: Column) -> DataFrame:
        start_exprs = (
            "x AS start_x",
            "y AS start_y",
            f"weight * {self._decay}D AS start_weight",
        )
        day_model = model.selectExpr(
            "cid", *XY, "weight", *start_exprs, "0L AS n", "0D AS sum_x", "0D AS sum_y"
        )
        return day_model.withColumn("utc_day", day.cast("date"))

    def _fed(self, model: DataFrame, points: DataFrame) -> DataFrame:
        """Return the model updated with additional points from the same day."""
        initial = self._start.successor(
            model.selectExpr("cid", "start_x AS x", "start_y AS y")
        )
        totals = (
            model.unionByName(
                cluster_sums(initial.assign(points)), allowMissingColumns=True
            )
            .groupBy("cid")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("utc_day", "start_x", "start_y", "start_weight")
                ),
                *(F.sum(name).alias(name) for name in self._SUMS),
            )
        )
        centroid_exprs = (
            f"if(n > 0, (start_weight * start_{axis} + sum_{axis}) / (start_weight + n), start_{axis}) AS {axis}"
            for axis in XY
        )
        return self._start.successor(
            totals.selectExpr("*", *centroid_exprs, "start_weight + n AS weight")
        ).table


class EvolvingClustersJob(StreamJob):
    """Clusters an unbounded stream without a predefined cluster count, shape or location.

    The state is a table of small grid cells with exponentially decaying sums. The cells are reclustered every day,
    so clusters can both split and merge. Each dense region inherits the cluster that held most of its weight, and
    other clusters that mostly moved into it are marked *merged*. A region that inherits none starts a new cluster.
    A cluster is marked *retired* once it decays to the background density or receives no points for `idle_days`.

    `side` is the cell side length, about a tenth of a cluster's width, and `arrival` names the stream's timestamp
    column. Late rows for a closed day are still included, decayed according to their age.
    """

    _SUMS = ("weight", "sum_x", "sum_y", "sum_squares")
    _CELLS = f"cell {CELL_TYPE}, day bigint, {' double, '.join(_SUMS)} double, fed_at bigint, cluster bigint"
    _CLUSTERS = (
        "cluster bigint, status string, merged_into bigint, split_from bigint, "
        "x double, y double, weight double, radius double, opened_on bigint, fed_at bigint"
    )
    # Cells are evicted once their weight falls below this threshold. A new point has weight 1.
    _FORGOTTEN = 0.02

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        side: float = 0.125,
        half_life_days: float = 2.0,
        idle_days: float = 6.0,
        arrival: str = "arrived_at",
    ):
        super().__init__(spark, base_dir)
        self._side = side
        self._half_life = half_life_days
        self._idle_days = idle_days
        self._arrival = arrival
        self.cells = BatchTable(spark, f"{base_dir}/cells", self._CELLS)
        self.clusters = UpsertTable(
            spark, f"{base_dir}/clusters", self._CLUSTERS, keys=["cluster"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        times = (
            day_number(self._arrival).alias("day"),
            F.unix_micros(self._arrival).alias("fed_at"),
        )
        sums = (
            "1D AS weight",
            "x AS sum_x",
            "y AS sum_y",
            "x * x + y * y AS sum_squares",
            "bigint(NULL) AS cluster",
        )
        return stream_df.filter(has_position()).select(
            grid_cell(self._side).alias("cell"), *times, *map(F.expr, sums)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_cells = self.cells.last(before=batch_id)
        if (first_cell := previous_cells.first()) is not None:
            batch_df = self._faded(batch_df, F.greatest("day", F.lit(first_cell.day)))
        sums = materialize(self._added_up(previous_cells.unionByName(batch_df)))
        days = sorted(day for (day,) in sums.select("day").distinct().collect())
        cells = sums.limit(0)
        active_df = self.clusters.current(before=batch_id)
        inactive_dfs = []
        for day in days:
            cells = self._added_up(
                self._faded(cells, F.lit(day)).unionByName(
                    sums.filter(F.col("day") == day)
                )
            )
            if day < days[-1]:
                cells, cluster_states = self._close_day(cells, active_df)
                active_df = cluster_states.filter("status = 'active'")
                inactive_dfs.append(cluster_states.filter("status <> 'active'"))
        if inactive_dfs:
            self.clusters.upsert(
                reduce(DataFrame.unionByName, inactive_dfs, active_df), batch_id
            )
        self.cells.write(cells, batch_id)

    def result(self) -> DataFrame:
        """Return all past and current clusters, numbered in creation order, with their root-mean-square `radius`."""
        last_batch_id = self.cells.last_batch() or 0
        stored = self.clusters.current(before=last_batch_id + 1)
        _, latest = self._close_day(self.cells.last(), stored)
        clusters = with_rank(
            stored.filter("status <> 'active'").unionByName(latest),
            ["opened_on", "cluster"],
            "cid",
        )
        resolved = clusters
        for key in ("merged_into", "split_from"):
            id_map = clusters.selectExpr(f"cluster AS {key}", "cid AS number")
            remapped = (
                resolved.dropna(subset=key)
                .join(id_map, key)
                .withColumn(key, F.col("number"))
                .drop("number")
            )
            resolved = resolved.filter(F.isnull(key)).unionByName(remapped)
        times = (
            "date_from_unix_date(int(opened_on)) AS opened_on",
            "timestamp_micros(fed_at) AS last_fed_at",
        )
        return resolved.selectExpr(
            "cid",
            "status",
            "merged_into",
            "split_from",
            *XY,
            "weight",
            "radius",
            *times,
        )

    def _added_up(self, cells: DataFrame) -> DataFrame:
        max_exprs = (F.max(name).alias(name) for name in ("fed_at", "cluster"))
        return cells.groupBy("cell", "day").agg(
            *(F.sum(name).alias(name) for name in self._SUMS), *max_exprs
        )

    def _faded(self, cells: DataFrame, day: Column) -> DataFrame:
        decay_factor = F.pow(0.5, (day - F.col("day")) / self._half_life)
        decayed = cells.withColumns(
            {name: F.col(name) * decay_factor for name in self._SUMS}
        )
        return decayed.withColumn("day", day.cast("bigint")).filter(
            F.col("weight") >= self._FORGOTTEN
        )

    def _close_day(
        self, cells: DataFrame, clusters: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the cells with their new `cluster`, and the state of all previously or currently active clusters."""
        # A decayed sum has lower variance than a count with the same mean. Rescale it to match a count's variance.
        labelled = with_peaks(
            cells.withColumn(
                "height", F.col("weight") * (1 + 0.5 ** (1 / self._half_life))
            )
        )
        agg_exprs = (
            "sum(sum_squares) / sum(weight) AS mean_square",
            "max(fed_at) AS fed_at",
            "max(day) AS day",
        )
        regions = summarise_prominent_clusters(labelled, *map(F.expr, agg_exprs))
        regions = regions.filter(f"day - fed_at / {DAY_MICROS} < {self._idle_days}")

        overlaps = (
            labelled.dropna(subset="cluster")
            .groupBy("peak", "cluster")
            .agg(F.sum("weight").alias("share"))
        )
        best_peak = F.max(F.struct("share", "peak")).over(
            Window.partitionBy("cluster")
        )["peak"]
        candidates = overlaps.join(regions, "peak", "left_semi").withColumn(
            "follows", best_peak == F.col("peak")
        )
        predecessors = candidates.groupBy("peak").agg(
            F.expr("max(struct(follows, share, cluster)) AS first"),
            F.expr("collect_list(if(follows, cluster, NULL)) AS followers"),
        )
        detected = materialize_coalesced(
            regions.join(predecessors, "peak", "left").selectExpr(
                "* EXCEPT (first)",
                "if(first.follows, first.cluster, xxhash64(day, peak)) AS cluster",
                "if(first.follows, NULL, first.cluster) AS split_from",
                "sqrt(greatest(mean_square - x * x - y * y, 0)) AS radius",
            )
        )
        relabelled = labelled.drop("cluster").join(
            detected.select("peak", "cluster"), "peak", "left"
        )
        cluster_states = self._fates(clusters, detected).select(*self.clusters.columns)
        return relabelled.select(*self.cells.columns), materialize_coalesced(
            cluster_states
        )

    @staticmethod
    def _fates(clusters: DataFrame, detected: DataFrame) -> DataFrame:
        """Return the status and latest statistics of each cluster in `detected` or active on the previous day."""
        stat_cols = "x, y, weight, radius, fed_at"
        previous = clusters.filter("status = 'active'").selectExpr(
            "cluster",
            "split_from",
            "opened_on",
            f"struct(false AS is_active, {stat_cols}) AS seen",
        )
        current = detected.selectExpr(
            "cluster",
            "split_from",
            "day AS opened_on",
            f"struct(true AS is_active, {stat_cols}) AS seen",
        )
        successors = detected.selectExpr(
            "cluster AS heir", "explode(followers) AS cluster"
        )
        combined = previous.unionByName(current).unionByName(
            successors, allowMissingColumns=True
        )
        max_exprs = (F.max(name).alias(name) for name in ("seen", "heir", "split_from"))
        return (
            combined.groupBy("cluster")
            .agg(F.min("opened_on").alias("opened_on"), *max_exprs)
            .selectExpr(
                "cluster",
                "CASE WHEN seen.is_active THEN 'active' WHEN heir IS NULL THEN 'retired' ELSE 'merged' END AS status",
                "if(seen.is_active, NULL, heir) AS merged_into",
                "split_from",
                "opened_on",
                "seen.*",
            )
        )
