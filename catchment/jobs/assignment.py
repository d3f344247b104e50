"""Train centroids and write readings partitioned by cluster."""

from pyspark.sql import DataFrame

from catchment.functions.geometry import XY, has_position
from catchment.operators.clustering.centroids import assign_nearest
from catchment.operators.clustering.lloyd import DEFAULT_STEPS, fit
from catchment.sources.tables import save_table


def fit_and_assign(
    readings: DataFrame,
    centroids: DataFrame,
    id_col: str,
    output_path: str,
    steps: int = DEFAULT_STEPS,
) -> DataFrame:
    """Fit k-means, overwrite three tables under the output path, and return the saved `points` table.

    `quarantine` holds readings without finite coordinates, `centroids` holds the trained model, and `points`
    holds the valid readings with their `cid` and `distance` under the saved model, partitioned by `cid`.
    """
    points = readings.filter(has_position()).select(id_col, *XY)
    fit_result = fit(points, centroids, steps)
    save_table(readings.filter(~has_position()), f"{output_path}/quarantine")
    model = fit_result.after.successor(
        save_table(fit_result.after.table, f"{output_path}/centroids")
    )
    # Rebalance so that a small cluster is written to one file while a large one is split across tasks.
    assigned = assign_nearest(points, model).hint("rebalance", "cid")
    return save_table(assigned, f"{output_path}/points", partition_by=["cid"])
