"""Label clusters by majority vote of a few hand-labelled points, and predict categories for unlabelled points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.geometry import XY
from catchment.operators.clustering.lloyd import Step


def label_clusters(points: DataFrame, fitted: Step, id_col: str) -> DataFrame:
    """Return the fitted centroids with each one's `predicted` category and its vote share as `confidence`.

    Each distinct labelled point votes once, and a tie goes to the first category in code point order.
    """
    labelled = points.filter("category IS NOT NULL").select(id_col, *XY, "category")
    votes = (
        fitted.before.assign(labelled, fitted.method)
        .groupBy("cid", "category")
        .agg(F.count_distinct(id_col).alias("votes"))
    )
    cluster_labels = votes.groupBy("cid").agg(
        F.expr("min(struct(-votes, category)).category AS predicted"),
        F.expr("max(votes) / sum(votes) AS confidence"),
    )
    return fitted.after.table.join(cluster_labels, "cid", "left")


def predict_categories(
    points: DataFrame, fitted: Step, cluster_labels: DataFrame, id_col: str
) -> DataFrame:
    """Return `cid`, `predicted` and `confidence` per distinct unlabelled point, using `label_clusters` output."""
    unlabelled = points.filter("category IS NULL").select(id_col, *XY)
    members = (
        fitted.before.assign(unlabelled, fitted.method).select(id_col, "cid").distinct()
    )
    predictions = fitted.after.attach(
        members, cluster_labels.select("cid", "predicted", "confidence"), "left"
    )
    return predictions.select(id_col, "cid", "predicted", "confidence")
