"""K-means and related clustering algorithms.

*Points* are rows with finite `x` and `y`; duplicate rows are all counted. *Centroids* are rows of `cid`, `x`, `y`.
Each point is assigned to its nearest centroid, with ties broken by the lowest `cid`.
"""
