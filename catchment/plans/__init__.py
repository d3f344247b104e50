"""Query plan utilities that avoid skew at scale: lineage truncation, skew joins, ranking and medians."""
