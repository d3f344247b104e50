"""Operators for partitioning directed graphs around root vertices.

A *state* DataFrame has one row per vertex: `vertex_id`, the `label` of its root, and its `depth` in hops from
that root. A *reached* DataFrame is a state that contains only labelled vertices.
"""
