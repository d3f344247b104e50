"""Shared common table expressions (CTEs) for building the DuckDB reference queries.

They favour clarity over performance: points are cross joined with centroids, and loops are unrolled.
"""


def build_query(*parts: str) -> str:
    """Build a query from a sequence of CTEs followed by the final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def gap(a: str, b: str) -> str:
    """Return the SQL expression for the Euclidean distance between the coordinates of two table aliases."""
    return (
        f"sqrt(({a}.x - {b}.x) * ({a}.x - {b}.x) + ({a}.y - {b}.y) * ({a}.y - {b}.y))"
    )


def utc_day(timestamp_col: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_col}))::DATE"


FEED_POINTS_CTE = """points AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM point_feed WHERE isfinite(x) AND isfinite(y))"""

DISTINCT_FEED_POINTS_CTE = """points AS MATERIALIZED (
    SELECT DISTINCT point_id AS row_id, * FROM point_feed WHERE isfinite(x) AND isfinite(y))"""


def initial_centroids_cte(set_name: str, name: str = "centroids0") -> str:
    return f"{name} AS (SELECT cid, x, y FROM start_centroids WHERE set_name = '{set_name}')"


def nearest(
    name: str, centroids: str, points: str = "points", per: str | None = None
) -> str:
    """Build a CTE that adds the `cid` and `distance` of each point's nearest centroid.

    If `per` is given, that column is the join key between points and centroids.
    """
    return f"""{name} AS MATERIALIZED (
    SELECT p.*, best.cid, best.distance
    FROM {points} p JOIN (
        SELECT row_id, min({{'distance': {gap("p", "c")}, 'cid': c.cid}}) AS best
        FROM {points} p JOIN {centroids} c ON {f"p.{per} = c.{per}" if per else "true"}
        GROUP BY row_id) USING (row_id))"""


def kmeans_step_ctes(
    num_steps: int, centre: str = "avg({})", per: str | None = None, prefix: str = ""
) -> str:
    """Build the `assigned<i>` and `centroids<i>` CTEs for steps 1 to `num_steps`, starting from `centroids0`."""
    group_keys = f"{per}, cid" if per else "cid"
    return ",\n".join(
        f"""{nearest(f"{prefix}assigned{step}", f"{prefix}centroids{step - 1}", per=per)},
{prefix}centroids{step} AS MATERIALIZED (
    SELECT {group_keys}, {centre.format("x")} AS x, {centre.format("y")} AS y, count(*) AS n
    FROM {prefix}assigned{step} GROUP BY {group_keys})"""
        for step in range(1, num_steps + 1)
    )


def parsed_points(name: str, table: str) -> str:
    """Build a CTE that parses each raw line of `table` into `x`, `y` and `status`."""
    x_expr, y_expr = (
        f"""CASE WHEN regexp_full_match(split_part(raw_line, ',', {field_no}),
                                        ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                 THEN TRY_CAST(trim(split_part(raw_line, ',', {field_no})) AS DOUBLE) END"""
        for field_no in (1, 2)
    )
    return f"""{name} AS MATERIALIZED (
    SELECT *, CASE WHEN raw_line IS NULL OR regexp_full_match(raw_line, ' *') THEN 'blank'
                   WHEN NOT contains(raw_line, ',') THEN 'one_field'
                   WHEN isfinite(x) AND isfinite(y) THEN 'ok'
                   ELSE 'bad_number' END AS status
    FROM (SELECT *, {x_expr} AS x, {y_expr} AS y FROM {table}))"""


def file_input_ctes(centroid_file: str) -> str:
    """Build the `points` and `centroids0` CTEs from the archived text files."""
    return f"""{parsed_points("parsed_points", "point_lines")},
{parsed_points("parsed_centroids", "centroid_lines")},
points AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, file_name, x, y FROM parsed_points WHERE status = 'ok'),
centroids0 AS (
    SELECT line_no AS cid, x, y FROM parsed_centroids WHERE status = 'ok' AND file_name = '{centroid_file}')"""


FILE_GRAPH_CTES = """parsed_lists AS MATERIALIZED (
    SELECT file_name, line_no, ids, coalesce(len(ids) > 0 AND list_count(ids) = len(ids), false) AS good
    FROM (SELECT *, list_transform(
              string_split(rtrim(raw_line, ','), ','),
              lambda field: CASE WHEN regexp_full_match(field, '[0-9]+') THEN TRY_CAST(field AS BIGINT) END) AS ids
          FROM graph_lines)),
lists AS MATERIALIZED (
    SELECT file_name, line_no, ids[1] AS vertex_id, ids[2:] AS adjacent,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place
    FROM parsed_lists WHERE good),
vertices AS (SELECT DISTINCT vertex_id FROM lists),
edges AS MATERIALIZED (SELECT vertex_id AS src, unnest(adjacent) AS dst FROM lists),
roots AS (SELECT DISTINCT vertex_id FROM lists WHERE place <= 10),
fewer_roots AS (SELECT DISTINCT vertex_id FROM lists WHERE place <= 5)"""

TABLE_GRAPH_CTES = """vertices AS (SELECT DISTINCT vertex_id FROM graph_vertices),
edges AS MATERIALIZED (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
declared_edges AS (FROM edges WHERE src IN (FROM vertices) AND dst IN (FROM vertices)),
all_ids AS (FROM vertices UNION SELECT src FROM edges UNION SELECT dst FROM edges)"""

RESOLVED_CHANGES_CTES = """valid_changes AS (
    SELECT DISTINCT * FROM edge_changes
    WHERE src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL AND op IN ('add', 'remove')),
decided AS (
    FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1),
edited_edges AS MATERIALIZED (
    (FROM edges EXCEPT SELECT src, dst FROM decided) UNION SELECT src, dst FROM decided WHERE op = 'add')"""


def root_list(set_name: str) -> str:
    return f"""roots AS (
    FROM vertices WHERE vertex_id IN (SELECT vertex_id FROM graph_roots WHERE set_name = '{set_name}'))"""


def reached(
    name: str = "reached",
    roots: str = "roots",
    edges: str = "edges",
    hops: int | None = 8,
    tie: str = "ASC",
) -> str:
    """Build the BFS CTEs `<name>_hops` (distance from each root) and `<name>` (nearest root per reached vertex)."""
    return f"""{name}_hops(root_id, vertex_id, hops) USING KEY (root_id, vertex_id) AS (
    SELECT vertex_id, vertex_id, 0 FROM {roots}
    UNION ALL
    SELECT DISTINCT root_id, dst, hops + 1 FROM {name}_hops newest JOIN {edges} ON src = vertex_id
    WHERE {"true" if hops is None else f"hops < {hops}"} AND NOT EXISTS (
        FROM recurring.{name}_hops seen WHERE seen.root_id = newest.root_id AND seen.vertex_id = dst)),
{name} AS MATERIALIZED (
    SELECT vertex_id, root_id AS label, hops AS depth FROM {name}_hops
    QUALIFY row_number() OVER (PARTITION BY vertex_id ORDER BY hops, root_id {tie}) = 1)"""


def endpoint_labels_cte(edges: str = "edges") -> str:
    """Build the `labelled` CTE, which adds `src_label` and `dst_label` from `reached` to each edge."""
    return f"""labelled AS (
    SELECT e.*, coalesce(a.label, -1) AS src_label, coalesce(b.label, -1) AS dst_label
    FROM {edges} e LEFT JOIN reached a ON a.vertex_id = src LEFT JOIN reached b ON b.vertex_id = dst)"""


def connected_components_ctes(vertices: str, edges: str) -> str:
    """Build the CTEs for `components`, which labels each vertex with the smallest id in its connected component."""
    return f"""links AS MATERIALIZED (SELECT src, dst FROM {edges} UNION SELECT dst, src FROM {edges}),
components(vertex_id, component) USING KEY (vertex_id) AS (
    SELECT vertex_id, vertex_id FROM {vertices}
    UNION ALL
    SELECT dst, min(newest.component)
    FROM components newest JOIN links ON src = newest.vertex_id
    JOIN recurring.components known ON known.vertex_id = dst
    WHERE newest.component < known.component GROUP BY dst)"""


SELECT_FULL_STATE = (
    "SELECT vertex_id, label, depth FROM vertices FULL JOIN reached USING (vertex_id)"
)
SELECT_DECLARED_STATE = (
    "SELECT vertex_id, label, depth FROM vertices LEFT JOIN reached USING (vertex_id)"
)


def sizes(state_query: str) -> str:
    return f"sizes AS (SELECT coalesce(label, -1) AS label, count(*) AS size FROM ({state_query}) GROUP BY ALL)"
