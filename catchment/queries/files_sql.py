"""DuckDB reference SQL for the queries in `files`."""

from catchment.queries import sql_parts as sql

_OLD_CENTROID_RANK = "row_number() OVER (ORDER BY old.x, old.y) - 1"

_OFFSETS_CTE = """offsets AS (
    SELECT file_name, line_no, sum(bytes) OVER (PARTITION BY file_name ORDER BY line_no) - bytes AS byte_offset,
           sum(bytes) OVER (PARTITION BY file_name) AS file_bytes
    FROM (SELECT *, coalesce(strlen(raw_line), 0) + 1 AS bytes FROM graph_lines))"""


def _split_roots_cte(name: str, splits: int, count: int) -> str:
    return f"""{name} AS (
    SELECT DISTINCT vertex_id FROM lists JOIN offsets USING (file_name, line_no)
    QUALIFY row_number() OVER (
        PARTITION BY file_name, greatest(ceil(byte_offset * {splits} / file_bytes), 1) ORDER BY line_no) <= {count})"""


KMEANS_STEP_JOB = sql.build_query(
    sql.file_input_ctes("grid.txt"),
    sql.kmeans_step_ctes(1),
    f"SELECT moved.*, {_OLD_CENTROID_RANK} AS out_pos FROM centroids1 moved JOIN centroids0 old USING (cid)",
)

KMEANS_PARTIAL_SUMS_JOB = sql.build_query(
    sql.file_input_ctes("grid.txt"),
    sql.nearest("assigned", "centroids0"),
    f"""SELECT cid, count(DISTINCT file_name) AS files, count(*) AS n, sum(p.x) AS sum_x, sum(p.y) AS sum_y,
               avg(p.x) AS x, avg(p.y) AS y, {_OLD_CENTROID_RANK} AS out_pos
        FROM assigned p JOIN centroids0 old USING (cid) GROUP BY cid, old.x, old.y""",
)

KMEANS_FIVE_STEPS_JOB = sql.build_query(
    sql.file_input_ctes("grid.txt"), sql.kmeans_step_ctes(5), "FROM centroids5"
)

KMEANS_CHAINED_STEPS_JOB = sql.build_query(
    sql.file_input_ctes("rough.txt"),
    *(
        f"""{sql.nearest(f"assigned{run}", f"centroids{run - 1}")},
        centroids{run} AS MATERIALIZED (
            SELECT {_OLD_CENTROID_RANK} AS cid, avg(p.x) AS x, avg(p.y) AS y, count(*) AS n
            FROM assigned{run} p JOIN centroids{run - 1} old USING (cid) GROUP BY old.x, old.y)"""
        for run in (1, 2, 3)
    ),
    "SELECT cid AS out_pos, x, y, n FROM centroids3",
)

BFS_PARTITION_JOB = sql.build_query(
    sql.FILE_GRAPH_CTES,
    sql.reached(),
    sql.sizes(sql.SELECT_FULL_STATE),
    "SELECT *, row_number() OVER (ORDER BY label) - 1 AS out_pos, label || chr(9) || size AS out_line FROM sizes",
)

MAX_LABEL_PARTITION_JOB = sql.build_query(
    sql.FILE_GRAPH_CTES,
    sql.reached(roots="fewer_roots", hops=6, tie="DESC"),
    sql.sizes(sql.SELECT_DECLARED_STATE),
    "SELECT *, '(' || label || ',' || size || ')' AS out_line FROM sizes",
)

SPLIT_ROOTS_PARTITION_JOB = sql.build_query(
    sql.FILE_GRAPH_CTES,
    _OFFSETS_CTE,
    _split_roots_cte("split_roots", splits=8, count=5),
    sql.reached(roots="split_roots", hops=6, tie="DESC"),
    sql.sizes(sql.SELECT_DECLARED_STATE),
    "SELECT *, '(' || label || ',' || size || ')' AS out_line FROM sizes",
)

SPLIT_COUNT_PARTITION_JOB = sql.build_query(
    sql.FILE_GRAPH_CTES,
    _OFFSETS_CTE,
    _split_roots_cte("ten_roots", splits=2, count=10),
    _split_roots_cte("five_roots", splits=2, count=5),
    sql.reached("smallest", roots="ten_roots"),
    sql.reached("largest", roots="five_roots", hops=6, tie="DESC"),
    """SELECT method, coalesce(label, -1) AS label, count(*) AS size
       FROM (SELECT 'bfs' AS method, label FROM vertices FULL JOIN smallest USING (vertex_id)
             UNION ALL SELECT 'max_label', label FROM vertices LEFT JOIN largest USING (vertex_id)) GROUP BY ALL""",
)

COMPARE_CENTROID_FILES_JOB = sql.build_query(
    sql.FEED_POINTS_CTE,
    "centroids0 AS (FROM fine_centroids)",
    sql.kmeans_step_ctes(1),
    *(
        f"{name} AS MATERIALIZED (SELECT row_number() OVER (ORDER BY x, y) - 1 AS row_id, x, y FROM {table})"
        for name, table in (("result", "centroids1"), ("expected", "centroids0"))
    ),
    sql.nearest(
        "onward", "(SELECT row_id AS cid, x, y FROM expected)", points="result"
    ),
    sql.nearest("back", "(SELECT row_id AS cid, x, y FROM result)", points="expected"),
    "pairs AS (SELECT a.* FROM onward a JOIN back b ON a.cid = b.row_id AND b.cid = a.row_id)",
    """SELECT r.row_id AS result_pos, r.x AS result_x, r.y AS result_y,
              e.row_id AS expected_pos, e.x AS expected_x, e.y AS expected_y, distance,
              CASE WHEN e.row_id IS NULL THEN 'extra' WHEN r.row_id IS NULL THEN 'missing'
                   WHEN distance <= 0.01 THEN 'similar' ELSE 'moved' END AS status
       FROM result r LEFT JOIN pairs ON pairs.row_id = r.row_id FULL JOIN expected e ON e.row_id = pairs.cid""",
)

BFS_RESUME_JOB = sql.build_query(
    sql.FILE_GRAPH_CTES, sql.reached(), sql.SELECT_FULL_STATE
)

LOAD_POINT_FILES = sql.build_query(
    sql.parsed_points("parsed", "point_lines"),
    """SELECT file_name, line_no, if(status = 'ok', x, NULL) AS x, if(status = 'ok', y, NULL) AS y, status
       FROM parsed""",
)

LOAD_CENTROID_FILES = sql.build_query(
    sql.parsed_points("parsed", "centroid_lines"),
    """SELECT file_name, line_no AS cid, x, y,
              line_no > min(line_no) OVER (PARTITION BY file_name, x + 0.0, y + 0.0) AS shadowed,
              row_number() OVER (PARTITION BY file_name ORDER BY x, y, line_no) - 1 AS sort_pos
       FROM parsed WHERE status = 'ok'""",
)

LOAD_GRAPH_FILES = sql.build_query(
    sql.FILE_GRAPH_CTES,
    """SELECT vertex_id, list_sort(flatten(list(adjacent))) AS adjacent, count(*) AS line_count
       FROM lists GROUP BY vertex_id""",
)

VALIDATE_INPUT_FILES = sql.build_query(
    sql.parsed_points("points", "point_lines"),
    sql.parsed_points("centroids", "centroid_lines"),
    sql.FILE_GRAPH_CTES,
    """SELECT kind, file_name, count(*) AS line_count, count(*) FILTER (NOT good) AS bad_lines,
              min(line_no) FILTER (NOT good) AS first_bad, bool_and(good) AS accepted
       FROM (SELECT 'points' AS kind, file_name, line_no, status = 'ok' AS good FROM points
             UNION ALL SELECT 'centroids', file_name, line_no, status = 'ok' FROM centroids
             UNION ALL SELECT 'graph', file_name, line_no, good FROM parsed_lists)
       GROUP BY kind, file_name""",
)

INITIAL_LABELS_FROM_FILES = sql.build_query(
    sql.FILE_GRAPH_CTES,
    """SELECT vertex_id, if(min(place) <= 10, vertex_id, NULL) AS bfs_label,
              if(min(place) <= 5, vertex_id, NULL) AS max_label
       FROM lists GROUP BY vertex_id""",
)

PARTITION_QUOTIENT_GRAPH = sql.build_query(
    sql.FILE_GRAPH_CTES,
    sql.reached(),
    sql.endpoint_labels_cte(),
    "SELECT src_label, dst_label, count(*) AS edges, count(DISTINCT src) AS senders FROM labelled GROUP BY ALL",
)

PARTITION_METHODS_COMPARE = sql.build_query(
    sql.FILE_GRAPH_CTES,
    sql.reached("smallest"),
    sql.reached("largest", roots="fewer_roots", hops=6, tie="DESC"),
    """SELECT coalesce(a.label, -1) AS bfs_label, coalesce(b.label, -1) AS max_label, count(*) AS n
       FROM vertices LEFT JOIN smallest a USING (vertex_id) LEFT JOIN largest b USING (vertex_id) GROUP BY ALL""",
)
