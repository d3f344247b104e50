"""DuckDB reference SQL that computes the final table of each query in `streams` as a single batch."""

from catchment.queries import sql_parts as sql

_ROUGH_ASSIGNMENT_CTES = (
    sql.DISTINCT_FEED_POINTS_CTE,
    sql.initial_centroids_cte("rough"),
    sql.nearest("assigned", "centroids0"),
)

STREAM_POINT_FILES = sql.build_query(
    sql.file_input_ctes("rough.txt"),
    sql.kmeans_step_ctes(1),
    "SELECT cid, n, x, y FROM centroids1",
)

STREAM_ASSIGN_POINTS = sql.build_query(
    sql.DISTINCT_FEED_POINTS_CTE,
    sql.initial_centroids_cte("grid"),
    sql.nearest("assigned", "centroids0"),
    "SELECT point_id, source_id, cid, distance FROM assigned",
)

STREAM_CLUSTER_HOURLY = sql.build_query(
    *_ROUGH_ASSIGNMENT_CTES,
    """SELECT cid, date_trunc('hour', make_timestamp(epoch_us(observed_at))) AS hour_start,
              count(*) AS n, avg(x) AS x, avg(y) AS y,
              count(*) FILTER (epoch_us(arrived_at) - epoch_us(observed_at) > 3600000000) AS late_n
       FROM assigned WHERE observed_at IS NOT NULL GROUP BY cid, hour_start""",
)

STREAM_KMEANS_DECAY = sql.build_query(
    sql.FEED_POINTS_CTE,
    sql.initial_centroids_cte("grid"),
    f"""dated AS MATERIALIZED (
        SELECT row_id, x, y, dense_rank() OVER (ORDER BY {sql.utc_day("arrived_at")}) AS day_no FROM points)""",
    f"""models AS (
        SELECT 0::BIGINT AS days_done, cid, x, y, 0::DOUBLE AS weight FROM centroids0
        UNION ALL
        SELECT days_done + 1, cid, coalesce((weight / 2 * x + sum_x) / (weight / 2 + n), x),
               coalesce((weight / 2 * y + sum_y) / (weight / 2 + n), y), weight / 2 + coalesce(n, 0)
        FROM models LEFT JOIN (
            SELECT best.cid, count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y
            FROM (SELECT p.x, p.y, min({{'distance': {sql.gap("p", "c")}, 'cid': c.cid}}) AS best
                  FROM dated p JOIN models c ON day_no = days_done + 1 GROUP BY row_id, p.x, p.y)
            GROUP BY best.cid) USING (cid)
        WHERE days_done < (SELECT max(day_no) FROM dated))""",
    "SELECT cid, x, y, weight FROM models QUALIFY days_done = max(days_done) OVER ()",
)

STREAM_CLUSTER_TRANSITIONS = sql.build_query(
    *_ROUGH_ASSIGNMENT_CTES,
    """SELECT from_cid, cid AS to_cid, count(*) AS moves, count(DISTINCT source_id) AS sources
       FROM (SELECT *, lag(cid) OVER (PARTITION BY source_id ORDER BY observed_at, point_id) AS from_cid
             FROM assigned WHERE source_id IS NOT NULL AND observed_at IS NOT NULL)
       WHERE from_cid <> cid GROUP BY from_cid, cid""",
)

STREAM_ADJACENCY_UPSERT = sql.build_query(
    sql.TABLE_GRAPH_CTES,
    sql.RESOLVED_CHANGES_CTES,
    """SELECT src, coalesce((SELECT list(dst ORDER BY dst) FROM edited_edges e WHERE e.src = s.src), []) AS adjacent,
              (SELECT make_timestamp(epoch_us(max(changed_at))) FROM valid_changes c WHERE c.src = s.src)
                  AS last_changed_at
       FROM (SELECT src FROM edges UNION SELECT src FROM valid_changes) s""",
)

STREAM_PARTITION_TRAFFIC = sql.build_query(
    sql.TABLE_GRAPH_CTES,
    sql.root_list("main"),
    sql.reached(),
    sql.RESOLVED_CHANGES_CTES,
    sql.endpoint_labels_cte("valid_changes"),
    f"""SELECT {sql.utc_day("changed_at")} AS utc_day, src_label, dst_label,
               count(*) FILTER (op = 'add') AS adds, count(*) FILTER (op = 'remove') AS removes
        FROM labelled GROUP BY ALL""",
)

STREAM_BFS_LABELS = sql.build_query(
    sql.TABLE_GRAPH_CTES,
    sql.root_list("main"),
    sql.RESOLVED_CHANGES_CTES,
    "grown_edges AS MATERIALIZED (FROM edges UNION SELECT src, dst FROM valid_changes WHERE op = 'add')",
    sql.reached(edges="grown_edges"),
    sql.SELECT_FULL_STATE,
)
