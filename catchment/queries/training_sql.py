"""DuckDB reference SQL for the queries in `training` that have deterministic results."""

from catchment.queries import sql_parts as sql

_GRID_ASSIGNMENT_CTES = (
    sql.FEED_POINTS_CTE,
    sql.initial_centroids_cte("grid"),
    sql.nearest("assigned", "centroids0"),
)

KMEANS_STEP = sql.build_query(
    sql.FEED_POINTS_CTE,
    sql.initial_centroids_cte("grid"),
    sql.kmeans_step_ctes(1),
    "FROM centroids1",
)

KMEANS_STEP_MERGED = KMEANS_STEP

KMEANS_ITERATE = sql.build_query(
    sql.FEED_POINTS_CTE,
    sql.initial_centroids_cte("grid"),
    sql.kmeans_step_ctes(5),
    "FROM centroids5",
)

CLUSTER_PARTIAL_SUMS = sql.build_query(
    *_GRID_ASSIGNMENT_CTES,
    "SELECT source_id, cid, count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y FROM assigned GROUP BY ALL",
)

CLUSTER_SUMS_UPSERT = sql.build_query(
    *_GRID_ASSIGNMENT_CTES,
    f"dated AS (SELECT *, {sql.utc_day('arrived_at')} AS arrival_day FROM assigned)",
    """SELECT utc_day, cid, count(*) FILTER (arrival_day = utc_day) AS added, count(*) AS n, avg(x) AS x, avg(y) AS y
       FROM (SELECT DISTINCT arrival_day AS utc_day FROM dated) JOIN dated ON arrival_day <= utc_day
       GROUP BY utc_day, cid""",
)

KMEANS_FIT_AND_ASSIGN = sql.build_query(
    sql.FEED_POINTS_CTE,
    sql.initial_centroids_cte("grid"),
    sql.kmeans_step_ctes(5),
    sql.nearest("assigned", "centroids5"),
    "SELECT point_id, x, y, cid, distance FROM assigned",
)


def _moves(num_steps: int) -> str:
    """Build the `moves` CTE: the centroids after each step, with `step_no` and their shift from the previous step."""
    step_queries = (
        f"""SELECT {step} AS step_no, moved.*, {sql.gap("moved", "old")} AS shift
            FROM centroids{step} moved JOIN centroids{step - 1} old USING (cid)"""
        for step in range(1, num_steps + 1)
    )
    return f"moves AS MATERIALIZED ({' UNION ALL '.join(step_queries)})"


KMEANS_UNTIL_STABLE = sql.build_query(
    sql.FEED_POINTS_CTE,
    sql.initial_centroids_cte("grid"),
    sql.kmeans_step_ctes(20),
    _moves(20),
    """final AS (SELECT step_no, max(shift) <= 0.01 AS converged FROM moves GROUP BY step_no
                 HAVING converged OR step_no = 20 ORDER BY step_no LIMIT 1)""",
    "SELECT cid, x, y, n, step_no AS steps_run, converged FROM moves JOIN final USING (step_no)",
)

KMEANS_STEP_HISTORY = sql.build_query(
    sql.FEED_POINTS_CTE,
    sql.initial_centroids_cte("rough"),
    sql.kmeans_step_ctes(5),
    _moves(5),
    f"trail AS ({' UNION ALL '.join(f'SELECT {step} AS step_no, * FROM assigned{step}' for step in range(1, 6))})",
    """SELECT step_no, count(DISTINCT cid) AS clusters, sum(distance * distance) AS sse,
              (SELECT max(shift) FROM moves WHERE moves.step_no = tracked.step_no) AS max_shift,
              sum((cid <> old_cid)::INT)::BIGINT AS reassigned
       FROM (SELECT *, lag(cid) OVER (PARTITION BY row_id ORDER BY step_no) AS old_cid FROM trail) tracked
       GROUP BY step_no""",
)

KMEANS_COMPARE_STARTS = sql.build_query(
    "centroids0 AS (FROM start_centroids)",
    "start_sizes AS (SELECT set_name, count(*) AS k_start FROM start_centroids GROUP BY set_name)",
    """points AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, set_name, x, y FROM point_feed, start_sizes
        WHERE isfinite(x) AND isfinite(y))""",
    sql.kmeans_step_ctes(5, per="set_name"),
    sql.nearest("assigned", "centroids5", per="set_name"),
    """SELECT set_name, k_start, k_final, sse, sse <= 1.000001 * min(sse) OVER (PARTITION BY k_start) AS best
       FROM start_sizes
       JOIN (SELECT set_name, count(*) AS k_final FROM centroids5 GROUP BY ALL) USING (set_name)
       JOIN (SELECT set_name, sum(distance * distance) AS sse FROM assigned GROUP BY ALL) USING (set_name)""",
)

KMEANS_PER_SOURCE = sql.build_query(
    sql.FEED_POINTS_CTE,
    sql.initial_centroids_cte("rough", "shared_start"),
    "centroids0 AS (FROM (SELECT DISTINCT source_id FROM points), shared_start)",
    sql.kmeans_step_ctes(5, per="source_id"),
    "FROM centroids5",
)

KMEANS_STEP_MANY_CENTROIDS = sql.build_query(
    sql.FEED_POINTS_CTE,
    "centroids0 AS (FROM fine_centroids)",
    sql.kmeans_step_ctes(1),
    "FROM centroids1",
)

KMEANS_WEIGHTED_CELLS = sql.build_query(
    """points AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, avg(x) AS x, avg(y) AS y, count(*) AS weight
        FROM point_feed p WHERE isfinite(x) AND isfinite(y) GROUP BY floor(4 * p.x), floor(4 * p.y))""",
    sql.initial_centroids_cte("grid"),
    sql.kmeans_step_ctes(5, centre="sum({} * weight) / sum(weight)"),
    """SELECT cid, x, y, n AS cells, total AS n
       FROM centroids5 JOIN (SELECT cid, sum(weight)::BIGINT AS total FROM assigned5 GROUP BY cid) USING (cid)""",
)

KMEANS_REFILL_EMPTY = sql.build_query(
    sql.FEED_POINTS_CTE,
    sql.initial_centroids_cte("rough", "given"),
    "centroids0 AS (SELECT *, 0 AS refills FROM given)",
    *(
        f"""{sql.nearest(f"assigned{step}", f"centroids{step - 1}")},
        centroids{step} AS MATERIALIZED (
            SELECT cid, coalesce(mean.x, worst.x, old.x) AS x, coalesce(mean.y, worst.y, old.y) AS y,
                   coalesce(mean.n, 0) AS n, refills + (worst.x IS NOT NULL)::INT AS refills
            FROM centroids{step - 1} old
            LEFT JOIN (SELECT cid, avg(x) AS x, avg(y) AS y, count(*) AS n FROM assigned{step} GROUP BY cid) mean
                USING (cid)
            LEFT JOIN (SELECT cid, row_number() OVER (ORDER BY cid) AS place
                       FROM centroids{step - 1} ANTI JOIN assigned{step} USING (cid)) USING (cid)
            LEFT JOIN (SELECT x, y, row_number() OVER (ORDER BY distance DESC, x, y) AS place
                       FROM assigned{step} GROUP BY x, y, distance) worst USING (place))"""
        for step in range(1, 6)
    ),
    "FROM centroids5",
)

KMEANS_MEDIAN_CENTRES = sql.build_query(
    sql.FEED_POINTS_CTE,
    sql.initial_centroids_cte("rough"),
    sql.kmeans_step_ctes(5, centre="median({})"),
    "FROM centroids5",
)

KMEANS_VECTORS = sql.build_query(
    """cells AS MATERIALIZED (
        SELECT vec_id, unnest(range(64))::INT AS dim, unnest(embedding)::DOUBLE AS value FROM embeddings
        WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda value: isfinite(value))) = 64)""",
    """centroids0 AS (
        SELECT dense_rank() OVER (ORDER BY vec_id) - 1 AS cid, dim, value AS coordinate FROM cells QUALIFY cid < 10)""",
    *(f"""centroids{step} AS MATERIALIZED (
            SELECT cid, dim, avg(value) AS coordinate, count(*) AS n
            FROM cells JOIN (
                SELECT vec_id, cid FROM cells JOIN centroids{step - 1} USING (dim) GROUP BY vec_id, cid
                QUALIFY row_number() OVER (
                    PARTITION BY vec_id ORDER BY sum((value - coordinate) ** 2 ORDER BY dim), cid) = 1
            ) USING (vec_id) GROUP BY cid, dim)""" for step in range(1, 6)),
    "FROM centroids5",
)

FARTHEST_FIRST_CENTROIDS = sql.build_query(
    sql.FEED_POINTS_CTE,
    "chosen0 AS (SELECT 0::BIGINT AS cid, x, y, NULL::DOUBLE AS gap FROM points ORDER BY x, y LIMIT 1)",
    *(
        f"""chosen{cid} AS MATERIALIZED (
            FROM chosen{cid - 1} UNION ALL
            (SELECT {cid}, p.x, p.y, min({sql.gap("p", "c")}) AS least_gap FROM points p, chosen{cid - 1} c
             GROUP BY p.x, p.y HAVING least_gap > 0 ORDER BY least_gap DESC, p.x, p.y LIMIT 1))"""
        for cid in range(1, 16)
    ),
    "FROM chosen15",
)


def _reassignment_cte(name: str, source: str) -> str:
    return f"""{name} AS MATERIALIZED (
        SELECT row_id, p.x, p.y, first(c.node ORDER BY {sql.gap("p", "c")}, c.node) AS node
        FROM {source} p JOIN (SELECT node, avg(x) AS x, avg(y) AS y FROM {source} GROUP BY node) c
        ON p.node // 2 = c.node // 2 GROUP BY row_id, p.x, p.y)"""


BISECTING_KMEANS = sql.build_query(
    sql.FEED_POINTS_CTE,
    "level0 AS (SELECT row_id, x, y, 1 AS node FROM points)",
    *(
        f"""cut{level} AS MATERIALIZED (
            SELECT row_id, x, y, 2 * node + if(var_x >= var_y, x > mean_x, y > mean_y)::INT AS node
            FROM level{level - 1} JOIN (
                SELECT node, avg(x) AS mean_x, avg(y) AS mean_y, var_pop(x) AS var_x, var_pop(y) AS var_y
                FROM level{level - 1} GROUP BY node HAVING count(DISTINCT (x, y)) > 1) USING (node)),
        {_reassignment_cte(f"refined{level}", f"cut{level}")},
        {_reassignment_cte(f"level{level}", f"refined{level}")}"""
        for level in range(1, 5)
    ),
    """SELECT node, count(*) AS n, avg(x) AS x, avg(y) AS y, count(*) * (var_pop(x) + var_pop(y)) AS sse
       FROM (FROM level0 UNION ALL FROM level1 UNION ALL FROM level2 UNION ALL FROM level3 UNION ALL FROM level4)
       GROUP BY node""",
)


def _mixture_fit_cte(step: int) -> str:
    return f"""fit{step} AS MATERIALIZED (
        SELECT cid, sum(share) / (SELECT count(*) FROM points) AS weight, mean_x AS x, mean_y AS y,
               sum(share * (m.x - mean_x) ** 2) / sum(share) + 0.001 AS var_x,
               sum(share * (m.y - mean_y) ** 2) / sum(share) + 0.001 AS var_y,
               sum(share * (m.x - mean_x) * (m.y - mean_y)) / sum(share) AS cov_xy
        FROM members{step} m JOIN (
            SELECT cid, sum(share * x) / sum(share) AS mean_x, sum(share * y) / sum(share) AS mean_y
            FROM members{step} GROUP BY cid) USING (cid)
        GROUP BY cid, mean_x, mean_y)"""


GAUSSIAN_MIXTURE = sql.build_query(
    sql.FEED_POINTS_CTE,
    sql.initial_centroids_cte("rough"),
    sql.nearest("assigned", "centroids0"),
    "members0 AS (SELECT cid, x, y, 1::DOUBLE AS share FROM assigned)",
    _mixture_fit_cte(0),
    *(f"""densities{step} AS (
            SELECT row_id, cid, p.x, p.y, p.x - c.x AS dx, p.y - c.y AS dy, var_x * var_y - cov_xy ** 2 AS det,
                   ln(weight / sqrt(det)) - (var_y * dx * dx - 2 * cov_xy * dx * dy + var_x * dy * dy) / det / 2
                       AS log_density
            FROM points p, fit{step - 1} c),
        members{step} AS MATERIALIZED (
            SELECT cid, x, y, odds / sum(odds) OVER (PARTITION BY row_id) AS share
            FROM (SELECT *, exp(log_density - max(log_density) OVER (PARTITION BY row_id)) AS odds
                  FROM densities{step})),
        {_mixture_fit_cte(step)}""" for step in range(1, 6)),
    "FROM fit5",
)
