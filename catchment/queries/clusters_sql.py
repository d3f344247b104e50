"""DuckDB reference SQL for the queries in `clusters` that have deterministic results."""

from catchment.queries import sql_parts as sql

_GRID_ASSIGNMENT_CTES = (
    sql.FEED_POINTS_CTE,
    sql.initial_centroids_cte("grid"),
    sql.nearest("assigned", "centroids0"),
)


def _fitted_model_ctes(set_name: str) -> tuple[str, ...]:
    """Build CTEs for five k-means steps and `members`, the step 5 assignments with distances to the new centroids."""
    members_cte = f"""members AS MATERIALIZED (
        SELECT p.* EXCLUDE (distance), {sql.gap("p", "c")} AS distance
        FROM assigned5 p JOIN centroids5 c USING (cid))"""
    return (
        sql.FEED_POINTS_CTE,
        sql.initial_centroids_cte(set_name),
        sql.kmeans_step_ctes(5),
        members_cte,
    )


NEAREST_CENTROID = sql.build_query(
    *_GRID_ASSIGNMENT_CTES, "SELECT point_id, x, y, cid, distance FROM assigned"
)

CLUSTER_PROFILE = sql.build_query(
    *_fitted_model_ctes("grid"),
    """SELECT cid, count(*) AS n, avg(x) AS x, avg(y) AS y, sum(distance * distance) AS sse, max(distance) AS radius,
              min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
              min(point_id) FILTER (distance <= closest + 1e-9) AS central_id
       FROM (SELECT *, min(distance) OVER (PARTITION BY cid) AS closest FROM members) GROUP BY cid""",
)

CLUSTER_OUTLIERS = sql.build_query(
    *_fitted_model_ctes("grid"),
    """SELECT cid, row_number() OVER (PARTITION BY cid ORDER BY distance DESC, point_id)::INT AS place,
              point_id, x, y, distance
       FROM (SELECT DISTINCT cid, point_id, x, y, distance FROM members) QUALIFY place <= 10""",
)

CLUSTER_SILHOUETTE = sql.build_query(
    *_fitted_model_ctes("rough"),
    "errors AS (SELECT cid, sum(distance * distance) AS sse FROM members GROUP BY cid)",
    f"""gaps AS (
        SELECT row_id, p.cid,
               min((c.n * {sql.gap("p", "c")} ** 2 + sse) / nullif(c.n - 1, 0)) FILTER (c.cid = p.cid) AS own,
               min({sql.gap("p", "c")} ** 2 + sse / c.n) FILTER (c.cid <> p.cid) AS other
        FROM members p, centroids5 c JOIN errors ON errors.cid = c.cid GROUP BY row_id, p.cid)""",
    """SELECT cid, count(*) AS n, avg(score) AS silhouette, count(*) FILTER (score < 0) AS misfits
       FROM (SELECT cid, coalesce((other - own) / nullif(greatest(own, other), 0), 0) AS score FROM gaps)
       GROUP BY cid""",
)

CLUSTER_SEPARATION = sql.build_query(
    *_fitted_model_ctes("grid"),
    """clusters AS MATERIALIZED (
        FROM centroids5 JOIN (SELECT cid, avg(distance) AS scatter FROM members GROUP BY cid) USING (cid))""",
    f"""rivals AS (
        SELECT a.cid, a.scatter, (a.scatter + b.scatter) / {sql.gap("a", "b")} AS overlap, b.cid AS rival
        FROM clusters a LEFT JOIN clusters b ON a.cid <> b.cid
        QUALIFY row_number() OVER (PARTITION BY a.cid ORDER BY overlap DESC, b.cid) = 1)""",
    "SELECT *, avg(overlap) OVER () AS model_index FROM rivals",
)

CLUSTER_BORDERS = sql.build_query(
    sql.FEED_POINTS_CTE,
    sql.initial_centroids_cte("grid"),
    f"""ranked AS (
        SELECT row_id, cid, {sql.gap("p", "c")} AS distance,
               row_number() OVER (PARTITION BY row_id ORDER BY distance, cid) AS place
        FROM points p, centroids0 c QUALIFY place <= 2)""",
    """SELECT a.cid, b.cid AS second_cid, count(*) AS n, count(*) FILTER (b.distance - a.distance < 0.1) AS close_n,
              count(*) FILTER (b.distance - a.distance < 1e-9) AS tied_n
       FROM ranked a JOIN ranked b USING (row_id) WHERE a.place = 1 AND b.place = 2 GROUP BY a.cid, b.cid""",
)

CLUSTERING_AGREEMENT = sql.build_query(
    sql.FEED_POINTS_CTE,
    sql.initial_centroids_cte("grid"),
    sql.kmeans_step_ctes(5),
    sql.initial_centroids_cte("trial_128_a", "other_centroids0"),
    sql.kmeans_step_ctes(5, prefix="other_"),
    "paired AS (SELECT a.cid AS a, b.cid AS b FROM assigned5 a JOIN other_assigned5 b USING (row_id))",
    *(
        f"""{name} AS (
            SELECT sum(n * (n - 1) / 2) AS pairs, -sum(n / total * ln(n / total)) AS entropy
            FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS total FROM paired GROUP BY {keys}))"""
        for name, keys in (("joint", "a, b"), ("one", "a"), ("two", "b"))
    ),
    """SELECT n, (joint.pairs - expected) / nullif((one.pairs + two.pairs) / 2 - expected, 0) AS adjusted_rand,
              (one.entropy + two.entropy - joint.entropy) / nullif((one.entropy + two.entropy) / 2, 0) AS nmi
       FROM joint, one, two, (SELECT count(*) AS n FROM paired),
            LATERAL (SELECT one.pairs * two.pairs / nullif(n * (n - 1) / 2, 0) AS expected)""",
)

CLUSTER_MIGRATION = sql.build_query(
    sql.FEED_POINTS_CTE,
    sql.initial_centroids_cte("rough"),
    sql.kmeans_step_ctes(5),
    sql.nearest("assigned", "centroids5"),
    """SELECT old.cid AS old_cid, final.cid AS new_cid, count(*) AS n,
              count(*) / sum(count(*)) OVER (PARTITION BY old.cid) AS share
       FROM assigned1 old JOIN assigned final USING (row_id) GROUP BY old.cid, final.cid""",
)

CLUSTER_DAILY_DRIFT = sql.build_query(
    *_GRID_ASSIGNMENT_CTES,
    f"""daily AS (
        SELECT cid, {sql.utc_day("observed_at")} AS utc_day, count(*) AS n, avg(x) AS x, avg(y) AS y
        FROM assigned WHERE observed_at IS NOT NULL GROUP BY ALL)""",
    """SELECT *, n / sum(n) OVER (PARTITION BY utc_day) AS share,
              sqrt((x - lag(x) OVER by_day) ** 2 + (y - lag(y) OVER by_day) ** 2) AS shift
       FROM daily WINDOW by_day AS (PARTITION BY cid ORDER BY utc_day)""",
)

DENSE_CELL_REGIONS = sql.build_query(
    *_fitted_model_ctes("grid"),
    """dense AS MATERIALIZED (
        SELECT floor(4 * x)::BIGINT AS cell_x, floor(4 * y)::BIGINT AS cell_y, count(*) AS n
        FROM points GROUP BY cell_x, cell_y QUALIFY n >= avg(n) OVER ())""",
    """walks(cell_x, cell_y, depth, cid) AS (
        SELECT cell_x, cell_y, 0, cid FROM centroids5 JOIN dense ON cell_x = floor(4 * x) AND cell_y = floor(4 * y)
        UNION
        SELECT d.cell_x, d.cell_y, depth + 1, cid
        FROM walks w, range(-1, 2) a(dx), range(-1, 2) b(dy), dense d
        WHERE d.cell_x = w.cell_x + dx AND d.cell_y = w.cell_y + dy AND depth < 8)""",
    """SELECT cell_x, cell_y, n, depth, cid FROM dense LEFT JOIN walks USING (cell_x, cell_y)
       QUALIFY row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY depth, cid) = 1""",
)

CLUSTER_CATEGORY_CLASSIFIER = sql.build_query(
    *_fitted_model_ctes("grid"),
    """winners AS (
        SELECT cid, category AS predicted, votes / sum(votes) OVER (PARTITION BY cid) AS confidence
        FROM (SELECT cid, category, count(DISTINCT point_id) AS votes FROM members
              WHERE category IS NOT NULL GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY cid ORDER BY votes DESC, category) = 1)""",
    """SELECT DISTINCT point_id, cid, predicted, confidence
       FROM members LEFT JOIN winners USING (cid) WHERE category IS NULL""",
)
