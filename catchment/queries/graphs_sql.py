"""DuckDB reference SQL for the queries in `graphs` that have deterministic results."""

from catchment.queries import sql_parts as sql

_GRAPH_AND_ROOTS_CTES = (sql.TABLE_GRAPH_CTES, sql.root_list("main"))
_BFS_PARTITION_CTES = (*_GRAPH_AND_ROOTS_CTES, sql.reached())
_MAX_LABEL_CTES = (
    *_GRAPH_AND_ROOTS_CTES,
    sql.reached(edges="declared_edges", hops=6, tie="DESC"),
)

ONE_LABEL_ROUND = sql.build_query(
    sql.TABLE_GRAPH_CTES,
    sql.root_list("wide"),
    """offered AS (
        SELECT dst AS vertex_id, count(*) AS offers, min(src) AS smallest_offer, max(src) AS largest_offer
        FROM edges WHERE src IN (FROM roots) GROUP BY dst)""",
    """SELECT vertex_id, coalesce(offers, 0) AS offers, smallest_offer, largest_offer,
              if(vertex_id IN (FROM roots), vertex_id, smallest_offer) AS bfs_label,
              CASE WHEN vertex_id IN (FROM roots) THEN vertex_id
                   WHEN vertex_id IN (FROM vertices) THEN largest_offer END AS max_label
       FROM vertices FULL JOIN offered USING (vertex_id)""",
)

BFS_VERTEX_LABELS = sql.build_query(*_BFS_PARTITION_CTES, sql.SELECT_FULL_STATE)

MAX_LABEL_VERTEX_LABELS = sql.build_query(*_MAX_LABEL_CTES, sql.SELECT_DECLARED_STATE)

BFS_SIZES = sql.build_query(
    *_BFS_PARTITION_CTES, sql.sizes(sql.SELECT_FULL_STATE), "FROM sizes"
)

MAX_LABEL_SIZES = sql.build_query(
    *_MAX_LABEL_CTES, sql.sizes(sql.SELECT_DECLARED_STATE), "FROM sizes"
)

BFS_UNTIL_EXHAUSTED = sql.build_query(
    *_GRAPH_AND_ROOTS_CTES, sql.reached(hops=None), sql.SELECT_FULL_STATE
)

BFS_UNDIRECTED = sql.build_query(
    *_GRAPH_AND_ROOTS_CTES,
    "links AS MATERIALIZED (FROM edges UNION SELECT dst, src FROM edges)",
    sql.reached(edges="links"),
    sql.SELECT_FULL_STATE,
)

BFS_ROUND_PROGRESS = sql.build_query(
    *_BFS_PARTITION_CTES,
    """SELECT label, round_no::INT AS round_no, count(*) FILTER (depth = round_no) AS gained,
              count(*) FILTER (depth <= round_no) AS size,
              coalesce(sum(sent) FILTER (depth = round_no - 1), 0)::BIGINT AS offers
       FROM range(9) numbers(round_no), reached
       LEFT JOIN (SELECT src AS vertex_id, count(*) AS sent FROM edges GROUP BY src) USING (vertex_id)
       GROUP BY label, round_no""",
)

BFS_PATHS = sql.build_query(
    *_BFS_PARTITION_CTES,
    """parents AS MATERIALIZED (
        SELECT dst AS vertex_id, min(src) AS parent
        FROM edges JOIN reached a ON a.vertex_id = src JOIN reached b ON b.vertex_id = dst
        WHERE a.label = b.label AND a.depth + 1 = b.depth GROUP BY dst)""",
    """routes AS (
        SELECT vertex_id, NULL::BIGINT AS parent, [vertex_id] AS route FROM roots
        UNION ALL
        SELECT p.vertex_id, p.parent, list_append(route, p.vertex_id)
        FROM routes r JOIN parents p ON p.parent = r.vertex_id)""",
    "FROM reached JOIN routes USING (vertex_id)",
)

ROOT_DISTANCES = sql.build_query(*_BFS_PARTITION_CTES, "FROM reached_hops")

BFS_TIE_BOUNDS = sql.build_query(
    *_BFS_PARTITION_CTES,
    """contested AS (
        SELECT list(root_id) AS rivals FROM reached_hops JOIN reached USING (vertex_id)
        WHERE hops = depth GROUP BY vertex_id)""",
    """SELECT vertex_id AS label, count(*) FILTER (rivals = [vertex_id]) AS at_least, count(*) AS at_most,
              count(*) FILTER (list_min(rivals) = vertex_id) AS if_smallest,
              count(*) FILTER (list_max(rivals) = vertex_id) AS if_largest
       FROM roots JOIN contested ON list_contains(rivals, vertex_id) GROUP BY vertex_id""",
)

TOP_DEGREE_ROOTS_PARTITION = sql.build_query(
    sql.TABLE_GRAPH_CTES,
    """roots AS MATERIALIZED (
        SELECT vertex_id, count(DISTINCT dst) AS root_degree
        FROM vertices LEFT JOIN edges ON src = vertex_id AND dst <> src
        GROUP BY vertex_id ORDER BY root_degree DESC, vertex_id LIMIT 10)""",
    sql.reached(),
    sql.sizes(sql.SELECT_FULL_STATE),
    "SELECT label, size, root_degree FROM sizes LEFT JOIN roots ON vertex_id = label",
)

COMPARE_ROOT_SETS = sql.build_query(
    sql.TABLE_GRAPH_CTES,
    "roots AS (FROM vertices SEMI JOIN graph_roots USING (vertex_id))",
    sql.reached(),
    """states AS MATERIALIZED (
        SELECT set_name, h.vertex_id, root_id AS label, hops
        FROM reached_hops h JOIN graph_roots r ON r.vertex_id = root_id
        QUALIFY row_number() OVER (PARTITION BY set_name, h.vertex_id ORDER BY hops, root_id) = 1)""",
    """coverage AS (
        SELECT set_name, count(*) AS roots, sum(size)::BIGINT AS reached, max(size) AS largest,
               sum(hops) / sum(size) AS mean_depth
        FROM (SELECT set_name, label, count(*) AS size, sum(hops) AS hops
              FROM states SEMI JOIN vertices USING (vertex_id) GROUP BY set_name, label)
        GROUP BY set_name)""",
    """cuts AS (
        SELECT s.set_name, count(*) FILTER (a.label IS DISTINCT FROM b.label) AS cut_edges
        FROM (SELECT DISTINCT set_name FROM graph_roots) s LEFT JOIN edges ON true
        LEFT JOIN states a ON a.set_name = s.set_name AND a.vertex_id = src
        LEFT JOIN states b ON b.set_name = s.set_name AND b.vertex_id = dst
        GROUP BY s.set_name)""",
    """SELECT set_name, coalesce(c.roots, 0) AS roots, coalesce(c.reached, 0) AS reached,
              (SELECT count(*) FROM vertices) - coalesce(c.reached, 0) AS unreached,
              coalesce(largest, 0) AS largest, mean_depth, cut_edges
       FROM cuts LEFT JOIN coverage c USING (set_name)""",
)

COVER_UNREACHED_VERTICES = sql.build_query(
    *_BFS_PARTITION_CTES,
    "leftovers AS MATERIALIZED (FROM vertices ANTI JOIN reached USING (vertex_id))",
    "leftover_edges AS (FROM edges WHERE src IN (FROM leftovers) AND dst IN (FROM leftovers))",
    sql.connected_components_ctes("leftovers", "leftover_edges"),
    """SELECT vertex_id, coalesce(r.label, component) AS label, r.label IS NULL AS leftover
       FROM vertices LEFT JOIN reached r USING (vertex_id) LEFT JOIN components USING (vertex_id)""",
)

COMPONENT_ROOT_COVERAGE = sql.build_query(
    *_GRAPH_AND_ROOTS_CTES,
    sql.connected_components_ctes("all_ids", "edges"),
    """SELECT component, count(*) AS size, count(*) FILTER (vertex_id IN (FROM vertices)) AS declared,
              coalesce(sum(sent), 0)::BIGINT AS edges, count(*) FILTER (vertex_id IN (FROM roots)) AS roots
       FROM components
       LEFT JOIN (SELECT src AS vertex_id, count(*) AS sent FROM edges GROUP BY src) USING (vertex_id)
       GROUP BY component""",
)

REFINE_PARTITION_BY_MAJORITY = sql.build_query(
    *_BFS_PARTITION_CTES,
    "voters AS (FROM edges UNION SELECT dst, src FROM edges UNION SELECT vertex_id, vertex_id FROM reached)",
    "labels0 AS (SELECT vertex_id, label FROM reached)",
    *(
        f"""labels{round_no} AS MATERIALIZED (
            SELECT own.vertex_id, if(own.vertex_id IN (FROM roots), own.label, other.label) AS label
            FROM labels{round_no - 1} own JOIN voters ON dst = own.vertex_id
            JOIN labels{round_no - 1} other ON other.vertex_id = src
            GROUP BY own.vertex_id, own.label, other.label
            QUALIFY row_number() OVER (
                PARTITION BY own.vertex_id ORDER BY count(*) DESC, other.label <> own.label, other.label) = 1)"""
        for round_no in (1, 2, 3)
    ),
    """SELECT vertex_id, labels0.label AS first_label, labels3.label
       FROM vertices LEFT JOIN labels0 USING (vertex_id) LEFT JOIN labels3 USING (vertex_id)""",
)

VERTEX_CATEGORY_SPREAD = sql.build_query(
    sql.TABLE_GRAPH_CTES,
    """known0 AS (
        SELECT DISTINCT vertex_id, category, 0 AS round_no, 1::DOUBLE AS confidence
        FROM graph_vertices WHERE category IS NOT NULL)""",
    *(
        f"""known{round_no} AS MATERIALIZED (
            FROM known{round_no - 1} UNION ALL
            SELECT dst, category, {round_no}, votes / sum(votes) OVER (PARTITION BY dst)
            FROM (SELECT dst, category, count(DISTINCT src) AS votes
                  FROM declared_edges JOIN known{round_no - 1} ON vertex_id = src
                  WHERE dst NOT IN (SELECT vertex_id FROM known{round_no - 1}) GROUP BY dst, category)
            QUALIFY row_number() OVER (PARTITION BY dst ORDER BY votes DESC, category) = 1)"""
        for round_no in range(1, 7)
    ),
    """SELECT DISTINCT vertex_id, known6.category AS predicted, round_no, confidence
       FROM graph_vertices LEFT JOIN known6 USING (vertex_id) WHERE graph_vertices.category IS NULL""",
)

GRAPH_DEGREE_PROFILE = sql.build_query(
    sql.TABLE_GRAPH_CTES,
    """SELECT vertex_id, vertex_id IN (FROM vertices) AS declared,
              (SELECT count(*) FROM edges WHERE src = vertex_id) AS out_edges,
              (SELECT count(*) FROM edges WHERE dst = vertex_id) AS in_edges,
              (SELECT count(DISTINCT dst) FROM edges WHERE src = vertex_id AND dst <> src) AS out_degree,
              (SELECT count(DISTINCT src) FROM edges WHERE dst = vertex_id AND dst <> src) AS in_degree,
              (SELECT count(*) FROM edges WHERE src = vertex_id AND dst = src) AS self_loops
       FROM all_ids""",
)

PARTITION_EDGE_CUT = sql.build_query(
    *_BFS_PARTITION_CTES,
    sql.endpoint_labels_cte(),
    """parts AS (
        SELECT coalesce(label, -1) AS label, count(*) FILTER (vertex_id IN (FROM vertices)) AS declared
        FROM all_ids LEFT JOIN reached USING (vertex_id) GROUP BY ALL)""",
    """counted AS (
        SELECT *, (SELECT count(*) FROM labelled WHERE src_label = label AND dst_label = label) AS inside,
               (SELECT count(*) FROM labelled WHERE src_label = label AND dst_label <> label) AS leaving,
               (SELECT count(*) FROM labelled WHERE src_label <> label AND dst_label = label) AS entering
        FROM parts)""",
    """SELECT counted.*, leaving / nullif(inside + leaving, 0) AS cut_share,
              inside / m - (inside + leaving) * (inside + entering) / m ** 2 AS modularity
       FROM counted, (SELECT nullif(count(*), 0) AS m FROM edges)""",
)

PARTITION_HALO_VERTICES = sql.build_query(
    *_BFS_PARTITION_CTES,
    sql.endpoint_labels_cte(),
    """SELECT src_label AS label, dst AS vertex_id, dst_label AS home_label, count(DISTINCT src) AS senders
       FROM labelled WHERE src_label <> dst_label GROUP BY ALL""",
)

EXPORT_ADJACENCY_FILES = sql.build_query(
    sql.TABLE_GRAPH_CTES,
    """SELECT vertex_id, concat_ws(',', vertex_id, string_agg(dst, ',' ORDER BY dst)) AS out_line
       FROM vertices FULL JOIN (SELECT src AS vertex_id, dst FROM edges) USING (vertex_id) GROUP BY vertex_id""",
)

EXPORT_SHORT_ADJACENCY_LINES = sql.build_query(
    sql.TABLE_GRAPH_CTES,
    """numbered AS (
        SELECT src AS vertex_id, dst, (row_number() OVER (PARTITION BY src ORDER BY dst) - 1) // 100 AS part
        FROM edges)""",
    """SELECT vertex_id, concat_ws(',', vertex_id, string_agg(dst, ',' ORDER BY dst)) AS out_line
       FROM vertices FULL JOIN numbered USING (vertex_id) GROUP BY vertex_id, part""",
)

EXPORT_GRAPH_BY_PARTITION = sql.build_query(
    *_BFS_PARTITION_CTES,
    """SELECT vertex_id, coalesce(r.label, -1) AS label,
              row_number() OVER (PARTITION BY r.label ORDER BY vertex_id) - 1 AS local_id,
              coalesce((SELECT list(dst ORDER BY dst) FROM edges WHERE src = vertex_id), []) AS adjacent
       FROM all_ids LEFT JOIN reached r USING (vertex_id)""",
)

MERGE_EDGE_CHANGES = sql.build_query(
    sql.TABLE_GRAPH_CTES,
    sql.RESOLVED_CHANGES_CTES,
    """SELECT src, dst, change_id, NOT EXISTS (FROM edges old WHERE old.src = e.src AND old.dst = e.dst) AS is_new
       FROM edited_edges e LEFT JOIN decided USING (src, dst)""",
)

REPARTITION_AFTER_CHANGES = sql.build_query(
    *_BFS_PARTITION_CTES,
    sql.RESOLVED_CHANGES_CTES,
    sql.reached("updated", edges="edited_edges"),
    """SELECT vertex_id, a.label AS old_label, a.depth AS old_depth, b.label AS new_label, b.depth AS new_depth
       FROM vertices LEFT JOIN reached a USING (vertex_id) LEFT JOIN updated b USING (vertex_id)
       WHERE a.label IS DISTINCT FROM b.label OR a.depth IS DISTINCT FROM b.depth""",
)
