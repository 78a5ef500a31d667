"""DuckDB reference queries for the route report jobs."""

from routeledger.plans.distances_sql import ROAD_MATRIX
from routeledger.plans.roads_sql import EDGE_SPEEDS
from routeledger.plans.search_logs_sql import SCORED_LOG

BEST_ORDERS = f"""
{SCORED_LOG},
baseline AS (FROM scored QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY generation, cand_id) = 1),
legs AS (SELECT route_id, leg_no, from_id, to_id FROM candidate_legs JOIN best USING (route_id, generation, cand_id))"""

TRACED_LEGS = f"""
{BEST_ORDERS}, {ROAD_MATRIX},
measured_legs AS (FROM legs JOIN matrix USING (route_id, from_id, to_id)),
steps_back AS (
    SELECT a.route_id, a.origin, e.dst, min(e.src) AS src FROM reached a
    JOIN route_edges e ON e.route_id = a.route_id AND e.src = a.node_id
    JOIN reached b ON b.route_id = a.route_id AND b.origin = a.origin AND b.node_id = e.dst
    WHERE b.cost = a.cost + length_mm * 1000000 + 1
    GROUP BY ALL
),
walk(route_id, leg_no, origin, node_id, next_node, steps_left) AS (
    SELECT route_id, leg_no, from_node, to_node, NULL::BIGINT, 0 FROM measured_legs WHERE source = 'road'
    UNION ALL
    SELECT w.route_id, leg_no, w.origin, src, dst, steps_left + 1
    FROM walk w JOIN steps_back s ON s.route_id = w.route_id AND s.origin = w.origin AND s.dst = w.node_id
),
passes AS (
    SELECT route_id, area_id, node_id AS src, next_node AS dst
    FROM walk JOIN routes USING (route_id) WHERE next_node IS NOT NULL
)"""

ITINERARY = f"""
WITH {BEST_ORDERS},
steps AS (SELECT route_id, leg_no AS step, to_id AS stop_id FROM legs
          UNION ALL SELECT route_id, 0, from_id FROM legs WHERE leg_no = 1)
SELECT route_id, step, stop_id, role, name, lat, lng FROM steps JOIN stops USING (route_id, stop_id)
"""

ROUTE_LEGS = f"""
WITH {BEST_ORDERS}
SELECT l.route_id, leg_no, from_id, to_id, a.name AS from_name, b.name AS to_name,
       ((straight_mm + 50) // 100 * 0.1)::DECIMAL(12, 1) AS dist_m
FROM legs l JOIN pairs USING (route_id, from_id, to_id)
JOIN stops a ON a.route_id = l.route_id AND a.stop_id = from_id
JOIN stops b ON b.route_id = l.route_id AND b.stop_id = to_id
"""

ROUTE_IMPROVEMENT = f"""
WITH {BEST_ORDERS}
SELECT route_id, r.dist_m AS random_m, b.dist_m AS best_m,
       (r.dist_mm - b.dist_mm) / nullif(r.dist_mm, 0) * 100 AS saved_pct
FROM best b JOIN baseline r USING (route_id)
"""

COMPARE_ROUTES = f"""
WITH {BEST_ORDERS},
cases AS (SELECT *, 'random' AS case_name FROM baseline UNION ALL SELECT *, 'optimized' FROM best)
SELECT route_id, case_name, c.visits::VARCHAR AS visits_text,
       ((c.dist_mm + 5) // 10 * 0.01)::DECIMAL(18, 2) AS dist_m,
       ((c.dist_mm + 500) // 1000 * 0.001)::DECIMAL(18, 3) AS dist_km,
       (r.dist_mm - c.dist_mm) / nullif(r.dist_mm, 0) * 100 AS saved_pct
FROM cases c JOIN baseline r USING (route_id)
"""

PUBLISH_ROUTE_REPORTS = f"""
WITH {BEST_ORDERS},
runs AS (SELECT route_id, count(*)::INTEGER AS generations_run FROM history GROUP BY ALL)
SELECT route_id, len(b.visits)::INTEGER AS via_count, 'haversine' AS source, generations_run,
       b.generation AS best_generation,
       ((r.dist_mm + 5) // 10 * 0.01)::DECIMAL(18, 2) AS random_m,
       ((b.dist_mm + 5) // 10 * 0.01)::DECIMAL(18, 2) AS best_m,
       ((r.dist_mm + 500) // 1000 * 0.001)::DECIMAL(18, 3) AS random_km,
       ((b.dist_mm + 500) // 1000 * 0.001)::DECIMAL(18, 3) AS best_km,
       (((r.dist_mm - b.dist_mm) * 20000 + r.dist_mm) // nullif(2 * r.dist_mm, 0) * 0.01)::DECIMAL(5, 2) AS saved_pct
FROM best b JOIN baseline r USING (route_id) JOIN runs USING (route_id)
"""

RUN_SUMMARY = f"""
SELECT r.*, NULL::BIGINT AS seed, population, NULL::INTEGER AS generations, NULL::DOUBLE AS crossover,
       NULL::DOUBLE AS swap, NULL::DOUBLE AS reversal, NULL::INTEGER AS elite, NULL::INTEGER AS tournament,
       NULL::INTEGER AS patience
FROM ({PUBLISH_ROUTE_REPORTS}) r
JOIN (SELECT route_id, max(members)::INTEGER AS population
      FROM (SELECT route_id, count(DISTINCT cand_id) AS members FROM route_candidates GROUP BY route_id, generation)
      GROUP BY route_id) USING (route_id)
"""

LEG_GEOMETRY = f"""
WITH RECURSIVE {TRACED_LEGS},
courses AS (
    SELECT route_id, leg_no, list(struct_pack(lat, lng) ORDER BY steps_left DESC) AS points
    FROM walk JOIN route_nodes USING (route_id, node_id) GROUP BY ALL
)
SELECT l.route_id, leg_no, from_id, to_id, source, dist_m,
       coalesce(points, [struct_pack(a.lat, a.lng), struct_pack(b.lat, b.lng)]) AS points
FROM measured_legs l LEFT JOIN courses USING (route_id, leg_no)
JOIN stops a ON a.route_id = l.route_id AND a.stop_id = from_id
JOIN stops b ON b.route_id = l.route_id AND b.stop_id = to_id
"""

ROUTE_DRIVE_TIMES = f"""
WITH RECURSIVE {TRACED_LEGS}, {EDGE_SPEEDS},
streets AS (FROM speeds QUALIFY row_number() OVER (PARTITION BY area_id, src, dst ORDER BY length_mm, edge_key) = 1),
driving AS (
    SELECT route_id, count(*) AS edge_passes, if(count(travel_s) = count(*), sum(travel_s), NULL) AS drive_s
    FROM passes JOIN streets USING (area_id, src, dst) GROUP BY ALL
),
lengths AS (
    SELECT route_id, sum(if(source = 'road', dist_m, 0)) AS road_m, sum(if(source = 'road', 0, dist_m)) AS straight_m
    FROM measured_legs GROUP BY ALL
)
SELECT route_id, road_m, straight_m, coalesce(d.edge_passes, 0) AS edge_passes,
       if(d.edge_passes IS NULL, 0, drive_s) AS drive_s
FROM lengths LEFT JOIN driving d USING (route_id)
"""

STREET_USAGE = f"""
WITH RECURSIVE {TRACED_LEGS}
SELECT area_id, src, dst, count(*) AS pass_count, count(DISTINCT route_id) AS route_count FROM passes GROUP BY ALL
"""
