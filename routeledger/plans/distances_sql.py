"""DuckDB reference queries for the distance jobs."""

from routeledger.plans.roads_sql import DRIVABLE_NETWORK, ROUTE_GRAPHS
from routeledger.plans.stops_sql import USABLE_STOPS, great_circle

GREAT_CIRCLE_PAIRS = f"""
pairs AS (
    SELECT route_id, a.stop_id AS from_id, b.stop_id AS to_id, {great_circle("a", "b")} AS straight_m,
           floor(straight_m * 1000 + 0.5)::BIGINT AS straight_mm
    FROM stops a JOIN stops b USING (route_id)
)"""

# Path cost is encoded as length in millimetres * 1,000,000 + edge count.
ROAD_MATRIX = f"""
{DRIVABLE_NETWORK}, {ROUTE_GRAPHS},
snaps AS (
    SELECT route_id, stop_id, node_id FROM stops s JOIN route_nodes n USING (route_id)
    QUALIFY row_number() OVER (PARTITION BY route_id, stop_id ORDER BY {great_circle("s", "n")}, node_id) = 1
),
reached(route_id, origin, node_id, cost) USING KEY (route_id, origin, node_id) AS (
    SELECT DISTINCT route_id, node_id, node_id, 0::BIGINT FROM snaps
    UNION ALL
    SELECT r.route_id, r.origin, e.dst, min(r.cost + length_mm * 1000000 + 1) FROM reached r
    JOIN route_edges e ON e.route_id = r.route_id AND e.src = r.node_id
    LEFT JOIN recurring.reached known ON known.route_id = r.route_id AND known.origin = r.origin AND known.node_id = dst
    WHERE known.cost IS NULL OR r.cost + length_mm * 1000000 + 1 < known.cost
    GROUP BY ALL
),
matrix AS (
    SELECT p.*, a.node_id AS from_node, b.node_id AS to_node, cost // 1000000 AS road_mm,
           coalesce(road_mm / 1000, straight_m) AS dist_m, if(cost IS NULL, 'haversine', 'road') AS source
    FROM pairs p
    LEFT JOIN snaps a ON a.route_id = p.route_id AND a.stop_id = from_id
    LEFT JOIN snaps b ON b.route_id = p.route_id AND b.stop_id = to_id
    LEFT JOIN reached r ON r.route_id = p.route_id AND r.origin = a.node_id AND r.node_id = b.node_id
)"""

HAVERSINE_MATRIX = f"""
WITH {USABLE_STOPS}, {GREAT_CIRCLE_PAIRS}
SELECT route_id, from_id, to_id, straight_m AS dist_m FROM pairs
"""

NETWORK_DISTANCES = f"""
WITH RECURSIVE {USABLE_STOPS}, {GREAT_CIRCLE_PAIRS}, {ROAD_MATRIX}
SELECT route_id, from_id, to_id, dist_m FROM matrix WHERE source = 'road'
"""

BUILD_DISTANCE_MATRIX = f"""
WITH RECURSIVE {USABLE_STOPS}, {GREAT_CIRCLE_PAIRS}, {ROAD_MATRIX}
SELECT route_id, from_id, to_id, dist_m, source FROM matrix
"""

DETOUR_AUDIT = f"""
WITH RECURSIVE {USABLE_STOPS}, {GREAT_CIRCLE_PAIRS}, {ROAD_MATRIX}
SELECT m.route_id, count(m.road_mm) AS road_pairs, count(*) - count(m.road_mm) AS fallback_pairs,
       count(*) FILTER (m.from_id < m.to_id AND m.road_mm IS DISTINCT FROM back.road_mm) AS asymmetric_pairs,
       sum(m.road_mm) / 1000 / nullif(sum(m.straight_m) FILTER (m.source = 'road'), 0) AS detour_factor
FROM matrix m JOIN matrix back ON back.route_id = m.route_id AND back.from_id = m.to_id AND back.to_id = m.from_id
WHERE m.from_id <> m.to_id
GROUP BY m.route_id
"""
