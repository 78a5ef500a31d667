"""DuckDB reference queries for the road network jobs."""

from routeledger.plans.stops_sql import USABLE_STOPS, great_circle

DRIVABLE_NETWORK = """
all_edges AS (
    SELECT DISTINCT *, coalesce(
        highway NOT IN ('footway', 'path', 'cycleway', 'pedestrian', 'steps', 'track', 'service', 'construction')
        AND isfinite(length_m) AND length_m >= 0 AND isfinite(src_lat + src_lng + dst_lat + dst_lng)
        AND abs(src_lat) <= 90 AND abs(src_lng) <= 180 AND abs(dst_lat) <= 90 AND abs(dst_lng) <= 180,
        false) AS drivable
    FROM road_edges
),
edges AS (SELECT *, floor(length_m * 1000 + 0.5)::BIGINT AS length_mm FROM all_edges WHERE drivable),
nodes AS (
    SELECT * FROM (
        SELECT area_id, src AS node_id, src_lat AS lat, src_lng AS lng FROM edges
        UNION ALL SELECT area_id, dst, dst_lat, dst_lng FROM edges)
    QUALIFY row_number() OVER (PARTITION BY area_id, node_id ORDER BY lat, lng) = 1
)"""

EDGE_SPEEDS = """
limits AS (SELECT *, if(isfinite(maxspeed_kph) AND maxspeed_kph > 0, maxspeed_kph, NULL) AS posted_kph FROM edges),
class_means AS (SELECT area_id, highway, avg(posted_kph) AS class_kph FROM limits GROUP BY ALL),
area_means AS (SELECT area_id, avg(class_kph) AS area_kph FROM class_means GROUP BY ALL),
speeds AS (
    SELECT *, coalesce(posted_kph, class_kph, area_kph) AS speed_kph, length_m * 3.6 / speed_kph AS travel_s,
           CASE WHEN posted_kph IS NOT NULL THEN 'posted' WHEN class_kph IS NOT NULL THEN 'class'
                WHEN area_kph IS NOT NULL THEN 'area' ELSE 'none' END AS speed_source
    FROM limits JOIN class_means USING (area_id, highway) JOIN area_means USING (area_id)
)"""

ROUTE_GRAPHS = """
route_nodes AS (
    SELECT route_id, n.* FROM routes JOIN nodes n USING (area_id)
    WHERE abs(lat - center_lat) <= degrees(1500 / 6371000)
      AND abs(lng - center_lng) <= degrees(1500 / 6371000) / cos(radians(center_lat))
),
route_edges AS (
    SELECT a.route_id, e.* FROM edges e
    JOIN route_nodes a ON a.area_id = e.area_id AND a.node_id = e.src
    JOIN route_nodes b ON b.route_id = a.route_id AND b.node_id = e.dst
)"""

AREA_SNAPS = f"""
snaps AS (
    SELECT s.route_id, stop_id, role, r.area_id, node_id, if(node_id IS NULL, NULL, {great_circle("s", "n")}) AS gap_m
    FROM stops s JOIN routes r USING (route_id) LEFT JOIN nodes n ON n.area_id = r.area_id
    QUALIFY row_number() OVER (PARTITION BY s.route_id, stop_id ORDER BY gap_m, node_id) = 1
)"""

LOAD_ROAD_NETWORK = f"""
WITH {DRIVABLE_NETWORK}
SELECT e.area_id, src, dst, edge_key, a.lat AS src_lat, a.lng AS src_lng, b.lat AS dst_lat, b.lng AS dst_lng,
       length_m, highway, maxspeed_kph
FROM edges e
JOIN nodes a ON a.area_id = e.area_id AND a.node_id = src
JOIN nodes b ON b.area_id = e.area_id AND b.node_id = dst
"""

NETWORK_SIZE = f"""
WITH {DRIVABLE_NETWORK}
SELECT area_id, (SELECT count(*) FROM nodes n WHERE n.area_id = e.area_id) AS node_count,
       count(*) FILTER (drivable) AS edge_count, count(*) FILTER (NOT drivable) AS dropped_count,
       coalesce(sum(length_m) FILTER (drivable), 0) AS length_m
FROM all_edges e GROUP BY area_id
"""

IMPUTE_EDGE_SPEEDS = f"""
WITH {DRIVABLE_NETWORK}, {EDGE_SPEEDS}
SELECT area_id, src, dst, edge_key, highway, speed_kph, speed_source FROM speeds
"""

EDGE_TRAVEL_TIMES = f"""
WITH {DRIVABLE_NETWORK}, {EDGE_SPEEDS}
SELECT area_id, src, dst, edge_key, speed_kph, speed_source, travel_s FROM speeds
"""

CLIP_NETWORK = f"""
WITH {USABLE_STOPS}, {DRIVABLE_NETWORK}, {ROUTE_GRAPHS}
SELECT route_id, src, dst, edge_key, area_id, length_m FROM route_edges
"""

SNAP_TO_NETWORK = f"""
WITH {USABLE_STOPS}, {DRIVABLE_NETWORK}, {AREA_SNAPS}
SELECT route_id, stop_id, node_id, gap_m FROM snaps
"""

ROAD_COMPONENTS = f"""
WITH RECURSIVE {DRIVABLE_NETWORK},
links AS (SELECT area_id, src, dst FROM edges UNION SELECT area_id, dst, src FROM edges),
pieces(area_id, node_id, component_id) USING KEY (area_id, node_id) AS (
    SELECT area_id, node_id, node_id FROM nodes
    UNION ALL
    SELECT l.area_id, l.dst, min(p.component_id) FROM pieces p
    JOIN links l ON l.area_id = p.area_id AND l.src = p.node_id
    JOIN recurring.pieces known ON known.area_id = l.area_id AND known.node_id = l.dst
    WHERE p.component_id < known.component_id
    GROUP BY ALL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY area_id, component_id) AS component_size FROM pieces)
SELECT *, rank() OVER (PARTITION BY area_id ORDER BY component_size DESC, component_id) = 1 AS is_largest FROM sized
"""

STRANDED_STOPS = f"""
WITH RECURSIVE {USABLE_STOPS}, {DRIVABLE_NETWORK}, {AREA_SNAPS},
onward(area_id, node_id, other) AS (
    SELECT area_id, node_id, node_id FROM snaps WHERE node_id IS NOT NULL
    UNION SELECT o.area_id, node_id, dst FROM onward o JOIN edges e ON e.area_id = o.area_id AND e.src = other
),
back(area_id, node_id, other) AS (
    SELECT area_id, node_id, node_id FROM snaps WHERE node_id IS NOT NULL
    UNION SELECT b.area_id, node_id, src FROM back b JOIN edges e ON e.area_id = b.area_id AND e.dst = other
),
pieces AS (
    SELECT area_id, node_id, min(other) AS component_id, count(*) AS component_size
    FROM (FROM onward INTERSECT FROM back) GROUP BY ALL
)
SELECT route_id, stop_id, node_id, component_id, component_size,
       component_id <> first(component_id) OVER (PARTITION BY route_id ORDER BY stop_id) AS stranded
FROM snaps JOIN pieces USING (area_id, node_id)
"""

STOP_COVERAGE = f"""
WITH RECURSIVE {USABLE_STOPS}, {DRIVABLE_NETWORK}, {AREA_SNAPS},
served(area_id, node_id, best) USING KEY (area_id, node_id) AS (
    SELECT area_id, node_id, min([0, route_id, stop_id]) FROM snaps WHERE role = 'via' GROUP BY ALL
    UNION ALL
    SELECT e.area_id, e.src, min([s.best[1] + length_mm, s.best[2], s.best[3]]) FROM served s
    JOIN edges e ON e.area_id = s.area_id AND e.dst = s.node_id
    LEFT JOIN recurring.served known ON known.area_id = e.area_id AND known.node_id = e.src
    WHERE known.best IS NULL OR [s.best[1] + length_mm, s.best[2], s.best[3]] < known.best
    GROUP BY ALL
)
SELECT area_id, node_id, best[2] AS route_id, best[3]::INTEGER AS stop_id, best[1] / 1000 AS dist_m
FROM nodes LEFT JOIN served USING (area_id, node_id)
"""
