"""DuckDB SQL equivalents of the stop jobs."""


def great_circle(a: str, b: str) -> str:
    """Return SQL for the haversine distance in metres between the `lat` and `lng` of table aliases `a` and `b`."""
    return f"""(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lng - {a}.lng) / 2), 2)))))"""


USABLE_STOPS = """
all_stops AS (SELECT DISTINCT * FROM route_stops),
routes AS (
    SELECT route_id, min(stop_id) AS start_id, max(stop_id) AS end_id, first(area_id ORDER BY stop_id) AS area_id,
           count(*)::INTEGER AS stop_count, avg(lat) AS center_lat, avg(lng) AS center_lng
    FROM all_stops
    GROUP BY route_id
    HAVING count(*) >= 2 AND bool_and(coalesce(isfinite(lat + lng) AND abs(lat) <= 90 AND abs(lng) <= 180, false))
),
stops AS (
    SELECT route_id, stop_id, s.area_id, name, lat, lng,
           CASE stop_id WHEN start_id THEN 'start' WHEN end_id THEN 'end' ELSE 'via' END AS role
    FROM all_stops s JOIN routes USING (route_id)
)"""

LOAD_STOPS = f"WITH {USABLE_STOPS} SELECT * FROM stops"

ROUTE_CENTROIDS = f"WITH {USABLE_STOPS} SELECT route_id, stop_count, center_lat, center_lng FROM routes"

CONVERT_DMS_COORDINATES = r"""
WITH readings AS (
    SELECT DISTINCT route_id, stop_id, lat, lng, dms, regexp_extract(
        replace(replace(replace(dms, ' ', ''), '′', ''''), '″', '"'),
        '^(\d{1,3})°(\d{1,2})''(\d{1,2}(?:\.\d+)?)"([NSns])(\d{1,3})°(\d{1,2})''(\d{1,2}(?:\.\d+)?)"([EWew])$',
        ['d1', 'm1', 's1', 'h1', 'd2', 'm2', 's2', 'h2']) AS part
    FROM route_stops
),
numbers AS (
    SELECT *, TRY_CAST(part.d1 AS DOUBLE) AS d1, TRY_CAST(part.m1 AS DOUBLE) AS m1, TRY_CAST(part.s1 AS DOUBLE) AS s1,
           TRY_CAST(part.d2 AS DOUBLE) AS d2, TRY_CAST(part.m2 AS DOUBLE) AS m2, TRY_CAST(part.s2 AS DOUBLE) AS s2
    FROM readings
),
angles AS (
    SELECT *, (d1 + m1 / 60 + s1 / 3600) * if(upper(part.h1) = 'S', -1, 1) AS north,
           (d2 + m2 / 60 + s2 / 3600) * if(upper(part.h2) = 'W', -1, 1) AS east,
           coalesce(greatest(m1, s1, m2, s2) < 60 AND abs(north) <= 90 AND abs(east) <= 180, false) AS readable
    FROM numbers
)
SELECT route_id, stop_id, if(readable, north, NULL) AS dms_lat, if(readable, east, NULL) AS dms_lng,
       CASE WHEN dms IS NULL THEN 'missing' WHEN NOT readable THEN 'unreadable'
            WHEN abs(north - lat) <= 0.0004 AND abs(east - lng) <= 0.0004 THEN 'agrees' ELSE 'differs' END AS outcome
FROM angles
"""

OVERLAPPING_STOPS = f"""
WITH {USABLE_STOPS}
SELECT a.route_id AS route_a, a.stop_id AS stop_a, b.route_id AS route_b, b.stop_id AS stop_b,
       {great_circle("a", "b")} AS dist_m
FROM stops a JOIN stops b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
WHERE a.role = 'via' AND b.role = 'via' AND a.route_id < b.route_id AND dist_m <= 25
"""
