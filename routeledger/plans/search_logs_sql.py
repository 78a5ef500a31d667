"""DuckDB SQL equivalents of the search log jobs."""

from routeledger.plans.distances_sql import ROAD_MATRIX, GREAT_CIRCLE_PAIRS
from routeledger.plans.stops_sql import USABLE_STOPS

SCORED_LOG = f"""
{USABLE_STOPS}, {GREAT_CIRCLE_PAIRS},
route_vias AS (SELECT route_id, coalesce(list(stop_id) FILTER (role = 'via'), []) AS vias FROM stops GROUP BY ALL),
checked AS (
    SELECT *, len(list_filter(vias, lambda via: list_contains(visits, via))) AS visited,
           CASE WHEN vias IS NULL THEN 'no_route' WHEN visits IS NULL THEN 'no_visits'
                WHEN visited = len(vias) AND visited = len(visits) THEN 'valid' ELSE 'invalid' END AS verdict
    FROM (SELECT DISTINCT * FROM route_candidates) LEFT JOIN route_vias USING (route_id)
),
candidate_legs AS (
    SELECT route_id, generation, cand_id, visits, unnest(range(1, len(visits) + 2))::INTEGER AS leg_no,
           unnest([start_id] || visits) AS from_id, unnest(visits || [end_id]) AS to_id
    FROM checked JOIN routes USING (route_id) WHERE verdict = 'valid'
),
scored AS (
    SELECT route_id, generation, cand_id, visits, sum(straight_mm)::BIGINT AS dist_mm, dist_mm / 1000 AS dist_m
    FROM candidate_legs JOIN pairs USING (route_id, from_id, to_id) GROUP BY route_id, generation, cand_id, visits
),
best AS (FROM scored QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY dist_mm, generation, cand_id) = 1),
history AS (
    SELECT route_id, generation, count(*) AS candidate_count, count(DISTINCT visits) AS distinct_orders,
           min(dist_m) AS best_m, max(dist_m) AS worst_m, avg(dist_mm) / 1000 AS mean_m,
           1 / (best_m + 1e-9) AS best_fitness
    FROM scored GROUP BY route_id, generation
)"""

VALIDATE_ROUTES = f"""
WITH {SCORED_LOG}
SELECT route_id, generation, cand_id, verdict,
       if(verdict IN ('valid', 'invalid'), len(vias) - visited, NULL)::INTEGER AS missing_count,
       if(verdict IN ('valid', 'invalid'), len(visits) - visited, NULL)::INTEGER AS extra_count
FROM checked
"""

SCORE_ROUTES = f"""
WITH {SCORED_LOG}
SELECT route_id, generation, cand_id, dist_m, 1 / (dist_m + 1e-9) AS fitness FROM scored
"""

SCORE_ROUTES_BY_ROAD = f"""
WITH RECURSIVE {SCORED_LOG}, {ROAD_MATRIX},
driven AS (
    SELECT route_id, generation, cand_id, sum(coalesce(road_mm, straight_mm)) / 1000 AS dist_m,
           count(*) FILTER (source = 'haversine')::INTEGER AS fallback_legs
    FROM candidate_legs JOIN matrix USING (route_id, from_id, to_id) GROUP BY ALL
)
SELECT route_id, generation, cand_id, dist_m, 1 / (dist_m + 1e-9) AS fitness, fallback_legs FROM driven
"""

GENERATION_STATS = f"WITH {SCORED_LOG} SELECT route_id, generation, best_m, mean_m, best_fitness FROM history"

POPULATION_STATS = f"WITH {SCORED_LOG} SELECT * FROM history"

TOP_ROUTES = f"""
WITH {SCORED_LOG}
SELECT route_id, generation,
       (row_number() OVER (PARTITION BY route_id, generation ORDER BY dist_mm, cand_id))::INTEGER AS place,
       cand_id, visits, dist_m
FROM scored QUALIFY place <= 2
"""

BEST_ROUTES = f"WITH {SCORED_LOG} SELECT route_id, generation AS best_generation, cand_id, visits, dist_m FROM best"

BEST_GENERATION = f"WITH {SCORED_LOG} SELECT route_id, generation AS best_generation, dist_m AS best_m FROM best"

CONVERGENCE = f"""
WITH {SCORED_LOG},
running AS (SELECT *, min(best_m) OVER (PARTITION BY route_id ORDER BY generation) AS running_best_m FROM history),
stalls AS (SELECT *, generation - min(generation) OVER (PARTITION BY route_id, running_best_m) AS stall FROM running)
SELECT route_id, generation, best_m, running_best_m, stall = 0 AS improved, stall, stall >= 60 AS should_stop,
       generation = 1 OR generation % 50 = 0 AS is_progress
FROM stalls
"""

CONVERGENCE_SERIES = f"""
WITH {SCORED_LOG}
SELECT route_id, history.generation, unnest(['best_m', 'mean_m', 'overall_best_m', 'best_fitness']) AS metric,
       unnest([best_m, mean_m, best.dist_m, best_fitness]) AS value
FROM history JOIN best USING (route_id)
"""

LAST_GENERATIONS = f"""
{GENERATION_STATS}
QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY generation DESC) <= 10
"""
