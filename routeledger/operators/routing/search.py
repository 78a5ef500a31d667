"""Genetic algorithm that optimizes the visit order of all routes in parallel.

Each search scores its population, records the generation, and breeds the next one unless it has reached the generation
limit or its early stopping patience. One Spark job per generation would shuffle every candidate hundreds of times,
so each search is a row in a state table, and one pass advances it by many generations. In each pass, Spark generates
the random draws, an Arrow kernel uses them to breed, and Spark folds over the resulting generations to record history,
track the best order and apply the stopping criteria. The table is then checkpointed, finished searches are filtered
out, and the rest are repartitioned. Populations too large for one row use DataFrame operators, with the same result.

State table columns:

- `route_id`, `stop_ids`, `lats`, `lngs`, `leg_mm`: the problem definition;
- `trial`: the index of the parameter set;
- `generation`: the last scored generation;
- `population`: the next generation's candidates, or null once the search has finished;
- `visits`, `dist_mm`, `best_generation`: the best solution so far;
- `history`: the generations scored in the latest pass.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from routeledger.functions.draws import multiplier
from routeledger.kernels import evolution
from routeledger.operators.routing.breeding import (
    random_draw_keys,
    next_generation,
    random_order,
    sample_routes,
)
from routeledger.operators.routing.distances import ensure_matrix
from routeledger.operators.routing.history import generation_stats
from routeledger.operators.routing.scoring import (
    CANDIDATE_KEY,
    POPULATION_KEY,
    score_routes,
)
from routeledger.operators.rows import repartition_fixed, union_all
from routeledger.search_params import SearchParams
from routeledger.sources.scratch import materialize

_log = logging.getLogger(__name__)

# Number of generations between checkpoints of the search state.
CHECKPOINT_INTERVAL = 100

# Maximum values per array in the state table: stops times candidates, or stops times generations per pass.
MAX_VALUES_PER_ROW = 1_000_000

_PROBLEM_COLUMNS = ["route_id", "trial", "stop_ids", "lats", "lngs", "leg_mm"]
_PROGRESS_SCHEMA = (
    "struct<generation: int, visits: array<int>, dist_mm: bigint, best_generation: int>"
)
_GENERATIONS_SCHEMA = (
    "array<struct<best_mm: bigint, mean_mm: double, visits: array<int>>>"
)

# Writes a DataFrame to a named checkpoint and returns the stored data. An existing checkpoint is reused without
# evaluating the DataFrame, which lets a search resume after a restart.
CheckpointFn = Callable[[str, DataFrame], DataFrame]


class SearchResult(NamedTuple):
    """`solutions` has `visits`, `dist_mm`, `best_generation` and `last_generation` for each route and `trial`."""

    solutions: DataFrame
    history: DataFrame


def save_to_scratch(_name: str, rows: DataFrame) -> DataFrame:
    return materialize(rows)


def optimize_routes(
    routes: DataFrame,
    trials: Sequence[SearchParams],
    save_every: int = CHECKPOINT_INTERVAL,
    save: CheckpointFn = save_to_scratch,
    row_values: int = MAX_VALUES_PER_ROW,
) -> SearchResult:
    """Optimize each packed route from a random initial population, once per parameter set.

    Legs use great-circle distances unless the routes include a distance matrix. A failed task recomputes only one
    pass of its own searches.
    """
    results = []
    stop_count = size("stop_ids").cast("long")
    max_stops = routes.agg(F.max(stop_count)).first()[0] or 0
    for trial, params in enumerate(trials):
        if max_stops * params.population > row_values:
            oversized = routes.filter(stop_count * params.population > row_values)
            candidates = save(
                f"trial_{trial}/sample",
                score_routes(
                    sample_routes(oversized, params), oversized, validate=False
                ),
            )
            results.append(
                _run_in_tables(
                    candidates,
                    _summarize_progress(candidates),
                    oversized,
                    params,
                    save,
                    trial,
                )
            )
    seed = _trial_param(trials, "seed")
    population_size = _trial_param(trials, "population")
    searches = routes.withColumn(
        "trial", explode(lit(list(range(len(trials)))))
    ).filter(stop_count * population_size <= row_values)
    population = transform(
        sequence(lit(0), population_size - 1),
        lambda cand_id: random_order(seed, cand_id),
    )
    initial_best = {
        "visits": lit(None),
        "dist_mm": lit(None),
        "best_generation": lit(None),
    }
    searches = ensure_matrix(_repartition_searches(searches)).withColumns(
        {"generation": lit(0), "population": population, **initial_best}
    )
    results.append(_run_in_rows(searches, trials, save_every, save, row_values))
    return SearchResult(*map(union_all, zip(*results, strict=True)))


def resume_searches(
    scored: DataFrame,
    routes: DataFrame,
    params: SearchParams,
    save_every: int = CHECKPOINT_INTERVAL,
    save: CheckpointFn = save_to_scratch,
    row_values: int = MAX_VALUES_PER_ROW,
) -> SearchResult:
    """Resume each route's search from its last generation in `scored`. Finished searches are left unchanged.

    The solutions also include `resumed_from`, the starting generation, and `saved_mm`, the best distance at that point.
    """
    progress = save("logged", _summarize_progress(scored))
    running = progress.filter(_should_continue(progress, [params]))
    candidates, results = scored.join(running, POPULATION_KEY, "left_semi"), []
    sizes = candidates.groupBy("route_id").agg(F.sum(size("visits") + 2).alias("size"))
    if not (oversized := materialize(sizes.filter(col("size") > row_values))).isEmpty():
        oversized_inputs = (
            df.join(oversized, "route_id", "left_semi")
            for df in (candidates, running, routes)
        )
        results.append(_run_in_tables(*oversized_inputs, params, save))
        candidates = candidates.join(oversized, "route_id", "left_anti")
    population = sort_array(collect_list(struct("cand_id", "visits")))["visits"]
    searches = (
        candidates.groupBy("route_id")
        .agg(population.alias("population"))
        .join(running, "route_id")
    )
    searches = searches.withColumns(
        {"trial": lit(0), "generation": col("generation") - 1}
    ).join(routes, "route_id")
    results.append(
        _run_in_rows(
            ensure_matrix(_repartition_searches(searches)),
            [params],
            save_every,
            save,
            row_values,
        )
    )

    finished = _as_solutions(
        progress.filter(~_should_continue(progress, [params])).withColumn(
            "trial", lit(0)
        )
    )
    solutions = union_all([finished, *(result.solutions for result in results)])
    baseline = progress.select(
        "route_id",
        col("generation").alias("resumed_from"),
        col("dist_mm").alias("saved_mm"),
    )
    return SearchResult(
        solutions.join(baseline, "route_id"),
        union_all(result.history for result in results),
    )


def _run_in_rows(
    searches: DataFrame,
    trials: Sequence[SearchParams],
    save_every: int,
    save: CheckpointFn,
    row_values: int,
) -> SearchResult:
    if save_every < 1:
        raise ValueError("save_every must be at least 1")
    progress = (
        struct("generation", "visits", "dist_mm", "best_generation")
        .cast(_PROGRESS_SCHEMA)
        .alias("progress")
    )
    draws = _random_draw_columns(trials, save_every, row_values)
    update_progress = _make_progress_updater(trials)
    population = col("population").cast("array<array<int>>")
    is_running = col("population").isNotNull()
    states = []
    for pass_number in count(1):
        inputs = searches.withColumns(draws).select(
            *_PROBLEM_COLUMNS, progress, population, *draws
        )
        schema = (
            inputs.drop(*draws)
            .withColumn("bred", lit(None).cast(_GENERATIONS_SCHEMA))
            .schema
        )
        states.append(
            save(
                f"pass_{pass_number}",
                update_progress(
                    inputs.mapInArrow(partial(evolution.breed, trials=trials), schema)
                ),
            )
        )
        _log.info("Search pass %d is done", pass_number)
        running = states[-1].filter(is_running)
        if running.isEmpty():
            break
        searches = _repartition_searches(running)
    all_states = union_all(states)
    return SearchResult(
        _as_solutions(all_states.filter(~is_running)),
        all_states.select("route_id", "trial", inline("history")),
    )


def _repartition_searches(searches: DataFrame) -> DataFrame:
    return repartition_fixed(searches, "route_id", "trial")


def _random_draw_columns(
    trials: Sequence[SearchParams], save_every: int, row_values: int
) -> dict[str, Column]:
    """Return the next pass's random draws as two factors: shared `keys` and per-generation `multipliers`."""
    population_size = size("population")
    generation = col("generation").cast("long")
    keys = coalesce(
        *(
            when(col("trial") == n, random_draw_keys(params, population_size))
            for n, params in enumerate(trials)
        )
    )
    steps = least(
        lit(save_every),
        _trial_param(trials, "generations") - generation,
        ceil(row_values / size("stop_ids")),
    )
    return {
        "keys": keys,
        "multipliers": transform(
            sequence(generation + 1, generation + steps), multiplier
        ),
    }


def _make_progress_updater(
    trials: Sequence[SearchParams],
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that folds the `bred` generations into each search's progress, ignoring any after it stops."""

    def merge_generation(state: Column, stats: Column) -> Column:
        generation = state["generation"] + 1
        improved = struct(
            generation, stats["visits"], stats["best_mm"], generation
        ).cast(_PROGRESS_SCHEMA)
        unimproved = when(
            state["dist_mm"] <= stats["best_mm"],
            state.withField("generation", generation),
        )
        should_update = state["dist_mm"].isNull() | _should_continue(state, trials)
        return when(should_update, unimproved.otherwise(improved)).otherwise(state)

    def to_history_entry(stats: Column, step: Column) -> Column:
        return struct(
            (col("progress.generation") + step + 1).alias("generation"),
            stats["best_mm"],
            stats["mean_mm"],
        )

    new_progress = inline(array(aggregate("bred", col("progress"), merge_generation)))
    history = transform(
        F.slice("bred", 1, col("generation") - col("progress.generation")),
        to_history_entry,
    )
    is_running = _should_continue(
        struct("generation", "best_generation", "visits"), trials
    )
    updates = {name: when(is_running, col(name)) for name in ("population", "leg_mm")}
    updates["history"] = history.cast(
        "array<struct<generation: int, best_mm: bigint, mean_mm: double>>"
    )
    return (
        lambda searches: searches.select("*", new_progress)
        .withColumns(updates)
        .drop("progress", "bred")
    )


def _run_in_tables(
    candidates: DataFrame,
    progress: DataFrame,
    routes: DataFrame,
    params: SearchParams,
    save: CheckpointFn,
    trial: int = 0,
) -> SearchResult:
    """Evolve scored populations one generation per step, distributing each population across the cluster."""
    routes = materialize(routes)
    generations = [candidates]
    while not (
        running := progress.filter(_should_continue(progress, [params]))
    ).isEmpty():
        offspring = next_generation(
            generations[-1].join(running, "route_id", "left_semi"), routes, params
        )
        step_dir = f"trial_{trial}/step_{len(generations)}"
        generations.append(
            save(
                f"{step_dir}/members",
                offspring.select(*CANDIDATE_KEY, "visits", "dist_mm"),
            )
        )
        progress = save(
            f"{step_dir}/progress",
            _merge_progress(progress.unionByName(_summarize_progress(generations[-1]))),
        )
    history = generation_stats(union_all(generations)).withColumn("trial", lit(trial))
    solutions = _as_solutions(progress.withColumn("trial", lit(trial)))
    return SearchResult(
        solutions,
        history.select("route_id", "trial", "generation", "best_mm", "mean_mm"),
    )


def _summarize_progress(scored: DataFrame) -> DataFrame:
    """Return each route's latest `generation` and shortest visit order, breaking ties by earliest candidate."""
    return _merge_progress(
        scored.withColumn("best_generation", col("generation")), "cand_id"
    )


def _merge_progress(df: DataFrame, *tie_breakers: str) -> DataFrame:
    best = F.min(struct("dist_mm", "best_generation", *tie_breakers, "visits"))
    routes = df.groupBy("route_id").agg(
        F.max("generation").alias("generation"), best.alias("best")
    )
    return routes.select(
        "route_id", "generation", "best.visits", "best.dist_mm", "best.best_generation"
    )


def _trial_param(trials: Sequence[SearchParams], name: str) -> Column:
    values = [getattr(params, name) for params in trials]
    return lit(values[0]) if len(set(values)) == 1 else lit(values)[col("trial")]


def _should_continue(
    progress: Column | DataFrame, trials: Sequence[SearchParams]
) -> Column:
    """Return whether a search is within its generation and patience limits and has at least two visits to reorder."""
    generation = progress["generation"].cast("long")
    within_patience = generation - progress["best_generation"] < _trial_param(
        trials, "patience"
    )
    return (
        (generation < _trial_param(trials, "generations"))
        & within_patience
        & (size(progress["visits"]) >= 2)
    )


def _as_solutions(finished: DataFrame) -> DataFrame:
    last_generation = col("generation").alias("last_generation")
    return finished.select(
        "route_id", "trial", "visits", "dist_mm", "best_generation", last_generation
    )
