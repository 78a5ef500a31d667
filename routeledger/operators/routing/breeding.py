"""Genetic algorithm steps as DataFrame operators, applied to the populations of all routes at once.

A population is the set of candidates for one route and generation. Candidates are joined on their position in it,
so it can be of any size. Every random draw is keyed by the seed, the population and the draw's purpose, so results
do not depend on row order or partitioning. The operators read their input several times, so materialize it first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    explode,
    flatten,
    get,
    inline,
    lit,
    posexplode_outer,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
)

from routeledger.functions.draws import KeyedRandom
from routeledger.functions.permutations import (
    order_crossover,
    reverse_segment,
    swap_entries,
)
from routeledger.operators.numbering import SPAN, running_sums
from routeledger.operators.routing.scoring import (
    CANDIDATE_KEY,
    POPULATION_KEY,
    score_routes,
    top_routes,
)
from routeledger.operators.rows import repartition_fixed
from routeledger.search_params import (
    BASELINE,
    CROSSOVER,
    FIRST_POPULATION,
    REVERSAL,
    SWAP,
    TOURNAMENT,
    SearchParams,
)

# A population is indexed in buckets of at most 2 ** _SPAN_BITS candidates.
_SPAN_BITS = 12


def random_order(
    seed: Column | int, cand_id: Column | int, purpose: int = FIRST_POPULATION
) -> Column:
    """Return a uniformly random permutation of a packed route's `vias`."""
    return KeyedRandom(seed, "route_id", purpose, cand_id).shuffle("vias")


def sample_routes(routes: DataFrame, params: SearchParams) -> DataFrame:
    """Generate the initial population of `params.population` random permutations for each packed route."""
    cand_ids = explode(sequence(lit(0), lit(params.population - 1)))
    candidates = repartition_fixed(routes.select("route_id", "vias")).withColumn(
        "cand_id", cand_ids
    )
    visits = random_order(params.seed, col("cand_id"))
    return candidates.select(
        "route_id", lit(1).alias("generation"), "cand_id", visits.alias("visits")
    )


def random_baselines(routes: DataFrame, params: SearchParams) -> DataFrame:
    """Return an independent random permutation per route as the search baseline (`random_visits`, `random_mm`)."""
    baselines = routes.select(
        "route_id", random_order(params.seed, 0, BASELINE).alias("visits")
    )
    scored = score_routes(baselines, routes, validate=False)
    return scored.select(
        "route_id",
        col("visits").alias("random_visits"),
        col("dist_mm").alias("random_mm"),
    )


def select_parents(scored: DataFrame, params: SearchParams) -> DataFrame:
    """Run tournament selection, with as many tournaments as each population has candidates.

    Each `slot` has its `entrants` in draw order, and the `winner_id` and `dist_mm` of the shortest entrant.
    Ties go to the entrant drawn first.
    """
    indexed = _index_candidates(scored.select(*CANDIDATE_KEY, "dist_mm"))
    return _run_tournaments(
        indexed.withColumnRenamed("position", "slot"), indexed, params
    )


def pair_adjacent_candidates(candidates: DataFrame) -> DataFrame:
    """Pair each population's candidates by ascending `cand_id`, dropping the last one if the size is odd."""
    return _pair_parents(
        _index_candidates(candidates).withColumnRenamed("position", "slot")
    )


def crossover_routes(pairs: DataFrame, params: SearchParams) -> DataFrame:
    """Add `child_a`, `child_b` and the crossover points `cut_i` and `cut_j` (null if the parents were copied)."""
    visits_a = col("visits_a")
    visits_b = col("visits_b")
    cut_points = _make_draws(params, CROSSOVER, "pair").span(
        F.size(visits_a), params.crossover
    )
    i, j = col("cut_i"), col("cut_j")
    children = {
        "child_a": order_crossover(visits_a, visits_b, i, j),
        "child_b": order_crossover(visits_b, visits_a, i, j),
    }
    return _with_span(pairs, "cut", cut_points).withColumns(children)


def swap_stops(candidates: DataFrame, params: SearchParams) -> DataFrame:
    """Swap two `visits` at the configured mutation rate, recording their indices in `swap_i` and `swap_j`."""
    positions = _make_draws(params, SWAP, "cand_id").span(F.size("visits"), params.swap)
    swapped = swap_entries(col("visits"), col("swap_i"), col("swap_j"))
    return _with_span(candidates, "swap", positions).withColumn("visits", swapped)


def reverse_segments(candidates: DataFrame, params: SearchParams) -> DataFrame:
    """Reverse a segment of `visits` at the configured mutation rate; `reverse_i` and `reverse_j` are its bounds."""
    positions = _make_draws(params, REVERSAL, "cand_id").span(
        F.size("visits"), params.reversal
    )
    reversed_visits = reverse_segment(col("visits"), col("reverse_i"), col("reverse_j"))
    return _with_span(candidates, "reverse", positions).withColumn(
        "visits", reversed_visits
    )


def mutate_routes(candidates: DataFrame, params: SearchParams) -> DataFrame:
    return reverse_segments(swap_stops(candidates, params), params)


def next_generation(
    scored: DataFrame, routes: DataFrame, params: SearchParams
) -> DataFrame:
    """Build and score the next generation of each population, preserving its size.

    The lowest `cand_id` values go to the elite, shortest first. The rest are mutated offspring of tournament winners.
    `origin`, `parent_a` and `parent_b` record each row's lineage.
    """
    elite = top_routes(scored, params.elite).select(
        *POPULATION_KEY,
        (col("place") - 1).alias("cand_id"),
        lit("elite").alias("origin"),
        col("cand_id").alias("parent_a"),
        lit(None).cast("int").alias("parent_b"),
        "visits",
        "dist_mm",
    )
    children = mutate_routes(_generate_offspring(scored, params), params).withColumn(
        "origin", lit("child")
    )
    children = score_routes(
        children.select(*elite.drop("dist_mm").columns), routes, validate=False
    )
    return elite.unionByName(children.select(*elite.columns)).withColumn(
        "generation", col("generation") + 1
    )


def random_draw_keys(params: SearchParams, size: Column) -> Column:
    """Return the keys of all random draws `next_generation` makes for a population of this size, in any generation.

    Keys are ordered by child, with the child count rounded up to whole pairs. Each child contributes its crossover,
    swap, reversal and tournament keys, in that order.
    """

    def build_child_keys(slot: Column) -> Column:
        draw_specs = (
            (CROSSOVER, shiftright(slot, 1)),
            (SWAP, slot + params.elite),
            (REVERSAL, slot + params.elite),
        )
        tournament_keys = (
            _make_draws(params, TOURNAMENT, slot).key(i)
            for i in range((params.tournament + 1) // 2)
        )
        return array(
            *(_make_draws(params, *spec).key(0) for spec in draw_specs),
            *tournament_keys,
        )

    slots = array_repeat(lit(0), shiftright(size - params.elite + 1, 1) * 2)
    return flatten(transform(slots, lambda _, slot: build_child_keys(slot)))


def _generate_offspring(scored: DataFrame, params: SearchParams) -> DataFrame:
    """Run two tournaments and a crossover for each pair of non-elite slots, dropping any surplus last child."""
    indexed = _index_candidates(scored.select(*CANDIDATE_KEY, "dist_mm"))
    slot = col("position") - params.elite
    slots = indexed.filter((slot >= 0) & (slot % 2 == 0)).withColumn(
        "slot", explode(array(slot, slot + 1))
    )
    winners = _run_tournaments(slots, indexed, params).withColumnRenamed(
        "winner_id", "cand_id"
    )
    pairs = crossover_routes(
        _pair_parents(
            winners.join(scored.select(*CANDIDATE_KEY, "visits"), CANDIDATE_KEY)
        ),
        params,
    )

    def build_child(offset: int, side: str, other_side: str) -> Column:
        return struct(
            (col("pair") * 2 + offset + params.elite).alias("cand_id"),
            col(f"parent_{side}").alias("parent_a"),
            col(f"parent_{other_side}").alias("parent_b"),
            col(f"child_{side}").alias("visits"),
        )

    children = pairs.select(
        *POPULATION_KEY,
        "size",
        inline(array(build_child(0, "a", "b"), build_child(1, "b", "a"))),
    )
    return children.filter(col("cand_id") < col("size")).drop("size")


def _index_candidates(candidates: DataFrame) -> DataFrame:
    """Add each candidate's zero-based `position` in its population, by `cand_id`, and the population's `size`."""
    bucketed = candidates.withColumn(SPAN, shiftright("cand_id", _SPAN_BITS))
    counted = running_sums(bucketed, POPULATION_KEY, ["cand_id"], members=lit(1))
    position = (col("members") - 1).cast("int")
    size = col("members_total").cast("int")
    return counted.select(
        *candidates.columns, position.alias("position"), size.alias("size")
    )


def _run_tournaments(
    slots: DataFrame, candidates: DataFrame, params: SearchParams
) -> DataFrame:
    rng = _make_draws(params, TOURNAMENT, "slot")
    draw_index = col("turn")
    position = col("position")
    draws = array(*(rng.below(i, col("size") - i) for i in range(params.tournament)))
    entrants = slots.select(
        *POPULATION_KEY, "slot", F.slice(draws, 1, col("size")).alias("picks")
    )
    entrants = entrants.select("*", posexplode_outer("picks").alias("turn", "position"))
    # Sample without replacement: each draw indexes the remaining candidates, so shift it past the earlier draws.
    for earlier_index in reversed(range(params.tournament - 1)):
        needs_shift = (draw_index > earlier_index) & (
            position >= get("picks", earlier_index)
        )
        entrants = entrants.withColumn("position", position + needs_shift.cast("int"))
    tournaments = (
        entrants.join(candidates, [*POPULATION_KEY, "position"])
        .groupBy(*POPULATION_KEY, "size", "slot")
        .agg(
            sort_array(collect_list(struct("turn", "cand_id")))["cand_id"].alias(
                "entrants"
            ),
            F.min(struct("dist_mm", "turn", "cand_id")).alias("winner"),
        )
    )
    winner_cols = col("winner.cand_id").alias("winner_id"), "winner.dist_mm"
    return tournaments.select(*POPULATION_KEY, "size", "slot", "entrants", *winner_cols)


def _pair_parents(parents: DataFrame) -> DataFrame:
    """Combine adjacent slots into one row: slots 0 and 1 become `pair` 0, slots 2 and 3 `pair` 1, and so on."""
    pair_id = shiftright("slot", 1).alias("pair")
    members = sort_array(collect_list(struct("slot", "cand_id", "visits")))
    pairs = (
        parents.groupBy(*POPULATION_KEY, "size", pair_id)
        .agg(members.alias("couple"))
        .filter(F.size("couple") == 2)
    )
    a, b = col("couple")[0], col("couple")[1]
    pair_cols = {
        "parent_a": a["cand_id"],
        "parent_b": b["cand_id"],
        "visits_a": a["visits"],
        "visits_b": b["visits"],
    }
    return pairs.withColumns(pair_cols).drop("couple")


def _make_draws(params: SearchParams, purpose: int, item: Column | str) -> KeyedRandom:
    return KeyedRandom(params.seed, "route_id", purpose, item, "generation")


def _with_span(df: DataFrame, name: str, span: Column) -> DataFrame:
    bounds = {f"{name}_{bound}": col(name)[bound] for bound in "ij"}
    return df.withColumn(name, span).withColumns(bounds).drop(name)
