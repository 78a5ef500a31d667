"""Streaming job for the route candidates logged by running searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from routeledger.operators.routing.scoring import CANDIDATE_KEY, score_routes
from routeledger.sources.tables import Output
from routeledger.streaming.runner import process_available_batches, upsert

_BEST_SCHEMA = (
    "route_id bigint, dist_mm bigint, best_generation int, cand_id int, visits array<int>, valid_count bigint, "
    "last_generation int"
)


def best_routes(candidates: DataFrame, routes: DataFrame, out: Output) -> DataFrame:
    """Maintain `best_routes`: each packed route's shortest valid candidate, breaking ties by earliest logged."""
    table = out.table("best_routes", ["route_id"], _BEST_SCHEMA).as_only_writer()

    def write_batch(batch: DataFrame, tag: str) -> None:
        generation = col("generation")
        scored_df = score_routes(batch, routes).withColumns(
            {
                "best_generation": generation,
                "last_generation": generation,
                "valid_count": lit(1),
            }
        )
        current_best = table.read().join(
            batch.select("route_id").distinct(), "route_id", "left_semi"
        )
        merged_df = (
            scored_df.select(*current_best.columns)
            .unionByName(current_best)
            .groupBy("route_id")
            .agg(
                F.min(struct("dist_mm", "best_generation", "cand_id", "visits")).alias(
                    "best"
                ),
                F.sum("valid_count").alias("valid_count"),
                F.max("last_generation").alias("last_generation"),
            )
        )
        upsert(table, merged_df.select("*", "best.*"), tag)

    process_available_batches(
        candidates.dropDuplicates(CANDIDATE_KEY), out, "best_routes", write_batch
    )
    return table.read()
