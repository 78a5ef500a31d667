"""Connected components of linked records, using only joins and aggregations so no task holds a whole component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from routeledger.sources.scratch import materialize


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` in the links (`src`, `dst`) with its `group`, the id of one node in its component.

    Each step assigns every node to the node with the lowest hash in its neighbourhood, until no links remain between
    clusters. This removes a constant fraction of the nodes regardless of topology, so the number of steps is
    logarithmic (Łącki, Mirrokni and Włodarczyk, 2018).
    """
    links, mappings = _deduplicate_links(links), []
    while not links.isEmpty():
        mappings.append(_choose_leaders(links, len(mappings)))
        for end in ("src", "dst"):
            links = (
                links.join(mappings[-1].withColumnRenamed("node", end), end)
                .drop(end)
                .withColumnRenamed("group", end)
            )
        links = _deduplicate_links(links)
    components = mappings.pop() if mappings else links.toDF("node", "group")
    for mapping in reversed(mappings):
        joined = mapping.join(components.toDF("group", "merged"), "group", "left")
        components = joined.select("node", coalesce("merged", "group").alias("group"))
    return components


def _deduplicate_links(links: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return materialize(
        links.filter(col("src") != col("dst")).select(*endpoints).distinct()
    )


def _choose_leaders(links: DataFrame, step: int) -> DataFrame:
    priorities = [
        struct(xxhash64(end, lit(step)).alias("hash"), col(end).alias("id"))
        for end in ("src", "dst")
    ]
    candidates = links.select(
        explode(array("src", "dst")).alias("node"), least(*priorities).alias("ticket")
    )
    return materialize(
        candidates.groupBy("node").agg(
            min_by("ticket.id", "ticket.hash").alias("group")
        )
    )
