"""Vendor assortment similarity and association rules for SKUs ordered together.

Both results are exact. To avoid generating every pair for a popular SKU or a very large order, they build a small
candidate set that is guaranteed to contain all qualifying pairs, and then verify each candidate.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from routeledger.operators.numbering import assign_range_partitions, running_sums
from routeledger.operators.purchasing.orders import get_active_orders
from routeledger.operators.rows import join_aggregate
from routeledger.sources.scratch import materialize

# Two vendors are substitutes if each sells at least this many SKUs and their assortments reach this Jaccard similarity.
MIN_ASSORTMENT_SIZE = 5
MIN_SIMILARITY = Decimal("0.5")

# A rule A -> B requires at least this many orders with both SKUs, making up at least this fraction of A's orders.
MIN_PAIR_SUPPORT = 5
MIN_CONFIDENCE = Decimal("0.3")

# Orders with more SKUs than this are probed for candidate pairs instead of being expanded into all pairs.
LARGE_BASKET_SIZE = 300

# Maximum number of indexed assortments that one task handles for a single SKU.
_ASSORTMENTS_PER_SALT_BUCKET = 256

_RAREST_FIRST = ["sellers", "sku_id"]

# A pair of SKUs, the support (basket count) of each, and the co-occurrence count required for a rule.
_RULE_COLUMNS = ["sku_id", "with_sku_id", "support", "with_support", "needed"]


def similar_vendors(
    lines: DataFrame,
    orders: DataFrame,
    min_similarity: Decimal = MIN_SIMILARITY,
    min_assortment_size: int = MIN_ASSORTMENT_SIZE,
) -> DataFrame:
    """Return the pairs of vendors whose assortments have at least the given Jaccard similarity.

    Identical assortments are deduplicated before the search, which uses prefix filtering (Xiao, Wang, Lin and Yu,
    2008). With SKUs sorted rarest first, similar assortments must share a SKU in their prefixes, within roughly the
    first third of the smaller one. Only those SKUs are indexed, and any that are still frequent are salted.
    """
    vendor_skus = (
        lines.join(get_active_orders(orders, "vendor_id"), "order_id")
        .select("vendor_id", "sku_id")
        .dropna()
        .distinct()
    )
    vendor_skus = materialize(vendor_skus)
    hashes = (bit_xor(xxhash64("sku_id", lit(seed))) for seed in (0, 1))
    vendors = vendor_skus.groupBy("vendor_id").agg(
        count("*").alias("size"), struct(*hashes).alias("digest")
    )
    vendors = vendors.filter(col("size") >= min_assortment_size)
    assortment_ids = vendors.groupBy("digest", "size").agg(
        F.min("vendor_id").alias("range")
    )
    vendor_assortments = materialize(
        join_aggregate(vendors, assortment_ids, ["digest", "size"]).select(
            "range", "size", "vendor_id"
        )
    )
    skus = vendor_skus.join(
        vendor_assortments.filter(col("range") == col("vendor_id")), "vendor_id"
    ).drop("vendor_id")

    identical_pairs = vendor_assortments.selectExpr(
        "range AS range_a",
        "range AS range_b",
        "size AS shared_skus",
        "1D AS similarity",
    )
    pairs = _find_similar_assortments(
        skus, lit(Decimal(str(min_similarity)))
    ).unionByName(identical_pairs.distinct())
    for side in "ab":
        pairs = pairs.join(
            vendor_assortments.toDF(f"range_{side}", f"size_{side}", side),
            f"range_{side}",
        )
    vendor_cols = least("a", "b").alias("vendor_a"), greatest("a", "b").alias(
        "vendor_b"
    )
    return pairs.filter("range_a != range_b OR a < b").select(
        *vendor_cols, "shared_skus", "similarity"
    )


def skus_ordered_together(
    lines: DataFrame,
    orders: DataFrame,
    min_pair_support: int = MIN_PAIR_SUPPORT,
    min_confidence: Decimal = MIN_CONFIDENCE,
    large_basket: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Return the association rules `sku_id` -> `with_sku_id` with their co-occurrence count, confidence and lift.

    Candidate generation skips each SKU's largest baskets, but always fewer than a rule requires, so no qualifying
    pair is missed. Only the candidates that could reach the threshold are then looked up in the skipped baskets.
    """
    active_lines = join_aggregate(
        lines, get_active_orders(orders), "order_id", "left_semi"
    )
    items = materialize(active_lines.select("order_id", "sku_id").dropna().distinct())
    baskets = items.groupBy("order_id").agg(count("*").alias("size"))
    basket_count, max_basket_size = baskets.agg(count("*"), F.max("size")).first()

    required_count = greatest(
        lit(min_pair_support), ceil(col("support") * lit(Decimal(str(min_confidence))))
    )
    frequent_skus = (
        items.groupBy("sku_id")
        .agg(count("*").alias("support"))
        .filter(col("support") >= min_pair_support)
    )
    frequent_items = join_aggregate(
        items, frequent_skus.withColumn("needed", required_count.cast("long")), "sku_id"
    )
    if basket_count and max_basket_size > large_basket:
        counts = _count_pairs_with_pruning(
            frequent_items, baskets.filter(col("size") > large_basket), min_pair_support
        )
    else:
        counts = _count_cooccurrences(frequent_items, frequent_items)

    pair_count = col("together_count")
    pair_cols = ["sku_id", "support", "with_support", "with_sku_id"]
    reversed_pair = struct(
        *(
            col(other).alias(name)
            for name, other in zip(pair_cols, reversed(pair_cols), strict=True)
        )
    )
    rules = counts.filter(pair_count >= col("needed")).select(
        pair_count, inline(array(struct(*pair_cols), reversed_pair))
    )
    confidence = (pair_count / col("support")).alias("confidence")
    lift = (confidence / (col("with_support") / basket_count)).alias("lift")
    return rules.filter(pair_count >= required_count).select(
        "sku_id", "with_sku_id", pair_count, confidence, lift
    )


def _find_similar_assortments(skus: DataFrame, threshold: Column) -> DataFrame:
    """Return the pairs of distinct assortments whose Jaccard similarity meets the threshold.

    `skus` has `range` (the assortment id), `size` and `sku_id`.
    """
    combined_size = col("size_a") + col("size_b")
    shared_skus = col("shared_skus")

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return overlap >= threshold * (total_size - overlap)

    sku_frequencies = skus.groupBy("sku_id").agg(count("*").alias("sellers"))
    assortments = assign_range_partitions(
        join_aggregate(skus, sku_frequencies, "sku_id"), ["range", *_RAREST_FIRST]
    )
    # `most` is an upper bound on the overlap of two assortments whose first shared SKU is this one.
    size, max_overlap = col("size"), col("most")
    ranked = running_sums(
        assortments, ["range"], _RAREST_FIRST, place=lit(1)
    ).withColumn("most", size - col("place") + 1)
    prefixes = materialize(
        ranked.filter(max_overlap >= threshold * size).select(
            "sku_id", "range", "size", "most"
        )
    )
    index = prefixes.filter(meets_threshold(max_overlap, 2 * size))
    salt_counts = index.groupBy("sku_id").agg(
        ceil(count("*") / _ASSORTMENTS_PER_SALT_BUCKET).alias("lanes")
    )
    a = join_aggregate(index, salt_counts, "sku_id").select(
        *prefixes.columns, pmod(xxhash64("range"), "lanes")
    )
    b = join_aggregate(prefixes, salt_counts, "sku_id").select(
        *prefixes.columns, explode(sequence(lit(0), col("lanes") - 1))
    )
    a, b = (
        df.toDF("sku_id", f"range_{side}", f"size_{side}", f"most_{side}", "lane")
        for df, side in ((a, "a"), (b, "b"))
    )

    pair_cols = ["range_a", "range_b", "size_a", "size_b"]
    candidates = a.join(b, ["sku_id", "lane"]).filter(
        "size_a < size_b OR (size_a = size_b AND range_a < range_b)"
    )
    return (
        candidates.filter(meets_threshold(least("most_a", "most_b"), combined_size))
        .select(*pair_cols)
        .distinct()
        .join(assortments.select(col("range").alias("range_a"), "sku_id"), "range_a")
        .join(
            assortments.select(col("range").alias("range_b"), "sku_id"),
            ["sku_id", "range_b"],
            "left_semi",
        )
        .groupBy(*pair_cols)
        .agg(count("*").alias("shared_skus"))
        .filter(meets_threshold(shared_skus, combined_size))
        .select(
            "range_a",
            "range_b",
            shared_skus,
            (shared_skus / (combined_size - shared_skus)).alias("similarity"),
        )
    )


def _count_cooccurrences(antecedents: DataFrame, items: DataFrame) -> DataFrame:
    """Count the baskets that each antecedent SKU shares with each more frequent SKU, breaking ties by id.

    The rarer SKU requires fewer co-occurrences, so a pair that misses its threshold fails in both directions.
    """
    consequents = items.select(
        "order_id",
        col("sku_id").alias("with_sku_id"),
        col("support").alias("with_support"),
    )
    support_diff = col("with_support") - col("support")
    is_rarer = (support_diff > 0) | (
        (support_diff == 0) & (col("sku_id") < col("with_sku_id"))
    )
    pairs = antecedents.join(consequents, "order_id").filter(is_rarer)
    return pairs.groupBy(*_RULE_COLUMNS).agg(count("*").alias("together_count"))


def _count_pairs_with_pruning(
    items: DataFrame, large_baskets: DataFrame, min_pair_support: int
) -> DataFrame:
    """Return exact counts for all pairs that could form a rule, without expanding each SKU's largest baskets."""
    largest_first = [desc("size"), "order_id"]
    max_skipped = greatest(lit(min_pair_support - 1), floor(col("needed") / 2))
    partitioned = assign_range_partitions(
        join_aggregate(items, large_baskets, "order_id"), ["sku_id", *largest_first]
    )
    ranked = running_sums(partitioned, ["sku_id"], largest_first, place=lit(1))
    skipped = materialize(
        ranked.filter(col("place") <= max_skipped).select("order_id", "sku_id")
    )
    candidates = materialize(
        _count_cooccurrences(
            items.join(skipped, ["order_id", "sku_id"], "left_anti"), items
        )
        .join(skipped.groupBy("sku_id").count(), "sku_id", "left")
        .filter(col("together_count") + coalesce("count", lit(0)) >= col("needed"))
        .drop("count")
    )
    consequents = items.select("order_id", col("sku_id").alias("with_sku_id"))
    skipped_matches = candidates.join(skipped, "sku_id").join(
        consequents, consequents.columns, "left_semi"
    )
    partial_counts = candidates.unionByName(
        skipped_matches.select(*_RULE_COLUMNS, lit(1).alias("together_count"))
    )
    return partial_counts.groupBy(*_RULE_COLUMNS).agg(
        F.sum("together_count").alias("together_count")
    )
