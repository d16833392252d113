"""Find the exact top-k most frequent item triples in baskets of any size.

Small baskets are exploded into triples within a task and counted before the shuffle. That is cubic
in basket size, so large baskets are handled separately: each item gets a bitmap of the large baskets
that contain it, and itemsets are counted by intersecting bitmaps. Candidates that cannot reach the
top k are pruned with a support threshold that rises as counts become available.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tallyworks.functions.numeric import or_zero
from tallyworks.operators.lookup import join_dimension
from tallyworks.operators.reshape import top
from tallyworks.operators.sizing import get_shuffle_partitions
from tallyworks.sources.workspace import stage, stage_all

TRIPLE_COLUMNS = ("item_a", "item_b", "item_c")
MAX_SMALL_BASKET_SIZE = 64
PROBED_ITEMS = 32
PROBED_PAIRS = 512
BASKETS_PER_WORD = 64


def top_triples(
    lines: DataFrame,
    items: DataFrame,
    count: int,
    ordinary_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return the top `count` triples by basket count: `TRIPLE_COLUMNS` (items ascending), `baskets` and `place`.

    `lines` has the columns `basket` and `item_id`; duplicates are ignored. `items` maps each `item_id` to an
    `item`, and several IDs may share one. Ties are broken by ascending triple. `ordinary_size` is the size
    cutoff between the small- and large-basket algorithms and does not affect the result.
    """
    large_baskets = _find_large_baskets(lines, ordinary_size)
    if large_baskets.isEmpty():
        basket_items = _join_item_names(lines, items)
    else:
        # Deduplication costs shuffles, so only do it when duplicates could be what makes a basket large.
        basket_items = stage(
            _join_item_names(stage(lines.distinct()), items).distinct()
        )
        large_baskets = _find_large_baskets(basket_items, ordinary_size)

    if large_baskets.isEmpty():
        triple_counts = _count_small_basket_triples(basket_items)
    else:
        basket_ids = stage(
            large_baskets.hint("rebalance").withColumn(
                "number", monotonically_increasing_id()
            )
        )
        small_lines, large_lines = (
            join_dimension(basket_items, basket_ids, ["basket"], "item", how)
            for how in ("left_anti", "inner")
        )
        triple_counts = _add_large_baskets(
            *stage_all(
                _count_small_basket_triples(small_lines), _build_bitmaps(large_lines)
            ),
            count,
        )
    return top(triple_counts, count, [desc("baskets"), *TRIPLE_COLUMNS])


def _join_item_names(lines: DataFrame, items: DataFrame) -> DataFrame:
    return join_dimension(
        lines, items, ["item_id"], spread_by="basket", how="inner"
    ).select("basket", "item")


def _find_large_baskets(lines: DataFrame, size_threshold: int) -> DataFrame:
    large_baskets = (
        lines.groupBy("basket").count().filter(col("count") > size_threshold)
    )
    return stage(large_baskets.select("basket"))


def _count_small_basket_triples(lines: DataFrame) -> DataFrame:
    """Count all triples in baskets that are known to be small."""
    # Repartition first: map-side aggregation would cost a sort without reducing the shuffle size.
    baskets = (
        lines.repartition("basket")
        .groupBy("basket")
        .agg(sort_array(collect_set("item")).alias("items"))
    )
    for item_col in TRIPLE_COLUMNS[:2]:
        exploded_df = baskets.select(
            "*", posexplode("items").alias("position", item_col)
        )
        baskets = exploded_df.withColumn(
            "items", F.slice("items", col("position") + 2, size("items"))
        ).drop("position")
    return (
        baskets.withColumn(TRIPLE_COLUMNS[2], explode("items"))
        .groupBy(*TRIPLE_COLUMNS)
        .agg(F.count("*").alias("baskets"))
    )


def _build_bitmaps(lines: DataFrame) -> DataFrame:
    """Build a basket membership bitmap for each `item`, with one row of `bits` per `word` of 64 baskets."""
    word_index = expr(f"number DIV {BASKETS_PER_WORD}")
    bit_mask = expr(f"shiftleft(1L, int(number % {BASKETS_PER_WORD}))")
    return lines.groupBy("item", word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )


@dataclass(frozen=True)
class _Bar:
    """Support threshold from the k-th best triple so far. Partial counts are lower bounds, so pruning is safe."""

    baskets: int = 1
    item_a: object = None

    def raised_by(self, triple_counts: DataFrame, count: int) -> "_Bar":
        top_rows = (
            triple_counts.orderBy(desc("baskets"), "item_a")
            .select("baskets", "item_a")
            .take(count)
        )
        if len(top_rows) < count or top_rows[-1].baskets < self.baskets:
            return self
        candidate = _Bar(*top_rows[-1])
        return (
            candidate
            if self.item_a is None
            or candidate.baskets > self.baskets
            or candidate.item_a < self.item_a
            else self
        )

    def needed(self) -> Column:
        """Return the minimum support for an itemset, which is one higher if it would lose the tie-break."""
        return when(col("item_a") > lit(self.item_a), self.baskets + 1).otherwise(
            self.baskets
        )


def _add_large_baskets(
    small_counts: DataFrame, bitmaps: DataFrame, count: int
) -> DataFrame:
    """Combine small- and large-basket counts. The result is exact for any triple that can reach the top `count`."""
    # Fingerprint each item's set of baskets with two independent 64-bit hashes.
    fingerprint = array(
        *(bit_xor(xxhash64(lit(seed), "word", "bits")) for seed in (1, 2))
    )
    item_stats = stage(
        bitmaps.groupBy("item").agg(
            F.sum(bit_count("bits")).alias("support"), fingerprint.alias("set")
        )
    )
    large_counts, threshold = _count_large_only(
        bitmaps, item_stats, _Bar().raised_by(small_counts, count), count
    )
    candidates = _recount_candidates(
        small_counts, bitmaps, item_stats.drop("set"), threshold
    ).unionByName(large_counts)
    return candidates.groupBy(*TRIPLE_COLUMNS).agg(F.max("baskets").alias("baskets"))


def _recount_candidates(
    small_counts: DataFrame, bitmaps: DataFrame, support: DataFrame, threshold: _Bar
) -> DataFrame:
    """Return full counts for small-basket candidates. Large baskets add at most the rarest item's `support`."""
    with_support = small_counts
    join_cols = list(zip(TRIPLE_COLUMNS, (*TRIPLE_COLUMNS[1:], TRIPLE_COLUMNS[0])))
    for item_col, salt_col in join_cols:
        with_support = join_dimension(
            with_support,
            support.toDF(item_col, f"{item_col}_support"),
            [item_col],
            salt_col,
            sample_from=small_counts,
        )
    max_large_count = least(
        *(or_zero(f"{item_col}_support") for item_col in TRIPLE_COLUMNS)
    )
    with_bitmaps = candidates = stage(
        with_support.filter(
            col("baskets") + max_large_count >= threshold.needed()
        ).select(*TRIPLE_COLUMNS, "baskets")
    )

    for item_col, salt_col in join_cols:
        keys = [item_col, "word"] if "word" in with_bitmaps.columns else [item_col]
        with_bitmaps = join_dimension(
            with_bitmaps,
            bitmaps.toDF(item_col, "word", f"{item_col}_bits"),
            keys,
            spread_by=salt_col,
            how="inner",
        )
    large_counts = with_bitmaps.select(
        *TRIPLE_COLUMNS,
        expr("bit_count(item_a_bits & item_b_bits & item_c_bits)").alias("baskets"),
    )
    return (
        candidates.unionByName(large_counts)
        .groupBy(*TRIPLE_COLUMNS)
        .agg(F.sum("baskets").alias("baskets"))
    )


def _count_large_only(
    bitmaps: DataFrame, item_stats: DataFrame, threshold: _Bar, count: int
) -> tuple[DataFrame, _Bar]:
    """Return the top triples that meet the threshold on large baskets alone, and the updated threshold.

    Items that occur in exactly the same large baskets are interchangeable, and ties go to the lower item.
    Only the lowest `count` + 2 of them can therefore appear in a top triple, regardless of basket size.
    """
    rank_in_set = row_number().over(Window.partitionBy("set").orderBy("item"))
    candidate_items = stage(
        item_stats.withColumn("place", rank_in_set)
        .filter(col("place") <= count + 2)
        .select("item", "support")
    )
    item_bitmaps = stage(
        join_dimension(
            bitmaps, candidate_items, ["item"], spread_by="word", how="inner"
        )
    )

    def find_top_triples(
        pairs: DataFrame, third_items: DataFrame, threshold: _Bar
    ) -> DataFrame:
        triple_counts = (
            _extend_itemsets(pairs, third_items, threshold)
            .groupBy(*TRIPLE_COLUMNS)
            .agg(F.sum(bit_count("bits")).alias("baskets"))
        )
        return stage(
            triple_counts.filter(col("baskets") >= threshold.needed())
            .orderBy(desc("baskets"), *TRIPLE_COLUMNS)
            .limit(count)
        )

    top_items = broadcast(
        candidate_items.orderBy(desc("support"), "item").limit(PROBED_ITEMS)
    )
    probed_items = item_bitmaps.join(top_items, "item", "left_semi")
    probed_pairs = _extend_itemsets(
        probed_items.withColumnRenamed("item", "item_a"), probed_items, threshold
    )
    threshold = threshold.raised_by(
        find_top_triples(probed_pairs, probed_items, threshold), count
    )

    pair_cols = list(TRIPLE_COLUMNS[:2])
    pair_bitmaps = stage(
        _extend_itemsets(
            item_bitmaps.withColumnRenamed("item", "item_a"), item_bitmaps, threshold
        ).drop("support")
    )
    pair_counts = pair_bitmaps.groupBy(*pair_cols).agg(
        F.sum(bit_count("bits")).alias("support")
    )
    frequent_pairs = stage(pair_counts.filter(col("support") >= threshold.needed()))
    if frequent_pairs.count() > PROBED_PAIRS:
        top_pairs = broadcast(
            frequent_pairs.orderBy(desc("support"), *pair_cols).limit(PROBED_PAIRS)
        )
        threshold = threshold.raised_by(
            find_top_triples(
                pair_bitmaps.join(top_pairs, pair_cols), item_bitmaps, threshold
            ),
            count,
        )

    top_df = find_top_triples(
        join_dimension(
            pair_bitmaps, frequent_pairs, pair_cols, spread_by="word", how="inner"
        ),
        item_bitmaps,
        threshold,
    )
    return top_df, threshold.raised_by(top_df, count)


def _extend_itemsets(
    itemsets: DataFrame, item_bitmaps: DataFrame, threshold: _Bar
) -> DataFrame:
    """Extend each itemset with an item that sorts after it, intersecting their bitmaps word by word.

    Both sides are hashed into blocks and joined on each pair of blocks, which distributes a word's items
    across all tasks. An itemset is pruned early if one word puts its support upper bound below the threshold.
    """
    item_cols = [
        item_col for item_col in TRIPLE_COLUMNS if item_col in itemsets.columns
    ]
    num_partitions = get_shuffle_partitions(item_bitmaps)
    new_col = TRIPLE_COLUMNS[len(item_cols)]
    join_keys = ["word", "row_block", "column_block"]
    num_blocks = 2 * math.isqrt(num_partitions)

    def replicate_blocks(
        df: DataFrame, keys: list[str], block_col: str, other_block_col: str
    ) -> DataFrame:
        with_block = df.withColumn(block_col, pmod(F.hash(*keys), num_blocks))
        return with_block.withColumn(
            other_block_col, explode(sequence(lit(0), lit(num_blocks - 1)))
        ).repartition(num_partitions, *join_keys)

    itemset_blocks = replicate_blocks(
        itemsets.filter(col("support") >= threshold.needed()),
        item_cols,
        "row_block",
        "column_block",
    )
    frequent_items = item_bitmaps.filter(col("support") >= threshold.baskets).select(
        "item", "word", "bits", "support"
    )
    item_blocks = replicate_blocks(
        frequent_items.toDF(new_col, "word", "added_bits", "added_support"),
        [new_col],
        "column_block",
        "row_block",
    )

    intersection = col("bits").bitwiseAND(col("added_bits"))
    max_remaining_support = least(
        col("support") - bit_count("bits"),
        col("added_support") - bit_count("added_bits"),
    )
    joined_df = itemset_blocks.join(item_blocks, join_keys).filter(
        col(item_cols[-1]) < col(new_col)
    )
    max_support = max_remaining_support + bit_count(intersection)
    extended_df = joined_df.select(
        *item_cols,
        new_col,
        "word",
        intersection.alias("bits"),
        max_support.alias("support"),
    )
    return extended_df.filter(
        (col("bits") != 0) & (col("support") >= threshold.needed())
    )
