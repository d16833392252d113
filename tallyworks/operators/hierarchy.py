"""Flatten a parent-child hierarchy of any depth."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    struct,
    when,
)

from tallyworks.operators.lookup import join_dimension
from tallyworks.sources.workspace import stage


def flatten(nodes: DataFrame, node_id_col: str, parent_id_col: str) -> DataFrame:
    """Resolve each node's ancestor chain. Returns the node ID, `chain_end` and `path`.

    `chain_end` is 'top' if the chain ends at a node with no parent, 'broken' if it references a missing
    parent, and 'loop' if it enters a cycle. `path` lists the IDs from the root down to the node, and is
    null for 'loop'.

    Only non-leaf nodes take part in the traversal. Each iteration doubles the distance covered (pointer
    jumping), so depth d takes about log2(d) iterations. Leaves are attached with one final join.
    """
    chains = nodes.select(
        col(node_id_col).alias("node"),
        col(parent_id_col).alias("above"),
        array(node_id_col).alias("path"),
        when(col(parent_id_col).isNull(), "top").alias("chain_end"),
    )
    parent_ids = chains.select(col("above").alias("node")).distinct()
    parents, unresolved_count = _stage_chains(
        chains.join(parent_ids, "node", "left_semi")
    )
    while unresolved_count:
        previous_count = unresolved_count
        parents, unresolved_count = _stage_chains(_extend_chains(parents, parents))
        # Each iteration resolves at least the shortest resolvable chain, so no progress means only cycles remain.
        if unresolved_count == previous_count:
            break

    return _extend_chains(chains, parents).select(
        col("node").alias(node_id_col),
        coalesce("chain_end", lit("loop")).alias("chain_end"),
        when(col("chain_end").isNotNull(), col("path")).alias("path"),
    )


def _stage_chains(chains: DataFrame) -> tuple[DataFrame, int]:
    """Stage the chains to truncate lineage, and count the unresolved ones in the same job."""
    observation = Observation()
    staged_df = stage(
        chains.observe(
            observation, count_if(col("chain_end").isNull()).alias("unfinished")
        )
    )
    return staged_df, observation.get["unfinished"]


def _extend_chains(chains: DataFrame, parents: DataFrame) -> DataFrame:
    """Extend each unresolved chain by prepending the chain of its next ancestor."""
    ancestors = parents.select(
        col("node").alias("above"), struct("above", "path", "chain_end").alias("upper")
    )
    has_ancestor = col("upper").isNotNull()
    return join_dimension(chains, ancestors, ["above"], spread_by="node").select(
        "node",
        col("upper.above").alias("above"),
        when(has_ancestor, concat("upper.path", "path"))
        .otherwise(col("path"))
        .alias("path"),
        when(has_ancestor, col("upper.chain_end"))
        .otherwise(coalesce("chain_end", lit("broken")))
        .alias("chain_end"),
    )
