"""Join fact tables to dimensions when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tallyworks.functions.columns import decode
from tallyworks.operators.sizing import (
    KnownKeyCounts,
    SharedSample,
    fits_broadcast,
    find_hot_keys,
    get_split_count,
)

# The key filter has at most this many 64-bit words, so it can be broadcast regardless of dimension size.
FILTER_WORDS = 2**21


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    sample_from: DataFrame | SharedSample | KnownKeyCounts | None = None,
) -> DataFrame:
    """Join facts to a dimension, salting hot keys if needed. The result is the same as a plain join.

    A dimension within the broadcast threshold is left to Spark to broadcast, so the facts are not shuffled.
    Otherwise, fact rows with hot keys are salted with a hash of `spread_by`, a column that varies within
    a key, and only the hot keys' dimension rows are replicated for each salt value. The salt is
    deterministic, so a retried task sends every row to the same partition.

    `sample_from` is a cheaper DataFrame with the same key distribution, such as the raw table behind
    `facts`, or precomputed row counts per key.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    hot_keys = (
        {}
        if fits_broadcast(dimension)
        else find_hot_keys(facts if sample_from is None else sample_from, keys)
    )
    if not hot_keys:
        return facts.join(dimension, list(keys), how)

    key_hash = xxhash64(
        *(col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    hot_key_buckets = decode(
        key_hash,
        {
            hot_hash: get_split_count(facts, row_count)
            for hot_hash, row_count in hot_keys.items()
        },
    )
    salt_buckets = when(key_hash.isin(*hot_keys), hot_key_buckets).otherwise(1)
    salted_facts = facts.withColumn("_salt", pmod(F.hash(spread_by), salt_buckets))
    replicated_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), salt_buckets - 1))
    )
    return salted_facts.join(replicated_dimension, [*keys, "_salt"], how).drop("_salt")


def prefilter_facts(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Drop facts that cannot match a selective dimension before the join shuffle. Matches are always kept.

    The dimension's key range is pushed down to the scan. If the dimension is too large to broadcast,
    a bitmap of its key hashes is broadcast instead. Stage the dimension first.
    """
    min_key, max_key = dimension.agg(F.min(key), F.max(key)).first()
    in_range_df = facts.filter(col(key).between(min_key, max_key))
    if fits_broadcast(dimension):
        return in_range_df
    key_hash = xxhash64(col(key).try_cast(facts.schema[key].dataType))
    word_index = pmod(shiftright(key_hash, 6), FILTER_WORDS)
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = dimension.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return in_range_df.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (getbit("_bits", bit_index) == 1),
        "left_semi",
    )
