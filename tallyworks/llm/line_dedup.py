"""Removal of boilerplate lines that occur on many distinct sites.

Distinct sites per line hash are estimated with a HyperLogLog sketch. Sketches are fixed-size and merge
before the shuffle, so a line on a billion pages costs one small row per task. Exact counts are computed
only for lines whose estimate is too close to the threshold to be reliable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tallyworks.operators.lookup import join_dimension
from tallyworks.operators.sizing import fits_broadcast
from tallyworks.sources.workspace import stage

MIN_SITES = 10
SKETCH_BITS = 10
# Skip the exact count only if the estimate is at least this many standard errors from the threshold.
SAFE_DISTANCE = 6


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    count_as: str | None = None,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` distinct sites from `text`.

    Texts are split on line feeds, and lines are compared by a 64-bit hash after trimming whitespace.
    Blank lines are kept, and repeats within one site count only once. Null sites do not count towards
    a line's site count, but their documents are still cleaned.

    This rule also removes an article syndicated across many sites from all of them. With `spare_copies`,
    a text with over half of its bytes in frequent lines is treated as such a copy and excluded from the
    site counts. Lines that still reach the threshold without the copies are removed from it as usual.

    All rows are returned, including duplicates and rows with a null `doc_id`. A null text stays null, and
    a text containing only boilerplate becomes empty. Other columns pass through regardless of name, and
    empty input returns no rows. `count_as` names an extra column with the number of lines removed.
    """
    key = struct(
        "doc_id", xxhash64("text").alias("text"), octet_length("text").alias("bytes")
    ).alias("key")
    # Compute the key in a separate select from the explode, or the full text is rehashed for every line.
    keyed = docs.select(key, col(site_col).cast("string").alias("site"), "text")
    lines = keyed.select("key", "site", posexplode(_split_lines(col("text"))))
    trimmed = btrim("col", lit(" \t\v\f\r"))
    digest_cols = {"line": xxhash64(trimmed), "bytes": octet_length("col")}
    occurrences = stage(
        lines.filter(trimmed != "").withColumns(digest_cols).drop("col")
    )

    hits = _filter_line_occurrences(
        find_boilerplate_lines(occurrences, min_sites, sketch_bits), occurrences
    )
    if spare_copies:
        hits = stage(hits)
        hits = _filter_line_occurrences(
            find_boilerplate_lines(
                _exclude_copied_documents(hits), min_sites, sketch_bits
            ),
            hits,
        )
    removals = stage(
        hits.groupBy("key").agg(sort_array(collect_set("pos")).alias("positions"))
    )

    # If the removals are too large to broadcast, use a shuffle hash join to avoid sorting the texts.
    removals = removals if fits_broadcast(removals) else removals.hint("shuffle_hash")
    joined = docs.select(key, struct("*").alias("row")).join(removals, "key", "left")
    text = col("row.text")
    positions = col("positions")
    joined = joined.withColumn("lines", when(positions.isNotNull(), _split_lines(text)))
    cleaned = coalesce(
        array_join(_remove_lines_at(col("lines"), positions), "\n"), text
    )
    row = col("row").withField("text", cleaned)
    if count_as:
        row = row.withField(count_as, coalesce(array_size(positions), lit(0)))
    return joined.select(row.alias("row")).select("row.*")


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return the `line` values that occur with at least `min_sites` distinct non-null `site` values."""
    occurrences = occurrences.select("line", "site").filter(col("site").isNotNull())
    margin = 1 + SAFE_DISTANCE * min_sites * 1.04 / 2 ** (sketch_bits / 2)
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("site"), sketch_bits))
    site_counts = occurrences.groupBy("line").agg(estimate.alias("sites"))
    candidates = stage(site_counts.filter(col("sites") >= min_sites - margin))

    above_margin = col("sites") >= min_sites + margin
    borderline = join_dimension(
        occurrences,
        candidates.filter(~above_margin),
        ["line"],
        spread_by="site",
        how="left_semi",
    )
    confirmed = (
        borderline.groupBy("line")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return candidates.filter(above_margin).unionByName(confirmed).select("line")


def _filter_line_occurrences(lines: DataFrame, occurrences: DataFrame) -> DataFrame:
    return join_dimension(
        occurrences, stage(lines), ["line"], spread_by="key", how="left_semi"
    )


def _exclude_copied_documents(hits: DataFrame) -> DataFrame:
    """Keep frequent-line occurrences only from texts where such lines make up at most half of the bytes."""
    shared_bytes = (
        hits.select("key", "pos", "bytes")
        .distinct()
        .groupBy("key")
        .agg(F.sum("bytes").alias("bytes"))
    )
    copied_docs = stage(
        shared_bytes.filter(2 * col("bytes") > col("key.bytes")).select("key")
    )
    return join_dimension(hits, copied_docs, ["key"], spread_by="pos", how="left_anti")


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    """Remove the lines at the sorted positions in linear time by concatenating the slices between them."""
    starts = array_prepend(positions, -1)
    ends = array_append(positions, size(lines))
    return flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 2, end - start - 1)
        )
    )
