"""Exact, size-aware Jaccard set similarity self-join.

Candidates come from prefix filtering. With tokens sorted by ascending global frequency, two similar
sets share at least one token within a short prefix of each, and two tokens if the prefixes are
extended by one. Following Deng, Tao and Li ("Overlap set similarity joins with theoretical
guarantees"), sets are split by size:

* Small sets enumerate the two-token subsets of their prefix and use them as join keys. The cost is
  quadratic in the prefix length, regardless of token frequency.
* Large sets scan the posting lists of their prefix tokens. The cost is the length of those lists.

The size boundary is chosen to minimize the combined cost over all sets.

Sets that are likely to be similar are shuffled together in blocks of bounded size. Both strategies
generate candidate block pairs, and a single task verifies each pair exactly with a matrix product.
It emits each set's weighted match count and one link that preserves connectivity, so the full list
of pairs in a cluster is never materialized.

In a skewed bucket that spans many blocks, the sets close enough to the bucket's majority tokens
(its core) are all pairwise similar. Links within such a *clique* are computed by aggregation, and
its members are verified only against sets outside it.
"""

from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from offerloom.llm import segments
from offerloom.llm.columns import apply_in_batches
from offerloom.operators.keyed import lookup
from offerloom.sources.scratch import materialize, release

# Approximate block size limits, in sets and in tokens. The first one reached applies.
BLOCK_SETS, BLOCK_TOKENS = 512, 2**18

_SUBSET = 2
# Sentinel number shared by all blocks of a clique, so candidate generation treats them as one.
_CLIQUE = -1
# Number of distinct tokens per matrix product when accumulating overlaps.
_SLAB = 4096
_LINKS = "array<struct<key: string, neighbour: string, weight: long>>"


def link_sets(
    sets: DataFrame,
    threshold: Fraction,
    boundary: int | None = None,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Self-join materialized sets on Jaccard similarity.

    ``sets`` has the columns ``key``, ``size``, ``tokens``, ``weight`` and ``anchor``. ``tokens``
    must follow one global order, rarest first, and may omit tokens unique to the set.

    For each ``key``, the output ``weight`` values sum to the total weight of its similar sets. The
    ``neighbour`` links yield the same connected components as the full list of similar pairs.

    Sets are blocked by ``anchor``, and those with fewer than ``2**boundary`` elements are treated
    as small. Neither affects the result.
    """
    blocks_df = _build_blocks(sets, threshold, block_sets)
    members = blocks_df.select("block", "size_class", inline("members"))
    index = materialize(
        _build_postings(
            members.withColumn("signature", explode(_prefix_tokens(threshold)))
        )
    )
    if boundary is None:
        boundary = cheapest_boundary(members, index, threshold)
    candidates_df = materialize(
        _generate_candidate_pairs(members, index, threshold, boundary)
    )

    joined_df = candidates_df
    for side in "ab":
        side_df = blocks_df.select(
            col("block").alias(side), col("members").alias(f"{side}_sets")
        )
        joined_df = lookup(joined_df, side_df, [side])
    pair = struct((col("a") == col("b")).alias("is_one_block"), "a_sets", "b_sets")
    verified_links = apply_in_batches(
        lambda batch: _verify_block_pairs(batch, threshold), pair, _LINKS
    )
    links_df = materialize(
        joined_df.select(inline(verified_links)).unionByName(
            _links_within_cliques(members)
        )
    )
    release(blocks_df, index, candidates_df)
    return links_df


def is_similar(overlap, size_a, size_b, threshold: Fraction):
    """Check the Jaccard threshold using integer arithmetic. Accepts columns or arrays."""
    return (
        overlap * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )


def min_required_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of elements a set must share with any similar set."""
    scaled = size * threshold.numerator + (threshold.denominator - 1)
    return call_function("div", scaled, lit(threshold.denominator))


def cheapest_boundary(members: DataFrame, index: DataFrame, threshold: Fraction) -> int:
    """Return the first size class to treat as large, minimizing enumeration plus scan cost."""
    prefix_length = array_size(_prefix_tokens(threshold, _SUBSET)).cast("double")
    subset_costs_df = members.select(
        "size_class", (prefix_length * (prefix_length - 1) / 2).alias("extra")
    )
    list_length = F.sum("count").over(Window.partitionBy("signature")).cast("double")
    posting_counts_df = index.groupBy("signature", "size_class").count()
    scan_costs_df = posting_counts_df.select(
        "size_class", (-col("count") * list_length).alias("extra")
    )
    # Extra cost of treating each size class as small rather than large. Collects at most 64 rows.
    extra_costs = dict(
        subset_costs_df.unionByName(scan_costs_df)
        .groupBy("size_class")
        .sum("extra")
        .collect()
    )
    costs = list(
        accumulate(
            (extra_costs.get(size_class, 0) for size_class in range(64)), initial=0
        )
    )
    # On ties, prefer subset enumeration because it generates fewer candidate pairs.
    return min(reversed(range(len(costs))), key=costs.__getitem__)


def _prefix_tokens(threshold: Fraction, n_common: int = 1) -> Column:
    """Return the prefix containing the first ``n_common`` tokens shared with any similar set."""
    length = (
        array_size("tokens") - min_required_overlap(col("size"), threshold) + n_common
    )
    return F.slice("tokens", 1, greatest(length, lit(0)).cast("int"))


def _build_blocks(sets: DataFrame, threshold: Fraction, block_sets: int) -> DataFrame:
    """Group sets into blocks by anchor and size class, splitting skewed buckets by key hash."""
    size = col("size")
    size_class = floor(log2(size)).cast("int")
    bucketed_df = sets.withColumns(
        {"size_class": size_class, "home": xxhash64("anchor", size_class)}
    )
    block_fraction = greatest(lit(1 / block_sets), array_size("tokens") / BLOCK_TOKENS)
    bucket_sizes_df = bucketed_df.groupBy("home").agg(
        ceil(F.sum(block_fraction)).alias("n_parts"), count("*").alias("n_sets")
    )
    skewed_df = materialize(bucket_sizes_df.filter(col("n_parts") > 1))
    majority_token = when(2 * col("count") > col("n_sets"), col("token"))
    cores_df = materialize(
        lookup(bucketed_df, skewed_df, ["home"])
        .select(*skewed_df.columns, explode("tokens").alias("token"))
        .groupBy(*skewed_df.columns, "token")
        .count()
        .groupBy("home", "n_parts")
        .agg(collect_list(majority_token).alias("core"))
    )
    # Two sets overlap by at least the core size minus the core tokens each is missing. The Jaccard
    # test is linear, so if each passes with twice its own missing count, the pair also passes.
    n_in_core = array_size(array_intersect("core", "tokens")).cast("long")
    in_clique = is_similar(2 * n_in_core - array_size("core"), size, size, threshold)
    salt = pmod(xxhash64("key"), coalesce("n_parts", lit(1)))
    block_number = when(in_clique, _CLIQUE).otherwise(salt).alias("number")
    blocks_df = materialize(
        lookup(bucketed_df, cores_df, ["home"], "left")
        .withColumns(
            {"block": struct("home", "size_class", block_number), "part": salt}
        )
        .groupBy("block", "part", "size_class")
        .agg(collect_list(struct("key", "size", "weight", "tokens")).alias("members"))
    )
    release(skewed_df, cores_df)
    return blocks_df


def _links_within_cliques(members: DataFrame) -> DataFrame:
    clique_members_df = members.filter(col("block.number") == _CLIQUE).select(
        "block", "key", "weight"
    )
    cliques_df = clique_members_df.groupBy("block").agg(
        F.min("key").alias("neighbour"), F.sum("weight").alias("total")
    )
    neighbour_weight = (col("total") - col("weight")).alias("weight")
    return lookup(clique_members_df, cliques_df, ["block"], "left").select(
        "key", "neighbour", neighbour_weight
    )


def _build_postings(signatures: DataFrame) -> DataFrame:
    """Build an inverted index with one row per ``signature`` and ``block``, rather than per set."""
    return signatures.groupBy("signature", "block", "size_class").agg(
        count("*").alias("n_sets"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
    )


def _generate_candidate_pairs(
    members: DataFrame, index: DataFrame, threshold: Fraction, boundary: int
) -> DataFrame:
    """Return the distinct block pairs ``a <= b`` that may contain similar sets."""
    is_small = col("size_class") < boundary
    prefixes_df = members.filter(is_small).withColumn(
        "tokens", _prefix_tokens(threshold, _SUBSET)
    )
    remaining_tokens = F.slice("tokens", col("pos") + 2, array_size("tokens"))
    subsets_df = _build_postings(
        prefixes_df.select("*", posexplode("tokens").alias("pos", "first"))
        .withColumn("second", explode(remaining_tokens))
        .withColumn("signature", xxhash64("first", "second"))
    )
    # Sets small enough to match on a single shared token would be missed by the subset join.
    must_scan = ~is_small | (min_required_overlap(col("least"), threshold) < _SUBSET)
    scan_pairs_df = _probe_postings(index.filter(must_scan), index, threshold)
    # Force a sort-merge join: Spark greatly underestimates the subset count and might broadcast.
    return scan_pairs_df.unionByName(
        _probe_postings(subsets_df, subsets_df.hint("merge"), threshold)
    ).distinct()


def _probe_postings(
    probes: DataFrame, postings: DataFrame, threshold: Fraction
) -> DataFrame:
    lookup_df = postings.select(
        "signature", struct("block", "least", "most").alias("other")
    )
    block, other = col("block"), col("other")
    needs_self_join = (col("n_sets") > 1) & (block["number"] != _CLIQUE)
    return (
        lookup(probes, lookup_df, ["signature"])
        .filter((block != other["block"]) | needs_self_join)
        .filter(min_required_overlap(col("least"), threshold) <= other["most"])
        .filter(min_required_overlap(other["least"], threshold) <= col("most"))
        .select(
            least(block, other["block"]).alias("a"),
            greatest(block, other["block"]).alias("b"),
        )
    )


def _verify_block_pairs(pairs: pa.Array, threshold: Fraction) -> pa.Array:
    results = [
        _verify_block_pair(a.values, b.values, is_same_block.as_py(), threshold)
        for is_same_block, a, b in zip(*pairs.flatten())
    ]
    offsets = segments.lengths_to_offsets([len(links) for links in results])
    return segments.to_lists(pa.concat_arrays(results), offsets)


def _verify_block_pair(
    a: pa.Array, b: pa.Array, is_same_block: bool, threshold: Fraction
) -> pa.Array:
    """Compare all sets across two blocks and return link rows for those with a match."""
    (keys_a, sizes_a, weights_a, tokens_a), (keys_b, sizes_b, weights_b, tokens_b) = (
        a.flatten(),
        b.flatten(),
    )
    overlaps = _count_overlaps(tokens_a, tokens_b)
    adjacency = is_similar(
        overlaps, sizes_a.to_numpy()[:, None], sizes_b.to_numpy(), threshold
    )
    if is_same_block:
        np.fill_diagonal(adjacency, False)
    # Within a single block each link appears in both directions, so side b adds connectivity only.
    match_weights_a = adjacency @ weights_b.to_numpy()
    match_weights_b = weights_a.to_numpy() @ adjacency
    matched_idx = np.flatnonzero(np.concatenate([match_weights_a, match_weights_b]))
    keys = pa.concat_arrays([keys_a, keys_b])
    return segments.to_structs(
        key=keys.take(matched_idx),
        neighbour=keys.take(_find_component_roots(adjacency)[matched_idx]),
        weight=np.concatenate([match_weights_a, match_weights_b * (not is_same_block)])[
            matched_idx
        ],
    )


def _count_overlaps(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Return the pairwise intersection sizes between the token lists in ``a`` and ``b``."""
    tokens, offsets = segments.from_lists(pa.concat_arrays([a, b]))
    order = np.argsort(tokens)
    rows = segments.offsets_to_segment_ids(offsets)[order]
    columns = segments.lengths_to_offsets(np.diff(tokens[order]) != 0)
    overlaps = np.zeros((len(a), len(b)), np.int64)
    for first_col in range(0, columns[-1] + 1, _SLAB):
        start, end = np.searchsorted(columns, [first_col, first_col + _SLAB])
        has_token = np.zeros(
            (len(a) + len(b), columns[end - 1] - first_col + 1), np.float32
        )
        has_token[rows[start:end], columns[start:end] - first_col] = 1
        overlaps += (has_token[: len(a)] @ has_token[len(a) :].T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label a bipartite graph's rows, then columns, with their component's lowest row index."""
    row_labels = np.arange(len(adjacency))
    while True:
        column_labels = np.where(adjacency, row_labels[:, None], len(adjacency)).min(
            axis=0
        )
        new_labels = np.minimum(
            row_labels, np.where(adjacency, column_labels, len(adjacency)).min(axis=1)
        )
        if (new_labels == row_labels).all():
            return np.concatenate([row_labels, column_labels])
        row_labels = new_labels[new_labels]
