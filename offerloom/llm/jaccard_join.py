"""Exact near-duplicate detection: a self-join of documents on the Jaccard index of their shingles.

The join itself is implemented in :mod:`offerloom.llm.set_join`. Three pruning steps run first, none
of which can drop a matching pair:

1. A document with more unshared shingles than the threshold allows cannot match any other.
   Counting the shingles in one fixed hash range across the corpus rules out most documents.
   The rest remain candidates, with all their shingles.
2. Identical texts are deduplicated into one row with a count.
3. Shingles unique to one text are dropped from its set but still count towards its size. Texts
   that become identical, such as one template with different serial numbers, collapse to one set.

Duplicate groups of any size therefore take linear time. Shingles are compared as 64-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    first,
    isnotnull,
    isnull,
    lit,
    sha2,
    substring,
    when,
    xxhash64,
)

from offerloom.llm import segments
from offerloom.llm.bloom import BloomFilter, build_bloom_filter
from offerloom.llm.columns import configure_session, unique_column_name
from offerloom.llm.set_join import (
    BLOCK_SETS,
    is_similar,
    min_required_overlap,
    link_sets,
)
from offerloom.llm.shared_shingles import (
    SharedShingles,
    with_shared_shingle_fields,
    store_shingles,
)
from offerloom.operators.components import connected_components
from offerloom.operators.keyed import lookup, top_per_key, with_column_evaluated_once
from offerloom.sources.scratch import materialize, release

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Size of the hash range counted first, as a multiple of the fraction a similar set may differ by.
_PROOF_MARGIN = 1.75


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    * Null, empty and blank texts have no shingles and never match, not even each other.
    * Texts of any length are compared in full, and the threshold is inclusive.
    * Every row is a document, so duplicate rows match each other. Ids only label components.

    ``boundary`` (cost-based by default) and ``block_sets`` affect the plan, not the result.
    """

    threshold: float = THRESHOLD
    shingle_words: int = SHINGLE_WORDS
    id_col: str = "doc_id"
    text_col: str = "text"
    boundary: int | None = None
    block_sets: int = BLOCK_SETS

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be in (0, 1], and shingle_words at least 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles``, ``component_id`` and ``n_links``.

        ``component_id`` is the smallest id in the row's connected component, including its own, and
        is null only if all those ids are null. ``n_links`` counts the other rows it matches directly.
        """
        sizes, _, linked = self._join(docs)
        return lookup(sizes, linked, ["key"], "left").select(
            col("id").alias(self.id_col),
            col("size").alias("n_shingles"),
            coalesce("component_id", "id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def with_clusters(
        self, docs: DataFrame, condense: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Add each row's ``component_id`` as a ``cluster_id`` column.

        Linked rows whose ids are all null get a hash instead, so that they still share a cluster.

        Joining rows to their clusters may require a shuffle. ``condense`` runs before that join to
        replace the text with only the values needed downstream. It must preserve the other columns.
        """
        sizes, _, linked = self._join(docs)
        release(sizes)
        key_col, group_col = (
            unique_column_name(docs, prefix) for prefix in ("key", "group")
        )
        fallback_id = F.hash("component").cast(linked.schema["component_id"].dataType)
        groups = linked.select("key", coalesce("component_id", fallback_id))
        keyed_docs = with_column_evaluated_once(docs, key_col, self._key)
        if condense is not None:
            keyed_docs = condense(keyed_docs)
        joined = lookup(keyed_docs, groups.toDF(key_col, group_col), [key_col], "left")
        return joined.withColumn("cluster_id", coalesce(group_col, self.id_col)).drop(
            key_col, group_col
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component. Only candidate rows are shuffled."""
        sizes, candidate_filter, linked = self._join(docs)
        release(sizes)
        key_col, group_col, rank_col = (
            unique_column_name(docs, prefix) for prefix in ("key", "group", "rank")
        )
        keyed_docs = with_column_evaluated_once(docs, key_col, self._key)
        is_candidate = candidate_filter.might_contain(xxhash64(key_col))
        groups = linked.select(
            col("key").alias(key_col), col("component").alias(group_col)
        )
        joined = lookup(keyed_docs.filter(is_candidate), groups, [key_col], "left")
        order = [asc_nulls_last(self.id_col), key_col]
        representatives = top_per_key(
            joined.filter(isnotnull(group_col)), [group_col], order, 1, rank_col
        ).drop(rank_col)
        deduplicated = representatives.union(joined.filter(isnull(group_col))).drop(
            group_col
        )
        return keyed_docs.filter(~is_candidate).union(deduplicated).drop(key_col)

    def _join(self, docs: DataFrame) -> tuple[DataFrame, BloomFilter, DataFrame]:
        """Return per-row ``id``, ``key`` and ``size``, a candidate Bloom filter, and linked keys."""
        configure_session(docs.sparkSession)
        keyed_docs = docs.select(
            col(self.id_col).alias("id"),
            self._key.alias("key"),
            coalesce(self.text_col, lit("")).alias("text"),
        )
        sizes = self._measure(keyed_docs)
        candidate_keys = sizes.filter("may_link").select("key")
        candidate_filter = build_bloom_filter(candidate_keys, xxhash64("key"))
        texts = (
            keyed_docs.filter(candidate_filter.might_contain(xxhash64("key")))
            .groupBy("key")
            .agg(
                F.min("id").alias("id"),
                count("*").alias("copies"),
                F.min("text").alias("text"),
            )
            .join(candidate_keys.distinct().hint("merge"), "key")
        )
        shared = self._shared_shingles(texts)
        sets = materialize(self._distinct_sets(shared))
        links = link_sets(sets, self._fraction, self.boundary, self.block_sets)
        linked = materialize(self._label(shared, links))
        release(shared, sets, links)
        return sizes, candidate_filter, linked

    def _measure(self, rows: DataFrame) -> DataFrame:
        """Compute each row's set size and ``may_link`` (false if too many shingles are unshared)."""
        sample_fraction = min(1.0, _PROOF_MARGIN * max(1 - self.threshold, 0.05))
        sampled = store_shingles(rows, self.shingle_words, sample_fraction)
        counted = with_shared_shingle_fields(
            sampled, _count_unshared_shingles, "n_own long"
        )
        size = col("size")
        may_link = (
            size - col("n_own") >= min_required_overlap(size, self._fraction)
        ) & (size > 0)
        sizes = materialize(
            counted.select("id", "key", "size", may_link.alias("may_link"))
        )
        release(sampled)
        return sizes

    def _shared_shingles(self, texts: DataFrame) -> DataFrame:
        """Compute each text's ``tokens``: its shared shingles in ascending order of frequency.

        Texts with the same ``twin`` hash have the same size and tokens. ``anchor`` is the smallest
        token with about the same frequency as the last prefix token. This skips edits, which are
        less frequent, and boilerplate, which is more frequent, so near-duplicates share an anchor.
        """
        sets = store_shingles(texts, self.shingle_words)
        ranked = with_shared_shingle_fields(
            sets.withColumn(
                "n_needed", min_required_overlap(col("size"), self._fraction)
            ),
            _compute_tokens_and_anchors,
            "tokens array<long>, anchor long",
        )
        hash_parts = (F.hex(xxhash64(lit(seed), "size", "tokens")) for seed in range(2))
        shared = materialize(
            ranked.filter("size > 0").select(
                "key",
                "id",
                "copies",
                "size",
                "tokens",
                array_size("tokens").cast("long").alias("n_shared"),
                concat_ws(":", *hash_parts).alias("twin"),
                "anchor",
            )
        )
        release(sets)
        return shared

    def _distinct_sets(self, shared: DataFrame) -> DataFrame:
        """Deduplicate the sets with enough shared shingles to match, weighted by document count."""
        first_aggs = (first(name).alias(name) for name in ("size", "tokens", "anchor"))
        return (
            shared.filter(
                col("n_shared") >= min_required_overlap(col("size"), self._fraction)
            )
            .groupBy(col("twin").alias("key"))
            .agg(F.sum("copies").alias("weight"), *first_aggs)
        )

    def _label(self, members: DataFrame, links: DataFrame) -> DataFrame:
        """Return ``key``, ``component``, ``component_id`` and ``n_links`` for each linked text."""
        edges = links.select(col("key").alias("a"), col("neighbour").alias("b"))
        neighbour_counts = links.groupBy(col("key").alias("twin")).agg(
            F.sum("weight").alias("n_outside")
        )
        set_groups = (
            members.groupBy("twin")
            .agg(F.sum("copies").alias("n_twins"))
            .join(neighbour_counts, "twin", "left")
            .join(
                connected_components(edges).withColumnRenamed("node", "twin"),
                "twin",
                "left",
            )
        )
        matches_group = is_similar(
            col("n_shared"), col("size"), col("size"), self._fraction
        )
        n_group_links = when(matches_group, col("n_twins")).otherwise(col("copies")) - 1
        labelled = lookup(members, set_groups, ["twin"]).select(
            "key",
            "id",
            coalesce("component", when(matches_group, col("twin")), "key").alias(
                "component"
            ),
            (n_group_links + coalesce("n_outside", lit(0))).alias("n_links"),
        )
        linked = labelled.filter(col("n_links") > 0)
        component_ids = linked.groupBy("component").agg(
            F.min("id").alias("component_id")
        )
        return lookup(linked, component_ids, ["component"]).drop("id")

    @property
    def _key(self) -> Column:
        """A 128-bit content hash of the text."""
        return substring(sha2(coalesce(self.text_col, lit("")), 256), 1, 32)

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def _count_unshared_shingles(
    rows: pa.Table, shared: SharedShingles
) -> dict[str, pa.Array]:
    return {"n_own": pa.array(rows["n_stored"].to_numpy() - np.diff(shared.offsets))}


def _compute_tokens_and_anchors(
    rows: pa.Table, shared: SharedShingles
) -> dict[str, pa.Array]:
    """Compute each text's token list and anchor.

    A text with fewer than ``n_needed`` tokens has no prefix, so its anchor is null.
    """
    tokens, counts, offsets = shared
    last_prefix_idx = offsets[1:] - rows["n_needed"].to_numpy()
    _, freq_buckets = np.frexp(counts)
    target_buckets = np.append(freq_buckets, 0).take(last_prefix_idx, mode="clip")
    candidate_idx = np.flatnonzero(
        freq_buckets == np.repeat(target_buckets, np.diff(offsets))
    )
    min_tokens = segments.reduce_segments(
        tokens[candidate_idx], candidate_idx.searchsorted(offsets), combine=np.minimum
    )
    anchors = pa.array(min_tokens, mask=last_prefix_idx < offsets[:-1])
    return {"tokens": segments.to_lists(tokens, offsets), "anchor": anchors}
