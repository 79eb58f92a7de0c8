"""Match uncoded listings to coded listings by title similarity, finding a match whenever one exists.

Titles are similar if their word sets have a Jaccard similarity of at least 0.8. With the words of
every title sorted from rare to common, each shared word of two similar titles must fall within a
bounded prefix (prefix filtering). Titles of any length are therefore blocked into *buckets*, keyed
by their first few shared words:

* A bucket with few titles on either side is expanded into all of its candidate pairs.
* In a large (``crowded``) bucket, each query is compared with one sample offer, which resolves
  groups of near-duplicates. The bucket is then split by the next shared word, which quickly
  separates titles that only share a template.
* A query falls back to pairwise comparison once splitting becomes the more expensive option. All
  remaining queries fall back once their pair count is at most the initial number of bucket entries.

A *query* is a distinct word set among uncoded listings, and an *offer* is one among coded listings.
Each is identified by the ``row_id`` of its first listing.

Larger inputs need more splits, so words are encoded as integers and the titles are partitioned
once: an iteration shuffles only its own entries and the titles in its candidate pairs. URLs and
codes are joined to the selected matches at the end.
"""

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from offerloom.functions.codes import is_valid_code
from offerloom.functions.text import words
from offerloom.operators.keyed import (
    first_per_key,
    lookup,
    prefilter_by_keys,
    union_all,
)
from offerloom.operators.ordered import number_rows
from offerloom.sources.scratch import materialize, read_materialized_parts, release

SHARED_PER_ODD_WORD = 4
# A bucket is flagged as crowded if both its query count and its offer count exceed this.
_FEW = 4
# Approximate cost of one bucket entry per split level, measured in candidate pairs.
_ENTRY_COST = 2

_PAIR = ("row_id", "match_row_id")


def find_similar_coded_listings(listings: DataFrame) -> DataFrame:
    """Return one similar coded listing and its similarity for each uncoded listing with a match."""
    tokenized = listings.select(
        "row_id",
        "url",
        "upc",
        is_valid_code("upc").alias("coded"),
        array_join(sort_array(words("title")), " ").alias("word_set"),
    )
    tokenized = materialize(tokenized.filter(col("word_set") != ""))
    titles = materialize(
        tokenized.groupBy("word_set", "coded").agg(F.min("row_id").alias("row_id"))
    )
    best_matches = _find_best_matches(titles)
    offers = _prefix_match_columns(
        tokenized.filter("coded").select("row_id", "url", "upc")
    )
    offers = prefilter_by_keys(offers, best_matches, "match_row_id")
    matches = lookup(best_matches, offers, ["match_row_id"])
    release(titles)
    matched_listings = lookup(
        tokenized.filter("NOT coded").select("url", "word_set"), matches, ["word_set"]
    )
    return matched_listings.select("url", "match_url", "match_upc", "similarity")


def _find_best_matches(titles: DataFrame) -> DataFrame:
    """Materialize each query's ``word_set`` with the most similar of the offers found for it."""
    materialized = materialize(_rank_words_by_rarity(titles))
    # Unlike a scratch table, a persisted one keeps its partitioning for every join on ``row_id``.
    ranked = materialized.repartition("row_id").sortWithinPartitions("row_id")
    try:
        ranked.persist(StorageLevel.DISK_ONLY).count()
        best_matches = first_per_key(
            _find_matches(ranked), ["row_id"], [desc("similarity"), "match_row_id"]
        )
    finally:
        ranked.unpersist()
        release(materialized)
    queries = titles.filter("NOT coded").select("row_id", "word_set")
    return materialize(best_matches.join(queries, "row_id").drop("row_id"))


def _find_matches(ranked: DataFrame) -> DataFrame:
    """Return at least one verified pair for each query that has a similar offer."""
    initial_state = {name: lit(0) for name in ("bucket", "place", "least_partner")}
    query_window = Window.partitionBy("row_id")
    entries = initial_entries = materialize(
        _split_buckets(ranked.withColumns(initial_state), 1)
    )
    queries = entries.filter("NOT coded").withColumn(
        "plain_cost", F.sum("n_offers").over(query_window)
    )
    match_parts = []
    fallback_parts = []
    pair_budget = initial_entries.count()
    for depth in count(1):
        large_buckets = entries.filter("crowded")
        small_buckets = entries.filter("NOT crowded")
        sample_pairs = large_buckets.filter("NOT coded").select("row_id", "sample")
        match_parts.append(
            _verify(
                _pairs(small_buckets, small_buckets, depth)
                .union(sample_pairs)
                .distinct(),
                ranked,
            )
        )

        unmatched = queries.filter("crowded").join(
            match_parts[-1], "row_id", "left_anti"
        )
        should_split = F.count("*").over(query_window) * _ENTRY_COST * depth <= col(
            "plain_cost"
        )
        unmatched = materialize(
            unmatched.drop("sample").withColumn("goes_on", should_split)
        )
        n_remaining_pairs, n_fallback = unmatched.agg(
            F.sum(when(col("goes_on"), col("n_offers"))), count_if(~col("goes_on"))
        ).first()
        if n_fallback:
            fallback_parts.append(
                materialize(unmatched.filter("NOT goes_on").select("row_id"))
            )
        active_queries = unmatched.filter("goes_on")
        if (n_remaining_pairs or 0) <= pair_budget:
            break

        active_buckets = active_queries.select("bucket").distinct()
        offers = lookup(
            large_buckets.filter("coded"), active_buckets, ["bucket"], "left_semi"
        )
        to_release = [unmatched] if entries is initial_entries else [unmatched, entries]
        parents = union_all([active_queries, offers]).select(
            "row_id", *initial_state, "plain_cost"
        )
        entries = materialize(_split_buckets(parents.join(ranked, "row_id"), depth + 1))
        queries = entries.filter("NOT coded")
        release(*to_release)

    remaining_pairs = _pairs(active_queries, large_buckets, depth)
    if fallback_parts:
        fallback_entries = initial_entries.join(
            read_materialized_parts(fallback_parts), "row_id", "left_semi"
        )
        remaining_pairs = remaining_pairs.union(
            _pairs(fallback_entries, initial_entries.filter("crowded"), 1)
        )
    match_parts.append(_verify(remaining_pairs.distinct(), ranked))
    release(initial_entries, entries, unmatched, *fallback_parts)
    return read_materialized_parts(match_parts)


def _rank_words_by_rarity(titles: DataFrame) -> DataFrame:
    """Return each title's ``size`` and its ``words`` as ranks, fewest candidate pairs first."""
    title_words = titles.select(
        "row_id", "coded", explode(split("word_set", " ")).alias("word")
    )
    n_pairs = count_if("coded").cast("double") * count_if(~col("coded"))
    vocabulary = materialize(title_words.groupBy("word").agg(n_pairs.alias("n_pairs")))
    hashed = vocabulary.withColumn("hash", xxhash64("word"))
    word_ranks = number_rows(hashed, "number", ["n_pairs", "hash", "word"])
    release(vocabulary)
    return (
        lookup(title_words, word_ranks.select("word", "number"), ["word"], "left")
        # A title's words span partitions, so partial aggregation would only enlarge the shuffle.
        .repartition("row_id")
        .groupBy("row_id", "coded")
        .agg(sort_array(collect_list("number")).alias("words"))
        .withColumn("size", F.size("words"))
    )


def _split_buckets(parents: DataFrame, depth: int) -> DataFrame:
    """Assign each title to a bucket for every word that could be its ``depth``-th shared word.

    ``place`` is that word's 1-based position. Buckets that lack queries or offers are dropped.
    """
    size, ratio = col("size"), SHARED_PER_ODD_WORD
    min_overlap = greatest(
        ceil(size * ratio / (ratio + 1)),
        ceil((size + col("least_partner")) * ratio / (2 * ratio + 1)),
    )
    prefix_length = least(size - min_overlap + depth, size).cast("int")
    entries = (
        parents.filter(col("place") < prefix_length)
        .withColumn("place", explode(sequence(col("place") + 1, prefix_length)))
        .withColumn("bucket", xxhash64("bucket", element_at("words", col("place"))))
        .drop("words", "least_partner")
    )
    is_coded = col("coded")
    bucket_stats = entries.groupBy("bucket").agg(
        count_if(is_coded).alias("n_offers"),
        (least(count_if(is_coded), count_if(~is_coded)) > _FEW).alias("crowded"),
        F.min(when(is_coded, size)).alias("least_offer"),
        F.min(when(~is_coded, size)).alias("least_query"),
        F.min(when(is_coded, struct("place", "size", "row_id")))["row_id"].alias(
            "sample"
        ),
    )
    min_partner_size = when(is_coded, col("least_query")).otherwise(col("least_offer"))
    # Spark badly underestimates the entry count, so force a sort-merge join to prevent a broadcast.
    with_stats = lookup(entries, bucket_stats.dropna().hint("merge"), ["bucket"])
    candidates = with_stats.withColumn("least_partner", min_partner_size).filter(
        col("place") <= prefix_length
    )
    return candidates.drop("least_offer", "least_query")


def _pairs(query_entries: DataFrame, offer_entries: DataFrame, depth: int) -> DataFrame:
    """Return the query-offer pairs in each bucket with enough remaining words to be similar."""
    columns = ("bucket", "row_id", "size", (col("size") - col("place")).alias("n_left"))
    queries = query_entries.filter("NOT coded").select(*columns)
    offers = _prefix_match_columns(
        offer_entries.filter("coded").select(*columns), "bucket"
    )
    is_candidate = _meets_similarity_threshold(depth + least("n_left", "match_n_left"))
    return lookup(queries, offers, ["bucket"]).filter(is_candidate).select(*_PAIR)


def _verify(pairs: DataFrame, titles: DataFrame) -> DataFrame:
    """Materialize the candidate pairs that meet the threshold, with their ``similarity``."""
    pairs, titles = materialize(pairs), titles.select("row_id", "words", "size")
    queries, offers = (
        titles.join(
            pairs.select(col(id_column).alias("row_id")).distinct(),
            "row_id",
            "left_semi",
        )
        for id_column in _PAIR
    )
    n_shared = F.size(array_intersect("words", "match_words"))
    similarity = n_shared / (col("size") + col("match_size") - n_shared)
    verified_pairs = materialize(
        lookup(
            lookup(pairs, _prefix_match_columns(offers), ["match_row_id"]),
            queries,
            ["row_id"],
        )
        .filter(_meets_similarity_threshold(n_shared))
        .select(*_PAIR, similarity.alias("similarity"))
    )
    release(pairs)
    return verified_pairs


def _prefix_match_columns(offers: DataFrame, *exclude: str) -> DataFrame:
    return offers.toDF(
        *(name if name in exclude else f"match_{name}" for name in offers.columns)
    )


def _meets_similarity_threshold(n_shared: Column) -> Column:
    """Check whether ``n_shared`` shared words make a query and an offer similar."""
    return n_shared >= SHARED_PER_ODD_WORD * (
        col("size") + col("match_size") - 2 * n_shared
    )
