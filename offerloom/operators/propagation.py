"""Propagate UPCs to unlabelled listings (those without a valid UPC) via shared titles and EANs."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from offerloom.functions.codes import is_valid_code
from offerloom.operators.keyed import lookup, union_all
from offerloom.sources.scratch import materialize, read_materialized_parts, release

# Listings with the same title and EAN receive the same votes, so they are processed as one group.
_GROUP = ("title_link", "ean_link")


def propagate_codes(listings: DataFrame) -> DataFrame:
    """Infer missing UPCs by plurality vote among listings that share a title or EAN.

    Listings labelled in one round vote in the next, until a round labels nothing. Only this
    frontier needs to vote, since all neighbours of earlier voters are already labelled. Unlabelled
    groups are materialized once; each round writes only its votes and newly labelled groups.
    """
    linked_df = materialize(
        listings.select(
            "url",
            when(is_valid_code("upc"), col("upc")).alias("upc"),
            when(col("title") != "", concat(lit("title "), "title")).alias(
                "title_link"
            ),
            when(is_valid_code("ean"), concat(lit("ean "), "ean")).alias("ean_link"),
        ).dropna(how="all", subset=list(_GROUP))
    )
    has_code = isnotnull("upc")
    seed_df = linked_df.filter(has_code).withColumn("count", lit(1))
    unlabelled_df = materialize(
        _explode_links(linked_df.filter(~has_code).groupBy(*_GROUP).count())
    )
    unlabelled_links_df = unlabelled_df.select("link").distinct()
    votes_df = materialize(
        lookup(_count_votes(seed_df), unlabelled_links_df, ["link"], "left_semi")
    )
    labelled_dfs = []
    for round_no in count(1):
        neighbours_df = lookup(
            unlabelled_df, votes_df.select("link").distinct(), ["link"], "left_semi"
        )
        pending_df = neighbours_df.drop("link").distinct()
        if labelled_dfs:
            # As in any breadth-first search, a voter's neighbours are at most one round older.
            visited_df = read_materialized_parts(labelled_dfs[-2:]).select(*_GROUP)
            pending_df = lookup(pending_df, visited_df, _GROUP, "left_anti")
        labelled_dfs.append(
            materialize(
                _select_winning_codes(pending_df, votes_df).withColumn(
                    "round_no", lit(round_no)
                )
            )
        )
        release(votes_df)
        if labelled_dfs[-1].isEmpty():
            break
        votes_df = materialize(_count_votes(labelled_dfs[-1]))
    release(unlabelled_df)
    return lookup(
        linked_df.filter(~has_code).drop("upc"),
        read_materialized_parts(labelled_dfs),
        _GROUP,
    ).select("url", col("upc").alias("inferred_upc"), "round_no", "n_votes")


def _explode_links(groups_df: DataFrame) -> DataFrame:
    return groups_df.withColumn("link", explode(array_compact(array(*_GROUP))))


def _count_votes(labelled_df: DataFrame) -> DataFrame:
    """Count the ``votes`` per link and UPC."""
    return (
        _explode_links(labelled_df)
        .groupBy("link", "upc")
        .agg(F.sum("count").alias("votes"))
    )


def _candidate_sort_key(votes: Column) -> Column:
    """Build a sort key whose minimum is the candidate with the most votes, with ties broken by UPC."""
    return struct((-votes).alias("deficit"), "upc")


def _select_winning_codes(pending_df: DataFrame, votes_df: DataFrame) -> DataFrame:
    """Return the winning ``upc`` and ``n_votes`` per pending group. Every group must have votes.

    The winner ranks first for the title, ranks first for the EAN, or has votes from both. Only the
    last case requires enumerating candidates, and it uses the link with fewer codes. This avoids
    per-group join fan-out on a title or EAN shared by many products.
    """
    link_stats_df = votes_df.groupBy("link").agg(
        struct(
            F.count("*").alias("n_codes"),
            "link",
            F.min(_candidate_sort_key(col("votes"))).alias("leader"),
        ).alias("poll")
    )
    for link_col, stats_col in zip(_GROUP, ("by_title", "by_ean")):
        pending_df = lookup(
            pending_df, link_stats_df.toDF(link_col, stats_col), [link_col], "left"
        )

    top_candidates_df = pending_df.withColumn(
        "candidate", least("by_title.leader", "by_ean.leader")
    )
    both_links_df = pending_df.dropna(subset=["by_title", "by_ean"]).withColumns(
        {
            "link": least("by_title", "by_ean")["link"],
            "longer_link": greatest("by_title", "by_ean")["link"],
        }
    )
    shared_candidates_df = lookup(
        lookup(both_links_df, votes_df, ["link"]),
        votes_df.toDF("longer_link", "upc", "more_votes"),
        ["longer_link", "upc"],
    ).withColumn("candidate", _candidate_sort_key(col("votes") + col("more_votes")))

    winner = F.min("candidate")
    return (
        union_all(
            df.select(*_GROUP, "count", "candidate")
            for df in (top_candidates_df, shared_candidates_df)
        )
        .groupBy(*_GROUP, "count")
        .agg(winner["upc"].alias("upc"), (-winner["deficit"]).alias("n_votes"))
    )
