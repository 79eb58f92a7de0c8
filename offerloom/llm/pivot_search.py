"""Exact top-k inner product search, using a pivot table to prune candidates.

Each vector's distances to a few dozen pivots are precomputed. By the triangle inequality, the
largest difference between a query's and a candidate's pivot distances is a lower bound ``d`` on the
distance between them, so ``(|q|² + |x|² - d²) / 2`` is an upper bound on their inner product.
Candidates are scored in descending order of that bound until it falls below the k-th best score
(Micó, Oncina and Vidal, "A new version of the nearest-neighbour approximating and eliminating
search algorithm").

Neither side is broadcast. Both are partitioned into fixed-size blocks, forming a grid in which each
cell pairs one query block with one corpus block. Only k rows per query and block reach the final
merge. Pruning is most effective on clustered vectors and saves nothing on uniformly random ones.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from offerloom.llm import segments
from offerloom.llm.columns import apply_in_batches, configure_session
from offerloom.llm.training import sample_by_id
from offerloom.operators.keyed import first_per_key, top_per_key
from offerloom.sources.scratch import materialize

N_PIVOTS = 32
# Number of vectors sampled for pivot selection. Affects performance only, not results.
PIVOT_SAMPLE_SIZE = 1024
BLOCK_ROWS = 8192

# Queries processed per tile, and candidates scored between early-termination checks.
_QUERY_TILE, _STEP = 16, 128
_NO_SCORE = np.iinfo(np.int64).min
# Up to this squared norm, every inner product fits in a bigint.
_MAX_SQUARED_LENGTH = 9e18


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if non-finite or too large."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


def top_k_by_inner_product(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    exclude_own_id: bool = True,
    n_pivots: int = N_PIVOTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` corpus matches for each query.

    The output columns are ``query_id``, a 1-based ``rank``, the match's id and ``score``.

    Ids and components are integers (see :func:`quantize`), so scores are exact. Ties are broken by
    ascending id. A query returns fewer than ``k`` rows if there are not enough candidates. Other
    input columns are ignored.

    * A row is dropped if its id, its vector or any component is null, or if the vector's norm
      exceeds 3e9, where scores could overflow.
    * Rows are deduplicated by id, keeping the vector that sorts first.
    * Shorter vectors, including empty ones, are zero-padded.
    """
    if k < 1 or n_pivots < 1:
        raise ValueError("k and n_pivots must be at least 1")
    spark = corpus.sparkSession
    configure_session(spark)
    queries, corpus = (
        materialize(_select_valid_vectors(df, id_col, vector_col))
        for df in (queries, corpus)
    )
    sample = sample_by_id(corpus, PIVOT_SAMPLE_SIZE).toArrow()
    pivots = choose_pivots(
        segments.to_matrix(sample["vector"].combine_chunks()), n_pivots
    )
    distances = apply_in_batches(
        partial(_pivot_distances_batch, pivots), "vector", "array<double>"
    )

    n_corpus_blocks, n_query_blocks = (
        df.count() // block_rows + 1 for df in (corpus, queries)
    )
    query_block, corpus_block = (
        pmod(xxhash64("id"), lit(n)) for n in (n_query_blocks, n_corpus_blocks)
    )
    query_cells = sequence(
        query_block * n_corpus_blocks, (query_block + 1) * n_corpus_blocks - 1
    )
    corpus_cells = sequence(
        corpus_block, lit(n_query_blocks * n_corpus_blocks - 1), lit(n_corpus_blocks)
    )

    def replicate_to_cells(df: DataFrame, cells: Column, is_query: bool) -> DataFrame:
        distances_df = df.withColumns(
            {"distances": distances, "is_query": lit(is_query)}
        )
        return distances_df.withColumn("cell", explode(cells))

    # Cells are small but CPU-heavy, so partition them by id instead of coalescing them by size.
    n_tasks = min(
        n_query_blocks * n_corpus_blocks, 16 * spark.sparkContext.defaultParallelism
    )

    def search_cell(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, k, exclude_own_id)

    matches_df = (
        replicate_to_cells(queries, query_cells, True)
        .unionByName(replicate_to_cells(corpus, corpus_cells, False))
        .withColumn("task", (col("cell") % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "cell")
        .applyInArrow(search_cell, "query_id long, id long, score long")
    )
    top_k_df = top_per_key(matches_df, ["query_id"], [desc("score"), "id"], k, "rank")
    return top_k_df.select("query_id", "rank", col("id").alias(id_col), "score")


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, using the origin as the first pivot."""
    pivots = np.zeros((min(n_pivots, len(sample) + 1), sample.shape[1]))
    min_distances = np.full(len(sample), np.inf)
    for i in range(1, len(pivots)):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[i - 1], axis=1)
        )
        pivots[i] = sample[min_distances.argmax()]
    return pivots


def compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return one row of pivot distances per vector. The first column is the vector's norm."""
    pivots = np.pad(pivots, [(0, 0), (0, vectors.shape[1] - pivots.shape[1])])
    return np.stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots], axis=1
    )


def compute_score_bounds(
    query_distances: np.ndarray, corpus_distances: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on each query-candidate inner product from the pivot distances."""
    distance_bounds = np.zeros((len(query_distances), len(corpus_distances)))
    diff = np.empty_like(distance_bounds)
    for query_to_pivot, corpus_to_pivot in zip(query_distances.T, corpus_distances.T):
        np.subtract(query_to_pivot[:, None], corpus_to_pivot, out=diff)
        np.maximum(distance_bounds, np.abs(diff, out=diff), out=distance_bounds)
    tolerance = (
        1e-9 * max(query_distances.max(initial=0), corpus_distances.max(initial=0)) ** 2
    )
    return (
        query_distances[:, :1] ** 2 + corpus_distances[:, 0] ** 2 - distance_bounds**2
    ) / 2 + tolerance


def score_in_bound_order(
    queries: np.ndarray, corpus: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score matrix and each query's k-th best score, pruning by upper bound.

    Pruned candidates get the minimum bigint. A candidate whose bound equals the k-th best score is
    still scored, since it may win the tie-break.
    """
    order = np.argsort(-bounds, axis=1)
    scores = np.full(bounds.shape, _NO_SCORE)
    top_scores = np.full((len(queries), k), _NO_SCORE)
    active = np.arange(len(queries))
    for start in range(0, len(corpus), _STEP):
        active = active[bounds[active, order[active, start]] >= top_scores[active, 0]]
        if not len(active):
            break
        candidates = order[active, start : start + _STEP]
        batch_scores = np.einsum(
            "qcd,qd->qc", corpus.take(candidates, axis=0), queries[active]
        )
        scores[active[:, None], candidates] = batch_scores
        top_scores[active] = np.sort(
            np.hstack([top_scores[active], batch_scores]), axis=1
        )[:, -k:]
    return scores, top_scores[:, 0]


def _search_cell(cell: pa.Table, k: int, exclude_own_id: bool) -> pa.Table:
    ids = cell["id"].to_numpy()
    is_query = cell["is_query"].to_numpy()
    vectors = segments.to_matrix(cell["vector"].combine_chunks())
    distances = segments.to_matrix(cell["distances"].combine_chunks())
    corpus_ids = ids[~is_query]
    corpus = vectors[~is_query]
    corpus_distances = np.asfortranarray(distances[~is_query])
    results = []
    for tile in np.array_split(
        np.flatnonzero(is_query), is_query.sum() // _QUERY_TILE + 1
    ):
        bounds = compute_score_bounds(distances[tile], corpus_distances)
        # Fetch one extra result when excluding self-matches, since one may be in the top k.
        scores, cutoff = score_in_bound_order(
            vectors[tile], corpus, bounds, k + exclude_own_id
        )
        is_self_match = (ids[tile, None] == corpus_ids) & exclude_own_id
        query_idx, match_idx = np.nonzero((scores >= cutoff[:, None]) & ~is_self_match)
        matches = np.stack(
            [ids[tile][query_idx], corpus_ids[match_idx], scores[query_idx, match_idx]]
        )
        sorted_matches = matches[:, np.lexsort([matches[1], -matches[2], query_idx])]
        results.append(
            sorted_matches[:, segments.concat_ranges(0, np.bincount(query_idx)) < k]
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<long>").alias("vector"),
    )
    squared_length = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = df.filter(isnotnull("id") & (squared_length <= _MAX_SQUARED_LENGTH))
    return first_per_key(valid_df, ["id"], ["vector"])


def _pivot_distances_batch(pivots: np.ndarray, vectors: pa.Array) -> pa.Array:
    padded = segments.to_matrix(vectors, pivots.shape[1])
    return segments.from_matrix(compute_pivot_distances(padded, pivots))
