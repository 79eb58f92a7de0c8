"""Per-language Kneser-Ney character models that can score texts at any model size.

Small models are broadcast in full. Larger ones are estimated by Spark and stored in tables: only
the surprisals of the most frequent 4-grams are broadcast, and the remaining 4-grams are looked up
with joins. No n-gram is pruned, so both strategies give the same cross-entropies.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    log2,
    map_from_entries,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    try_element_at,
    unhex,
    zip_with,
)

from offerloom.llm import segments
from offerloom.llm.characters import LETTER, character_classes, to_code_points
from offerloom.llm.columns import (
    apply_in_batches,
    unique_column_name,
    with_struct_fields,
)
from offerloom.llm.kneser_ney import (
    N_SYMBOLS,
    ORDER,
    SYMBOL_BITS,
    CharacterModel,
    HashArray,
    extract_character_ngrams,
    compute_cross_entropies,
)
from offerloom.operators.keyed import first_per_key, lookup, with_column_evaluated_once
from offerloom.operators.ordered import number_rows
from offerloom.sources.scratch import materialize, release

# Maps a batch's cross-entropies (texts x languages) and symbol counts to a struct array.
# A text without letters has a symbol count of 0.
DecisionFunction = Callable[[np.ndarray, np.ndarray], pa.Array]

# Approximate memory footprint of a full model per 4-gram, including lower orders and contexts.
_BYTES_PER_NGRAM = 32


@dataclass(frozen=True)
class BroadcastModels:
    """In-memory models, in the order of ``languages``. Applying them requires no shuffle."""

    languages: list[str]
    models: list[CharacterModel]

    @classmethod
    def estimate(cls, counts: pa.Table) -> "BroadcastModels":
        languages = sorted(counts["lang"].unique().to_pylist())
        models = []
        for lang in languages:
            lang_counts = counts.filter(pc.field("lang") == lang)
            ngrams = lang_counts["gram"].to_numpy().view(np.uint64)
            models.append(CharacterModel.estimate(ngrams, lang_counts["n"].to_numpy()))
        return cls(languages, models)

    def apply(
        self,
        df: DataFrame,
        text: Column,
        decision_fn: DecisionFunction,
        result_schema: str,
    ) -> DataFrame:
        """Apply ``decision_fn`` to each text's cross-entropies and add the ``result_schema`` fields."""
        models_bc = df.sparkSession.sparkContext.broadcast(self.models)

        def score_batch(texts: pa.Array) -> pa.Array:
            cross_entropies, lengths = compute_cross_entropies(models_bc.value, texts)
            return decision_fn(cross_entropies, lengths * _has_letter(texts))

        return with_struct_fields(
            df, apply_in_batches(score_batch, text, result_schema)
        )


@dataclass(frozen=True)
class StoredModels:
    """One weight table per n-gram order, from 1 up, plus the surprisals of ``frequent`` 4-grams."""

    languages: list[str]
    levels: list[DataFrame]
    frequent: HashArray

    @classmethod
    def estimate(cls, counts: DataFrame, max_ngrams: int) -> "StoredModels":
        distinct_langs = (
            counts.select("lang").distinct().limit(max_ngrams + 1).toArrow()["lang"]
        )
        if len(distinct_langs) > max_ngrams:
            raise ValueError("there are more languages than n-grams may be broadcast")
        languages = sorted(distinct_langs.to_pylist())
        levels = _estimate_levels(counts)
        n_frequent = _BYTES_PER_NGRAM * max_ngrams // (8 + 4 * len(languages))
        ranked_df = number_rows(
            counts.groupBy("gram").sum("n"), "rank", [desc("sum(n)"), "gram"]
        )
        top_ngrams = _compute_surprisals(
            ranked_df.where(col("rank") <= n_frequent), levels, languages
        ).toArrow()
        surprisals = segments.to_matrix(
            top_ngrams["bits"].combine_chunks(), len(languages)
        )
        return cls(
            languages,
            levels,
            HashArray.of(top_ngrams["gram"].to_numpy().view(np.uint64), surprisals),
        )

    def apply(
        self,
        df: DataFrame,
        text: Column,
        decision_fn: DecisionFunction,
        result_schema: str,
    ) -> DataFrame:
        """Like :meth:`BroadcastModels.apply`, but scans ``df`` twice, the first time eagerly."""
        frequent_bc = df.sparkSession.sparkContext.broadcast(self.frequent)
        n_languages = len(self.languages)

        def score_batch(batch: pa.Array) -> pa.Array:
            frequent_bits, rare_bits = (
                segments.to_matrix(batch.field(name), n_languages)
                for name in ("head", "tail")
            )
            lengths = batch.field("length").to_numpy()
            return decision_fn(
                (frequent_bits + rare_bits) / np.maximum(lengths, 1)[:, None], lengths
            )

        key_col, frequent_col, rare_col = (
            unique_column_name(df, name) for name in ("key", "head", "tail")
        )
        keyed_df = df.withColumn(key_col, unhex(substring(sha2(text, 256), 1, 32)))
        rare_sums_df = self._sum_rare(
            keyed_df.select(key_col, text).toDF("key", "text"), frequent_bc
        )
        frequent_sums = apply_in_batches(
            lambda texts: _sum_frequent_surprisals(frequent_bc.value, texts),
            text,
            "head array<double>, length long",
        )
        joined_df = lookup(
            with_column_evaluated_once(keyed_df, frequent_col, frequent_sums),
            rare_sums_df.toDF(key_col, rare_col),
            [key_col],
            "left",
        )
        zeros = array_repeat(lit(0.0), n_languages)
        sums = col(frequent_col).withField("tail", coalesce(rare_col, zeros))
        return with_struct_fields(
            joined_df, apply_in_batches(score_batch, sums, result_schema)
        ).drop(key_col, frequent_col, rare_col)

    def _sum_rare(self, texts: DataFrame, frequent_bc: Broadcast) -> DataFrame:
        """Sum rare 4-gram surprisals (``bits``) by language for each text ``key`` that has any."""
        rare_counts = apply_in_batches(
            lambda batch: _count_rare_ngrams(frequent_bc.value, batch),
            "text",
            "array<struct<gram: long, n: long>>",
        )
        with_counts = with_column_evaluated_once(texts, "rare", rare_counts).where(
            array_size("rare") > 0
        )
        deduped_df = first_per_key(with_counts.select("key", "rare"), ["key"], ["key"])
        rare_ngrams = materialize(deduped_df.select("key", inline("rare")))
        surprisals = _compute_surprisals(
            rare_ngrams.select("gram").distinct(), self.levels, self.languages
        )
        sum_exprs = (
            F.sum(col("bits")[lang_index].cast("double") * col("n"))
            for lang_index in range(len(self.languages))
        )
        scored_df = lookup(rare_ngrams, surprisals, ["gram"], "left")
        sums = materialize(
            scored_df.groupBy("key").agg(array(*sum_exprs).alias("bits"))
        )
        release(rare_ngrams)
        return sums


LanguageModels = BroadcastModels | StoredModels


def estimate_models(counts: DataFrame, max_broadcast_ngrams: int) -> LanguageModels:
    """Estimate models from materialized, positive counts ``n`` per ``lang`` and 4-gram ``gram``."""
    if counts.count() <= max_broadcast_ngrams:
        return BroadcastModels.estimate(counts.toArrow())
    return StoredModels.estimate(counts, max_broadcast_ngrams)


def _estimate_levels(counts: DataFrame) -> list[DataFrame]:
    """Build one table per order, mapping each ``key`` (n-gram or context) to language ``weights``."""
    n, discount = col("n"), col("discount")
    n_singletons = count_if(n == 1)
    n_doubletons = count_if(n == 2)
    weights_by_lang = map_from_entries(collect_list(struct("lang", "weight")))
    levels = []
    for order in range(ORDER, 0, -1):
        discounts = counts.groupBy("lang").agg(
            ((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)).alias(
                "discount"
            )
        )
        # Safe to broadcast: one row per language, and the language count has been validated.
        ngrams = counts.join(broadcast(discounts), "lang")
        ngrams = ngrams.withColumn("context", _ngram_context(col("gram"), order))
        contexts = ngrams.groupBy("lang", "context").agg(
            F.sum(n).alias("total"), (F.max(discount) * count("*")).alias("held_back")
        )
        discounted_probs = lookup(ngrams, contexts, ["lang", "context"], "left").select(
            lit("share"), "gram", "lang", (n - discount) / col("total")
        )
        backoffs = contexts.select(
            lit("backoff"), "context", "lang", col("held_back") / col("total")
        )
        entries = discounted_probs.union(backoffs).toDF("kind", "key", "lang", "weight")
        level = entries.groupBy("kind", "key").agg(weights_by_lang.alias("weights"))
        levels.insert(0, materialize(level))
        lower_order_ngram = shiftrightunsigned("gram", SYMBOL_BITS).alias("gram")
        counts = counts.groupBy("lang", lower_order_ngram).agg(count("*").alias("n"))
    return levels


def _compute_surprisals(
    ngrams: DataFrame, levels: list[DataFrame], languages: list[str]
) -> DataFrame:
    """Return each ``gram`` with the per-language surprisal (``bits``) of its last symbol."""

    def interpolate(lang: Column, lower_order_prob: Column) -> Column:
        discounted_prob, backoff = (
            try_element_at(kind, lang) for kind in ("share", "backoff")
        )
        return (
            coalesce(discounted_prob, lit(0.0))
            + coalesce(backoff, lit(1.0)) * lower_order_prob
        )

    uniform_probs = array_repeat(lit(1 / N_SYMBOLS), len(languages))
    df = ngrams.select("gram", uniform_probs.alias("chances"))
    for order, level in enumerate(levels, 1):
        suffix = shiftrightunsigned("gram", SYMBOL_BITS * (ORDER - order))
        for kind, join_key in ("share", suffix), (
            "backoff",
            _ngram_context(suffix, order),
        ):
            weights = level.where(col("kind") == kind).select(
                "key", col("weights").alias(kind)
            )
            df = lookup(df.withColumn("key", join_key), weights, ["key"], "left")
        probs = zip_with(lit(languages), "chances", interpolate)
        df = df.select("gram", probs.alias("chances"))
    surprisals = transform("chances", lambda prob: -log2(prob).cast("float"))
    return df.select("gram", surprisals.alias("bits"))


def _ngram_context(ngram: Column, order: int) -> Column:
    return ngram.bitwiseAND(N_SYMBOLS ** (order - 1) - 1)


def _sum_frequent_surprisals(frequent: HashArray, texts: pa.Array) -> pa.Array:
    """Return each text's frequent 4-gram surprisal sums by language (``head``) and full ``length``."""
    ngrams, offsets = extract_character_ngrams(texts)
    codes, unique_ngrams = pd.factorize(ngrams)
    indices, is_found = frequent.find(segments.splitmix64_mix(unique_ngrams))
    sums = [
        segments.reduce_segments(
            (surprisals[indices] * is_found).take(codes), offsets, np.float64
        )
        for surprisals in frequent.values.T
    ]
    return segments.to_structs(
        head=segments.from_matrix(np.stack(sums, axis=1)),
        length=np.diff(offsets) * _has_letter(texts),
    )


def _count_rare_ngrams(frequent: HashArray, texts: pa.Array) -> pa.Array:
    """Return each text's count ``n`` of every ``gram`` that is not in ``frequent``."""
    ngrams, offsets = extract_character_ngrams(texts)
    codes, unique_ngrams = pd.factorize(ngrams)
    _, is_found = frequent.find(segments.splitmix64_mix(unique_ngrams))
    rare_indices = np.flatnonzero(~is_found.take(codes))
    rare_ngrams, counts, rare_offsets = segments.count_values(
        ngrams[rare_indices], np.searchsorted(rare_indices, offsets)
    )
    return segments.to_lists(
        segments.to_structs(gram=rare_ngrams.view(np.int64), n=counts), rare_offsets
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    code_points, offsets = to_code_points(texts)
    return (
        segments.reduce_segments(
            character_classes().take(code_points) == LETTER, offsets
        )
        > 0
    )
