"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last return documents. Each result is materialized as Parquet in the cluster's shared
directory, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, xxhash64

from offerloom.functions.text import has_content
from offerloom.llm.bpe import Tokenizer, count_tokens
from offerloom.llm.jaccard_join import JaccardJoin
from offerloom.llm.language_id import identify_language, train_language_identifier
from offerloom.llm.line_dedup import remove_boilerplate_lines
from offerloom.llm.packing import pack_documents
from offerloom.llm.tables import DOCUMENTS, LABELS
from offerloom.llm.toxicity import score_toxicity, train_toxicity_model
from offerloom.schemas import conform_to_schema
from offerloom.sources.scratch import materialize, release

MAX_TOXICITY = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Keep null and empty texts."""
    model = train_toxicity_model(
        DOCUMENTS.read(spark, sf_dir), LABELS.read(spark, sf_dir)
    )
    scored = score_toxicity(_select_document_columns(docs), model)
    return _select_document_columns(scored.filter(col("score") < MAX_TOXICITY))


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no corpus language, including those with no letters.

    The identifier is trained on documents that have a language label. ``lang`` is not modified.
    """
    docs = _select_document_columns(docs)
    classified = identify_language(docs, train_language_identifier(docs))
    return _select_document_columns(classified.filter(~col("rejected")))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated within a source, and drop documents that contained only those lines."""
    cleaned = remove_boilerplate_lines(_select_document_columns(docs))
    should_keep = (col("n_dropped") == 0) | has_content(col("text"))
    return _select_document_columns(
        cleaned.filter(should_keep).withColumn("n_chars", length("text"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per group and all texts with no words."""
    return JaccardJoin().drop_near_copies(_select_document_columns(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, one row per chunk. Documents with no tokens get a null bin."""
    with_token_counts = count_tokens(_select_document_columns(docs), Tokenizer.load())
    return pack_documents(with_token_counts.withColumn("cluster_id", xxhash64("text")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_join", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus and return the sequence assignments of the retained tokens."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    """Project to the ``documents`` schema to avoid name collisions with columns a stage adds."""
    return conform_to_schema(df, DOCUMENTS.schema)
