"""Tests for the corpus jobs on a realistic corpus and on empty tables."""

import hashlib
import random
import struct
import zlib
from concurrent.futures import ThreadPoolExecutor, wait

import pandas as pd
import pyarrow as pa
import pytest

from offerloom.cli import main
from offerloom.jobs import discover_jobs
from offerloom.llm import jaccard_join, jobs, jobs_sql
from offerloom.llm.bpe import Tokenizer
from tests.compare import assert_matches_sql, collect_rows
from tests.llm.made_up import make_paragraphs, apply_random_edit, write_corpus

JOBS = discover_jobs(jobs)
REFERENCE_SQL = {
    name: sql for name in JOBS if (sql := getattr(jobs_sql, name.upper(), None))
}


def join_with_input_table(table: str, result_df, data_dir: str) -> pd.DataFrame:
    return result_df.toPandas().merge(
        pd.read_parquet(f"{data_dir}/{table}.parquet"), on="doc_id"
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_fixed_results_agree_with_their_sql(spark, crawl_data, name):
    assert_matches_sql(JOBS[name](spark, crawl_data), REFERENCE_SQL[name], crawl_data)


@pytest.mark.parametrize("name", ["near_duplicate_components", "exact_duplicates"])
def test_jobs_recover_from_lost_shuffle_output(
    spark, many_partitions, crawl_data, name
):
    spark_env = spark.sparkContext._jsc.sc().env()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            test_fixed_results_agree_with_their_sql, spark, crawl_data, name
        )
        # Simulate executor loss, staying one failure below the stage attempt limit.
        for _ in range(3):
            wait([future], timeout=0.9)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        future.result()


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_produce_empty_results(spark, tmp_path, name):
    assert JOBS[name](spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "name, table, truth, predicted, fold, least_accuracy",
    [
        ("toxicity_scores", "labels", "toxic", "predicted", (5, 0), 0.94),
        ("quality_scores", "labels", "quality", "predicted", (4, 2), 0.97),
        ("document_languages", "documents", "lang", "lang_pred", (4, 2), 0.99),
    ],
)
def test_accuracy_on_held_out_fold(
    spark, crawl_data, name, table, truth, predicted, fold, least_accuracy
):
    scored_pdf = join_with_input_table(table, JOBS[name](spark, crawl_data), crawl_data)
    fold_ids = scored_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % fold[0]
    )
    assert (
        scored_pdf.held_out.equals(fold_ids == fold[1])
        and scored_pdf.score.between(0, 1).all()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert (held_out_pdf[truth] == held_out_pdf[predicted]).mean() >= least_accuracy


@pytest.mark.parametrize(
    "name", ["toxicity_scores", "quality_scores", "document_languages"]
)
def test_held_out_labels_do_not_leak_into_scores(spark, crawl_data, tmp_path, name):
    before = JOBS[name](spark, crawl_data).toPandas().set_index("doc_id").sort_index()
    docs, labels = (
        pd.read_parquet(f"{crawl_data}/{t}.parquet") for t in ("documents", "labels")
    )
    docs.loc[docs.doc_id.map(before.held_out), ["lang", "source"]] = "changed"
    labels.loc[labels.doc_id.map(before.held_out), ["quality", "toxic"]] ^= 1
    data_dir = write_corpus(
        tmp_path, documents=docs.to_dict("records"), labels=labels.to_dict("records")
    )
    after = JOBS[name](spark, data_dir).toPandas().set_index("doc_id").sort_index()
    assert after.score.equals(before.score)


def test_near_duplicates_from_different_sources_never_share_a_sequence(spark, tmp_path):
    rng = random.Random(1)
    docs = []
    for group, doc_ids in {"a": [1, 2, 2, None], "b": [None] * 3}.items():
        text = make_paragraphs(rng, 2)
        for i, doc_id in enumerate(doc_ids):
            docs.append(
                dict(
                    doc_id=doc_id,
                    text=apply_random_edit(rng, text),
                    source=f"{group}{i}",
                )
            )
    segments = jobs.packed_sequences(
        spark, write_corpus(tmp_path, documents=docs)
    ).collect()
    assert sorted(segment.source for segment in segments) == [
        doc["source"] for doc in docs
    ]
    assert len({(segment.bin_id, segment.source[0]) for segment in segments}) == len(
        docs
    )
    assert len({segment.bin_id for segment in segments}) == 4


def test_cluster_join_excludes_text_column(spark, tmp_path, monkeypatch):
    original_lookup = jaccard_join.lookup
    joined_columns = set()

    def spy_lookup(df, *args):
        joined_columns.update(df.columns)
        return original_lookup(df, *args)

    monkeypatch.setattr(jaccard_join, "lookup", spy_lookup)
    rng = random.Random(2)
    texts = [make_paragraphs(rng, 2), make_paragraphs(rng, 1), ""]
    texts.append(apply_random_edit(rng, texts[0]))
    docs = [dict(doc_id=i, text=text) for i, text in enumerate(texts)]
    segments_df = jobs.packed_sequences(spark, write_corpus(tmp_path, documents=docs))
    assert "doc_id" in joined_columns and "text" not in joined_columns
    token_counts = Tokenizer.load().count(pa.array(texts)).to_pylist()
    expected = list(zip(range(4), token_counts, [0, 1, 2, 0]))
    assert collect_rows(segments_df, "doc_id", "n_tokens", "cluster_id") == expected


def test_bpe_round_trip_cli_writes_expected_digests(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path / "in", documents=[{"doc_id": 1, "text": "a b"}, {"doc_id": 2}]
    )
    main(["bpe_round_trip", data_dir, "--result-dir", str(tmp_path / "out")], JOBS)
    ranks = Tokenizer.load().ranks
    token_ids_digest, text_digest, empty_digest = (
        hashlib.sha256(content).hexdigest()
        for content in (struct.pack("<2I", ranks[b"a"], ranks[b" b"]), b"a b", b"")
    )
    expected = [
        (1, 2, token_ids_digest, text_digest),
        (2, 0, empty_digest, empty_digest),
    ]
    assert collect_rows(spark.read.parquet(str(tmp_path / "out"))) == expected
