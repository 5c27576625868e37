"""Test the corpus queries and the end-to-end pipeline on the sample corpus."""

import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_matches_sample_sql,
    get_reference_token_ids,
    get_sample_dir,
    run_sample_sql,
)
from wattledger.llm import expected_sql, queries, recipe

pytestmark = pytest.mark.sample


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return dict(
        run_sample_sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )


def get_contaminated_ids() -> set[int]:
    sql = "SELECT doc_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"
    return {doc_id for doc_id, in run_sample_sql(sql).fetchall()}


def compute_token_checksums(texts: dict[int, str]) -> list[tuple]:
    rows, start = [], 0
    for doc_id, ids in zip(
        texts,
        get_reference_token_ids(recipe.TRAINING_TOKENIZER, texts.values()),
        strict=True,
    ):
        rows.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        start += len(ids) + 1
    return rows


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "near_duplicate_groups", "common_line_removal"]
)
def test_query_matches_reference_sql(name, spark):
    assert_matches_sample_sql(
        getattr(queries, name)(spark, get_sample_dir()),
        getattr(expected_sql, name.upper()),
    )


def test_stored_token_ids_and_counts_match_reference_tokenizer(spark, texts):
    assert_same_rows(
        queries.stored_token_ids(spark, get_sample_dir()),
        compute_token_checksums(texts),
    )
    counts = map(
        len, get_reference_token_ids(queries.COUNTING_TOKENIZER, texts.values())
    )
    expected = [
        (key, len(texts[key].encode()), count, count > 2048)
        for key, count in zip(texts, counts, strict=True)
    ]
    assert_same_rows(queries.token_counts(spark, get_sample_dir()), expected)


def test_quality_predictions_are_accurate_on_held_out_documents(spark, texts):
    rows = queries.quality_scores(spark, get_sample_dir()).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        key: zlib.crc32(b"%d" % key) % 4 == 2 for key in texts
    }
    labels = dict(run_sample_sql("SELECT doc_id, quality FROM labels").fetchall())
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.95


def test_language_model_outperforms_baseline_on_held_out_documents(spark, texts):
    scored = queries.language_model_scores(spark, get_sample_dir()).toPandas()
    assert set(scored.doc_id[scored.held_out]) == {
        key for key in texts if zlib.crc32(b"%d" % key) % 10 == 0
    }
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}
    assert (scored.score > scored.base_score)[scored.held_out].mean() > 0.9


def test_source_mixture_matches_domain_weights(spark):
    sampled = queries.source_mixture(spark, get_sample_dir()).toPandas()
    token_shares = sampled.groupby("domain").n_tokens.sum() / sampled.n_tokens.sum()
    assert token_shares.to_dict() == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=0.03)
    assert (
        set(sampled.epoch) == {0, 1}
        and not sampled.duplicated(["doc_id", "epoch"]).any()
    )


def test_flags_documents_containing_benchmark_text(spark):
    flagged = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, get_sample_dir())
        .where("contaminated")
        .collect()
    }
    assert flagged == get_contaminated_ids() != set()


def test_shards_are_balanced_by_bytes(spark, texts):
    rows = queries.balanced_shards(spark, get_sample_dir()).collect()
    shard_bytes = Counter()
    expected = [
        (key, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for key, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        shard_bytes[row.shard] += row.size
    assert sorted(shard_bytes) == list(range(24)) and max(
        shard_bytes.values()
    ) < 1.01 * min(shard_bytes.values())


def test_pipeline_applies_every_stage(spark, texts, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(session, docs, data_dir):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            stage_inputs[name] = dict(sorted(docs.select("doc_id", "text").collect()))
            return stage(session, docs, data_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    result_df = corpus_pipeline.run(spark, get_sample_dir())
    raw, filtered, deduped, decontaminated, mixed = stage_inputs.values()

    assert (
        raw == texts
        and raw.items()
        > filtered.items()
        > deduped.items()
        > decontaminated.items()
        > mixed.items()
    )
    labels = dict(run_sample_sql("SELECT doc_id, quality FROM labels").fetchall())
    assert (
        np.mean([(doc_id in filtered) == label for doc_id, label in labels.items()])
        > 0.97
    )
    assert len(set(deduped.values())) == len(deduped)
    assert (
        deduped.keys() - decontaminated.keys()
        == deduped.keys() & get_contaminated_ids()
    )
    assert_same_rows(result_df, compute_token_checksums(mixed))
