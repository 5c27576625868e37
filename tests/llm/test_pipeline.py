"""Test the pipeline stages on edge-case rows, using a synthetic corpus, low-quality texts and benchmark."""

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_extra_columns
from wattledger.llm.runtime import materialize_result
from wattledger.llm.token_store import TokenStore

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "component_id",
    "contaminated",
    "n_tokens",
    "epoch",
    "domain",
    "start",
)
BENCHMARK_ITEM = generate_text(500, 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: generate_text(doc_id, 80).replace(" ", " " if doc_id % 3 else "### ")
        for doc_id in range(90)
    }
    tables = {
        "documents": (texts.items(), "doc_id long, text string"),
        "labels": (
            [(doc_id, int("#" not in text)) for doc_id, text in texts.items()],
            "doc_id long, quality int",
        ),
        "benchmark": ([(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).write.parquet(
            str(path / f"{name}.parquet")
        )
    return str(path)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        *(
            (100 + index, text, None, None)
            for index, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *[(1, generate_text(1, 80), "en", "src1")] * 2,
        (2, generate_text(1, 80), "en", None),
        (3, generate_text(3, 80).replace(" ", "### "), "de", "src1"),
        (4, f"{generate_text(4, 30_000)} {BENCHMARK_ITEM}", None, "src4"),
        (None, generate_text(5, 80), "fr", "src8"),
    ]
    return materialize_result(
        with_extra_columns(
            spark.createDataFrame(rows, DOCS_SCHEMA), *CONFLICTING_COLUMNS
        )
    )


@pytest.mark.parametrize(
    ("name", "staying", "going"),
    [
        ("quality", {1, 2, None}, {3}),
        ("near_duplicates", {1, 3, 4, None, 100, 101, 102, 104}, {2, 105}),
        ("decontamination", {1, 2, 3, None, 100, 101}, {4}),
        ("mixing", {1, 2, 3, 4, None}, set()),
    ],
)
def test_filter_stage_returns_unmodified_subset_of_input(
    name, staying, going, odd_docs, folder
):
    filtered_df = dict(STAGES)[name](odd_docs.sparkSession, odd_docs, folder)
    rows = filtered_df.collect()
    ids = [row.doc_id for row in rows]
    assert filtered_df.dtypes == odd_docs.dtypes and set(rows) <= set(
        odd_docs.collect()
    )
    assert staying <= set(ids) and going.isdisjoint(ids) and ids.count(1) == 2


def test_token_ids_stage_writes_all_rows_to_output_path(odd_docs, folder, tmp_path):
    written = dict(STAGES)["token_ids"](
        odd_docs.sparkSession, odd_docs, folder, str(tmp_path / "store")
    ).collect()
    assert len(written) == odd_docs.count() and list(
        tmp_path.glob("store/tokens/*.orc")
    )
    assert {row.doc_id for row in written if row.n_tokens == 1} == {100, 101}


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_returns_no_rows_for_empty_input(name, spark, folder):
    assert (
        dict(STAGES)[name](
            spark, spark.createDataFrame([], DOCS_SCHEMA), folder
        ).collect()
        == []
    )


def test_interrupted_pipeline_resumes_from_first_incomplete_stage(
    spark, folder, tmp_path, monkeypatch
):
    calls = []

    def filter_even_ids(_, docs, __):
        calls.append("even")
        return docs.filter("doc_id % 2 = 0")

    def write_then_fail_once(*args):
        calls.append("store")
        corpus_pipeline.write_token_ids(*args)
        if calls.count("store") == 1:
            raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", filter_even_ids), ("token_ids", write_then_fail_once)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_pipeline(spark, folder, str(tmp_path))
    path = corpus_pipeline.run_pipeline(spark, folder, str(tmp_path))
    assert corpus_pipeline.run_pipeline(spark, folder, str(tmp_path)) == path
    assert calls == ["even", "store", "store"]
    assert sorted(
        row.doc_id for row in TokenStore(spark, path).read().collect()
    ) == list(range(0, 90, 2))
