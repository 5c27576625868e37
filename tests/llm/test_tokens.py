"""Test token counts and the token store against the tokenizers library."""

import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer, models

from tests.compare import assert_same_rows, get_final_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    get_reference_token_ids,
    generate_text,
    with_extra_columns,
)
from wattledger.llm.pieces import CachingEncoder, PieceTable
from wattledger.llm.recipe import get_tokenizer_path
from wattledger.llm.token_counts import count_tokens, build_frequent_piece_table
from wattledger.llm.token_store import OrcLayout, TokenStore
from wattledger.llm.words import compute_fingerprints

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r.,;?'<[aB1é\u00a0\u2003\u3000\u0301\x1c\x85",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def encode_to_lists(encoder: CachingEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode_texts(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_splitting_and_small_cache_preserve_token_ids(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = CachingEncoder(tokenizer.to_str(), capacity=8)
    assert len(encoder.split(pa.array(["one two, three"])).ids) == 4

    @hypothesis.settings(max_examples=500, deadline=None, database=None)
    @hypothesis.given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
            min_size=1,
        )
    )
    def assert_matches_tokenizer(texts):
        assert encode_to_lists(encoder, texts) == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer()


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_trailing_whitespace_is_not_split_by_next_text_in_batch(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = ["\n\n", ".", "a  ", "", "b\n\n", "c"]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encode_to_lists(CachingEncoder(tokenizer.to_str(), capacity=8), texts)
        == expected
    )


def test_texts_are_not_split_when_tokens_span_words():
    vocabulary = {
        piece: token_id for token_id, piece in enumerate(["s", " ", "o", "s ", "s o"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("s", " "), ("s ", "o")]))
    assert encode_to_lists(CachingEncoder(tokenizer.to_str()), ["s o", "", "o s"]) == [
        [4],
        [],
        [2, 1, 0],
    ]


def test_piece_table_resolves_hash_collisions():
    keys = np.column_stack([np.full(20, 7), np.arange(20)]).astype(np.uint64)
    table = PieceTable(10)
    table.put(keys[::2], np.arange(10))
    assert table.get(keys).tolist() == [value for i in range(10) for value in (i, -1)]


def test_token_counts_match_reference_without_shuffle(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200),
        generate_text(1, 200),
        generate_text(2, 60_000),
    ]
    docs = with_extra_columns(
        documents(spark, ((None, text) for text in texts)), "count", "n_tokens"
    )
    counts_df = count_tokens(docs, get_tokenizer_path(WORD_BPE))
    rows = counts_df.collect()
    assert [row.n_tokens for row in rows] == list(
        map(len, get_reference_token_ids(WORD_BPE, texts))
    )
    assert_extra_columns_preserved(rows, "count")
    assert "Exchange" not in get_final_plan(counts_df)
    assert count_tokens(docs.limit(0), get_tokenizer_path(WORD_BPE)).collect() == []


def test_broadcast_table_contains_most_frequent_pieces_and_takes_precedence(spark):
    docs = documents(spark, [(1, "x" + " kalomine" * 9 + " the" * 5 + " rare" * 2)])
    keys = compute_fingerprints(pa.array([" kalomine", " the", " rare"]))
    table = build_frequent_piece_table(docs, get_tokenizer_path(WORD_BPE), size=2)
    assert table.get(keys).tolist() == [
        len(get_reference_token_ids(WORD_BPE, ["kalomine"])[0]),
        1,
        -1,
    ]

    override_table = PieceTable(1)
    override_table.put(keys[:1], np.array([100]))
    assert (
        count_tokens(docs, get_tokenizer_path(WORD_BPE), override_table)
        .first()
        .n_tokens
        == 1 + 900 + 5 + 2
    )


def test_store_round_trips_token_ids_in_doc_id_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3, 60_000),
        *(generate_text(seed, 30) for seed in range(40)),
    ]
    rows = [
        (None, "no id"),
        *enumerate(texts, start=-5),
        (900, "again"),
        (900, "again"),
        (900, "other"),
    ]
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(
        with_extra_columns(documents(spark, reversed(rows)), "ids", "start", "part"),
        get_tokenizer_path(BYTE_BPE),
        0,
    )

    sequences = [
        [*ids, 0]
        for ids in get_reference_token_ids(BYTE_BPE, (text for _, text in rows))
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, offsets, sequences, strict=False)
    ]
    assert_same_rows(store.read(), expected)
    assert_same_rows(
        store.checksums(),
        [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in expected],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, rows), get_tokenizer_path(BYTE_BPE), 0)


def test_empty_input_produces_empty_store(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, []), get_tokenizer_path(BYTE_BPE), 0)
    assert store.checksums().collect() == []
    assert store.lookup([1]).collect() == []


def test_lookup_prunes_files_by_doc_id_range(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "3",
        }
    )
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(
        documents(spark, ((seed, generate_text(seed, 5)) for seed in range(40))),
        get_tokenizer_path(BYTE_BPE),
        0,
    )
    first, *_, last = sorted(store.read().collect())
    _, *middle_parts, _ = store.parts().orderBy("part").collect()
    assert middle_parts
    for part in middle_parts:
        Path(store.tokens_path, part.file).write_text(
            "made-up damage, which fails any read of this file"
        )

    assert sorted(store.lookup([39, 0, 0, 2**40]).collect()) == [first, last]
    assert store.lookup([-1]).collect() == store.lookup([]).collect() == []


def count_scanned_rows(df) -> int:
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.head().metrics().apply("numOutputRows").value()


def test_orc_stripes_are_read_in_parallel_and_pruned_by_index(
    spark, tmp_path, settings
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "2"}
    )
    even_id_docs = spark.range(0, 24_000, 2).select(
        col("id").alias("doc_id"), F.hex(F.hash("id")).alias("text")
    )
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(
        even_id_docs, get_tokenizer_path(BYTE_BPE), 0, OrcLayout(stripe_bytes=4096)
    )

    files = [
        orc.ORCFile(file) for file in sorted(Path(store.tokens_path).glob("*.orc"))
    ]
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == list(range(0, 24_000, 2))
    assert len(files) == 2 and all(
        file.nstripes > 1 and file.row_index_stride == 1000 for file in files
    )
    assert {file.file_version for file in files} == {"0.12"}
    token_totals = (
        store.read()
        .agg(F.max(col("start") + col("n_tokens")), F.sum("n_tokens"))
        .first()
    )
    assert token_totals[0] == token_totals[1]

    assert (
        store.lookup([5000]).count() == 1
        and 0 < count_scanned_rows(store.lookup([5000])) <= 1000
    )
    # This ID is within a row group's min/max range, so only the Bloom filter can prune the group.
    assert count_scanned_rows(store.lookup([5001])) == 0

    settings(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    assert store.read().select(spark_partition_id()).distinct().count() > len(files)
