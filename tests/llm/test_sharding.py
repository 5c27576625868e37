"""Test shard assignment against a sequential greedy scheduler."""

import heapq
import random
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    with_extra_columns,
)
from wattledger.llm.sharding import assign_shards, write_shards


def expected_record_size(text: str | None) -> int:
    return len((text or "").encode()) + 8


def test_shard_loads_match_sequential_scheduling(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *["hot"] * 400,
        *(str(i) * rng.randrange(1, 30) for i in range(900)),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    sharded_rows = assign_shards(
        with_extra_columns(documents(spark, rows), "size", "group", "slot"), 7
    ).collect()

    group_sizes = Counter()
    for _, text in rows:
        group_sizes[text or ""] += expected_record_size(text)
    heap = [(0, shard) for shard in range(7)]
    for size in sorted(group_sizes.values(), reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))

    by_shard = defaultdict(list)
    for row in sharded_rows:
        by_shard[row.shard].append(row)
    assert {
        (sum(expected_record_size(row.text) for row in records), shard)
        for shard, records in by_shard.items()
    } == set(heap)
    assert all(
        sorted(row.slot for row in records) == list(range(len(records)))
        for records in by_shard.values()
    )
    assert len({(row.text or "", row.shard) for row in sharded_rows}) == len(
        group_sizes
    )
    assert_extra_columns_preserved(sharded_rows, "size", "group")


def test_custom_groups_are_colocated_and_written_in_slot_order(spark, tmp_path):
    docs = documents(spark, [(1, "x" * 2_000_000), (2, "b"), (3, "c"), (4, "d")])
    sharded_df = assign_shards(docs, 5, group=when(col("doc_id") == 1, "alone"))
    write_shards(sharded_df, str(tmp_path / "shards"))
    written = pd.read_parquet(tmp_path / "shards")
    assert_same_rows(
        zip(written.doc_id, written.shard, strict=True),
        [(1, 0), (2, 1), (3, 1), (4, 1)],
    )
    assert written.slot.tolist() == [0, 0, 1, 2]


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
